"""Tables updated incrementally from streams of swaps, price revisions and CSV files."""

from tickyield.streaming import alerts, export_watch, repricing, yields

__all__ = ["alerts", "export_watch", "repricing", "yields"]
