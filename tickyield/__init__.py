"""Compute concentrated liquidity fee yields with Spark.

Exports the two core transformations, ``value_swaps`` and ``bucket_metrics``. ``JOBS`` maps names to the built-in jobs.
"""

from tickyield import models, plans, streaming
from tickyield.operators.buckets import bucket_metrics
from tickyield.operators.valuation import value_swaps
from tickyield.registry import JOBS
from tickyield.session import build_session
from tickyield.sources.tables import SourceError, read_table, read_tables

__all__ = [
    "JOBS",
    "SourceError",
    "bucket_metrics",
    "build_session",
    "models",
    "plans",
    "read_table",
    "read_tables",
    "streaming",
    "value_swaps",
]
