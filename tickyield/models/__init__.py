"""Model training jobs for the yield and price series. Training is deterministic for a given input."""

from tickyield.models import band_policy, clusters, forecast, range_exit, regimes

__all__ = ["band_policy", "clusters", "forecast", "range_exit", "regimes"]
