"""Batch jobs, one module per subject area.

Each module contains reusable DataFrame transformations and the jobs that apply them to the source
tables. A ``<subject>_sql`` module implements the same results in plain SQL.
"""

from tickyield.plans import (
    compaction,
    core,
    daily,
    dashboard,
    exports,
    maintenance,
    order_flow,
    pages,
    positions,
    price_paths,
    quality,
    ranges,
    rebalancing,
    refresh,
    summaries,
    token_graph,
    trends,
    variants,
)

__all__ = [
    "compaction",
    "core",
    "daily",
    "dashboard",
    "exports",
    "maintenance",
    "order_flow",
    "pages",
    "positions",
    "price_paths",
    "quality",
    "ranges",
    "rebalancing",
    "refresh",
    "summaries",
    "token_graph",
    "trends",
    "variants",
]
