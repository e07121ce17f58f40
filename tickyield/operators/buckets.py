"""Aggregate valued swaps into time buckets.

Buckets are built from *totals*: partial aggregates (sums, counts, minima and maxima) that can be merged in any
order. Loads, micro-batches, rollups and sliding windows all merge totals before computing a yield.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickyield.functions.clock import SECONDS_PER_DAY, SECONDS_PER_MINUTE, time_bucket
from tickyield.functions.numbers import is_finite
from tickyield.functions.pool_math import period_yield
from tickyield.functions.sql import agg_exprs, column_exprs, total
from tickyield.schemas import BUCKETS, Schema

DEFAULT_WIDTH_MINUTES = 30

# Symbols are constant within a pool. Grouping by them, rather than aggregating them, lets Spark use
# hash aggregation.
SERIES_KEYS = ("symbol0", "symbol1", "pool")

TOTALS_SCHEMA: Schema = {
    "evt_block_time": "timestamp",
    **dict.fromkeys(SERIES_KEYS, "string"),
    "swap_count": "bigint",
    "fee_usd": "double",
    "reserves_sum": "double",
    "reserves_count": "bigint",
    "low_tick": "int",
    "top_tick": "int",
}

SWAP_AGGREGATES = {
    "swap_count": "count(*)",
    "fee_usd": total("fee_usd"),
    "reserves_sum": "sum(reserves_usd)",
    "reserves_count": "count(reserves_usd)",
    "low_tick": "min(low_tick)",
    "top_tick": "max(top_tick)",
}

ROLLUP_AGGREGATES = {
    **SWAP_AGGREGATES,
    "swap_count": "sum(swap_count)",
    "reserves_sum": "sum(reserves_sum)",
    "reserves_count": "sum(reserves_count)",
}

MEAN_RESERVES = "try_divide(reserves_sum, reserves_count)"

IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in BUCKETS)


def bucket_width_seconds(width_minutes: int) -> int:
    """Convert a bucket width to seconds. It must divide a day evenly, so that buckets align with UTC midnight."""
    if width_minutes < 1 or SECONDS_PER_DAY % (width_minutes * SECONDS_PER_MINUTE):
        raise ValueError(
            f"a bucket width must divide a day; {width_minutes} minutes does not"
        )
    return width_minutes * SECONDS_PER_MINUTE


def aggregate_bucket_totals(
    valued_swaps: DataFrame,
    width_minutes: int = DEFAULT_WIDTH_MINUTES,
    keep: Sequence[str] = (),
    **extra: str,
) -> DataFrame:
    """Aggregate totals per pool and bucket. ``keep`` lists pool attributes to retain; ``extra`` adds aggregates."""
    bucket_start = expr(
        f"{time_bucket(seconds=bucket_width_seconds(width_minutes))} AS evt_block_time"
    )
    return valued_swaps.groupBy(bucket_start, *SERIES_KEYS, *keep).agg(
        *agg_exprs(**SWAP_AGGREGATES, **extra)
    )


def merge_totals(
    totals: DataFrame, keep: Sequence[str] = (), **extra: str
) -> DataFrame:
    """Merge partial aggregates by pool, bucket start time and the ``keep`` columns."""
    return totals.groupBy("evt_block_time", *SERIES_KEYS, *keep).agg(
        *agg_exprs(**ROLLUP_AGGREGATES, **extra)
    )


def with_yield(totals: DataFrame) -> DataFrame:
    """Compute mean reserves and yield from totals. Yield is total fees over the unweighted mean of per-swap reserves."""
    return totals.withColumns(
        column_exprs(
            reserves_usd=MEAN_RESERVES,
            yield_per_dollar=period_yield(reserves_usd=MEAN_RESERVES),
        )
    ).drop("reserves_sum", "reserves_count")


def filter_complete_buckets(totals: DataFrame) -> DataFrame:
    """Compute yields and keep only buckets with no nulls in the published columns."""
    return with_yield(totals).filter(IS_COMPLETE)


def bucket_metrics(
    valued_swaps: DataFrame,
    width_minutes: int = DEFAULT_WIDTH_MINUTES,
    keep: Sequence[str] = (),
    **extra: str,
) -> DataFrame:
    """Return the yield per dollar of active liquidity and the ``swap_count`` for each pool and bucket."""
    return filter_complete_buckets(
        aggregate_bucket_totals(valued_swaps, width_minutes, keep, **extra)
    )


def filter_finite_yields(buckets: DataFrame) -> DataFrame:
    """Keep only buckets with a finite yield, as input for statistics and models."""
    return buckets.filter(is_finite("yield_per_dollar"))
