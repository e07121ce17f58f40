"""Tick history per pool, for computations that need neither token metadata nor dollar prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tickyield.functions.clock import time_bucket
from tickyield.functions.pool_math import low_tick
from tickyield.functions.sql import agg_exprs, column_exprs, latest
from tickyield.operators.joins import salted_join
from tickyield.operators.valuation import SWAP_POOL


def select_swap_ticks(swaps: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the post-swap tick of every swap that has one, including swaps in unknown pools."""
    with_tick_df = swaps.filter("tick IS NOT NULL")
    return with_tick_df.selectExpr(
        f"{SWAP_POOL} AS pool", "evt_block_time", "evt_seq", "tick", *extra_cols
    )


def aggregate_half_hour_ticks(swaps: DataFrame) -> DataFrame:
    """Return the closing ``tick``, ``min_tick``, ``max_tick`` and ``swap_count`` per pool and half hour with swaps."""
    aggregations = agg_exprs(
        tick=latest("tick"),
        min_tick="min(tick)",
        max_tick="max(tick)",
        swap_count="count(*)",
    )
    return (
        select_swap_ticks(swaps)
        .groupBy("pool", expr(f"{time_bucket()} AS evt_block_time"))
        .agg(*aggregations)
    )


def select_tick_spacings(pools: DataFrame) -> DataFrame:
    """Select pools with a positive ``tick_spacing``, which is required to define tick ranges."""
    return pools.filter("tick_spacing > 0").selectExpr(
        "lower(pool) AS pool", "tick_spacing"
    )


def with_ranges(ticks: DataFrame, pools: DataFrame) -> DataFrame:
    """Add ``tick_spacing`` and ``low_tick`` to :func:`select_swap_ticks` rows, dropping those without a range."""
    return salted_join(
        ticks, select_tick_spacings(pools), ["pool"], salt=["evt_seq"]
    ).withColumns(column_exprs(low_tick=low_tick()))


def aggregate_half_hour_ranges(swaps: DataFrame, pools: DataFrame) -> DataFrame:
    """Return :func:`aggregate_half_hour_ticks` rows that have a range, with ``tick_spacing`` and the closing ``low_tick``."""
    return (
        aggregate_half_hour_ticks(swaps)
        .join(select_tick_spacings(pools), "pool")
        .withColumns(column_exprs(low_tick=low_tick()))
    )


def horizon(swaps: DataFrame) -> Column:
    """Return the latest swap time across all pools. Each pool's last known state is assumed to hold until then."""
    return swaps.selectExpr("max(evt_block_time)").scalar()
