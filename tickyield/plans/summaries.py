"""Compact summaries of large swap datasets: quantiles, distinct counts, heavy hitters and samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tickyield.functions.clock import event_day
from tickyield.functions.pool_math import low_tick
from tickyield.functions.sql import agg_exprs, column_exprs
from tickyield.operators.ordering import deduplicate_events
from tickyield.operators.ticks import select_swap_ticks, select_tick_spacings
from tickyield.operators.valuation import SWAP_POOL
from tickyield.plans.core import read_valued_swaps
from tickyield.registry import job
from tickyield.sources.store import DailyTable
from tickyield.sources.tables import Source, read_table, read_tables
from tickyield.workspace import generate_unique_path

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# A sketch has at most 2^14 one-byte registers, for a standard error of 0.8%.
SKETCH_BITS = 14
SENDER_SKETCHES = {"pool": "string", "swap_count": "bigint", "senders": "binary"}

HEAVY_HITTER_DIVISOR = 1_000
SAMPLE_SIZE = 200


def estimate_yield_quantiles(metrics: DataFrame) -> DataFrame:
    """Estimate each pool's median, 90th and 99th percentile of per-swap yield using mergeable sketches."""
    quantiles = f"approx_percentile(yield_per_dollar, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    return (
        metrics.groupBy("pool")
        .agg(*agg_exprs(swap_count="count(yield_per_dollar)", quantiles=quantiles))
        .filter("swap_count > 0")
        .selectExpr(
            "pool",
            "swap_count",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )


@job
def approx_yield_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate per-swap yield percentiles for each pool, to show the spread that a mean hides.

    The three percentiles are approximate, with a rank error well under 0.5%; the swap count is exact.
    """
    return estimate_yield_quantiles(read_valued_swaps(spark, source))


def sketch_senders(swaps: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the senders for each pool and day."""
    sender_hash = "if(sender IS NULL, NULL, xxhash64(lower(sender)))"
    return swaps.groupBy(
        expr(f"{SWAP_POOL} AS pool"), expr(f"{event_day()} AS event_day")
    ).agg(
        *agg_exprs(
            swap_count="count(*)",
            senders=f"hll_sketch_agg({sender_hash}, {SKETCH_BITS})",
        )
    )


def estimate_senders(sketches: DataFrame) -> DataFrame:
    """Estimate distinct senders per day and per trailing week using only the daily sketches."""
    week_window = "PARTITION BY pool ORDER BY unix_date(event_day) RANGE BETWEEN 6 PRECEDING AND CURRENT ROW"
    return sketches.selectExpr(
        "pool",
        "event_day",
        "swap_count",
        "hll_sketch_estimate(senders) AS day_senders",
        f"hll_sketch_estimate(hll_union_agg(senders) OVER ({week_window})) AS week_senders",
    )


@job
def approx_distinct_senders(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate each pool's distinct senders per day and over the trailing seven days.

    One small sketch is stored per pool and day. Longer periods are computed by merging sketches, without
    rescanning the swaps. Estimates are typically within 1%.
    """
    table = DailyTable(
        spark, output or generate_unique_path(spark, "sender-sketches"), SENDER_SKETCHES
    )
    table.overwrite(sketch_senders(read_table(spark, source, "swaps")))
    return estimate_senders(table.read())


def find_busiest_ranges(
    swaps: DataFrame, pools: DataFrame, divisor: int = HEAVY_HITTER_DIVISOR
) -> DataFrame:
    """Return the tick ranges that account for at least ``1 / divisor`` of all swaps.

    Partial aggregation before the shuffle already leaves one row per tick and task, so no sketch is needed and
    the counts are exact.
    """
    tick_counts = (
        select_swap_ticks(swaps)
        .groupBy("pool", "tick")
        .count()
        .join(select_tick_spacings(pools), "pool")
    )
    range_counts = tick_counts.groupBy("pool", expr(f"{low_tick()} AS low_tick")).agg(
        *agg_exprs(estimated_swaps="sum(count)")
    )
    total_swaps = range_counts.selectExpr("sum(estimated_swaps)").scalar()
    return range_counts.withColumn("total_swaps", total_swaps).filter(
        f"estimated_swaps * {divisor} >= total_swaps"
    )


@job
def approx_busiest_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Find heavy hitters: tick ranges with at least 0.1% of all swaps.

    Swaps are not deduplicated. Every pool with a tick spacing is included, even if its tokens are unknown.
    """
    return find_busiest_ranges(*read_tables(spark, source, "swaps", "pools"))


def sample_swaps(
    metrics: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``size`` priced swaps per pool, with weights that sum to its priced swap count.

    Selecting the lowest event id hashes makes the sample independent of row order. Spark applies the limit
    within each task before the shuffle.
    """
    events = deduplicate_events(metrics.filter("fee_usd IS NOT NULL"), "fee_usd")
    hash_rank = f"row_number() OVER (PARTITION BY pool ORDER BY xxhash64({seed}, evt_seq), evt_seq)"
    weights = events.groupBy("pool").agg(
        *agg_exprs(sample_weight=f"count(*) / least(count(*), {size})")
    )
    return (
        events.withColumns(column_exprs(draw=hash_rank))
        .filter(f"draw <= {size}")
        .join(weights, "pool")
        .selectExpr("evt_seq", "pool", "evt_block_time", "fee_usd", "sample_weight")
    )


@job
def swap_scatter_sample(
    spark: SparkSession, source: Source, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Return a representative sample of each pool's swaps for plotting.

    Sampling is deterministic and uniform over a pool's priced events. Use ``sample_weight`` to estimate
    population totals.
    """
    return sample_swaps(read_valued_swaps(spark, source), size, seed)
