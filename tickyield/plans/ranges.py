"""Jobs that rank tick ranges by yield and allocate capital across them.

Windows are partitioned by pool with one row per range, so the number of possible ticks bounds their size at any volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickyield.functions.clock import week_start
from tickyield.functions.pool_math import low_tick
from tickyield.functions.sql import agg_exprs, bounded_mean, column_exprs, latest, total
from tickyield.operators.intervals import sum_over_ranges
from tickyield.operators.ordering import deduplicate_events, with_adjacent_events
from tickyield.operators.ranking import with_running_sums
from tickyield.operators.slicing import Slices, compute_slices
from tickyield.operators.ticks import select_swap_ticks
from tickyield.plans.core import read_sliced_swaps, read_valued_swaps
from tickyield.registry import job
from tickyield.sources.tables import Source, read_table
from tickyield.workspace import materialize

BAND_WIDTHS = (3, 10, 30)
BAND_TIE_TOLERANCE = 1e-9
DEFAULT_BUDGET_USD = 1_000_000.0

# Ranges with lower reserves are too illiquid to receive an allocation.
MIN_RESERVES_USD = 1_000.0


def compute_range_yields(swap_metrics: DataFrame, *period_columns: str) -> DataFrame:
    """Compute fees, mean reserves and yield for each range with positive reserves, optionally per period."""
    return (
        swap_metrics.filter("low_tick IS NOT NULL")
        .groupBy("pool", *period_columns, "low_tick", "top_tick")
        .agg(
            *agg_exprs(
                swap_count="count(*)",
                fee_usd=total("fee_usd"),
                reserves_usd="avg(reserves_usd)",
            )
        )
        .filter("reserves_usd > 0")
        .withColumns(column_exprs(yield_per_dollar="try_divide(fee_usd, reserves_usd)"))
    )


@job
def range_yield_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the tick ranges within each pool by descending yield.

    Returns one row per range with positive reserves, aggregated over the full history. Equal yields share a rank.
    """
    rank_expr = "dense_rank() OVER (PARTITION BY pool ORDER BY yield_per_dollar DESC)"
    return compute_range_yields(read_valued_swaps(spark, source)).withColumns(
        column_exprs(yield_rank=rank_expr)
    )


def filter_above_average(range_yields: DataFrame) -> DataFrame:
    """Return ranges whose yield exceeds their pool's mean, with their lift. The pool mean must be positive."""
    pool_mean = bounded_mean("yield_per_dollar", "PARTITION BY pool")
    lift_columns = column_exprs(
        pool_mean_yield=pool_mean,
        lift=f"try_divide(yield_per_dollar, {pool_mean})",
        range_count="count(*) OVER (PARTITION BY pool)",
    )
    ranges_with_lift = range_yields.drop("swap_count").withColumns(lift_columns)
    return ranges_with_lift.filter(
        "pool_mean_yield > 0 AND yield_per_dollar > pool_mean_yield"
    )


@job
def above_average_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ranges whose yield per dollar is above their pool's average.

    ``lift`` is the ratio of a range's yield to that average. Pools are evaluated independently.
    """
    return filter_above_average(compute_range_yields(read_valued_swaps(spark, source)))


def compute_pocket_persistence(swap_metrics: DataFrame) -> DataFrame:
    """Compare the mean yield of the previous week's above-average ranges with the rest, per pool and week.

    Ranges that were not revisited count as zero yield. Weeks in which the pool had no yield are omitted.
    """
    range_window = "OVER (PARTITION BY pool, low_tick ORDER BY week)"
    pool_window = "PARTITION BY pool ORDER BY week"
    weekly_aggs = agg_exprs(
        pocket_count="count_if(pocket)",
        revisited_pockets="count_if(pocket AND later IS NOT NULL)",
        pocket_yield="avg(coalesce(later, 0D)) FILTER (WHERE pocket)",
        other_yield="avg(coalesce(later, 0D)) FILTER (WHERE NOT pocket)",
        lift="try_divide(pocket_yield, other_yield)",
    )
    return (
        compute_range_yields(
            swap_metrics.withColumns(column_exprs(week=week_start("event_day"))), "week"
        )
        .withColumns(
            column_exprs(
                later=f"if(lead(week) {range_window} = week + 7, lead(yield_per_dollar) {range_window}, NULL)"
            )
        )
        .withColumns(
            column_exprs(
                pocket=f"yield_per_dollar > {bounded_mean('yield_per_dollar', 'PARTITION BY pool, week')}"
            )
        )
        .groupBy("pool", "week")
        .agg(*weekly_aggs)
        .withColumns(
            column_exprs(
                week=f"if(lead(week) OVER ({pool_window}) = week + 7, week + 7, NULL)"
            )
        )
        .filter("week IS NOT NULL AND pocket_count > 0")
    )


@job
def pocket_persistence(spark: SparkSession, source: Source) -> DataFrame:
    """Measure whether one week's above-average ranges ("pockets") continue to outperform the next week.

    Past yield is a useful predictor only where ``lift`` stays above 1. Rows are keyed by pool and the later week.
    """
    return compute_pocket_persistence(read_valued_swaps(spark, source))


def merge_adjacent_ranges(range_yields: DataFrame, ticks: DataFrame) -> DataFrame:
    """Merge adjacent ranges into bands, setting ``is_active`` on the band that contains the pool's latest tick."""
    band_id_expr = "low_tick div tick_spacing - row_number() OVER (PARTITION BY pool ORDER BY low_tick)"
    band_aggs = agg_exprs(
        low_tick="min(low_tick)",
        top_tick="max(top_tick)",
        range_count="count(*)",
        fee_usd="sum(fee_usd)",
        reserves_usd="sum(reserves_usd)",
        yield_per_dollar="sum(fee_usd) / sum(reserves_usd)",
    )
    return (
        range_yields.withColumns(column_exprs(tick_spacing="top_tick - low_tick"))
        .withColumns(column_exprs(chain=band_id_expr))
        .groupBy("pool", "tick_spacing", "chain")
        .agg(*band_aggs)
        .join(ticks.groupBy("pool").agg(*agg_exprs(tick=latest("tick"))), "pool")
        .withColumns(
            column_exprs(is_active=f"{low_tick()} BETWEEN low_tick AND top_tick - 1")
        )
        .drop("tick_spacing", "chain", "tick")
    )


@job
def high_yield_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Merge above-average ranges into contiguous bands, since liquidity positions span contiguous ticks.

    Returns one row per band. At most one band per pool ``is_active``, meaning that it contains the current price.
    """
    return merge_adjacent_ranges(
        above_average_ranges(spark, source),
        select_swap_ticks(read_table(spark, source, "swaps")),
    )


def find_best_bands(
    range_yields: DataFrame, widths: Sequence[int] = BAND_WIDTHS
) -> DataFrame:
    """Find the band with the highest equal-weighted yield per pool and width, breaking ties by lowest tick."""

    def build_candidate_expr(width: int) -> str:
        band_window = f"OVER (PARTITION BY pool ORDER BY range_no RANGE BETWEEN CURRENT ROW AND {width - 1} FOLLOWING)"
        return f"""struct({width} AS band_width, count(*) {band_window} AS traded_ranges,
                          sum(yield_per_dollar) {band_window} / {width} AS band_yield)"""

    return (
        range_yields.withColumns(
            column_exprs(range_no="low_tick div (top_tick - low_tick)")
        )
        .withColumns(
            column_exprs(
                candidates=f"array({', '.join(map(build_candidate_expr, widths))})"
            )
        )
        .selectExpr("pool", "low_tick", "top_tick", "inline(candidates)")
        .withColumns(
            column_exprs(highest="max(band_yield) OVER (PARTITION BY pool, band_width)")
        )
        .filter(f"band_yield >= highest - {BAND_TIE_TOLERANCE} * abs(highest)")
        .withColumns(
            column_exprs(lowest="min(low_tick) OVER (PARTITION BY pool, band_width)")
        )
        .filter("low_tick = lowest")
        .withColumns(
            column_exprs(top_tick="low_tick + band_width * (top_tick - low_tick)")
        )
        .selectExpr(
            "pool", "band_width", "low_tick", "top_tick", "traded_ranges", "band_yield"
        )
    )


@job
def best_band_per_pool(spark: SparkSession, source: Source) -> DataFrame:
    """Return the bands of 3, 10 and 30 ranges with the highest historical yield in each pool.

    Ranges without trades earn nothing but still receive an equal share of capital, so gaps lower a band's yield.
    """
    return find_best_bands(compute_range_yields(read_valued_swaps(spark, source)))


def split_fees_over_ranges(swap_metrics: DataFrame, slices: Slices) -> DataFrame:
    """Compute fees per range, prorating each swap's fee over the ticks crossed since the previous swap.

    Each move is split into its first range, its last range, and the full ranges in between, which get equal shares.
    """
    events = deduplicate_events(
        swap_metrics.filter("low_tick IS NOT NULL"),
        "tick_spacing",
        "tick",
        "low_tick",
        "fee_usd",
    )
    # Treat a swap with no tick change as a one-tick move within its own range.
    move_bounds = column_exprs(
        bottom="if(previous.tick <> tick, least(previous.tick, tick), low_tick)",
        top="if(previous.tick <> tick, greatest(previous.tick, tick), low_tick + 1)",
        first_no="floor(bottom / tick_spacing)",
        last_no="floor((top - 1) / tick_spacing)",
    )
    segments_expr = """array(
        struct(first_no AS start, first_no + 1 AS stop, least(top, (first_no + 1) * tick_spacing) - bottom AS ticks),
        struct(first_no + 1 AS start, last_no AS stop, bigint(tick_spacing) AS ticks),
        struct(greatest(last_no, first_no + 1) AS start, last_no + 1 AS stop, top - last_no * tick_spacing AS ticks))"""
    intervals = (
        with_adjacent_events(events, slices, "tick")
        .filter("fee_usd > 0")
        .withColumns(move_bounds)
        .selectExpr("*", f"inline({segments_expr})")
        .withColumns(
            column_exprs(fee_usd="fee_usd * ticks / (top - bottom)", swap_count="1")
        )
    )
    return (
        sum_over_ranges(intervals, ["pool", "tick_spacing"], ["fee_usd", "swap_count"])
        .withColumns(
            column_exprs(
                low_tick="int(range_no * tick_spacing)",
                top_tick="low_tick + tick_spacing",
            )
        )
        .selectExpr("pool", "low_tick", "top_tick", "fee_usd", "swap_count")
    )


@job
def crossed_range_fee_split(spark: SparkSession, source: Source) -> DataFrame:
    """Return fees per range, with each swap's fee prorated over all the ranges it crossed.

    This removes the bias from attributing a large swap's entire fee to its final range. Events are deduplicated,
    and the prorated fees sum to each pool's total.
    """
    return split_fees_over_ranges(*read_sliced_swaps(spark, source))


def compute_depth_profile(swap_metrics: DataFrame) -> DataFrame:
    """Compute each range's latest observed liquidity, with its offset and depth relative to the current range."""
    return (
        swap_metrics.filter("low_tick IS NOT NULL AND liquidity IS NOT NULL")
        .groupBy("pool", "tick_spacing", "low_tick")
        .agg(
            *agg_exprs(
                seen="max(struct(evt_block_time, evt_seq, low_tick, liquidity, reserves_usd))"
            )
        )
        .withColumns(column_exprs(now="max(seen) OVER (PARTITION BY pool)"))
        .selectExpr(
            "pool",
            "low_tick",
            "int((low_tick - now.low_tick) div tick_spacing) AS range_offset",
            "seen.evt_block_time AS observed_at",
            "seen.liquidity",
            "seen.reserves_usd",
            "try_divide(seen.liquidity, now.liquidity) AS relative_depth",
        )
    )


@job
def liquidity_depth_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Report each range's liquidity depth at its last visit, relative to the pool's current range.

    Returns one row per visited range. New capital earns the largest fee share in low-liquidity ranges near the price.
    """
    return compute_depth_profile(read_valued_swaps(spark, source))


def allocate_budget(
    range_yields: DataFrame,
    budget_usd: float = DEFAULT_BUDGET_USD,
    min_reserves_usd: float = MIN_RESERVES_USD,
) -> DataFrame:
    """Allocate a budget across ranges to maximize income, where x dollars earn fee * x / (reserves + x).

    Uses the water-filling algorithm. At water level w, a range receives ``max(0, slope * (w - threshold))``, with
    slope = sqrt(fee * reserves) and threshold = sqrt(reserves / fee). Running sums give the cost of raising
    the level to each threshold, so the level that exhausts the budget is found without iterating. The level is
    stored as the last funded threshold plus an offset (``rise``) to preserve precision with very large reserves.
    """
    if budget_usd <= 0:
        raise ValueError(f"the budget must be positive, not {budget_usd}")
    candidates = materialize(
        range_yields.filter(
            f"fee_usd > 0 AND reserves_usd >= {min_reserves_usd}"
        ).withColumns(
            column_exprs(
                slope="sqrt(fee_usd) * sqrt(reserves_usd)",
                threshold="sqrt(reserves_usd / fee_usd)",
            )
        )
    )
    threshold_totals = candidates.groupBy("threshold").agg(
        *agg_exprs(slope="sum(slope)", reserves="sum(reserves_usd)")
    )
    sliced_totals = compute_slices(candidates, "threshold").number(threshold_totals)
    water_level = (
        with_running_sums(
            sliced_totals, [], "threshold", slope="slope", reserves="reserves"
        )
        .withColumns(
            column_exprs(
                unspent=f"{budget_usd} - (threshold * slope_before - reserves_before)"
            )
        )
        .filter("unspent > 0")
        .selectExpr("max(struct(threshold, unspent / (slope_before + slope) AS rise))")
    )
    allocation_columns = column_exprs(
        allocation_usd="if(threshold <= level.threshold, slope * (level.threshold - threshold + level.rise), 0D)",
        income_usd="fee_usd * allocation_usd / (reserves_usd + allocation_usd)",
    )
    allocations = candidates.withColumn("level", water_level.scalar()).withColumns(
        allocation_columns
    )
    return allocations.selectExpr(
        "pool", "low_tick", "fee_usd", "reserves_usd", *allocation_columns
    )


@job
def capital_allocation(
    spark: SparkSession, source: Source, budget_usd: float = DEFAULT_BUDGET_USD
) -> DataFrame:
    """Compute the historically optimal allocation of a fixed budget across all pools.

    Adding capital to a range dilutes its yield, so the budget is not simply assigned to the top range. Returns one
    row per fee-earning range that meets the minimum reserves, with an allocation of 0 if it is not worth funding.
    """
    return allocate_budget(
        compute_range_yields(read_valued_swaps(spark, source)), budget_usd
    )
