"""Jobs that analyze each pool's price movement across tick ranges."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tickyield.functions.clock import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    time_bucket,
)
from tickyield.functions.pool_math import exchange_rate
from tickyield.functions.sql import agg_exprs, column_exprs, earliest, latest, total
from tickyield.operators.joins import skewed_join
from tickyield.operators.ordering import (
    deduplicate_events,
    find_runs,
    with_adjacent_events,
)
from tickyield.operators.slicing import Slices, compute_swap_slices
from tickyield.operators.ticks import (
    aggregate_half_hour_ranges,
    horizon,
    select_swap_ticks,
    with_ranges,
)
from tickyield.operators.valuation import normalize_swaps, pools_with_tokens
from tickyield.plans.core import read_valued_swaps
from tickyield.plans.ranges import compute_range_yields
from tickyield.registry import job
from tickyield.sources.tables import Source, read_tables

FORECAST_STEPS = 12


def find_visits(ranged_swaps: DataFrame, slices: Slices) -> DataFrame:
    """Group each pool's consecutive swaps in the same range into visits, with exit time and direction."""
    return find_runs(
        deduplicate_events(ranged_swaps, "low_tick"), slices, "low_tick", swap_count="1"
    ).selectExpr(
        "pool",
        "run_no AS visit_no",
        "low_tick",
        "evt_block_time AS entered_at",
        "next.evt_block_time AS left_at",
        "swap_count",
        "CASE WHEN next.low_tick > low_tick THEN 'up' WHEN next.low_tick < low_tick THEN 'down' END AS exit_side",
    )


@job
def range_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per visit, defined as a run of consecutive swaps in the same tick range.

    Inactivity does not end a visit, and each pool's last visit is open-ended. Events are deduplicated.
    """
    swaps, pools = read_tables(spark, source, "swaps", "pools")
    ticks = select_swap_ticks(swaps)
    return find_visits(with_ranges(ticks, pools), compute_swap_slices(ticks))


def compute_dwell_times(
    ranged_swaps: DataFrame, slices: Slices, end_time: Column, range_yields: DataFrame
) -> DataFrame:
    """Compute the visit count, dwell time and yield per hour of dwell time for each range."""
    dwell_micros = micros_between(
        "evt_block_time", "coalesce(next.evt_block_time, until)"
    )
    visit_count_expr = "count_if(next.low_tick IS DISTINCT FROM low_tick)"
    rate_columns = column_exprs(
        time_share="try_divide(dwell_seconds, sum(dwell_seconds) OVER (PARTITION BY pool))",
        yield_per_hour=f"try_divide(yield_per_dollar, dwell_seconds / {SECONDS_PER_HOUR})",
    )
    return (
        with_adjacent_events(
            deduplicate_events(ranged_swaps, "low_tick"),
            slices,
            "evt_block_time",
            "low_tick",
        )
        .withColumn("until", end_time)
        .groupBy("pool", "low_tick")
        .agg(
            *agg_exprs(
                visit_count=visit_count_expr,
                dwell_seconds=f"sum({dwell_micros}) / {MICROS_PER_SECOND}",
            )
        )
        .join(range_yields, ["pool", "low_tick"], "left")
        .withColumns(rate_columns)
        .selectExpr("pool", "low_tick", "visit_count", "dwell_seconds", *rate_columns)
    )


@job
def range_dwell_time(spark: SparkSession, source: Source) -> DataFrame:
    """Return the dwell time and hourly yield of each visited range.

    Normalizing by dwell time distinguishes ranges that earn quickly from ranges that were simply active for longer.
    Each pool's last visit ends at the latest swap timestamp across all pools.
    """
    swaps, pools = read_tables(spark, source, "swaps", "pools")
    ticks = select_swap_ticks(swaps)
    range_yields = compute_range_yields(read_valued_swaps(spark, source))
    return compute_dwell_times(
        with_ranges(ticks, pools),
        compute_swap_slices(ticks),
        horizon(swaps),
        range_yields,
    )


def forecast_occupancy(
    half_hour_ranges: DataFrame, steps: int = FORECAST_STEPS
) -> DataFrame:
    """Forecast range probabilities after ``steps`` traded half hours, using a Markov chain of past closing ranges.

    A pool has at most one transition per half hour, so the length of its history bounds the chain's size. Each chain
    is therefore collected into one row, as incoming transitions per state, and iterated without further shuffles.
    """
    state_expr = "struct(low_tick, dense_rank() OVER (PARTITION BY pool ORDER BY low_tick) - 1 AS id)"
    closes = (
        half_hour_ranges.withColumns(column_exprs(state=state_expr))
        .withColumns(
            column_exprs(
                successor="lead(state) OVER (PARTITION BY pool ORDER BY evt_block_time)"
            )
        )
        .withColumns(
            column_exprs(
                departures="count(successor) OVER (PARTITION BY pool, low_tick)"
            )
        )
    )
    # Add a self-transition for every close so that all states are included. Its probability is 0, unless
    # the state has no outgoing transitions, in which case it is absorbing.
    transitions = closes.selectExpr(
        "pool",
        "state.id AS origin",
        "if(successor IS NULL, low_tick, NULL) AS start_tick",
        """inline(array(struct(successor AS target, try_divide(1D, departures) AS chance),
                        struct(state AS target, double(departures = 0) AS chance)))""",
    ).filter("target IS NOT NULL")
    chains = (
        transitions.groupBy("pool", "target", "origin")
        .agg(*agg_exprs(chance="sum(chance)", start_tick="max(start_tick)"))
        .groupBy("pool", "target")
        .agg(
            *agg_exprs(
                incoming="sort_array(collect_list(struct(origin, chance)))",
                start_tick="max(start_tick)",
            )
        )
        .groupBy("pool")
        .agg(
            *agg_exprs(
                states="sort_array(collect_list(struct(target.low_tick, incoming)))",
                start_tick="max(start_tick)",
            )
        )
    )
    probabilities = f"""aggregate(
        array_repeat(0, {steps}),
        transform(states, state -> double(state.low_tick = start_tick)),
        (odds, step) -> transform(states, state ->
            aggregate(state.incoming, 0D, (so_far, move) -> so_far + odds[move.origin] * move.chance)))"""
    outcomes = f"zip_with(states, {probabilities}, (state, odds) -> struct(state.low_tick AS low_tick, odds AS probability))"
    return (
        chains.selectExpr("pool", "start_tick", f"inline({outcomes})")
        .filter("probability > 0")
        .selectExpr("pool", "low_tick", "start_tick", "probability")
    )


@job
def range_occupancy_forecast(
    spark: SparkSession, source: Source, steps: int = FORECAST_STEPS
) -> DataFrame:
    """Forecast each pool's active range ``steps`` traded half hours ahead.

    Returns one row per reachable range with its probability, assuming that historical transition probabilities hold.
    """
    swaps, pools = read_tables(spark, source, "swaps", "pools")
    return forecast_occupancy(aggregate_half_hour_ranges(swaps, pools), steps)


def build_candles(swaps: DataFrame, pools: DataFrame, tokens: DataFrame) -> DataFrame:
    """Build half-hour OHLC candles for each pool, in decimal-adjusted token1 per token0.

    Ticks are aggregated first, so the join with pools and tokens runs on candles instead of individual swaps.
    """
    ohlc_aggs = {
        "open": earliest("tick"),
        "high": "max(tick)",
        "low": "min(tick)",
        "close": latest("tick"),
    }
    tick_candles = (
        deduplicate_events(
            normalize_swaps(swaps).filter("tick IS NOT NULL"), "tick", "amount0"
        )
        .groupBy("pool", expr(f"{time_bucket()} AS evt_block_time"))
        .agg(*agg_exprs(**ohlc_aggs, swap_count="count(*)", size=total("abs(amount0)")))
    )
    rate_exprs = (f"{exchange_rate(name)} AS {name}_rate" for name in ohlc_aggs)
    return skewed_join(
        tick_candles, pools_with_tokens(pools, tokens), ["pool"]
    ).selectExpr(
        "pool",
        "evt_block_time",
        *rate_exprs,
        "close AS close_tick",
        "swap_count",
        "size / unit0 AS volume0",
    )


@job
def price_candles(spark: SparkSession, source: Source) -> DataFrame:
    """Return half-hour price candles derived from pool ticks.

    Candles do not depend on USD prices, so they are available even when yield is not. Events are deduplicated, and
    ``volume0`` is in decimal-adjusted token0.
    """
    return build_candles(*read_tables(spark, source, "swaps", "pools", "tokens"))
