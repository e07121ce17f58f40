"""Liquidity position metrics: fee income, time in range and divergence loss.

Swaps and positions are both skewed towards the busiest pools, so these jobs avoid joining them directly.
"""

from pyspark.sql import DataFrame, SparkSession

from tickyield.functions import pool_math
from tickyield.functions.clock import MICROS_PER_SECOND, event_day, micros_between
from tickyield.functions.numbers import parse_integer
from tickyield.functions.sql import agg_exprs, column_exprs, total
from tickyield.operators.intervals import UNBOUNDED, aggregate_in_boxes
from tickyield.operators.joins import skewed_join
from tickyield.operators.ordering import (
    get_closing_ticks,
    deduplicate_events,
    with_adjacent_events,
    with_tick_as_of,
)
from tickyield.operators.slicing import compute_swap_slices
from tickyield.operators.ticks import horizon, select_swap_ticks
from tickyield.operators.valuation import filter_known_tokens, join_market
from tickyield.plans.core import read_valued_swaps
from tickyield.registry import job
from tickyield.sources.tables import MARKET_TABLES, Source, read_table, read_tables

# A position's lifetime and tick range define its bounding box for range aggregation.
LIFETIME = {
    "micros_from": "unix_micros(opened_at)",
    "micros_to": f"coalesce(unix_micros(closed_at), {UNBOUNDED})",
}
_TICK_BOUNDS = {"tick_from": "tick_lower", "tick_to": "tick_upper"}


def normalize_positions(positions: DataFrame) -> DataFrame:
    """Lowercase addresses and parse ``liquidity`` as a double, or null if it is not an unsigned integer."""
    return positions.withColumns(
        column_exprs(
            pool="lower(pool)",
            provider="lower(provider)",
            liquidity=parse_integer("liquidity", signed=False),
        )
    )


def compute_fee_income(positions: DataFrame, metrics: DataFrame) -> DataFrame:
    """Compute each position's liquidity-weighted share of the swap fees within its tick range and lifetime."""
    positions = normalize_positions(positions)
    eligible_swaps = metrics.filter(
        "tick IS NOT NULL AND liquidity > 0 AND fee_usd IS NOT NULL"
    )
    swap_points = deduplicate_events(
        eligible_swaps, "tick", "try_divide(fee_usd, liquidity) AS unit_income"
    ).withColumns(column_exprs(micros="unix_micros(evt_block_time)", swap_count="1"))
    position_bounds = positions.withColumns(column_exprs(**LIFETIME, **_TICK_BOUNDS))
    position_totals = aggregate_in_boxes(
        swap_points,
        position_bounds,
        ["position_id"],
        swap_count="sum",
        unit_income="sum",
    )
    return (
        positions.join(position_totals, "position_id", "left")
        .withColumns(
            column_exprs(
                swap_count="coalesce(swap_count, 0)",
                income_usd="liquidity * coalesce(unit_income, 0D)",
            )
        )
        .selectExpr("position_id", "provider", "pool", "swap_count", "income_usd")
    )


@job
def position_fee_income(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each position's fee income in USD.

    Returns one row per position, with income of 0 if it earned no fees and null if its liquidity cannot be parsed.
    Duplicate events are counted once.
    """
    return compute_fee_income(
        read_table(spark, source, "positions"), read_valued_swaps(spark, source)
    )


def compute_time_in_range(positions: DataFrame, swaps: DataFrame) -> DataFrame:
    """Compute how long each position's pool had a known tick and how long that tick was within the position's range.

    Each tick change emits an entry (+1) for the new tick and an exit (-1) for the previous one. The time spent in
    a range before time T is the sum of sign * (T - time) over the range's earlier events, in exact
    microseconds. A position's time in range is that sum at its end minus the sum at its start.
    """
    ticks = select_swap_ticks(swaps)
    tick_changes = (
        with_adjacent_events(
            get_closing_ticks(ticks), compute_swap_slices(ticks), "tick"
        )
        .filter("tick IS DISTINCT FROM previous.tick")
        .selectExpr(
            "pool",
            "evt_block_time",
            "stack(2, tick, 1, previous.tick, -1) AS (tick, sign)",
        )
        .filter("tick IS NOT NULL")
        .withColumns(
            column_exprs(
                micros="unix_micros(evt_block_time)",
                moment="CAST(sign * micros AS decimal(28, 0))",
            )
        )
    )
    lifetimes = (
        normalize_positions(positions)
        .withColumn("horizon", horizon(swaps))
        .withColumns(
            column_exprs(ended_at="greatest(least(closed_at, horizon), opened_at)")
        )
    )
    position_bounds = lifetimes.selectExpr(
        "*",
        "stack(2, unix_micros(ended_at), 1, unix_micros(opened_at), -1) AS (until, side)",
    ).withColumns(
        column_exprs(micros_from=f"{-UNBOUNDED}", micros_to="until", **_TICK_BOUNDS)
    )
    in_range_durations = (
        aggregate_in_boxes(
            tick_changes,
            position_bounds,
            ["position_id", "until", "side"],
            sign="sum",
            moment="sum",
        )
        .groupBy("position_id")
        .agg(*agg_exprs(inside="sum(side * bigint(sign * until - moment))"))
    )
    first_ticks = ticks.groupBy("pool").agg(
        *agg_exprs(first_tick_at="min(evt_block_time)")
    )
    observed_micros = micros_between(
        "greatest(opened_at, coalesce(first_tick_at, ended_at))", "ended_at"
    )
    return (
        skewed_join(lifetimes, first_ticks, ["pool"], "left")
        .join(in_range_durations, "position_id", "left")
        .selectExpr(
            "position_id",
            "pool",
            f"greatest({observed_micros}, 0) / {MICROS_PER_SECOND} AS observed_seconds",
            f"coalesce(inside, 0) / {MICROS_PER_SECOND} AS in_range_seconds",
            "try_divide(in_range_seconds, observed_seconds) AS in_range_share",
        )
    )


@job
def position_time_in_range(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the fraction of each position's lifetime spent in range.

    Only periods with a known pool tick are counted, up to the latest swap across all pools.
    """
    return compute_time_in_range(*read_tables(spark, source, "positions", "swaps"))


def compute_value_vs_hold(
    positions: DataFrame,
    swaps: DataFrame,
    pools: DataFrame,
    tokens: DataFrame,
    prices: DataFrame,
) -> DataFrame:
    """Compare each position's final and initial token holdings, both valued at the prices on its last day."""
    lifetimes = (
        normalize_positions(positions)
        .filter("tick_lower < tick_upper AND liquidity IS NOT NULL")
        .withColumn("horizon", horizon(swaps))
        .withColumns(
            column_exprs(ended_at="greatest(coalesce(closed_at, horizon), opened_at)")
        )
    )
    boundary_events = lifetimes.selectExpr(
        "position_id",
        "pool",
        "stack(2, true, opened_at, false, ended_at) AS (opening, evt_block_time)",
    ).withColumns(column_exprs(evt_seq="xxhash64(position_id, opening)"))
    ticks = select_swap_ticks(swaps)
    boundary_ticks = (
        with_tick_as_of(
            boundary_events,
            ticks,
            compute_swap_slices(
                ticks.unionByName(boundary_events, allowMissingColumns=True)
            ),
        )
        .groupBy("position_id")
        .agg(
            *agg_exprs(
                open_tick="max(if(opening, tick, NULL))",
                end_tick="max(if(opening, NULL, tick))",
            )
        )
        .filter("open_tick IS NOT NULL")
    )
    priced_positions = join_market(
        lifetimes.withColumns(column_exprs(event_day=event_day("ended_at"))),
        pools,
        tokens,
        prices,
    )
    valuation_exprs = column_exprs(
        hold_usd=_holdings_usd("open_tick"),
        position_usd=_holdings_usd("end_tick"),
        value_ratio="try_divide(position_usd, hold_usd)",
    )
    return (
        filter_known_tokens(priced_positions)
        .join(boundary_ticks, "position_id")
        .withColumns(valuation_exprs)
        .selectExpr("position_id", "pool", "open_tick", "end_tick", *valuation_exprs)
    )


def _holdings_usd(tick: str) -> str:
    amount0, amount1 = pool_math.position_amounts(
        "liquidity", "tick_lower", "tick_upper", tick
    )
    return f"{amount0} * token0_price + {amount1} * token1_price"


@job
def position_value_vs_hold(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each position's divergence (impermanent) loss, which its fees must offset.

    A ``value_ratio`` of 0.97 means the position is worth 3% less than holding the initial tokens. Positions that
    are malformed or were opened before their pool's first tick are excluded.
    """
    return compute_value_vs_hold(
        *read_tables(spark, source, "positions", *MARKET_TABLES)
    )


def summarize_provider_performance(
    fee_income: DataFrame, valuations: DataFrame
) -> DataFrame:
    """Aggregate fee income net of divergence loss per provider, over positions that have both metrics."""
    is_valued = "income_usd IS NOT NULL AND hold_usd IS NOT NULL"
    provider_aggs = agg_exprs(
        position_count="count(*)",
        valued_positions=f"count_if({is_valued})",
        winning_positions="count_if(income_usd > hold_usd - position_usd)",
        capital_usd=total("hold_usd", where=is_valued),
        fee_usd=total("income_usd", where=is_valued),
        divergence_loss_usd=total("hold_usd - position_usd", where=is_valued),
        net_return="try_divide(fee_usd - divergence_loss_usd, capital_usd)",
    )
    return (
        fee_income.filter("provider IS NOT NULL")
        .join(valuations, "position_id", "left")
        .groupBy("provider")
        .agg(*provider_aggs)
    )


@job
def provider_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each provider's fee income offset their divergence loss.

    Returns one row per provider. ``capital_usd`` is the value of their initial tokens at the end of each position.
    """
    return summarize_provider_performance(
        position_fee_income(spark, source), position_value_vs_hold(spark, source)
    )
