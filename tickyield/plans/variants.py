"""Yield variants with alternative tick boundary rules, bucket widths, liquidity timing and price imputation."""

from collections.abc import Sequence
from math import gcd

from pyspark.sql import DataFrame, SparkSession

from tickyield.functions.clock import (
    SECONDS_PER_HALF_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    micros_between,
    period_index,
    time_bucket,
)
from tickyield.functions.pool_math import swap_yield
from tickyield.functions.sql import agg_exprs, column_exprs
from tickyield.operators import buckets
from tickyield.operators.joins import LookupTable
from tickyield.operators.ordering import deduplicate_events, with_adjacent_events
from tickyield.operators.prices import forward_fill_prices
from tickyield.operators.slicing import Slices
from tickyield.operators.valuation import (
    SIDES,
    filter_known_tokens,
    join_market,
    normalize_swaps,
    price_lookup,
    with_reserves,
    with_swap_metrics,
)
from tickyield.plans.core import read_buckets, read_sliced_swaps, read_valued_swaps
from tickyield.registry import job
from tickyield.schemas import BUCKETS
from tickyield.sources.tables import MARKET_TABLES, Source, read_tables

BUCKET_WIDTHS_MINUTES = (5, 30, 240, 1440)
MAX_FORWARD_FILL_DAYS = 7


def compare_boundary_rules(metrics: DataFrame) -> DataFrame:
    """Revalue swaps under the ``floor`` rule, keeping the default yield and flagging changed ranges as ``moved``."""
    baseline = metrics.withColumns(
        column_exprs(default_yield="yield_per_dollar", default_low_tick="low_tick")
    )
    metric_columns = (
        "low_tick",
        "top_tick",
        "token0_reserve",
        "token1_reserve",
        "fee_usd",
        "reserves_usd",
    )
    return (
        with_swap_metrics(baseline, boundary="floor")
        .withColumns(column_exprs(moved="low_tick IS DISTINCT FROM default_low_tick"))
        .selectExpr(
            "evt_seq",
            "pool",
            "tick",
            *metric_columns,
            "yield_per_dollar",
            "default_yield",
            "moved",
        )
    )


@job
def floor_boundary_swaps(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the default boundary rule with always rounding ticks down to their range.

    Returns one row per ingested swap with its floor-rule metrics and its default yield. Only negative ticks exactly
    on a boundary are flagged as ``moved``.
    """
    return compare_boundary_rules(read_valued_swaps(spark, source))


def aggregate_multi_width_buckets(
    metrics: DataFrame, widths_minutes: Sequence[int] = BUCKET_WIDTHS_MINUTES
) -> DataFrame:
    """Aggregate swaps once, then merge the partial aggregates into buckets of each width."""
    widths_sql = ", ".join(
        str(buckets.bucket_width_seconds(width))
        for width in sorted(set(widths_minutes))
    )
    totals = (
        buckets.aggregate_bucket_totals(metrics, gcd(*widths_minutes))
        .selectExpr("*", f"explode(array({widths_sql})) AS width")
        .withColumns(column_exprs(evt_block_time=time_bucket(seconds="width")))
    )
    return buckets.filter_complete_buckets(
        buckets.merge_totals(totals, keep=["width"])
    ).selectExpr(
        f"int(width / {SECONDS_PER_MINUTE}) AS width_minutes", *BUCKETS, "swap_count"
    )


@job
def multi_width_buckets(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate swaps into 5-minute, 30-minute, 4-hour and daily buckets for zoomable charts.

    Each width matches a direct aggregation of the swaps, rather than an average of narrower buckets' averages.
    """
    return aggregate_multi_width_buckets(read_valued_swaps(spark, source))


def fill_idle_buckets(series: DataFrame) -> DataFrame:
    """Fill gaps in each pool's half-hour series with zero fees, zero yield and forward-filled reserves."""
    bucket_index = period_index("evt_block_time", SECONDS_PER_HALF_HOUR)
    buckets_to_next = f"lead({bucket_index}) OVER (PARTITION BY pool ORDER BY evt_block_time) - {bucket_index}"
    return (
        series.withColumns(column_exprs(gap=f"int(coalesce({buckets_to_next}, 1)) - 1"))
        .selectExpr("*", "explode(sequence(0, gap)) AS idle_buckets")
        .selectExpr(
            "pool",
            f"timestamp_seconds(({bucket_index} + idle_buckets) * {SECONDS_PER_HALF_HOUR}) AS evt_block_time",
            "if(idle_buckets = 0, fee_usd, 0D) AS fee_usd",
            "reserves_usd",
            "low_tick",
            "top_tick",
            "if(idle_buckets = 0, yield_per_dollar, 0D) AS yield_per_dollar",
            "idle_buckets",
        )
    )


@job
def dense_bucket_grid(spark: SparkSession, source: Source) -> DataFrame:
    """Build gap-filled half-hour series for tools that need evenly spaced points.

    ``idle_buckets`` is 0 for an observed bucket and otherwise counts the half hours since the last observed one.
    """
    return fill_idle_buckets(read_buckets(spark, source))


def compute_ex_ante_yield(metrics: DataFrame, slices: Slices) -> DataFrame:
    """Divide each swap's fee by the reserves after the pool's previous swap, valued at current prices."""
    valuation_columns = (
        "tick_spacing",
        "unit0",
        "unit1",
        "token0_price",
        "token1_price",
    )
    events = deduplicate_events(
        metrics, "tick", "liquidity", "fee_usd", "yield_per_dollar", *valuation_columns
    )
    prior_state = with_adjacent_events(events, slices, "tick", "liquidity").withColumns(
        column_exprs(tick="previous.tick", liquidity="previous.liquidity")
    )
    return with_reserves(prior_state).selectExpr(
        "evt_seq",
        "pool",
        "evt_block_time",
        "tick AS prior_tick",
        "liquidity AS prior_liquidity",
        "reserves_usd AS prior_reserves_usd",
        "fee_usd",
        "yield_per_dollar",
        f"{swap_yield()} AS ex_ante_yield",
    )


@job
def ex_ante_swap_yield(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each swap's yield on pre-swap rather than post-swap liquidity.

    Returns one row per event with both yields. A pool's first swap has no known prior state, so its prior metrics
    are null.
    """
    return compute_ex_ante_yield(*read_sliced_swaps(spark, source))


def compute_time_weighted_buckets(metrics: DataFrame, slices: Slices) -> DataFrame:
    """Divide each published bucket's fees by its time-weighted average reserves.

    A block's closing reserves apply until the next block with non-null reserves or the end of the bucket. The first
    such block in a bucket also covers the time before it, using the reserves carried over from an earlier bucket.
    """
    closing_reserves = "max_by(reserves_usd, if(reserves_usd IS NULL, NULL, evt_seq))"
    blocks = metrics.groupBy("evt_block_time", *buckets.SERIES_KEYS).agg(
        *agg_exprs(
            **buckets.SWAP_AGGREGATES,
            evt_seq="max(evt_seq)",
            closing=closing_reserves,
            valued="count(reserves_usd) > 0",
        )
    )
    micros_to_next = micros_between("evt_block_time", "next.evt_block_time")
    duration_exprs = column_exprs(
        elapsed=micros_between(time_bucket(), "evt_block_time"),
        held=f"if(valued, least({micros_to_next}, {SECONDS_PER_HALF_HOUR * MICROS_PER_SECOND} - elapsed), NULL)",
        inherited=f"if(previous.evt_block_time < {time_bucket()}, elapsed, 0)",
    )
    blocks_with_durations = (
        with_adjacent_events(
            blocks, slices, "evt_block_time", "closing", series="pool, valued"
        )
        .withColumns(duration_exprs)
        .withColumns(column_exprs(evt_block_time=time_bucket()))
    )
    totals = buckets.merge_totals(
        blocks_with_durations,
        covered="sum(held + inherited)",
        area="sum(closing * held + coalesce(previous.closing, 0) * inherited)",
    )
    return buckets.filter_complete_buckets(totals).selectExpr(
        "pool",
        "evt_block_time",
        "fee_usd",
        f"covered / {MICROS_PER_SECOND} AS covered_seconds",
        "area / covered AS weighted_reserves_usd",
        f"{swap_yield(reserves_usd='weighted_reserves_usd')} AS weighted_yield",
    )


@job
def time_weighted_bucket_yield(spark: SparkSession, source: Source) -> DataFrame:
    """Compute half-hour yields on time-weighted average reserves.

    A burst of swaps in one block can dominate a simple mean but has almost no weight here. Returns one row per
    published bucket.
    """
    return compute_time_weighted_buckets(*read_sliced_swaps(spark, source))


def value_with_filled_prices(
    swaps: DataFrame,
    pools: DataFrame,
    tokens: DataFrame,
    prices: DataFrame,
    stablecoins: DataFrame,
    max_fill_days: int = MAX_FORWARD_FILL_DAYS,
) -> DataFrame:
    """Value swaps, imputing missing prices with one dollar for stablecoins and a forward fill for other tokens.

    ``filled`` flags the swaps that use an imputed price.
    """
    forward_filled = forward_fill_prices(prices, max_fill_days)
    pegs = stablecoins.selectExpr("lower(contract_address)", "1D").distinct()
    fallback_lookups = [
        LookupTable(pegs.toDF(f"token{side}", f"token{side}_peg"), [f"token{side}"])
        for side in SIDES
    ]
    fallback_lookups += [
        price_lookup(forward_filled, side, "carried") for side in SIDES
    ]
    enriched = filter_known_tokens(
        join_market(normalize_swaps(swaps), pools, tokens, prices, *fallback_lookups)
    )
    price_exprs = {
        f"token{side}_price": f"coalesce(token{side}_price, token{side}_peg, token{side}_carried)"
        for side in SIDES
    }
    is_filled = " OR ".join(
        f"{column} IS DISTINCT FROM {expr}" for column, expr in price_exprs.items()
    )
    return with_swap_metrics(
        enriched.withColumns(column_exprs(filled=is_filled, **price_exprs))
    )


@job
def filled_price_buckets(spark: SparkSession, source: Source) -> DataFrame:
    """Build the bucket table with missing prices imputed.

    Missing stablecoin prices default to one dollar, and other prices are forward-filled for up to a week.
    ``filled_swaps`` counts the swaps in each bucket that use an imputed price.
    """
    metrics = value_with_filled_prices(
        *read_tables(spark, source, *MARKET_TABLES, "stablecoins")
    )
    return buckets.bucket_metrics(metrics, filled_swaps="count_if(filled)").selectExpr(
        *BUCKETS, "filled_swaps"
    )
