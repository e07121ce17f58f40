"""Order flow analysis: markouts, just-in-time liquidity, fee concentration, sandwich attacks and wash trading."""

from pyspark.sql import DataFrame, SparkSession

from tickyield.functions.clock import MICROS_PER_SECOND, SECONDS_PER_MINUTE
from tickyield.functions.numbers import parse_integer
from tickyield.functions.pool_math import tick_to_price
from tickyield.functions.sql import agg_exprs, column_exprs, total
from tickyield.operators.joins import skewed_join
from tickyield.operators.ordering import (
    deduplicate_events,
    with_adjacent_events,
    with_tick_as_of,
)
from tickyield.operators.slicing import Slices, compute_swap_slices
from tickyield.operators.ticks import select_swap_ticks
from tickyield.operators.valuation import normalize_swaps
from tickyield.plans.core import read_sliced_swaps, read_valued_swaps
from tickyield.registry import job
from tickyield.sources.tables import Source, read_table
from tickyield.workspace import materialize

MARKOUT_MINUTES = 5
LIQUIDITY_SPIKE_FACTOR = 3
SHARE_TIE_TOLERANCE = 1e-9

# Maximum ratio of absolute net volume to gross volume for a trader's daily activity to count as a round trip.
ROUND_TRIP_IMBALANCE = 0.05


def compute_markouts(
    metrics: DataFrame, swaps: DataFrame, delay_minutes: int = MARKOUT_MINUTES
) -> DataFrame:
    """Compute provider gains and losses per pool and day, marking each swap to the price ``delay_minutes`` later.

    The mark price is the latest tick with positive liquidity as of that time, taken from the raw ``swaps``.
    """
    valued_swaps = metrics.filter(
        "amount0 IS NOT NULL AND amount1 IS NOT NULL AND token1_price IS NOT NULL"
    )
    events = deduplicate_events(
        valued_swaps,
        "event_day",
        "amount0",
        "amount1",
        "unit1",
        "token1_price",
        "fee_usd",
    )
    mark_ticks = select_swap_ticks(swaps.filter(f"{parse_integer('liquidity')} > 0"))
    time_shift_exprs = column_exprs(
        evt_block_time=f"timestamp_micros(unix_micros(evt_block_time) + {delay_minutes * SECONDS_PER_MINUTE * MICROS_PER_SECOND})"
    )
    return (
        with_tick_as_of(
            events.withColumns(time_shift_exprs),
            mark_ticks,
            compute_swap_slices(normalize_swaps(swaps).withColumns(time_shift_exprs)),
        )
        .filter("tick IS NOT NULL")
        .withColumns(
            column_exprs(
                markout=f"(amount0 * {tick_to_price('tick')} + amount1) / unit1 * token1_price"
            )
        )
        .groupBy("pool", "event_day")
        .agg(
            *agg_exprs(
                swap_count="count(*)",
                gain_usd=total("markout", where="markout > 0"),
                loss_usd=total("-markout", where="markout < 0"),
                fee_usd=total("fee_usd"),
            )
        )
    )


@job
def swap_markout(
    spark: SparkSession, source: Source, delay_minutes: int = MARKOUT_MINUTES
) -> DataFrame:
    """Measure adverse selection against each pool's liquidity providers.

    Each swap is marked to the pool price ``delay_minutes`` later. Losses well above gains indicate informed
    traders who cost providers more than they pay in fees.
    """
    return compute_markouts(
        read_valued_swaps(spark, source),
        read_table(spark, source, "swaps"),
        delay_minutes,
    )


def find_liquidity_spikes(
    metrics: DataFrame, slices: Slices, factor: float = LIQUIDITY_SPIKE_FACTOR
) -> DataFrame:
    """Find swaps with more than ``factor`` times the liquidity of both the previous and the next swap."""
    swaps_with_liquidity = metrics.filter("low_tick IS NOT NULL AND liquidity > 0")
    events = deduplicate_events(
        swaps_with_liquidity, "low_tick", "liquidity", "fee_usd"
    )
    return (
        with_adjacent_events(events, slices, "low_tick", "liquidity")
        .filter(
            f"liquidity > {factor} * previous.liquidity AND liquidity > {factor} * next.liquidity"
        )
        .selectExpr(
            "evt_seq",
            "pool",
            "evt_block_time",
            "liquidity",
            "greatest(previous.liquidity, next.liquidity) AS base_liquidity",
            "previous.low_tick = low_tick AND next.low_tick = low_tick AS same_range",
            "fee_usd",
            "fee_usd * (1 - base_liquidity / liquidity) AS diverted_fee_usd",
        )
    )


@job
def liquidity_spikes(spark: SparkSession, source: Source) -> DataFrame:
    """Detect just-in-time liquidity, which captures fees included in the pool's reported yield.

    Returns one row per affected swap with the portion of its fee diverted from existing providers.
    """
    return find_liquidity_spikes(*read_sliced_swaps(spark, source))


def compute_fee_concentration(metrics: DataFrame) -> DataFrame:
    """Compute the top traders' fee shares and the Herfindahl-Hirschman index (sum of squared shares) per pool."""
    sender_fees = materialize(
        deduplicate_events(
            metrics.filter("sender IS NOT NULL AND fee_usd > 0"), "sender", "fee_usd"
        )
        .groupBy("pool", "sender")
        .agg(*agg_exprs(paid="sum(fee_usd)"))
    )
    pool_totals = sender_fees.groupBy("pool").agg(
        *agg_exprs(fee_usd="sum(paid)", top_share="max(paid) / sum(paid)")
    )
    concentration_aggs = agg_exprs(
        fee_usd="max(fee_usd)",
        sender_count="count(*)",
        top_sender=f"min(sender) FILTER (WHERE paid / fee_usd >= top_share - {SHARE_TIE_TOLERANCE})",
        top_share="max(top_share)",
        concentration="sum(pow(paid / fee_usd, 2))",
    )
    # Spark applies the limit within every task before the shuffle, so no task sorts all of a pool's senders.
    top_five_fees = (
        sender_fees.withColumns(
            column_exprs(
                place="row_number() OVER (PARTITION BY pool ORDER BY paid DESC)"
            )
        )
        .filter("place <= 5")
        .groupBy("pool")
        .agg(*agg_exprs(top_five="sum(paid)"))
    )
    return (
        skewed_join(sender_fees, pool_totals, ["pool"])
        .groupBy("pool")
        .agg(*concentration_aggs)
        .join(top_five_fees, "pool")
        .withColumns(column_exprs(top5_share="top_five / fee_usd"))
        .selectExpr(
            "pool",
            "fee_usd",
            "sender_count",
            "top_sender",
            "top_share",
            "top5_share",
            "concentration",
        )
    )


@job
def sender_fee_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how concentrated each pool's fees are among its traders.

    ``concentration`` is 1 for a single trader and approaches 0 when fees are spread across many. Each fee-paying
    event with a sender is counted once.
    """
    return compute_fee_concentration(read_valued_swaps(spark, source))


def find_sandwiches(metrics: DataFrame, slices: Slices) -> DataFrame:
    """Find swaps that another trader immediately front-ran and back-ran within the same block."""
    events = deduplicate_events(
        metrics, "sender", "int(signum(amount0)) AS direction", "fee_usd"
    )
    return (
        with_adjacent_events(
            events,
            slices,
            "evt_block_time",
            "evt_seq",
            "sender",
            "direction",
            "fee_usd",
        )
        .withColumnsRenamed({"previous": "front", "next": "back"})
        .filter("front.evt_block_time = back.evt_block_time")
        .filter("front.sender = back.sender AND front.sender <> sender")
        .filter("front.direction * direction = 1 AND back.direction * direction = -1")
        .selectExpr(
            "evt_seq AS victim_seq",
            "front.evt_seq AS front_seq",
            "back.evt_seq AS back_seq",
            "pool",
            "evt_block_time",
            "front.sender AS attacker",
            "fee_usd AS victim_fee_usd",
            "front.fee_usd + back.fee_usd AS attacker_fee_usd",
        )
    )


@job
def sandwich_fees(spark: SparkSession, source: Source) -> DataFrame:
    """Detect sandwich attacks, whose fee income depends on continued bot activity.

    Returns one row per victim swap with the front-run and back-run swaps and the fees paid by both parties.
    """
    return find_sandwiches(*read_sliced_swaps(spark, source))


def find_round_trips(
    metrics: DataFrame, imbalance: float = ROUND_TRIP_IMBALANCE
) -> DataFrame:
    """Count traders with near-zero net token0 volume and sum their fees, for each pool and day that has any.

    Swaps with no sender or a null or zero token0 amount are excluded from round trips but count towards the
    day's total fees.
    """
    trades = metrics.withColumns(column_exprs(sender="if(amount0 <> 0, sender, NULL)"))
    is_round_trip = (
        f"sender IS NOT NULL AND abs(sum(amount0)) <= {imbalance}D * sum(abs(amount0))"
    )
    trader_aggs = agg_exprs(
        swap_count="count(*)", paid=total("fee_usd"), returned=is_round_trip
    )
    daily_aggs = agg_exprs(
        round_trip_senders="count_if(returned)",
        round_trip_swaps="sum(swap_count) FILTER (WHERE returned)",
        round_trip_fee_usd=total("paid", where="returned"),
        fee_share="try_divide(sum(paid) FILTER (WHERE returned), sum(paid))",
    )
    return (
        deduplicate_events(trades, "event_day", "sender", "amount0", "fee_usd")
        .groupBy("pool", "event_day", "sender")
        .agg(*trader_aggs)
        .groupBy("pool", "event_day")
        .agg(*daily_aggs)
        .filter("round_trip_senders > 0")
    )


@job
def wash_trading_fees(
    spark: SparkSession, source: Source, imbalance: float = ROUND_TRIP_IMBALANCE
) -> DataFrame:
    """Report fees from suspected wash traders, whose daily buys and sells net to roughly zero.

    Such volume is often generated to make a pool look attractive. Returns one row per pool and day with at least
    one round trip.
    """
    return find_round_trips(read_valued_swaps(spark, source), imbalance)
