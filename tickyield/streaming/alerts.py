"""Streaming alerts for out-of-range positions and price gaps between pools of the same market."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickyield.functions.clock import ARRIVED_IN_TIME, event_day, time_bucket
from tickyield.functions.sql import EVENT_ORDER, agg_exprs, column_exprs
from tickyield.operators.intervals import UNBOUNDED, aggregate_in_boxes
from tickyield.operators.joins import skewed_join
from tickyield.operators.ticks import select_swap_ticks
from tickyield.operators.valuation import normalize_pools
from tickyield.plans.positions import LIFETIME, normalize_positions
from tickyield.registry import job
from tickyield.schemas import Schema
from tickyield.sources.store import DailyTable
from tickyield.sources.tables import Source, read_tables
from tickyield.streaming.feeds import LiveTable
from tickyield.streaming.replay import replay_swaps
from tickyield.streaming.state import KeyedTable, RunningTotals, collect_distinct_days

# One tick moves the price by about this many millionths, the unit of fee tiers.
MILLIONTHS_PER_TICK = 100

ALERTS: Schema = {
    "position_id": "bigint",
    "provider": "string",
    "pool": "string",
    "evt_seq": "bigint",
    "evt_block_time": "timestamp",
    "tick": "int",
    "exit_side": "string",
}

PRICE_GAPS: Schema = {
    "pool_a": "string",
    "pool_b": "string",
    "window_start": "timestamp",
    "tick_gap": "int",
    "beyond_fees": "boolean",
}

_CLOSES: Schema = {
    "pool": "string",
    "window_start": "timestamp",
    "close": "struct<evt_block_time: timestamp, evt_seq: bigint, tick: int>",
}


def find_first_breaches(
    positions: DataFrame, swaps: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Return each position's earliest out-of-range swap, unless its existing alert is at least as early.

    Swaps are matched against two time-by-tick boxes, one below the range and one above. If the position already
    has an alert, the boxes end at that alert, since only a late-arriving swap that precedes it can replace it.
    """
    swap_struct = f"struct({EVENT_ORDER}, tick)"
    position_keys = ["position_id", "provider", "pool"]
    points = select_swap_ticks(
        swaps, "unix_micros(evt_block_time) AS micros", f"{swap_struct} AS swap"
    )
    existing_alerts = alerts.selectExpr(
        *position_keys, "exit_side", f"{swap_struct} AS swap", f"{swap_struct} AS known"
    )
    exit_ranges_sql = f"stack(2, 'down', {-UNBOUNDED}, bigint(tick_lower), 'up', bigint(tick_upper), {UNBOUNDED})"
    boxes = (
        normalize_positions(positions)
        .filter("tick_lower < tick_upper")
        .withColumns(column_exprs(**LIFETIME))
        .join(
            alerts.selectExpr("position_id", "unix_micros(evt_block_time) AS alerted"),
            "position_id",
            "left",
        )
        .withColumn(
            "span",
            points.selectExpr(
                "struct(min(micros) AS first, max(micros) AS last)"
            ).scalar(),
        )
        .withColumns(column_exprs(micros_from="greatest(micros_from, span.first)"))
        .withColumns(
            column_exprs(micros_to="least(micros_to, alerted + 1, span.last + 1)")
        )
        .filter("micros_from < micros_to")
        .selectExpr(
            *position_keys,
            *LIFETIME,
            f"{exit_ranges_sql} AS (exit_side, tick_from, tick_to)",
        )
    )
    return (
        aggregate_in_boxes(points, boxes, [*position_keys, "exit_side"], swap="min")
        .unionByName(existing_alerts, allowMissingColumns=True)
        .groupBy(*position_keys)
        .agg(
            *agg_exprs(
                exit_side="min_by(exit_side, swap)",
                swap="min(swap)",
                known="min(known)",
            )
        )
        .filter("swap IS DISTINCT FROM known")
        .selectExpr("*", "swap.*")
        .selectExpr(*ALERTS)
    )


def live_exit_alerts(
    feed: DataFrame, positions: Callable[[], DataFrame], output: str
) -> LiveTable:
    """Build a live table with one alert per position that has gone out of range."""
    table = KeyedTable(
        feed.sparkSession, output, ALERTS, key="position_id", filled="evt_seq"
    )

    def merge_batch(swaps: DataFrame, batch: str) -> None:
        table.upsert(
            lambda alerts: find_first_breaches(positions(), swaps, alerts), batch
        )

    return LiveTable(
        feed.select("contract_address", "evt_block_time", "evt_seq", "tick"),
        output,
        merge_batch,
        table.read,
    )


@job
def stream_range_exit_alerts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Stream alerts for positions that have gone out of range and stopped earning fees.

    Returns one row per position with its earliest out-of-range swap. The row is replaced if a late-arriving swap
    shows an earlier exit.
    """
    swaps, positions = read_tables(spark, source, "swaps", "positions")
    return replay_swaps(live_exit_alerts, swaps, positions, output)


def price_gaps(closes: DataFrame, pools: DataFrame) -> DataFrame:
    """Compute the closing tick gap for each pair of pools trading the same tokens in the same 30-minute window.

    The self-join stays within a market, which has about one pool per fee tier. Each pair yields one output row.
    """
    join_keys = ["token0", "token1", "window_start"]
    pool_closes = skewed_join(
        closes, normalize_pools(pools).filter("fee IS NOT NULL"), ["pool"]
    )
    closes_a, closes_b = (
        pool_closes.selectExpr(
            *join_keys,
            f"pool AS pool_{side}",
            f"close.tick AS tick_{side}",
            f"fee AS fee_{side}",
        )
        for side in "ab"
    )
    exceeds_fees_sql = f"{MILLIONTHS_PER_TICK}L * abs(tick_gap) > bigint(fee_a) + fee_b"
    gap_columns = column_exprs(tick_gap="tick_a - tick_b", beyond_fees=exceeds_fees_sql)
    return (
        skewed_join(closes_a, closes_b, join_keys)
        .filter("pool_a < pool_b")
        .withColumns(gap_columns)
        .selectExpr(*PRICE_GAPS)
    )


def live_price_gaps(
    feed: DataFrame, pools: Callable[[], DataFrame], output: str
) -> LiveTable:
    """Build a live table of 30-minute price gaps between each market's fee tiers, excluding late swaps."""

    def get_latest_closes(df: DataFrame) -> DataFrame:
        return df.groupBy("pool", "window_start", "event_day").agg(
            *agg_exprs(close="max(close)")
        )

    close_state = RunningTotals(
        feed.sparkSession, f"{output}/closes", _CLOSES, get_latest_closes
    )
    table = DailyTable(feed.sparkSession, f"{output}/table", PRICE_GAPS)

    def merge_batch(ticks: DataFrame, batch: str) -> None:
        days = collect_distinct_days(ticks)
        close_columns = column_exprs(
            window_start=time_bucket(),
            event_day=event_day(),
            close=f"struct({EVENT_ORDER}, tick)",
        )

        def publish_gaps(closes: DataFrame) -> None:
            table.replace_days(
                price_gaps(closes, pools()).withColumns(
                    column_exprs(event_day=event_day("window_start"))
                ),
                days,
            )

        close_state.add(ticks.withColumns(close_columns), days, batch, publish_gaps)

    return LiveTable(
        select_swap_ticks(feed.filter(ARRIVED_IN_TIME)),
        output,
        merge_batch,
        lambda: table.read().drop("event_day"),
    )


@job
def stream_tier_price_gaps(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Stream price gaps between pools of the same market.

    Returns one row per pool pair and 30-minute window. ``beyond_fees`` flags an arbitrage opportunity, which will
    drive swaps in both pools.
    """
    swaps, pools = read_tables(spark, source, "swaps", "pools")
    return replay_swaps(live_price_gaps, swaps, pools, output)
