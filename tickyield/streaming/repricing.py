"""Keep daily USD fees up to date as swaps and price revisions arrive.

Fees are aggregated in token units, which revisions don't affect, and converted to USD only when a day is published.
A revision therefore reprices a few aggregates per pool instead of all of that day's swaps.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickyield.functions.pool_math import token_fee
from tickyield.functions.sql import agg_exprs, column_exprs, total
from tickyield.operators.joins import skewed_join
from tickyield.operators.prices import apply_price_revisions, winning_revisions
from tickyield.operators.valuation import (
    SIDES,
    normalize_swaps,
    pools_with_tokens,
    price_lookup,
)
from tickyield.registry import job
from tickyield.schemas import SOURCES, Schema
from tickyield.session import run_concurrently
from tickyield.sources.store import DailyTable
from tickyield.sources.tables import MARKET_TABLES, Source, read_tables
from tickyield.streaming.deliveries import first_deliveries
from tickyield.streaming.feeds import Dimensions, LiveTable
from tickyield.streaming.replay import Replay, replay_deliveries
from tickyield.streaming.state import RunningTotals, collect_distinct_days
from tickyield.workspace import generate_unique_path

DAILY_FEES: Schema = {
    "pool": "string",
    "event_day": "date",
    "swap_count": "bigint",
    "unvalued_swaps": "bigint",
    "fee_usd": "double",
}

_TOKEN_FEES: Schema = {
    **dict.fromkeys(["pool", "token0", "token1"], "string"),
    **dict.fromkeys(["pays0", "pays1"], "boolean"),
    **dict.fromkeys(["fee0", "fee1"], "double"),
    "swap_count": "bigint",
}


def aggregate_token_fees(
    swaps: DataFrame, pools: DataFrame, tokens: DataFrame
) -> DataFrame:
    """Sum fees in whole-token units by pool, day and fee-paying sides, which determine the prices needed."""
    pays_fee_exprs = {
        f"pays{side}": f"coalesce(amount{side} > 0, false)" for side in SIDES
    }
    amount_sums = {f"amount{side}": f"sum(amount{side})" for side in SIDES}
    fee_exprs = {
        f"fee{side}": token_fee(f"amount{side}", "fee", f"unit{side}") for side in SIDES
    }
    return (
        normalize_swaps(swaps)
        .withColumns(column_exprs(**pays_fee_exprs))
        .groupBy("pool", "event_day", *pays_fee_exprs)
        .agg(*agg_exprs(**amount_sums, swap_count="count(*)"))
        .join(pools_with_tokens(pools, tokens), "pool")
        .withColumns(column_exprs(**fee_exprs))
        .selectExpr(*_TOKEN_FEES, "event_day")
    )


def merge_token_fees(fees: DataFrame) -> DataFrame:
    """Merge partial aggregates produced by :func:`aggregate_token_fees`."""
    sums = {name: f"sum({name})" for name in ("fee0", "fee1", "swap_count")}
    return fees.groupBy(*(name for name in fees.columns if name not in sums)).agg(
        *agg_exprs(**sums)
    )


def price_token_fees(fees: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute USD fees per pool and day, and count the swaps that are missing a price or fee tier."""
    for side in SIDES:
        fees = skewed_join(fees, *price_lookup(prices, side), "left")
    fee_usd_sql = " + ".join(
        f"if(pays{side}, fee{side} * token{side}_price, 0D)" for side in SIDES
    )
    aggregations = agg_exprs(
        swap_count="sum(swap_count)",
        unvalued_swaps="sum(if(dollars IS NULL, swap_count, 0))",
        fee_usd=total("dollars"),
    )
    return (
        fees.withColumns(column_exprs(dollars=fee_usd_sql))
        .groupBy("pool", "event_day")
        .agg(*aggregations)
    )


def live_daily_fees(
    swaps: DataFrame, revisions: DataFrame, dimensions: Dimensions, output: str
) -> LiveTable:
    """Build a live table of daily fees from streams of swaps and of revisions to the prices in ``dimensions``.

    Both streams run in one query, so the table has a single writer regardless of how they interleave.
    """
    spark = swaps.sparkSession
    fee_state = RunningTotals(spark, f"{output}/fees", _TOKEN_FEES, merge_token_fees)
    revision_state = RunningTotals(
        spark,
        f"{output}/revisions",
        SOURCES["price_revisions"],
        winning_revisions,
        "price_day",
    )
    table = DailyTable(spark, f"{output}/table", DAILY_FEES)

    def merge_batch(batch_df: DataFrame, batch: str) -> None:
        pools, tokens, prices = dimensions()
        new_swaps = first_deliveries(
            batch_df.filter("evt_seq IS NOT NULL"), f"{output}/delivered", batch
        )
        new_revisions = batch_df.filter("revision_id IS NOT NULL")
        swap_days = collect_distinct_days(new_swaps)
        revision_days = collect_distinct_days(new_revisions, "price_day")
        run_concurrently(
            spark,
            lambda: fee_state.add(
                aggregate_token_fees(new_swaps, pools, tokens), swap_days, batch
            ),
            lambda: revision_state.add(new_revisions, revision_days, batch),
        )
        if days := {*swap_days, *revision_days}:
            current_prices = apply_price_revisions(
                prices.filter(col("price_day").isin(*days)),
                revision_state.table.read(days),
            )
            table.replace_days(
                price_token_fees(fee_state.table.read(days), current_prices), days
            )

    combined_feed = swaps.drop("sender").unionByName(
        revisions, allowMissingColumns=True
    )
    return LiveTable(
        combined_feed, output, merge_batch, lambda: table.read().selectExpr(*DAILY_FEES)
    )


@job
def stream_repriced_daily_fees(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Stream daily fees, updating them for both new swaps and price revisions.

    Returns one row per pool and day, valued at the latest prices regardless of which stream is ahead. Each event
    is counted once.
    """
    revisions, swaps, *dimensions = read_tables(
        spark, source, "price_revisions", *MARKET_TABLES
    )
    output = output or generate_unique_path(spark, "daily-fees")
    swap_replay, revision_replay = run_concurrently(
        spark,
        lambda: Replay.of_table(swaps, f"{output}/replay/swaps"),
        lambda: Replay.of_table(
            revisions, f"{output}/replay/revisions", arrival="revised_at"
        ),
    )
    live_table = live_daily_fees(
        swap_replay.feed(),
        revision_replay.feed("price_revisions"),
        lambda: dimensions,
        output,
    )
    return replay_deliveries(live_table, swap_replay, revision_replay)
