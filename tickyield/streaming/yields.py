"""Per-swap values, buckets, sliding windows, sessions and the snapshot, kept current from a swap feed.

Each ``live_*`` function takes any streaming DataFrame of swaps and a way to get pools, tokens and prices.
Each ``stream_*`` job plays a source's stored swaps through it.

Totals are kept in storage rather than in windowed stream state, so that unfinished windows and sessions can be
read, no swap is lost to a watermark, and a busy pool's session is never one task's work.
"""

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col

from tickyield.functions.clock import (
    ARRIVED_IN_TIME,
    SECONDS_PER_HALF_HOUR,
    MICROS_PER_SECOND,
    event_day,
    micros_between,
    time_bucket,
)
from tickyield.functions.pool_math import swap_yield
from tickyield.functions.sql import PRECEDING_ROWS_FRAME, agg_exprs, column_exprs
from tickyield.operators import buckets
from tickyield.operators.layout import plan_day_partitions
from tickyield.operators.valuation import (
    SWAP_POOL,
    filter_pools,
    count_swaps_by_pool_day,
    collect_addresses_if_small,
    value_swaps,
)
from tickyield.plans.core import select_stored_swap_columns
from tickyield.plans.dashboard import get_latest_buckets, union_series
from tickyield.registry import job
from tickyield.schemas import BUCKETS, SNAPSHOT, Schema
from tickyield.session import cached, run_concurrently
from tickyield.sources import files
from tickyield.sources.store import DailyTable, stage, swap_table, write_table
from tickyield.sources.tables import MARKET_TABLES, Source, read_tables
from tickyield.streaming.deliveries import first_deliveries
from tickyield.streaming.feeds import Dimensions, LiveTable
from tickyield.streaming.replay import replay_swaps
from tickyield.streaming.state import KeyedTable, RunningTotals, collect_distinct_days

SLIDING_HALF_HOURS = 4

# The one or two start dates of the sliding windows that contain an event.
_REACH_BACK = f"timestamp_seconds(unix_seconds(evt_block_time) - {(SLIDING_HALF_HOURS - 1) * SECONDS_PER_HALF_HOUR})"
_WINDOW_DAYS = (
    f"explode(array_distinct(array({event_day(_REACH_BACK)}, {event_day()})))"
)

# The session gap and the bucket width are both half an hour, so a bucket's swaps
# always belong to one session and sessions can be built from bucket totals.
SESSION_PAUSE_MICROS = SECONDS_PER_HALF_HOUR * MICROS_PER_SECOND

_FIGURES: Schema = {
    "swap_count": "bigint",
    "fee_usd": "double",
    "reserves_usd": "double",
}

SLIDING_WINDOWS: Schema = {
    "pool": "string",
    "window_start": "timestamp",
    "window_end": "timestamp",
    **_FIGURES,
    **{name: BUCKETS[name] for name in ("low_tick", "top_tick", "yield_per_dollar")},
}

SESSIONS: Schema = {
    "pool": "string",
    "started_at": "timestamp",
    "ended_at": "timestamp",
    **_FIGURES,
    "yield_per_dollar": "double",
}


def _replay_swap_stream(
    live: Callable[..., LiveTable],
    spark: SparkSession,
    source: Source,
    output: str | None,
) -> DataFrame:
    swaps, *dimensions = read_tables(spark, source, *MARKET_TABLES)
    return replay_swaps(live, swaps, dimensions, output)


def _filter_on_time_swaps(feed: DataFrame) -> DataFrame:
    """Filter out late swaps. Drop ``sender`` explicitly, as Spark cannot prune columns unused by the merge callback."""
    return feed.filter(ARRIVED_IN_TIME).drop("sender")


def _with_deduplication(
    merge: Callable[[DataFrame, str], None], output: str
) -> Callable[[DataFrame, str], None]:
    return lambda swaps, batch_id: merge(
        first_deliveries(swaps, f"{output}/delivered", batch_id), batch_id
    )


def _create_running_bucket_totals(spark: SparkSession, output: str) -> RunningTotals:
    return RunningTotals(
        spark,
        f"{output}/totals",
        buckets.TOTALS_SCHEMA,
        partial(buckets.merge_totals, keep=["event_day"]),
    )


def _get_dimensions_for_days(
    days: list[date], dimensions: Dimensions
) -> list[DataFrame]:
    """Return pools, tokens and prices, filtering prices to ``days`` to avoid shuffling the full price history."""
    pools, tokens, prices = dimensions()
    return [pools, tokens, prices.filter(col("price_day").isin(days))]


def _compute_daily_bucket_totals(
    swaps: DataFrame,
    days: list[date],
    dimensions: Dimensions,
    counts: DataFrame | None = None,
) -> DataFrame:
    return buckets.aggregate_bucket_totals(
        value_swaps(swaps, *_get_dimensions_for_days(days, dimensions), counts=counts),
        keep=["event_day"],
    )


def live_swaps(feed: DataFrame, dimensions: Dimensions, output: str) -> LiveTable:
    """Maintain the per-swap metrics table by appending deduplicated events."""
    table = swap_table(feed.sparkSession, f"{output}/table")

    def merge_batch(swaps: DataFrame, batch_id: str) -> None:
        with cached(count_swaps_by_pool_day(swaps)) as counts:
            dimension_dfs = _get_dimensions_for_days(
                collect_distinct_days(counts, "event_day"), dimensions
            )
            metrics = value_swaps(swaps, *dimension_dfs, by_day=True, counts=counts)
            table.as_laid_out().record_batch(
                select_stored_swap_columns(metrics), batch_id
            )

    return LiveTable(feed, output, _with_deduplication(merge_batch, output), table.read)


@job
def stream_swap_metrics(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Stream swaps into the per-swap table and return its USD metrics.

    Unlike the batch table, this table holds each event exactly once, regardless of duplicate or late
    deliveries.
    """
    descriptive_cols = (
        "evt_seq",
        "pool",
        "evt_block_time",
        "symbol0",
        "symbol1",
        "low_tick",
        "top_tick",
    )
    token_usd_cols = (
        "token0_reserve_usd",
        "token1_reserve_usd",
        "fee0_usd",
        "fee1_usd",
    )
    metrics = _replay_swap_stream(live_swaps, spark, source, output)
    return metrics.selectExpr(
        *descriptive_cols,
        *token_usd_cols,
        "fee_usd",
        "reserves_usd",
        "yield_per_dollar",
    )


def live_buckets(feed: DataFrame, dimensions: Dimensions, output: str) -> LiveTable:
    """Aggregate on-time swaps into half-hour buckets and write late swaps to ``<output>/late``."""
    spark = feed.sparkSession
    totals = _create_running_bucket_totals(spark, output)
    table = DailyTable(spark, f"{output}/table", {**BUCKETS, "swap_count": "bigint"})

    def update_buckets(on_time_swaps: DataFrame, batch_id: str) -> None:
        def publish(merged_totals: DataFrame) -> None:
            table.replace_days(buckets.filter_complete_buckets(merged_totals), days)

        with cached(count_swaps_by_pool_day(on_time_swaps)) as counts:
            days = collect_distinct_days(counts, "event_day")
            totals.add(
                _compute_daily_bucket_totals(on_time_swaps, days, dimensions, counts),
                days,
                batch_id,
                publish,
            )

    def merge_batch(swaps: DataFrame, batch_id: str) -> None:
        late_swaps = swaps.filter(f"NOT {ARRIVED_IN_TIME}").hint("rebalance")
        run_concurrently(
            spark,
            lambda: update_buckets(swaps.filter(ARRIVED_IN_TIME), batch_id),
            lambda: write_table(late_swaps, f"{output}/late/batch={batch_id}"),
        )

    return LiveTable(
        feed,
        output,
        _with_deduplication(merge_batch, output),
        lambda: table.read().selectExpr(*table.schema),
    )


@job
def stream_bucket_yield(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Stream swaps into the half-hour bucket table.

    Events are deduplicated. Those arriving more than two hours late go to a side table, so older buckets do not
    change after they have been read.
    """
    return _replay_swap_stream(live_buckets, spark, source, output)


def sliding_windows(totals: DataFrame, days: list[date]) -> DataFrame:
    """Aggregate half-hour totals into the complete sliding windows that start on ``days``, partitioned by day.

    Each bucket is exploded into one row per window only after the shuffle.
    """
    window_starts_expr = f"""explode(transform(sequence(0, {SLIDING_HALF_HOURS - 1}),
                                   back -> timestamp_seconds(unix_seconds(evt_block_time) - back * {SECONDS_PER_HALF_HOUR})))"""
    window_end_expr = f"timestamp_seconds(unix_seconds(evt_block_time) + {SLIDING_HALF_HOURS * SECONDS_PER_HALF_HOUR})"
    totals_by_day = totals.withColumns(column_exprs(event_day=_WINDOW_DAYS)).filter(
        col("event_day").isin(days)
    )
    exploded_totals = (
        plan_day_partitions(totals_by_day, SLIDING_HALF_HOURS)
        .deal(totals_by_day, "pool")
        .withColumns(column_exprs(evt_block_time=window_starts_expr))
    )
    window_totals = buckets.merge_totals(
        exploded_totals.filter(f"event_day = {event_day()}"),
        keep=["event_day", "_task"],
    )
    windows = buckets.filter_complete_buckets(window_totals).withColumns(
        column_exprs(window_start="evt_block_time", window_end=window_end_expr)
    )
    return windows.selectExpr(*SLIDING_WINDOWS, "event_day")


def live_sliding_windows(
    feed: DataFrame, dimensions: Dimensions, output: str
) -> LiveTable:
    """Maintain two-hour windows that slide every half hour, partitioned by start date.

    Only half-hour totals are kept as state between batches; windows for the affected days are rebuilt from them.
    """
    spark = feed.sparkSession
    if files.exists(spark, f"{output}/totals"):
        raise ValueError(
            f"{output} keeps totals that cannot be continued by half hour; replay into a new folder"
        )
    totals = _create_running_bucket_totals(spark, f"{output}/half_hours")
    table = DailyTable(spark, f"{output}/table", SLIDING_WINDOWS)

    def merge_batch(swaps: DataFrame, batch_id: str) -> None:
        days = collect_distinct_days(swaps, _WINDOW_DAYS)
        next_day_totals = totals.table.read(
            {day + timedelta(days=1) for day in days} - set(days)
        )

        def publish(merged_totals: DataFrame) -> None:
            table.as_laid_out().replace_days(
                sliding_windows(union_series(merged_totals, next_day_totals), days),
                days,
            )

        totals.add(
            _compute_daily_bucket_totals(swaps, days, dimensions),
            days,
            batch_id,
            publish,
        )

    return LiveTable(
        _filter_on_time_swaps(feed),
        output,
        _with_deduplication(merge_batch, output),
        lambda: table.read().drop("event_day"),
    )


@job
def stream_sliding_yield(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute a smoothed streaming yield over two-hour windows that slide every half hour.

    Returns one row per pool and window. Events are deduplicated, and dropped if more than two hours late.
    """
    return _replay_swap_stream(live_sliding_windows, spark, source, output)


def merge_sessions(interval_totals: DataFrame) -> DataFrame:
    """Merge each pool's aggregated trading intervals into sessions, splitting where the session gap is exceeded."""
    window_spec = "PARTITION BY pool ORDER BY started_at"
    max_previous_end_expr = f"max(ended_at) OVER ({window_spec} {PRECEDING_ROWS_FRAME})"
    sum_exprs = {
        name: f"sum({name})"
        for name in ("swap_count", "fee_usd", "reserves_sum", "reserves_count")
    }
    return (
        interval_totals.withColumns(
            column_exprs(
                after_pause=f"{micros_between(max_previous_end_expr, 'started_at')} > {SESSION_PAUSE_MICROS}"
            )
        )
        .withColumns(
            column_exprs(session=f"count_if(after_pause) OVER ({window_spec})")
        )
        .groupBy("pool", "session")
        .agg(
            *agg_exprs(
                started_at="min(started_at)", ended_at="max(ended_at)", **sum_exprs
            )
        )
        .withColumns(
            column_exprs(
                reserves_usd=buckets.MEAN_RESERVES, yield_per_dollar=swap_yield()
            )
        )
    )


def live_sessions(feed: DataFrame, dimensions: Dimensions, output: str) -> LiveTable:
    """Maintain trading sessions, including open ones, partitioned by end date.

    A batch can only extend sessions that end no earlier than one session gap before its first swap, so only those
    partitions are rewritten, regardless of when the sessions started.
    """
    spark = feed.sparkSession
    storage_schema = {
        **SESSIONS,
        "reserves_sum": "double",
        "reserves_count": "bigint",
        "end_day": "date",
    }
    table = DailyTable(spark, f"{output}/table", storage_schema, day="end_day")

    def update_sessions(swaps: DataFrame, counts: DataFrame, batch_id: str) -> None:
        lookback_start_expr = (
            f"timestamp_micros(unix_micros(min(first_swap)) - {SESSION_PAUSE_MICROS})"
        )
        observation = Observation()
        batch_days = collect_distinct_days(
            counts.observe(
                observation, *agg_exprs(first_day=event_day(lookback_start_expr))
            ),
            "event_day",
        )
        if not batch_days:
            return
        first_day = observation.get["first_day"]
        affected_days = [day for day in table.days() if day >= first_day]

        def recompute_sessions() -> DataFrame:
            boundary_exprs = {
                "started_at": "min(evt_block_time)",
                "ended_at": "max(evt_block_time)",
            }
            metrics = value_swaps(
                swaps, *_get_dimensions_for_days(batch_days, dimensions), counts=counts
            )
            interval_totals = buckets.aggregate_bucket_totals(metrics, **boundary_exprs)
            sessions = merge_sessions(
                interval_totals.unionByName(
                    table.read(affected_days), allowMissingColumns=True
                )
            )
            return sessions.withColumns(column_exprs(end_day=event_day("ended_at")))

        table.replace_days(
            stage(
                spark, f"{output}/staged", batch_id, storage_schema, recompute_sessions
            ),
            affected_days,
        )

    def merge_batch(swaps: DataFrame, batch_id: str) -> None:
        with cached(
            count_swaps_by_pool_day(swaps, first_swap="min(evt_block_time)")
        ) as counts:
            update_sessions(swaps, counts, batch_id)

    return LiveTable(
        _filter_on_time_swaps(feed),
        output,
        _with_deduplication(merge_batch, output),
        lambda: table.read().selectExpr(*SESSIONS),
    )


@job
def stream_trading_sessions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Group streaming swaps into trading sessions that end after more than half an hour of inactivity.

    Sessions suit low-volume pools better than fixed buckets do. Events are deduplicated, and dropped if more than
    two hours late.
    """
    return _replay_swap_stream(live_sessions, spark, source, output)


def compute_snapshot_changes(
    stored: DataFrame, updated_buckets: DataFrame, history: Callable[[], DataFrame]
) -> DataFrame:
    """Return the snapshot rows to upsert for the new totals in ``updated_buckets``.

    A late swap can make a stored bucket incomplete again by cancelling out its reserves. The full ``history`` of
    totals is searched only for such pools; a pool with no remaining complete bucket gets a row of nulls.
    """
    updated_buckets = buckets.with_yield(updated_buckets)
    incomplete_buckets = updated_buckets.filter(f"NOT ({buckets.IS_COMPLETE})")
    invalidated_pools = stored.join(
        incomplete_buckets, ["pool", "evt_block_time"], "left_semi"
    ).select("pool")
    candidate_buckets = updated_buckets.join(
        stored.selectExpr("pool", "evt_block_time AS shown"), "pool", "left"
    ).filter(f"{buckets.IS_COMPLETE} AND (shown IS NULL OR shown <= evt_block_time)")
    invalidated_addresses = collect_addresses_if_small(invalidated_pools)
    if isinstance(invalidated_addresses, list) and not invalidated_addresses:
        return get_latest_buckets(candidate_buckets)
    fallback_buckets = buckets.filter_complete_buckets(
        filter_pools(history(), invalidated_addresses)
    )
    return get_latest_buckets(
        union_series(candidate_buckets, fallback_buckets, invalidated_pools)
    )


def live_snapshot(feed: DataFrame, dimensions: Dimensions, output: str) -> LiveTable:
    """Maintain each pool's latest complete bucket, counting duplicate and late rows as the batch snapshot does."""
    totals = _create_running_bucket_totals(feed.sparkSession, output)
    table = KeyedTable(
        feed.sparkSession, output, SNAPSHOT, key="pool", filled="evt_block_time"
    )

    def merge_batch(swaps: DataFrame, batch_id: str) -> None:
        bucket_keys = swaps.selectExpr(
            f"{SWAP_POOL} AS pool", f"{time_bucket()} AS evt_block_time"
        ).distinct()

        def publish(merged_totals: DataFrame) -> None:
            updated_buckets = merged_totals.join(
                bucket_keys, ["pool", "evt_block_time"], "left_semi"
            )
            table.upsert(
                lambda stored: compute_snapshot_changes(
                    stored, updated_buckets, lambda: load_history(merged_totals)
                ),
                batch_id,
            )

        def load_history(merged_totals: DataFrame) -> DataFrame:
            return union_series(
                merged_totals, totals.table.read(set(totals.table.days()) - set(days))
            )

        days = collect_distinct_days(swaps)
        totals.add(
            _compute_daily_bucket_totals(swaps, days, dimensions),
            days,
            batch_id,
            publish,
        )

    return LiveTable(feed.drop("sender"), output, merge_batch, table.read)


@job
def stream_latest_snapshot(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Stream swaps into the latest snapshot of all pools.

    The result always matches the batch snapshot computed over the rows delivered so far.
    """
    return _replay_swap_stream(live_snapshot, spark, source, output)
