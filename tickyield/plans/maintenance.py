"""Table maintenance jobs that handle late-arriving swaps, duplicates and price revisions."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickyield.functions.clock import ARRIVED_IN_TIME, event_day, week_start
from tickyield.functions.numbers import is_integer
from tickyield.functions.pool_math import MAX_TICK
from tickyield.functions.sql import agg_exprs, column_exprs, total
from tickyield.operators.arrivals import with_delivery_index, filter_by_date_range
from tickyield.operators.buckets import (
    TOTALS_SCHEMA,
    bucket_metrics,
    aggregate_bucket_totals,
    filter_complete_buckets,
    merge_totals,
)
from tickyield.operators.joins import salted_join, skewed_join
from tickyield.operators.prices import (
    prices_to_revisions,
    find_changed_prices,
    apply_price_revisions,
    standing_prices,
    winning_revisions,
)
from tickyield.operators.repeats import split_duplicate_candidates
from tickyield.operators.valuation import SWAP_POOL, value_swaps
from tickyield.plans.core import store_buckets, store_swaps, select_stored_swap_columns
from tickyield.plans.dashboard import union_series
from tickyield.registry import job
from tickyield.schemas import BUCKETS, SOURCES, Schema
from tickyield.session import run_concurrently
from tickyield.sources import files
from tickyield.sources.ledgers import Ledger
from tickyield.sources.store import (
    DailyTable,
    bucket_table,
    is_staged,
    read_stored,
    stage,
    swap_table,
    write_and_observe,
    write_table,
)
from tickyield.sources.tables import (
    MARKET_TABLES,
    Source,
    check_unique_keys,
    fingerprint_inputs,
    read_tables,
)
from tickyield.workspace import materialize, materialize_observing, generate_unique_path

DEFAULT_BACKFILL_DAYS = (date(2024, 2, 26), date(2024, 3, 10))

BUCKET_CHANGES: Schema = {
    "pool": "string",
    "evt_block_time": "timestamp",
    "change_kind": "string",
    **{
        f"{side}_{name}": "double"
        for name in ("fee_usd", "reserves_usd", "yield")
        for side in ("old", "new")
    },
}


def validate_swaps(swaps: DataFrame, pools: DataFrame) -> DataFrame:
    """Deduplicate swaps and add ``pool``, ``copies`` and a validation ``verdict``, leaving other columns unchanged.

    Duplicate IDs and unknown pools are detected first, reading only the key columns. As long as there are few of
    them, the remaining swaps are not shuffled.
    """
    has_valid_numbers = f"{is_integer('amount0')} AND {is_integer('amount1')} AND {is_integer('liquidity', signed=False)}"
    verdict_expr = f"""CASE
        WHEN ({has_valid_numbers}) IS NOT TRUE THEN 'bad_number'
        WHEN (tick BETWEEN {-MAX_TICK} AND {MAX_TICK}) IS NOT TRUE THEN 'bad_tick'
        WHEN signum(double(amount0)) * signum(double(amount1)) > 0 THEN 'same_sign'
        WHEN unlisted THEN 'unknown_pool'
        ELSE 'accepted' END"""
    spark, swaps = swaps.sparkSession, swaps.withColumns(column_exprs(pool=SWAP_POOL))
    unknown_pools = (
        swaps.select("pool")
        .distinct()
        .join(pools.selectExpr("lower(pool) AS pool"), "pool", "left_anti")
    )
    (unique_swaps, duplicate_candidates), unknown_pool_flags = run_concurrently(
        spark,
        lambda: split_duplicate_candidates(
            swaps, generate_unique_path(spark, "repeated")
        ),
        lambda: materialize(unknown_pools.selectExpr("pool", "true AS unlisted")),
    )
    deduplicated = duplicate_candidates.groupBy(*swaps.columns).agg(
        *agg_exprs(copies="count(*)")
    )
    events = unique_swaps.selectExpr("*", "1L AS copies").union(deduplicated)
    flagged_events = salted_join(
        events, unknown_pool_flags, ["pool"], salt=["evt_seq"], how="left"
    )
    return flagged_events.withColumns(column_exprs(verdict=verdict_expr)).drop(
        "unlisted"
    )


def ingest_swaps(swaps: DataFrame, pools: DataFrame, output: str) -> DataFrame:
    """Append valid events to ``<output>/clean`` and invalid events to ``<output>/quarantine``.

    Events already in the target table are skipped, so loads are idempotent and resumable. An event quarantined
    for an unknown pool is accepted on reload if the pool has since been added.
    """
    spark = swaps.sparkSession
    validated, observed = write_and_observe(
        validate_swaps(swaps, pools),
        generate_unique_path(spark, "screened"),
        days=f"collect_set({event_day()})",
    )

    def append_new_events(events: DataFrame, table_name: str) -> None:
        table = DailyTable(spark, f"{output}/{table_name}", {"evt_seq": "bigint"})
        table.append(
            events.drop("pool", "copies").join(
                table.read(observed["days"]), "evt_seq", "left_anti"
            )
        )

    run_concurrently(
        spark,
        lambda: append_new_events(
            validated.filter("verdict = 'accepted'").drop("verdict"), "clean"
        ),
        lambda: append_new_events(
            validated.filter("verdict <> 'accepted'"), "quarantine"
        ),
    )
    return validated.selectExpr(
        "evt_seq", "pool", "evt_block_time", "copies", "verdict"
    )


@job
def swap_ingest_validation(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate raw swaps, writing valid events to a clean table and quarantining the rest.

    Returns one row per event with its copy count and verdict: malformed number, invalid tick, amounts with the
    same sign, unknown pool, or accepted.
    """
    return ingest_swaps(
        *read_tables(spark, source, "swaps", "pools"),
        output or generate_unique_path(spark, "ingest"),
    )


def bucket_ledger(spark: SparkSession, path: str) -> Ledger:
    """Return a ledger that merges batches of bucket totals into a bucket table.

    The log also retains the totals of incomplete buckets, so late-arriving swaps can still complete them.
    """
    schema = {
        **BUCKETS,
        "swap_count": "bigint",
        "load_count": "bigint",
        "last_load": "string",
    }

    def aggregate_log(log: DataFrame) -> DataFrame:
        return filter_complete_buckets(
            merge_totals(log, load_count="count(*)", last_load="max(batch)")
        ).selectExpr(*schema)

    return Ledger(
        spark, path, {**TOTALS_SCHEMA, "batch": "string"}, schema, aggregate_log
    )


def merge_weekly_loads(
    ledger: Ledger, swaps: DataFrame, dimensions: list[DataFrame]
) -> None:
    """Merge weekly loads that are new or have gained rows, oldest first, valuing their swaps in a single pass."""
    swaps_with_week = swaps.withColumns(
        column_exprs(week=week_start(event_day("ingested_at")))
    )
    weekly_counts = sorted(swaps_with_week.groupBy("week").count().collect())
    pending_weeks = {
        week: count
        for week, count in weekly_counts
        if not ledger.has_applied(week.isoformat(), version=count)
    }
    if not pending_weeks:
        return
    pending_swaps = filter_by_date_range(
        swaps_with_week,
        "ingested_at",
        min(pending_weeks),
        max(pending_weeks) + timedelta(days=6),
    )
    totals = materialize(
        aggregate_bucket_totals(
            value_swaps(pending_swaps, *dimensions), keep=["week"]
        ).sortWithinPartitions("week")
    )
    for week, count in pending_weeks.items():
        ledger.merge(
            totals.filter(col("week") == week).drop("week"),
            week.isoformat(),
            version=count,
        )


@job
def bucket_incremental_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Incrementally upsert weekly loads into the bucket table.

    A load contains the swaps ingested in one UTC week and rewrites only their event-day partitions. It is
    reapplied only if it has gained rows. The result matches a full rebuild.
    """
    swaps, *dimensions = read_tables(spark, source, *MARKET_TABLES)
    check_unique_keys(*dimensions)
    ledger = bucket_ledger(spark, output or generate_unique_path(spark, "bucket-loads"))
    merge_weekly_loads(ledger, swaps, dimensions)
    return ledger.read().withColumns(column_exprs(last_load="date(last_load)"))


def backfill_swaps(
    table: DailyTable, market_tables: list[DataFrame], first_day: date, last_day: date
) -> None:
    """Recompute a date range of the per-swap table from swaps, pools, tokens and prices. Idempotent."""
    if "batch" in table.read(table.days()[:1]).columns:
        raise ValueError(
            f"{table.path} is fed by a stream, which takes in late swaps by itself"
        )
    swaps, *dimensions = market_tables
    check_unique_keys(*dimensions)
    metrics = value_swaps(
        filter_by_date_range(swaps, "evt_block_time", first_day, last_day),
        *dimensions,
        by_day=True,
    )
    days = [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    table.as_laid_out().replace_days(select_stored_swap_columns(metrics), days)


@job
def swap_metrics_backfill(
    spark: SparkSession,
    source: Source,
    first_day: date = DEFAULT_BACKFILL_DAYS[0],
    last_day: date = DEFAULT_BACKFILL_DAYS[1],
    stored: str | None = None,
) -> DataFrame:
    """Backfill a date range of the per-swap table to include late-arriving swaps.

    Returns one row per pool and day with the number of swaps added. ``stored`` is the table path; if omitted, a
    table is first built from the swaps that arrived within two hours.
    """
    market_tables = read_tables(spark, source, *MARKET_TABLES)
    if stored:
        table = swap_table(spark, stored).existing()
    else:
        swaps, *dimensions = market_tables
        table = store_swaps(
            value_swaps(swaps.filter(ARRIVED_IN_TIME), *dimensions, by_day=True),
            by_day=True,
        )
    previous_counts = materialize(
        table.read()
        .groupBy("pool", "event_day")
        .agg(*agg_exprs(earlier_count="count(*)"))
    )
    backfill_swaps(table, market_tables, first_day, last_day)
    return (
        table.read()
        .groupBy("pool", "event_day")
        .agg(*agg_exprs(swap_count="count(*)", fee_usd=total("fee_usd")))
        .join(previous_counts, ["pool", "event_day"], "left")
        .withColumns(
            column_exprs(added_swaps="swap_count - coalesce(earlier_count, 0)")
        )
        .selectExpr("pool", "event_day", "swap_count", "added_swaps", "fee_usd")
    )


def price_ledger(spark: SparkSession, path: str) -> Ledger:
    """Return a ledger that merges batches of revisions, in any order, into a daily price table.

    Deletions stay in the log as tombstones, so a late-arriving older revision cannot restore a deleted price.
    """
    schema = SOURCES["price_revisions"]
    return Ledger(spark, path, schema, schema, standing_prices, day="price_day")


@job
def price_revision_merge(
    spark: SparkSession, source: Source, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge batches of revisions into a corrected copy of the daily prices.

    The latest revision for each token and day takes precedence, and a null price deletes the row. The result does
    not depend on the order or number of batches. Revisions accumulate across runs with the same ``output``:
    each batch is identified by a content hash, so it never overwrites another and is applied only once.
    """
    prices, revisions = read_tables(spark, source, "prices", "price_revisions")
    ledger = price_ledger(spark, output or generate_unique_path(spark, "prices"))
    ledger.merge(prices_to_revisions(prices), "original")
    batched_revisions = with_delivery_index(revisions, "revised_at", batches)
    hash_expr = f"md5(string(sum(CAST(xxhash64({', '.join(ledger.log.schema)}) AS decimal(38)))))"
    for batch_index, batch_hash in sorted(
        batched_revisions.groupBy("delivery").agg(*agg_exprs(name=hash_expr)).collect()
    ):
        if not ledger.has_applied(f"revisions-{batch_hash}"):
            ledger.merge(
                batched_revisions.filter(f"delivery = {batch_index}").selectExpr(
                    *ledger.log.schema
                ),
                f"revisions-{batch_hash}",
            )
    return ledger.read()


def restate_buckets(
    table: DailyTable, market_tables: list[DataFrame], revisions: DataFrame
) -> DataFrame:
    """Apply price revisions to a bucket table and return the changes.

    ``market_tables`` holds the swaps, pools, tokens and prices used to build the table. Applied revisions are
    tracked in the table's ``_restated`` directory, so each run revalues only the pools and days whose prices it
    changes. An interrupted run is completed first, regardless of the current inputs, and rerunning with the same
    inputs returns the same changes.
    """
    spark = table.spark
    state_dir = f"{table.path}/_restated"
    swaps, pools, tokens, prices = market_tables
    check_unique_keys(pools, tokens, prices)
    join_keys = ["pool", "event_day"]
    revision_schema = SOURCES["price_revisions"]
    staged_schema = {**BUCKETS, "event_day": "date"}

    def build_restated_partitions() -> DataFrame:
        """Rebuild the affected day partitions, adding a null marker row to each in case it loses all its buckets."""
        applied_revisions = read_stored(spark, f"{state_dir}/applied", revision_schema)
        latest_revisions = winning_revisions(
            applied_revisions.union(revisions.selectExpr(*revision_schema))
        )
        latest_revisions = write_table(latest_revisions, f"{state_dir}/pending")
        changed_prices = find_changed_prices(
            apply_price_revisions(prices, applied_revisions), latest_revisions
        )
        pool_tokens = pools.selectExpr(
            "lower(pool) AS pool",
            "explode(array(lower(token0), lower(token1))) AS token",
        )
        affected_keys, observed = materialize_observing(
            skewed_join(pool_tokens, changed_prices, ["token"])
            .select(*join_keys)
            .distinct(),
            days="collect_set(event_day)",
        )
        days = observed["days"]
        swaps_in_range = (
            filter_by_date_range(swaps, "evt_block_time", min(days), max(days))
            if days
            else swaps.limit(0)
        )
        revalued = value_swaps(
            swaps_in_range,
            pools,
            tokens,
            apply_price_revisions(prices, latest_revisions),
            pool_days=affected_keys,
        )
        new_buckets = materialize(bucket_metrics(revalued, keep=["event_day"]))
        published = table.read(days)
        write_table(
            compare_buckets(
                published.join(affected_keys, join_keys, "left_semi"), new_buckets
            ),
            f"{state_dir}/changes",
        )
        return union_series(
            published.join(affected_keys, join_keys, "left_anti"),
            new_buckets,
            affected_keys.select("event_day").distinct(),
        )

    def publish_staged() -> None:
        if is_staged(spark, f"{state_dir}/staged") and not files.exists(
            spark, f"{state_dir}/staged/_PUBLISHED"
        ):
            staged = read_stored(spark, f"{state_dir}/staged", staged_schema)
            days = [
                day
                for (day,) in staged.filter("pool IS NULL")
                .select("event_day")
                .collect()
            ]
            table.replace_days(staged.filter("pool IS NOT NULL"), days)
            write_table(
                read_stored(spark, f"{state_dir}/pending", revision_schema),
                f"{state_dir}/applied",
            )
            files.create_marker(spark, f"{state_dir}/staged/_PUBLISHED")

    publish_staged()
    stage(
        spark,
        f"{state_dir}/staged",
        fingerprint_inputs(revisions, *market_tables),
        staged_schema,
        build_restated_partitions,
    )
    publish_staged()
    return read_stored(spark, f"{state_dir}/changes", BUCKET_CHANGES)


def compare_buckets(old_buckets: DataFrame, new_buckets: DataFrame) -> DataFrame:
    """Return the old and new metrics and the change type for every bucket in either input."""

    def prefix_metrics(buckets: DataFrame, prefix: str) -> DataFrame:
        aliased_columns = (
            f"fee_usd AS {prefix}_fee_usd",
            f"reserves_usd AS {prefix}_reserves_usd",
        )
        return buckets.selectExpr(
            "pool",
            "evt_block_time",
            *aliased_columns,
            f"yield_per_dollar AS {prefix}_yield",
        )

    change_kind_expr = "CASE WHEN old_yield IS NULL THEN 'added' WHEN new_yield IS NULL THEN 'removed' ELSE 'updated' END"
    joined = prefix_metrics(old_buckets, "old").join(
        prefix_metrics(new_buckets, "new"), ["pool", "evt_block_time"], "full"
    )
    return joined.withColumns(column_exprs(change_kind=change_kind_expr)).selectExpr(
        *BUCKET_CHANGES
    )


@job
def bucket_restatement(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    stored: str | None = None,
) -> DataFrame:
    """Propagate price revisions to the stored buckets and report the changes.

    Returns one row per added, updated or removed bucket with its old and new metrics. ``stored`` is the bucket
    table path; if omitted, a table is first built from the uncorrected prices. Later runs on a stored table
    report only the changes caused by additional revisions. The changes are written to ``<output>/changes``.
    """
    revisions, *market_tables = read_tables(
        spark, source, "price_revisions", *MARKET_TABLES
    )
    table = (
        bucket_table(spark, stored).existing()
        if stored
        else store_buckets(value_swaps(*market_tables))
    )
    changes = restate_buckets(table, market_tables, revisions)
    return write_table(
        changes, f"{output or generate_unique_path(spark, 'restatement')}/changes"
    )
