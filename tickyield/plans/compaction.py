"""Compact the small batch partitions that micro-batches and late loads create in the per-swap table.

A batch partition is a directory ``event_day=<day>/batch=<name>``. Each run stages its output in
``<table>/_compaction/<run>``, which is hidden from readers of the table. It validates the compacted days before
committing them by renaming directories. Replaced partitions stay in the run directory until the table's owner
expires it; nothing is deleted.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tickyield.functions.clock import event_day
from tickyield.functions.sql import agg_exprs, column_exprs, total
from tickyield.plans.core import select_stored_swap_columns, validate_and_value_swaps
from tickyield.registry import job
from tickyield.sources import files
from tickyield.sources.store import DailyTable, swap_table
from tickyield.sources.tables import Source
from tickyield.workspace import generate_unique_path

# A file counts as small if its size is below spark.sql.files.maxPartitionBytes divided by this value.
FILES_PER_TASK = 8


def compact_days(table: DailyTable) -> list[str]:
    """Compact every day with multiple batch partitions and return those days.

    Interrupted commits are completed first. Batches written concurrently are left for the next run. A streaming
    query must have committed its last batch, since it would otherwise write that batch again.
    """
    spark = table.spark
    staging_root = f"{table.path}/_compaction"
    for run_id in files.list_names(spark, staging_root):
        _commit_compacted_days(table, run_id)
    day_dirs = (f"{table.day}={day}" for day in table.days())
    batches_by_day = {
        day: batch_dirs
        for day in day_dirs
        if len(batch_dirs := _list_partition_dirs(spark, f"{table.path}/{day}")) > 1
    }
    if not batches_by_day:
        return []
    run_id, batch_dirs = uuid.uuid4().hex, [
        f"{day}/{batch_dir}"
        for day in batches_by_day
        for batch_dir in batches_by_day[day]
    ]
    reader = spark.read.options(basePath=table.path, mergeSchema=True)
    batches_df = reader.parquet(
        *(f"{table.path}/{batch_dir}" for batch_dir in batch_dirs)
    )
    original_df = batches_df.drop("batch")
    staging_table = DailyTable(
        spark,
        f"{staging_root}/{run_id}/merged",
        dict(original_df.dtypes),
        table.day,
        table.order,
    )
    staging_table.as_laid_out().overwrite(
        _repartition_small_files(batches_df, table.day)
    )
    if _compute_daily_checksums(
        staging_table.read(), table.day
    ) != _compute_daily_checksums(original_df, table.day):
        raise OSError(
            f"{staging_table.path} differs from the pieces that it was made from, which stay as they are"
        )
    for batch_dir in batch_dirs:
        files.create_marker(spark, f"{staging_root}/{run_id}/covers/{batch_dir}")
    files.create_marker(spark, f"{staging_root}/{run_id}/_CHECKED")
    _commit_compacted_days(table, run_id)
    return [day.partition("=")[2] for day in batches_by_day]


def _repartition_small_files(stored: DataFrame, day_col: str) -> DataFrame:
    """Return all rows, rebalancing those from small files by day. Large files would not benefit from the shuffle."""
    max_partition_bytes = (
        stored.sparkSession._jsparkSession.sessionState()
        .conf()
        .filesMaxPartitionBytes()
    )
    is_small = f"_metadata.file_size < {max_partition_bytes // FILES_PER_TASK}"
    small_files_df, large_files_df = (
        stored.filter(predicate).drop("batch")
        for predicate in (is_small, f"NOT {is_small}")
    )
    return large_files_df.union(small_files_df.hint("rebalance", day_col))


def _list_partition_dirs(spark: SparkSession, path: str) -> list[str]:
    return [
        name
        for name in files.list_names(spark, path)
        if "=" in name and not name.startswith(".")
    ]


def _compute_daily_checksums(df: DataFrame, day_col: str) -> set[tuple]:
    """Return each day's row count and sum of row hashes, which is order-independent and sensitive to duplicates."""
    checksum_expr = "sum(CAST(xxhash64(string(struct(*))) AS decimal(38)))"
    return set(
        df.groupBy(day_col)
        .agg(*agg_exprs(rows="count(*)", digest=checksum_expr))
        .collect()
    )


def _commit_compacted_days(table: DailyTable, run_id: str) -> None:
    """Replace the source batch partitions with a validated run's compacted output.

    A day is committed once its output has been moved out of the run directory.
    """
    spark = table.spark
    run_dir = f"{table.path}/_compaction/{run_id}"
    if not files.exists(spark, f"{run_dir}/_CHECKED"):
        return
    for day in _list_partition_dirs(spark, f"{run_dir}/merged"):
        files.make_folder(spark, f"{run_dir}/replaced/{day}")
        source_batch_dirs = set(_list_partition_dirs(spark, f"{run_dir}/covers/{day}"))
        for batch_dir in source_batch_dirs.intersection(
            _list_partition_dirs(spark, f"{table.path}/{day}")
        ):
            files.move(
                spark,
                f"{table.path}/{day}/{batch_dir}",
                f"{run_dir}/replaced/{day}/{batch_dir}",
            )
        files.move(
            spark,
            f"{run_dir}/merged/{day}",
            f"{table.path}/{day}/batch=merged-{run_id}",
        )


@job
def swap_table_compaction(
    spark: SparkSession, source: Source, stored: str | None = None
) -> DataFrame:
    """Compact each day of the per-swap table into one batch partition, so readers open fewer, larger files.

    ``stored`` is the table path; if omitted, a table is first built by simulating daily loads. Returns control
    totals per pool and day, read from the compacted table.
    """
    table = (
        swap_table(spark, stored).existing()
        if stored
        else swap_table(spark, generate_unique_path(spark, "daily-loads"))
    )
    if not stored:
        batch_column = column_exprs(
            batch=f"concat('load-', string({event_day('ingested_at')}))"
        )
        metrics = validate_and_value_swaps(spark, source, by_day=True)
        table.as_laid_out().record_batches(
            select_stored_swap_columns(metrics).withColumns(batch_column)
        )
    compact_days(table)
    aggregates = agg_exprs(
        swap_count="count(*)",
        event_count="count(DISTINCT evt_seq)",
        load_count=f"count(DISTINCT {event_day('ingested_at')})",
        fee_usd=total("fee_usd"),
        reserves_usd="avg(reserves_usd)",
    )
    return table.read().groupBy("pool", "event_day").agg(*aggregates)
