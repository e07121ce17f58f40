"""Watch a directory for per-swap CSV files and aggregate each file exactly once."""

from pyspark.sql import DataFrame, SparkSession

from tickyield.functions.sql import agg_exprs, total
from tickyield.plans.dashboard import union_series
from tickyield.plans.exports import aggregate_buckets_by_file, import_lines
from tickyield.registry import job
from tickyield.schemas import Schema
from tickyield.sources.export_lines import (
    with_file_metadata,
    number_lines,
    with_positions,
)
from tickyield.sources.store import read_stored, write_table
from tickyield.sources.tables import Source, read_table
from tickyield.streaming.feeds import FOLDER_OPTIONS, LiveTable
from tickyield.streaming.replay import Replay, replay_deliveries
from tickyield.workspace import generate_unique_path

FILE_RECEIPTS: Schema = {
    "file_name": "string",
    "pair": "string",
    "accepted_lines": "bigint",
    "bucket_count": "bigint",
    "fee_usd": "double",
    "last_bucket": "timestamp",
}


def build_file_receipts(
    lines: DataFrame, swaps: DataFrame, buckets: DataFrame
) -> DataFrame:
    """Build one ingestion summary row per file in ``lines``, including files with no accepted lines."""
    aggregations = agg_exprs(
        pair="max(pair)",
        accepted_lines="coalesce(sum(count), 0)",
        bucket_count="count(pair)",
        fee_usd=total("fee_usd"),
        last_bucket="max(evt_block_time)",
    )
    combined = union_series(
        lines.filter("line_no = 1").select("file_name"),
        swaps.groupBy("file_name").count(),
        buckets,
    )
    return combined.groupBy("file_name").agg(*aggregations)


def live_export_roll_up(
    spark: SparkSession, folder: str, output: str, **options: str
) -> LiveTable:
    """Build a live ledger of the export files ingested from ``folder``. Files must appear atomically.

    The ``swaps``, ``buckets``, ``quarantine`` and ``ledger`` tables are appended to under ``output``. A file is
    recorded in the ledger last, after its other outputs are written. Options such as ``maxFilesPerTrigger`` are
    passed to the reader, but don't suit directories of part files, which must be read in a single micro-batch.
    """

    def merge_batch(batch_df: DataFrame, batch: str) -> None:
        paths = {
            table: f"{output}/{table}/batch={batch}"
            for table in ("swaps", "quarantine", "buckets", "ledger")
        }
        lines = write_table(number_lines(with_positions(batch_df)), f"{output}/staged")
        swaps = import_lines(lines, paths["swaps"], paths["quarantine"])
        buckets = write_table(aggregate_buckets_by_file(swaps), paths["buckets"])
        write_table(build_file_receipts(lines, swaps, buckets), paths["ledger"])

    def read_ledger() -> DataFrame:
        return read_stored(spark, f"{output}/ledger", FILE_RECEIPTS).selectExpr(
            *FILE_RECEIPTS
        )

    text_stream = spark.readStream.options(**FOLDER_OPTIONS | options).text(folder)
    return LiveTable(
        with_file_metadata(text_stream, folder), output, merge_batch, read_ledger
    )


@job
def stream_export_files(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Stream per-swap CSV files from a landing directory, aggregating each exactly once.

    Returns the ledger: one summary row per file, including files with no accepted lines.
    """
    output = output or generate_unique_path(spark, "export-watch")
    replay = Replay.of_files(
        read_table(spark, source, "swap_exports"), f"{output}/replay"
    )
    return replay_deliveries(live_export_roll_up(spark, replay.inbox, output), replay)
