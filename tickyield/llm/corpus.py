"""Helpers for reading, deduplicating and filtering document tables."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from tickyield.llm.arrays import CHUNK_BYTES
from tickyield.sources import files
from tickyield.workspace import materialize_observing

# Row-count threshold for broadcasting tables with a few numeric columns. Larger tables are shuffled.
BROADCAST_ROWS = 500_000

# Spark's defaults suit narrow rows: it decodes 4,096 rows per batch regardless of size, and sends Python up to 64 MB.
# Every running task holds several copies of such a batch, both on-heap and off-heap.
TEXT_BATCH_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * CHUNK_BYTES),
}


def configure_text_batches(spark: SparkSession) -> list[str]:
    """Apply any ``TEXT_BATCH_SETTINGS`` not already set on the session, and return the keys that were added."""
    added_keys = [
        key for key in TEXT_BATCH_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in added_keys:
        spark.conf.set(key, TEXT_BATCH_SETTINGS[key])
    return added_keys


@contextmanager
def text_batches(spark: SparkSession) -> Iterator[None]:
    """Apply :func:`configure_text_batches` for the duration of a ``with`` block."""
    added_keys = configure_text_batches(spark)
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)


def read_corpus(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    """Read a table from ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def read_or_materialize(
    spark: SparkSession, folder: str, rows: Callable[[], DataFrame]
) -> DataFrame:
    """Read the completed table from a folder, computing and writing it first if none exists.

    Each attempt writes to its own subfolder, so partial output is never read and does not block a retry.
    """
    attempt_paths = (f"{folder}/{name}" for name in files.list_names(spark, folder))
    path = next(
        (
            candidate
            for candidate in attempt_paths
            if files.exists(spark, f"{candidate}/_FINISHED")
        ),
        None,
    )
    if path is None:
        path = f"{folder}/{uuid.uuid4().hex}"
        rows().write.parquet(path)
        files.create_marker(spark, f"{path}/_FINISHED")
    return spark.read.parquet(path)


def deduplicate_by_key(
    rows: DataFrame, key: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``content_column`` value per key.

    Only keys are shuffled to detect duplicates. If there are none, deduplication is skipped.
    """
    rows = rows.filter(f"{key} IS NOT NULL")
    duplicate_keys_df = rows.groupBy(key).count().filter("count > 1").select(key)
    if duplicate_keys_df.isEmpty():
        return rows
    duplicate_keys_df = materialize_for_join(duplicate_keys_df)
    deduped_df = (
        rows.selectExpr(key, "struct(*) AS whole")
        .join(duplicate_keys_df, key, "left_semi")
        .groupBy(key)
        .agg(
            expr(
                f"max_by(whole, struct(whole.{content_column}, to_json(whole))) AS whole"
            )
        )
    )
    return rows.join(
        duplicate_keys_df, rows[key] == duplicate_keys_df[key], "left_anti"
    ).union(deduped_df.select("whole.*"))


def select_document_texts(docs_df: DataFrame, **extra_columns: str) -> DataFrame:
    """Return one row per document with ``doc_id``, a non-null ``text`` and any ``extra_columns`` SQL expressions."""
    aliased_exprs = (f"{sql} AS {name}" for name, sql in extra_columns.items())
    return deduplicate_by_key(
        docs_df.selectExpr(
            "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text", *aliased_exprs
        )
    )


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame for a join, with a broadcast hint if it has at most ``BROADCAST_ROWS`` rows."""
    materialized_df, metrics = materialize_observing(rows, n="count(*)")
    return (
        broadcast(materialized_df)
        if metrics["n"] <= BROADCAST_ROWS
        else materialized_df
    )


def exclude_documents(docs_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the deduplicated documents whose ``doc_id`` is not in ``rejected_df``, preserving all columns."""
    docs_df = deduplicate_by_key(docs_df)
    rejected_df = materialize_for_join(rejected_df.select("doc_id"))
    return docs_df.join(
        rejected_df, docs_df["doc_id"] == rejected_df["doc_id"], "left_anti"
    )


def held_out(num_folds: int) -> str:
    """Build a SQL predicate that selects one in ``num_folds`` documents, by ID hash, to hold out from training."""
    return f"(crc32(binary(string(doc_id))) % {num_folds} = 0)"
