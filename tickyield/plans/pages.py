"""Dashboard pages built from stored results, so serving them never reads the source tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tickyield.functions.pool_math import pair_label
from tickyield.plans.dashboard import (
    get_latest_buckets,
    number_buckets,
    number_swaps,
    select_pairs,
    union_series,
)
from tickyield.plans.refresh import refresh_tables
from tickyield.registry import job
from tickyield.schemas import BUCKETS, Schema
from tickyield.sources import csv_files, files
from tickyield.sources.store import DailyTable, bucket_table, swap_table
from tickyield.sources.tables import Source, get_stored_path
from tickyield.workspace import materialize, generate_unique_path

DEFAULT_PAIRS = ("KIVRO_WVELM", "TALMU_WVELM", "NERZA_WVELM")


def serve_pages(
    spark: SparkSession, pairs: Iterable[str], swaps_path: str, buckets_path: str
) -> DataFrame:
    """Return the pages for ``pairs``, each series in time order. Each path may hold a table or published CSV files."""
    pairs = list(pairs)
    for name, path in (("swap_metrics", swaps_path), ("buckets", buckets_path)):
        if not files.list_names(spark, path):
            raise FileNotFoundError(f"{name}: there is no stored result at {path}")
    swaps = _read_rows_for_pairs(
        swap_table(spark, swaps_path), {**BUCKETS, "evt_seq": "bigint"}, pairs
    )
    buckets = _read_rows_for_pairs(bucket_table(spark, buckets_path), BUCKETS, pairs)
    pages = union_series(
        get_latest_buckets(buckets).selectExpr(
            "'latest' AS page", "1L AS point_no", *BUCKETS
        ),
        number_buckets(buckets).selectExpr(
            "'aggregated' AS page", "point_no", *BUCKETS
        ),
        number_swaps(swaps).selectExpr(
            "'swap' AS page", "point_no", "evt_seq", *BUCKETS
        ),
    )
    key_columns = ["pool", "point_no", "evt_block_time", "evt_seq"]
    value_columns = (name for name in BUCKETS if name not in key_columns)
    return pages.selectExpr(
        "page", f"{pair_label()} AS pair", *key_columns, *value_columns
    ).orderBy("page", "pool", "point_no")


def _read_rows_for_pairs(
    table: DailyTable, csv_schema: Schema, pairs: list[str]
) -> DataFrame:
    """Read the rows for ``pairs`` directly from a Parquet table, or materialize them as Parquet from CSV files."""
    if table.days():
        return select_pairs(table.read(), pairs)
    return materialize(
        select_pairs(csv_files.read_csv(table.spark, table.path, csv_schema), pairs)
    )


@job
def stored_dashboard_pages(
    spark: SparkSession,
    source: Source,
    pairs: Iterable[str] = DEFAULT_PAIRS,
    output: str | None = None,
) -> DataFrame:
    """Serve the front page and both detail pages for each pair from stored results.

    Returns one row per pool and data point on the ``latest``, ``aggregated`` or ``swap`` page. Reads the source's
    ``swap_metrics`` and ``buckets`` tables; if either is not configured, both are first refreshed under ``output``.
    """
    paths = get_stored_path(source, "swap_metrics"), get_stored_path(source, "buckets")
    if not all(paths):
        output = output or generate_unique_path(spark, "dashboard")
        refresh_tables(spark, source, output, last_stage="buckets")
        paths = f"{output}/swaps", f"{output}/buckets"
    return serve_pages(spark, pairs, *paths)
