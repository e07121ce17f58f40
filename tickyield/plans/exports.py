"""Import and export swaps and time series as CSV files."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tickyield.functions.clock import time_bucket
from tickyield.functions.pool_math import pair_label
from tickyield.functions.sql import agg_exprs, column_exprs
from tickyield.operators.buckets import (
    SERIES_KEYS,
    SWAP_AGGREGATES,
    filter_complete_buckets,
)
from tickyield.operators.valuation import RANGE_PRICES, filter_pools, with_range_prices
from tickyield.plans.core import read_buckets, read_valued_swaps
from tickyield.plans.dashboard import union_series
from tickyield.registry import job
from tickyield.schemas import BUCKETS, SWAP_METRICS
from tickyield.session import run_concurrently
from tickyield.sources import csv_files
from tickyield.sources.export_lines import (
    parse_accepted_swaps,
    filter_export_lines,
    read_export_folder,
    select_rejected_lines,
    validate_lines,
)
from tickyield.sources.store import write_table
from tickyield.sources.tables import Source, read_table
from tickyield.workspace import materialize, generate_unique_path


def import_lines(lines: DataFrame, swaps_path: str, quarantine_path: str) -> DataFrame:
    """Write valid export lines as typed swaps, quarantine the rejected lines, and return the stored swaps."""
    validated_lines = validate_lines(lines)
    swaps, _ = run_concurrently(
        lines.sparkSession,
        lambda: write_table(parse_accepted_swaps(validated_lines), swaps_path),
        lambda: write_table(select_rejected_lines(validated_lines), quarantine_path),
    )
    return swaps


def aggregate_buckets_by_file(swaps: DataFrame) -> DataFrame:
    """Aggregate imported swaps into half-hour buckets, with one series per file even if it contains multiple pools.

    Each bucket takes its last non-null labels, and the series takes the pair label of its earliest bucket.
    """
    last_label_exprs = {
        name: f"max_by({name}, struct(evt_block_time, line_no)) FILTER (WHERE {name} IS NOT NULL)"
        for name in SERIES_KEYS
    }
    totals = swaps.groupBy("file_name", expr(f"{time_bucket()} AS evt_block_time")).agg(
        *agg_exprs(**last_label_exprs, **SWAP_AGGREGATES)
    )
    pair_expr = f"first({pair_label()}) OVER (PARTITION BY file_name ORDER BY evt_block_time) AS pair"
    return filter_complete_buckets(totals).selectExpr("file_name", pair_expr, *BUCKETS)


def _read_lines(spark: SparkSession, source: Source, folder: str | None) -> DataFrame:
    return (
        read_export_folder(spark, folder)
        if folder
        else filter_export_lines(read_table(spark, source, "swap_exports"))
    )


@job
def watchlist_swap_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    addresses: Iterable[str] | None = None,
) -> DataFrame:
    """Export the valued swaps of a small set of pools as CSV.

    ``addresses`` selects the pools and defaults to the source's watchlist. The result is read back from the files,
    so it matches exactly what downstream consumers receive.
    """
    output = output or generate_unique_path(spark, "swap-export")
    selected_pools = (
        read_table(spark, source, "watchlist") if addresses is None else addresses
    )
    metrics = with_range_prices(read_valued_swaps(spark, source, selected_pools))
    export_df = metrics.selectExpr(
        *(name for name in (*SWAP_METRICS, *RANGE_PRICES) if name in metrics.columns)
    )
    csv_files.write_swap_csv(export_df, output)
    return csv_files.read_csv(spark, output, dict(export_df.dtypes))


@job
def export_file_import(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load per-swap CSV files from different producers into one typed table.

    Reads from ``folder`` if given, otherwise from the source's archived lines. Valid lines are written to
    ``<output>/swaps``, and invalid lines to ``<output>/quarantine`` with a rejection reason.
    """
    output = output or generate_unique_path(spark, "swap-import")
    return import_lines(
        _read_lines(spark, source, folder), f"{output}/swaps", f"{output}/quarantine"
    )


@job
def export_file_buckets(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Aggregate each per-swap CSV file into a separate half-hour series and write it as CSV.

    Use this for historical data that is only available as files. Reads from ``folder`` if given, otherwise from the
    source's archived lines. Returns one row per file and half-hour bucket.
    """
    buckets = materialize(
        aggregate_buckets_by_file(
            parse_accepted_swaps(validate_lines(_read_lines(spark, source, folder)))
        )
    )
    csv_files.write_series_csv(
        buckets,
        output or generate_unique_path(spark, "file-series"),
        series="file_name",
    )
    return buckets


@job
def bucket_csv_publish(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    addresses: Iterable[str] | None = None,
    shard_digits: int = 1,
) -> DataFrame:
    """Export the half-hour series as CSV files that can be looked up by pair.

    If ``addresses`` is given, each pool is written to its own file in a directory named after its pair. Otherwise,
    all pools are written to sharded files. The result is read back from the files.
    """
    output = output or generate_unique_path(spark, "bucket-csv")
    buckets = filter_pools(read_buckets(spark, source), addresses)
    if addresses is None:
        csv_files.write_bucket_csv(buckets, output, shard_digits)
    else:
        csv_files.write_series_csv(
            buckets.withColumns(column_exprs(pair=pair_label())), output
        )
    return csv_files.read_bucket_csv(spark, output)


@job
def bucket_history_union(spark: SparkSession, source: Source) -> DataFrame:
    """Union the buckets from archived files with the current buckets.

    ``origin`` identifies each row's source. Overlapping rows are kept, since neither source is authoritative.
    """
    lines = _read_lines(spark, source, None)
    return union_series(
        aggregate_buckets_by_file(
            parse_accepted_swaps(validate_lines(lines))
        ).selectExpr("'export' AS origin", "*"),
        read_buckets(spark, source).selectExpr("'current' AS origin", "*"),
    )
