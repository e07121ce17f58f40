"""CSV interchange with other tools: per-swap exports and published bucket series.

A write/read round trip preserves all values. Columns are always resolved by name from each file's own header.
"""

import hashlib
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, spark_partition_id

from tickyield.functions.csv_text import (
    column_names,
    safe_folder_name,
    parse_event_time,
)
from tickyield.functions.pool_math import pair_label
from tickyield.functions.sql import agg_exprs, column_exprs
from tickyield.operators.joins import skewed_join
from tickyield.schemas import BUCKETS, SNAPSHOT, Schema, to_ddl
from tickyield.session import get_shuffle_partitions
from tickyield.sources import files
from tickyield.sources.export_lines import EXPORT_PREFIX
from tickyield.sources.store import create_empty_df, create_overwrite_writer
from tickyield.sources.tables import SourceError
from tickyield.workspace import materialize_observing

_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# An empty cell is null and a quoted empty cell is the empty string. Spark distinguishes them only if nullValue
# is non-empty, so a Unicode noncharacter is used as a sentinel.
_READ_OPTIONS = {
    "escape": '"',
    "multiLine": True,
    "nullValue": chr(0xFFFF),
    "recursiveFileLookup": True,
}

# Cells may contain line breaks, so files are not splittable and each is read by one task. This many swaps is ~14 MB.
SWAPS_PER_PART = 20_000

_SHARD = "pair_shard"


def _write(df: DataFrame, path: str, partition_column: str, *sort_columns: str) -> None:
    create_overwrite_writer(
        df.sortWithinPartitions(partition_column, *sort_columns), path, partition_column
    ).save(format="csv", **_WRITE_OPTIONS)


def write_swap_csv(metrics: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one ``file_name=raw_data_<pair>_<id>`` partition of time-ordered swaps per pool.

    High-volume pools are split into part files of about ``SWAPS_PER_PART`` rows, each with a header. The importer
    reads them as one logical file.
    """
    file_name_expr = (
        f"concat('{EXPORT_PREFIX}_', {safe_folder_name(pair_label(), 'pool')})"
    )
    sort_columns = [
        column for column in ("evt_block_time", "evt_seq") if column in metrics.columns
    ]
    # Range partitioning scans its input twice, so materialize it first. The last key lets duplicate swaps span
    # partitions.
    materialized, stats = materialize_observing(metrics, swaps="count(*)")
    num_partitions = max(1, ceil(stats["swaps"] / SWAPS_PER_PART))
    repartitioned = materialized.repartitionByRange(
        num_partitions, "pool", *sort_columns, spark_partition_id()
    )
    _write(
        repartitioned.withColumns(column_exprs(file_name=file_name_expr)),
        path,
        "file_name",
        *sort_columns,
    )


def write_series_csv(buckets: DataFrame, path: str, series: str = "pool") -> None:
    """Overwrite ``path`` with one time-ordered file per ``series``, in a partition named after its ``pair``."""
    labelled = buckets.selectExpr(
        *BUCKETS, f"{safe_folder_name('pair', series)} AS series"
    )
    num_partitions = get_shuffle_partitions(buckets.sparkSession)
    _write(
        labelled.repartition(num_partitions, "series"), path, "series", "evt_block_time"
    )


def write_bucket_csv(buckets: DataFrame, path: str, shard_digits: int = 1) -> None:
    """Overwrite ``path`` with sharded bucket series, keeping each pool's series in one file, sorted by time.

    One file per pool would create millions of small files, so series share files. The shard key is the first
    ``shard_digits`` hex digits of the pair's MD5 hash, which :func:`read_bucket_csv` uses to locate a pair.
    """
    sharded = buckets.selectExpr(
        *BUCKETS, f"left(md5({pair_label()}), {shard_digits}) AS {_SHARD}"
    )
    series_keys = ("symbol0", "symbol1", "pool")
    files_per_shard = max(
        1, get_shuffle_partitions(buckets.sparkSession) // 16**shard_digits
    )
    repartitioned = sharded.repartition(
        _SHARD, expr(f"pmod(xxhash64(pool), {files_per_shard})")
    )
    _write(repartitioned, path, _SHARD, *series_keys, "evt_block_time")


def read_bucket_csv(
    spark: SparkSession, path: str, pair: str | None = None
) -> DataFrame:
    """Read bucket series from a file or directory, add a ``pair`` column and optionally filter to one pair."""
    if pair is not None:
        shards = [
            name
            for name in files.list_names(spark, path)
            if name.startswith(f"{_SHARD}=")
        ]
        full_shard_name = (
            f"{_SHARD}={hashlib.md5(pair.encode(), usedforsecurity=False).hexdigest()}"
        )
        if shards:
            path = f"{path}/{full_shard_name[: len(shards[0])]}"
            if not files.exists(spark, path):
                return create_empty_df(spark, SNAPSHOT)
    labelled = read_csv(spark, path, BUCKETS).selectExpr(f"{pair_label()} AS pair", "*")
    return labelled if pair is None else labelled.filter(col("pair") == pair)


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the schema's columns from all CSV files under a path, regardless of each file's column order.

    Spark's reader matches columns by position across files, which would silently misalign values. Rows are instead
    read as untyped cells and joined to their file's header. A missing column or a malformed cell raises an error.
    """
    headers, stats = _read_headers(spark, path, schema)
    if stats["unfit"]:
        raise SourceError(
            f"{stats['unfit']} lacks a single header with the columns {', '.join(schema)}"
        )
    if not stats["width"]:
        return create_empty_df(spark, schema)
    raw_schema = {f"cell{index}": "string" for index in range(stats["width"])}
    raw_rows = spark.read.schema(to_ddl(raw_schema)).options(**_READ_OPTIONS).csv(path)
    cells = raw_rows.selectExpr(
        "_metadata.file_path AS file", f"array({', '.join(raw_schema)}) AS cells"
    )
    cast_exprs = (
        f"{_cast_cell(f'element_at(cells, places[{index}])', data_type)} AS {name}"
        for index, (name, data_type) in enumerate(schema.items())
    )
    is_header = f"element_at(cells, places[0]) <=> '{next(iter(schema))}'"
    return (
        skewed_join(cells, headers, ["file"])
        .filter(f"NOT {is_header}")
        .selectExpr(*cast_exprs)
    )


def _read_headers(
    spark: SparkSession, path: str, schema: Schema
) -> tuple[DataFrame, dict]:
    """Return the positions (``places``) of the schema's columns in each file, and header statistics.

    ``width`` is the maximum column count, and ``unfit`` names a file without a valid, unambiguous header, if any.
    """
    positions_sql = ", ".join(
        f"int(array_position(names, '{name}'))" for name in schema
    )
    header_filter = "FILTER (WHERE array_min(places) > 0)"
    unambiguous_positions = f"CASE WHEN min(places) {header_filter} = max(places) {header_filter} THEN min(places) {header_filter} END"
    headers = (
        spark.read.text(path, recursiveFileLookup=True)
        .filter("_metadata.file_block_start = 0")
        .selectExpr(
            "_metadata.file_path AS file",
            f"if(contains(value, '{next(iter(schema))}'), value, NULL) AS line",
        )
        .distinct()
        .withColumns(
            column_exprs(names=column_names("line"), places=f"array({positions_sql})")
        )
        .groupBy("file")
        .agg(
            *agg_exprs(
                width=f"max(array_size(names)) {header_filter}",
                places=unambiguous_positions,
            )
        )
    )
    return materialize_observing(
        headers, width="max(width)", unfit="min(if(places IS NULL, file, NULL))"
    )


def _cast_cell(cell: str, data_type: str) -> str:
    """Build SQL to cast a cell, accepting other tools' formats: inf, NaN for null, and integers like -120.0."""
    if data_type == "timestamp":
        error_expr = f"raise_error(concat('not a time: ', {cell}))"
        return f"CASE WHEN {cell} IS NOT NULL THEN coalesce({parse_event_time(cell)}, {error_expr}) END"
    if data_type in ("double", "int"):
        return f"CAST(nanvl(double({cell}), NULL) AS {data_type})"
    return f"CAST({cell} AS {data_type})"
