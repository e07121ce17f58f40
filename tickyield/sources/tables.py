"""Read source tables from Parquet or a catalog and validate them before use."""

import re
import uuid
from collections.abc import Mapping
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tickyield.functions.clock import event_day
from tickyield.functions.sql import column_exprs
from tickyield.schemas import (
    COLUMN_ALIASES,
    OPTIONAL_COLUMNS,
    SOURCES,
    WIDE_INTEGER_COLUMNS,
)
from tickyield.session import run_concurrently

# A directory containing <table>.parquet for every table, or a mapping from table name to path or catalog name.
Source = str | Mapping[str, str]

MARKET_TABLES = ("swaps", "pools", "tokens", "prices")

# Materialized tables that a mapping may also include, so reports can read them instead of the raw swaps.
STORED_TABLES = ("swap_metrics", "buckets")


class SourceError(ValueError):
    """Raised when a source table is not configured or fails validation."""


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a source table and apply :func:`conform_to_schema`. A location without '/' is a catalog name."""
    if isinstance(source, Mapping) and name not in source:
        raise SourceError(f"{name}: no location is given")
    location = (
        str(source[name]) if isinstance(source, Mapping) else f"{source}/{name}.parquet"
    )
    return conform_to_schema(
        spark.read.parquet(location) if "/" in location else spark.read.table(location),
        name,
    )


def read_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    """Read several source tables, listing their files and fetching their schemas concurrently."""
    return run_concurrently(
        spark, *(partial(read_table, spark, source, name) for name in names)
    )


def get_stored_path(source: Source, name: str) -> str | None:
    """Return the configured location of one of the ``STORED_TABLES``, or None if there is none."""
    return source.get(name) if isinstance(source, Mapping) else None


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Rename and cast columns to the declared schema, or raise an error listing all missing or incompatible ones.

    Columns that are not in the schema pass through unchanged.
    """
    actual_types = dict(df.dtypes)
    casts, errors = {}, []
    for column, expected_type in SOURCES[name].items():
        alias = COLUMN_ALIASES.get(column)
        if column not in actual_types and alias in actual_types:
            df, actual_types[column] = (
                df.withColumnRenamed(alias, column),
                actual_types[alias],
            )
        if column not in actual_types:
            if column not in OPTIONAL_COLUMNS:
                errors.append(f"{column} is missing")
        elif actual_types[column] != expected_type:
            casts[column] = _safe_cast_sql(column, actual_types[column], expected_type)
            if casts[column] is None:
                errors.append(
                    f"{column} is {actual_types[column]}, not {expected_type}"
                )
    if errors:
        raise SourceError(f"{name}: {'; '.join(errors)}")
    return df.withColumns(column_exprs(**casts)) if casts else df


def _safe_cast_sql(column: str, source_type: str, target_type: str) -> str | None:
    """Return SQL that casts a column while preserving its meaning, or None if no safe cast exists."""
    is_decimal = source_type.startswith("decimal")
    is_integral = source_type in ("tinyint", "smallint", "int", "bigint") or (
        is_decimal and source_type.endswith(",0)")
    )
    is_wide_integer = column in WIDE_INTEGER_COLUMNS
    if is_integral and (is_wide_integer or target_type in ("int", "bigint", "double")):
        return f"CAST({column} AS {target_type})"
    if target_type == "double" and (is_decimal or source_type == "float"):
        return f"double({column})"
    if is_wide_integer and source_type == "double":
        return (
            f"CASE WHEN {column} IS NOT NULL THEN format_string('%.0f', {column}) END"
        )
    return {
        ("timestamp_ntz", "timestamp"): f"timestamp(concat(string({column}), 'Z'))",
        ("timestamp_ntz", "date"): f"date({column})",
        ("timestamp", "date"): event_day(column),
    }.get((source_type, target_type))


def check_unique_keys(pools: DataFrame, tokens: DataFrame, prices: DataFrame) -> None:
    """Raise on a duplicate pool, token or (token, day) key, which would fan out joins and inflate swaps and fees."""
    keys = (
        pools.selectExpr("'pools' AS name", "lower(pool) AS key")
        .union(tokens.selectExpr("'tokens'", "lower(contract_address)"))
        .union(
            prices.selectExpr(
                "'prices'", "concat(lower(contract_address), ' on ', string(price_day))"
            )
        )
    )
    duplicate = keys.groupBy("name", "key").count().filter("count > 1").first()
    if duplicate:
        raise SourceError(
            f"{duplicate['name']}: {duplicate['key']} is listed {duplicate['count']} times"
        )


def fingerprint_inputs(*tables: DataFrame) -> str:
    """Return a fingerprint that changes whenever an input file of the tables is added, removed or rewritten.

    Changes to a table without input files cannot be detected, so it yields a new fingerprint on every call.
    """
    input_files = [table.inputFiles() for table in tables]
    if not all(input_files):
        return uuid.uuid4().hex
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(url))
        for urls in input_files
        for url in urls
    ]
    file_metadata = tables[0].sparkSession.read.load(
        escaped_paths, "binaryFile", recursiveFileLookup=True
    )
    return str(
        file_metadata.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]
    )
