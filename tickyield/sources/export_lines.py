"""Read per-swap CSV exports as raw lines and parse them into typed swaps.

The files come from many tools and may be corrupt, so each line is validated independently against its own file's
header. A malformed line or file never blocks the others.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickyield.functions import csv_text
from tickyield.functions.numbers import finite_or_null, whole
from tickyield.functions.sql import column_exprs
from tickyield.operators.joins import salted_join
from tickyield.operators.ranking import with_running_sums
from tickyield.sources import files
from tickyield.workspace import materialize

EXPORT_PREFIX = "raw_data"

# Columns required for aggregation.
_LABELS = ("pool", "symbol0", "symbol1")
_TICKS = ("low_tick", "top_tick")
_DOLLARS = ("token0_reserve_usd", "token1_reserve_usd", "fee0_usd", "fee1_usd")
_REQUIRED_COLUMNS = ("evt_block_time", *_LABELS, *_TICKS, *_DOLLARS)


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the export files under a directory as rows of ``file_name``, ``line_no`` and ``line_text``."""
    lines = with_file_metadata(
        spark.read.text(folder, recursiveFileLookup=True), folder
    )
    return materialize(number_lines(materialize(with_positions(lines))))


def with_file_metadata(raw_lines: DataFrame, folder: str) -> DataFrame:
    """Add the file name and input split to batch or streaming lines, keeping only export files.

    The file name is the path relative to ``folder``. Spark writes directories of part files rather than named files,
    so the parts under ``file_name=<name>`` are treated as one file with that name. Exports are identified by the
    prefix of their base name, in any subdirectory.
    """
    root_url = files.get_qualified_url(raw_lines.sparkSession, folder).rstrip("/")
    url_decode = "url_decode(replace({}, '+', '%2B'))".format
    is_export = f"startswith(coalesce(given_name, substring_index(path, '/', -1)), '{EXPORT_PREFIX}')"
    name_if_export = f"if({is_export}, array(coalesce(given_name, path)), NULL)"
    return (
        raw_lines.selectExpr(
            f"{url_decode(f'substring(_metadata.file_path, {len(root_url) + 2})')} AS path",
            "struct(length(_metadata.file_name), _metadata.file_name, _metadata.file_block_start) AS split",
            "value AS line_text",
        )
        .withColumns(
            column_exprs(
                given_name=url_decode(
                    "nullif(regexp_extract(path, '(?:^|/)file_name=([^/]+)/'), '')"
                )
            )
        )
        .selectExpr(f"explode({name_if_export}) AS file_name", "split", "line_text")
    )


def filter_export_lines(lines: DataFrame) -> DataFrame:
    """Filter archived lines to those from export files."""
    return lines.filter(col("file_name").startswith(EXPORT_PREFIX))


def with_positions(lines: DataFrame) -> DataFrame:
    """Add a ``position`` that increases monotonically within each split. The lines must still be in read order."""
    return lines.withColumns(column_exprs(position="monotonically_increasing_id()"))


def number_lines(lines: DataFrame) -> DataFrame:
    """Number each file's lines from 1. A large file's splits are numbered independently, then offset.

    The input is scanned twice, so it must be materialized or a micro-batch: two scans may split files differently.
    """
    numbered = with_running_sums(
        lines.withColumnRenamed("split", "slice"), ["file_name"], "position", lines="1"
    )
    return numbered.selectExpr("file_name", "lines_before + 1 AS line_no", "line_text")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Split the lines after each file's header into cells and add a rejection ``reason``, null for valid lines."""
    positions_sql = ", ".join(
        f"int(array_position(names, '{name}')) - 1 AS {name}"
        for name in _REQUIRED_COLUMNS
    )
    headers = (
        lines.filter("line_no = 1")
        .selectExpr(
            "file_name",
            f"{_prevent_inlining(csv_text.column_names('line_text'))} AS names",
        )
        .filter(
            " AND ".join(
                f"array_contains(names, '{name}')" for name in _REQUIRED_COLUMNS
            )
        )
        .selectExpr(
            "file_name",
            "array_size(names) AS width",
            f"struct({positions_sql}) AS places",
        )
    )
    event_time_expr = csv_text.parse_event_time("time_text")
    rejection_reason = """CASE
        WHEN places IS NULL THEN 'bad_header'
        WHEN cells IS NULL THEN 'broken_quoting'
        WHEN array_size(cells) <> width THEN 'cell_count'
        WHEN time_text = 'evt_block_time' THEN 'repeated_header'
        WHEN evt_block_time IS NULL THEN 'bad_time' END"""
    return (
        salted_join(
            lines.filter("line_no > 1"),
            headers,
            ["file_name"],
            salt=["line_no"],
            how="left",
        )
        .selectExpr(
            "*", f"{_prevent_inlining(csv_text.split_cells('line_text'))} AS cells"
        )
        .withColumns(column_exprs(time_text=_cell_text("evt_block_time")))
        .selectExpr("*", f"{_prevent_inlining(event_time_expr)} AS evt_block_time")
        .withColumns(column_exprs(reason=rejection_reason))
    )


def parse_accepted_swaps(validated_lines: DataFrame) -> DataFrame:
    """Parse valid lines into typed swaps. Missing or unparseable cells become null."""
    label_exprs = {name: csv_text.parse_label(name) for name in _LABELS}
    number_exprs = {name: csv_text.parse_number(name) for name in (*_TICKS, *_DOLLARS)}
    sanitize_exprs = {name: whole(name) for name in _TICKS} | {
        name: finite_or_null(name) for name in _DOLLARS
    }
    return (
        validated_lines.filter("reason IS NULL")
        .withColumns(
            column_exprs(
                **{name: _cell_text(name) for name in (*label_exprs, *number_exprs)}
            )
        )
        .withColumns(column_exprs(**label_exprs, **number_exprs))
        .withColumns(column_exprs(pool="lower(pool)", **sanitize_exprs))
        .selectExpr("file_name", "line_no", *_REQUIRED_COLUMNS)
        .withColumns(
            column_exprs(
                fee_usd="fee0_usd + fee1_usd",
                reserves_usd="token0_reserve_usd + token1_reserve_usd",
            )
        )
    )


def select_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their original text and rejection reason."""
    return validated_lines.filter("reason IS NOT NULL").select(
        "file_name", "line_no", "line_text", "reason"
    )


def _cell_text(name: str) -> str:
    return csv_text.unquote(f"get(cells, places.{name})")


def _prevent_inlining(expr: str) -> str:
    """Prevent the optimizer from inlining an expensive expression into every filter that references its result."""
    return f"explode(array({expr}))"
