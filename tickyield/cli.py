"""Command-line interface: one subcommand per batch job, with its parameters as options, and ``follow`` for streams."""

import argparse
import inspect
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tickyield.registry import JOBS
from tickyield.schemas import SOURCES
from tickyield.session import build_session
from tickyield.sources.tables import (
    STORED_TABLES,
    Source,
    SourceError,
    read_table,
    read_tables,
)
from tickyield.streaming import alerts, export_watch, repricing, yields
from tickyield.streaming.feeds import LiveTable, read_feed

# Live tables that need a swap feed and the pools, tokens and prices dimension tables.
_VALUED_TABLES = {
    "swaps": yields.live_swaps,
    "buckets": yields.live_buckets,
    "sliding-windows": yields.live_sliding_windows,
    "sessions": yields.live_sessions,
    "snapshot": yields.live_snapshot,
}
_LIVE_TABLES = [
    *_VALUED_TABLES,
    "daily-fees",
    "exit-alerts",
    "price-gaps",
    "export-files",
]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    source_dir = options.pop("source")
    table_overrides = options.pop("table")
    source = {
        name: f"{source_dir}/{name}.parquet" for name in SOURCES if source_dir
    } | dict(table_overrides)
    spark = build_session(options.pop("master"))
    try:
        if command == "follow":
            _run_streaming_job(spark, source, **options)
        else:
            _run_batch_job(spark, source, JOBS[command], **options)
    except (SourceError, FileExistsError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--source", help="folder that holds <table>.parquet for each source table"
    )
    common_parser.add_argument(
        "--table",
        action="append",
        default=[],
        type=_parse_assignment,
        metavar="NAME=LOCATION",
        help="read a source table from another path or the catalog, or name stored swap_metrics or buckets",
    )
    common_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )

    parser = argparse.ArgumentParser(
        prog="tickyield", description="Fee yield of concentrated liquidity."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in sorted(JOBS.items()):
        doc = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, parents=[common_parser], help=doc.splitlines()[0], description=doc
        )
        job_parser.add_argument(
            "--result",
            help="write the returned rows to this new Parquet folder, not the screen",
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            flag = f"--{param.name.replace('_', '-')}"
            help_text = (
                f"default: {param.default}" if param.default not in (None, ()) else None
            )
            job_parser.add_argument(
                flag,
                default=param.default,
                help=help_text,
                **_get_argparse_options(param.annotation),
            )

    follow_parser = subparsers.add_parser(
        "follow",
        parents=[common_parser],
        help="Keep a live table current from a folder of files.",
    )
    follow_parser.add_argument("live_table", choices=_LIVE_TABLES)
    follow_parser.add_argument(
        "--feed",
        required=True,
        help="folder in which swap files, or CSV export files, appear",
    )
    follow_parser.add_argument(
        "--revision-feed",
        help="folder in which price revision files appear, for daily-fees",
    )
    follow_parser.add_argument(
        "--output", required=True, help="folder for the table and the stream's progress"
    )
    follow_parser.add_argument(
        "--every",
        help="trigger interval such as '1 minute'; without it, catch up and stop",
    )
    follow_parser.add_argument(
        "--batch-bytes", help="most input bytes to take in one micro-batch"
    )
    return parser


def _parse_assignment(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    valid_names = (*SOURCES, *STORED_TABLES)
    if name not in valid_names or not location:
        raise argparse.ArgumentTypeError(
            f"expected NAME=LOCATION with a name out of {', '.join(valid_names)}"
        )
    return name, location


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _get_argparse_options(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` options for a parameter's type annotation."""
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    type_hints = (annotation, *get_args(annotation))
    if any(get_origin(hint) in (Iterable, Collection) for hint in type_hints):
        return {"nargs": "+"}
    converters = {
        int: int,
        float: float,
        date: date.fromisoformat,
        datetime: _parse_timestamp,
    }
    return {
        "type": next(
            (converters[hint] for hint in type_hints if hint in converters), str
        )
    }


def _run_batch_job(
    spark: SparkSession,
    source: Source,
    job: Callable[..., DataFrame],
    result: str | None,
    **parameters,
) -> None:
    result_df = job(spark, source, **parameters)
    if result:
        result_df.write.parquet(result)
    else:
        result_df.show(truncate=False)


def _run_streaming_job(
    spark: SparkSession,
    source: Source,
    live_table: str,
    feed: str,
    revision_feed: str | None,
    output: str,
    every: str | None,
    batch_bytes: str | None,
) -> None:
    read_options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}

    def build_live_table() -> LiveTable:
        if live_table == "export-files":
            return export_watch.live_export_roll_up(spark, feed, output, **read_options)
        swaps_df = read_feed(spark, feed, **read_options)
        if live_table == "exit-alerts":
            return alerts.live_exit_alerts(
                swaps_df, partial(read_table, spark, source, "positions"), output
            )
        if live_table == "price-gaps":
            return alerts.live_price_gaps(
                swaps_df, partial(read_table, spark, source, "pools"), output
            )
        load_dimensions = partial(
            read_tables, spark, source, "pools", "tokens", "prices"
        )
        if live_table in _VALUED_TABLES:
            return _VALUED_TABLES[live_table](swaps_df, load_dimensions, output)
        if not revision_feed:
            raise SourceError("daily-fees needs --revision-feed")
        revisions_df = read_feed(
            spark, revision_feed, "price_revisions", **read_options
        )
        return repricing.live_daily_fees(
            swaps_df, revisions_df, load_dimensions, output
        )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    build_live_table().start(**trigger).awaitTermination()
