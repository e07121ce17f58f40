"""Resumable pipeline that refreshes the swap, bucket and snapshot tables from the source tables."""

import hashlib
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tickyield.functions.clock import event_day
from tickyield.functions.sql import agg_exprs, total
from tickyield.operators.buckets import DEFAULT_WIDTH_MINUTES, bucket_width_seconds
from tickyield.operators.valuation import value_swaps
from tickyield.plans.core import store_buckets, store_swaps
from tickyield.plans.dashboard import get_latest_buckets, union_series
from tickyield.registry import job
from tickyield.schemas import BUCKETS
from tickyield.sources import files
from tickyield.sources.store import bucket_table, read_stored, swap_table, write_table
from tickyield.sources.tables import (
    MARKET_TABLES,
    Source,
    check_unique_keys,
    fingerprint_inputs,
    read_tables,
)
from tickyield.workspace import generate_unique_path

STAGES = ("swaps", "buckets", "latest")


def refresh_tables(
    spark: SparkSession,
    source: Source,
    output: str,
    addresses: Collection[str] | None = None,
    width_minutes: int = DEFAULT_WIDTH_MINUTES,
    last_stage: str = STAGES[-1],
) -> list[str]:
    """Refresh the tables under ``output`` up to and including ``last_stage``, and return the stages that ran.

    A stage is complete only once a success marker has been written to its directory, after its data. The marker
    name includes a hash of the source fingerprint and the parameters, so changing either reruns the stage.
    """
    market_tables = read_tables(spark, source, *MARKET_TABLES)
    swaps_path, buckets_path, latest_path = (f"{output}/{stage}" for stage in STAGES)

    def build_swaps() -> None:
        check_unique_keys(*market_tables[1:])
        store_swaps(
            value_swaps(*market_tables, addresses, by_day=True), swaps_path, by_day=True
        )

    def build_buckets() -> None:
        store_buckets(swap_table(spark, swaps_path).read(), buckets_path, width_minutes)

    def build_latest() -> None:
        write_table(
            get_latest_buckets(bucket_table(spark, buckets_path).read()), latest_path
        )

    pool_addresses = (
        None
        if addresses is None
        else sorted({address.lower() for address in addresses})
    )
    inputs = (fingerprint_inputs(*market_tables), pool_addresses)
    stage_specs = {
        "swaps": (build_swaps, inputs),
        "buckets": (build_buckets, (inputs, bucket_width_seconds(width_minutes))),
        "latest": (build_latest, (inputs, bucket_width_seconds(width_minutes))),
    }
    executed_stages = []
    for stage in STAGES[: STAGES.index(last_stage) + 1]:
        build, dependencies = stage_specs[stage]
        marker_path = f"{output}/{stage}/_FINISHED_{hashlib.sha256(repr(dependencies).encode()).hexdigest()}"
        if not files.exists(spark, marker_path):
            build()
            files.create_marker(spark, marker_path)
            executed_stages.append(stage)
    return executed_stages


def summarize_stages(spark: SparkSession, output: str) -> DataFrame:
    """Compute daily row counts, pool counts and fee totals for each stage's output table."""
    stage_dfs = (
        read_stored(spark, f"{output}/{stage}", BUCKETS).selectExpr(
            f"'{stage}' AS stage", f"{event_day()} AS event_day", "pool", "fee_usd"
        )
        for stage in STAGES
    )
    aggregations = agg_exprs(
        row_count="count(*)",
        pool_count="count(DISTINCT pool)",
        fee_usd=total("fee_usd"),
    )
    return union_series(*stage_dfs).groupBy("stage", "event_day").agg(*aggregations)


@job
def yield_refresh_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    addresses: Collection[str] | None = None,
    width_minutes: int = DEFAULT_WIDTH_MINUTES,
) -> DataFrame:
    """Refresh the swap, bucket and snapshot tables in one resumable run.

    The expensive per-swap stage runs first on its own, and a second pass resumes from it. Returns control totals
    of rows, pools and fees per table and day.
    """
    output = output or generate_unique_path(spark, "refresh")
    refresh_tables(spark, source, output, addresses, width_minutes, last_stage="swaps")
    refresh_tables(spark, source, output, addresses, width_minutes)
    return summarize_stages(spark, output)
