"""Core pipeline: value swaps, aggregate them into time buckets, and write the results as tables."""

from pyspark.sql import DataFrame, SparkSession

from tickyield.functions.pool_math import Boundary, token_unit
from tickyield.functions.sql import column_exprs
from tickyield.operators.buckets import DEFAULT_WIDTH_MINUTES, bucket_metrics
from tickyield.operators.slicing import Slices, compute_swap_slices
from tickyield.operators.valuation import (
    SIDES,
    PoolList,
    filter_pools,
    normalize_pools,
    normalize_swaps,
    collect_addresses_if_small,
    value_swaps,
)
from tickyield.registry import job
from tickyield.schemas import BUCKETS, SWAP_METRICS
from tickyield.session import run_concurrently
from tickyield.sources.store import DailyTable, bucket_table, swap_table
from tickyield.sources.tables import (
    MARKET_TABLES,
    Source,
    check_unique_keys,
    read_table,
    read_tables,
    get_stored_path,
)
from tickyield.workspace import generate_unique_path


def read_valued_swaps(
    spark: SparkSession, source: Source, addresses: PoolList = None
) -> DataFrame:
    """Read the source's stored valued swaps, falling back to a lazy plan that computes only the columns used."""
    if stored_path := get_stored_path(source, "swap_metrics"):
        unit_exprs = {f"unit{side}": token_unit(f"decimals{side}") for side in SIDES}
        metrics = swap_table(spark, stored_path).existing().read()
        return filter_pools(metrics, collect_addresses_if_small(addresses)).withColumns(
            column_exprs(**unit_exprs)
        )
    return value_swaps(*read_tables(spark, source, *MARKET_TABLES), addresses)


def read_sliced_swaps(spark: SparkSession, source: Source) -> tuple[DataFrame, Slices]:
    """Return all valued swaps and their history slices, for reports that depend on event order."""
    if get_stored_path(source, "swap_metrics"):
        metrics = read_valued_swaps(spark, source)
        return metrics, compute_swap_slices(metrics)
    swaps, *dimensions = read_tables(spark, source, *MARKET_TABLES)
    metrics, slices = run_concurrently(
        spark,
        lambda: value_swaps(swaps, *dimensions),
        lambda: compute_swap_slices(normalize_swaps(swaps)),
    )
    return metrics, slices


def read_buckets(spark: SparkSession, source: Source, *keep: str) -> DataFrame:
    """Return all half-hour buckets with the pool columns in ``keep``, using the source's stored table if available."""
    if stored_path := get_stored_path(source, "buckets"):
        buckets = bucket_table(spark, stored_path).existing().read()
        if keep:
            buckets = buckets.join(
                normalize_pools(read_table(spark, source, "pools")), "pool"
            )
    else:
        buckets = bucket_metrics(read_valued_swaps(spark, source), keep=keep)
    return buckets.selectExpr(*BUCKETS, *keep)


def validate_and_value_swaps(
    spark: SparkSession,
    source: Source,
    addresses: PoolList = None,
    boundary: Boundary = "below",
    by_day: bool = False,
) -> DataFrame:
    """Validate that pool, token and price keys are unique, and return the valued swaps."""
    swaps, *dimensions = read_tables(spark, source, *MARKET_TABLES)
    metrics, _ = run_concurrently(
        spark,
        lambda: value_swaps(swaps, *dimensions, addresses, boundary, by_day),
        lambda: check_unique_keys(*dimensions),
    )
    return metrics


def select_stored_swap_columns(metrics: DataFrame) -> DataFrame:
    """Select the swap columns to store: the published columns first, then any extra source columns."""
    published_columns = [name for name in SWAP_METRICS if name in metrics.columns]
    return metrics.selectExpr(
        *published_columns, f"* EXCEPT ({', '.join(published_columns)}, unit0, unit1)"
    )


def store_swaps(
    metrics: DataFrame, output: str | None = None, by_day: bool = False
) -> DailyTable:
    """Overwrite the per-swap table at ``output``, which defaults to a new scratch directory.

    Set ``by_day`` if the swaps were valued with that option, to avoid a redundant shuffle.
    """
    table = swap_table(
        metrics.sparkSession,
        output or generate_unique_path(metrics.sparkSession, "swaps"),
    )
    (table.as_laid_out() if by_day else table).overwrite(
        select_stored_swap_columns(metrics)
    )
    return table


def store_buckets(
    metrics: DataFrame,
    output: str | None = None,
    width_minutes: int = DEFAULT_WIDTH_MINUTES,
) -> DailyTable:
    """Aggregate valued swaps and overwrite the bucket table at ``output`` (default: a new scratch directory)."""
    table = bucket_table(
        metrics.sparkSession,
        output or generate_unique_path(metrics.sparkSession, "buckets"),
    )
    table.overwrite(bucket_metrics(metrics, width_minutes).selectExpr(*BUCKETS))
    return table


@job
def swap_metrics(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    addresses: PoolList = None,
    boundary: Boundary = "below",
) -> DataFrame:
    """Build the per-swap table, from which all other metrics are derived.

    Returns one row per delivered swap in pools with known token decimals, with its range, reserves, fees and yield.
    Malformed amounts and missing prices produce nulls rather than dropped rows. Extra swap columns are also stored.
    """
    metrics = validate_and_value_swaps(spark, source, addresses, boundary, by_day=True)
    return store_swaps(metrics, output, by_day=True).read().drop("event_day")


@job
def bucket_yield(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    addresses: PoolList = None,
    width_minutes: int = DEFAULT_WIDTH_MINUTES,
) -> DataFrame:
    """Build the half-hour yield table, the library's main output.

    Returns one row per pool and bucket: total fees divided by mean reserves, without deduplicating swaps. Buckets
    with a null label or metric are dropped. Rerunning the job picks up swaps ingested since the last run.
    """
    metrics = validate_and_value_swaps(spark, source, addresses)
    return store_buckets(metrics, output, width_minutes).read().drop("event_day")
