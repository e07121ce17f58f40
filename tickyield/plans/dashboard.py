"""Dashboard queries, served from the stored tables."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickyield.functions.pool_math import pair_label
from tickyield.functions.sql import EVENT_ORDER, column_exprs
from tickyield.operators.buckets import bucket_metrics
from tickyield.operators.ranking import with_running_sums
from tickyield.operators.slicing import compute_swap_slices
from tickyield.operators.valuation import pools_with_tokens, value_swaps
from tickyield.plans.core import read_valued_swaps
from tickyield.registry import job
from tickyield.schemas import BUCKETS, SWAP_METRICS
from tickyield.sources.store import bucket_table, create_empty_df, swap_table
from tickyield.sources.tables import MARKET_TABLES, Source, read_tables, get_stored_path
from tickyield.workspace import materialize

DEFAULT_PAIR = "KIVRO_WVELM"


def union_series(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def select_pairs(df: DataFrame, pairs: Iterable[str]) -> DataFrame:
    """Filter to rows whose pair label exactly matches one of ``pairs``.

    Symbols can contain underscores, so every possible split of a label is tried. Unlike a predicate on the
    concatenated label, predicates on the two symbol columns are pushed down to Parquet.
    """
    predicate = lit(False)
    for pair in pairs:
        for split_index in (
            index for index, character in enumerate(pair) if character == "_"
        ):
            predicate |= (col("symbol0") == pair[:split_index]) & (
                col("symbol1") == pair[split_index + 1 :]
            )
    return df.filter(predicate)


def get_latest_buckets(
    *bucket_dfs: DataFrame, pairs: Iterable[str] | None = None
) -> DataFrame:
    """Return each pool's latest bucket across one or more bucket tables, with its pair label."""
    buckets = union_series(*bucket_dfs)
    return (
        (buckets if pairs is None else select_pairs(buckets, pairs))
        .withColumns(
            column_exprs(
                age="row_number() OVER (PARTITION BY pool ORDER BY evt_block_time DESC)"
            )
        )
        .filter("age = 1")
        .selectExpr(f"{pair_label()} AS pair", *BUCKETS)
    )


def number_buckets(buckets: DataFrame) -> DataFrame:
    """Add ``point_no``, a 1-based row number per pool in time order."""
    point_no_expr = "bigint(row_number() OVER (PARTITION BY pool ORDER BY evt_block_time)) AS point_no"
    return buckets.selectExpr(point_no_expr, *BUCKETS)


def number_swaps(stored: DataFrame) -> DataFrame:
    """Add ``point_no``, a 1-based row number per pool in chain order, to stored swaps.

    Duplicate swaps use a hash of their Parquet file path and row index as a tie-breaker, so they can also be
    distributed across tasks.
    """
    swaps_with_tiebreaker = stored.withColumns(
        column_exprs(place="xxhash64(_metadata.file_path, _metadata.row_index)")
    )
    sliced_swaps = compute_swap_slices(swaps_with_tiebreaker, "place").number(
        swaps_with_tiebreaker
    )
    numbered_swaps = with_running_sums(
        sliced_swaps, ["pool"], f"{EVENT_ORDER}, place", points="1"
    )
    published_columns = (name for name in SWAP_METRICS if name in stored.columns)
    return numbered_swaps.selectExpr(
        "points_before + 1 AS point_no", *published_columns
    )


def get_bucket_series(buckets: DataFrame, pair: str) -> DataFrame:
    """Return a pair's buckets in time order. Each pool with that label is a separate series."""
    return number_buckets(select_pairs(buckets, [pair])).orderBy(
        "evt_block_time", "pool"
    )


def get_swap_series(stored: DataFrame, pair: str) -> DataFrame:
    """Return a pair's stored swaps in time order. Each pool with that label is a separate series."""
    return number_swaps(select_pairs(stored, [pair])).orderBy(
        "evt_block_time", "evt_seq", "point_no"
    )


def _read_swaps_for_pairs(
    spark: SparkSession, source: Source, pairs: Iterable[str] | None
) -> DataFrame:
    """Read valued swaps for the given pairs. Raw swaps are filtered to the matching pools before valuation."""
    if pairs is None:
        return read_valued_swaps(spark, source)
    if get_stored_path(source, "swap_metrics"):
        return select_pairs(read_valued_swaps(spark, source), pairs)
    swaps, pools, tokens, prices = read_tables(spark, source, *MARKET_TABLES)
    return value_swaps(
        swaps,
        pools,
        tokens,
        prices,
        select_pairs(pools_with_tokens(pools, tokens), pairs),
    )


def _read_or_build_buckets(
    spark: SparkSession, source: Source, stored: str | None, pairs: Iterable[str] | None
) -> DataFrame:
    """Read buckets from ``stored`` or the source's bucket table; if neither is set, build them for ``pairs`` only."""
    if path := stored or get_stored_path(source, "buckets"):
        return bucket_table(spark, path).existing().read()
    return materialize(
        bucket_metrics(_read_swaps_for_pairs(spark, source, pairs)).selectExpr(*BUCKETS)
    )


@job
def latest_snapshot(
    spark: SparkSession,
    source: Source,
    stored: Iterable[str] = (),
    pairs: Iterable[str] | None = None,
) -> DataFrame:
    """Return the latest complete bucket for each pool.

    Recency is based on block time, so an inactive pool's row can be stale. ``stored`` lists the bucket table paths;
    if empty, the source's ``buckets`` table is read if available, otherwise the buckets are built first.
    """
    pairs = None if pairs is None else list(pairs)
    bucket_dfs = [
        _read_or_build_buckets(spark, source, path, pairs)
        for path in list(stored) or [None]
    ]
    return get_latest_buckets(*bucket_dfs, pairs=pairs)


@job
def pair_bucket_series(
    spark: SparkSession,
    source: Source,
    pair: str = DEFAULT_PAIR,
    stored: str | None = None,
) -> DataFrame:
    """Return a pair's buckets in chronological order, for charting.

    The label must match exactly. ``stored`` is the bucket table path; if omitted, the source's ``buckets`` table
    is read if available, otherwise the pair's buckets are built first.
    """
    return get_bucket_series(
        _read_or_build_buckets(spark, source, stored, [pair]), pair
    )


@job
def pair_swap_series(
    spark: SparkSession,
    source: Source,
    pair: str = DEFAULT_PAIR,
    stored: str | None = None,
) -> DataFrame:
    """Return a pair's individual swaps in chronological order, for drill-down.

    Includes duplicate deliveries and swaps with a null yield. ``stored`` is the per-swap table path; if omitted, the
    source's ``swap_metrics`` table is read if available, otherwise the pair's swaps are valued and stored first.
    """
    if path := stored or get_stored_path(source, "swap_metrics"):
        return get_swap_series(swap_table(spark, path).existing().read(), pair)
    valued_swaps = union_series(
        create_empty_df(spark, SWAP_METRICS),
        _read_swaps_for_pairs(spark, source, [pair]),
    )
    return get_swap_series(materialize(valued_swaps.selectExpr(*SWAP_METRICS)), pair)
