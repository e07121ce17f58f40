"""Joins between large, skewed tables and lookup tables of any size."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from tickyield.functions.sql import column_exprs
from tickyield.operators.layout import plan_day_partitions
from tickyield.session import get_shuffle_partitions

# Hot keys are split into shards, sized so that each task processes about this many.
SHARDS_PER_TASK = 8


class LookupTable(NamedTuple):
    """A table with at most one row per combination of ``keys``."""

    table: DataFrame
    keys: list[str]


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table's estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def skewed_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames on keys that may be heavily skewed.

    Adaptive query execution splits a hot key across tasks, but only if no downstream step relies on the join's
    partitioning. After a plain join on ``pool``, grouping by pool and time would rely on it, leaving the busiest
    pool in a single task. Adding a hash to the join keys and dropping it afterwards prevents this.
    """
    key_hash = f"xxhash64({', '.join(keys)}) AS _key_hash"
    joined_df = left_df.selectExpr("*", key_hash).join(
        right_df.selectExpr("*", key_hash), ["_key_hash", *keys], how
    )
    return joined_df.drop("_key_hash")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt: Sequence[str],
    how: str = "inner",
    pack: bool = False,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a salted inner or left join. Intended for the largest inputs, whose keys are cheap to scan twice.

    A small lookup table is broadcast. Otherwise rows are counted per key, each hot key's rows are distributed
    across shards by a hash of the ``salt`` columns, and its lookup row is replicated to every shard. A key is
    hot if it has more than one shard's share of all rows, so there are fewer hot keys than shards and the
    list of hot keys can always be broadcast.

    The hash includes the input partition id, so that even identical rows are distributed. This blocks
    predicate pushdown, so apply selective filters before the join.

    ``pack`` sorts each partition by key hash before the shuffle, so narrow rows with long keys compress far better.
    ``counts`` supplies a precomputed ``count`` for every key in ``df``, which avoids counting them here.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    salted_df, replicated_df = _salt_join_sides(
        df, lookup_df, keys, salt, pack, counts=counts
    )
    return skewed_join(salted_df, replicated_df, [*keys, "_shard"], how).drop("_shard")


def _salt_join_sides(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt: Sequence[str],
    pack: bool,
    tasks: int = 1,
    counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add ``_shard`` to both sides of a :func:`salted_join` that runs in at least ``tasks`` tasks."""
    num_shards = SHARDS_PER_TASK * max(tasks, get_shuffle_partitions(df.sparkSession))
    counts = _count_rows_per_key(df, keys, counts)
    hot_keys_df = (
        counts.withColumn("total", counts.selectExpr("sum(count)").scalar())
        .selectExpr(*keys, f"int(ceil(count * {num_shards} / total)) AS _shards")
        .filter("_shards > 1")
    )
    df, lookup_df = (
        side.join(broadcast(hot_keys_df), list(keys), "left")
        for side in (df, lookup_df)
    )
    if pack:
        # Spark eliminates a sort below a join unless a partition-dependent expression lies between them.
        df = df.sortWithinPartitions(xxhash64(*keys))
    salt_expr = f"int(pmod(xxhash64(spark_partition_id(), {', '.join(salt)}), coalesce(_shards, 1)))"
    explode_expr = "explode(sequence(0, coalesce(_shards, 1) - 1))"
    return df.withColumns(column_exprs(_shard=salt_expr)).drop(
        "_shards"
    ), lookup_df.withColumns(column_exprs(_shard=explode_expr)).drop("_shards")


def enrich(
    df: DataFrame,
    keys: Sequence[str],
    lookups: Sequence[LookupTable],
    salt: Sequence[str],
    by_day: bool = False,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Left-join a chain of lookups that depend only on the non-null ``keys`` and on each other.

    If all lookups are small, they are broadcast to avoid a shuffle. Otherwise they are joined to the distinct
    keys first, so ``df`` needs a single :func:`salted_join`, using ``counts`` if given, instead of one join per lookup.

    ``by_day`` also partitions the result for writing by ``event_day``, which must be one of the keys. With either
    join strategy the rows are then shuffled once, before any lookup columns are added.
    """
    if all(fits_broadcast(lookup.table) for lookup in lookups):
        df = df.hint("rebalance", "event_day") if by_day else df
        for lookup in lookups:
            df = df.join(broadcast(lookup.table), lookup.keys, "left")
        return df
    enriched_keys_df = _count_rows_per_key(df, keys, counts).drop("count")
    for lookup in lookups:
        enriched_keys_df = skewed_join(
            enriched_keys_df, lookup.table, lookup.keys, "left"
        )
    if not by_day:
        return salted_join(df, enriched_keys_df, keys, salt, pack=True, counts=counts)
    plan = (
        plan_day_partitions(df)
        if counts is None
        else plan_day_partitions(counts, count="sum(count)")
    )
    shard_keys = [*keys, "_shard"]
    sides = _salt_join_sides(
        df, enriched_keys_df, keys, salt, pack=True, tasks=plan.tasks, counts=counts
    )
    salted_df, replicated_df = (plan.deal(side, *shard_keys) for side in sides)
    return salted_df.join(replicated_df, [*shard_keys, "_task"]).drop("_shard", "_task")


def _count_rows_per_key(
    df: DataFrame, keys: Sequence[str], counts: DataFrame | None = None
) -> DataFrame:
    """Count rows per non-null key. The filters keep the plan identical for every use, so that Spark runs it once."""
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    if counts is not None:
        return counts.filter(keys_not_null).select(*keys, "count")
    return df.filter(keys_not_null).groupBy(*keys).count().filter("count > 0")
