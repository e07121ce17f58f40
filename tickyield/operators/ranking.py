"""Exact running sums, ranks and medians for groups too large to sort in one task.

These functions scan their input more than once, so floating-point input should come from a materialized table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickyield.functions.sql import PRECEDING_ROWS_FRAME, agg_exprs, column_exprs
from tickyield.operators.joins import skewed_join
from tickyield.operators.slicing import compute_slices


def with_running_sums(
    sliced_df: DataFrame, keys: Sequence[str], order_by: str, **values: str
) -> DataFrame:
    """For each value, add ``<name>_before``, its sum over the group's preceding rows, and ``<name>_total``.

    ``slice`` must be non-decreasing in the sort order. Slices are sorted independently; only subtotals are combined.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    preceding_slices = f"{partition_clause} ORDER BY slice {PRECEDING_ROWS_FRAME}"
    preceding_in_slice = f"PARTITION BY {', '.join([*keys, 'slice'])} ORDER BY {order_by} {PRECEDING_ROWS_FRAME}"
    offsets, sums = {}, {}
    for name, sql in values.items():
        offsets[f"{name}_before"] = (
            f"coalesce(sum(sum({sql})) OVER ({preceding_slices}), 0)"
        )
        offsets[f"{name}_total"] = f"sum(sum({sql})) OVER ({partition_clause})"
        sums[f"{name}_before"] = (
            f"{name}_before + coalesce(sum({sql}) OVER ({preceding_in_slice}), 0)"
        )
    subtotals_df = sliced_df.groupBy(*keys, "slice").agg(*agg_exprs(**offsets))
    return (
        sliced_df.join(subtotals_df, [*keys, "slice"])
        .withColumns(column_exprs(**sums))
        .drop("slice")
    )


def _cumulative_value_counts(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each distinct value per group with its row count (``ties``), ``ties_before`` and ``ties_total``."""
    counts_df = df.groupBy(*keys, value_col).agg(*agg_exprs(ties="count(*)"))
    slices = compute_slices(df, f"xxhash64({', '.join(keys)})", value_col)
    return with_running_sums(slices.number(counts_df), keys, value_col, ties="ties")


def with_mean_rank(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add ``mean_rank``, the 1-based rank of a non-null value within its group. Ties get the mean of their ranks."""
    ranks_df = _cumulative_value_counts(df, keys, value_col).selectExpr(
        *keys, value_col, "ties_before + (ties + 1) / 2 AS mean_rank"
    )
    return skewed_join(df, ranks_df, [*keys, value_col])


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``median`` of a non-null column per group, averaging the two middle values for an even count."""
    return (
        _cumulative_value_counts(df, keys, value_col)
        .filter("ties_total BETWEEN 2 * ties_before AND 2 * (ties_before + ties)")
        .groupBy(*keys)
        .agg(*agg_exprs(median=f"avg({value_col})"))
    )
