"""Interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998) of byte n-gram counts, on Spark.

Each n-gram is packed into an integer whose lowest byte is the predicted byte. This limits each n-gram grouping or
join key to 256 rows, regardless of the corpus.
"""

from functools import reduce

from pyspark.sql import DataFrame

from tickyield.functions.sql import agg_exprs, column_exprs
from tickyield.llm.corpus import materialize_for_join
from tickyield.llm.counts import START
from tickyield.workspace import materialize

ALPHABET_SIZE = 256


def fit_kneser_ney(ngrams: DataFrame, order: int) -> DataFrame:
    """Return each n-gram's ``model``, ``key``, ``uses`` and the conditional ``probability`` of its last byte.

    N-grams with a ``count`` of 0 back off to lower orders, and ultimately to a uniform distribution over bytes.
    Singletons are pruned and back off too, so a text does not score well merely because it was in the training set.
    """
    counts = materialize(_compute_adjusted_counts(ngrams, order))
    context_window = "PARTITION BY model, width, key >> 8"
    weights = materialize(
        counts.join(
            materialize_for_join(_estimate_discounts(counts)), ["model", "width"]
        )
        .withColumns(
            column_exprs(
                discount="if(seen <= 1, count, CASE count WHEN 1 THEN d1 WHEN 2 THEN d2 ELSE d3 END)"
            )
        )
        .selectExpr(
            "model",
            "width",
            "key",
            "uses",
            f"coalesce(try_divide(count - discount, sum(count) OVER ({context_window})), 0D) AS own",
            f"coalesce(try_divide(sum(discount) OVER ({context_window}), sum(count) OVER ({context_window})), 1D) AS backoff",
        )
    )
    smoothed = weights.filter("width = 1").withColumns(
        column_exprs(probability=f"own + backoff / {ALPHABET_SIZE}")
    )
    for width in range(2, order + 1):
        lower_order = smoothed.selectExpr("model", "key AS suffix", "probability")
        smoothed = (
            weights.filter(f"width = {width}")
            .withColumns(column_exprs(suffix=_suffix_expr(width - 1)))
            .join(lower_order, ["model", "suffix"])
            .withColumns(column_exprs(probability="own + backoff * probability"))
        )
    return smoothed.select("model", "key", "uses", "probability")


def _suffix_expr(width: int) -> str:
    return f"key & {ALPHABET_SIZE**width - 1}L"


def _compute_adjusted_counts(ngrams: DataFrame, order: int) -> DataFrame:
    """Compute the raw count (``seen``) and adjusted ``count`` for n-grams of every ``width``.

    Lower-order n-grams use the continuation count (the number of distinct preceding bytes), unless they start a text.
    """
    counts_by_order = [
        ngrams.selectExpr(
            "model", f"{order} AS width", "key", "uses", "count AS seen", "count"
        )
    ]
    for width in range(order - 1, 0, -1):
        adjusted_count_expr = (
            f"sum(if(key >> {8 * (width - 1)} = {START}, count, least(count, 1)))"
        )
        suffixes = counts_by_order[-1].withColumns(
            column_exprs(width=str(width), key=_suffix_expr(width))
        )
        aggs = agg_exprs(uses="sum(uses)", seen="sum(seen)", count=adjusted_count_expr)
        counts_by_order.append(suffixes.groupBy("model", "width", "key").agg(*aggs))
    return reduce(DataFrame.unionByName, counts_by_order)


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate discounts ``d1``, ``d2`` and ``d3`` for counts 1, 2 and 3+, using half the count if data is sparse."""
    counts_of_counts = counts.groupBy("model", "width").agg(
        *agg_exprs(
            **{f"n{count}": f"count_if(count = {count})" for count in range(1, 5)}
        )
    )
    discount_exprs = []
    for count in (1, 2, 3):
        estimate = f"{count} - {count + 1} * try_divide(n1, n1 + 2 * n2) * try_divide(n{count + 1}, n{count})"
        discount_exprs.append(
            f"if({estimate} > 0 AND {estimate} < {count}, {estimate}, {count / 2}D) AS d{count}"
        )
    return counts_of_counts.selectExpr("model", "width", *discount_exprs)
