"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), computed from n-gram counts on Spark.

Each byte is split into eight binary decisions, most significant bit first. Each decision, given the preceding bits,
has a tree whose nodes are contexts of the last 0, 1, 2, ... bytes. A node's weighted probability is the mean of its
Krichevsky-Trofimov (KT) estimate and the product of its children's weighted probabilities. These depend only on counts,
not on data order, so they can be computed for the whole corpus at once. A prediction mixes the estimates from all
depths using the resulting weights.

Weights are computed in two stages. The subtrees under each two-byte context are independent and are distributed across
the cluster; the alphabet bounds their size. Their results are aggregated into at most 65,536 rows for the top levels.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tickyield.functions.sql import agg_exprs, column_exprs

MIN_DEPTH, MAX_DEPTH = 2, 4
GRAMS_PER_GROUP = 20_000

_BITS = range(8)
_WEIGHTED_SCHEMA = "key long, uses long, count long, " + ", ".join(
    f"mixed{bit} double, below{bit} double, evidence{bit} double" for bit in _BITS
)


def context_tree(ngrams_df: DataFrame, depth: int) -> DataFrame:
    """Return each n-gram's key, uses and the ``probability`` of its last byte given the preceding ``depth`` bytes."""

    def compute_subtree_weights(ngrams: pa.Table) -> pa.Table:
        return _compute_node_weights(ngrams, range(depth, 1, -1), has_leaves=True)

    def compute_top_level_weights(ngrams: pa.Table) -> pa.Table:
        return _compute_node_weights(ngrams, (1, 0), has_leaves=False)

    num_groups = max(1, math.ceil(ngrams_df.count() / GRAMS_PER_GROUP))
    subtrees_df = (
        ngrams_df.selectExpr(
            "key",
            "uses",
            "count",
            f"pmod(xxhash64((key >> 8) & 65535), {num_groups}) AS subtrees",
        )
        .groupBy("subtrees")
        .applyInArrow(compute_subtree_weights, _WEIGHTED_SCHEMA)
        .withColumns(column_exprs(ending="key & 65535"))
    )
    sum_columns = ("uses", "count", *(f"evidence{bit}" for bit in _BITS))
    top_levels_df = (
        subtrees_df.groupBy("ending")
        .agg(*agg_exprs(**{name: f"sum({name})" for name in sum_columns}))
        .selectExpr("ending AS key", *sum_columns, "0 AS root")
        .groupBy("root")
        .applyInArrow(compute_top_level_weights, _WEIGHTED_SCHEMA)
    )
    probability = " * ".join(
        f"(top.mixed{bit} + top.below{bit} * deep.mixed{bit})" for bit in _BITS
    )
    joined_df = subtrees_df.alias("deep").join(
        broadcast(top_levels_df).alias("top"), expr("deep.ending = top.key")
    )
    return joined_df.selectExpr(
        "deep.key", "deep.uses", f"{probability} AS probability"
    )


def _compute_node_weights(
    ngrams: pa.Table, depths: Sequence[int], has_leaves: bool
) -> pa.Table:
    """Compute node weights at the given depths, deepest first. For each bit of each n-gram, return:

    - ``mixed``: the contribution of these depths to the bit's probability;
    - ``below``: the residual weight for the prediction of deeper nodes;
    - ``evidence``: the log weighted probability of its shallowest node. It is stored on one of the node's n-grams
      and is 0 on the others, so a parent can compute the product over its children as a sum.
    """
    keys = ngrams["key"].to_numpy()
    counts = ngrams["count"].to_numpy()
    columns = {name: ngrams[name] for name in ("key", "uses", "count")}
    for bit in _BITS:
        is_one = (keys >> (7 - bit) & 1).astype(bool)
        mixed_prob = np.zeros(len(keys))
        residual_weight = np.ones(len(keys))
        log_evidence = None if has_leaves else ngrams[f"evidence{bit}"].to_numpy()
        for depth in depths:
            contexts = (keys & (256 ** (depth + 1) - 1)) >> (8 - bit)
            _, first_indices, node_ids = np.unique(
                contexts, return_index=True, return_inverse=True
            )
            n_zeros = np.bincount(node_ids, counts * ~is_one)
            n_ones = np.bincount(node_ids, counts * is_one)
            log_weighted = log_kt = _log_kt_probability(n_zeros, n_ones)
            weight = 1.0
            if log_evidence is not None:
                log_total = np.logaddexp(log_kt, np.bincount(node_ids, log_evidence))
                log_weighted = log_total - math.log(2)
                weight = np.exp(log_kt - log_total)[node_ids]
            estimate = (np.where(is_one, n_ones[node_ids], n_zeros[node_ids]) + 0.5) / (
                n_zeros + n_ones + 1
            )[node_ids]
            mixed_prob = weight * estimate + (1 - weight) * mixed_prob
            residual_weight = (1 - weight) * residual_weight
            log_evidence = np.zeros(len(keys))
            log_evidence[first_indices] = log_weighted
        columns |= {
            f"mixed{bit}": mixed_prob,
            f"below{bit}": residual_weight,
            f"evidence{bit}": log_evidence,
        }
    return pa.table(columns)


def _log_kt_probability(n_zeros: np.ndarray, n_ones: np.ndarray) -> np.ndarray:
    """Return the log Krichevsky-Trofimov probability of a bit string with the given counts of zeros and ones."""
    return (
        _log_gamma(n_zeros + 0.5)
        + _log_gamma(n_ones + 0.5)
        - _log_gamma(n_zeros + n_ones + 1)
        - math.log(math.pi)
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse_indices = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in unique_values.tolist()])[
        inverse_indices
    ]
