"""Shortest-path routes through pools from every token to a set of target tokens, exact at any depth.

Each iteration extends the routes found by the previous one and materializes its results in the shared directory.
Routes that can no longer improve are settled and their tokens' edges removed, so the working set keeps shrinking.
A long-running search indicates chains in the graph. Each further iteration then contracts a fraction of their tokens,
which are routed at the end, so that the number of iterations is logarithmic in the chain length.
"""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickyield.functions.sql import agg_exprs, column_exprs
from tickyield.operators.joins import skewed_join
from tickyield.session import run_concurrently
from tickyield.workspace import materialize, materialize_observing

PASSES_BEFORE_CONTRACTION = 12

# ``link`` and ``route`` are structs that compare field by field. A recomputed route takes precedence over its
# ``stale`` version, since its rate may have changed downstream.
_ZERO_HOP_ROUTE = "struct(0L AS cost, 0 AS hops, 0L AS preference, string(NULL) AS pool, false AS stale, 1D AS rate)"
_SINGLE_HOP_ROUTE = "struct(cost, 1 AS hops, preference, pool, false AS stale, rate)"
_EXTENDED_ROUTE = """struct(link.cost + route.cost AS cost, link.hops + route.hops AS hops, link.preference,
                             link.pool, false AS stale, link.rate * route.rate AS rate)"""


def find_best_routes(
    edges: DataFrame,
    targets: DataFrame,
    keys: Sequence[str] = (),
    plain_passes: int = PASSES_BEFORE_CONTRACTION,
) -> DataFrame:
    """Find the best route for every token that can reach a target. Each value of ``keys`` is a separate graph.

    An edge leads from ``token`` to ``neighbour`` through ``pool`` and has a non-negative ``cost``, a
    ``preference`` and a ``rate``; each must be given in both directions. Routes are ranked by total ``cost``,
    then ``hops``, then the preference and pool of their first edge, all ascending. The result contains the cost,
    the hops, the first ``pool``, and ``rate``, the product of the rates along the route.
    """
    node_keys = [*keys, "token"]
    edges = materialize(
        edges.selectExpr(*node_keys, "neighbour", f"{_SINGLE_HOP_ROUTE} AS link")
    )
    connected_targets_df = (
        skewed_join(edges, targets, ["token"], "left_semi")
        .select(*node_keys)
        .distinct()
    )
    routes = connected_targets_df.withColumns(column_exprs(route=_ZERO_HOP_ROUTE))
    settled_dfs = []
    contracted_dfs = []
    min_cost = 0
    min_hops = 0
    for iteration in count():
        if iteration >= plain_passes:
            edges, contracted_df = _contract_low_degree_tokens(
                edges, routes, keys, seed=iteration
            )
            contracted_dfs.append(contracted_df)
        is_settled = f"(route.cost < {min_cost} OR route.cost = {min_cost} AND route.hops <= {min_hops})"
        settled_dfs.append(routes.filter(is_settled))
        edges = skewed_join(edges, settled_dfs[-1], node_keys, "left_anti")
        pending_df = routes.filter(f"NOT {is_settled}").withColumn(
            "route", col("route").withField("stale", lit(True))
        )
        best_df = _best(
            pending_df.union(
                _build_candidate_routes(edges, routes.filter("NOT route.stale"), keys)
            ),
            node_keys,
        )
        edges, (routes, metrics) = run_concurrently(
            edges.sparkSession,
            partial(materialize, edges),
            partial(
                materialize_observing,
                best_df,
                shortest="min(if(route.stale, NULL, (route.cost, route.hops)))",
            ),
        )
        if metrics["shortest"] is None:
            break
        min_cost, min_hops = metrics["shortest"]
    routes = reduce(DataFrame.union, settled_dfs, routes)
    for contracted_df in reversed(contracted_dfs):
        routes = routes.union(
            materialize(
                _best(_build_candidate_routes(contracted_df, routes, keys), node_keys)
            )
        )
    return routes.select(
        *node_keys, "route.cost", "route.hops", "route.pool", "route.rate"
    )


def _build_candidate_routes(
    edges: DataFrame, routes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build candidate routes by prepending each edge to its neighbour's route."""
    neighbour_routes_df = routes.withColumnRenamed("token", "neighbour")
    return skewed_join(edges, neighbour_routes_df, [*keys, "neighbour"]).selectExpr(
        *keys, "token", f"{_EXTENDED_ROUTE} AS route"
    )


def _best(candidates_df: DataFrame, node_keys: Sequence[str]) -> DataFrame:
    return candidates_df.groupBy(*node_keys).agg(*agg_exprs(route="min(route)"))


def _contract_low_degree_tokens(
    edges: DataFrame, reached_df: DataFrame, keys: Sequence[str], seed: int
) -> tuple[DataFrame, DataFrame]:
    """Remove an independent set of unreached tokens of degree at most two, adding shortcuts between their neighbours.

    Returns the updated edges and the outgoing edges of the removed tokens.
    """
    node_keys = [*keys, "token"]
    low_degree_df = (
        edges.groupBy(*node_keys)
        .count()
        .filter("count <= 2")
        .join(reached_df, node_keys, "left_anti")
    )
    candidates_df = skewed_join(edges, low_degree_df, node_keys, "left_semi")
    priority_edges_df = candidates_df.filter(
        f"xxhash64({seed}, token) <= xxhash64({seed}, neighbour)"
    )
    retained_tokens_df = priority_edges_df.selectExpr(
        *keys, "neighbour AS token"
    ).distinct()
    contracted_df = materialize(
        candidates_df.join(retained_tokens_df, node_keys, "left_anti")
    )
    second_hops_df = contracted_df.selectExpr(
        *keys, "token AS neighbour", "neighbour AS beyond", "link AS route"
    )
    shortcut_exprs = column_exprs(
        neighbour="coalesce(beyond, neighbour)",
        link=f"if(beyond IS NULL, link, {_EXTENDED_ROUTE})",
    )
    updated_edges_df = (
        skewed_join(
            skewed_join(edges, contracted_df, node_keys, "left_anti"),
            second_hops_df,
            [*keys, "neighbour"],
            "left",
        )
        .withColumns(shortcut_exprs)
        .filter("token <> neighbour")
        .groupBy(*node_keys, "neighbour")
        .agg(*agg_exprs(link="min(link)"))
    )
    return materialize(updated_edges_df), contracted_df
