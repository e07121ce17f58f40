"""Connected components of a graph, such as that of tokens linked by pools.

Each iteration computes a minimum per node with map-side aggregation, so a high-degree node's edges never end up
in one task. The result is materialized in the shared workspace to truncate the lineage.
"""

from pyspark.sql import DataFrame

from tickyield.functions.sql import agg_exprs
from tickyield.operators.joins import skewed_join
from tickyield.workspace import materialize, materialize_observing


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the two-column ``edges`` with its ``component``: the smallest node reachable from it.

    Each node's label is the smallest node known to be connected to it. In each iteration, an edge whose endpoint
    labels differ propagates the smaller label to both endpoints and to the larger label, and every node adopts its
    label's label (pointer jumping). The number of iterations is logarithmic in the path length.
    """
    edges = materialize(edges.toDF("node0", "node1"))
    labels = materialize(
        edges.selectExpr(
            "explode(array(node0, node1)) AS node", "least(node0, node1) AS component"
        )
        .groupBy("node")
        .agg(*agg_exprs(component="min(component)"))
    )
    while True:
        labelled_edges = edges
        for side in (0, 1):
            labelled_edges = skewed_join(
                labelled_edges,
                labels.toDF(f"node{side}", f"label{side}"),
                [f"node{side}"],
            )
        candidate_labels = labelled_edges.filter("label0 <> label1").selectExpr(
            "explode(array(node0, node1, greatest(label0, label1))) AS node",
            "least(label0, label1) AS offer",
        )
        pointer_jumps = skewed_join(
            labels, labels.toDF("component", "offer"), ["component"]
        )
        updated_labels = (
            pointer_jumps.unionByName(candidate_labels, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                *agg_exprs(
                    changed="min(offer) < min(component)", component="min(offer)"
                )
            )
        )
        updated_labels, stats = materialize_observing(
            updated_labels, changed="count_if(changed)"
        )
        labels = updated_labels.select("node", "component")
        if not stats["changed"]:
            return labels
