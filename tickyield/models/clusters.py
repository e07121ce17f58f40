"""Cluster pools by yield, liquidity depth and activity."""

import warnings
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tickyield.functions.sql import agg_exprs, column_exprs
from tickyield.plans.core import read_buckets
from tickyield.plans.daily import compute_daily_yields
from tickyield.registry import job
from tickyield.session import run_concurrently
from tickyield.sources.tables import Source
from tickyield.workspace import materialize_observing

CLUSTER_COUNT = 5
RESTARTS = 4
MAX_PASSES = 200
POOLS_PER_TASK = 250_000

FEATURES = {
    "z_yield": "avg(day_yield)",
    "z_reserves": "avg(reserves_usd)",
    "z_activity": "sum(bucket_count)",
}


def standardize_pool_features(daily_yields: DataFrame) -> tuple[DataFrame, int]:
    """Return z-scores of each pool's log features, and the number of pools whose features are all positive."""
    log_features = (
        daily_yields.groupBy("pool")
        .agg(*agg_exprs(**{name: f"ln({sql})" for name, sql in FEATURES.items()}))
        .dropna()
    )
    moments = {
        name: f"struct(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), 0D))"
        for name in FEATURES
    }
    log_features, stats = materialize_observing(
        log_features, pools="count(*)", **moments
    )
    z_scores = {
        name: (
            f"({name} - {stats[name][0]}D) / {stats[name][1]}D"
            if stats[name][1]
            else "0D"
        )
        for name in FEATURES
    }
    return log_features.withColumns(column_exprs(**z_scores)), stats["pools"]


def cluster_pools(daily_yields: DataFrame, clusters: int = CLUSTER_COUNT) -> DataFrame:
    """Return each pool's z-scores and k-means ``cluster_id``. Clusters are numbered by ascending yield."""
    z_scores, pool_count = standardize_pool_features(daily_yields)
    centroids = (
        _fit_best_centroids(z_scores, clusters, pool_count)
        if pool_count
        else [[0.0] * len(FEATURES)]
    )
    distances = (
        " + ".join(
            f"pow({name} - {coord}D, 2)" for name, coord in zip(FEATURES, centroid)
        )
        for centroid in centroids
    )
    candidates = ", ".join(
        f"struct({distance} AS distance, {cluster_id} AS id)"
        for cluster_id, distance in enumerate(distances)
    )
    return z_scores.withColumns(
        column_exprs(cluster_id=f"array_min(array({candidates})).id")
    )


def _fit_best_centroids(
    z_scores: DataFrame, clusters: int, pool_count: int
) -> list[list[float]]:
    """Return the centroids of the k-means run with the lowest training cost. Warn if it did not converge.

    MLlib samples initial centroids by row position, so pools are first partitioned and sorted by address.
    This makes the clusters deterministic for a given input.
    """
    feature_array = expr(
        f"array({', '.join(f'round({name}, 6)' for name in FEATURES)})"
    )
    sorted_df = z_scores.repartition(
        2 + pool_count // POOLS_PER_TASK, "pool"
    ).sortWithinPartitions("pool")
    features_df = sorted_df.select(
        array_to_vector(feature_array).alias("features")
    ).persist()
    try:
        estimators = (
            KMeans(k=clusters, seed=seed, maxIter=MAX_PASSES, tol=0.005)
            for seed in range(RESTARTS)
        )
        fit_tasks = (partial(estimator.fit, features_df) for estimator in estimators)
        best_model = min(
            run_concurrently(z_scores.sparkSession, *fit_tasks),
            key=lambda model: round(model.summary.trainingCost, 6),
        )
    finally:
        features_df.unpersist()
    if best_model.summary.numIter >= MAX_PASSES:
        warnings.warn(
            f"the clusters did not converge in {MAX_PASSES} passes",
            RuntimeWarning,
            stacklevel=2,
        )
    return sorted(
        centroid.round(6).tolist() for centroid in best_model.clusterCenters()
    )


@job
def pool_clusters(
    spark: SparkSession, source: Source, clusters: int = CLUSTER_COUNT
) -> DataFrame:
    """Cluster pools into peer groups with similar yield, liquidity depth and activity.

    Peers are a better benchmark for a pool's yield than the whole exchange. Returns one row per pool with its
    z-scores.
    """
    return cluster_pools(compute_daily_yields(read_buckets(spark, source)), clusters)
