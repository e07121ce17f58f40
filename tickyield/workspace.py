"""Scratch storage shared by all executors, so that intermediate results survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession

from tickyield.functions.sql import agg_exprs

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary directory in local mode only."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tickyield-"))
    return context.getCheckpointDir()


def generate_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, namespaced by application ID."""
    application_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_root(spark)}/tickyield/{application_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the checkpoint directory as Parquet and read them back.

    This truncates the lineage, guarantees identical floating-point values for all downstream reads, and gives the
    optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = generate_unique_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_observing(rows: DataFrame, **measures: str) -> tuple[DataFrame, dict]:
    """Return the result of :func:`materialize` and the aggregates in ``measures``, computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, *agg_exprs(**measures)))
    return materialized_df, observation.get
