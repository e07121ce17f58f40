"""Plain Parquet storage for results, partitioned by UTC day so that corrections rewrite only the affected days."""

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import expr, lit

from tickyield.functions.clock import event_day
from tickyield.functions.sql import agg_exprs
from tickyield.schemas import BUCKETS, SWAP_METRICS, Schema, to_ddl
from tickyield.sources import files

# This sort order enables data skipping via Parquet statistics when a dashboard page queries a single pair.
SERIES_ORDER = ("symbol0", "symbol1", "pool", "evt_block_time")

# Addresses and wide integers are strings that Snappy compresses poorly. Non-Parquet writers ignore this option.
_CODEC = {"parquet.compression": "zstd"}

_READY_MARKER_PREFIX = "_READY_"


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .filter("false")
        .selectExpr(
            *(
                f"CAST(NULL AS {data_type}) AS `{name}`"
                for name, data_type in schema.items()
            )
        )
    )


def read_stored(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet table with an explicit schema, or return an empty DataFrame if it does not exist."""
    if not files.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(to_ddl(schema)).parquet(path)


def create_overwrite_writer(
    df: DataFrame, path: str, partition_column: str | None = None
) -> DataFrameWriter:
    """Create a writer that overwrites any previous output at ``path``.

    Raises ``FileExistsError`` if the directory contains entries that such a writer would not have created, so
    that a mistyped output path does not cause data loss.
    """
    expected_prefixes = (
        f"{partition_column}=" if partition_column else "part-",
        "_",
        ".",
    )
    if unexpected_names := [
        name
        for name in files.list_names(df.sparkSession, path)
        if not name.startswith(expected_prefixes)
    ]:
        raise FileExistsError(
            f"{path} holds {unexpected_names[0]}, which is not part of an earlier result"
        )
    writer = df.write.mode("overwrite").options(
        partitionOverwriteMode="static", path=path, **_CODEC
    )
    return writer.partitionBy(partition_column) if partition_column else writer


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite an unpartitioned table and read it back."""
    create_overwrite_writer(df, path).save(format="parquet")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_and_observe(
    df: DataFrame, path: str, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Call :func:`write_table` and also return the named aggregates, computed in the same pass."""
    observation = Observation()
    stored = write_table(df.observe(observation, *agg_exprs(**aggregates)), path)
    return stored, observation.get


def stage(
    spark: SparkSession,
    path: str,
    batch_id: str,
    schema: Schema,
    build_df: Callable[[], DataFrame],
) -> DataFrame:
    """Stage a table's new contents before overwriting the table they are computed from.

    If the overwrite is interrupted, a retry of the same batch reads the staged rows instead of recomputing them
    from a partially written table. The next batch reuses the staging directory.
    """
    if not is_staged(spark, path, batch_id):
        write_table(build_df().selectExpr(*schema), path)
        files.create_marker(spark, f"{path}/{_READY_MARKER_PREFIX}{batch_id}")
    return read_stored(spark, path, schema)


def is_staged(spark: SparkSession, path: str, batch_id: str | None = None) -> bool:
    """Return whether the given batch, or any batch if none is given, is fully staged at ``path``."""
    staged_ids = [
        name.removeprefix(_READY_MARKER_PREFIX)
        for name in files.list_names(spark, path)
        if name.startswith(_READY_MARKER_PREFIX)
    ]
    return batch_id in staged_ids if batch_id else bool(staged_ids)


@dataclass(frozen=True)
class DailyTable:
    """A Parquet table partitioned by day.

    If the input lacks the ``day`` column, it is derived from the UTC date of ``evt_block_time``. All input columns
    are written; :meth:`read` returns only the ``schema`` columns and the partition columns.
    """

    spark: SparkSession
    path: str
    schema: Schema
    day: str = "event_day"
    order: tuple[str, ...] = ()
    gather: bool = True

    def as_laid_out(self) -> "DailyTable":
        """Return a handle to the same table that writes without a shuffle, for input already clustered by day."""
        return replace(self, gather=False)

    def existing(self) -> "DailyTable":
        """Return this table, raising if it does not exist. A wrong path would otherwise read as empty."""
        if not files.exists(self.spark, self.path):
            raise FileNotFoundError(f"there is no stored table at {self.path}")
        return self

    def days(self) -> list[date]:
        """List the days that have a partition."""
        partition_specs = (
            name.partition("=") for name in files.list_names(self.spark, self.path)
        )
        return [
            date.fromisoformat(value)
            for column, _, value in partition_specs
            if column == self.day
        ]

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the whole table, or only the given days without listing files in other partitions."""
        schema = {**self.schema, self.day: "date"}
        if days is None:
            return read_stored(self.spark, self.path, schema)
        partition_paths = [self._folder(day) for day in self.days() if day in days]
        if not partition_paths:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(to_ddl(schema))
            .option("basePath", self.path)
            .parquet(*partition_paths)
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        create_overwrite_writer(
            self._sorted(self._by_day(df)), self.path, self.day
        ).save(format="parquet")

    def append(self, df: DataFrame) -> None:
        """Append rows to their day partitions."""
        writer = self._sorted(self._by_day(df)).write.options(**_CODEC)
        writer.parquet(self.path, mode="append", partitionBy=self.day)

    def replace_days(self, df: DataFrame, days: Collection[date]) -> None:
        """Overwrite the day partitions in ``df`` and truncate the rest of ``days``, leaving all others untouched."""
        for day in set(days) - self._replace_partitions(df):
            if files.exists(self.spark, self._folder(day)):
                write_table(
                    create_empty_df(self.spark, self.schema).drop(self.day),
                    self._folder(day),
                )

    def record_batch(self, df: DataFrame, batch_id: str) -> set[date]:
        """Idempotently write rows under a batch ID and return the affected days."""
        return self.record_batches(df.withColumn("batch", lit(batch_id)))

    def record_batches(self, df: DataFrame) -> set[date]:
        """Like :meth:`record_batch`, but take each row's batch ID from its ``batch`` column."""
        return self._replace_partitions(df, "batch")

    def _folder(self, day: date) -> str:
        return f"{self.path}/{self.day}={day.isoformat()}"

    def _by_day(self, df: DataFrame) -> DataFrame:
        """Add the day column if missing and, if ``gather`` is set, rebalance by it.

        Rebalancing lets Spark split large days and coalesce small ones.
        """
        with_day = (
            df if self.day in df.columns else df.withColumn(self.day, expr(event_day()))
        )
        return with_day.hint("rebalance", self.day) if self.gather else with_day

    def _sorted(self, df: DataFrame, *subpartition_columns: str) -> DataFrame:
        return df.sortWithinPartitions(self.day, *subpartition_columns, *self.order)

    def _replace_partitions(
        self, df: DataFrame, *subpartition_columns: str
    ) -> set[date]:
        """Dynamically overwrite only the partitions present in ``df`` and return the affected days."""
        observation = Observation()
        observed = self._by_day(df).observe(
            observation, *agg_exprs(days=f"collect_set({self.day})")
        )
        writer = self._sorted(observed, *subpartition_columns).write.options(
            partitionOverwriteMode="dynamic", **_CODEC
        )
        writer.parquet(
            self.path, mode="overwrite", partitionBy=[self.day, *subpartition_columns]
        )
        return set(observation.get["days"])


def swap_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the table of per-swap metrics stored at ``path``."""
    return DailyTable(spark, path, SWAP_METRICS, order=SERIES_ORDER)


def bucket_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the table of yields per pool and time bucket stored at ``path``."""
    return DailyTable(spark, path, BUCKETS, order=SERIES_ORDER)
