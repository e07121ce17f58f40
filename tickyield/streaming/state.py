"""State that live tables persist between micro-batches, stored so that per-batch cost does not grow with history.

Every operation is idempotent for the latest batch, which Spark retries on restart. Assumes a single writer.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickyield.functions.clock import event_day
from tickyield.functions.sql import column_exprs
from tickyield.schemas import Schema
from tickyield.session import run_concurrently
from tickyield.sources import files
from tickyield.sources.store import (
    DailyTable,
    is_staged,
    read_stored,
    create_overwrite_writer,
    stage,
    write_table,
)

MAX_CHANGE_SETS = 16


def collect_distinct_days(rows: DataFrame, day: str = event_day()) -> list[date]:
    """Collect the sorted distinct values of a date expression, by default the UTC date of each swap's block."""
    return sorted(value for (value,) in rows.selectExpr(day).distinct().collect())


@dataclass(frozen=True)
class RunningTotals:
    """Daily aggregates, updated per batch by ``merge``, which takes and returns ``schema`` plus the day column.

    A batch reads only the aggregates for its own days (one row per key) and never rescans earlier batches.
    """

    spark: SparkSession
    folder: str
    schema: Schema
    merge: Callable[[DataFrame], DataFrame]
    day: str = "event_day"

    @property
    def table(self) -> DailyTable:
        """The table that stores the current aggregates."""
        return DailyTable(self.spark, f"{self.folder}/current", self.schema, self.day)

    def add(
        self,
        rows: DataFrame,
        days: Collection[date],
        batch: str,
        publish: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Merge a batch whose rows fall on ``days`` and pass those days' updated aggregates to ``publish``."""
        if not days:
            return
        schema = {**self.schema, self.day: "date"}

        def merge_totals() -> DataFrame:
            return self.merge(
                self.table.read(days)
                .selectExpr(*schema)
                .union(rows.selectExpr(*schema))
            )

        totals = stage(self.spark, f"{self.folder}/staged", batch, schema, merge_totals)
        run_concurrently(
            self.spark,
            lambda: self.table.replace_days(totals, days),
            lambda: publish and publish(totals),
        )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table under ``<folder>/table`` with one row per ``key``. Each batch writes only changed rows.

    A key's current row is the one with the highest ``batch``. A row whose ``filled`` column is null is a tombstone.
    Change sets are compacted into one after ``MAX_CHANGE_SETS`` batches.
    """

    spark: SparkSession
    folder: str
    schema: Schema
    key: str
    filled: str

    def read(self, before_batch: str | None = None) -> DataFrame:
        """Return the current rows, or the rows as they were before the latest batch, given as ``before_batch``."""
        changelog = read_stored(
            self.spark, self._path, {**self.schema, "batch": "string"}
        )
        return self._newest(
            changelog
            if before_batch is None
            else changelog.filter(col("batch") < before_batch)
        )

    def upsert(
        self, compute_changes: Callable[[DataFrame], DataFrame], batch: str
    ) -> None:
        """Upsert the rows that ``compute_changes`` returns for the table as it was before this batch."""
        staging_path = f"{self.folder}/staged"
        batch_partition = f"batch={batch}"
        earlier_partitions = [
            name
            for name in files.list_names(self.spark, self._path)
            if "batch=" < name < batch_partition
        ]
        if len(earlier_partitions) < MAX_CHANGE_SETS and not is_staged(
            self.spark, staging_path, batch
        ):
            write_table(
                compute_changes(self.read(batch)).selectExpr(*self.schema),
                f"{self._path}/{batch_partition}",
            )
            return

        def compact() -> DataFrame:
            existing = self.read(batch)
            return self._newest(
                existing.selectExpr("*", "0 AS batch").union(
                    compute_changes(existing).selectExpr(*self.schema, "1")
                )
            )

        compacted = stage(
            self.spark, staging_path, batch, self.schema, compact
        ).withColumn("batch", lit(batch))
        create_overwrite_writer(compacted, self._path, "batch").save(format="parquet")

    @property
    def _path(self) -> str:
        return f"{self.folder}/table"

    def _newest(self, rows: DataFrame) -> DataFrame:
        ranked = rows.withColumns(
            column_exprs(
                age=f"row_number() OVER (PARTITION BY {self.key} ORDER BY batch DESC)"
            )
        )
        return ranked.filter(f"age = 1 AND {self.filled} IS NOT NULL").selectExpr(
            *self.schema
        )
