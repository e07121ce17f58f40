"""Tables updated incrementally by a few large batches, any of which may be superseded by a later version.

Each batch is written to a log under its batch ID, and the affected day partitions are then recomputed from
the log. Both steps are idempotent, so an interrupted batch can simply be retried, and nothing is ever
computed from a partially overwritten table. Assumes a single writer at a time.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickyield.schemas import Schema
from tickyield.sources import files
from tickyield.sources.store import DailyTable


class Ledger:
    """A batch log at ``<folder>/log`` and the table derived from it at ``<folder>/table``.

    ``combine`` takes the log rows for a set of days and returns the table rows for those days.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        log_schema: Schema,
        table_schema: Schema,
        combine: Callable[[DataFrame], DataFrame],
        day: str = "event_day",
    ) -> None:
        self.log = DailyTable(spark, f"{folder}/log", log_schema, day)
        self.table = DailyTable(spark, f"{folder}/table", table_schema, day)
        self._spark = spark
        self._markers = f"{folder}/applied"
        self._combine = combine

    def has_applied(self, batch_id: str, version: int = 0) -> bool:
        """Return whether the given version of a batch has been fully merged."""
        return files.exists(self._spark, f"{self._markers}/{batch_id}_{version}")

    def merge(self, df: DataFrame, batch_id: str, version: int = 0) -> None:
        """Merge a batch into the table and mark it as applied.

        The merge is idempotent. A version with additional rows replaces the previous version.
        """
        if affected_days := self.log.record_batch(df, batch_id):
            self.table.replace_days(
                self._combine(self.log.read(affected_days)), affected_days
            )
        files.create_marker(self._spark, f"{self._markers}/{batch_id}_{version}")

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self.table.read().selectExpr(*self.table.schema)
