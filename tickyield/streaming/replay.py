"""Replay historical data through a live table to backfill it or compare it with the batch result."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tickyield.functions.sql import column_exprs
from tickyield.operators.arrivals import with_delivery_index
from tickyield.operators.joins import skewed_join
from tickyield.session import get_shuffle_partitions
from tickyield.sources import files
from tickyield.sources.store import create_overwrite_writer
from tickyield.sources.tables import SourceError, fingerprint_inputs
from tickyield.streaming.feeds import LiveTable, read_feed
from tickyield.workspace import generate_unique_path

DELIVERIES = 3

Standing = TypeVar("Standing")


@dataclass(frozen=True)
class Replay:
    """Unmodified source rows, split into deliveries that are staged in ``folder`` until moved to its inbox.

    Reusing a folder never repeats a delivery. Rows added to the source since the last run are delivered. If a
    delivered row was deleted or updated, the replay raises ``SourceError``, because feeds are append-only.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def of_table(
        cls, df: DataFrame, folder: str, arrival: str = "ingested_at"
    ) -> "Replay":
        """Stage Parquet deliveries that cover equal intervals of the ``arrival`` column, oldest first."""
        replay = cls(df.sparkSession, folder)

        def build_writer() -> DataFrameWriter:
            pending = df
            if replay._delivered():
                delivered = replay.spark.read.schema(df.schema).parquet(
                    replay.inbox, recursiveFileLookup=True
                )
                replay._refuse_any(delivered.exceptAll(df))
                pending = df.exceptAll(delivered)
            return replay._writer(
                with_delivery_index(pending, arrival, DELIVERIES)
            ).format("parquet")

        return replay._filled(fingerprint_inputs(df), build_writer)

    @classmethod
    def of_files(cls, lines: DataFrame, folder: str) -> "Replay":
        """Stage deliveries of complete text files rebuilt from ``lines``. Delivered files must not be appended to."""
        replay = cls(lines.sparkSession, folder)

        def build_writer() -> DataFrameWriter:
            pending = lines
            if replay._delivered():
                inbox_lines = replay.spark.read.schema(
                    "value string, file_name string"
                ).text(replay.inbox)
                delivered = inbox_lines.selectExpr(
                    "coalesce(file_name, '') AS file_name", "value AS line_text"
                )
                delivered_files = delivered.select("file_name").distinct()
                matched_lines = skewed_join(
                    lines, delivered_files, ["file_name"], "left_semi"
                ).select(*delivered.columns)
                replay._refuse_any(
                    delivered.exceptAll(matched_lines).union(
                        matched_lines.exceptAll(delivered)
                    )
                )
                pending = skewed_join(
                    lines, delivered_files, ["file_name"], "left_anti"
                )
            sorted_lines = (
                pending.withColumns(
                    column_exprs(delivery=f"pmod(xxhash64(file_name), {DELIVERIES})")
                )
                .repartitionByRange(
                    get_shuffle_partitions(replay.spark), "file_name", "line_no"
                )
                .sortWithinPartitions("delivery", "file_name", "line_no")
                .select("delivery", "file_name", "line_text")
            )
            return (
                replay._writer(sorted_lines)
                .format("text")
                .partitionBy("delivery", "file_name")
            )

        return replay._filled(fingerprint_inputs(lines), build_writer)

    @property
    def inbox(self) -> str:
        """The landing directory that deliveries are moved into."""
        return f"{self.folder}/inbox"

    def feed(self, table: str = "swaps") -> DataFrame:
        """Read the inbox as a stream with the given source table's schema."""
        return read_feed(self.spark, self.inbox, table)

    def deliver(self, delivery_index: int) -> None:
        """Move a staged delivery into the inbox, if it has any rows."""
        staged_path = f"{self.folder}/waiting/delivery={delivery_index}"
        if files.exists(self.spark, staged_path):
            files.move(
                self.spark, staged_path, f"{self.inbox}/delivery={self._delivered()}"
            )

    def _delivered(self) -> int:
        return len(files.list_names(self.spark, self.inbox))

    def _refuse_any(self, differences: DataFrame) -> None:
        if not differences.isEmpty():
            raise SourceError(
                f"rows that {self.folder} has delivered have changed; replay into a new folder"
            )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return create_overwrite_writer(df, f"{self.folder}/waiting", "delivery")

    def _filled(
        self, fingerprint: str, build_writer: Callable[[], DataFrameWriter]
    ) -> "Replay":
        ready_marker = f"{self.folder}/waiting/_READY_{fingerprint}"
        if not files.exists(self.spark, ready_marker):
            files.make_folder(self.spark, self.inbox)
            build_writer().save()
            files.create_marker(self.spark, ready_marker)
        return self


def replay_deliveries(table: LiveTable, *replays: Replay) -> DataFrame:
    """Replay the deliveries in order, restarting the stream for each, and return the final table."""
    for delivery_index in range(DELIVERIES):
        for replay in replays:
            replay.deliver(delivery_index)
        table.catch_up()
    return table.read()


def replay_swaps(
    build_live_table: Callable[[DataFrame, Callable[[], Standing], str], LiveTable],
    swaps: DataFrame,
    static_tables: Standing,
    output: str | None,
) -> DataFrame:
    """Replay swaps through the table built by a ``live_*`` function, keeping its other inputs static."""
    output = output or generate_unique_path(
        swaps.sparkSession, build_live_table.__name__
    )
    replay = Replay.of_table(swaps, f"{output}/replay")
    return replay_deliveries(
        build_live_table(replay.feed(), lambda: static_tables, output), replay
    )
