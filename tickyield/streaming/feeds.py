"""Streaming sources and a ``foreachBatch`` wrapper that keeps a stored table up to date."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickyield.schemas import SOURCES, to_ddl
from tickyield.session import DEFAULT_SETTINGS, LISTING_PARALLELISM_KEY, session_setting

# Returns the pools, tokens and prices tables. Called on every micro-batch, so it can pick up new rows.
Dimensions = Callable[[], list[DataFrame]]

# By default, Spark silently ignores files last modified over a week before the newest file it has seen.
FOLDER_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "10000d"}


def read_feed(
    spark: SparkSession, folder: str, table: str = "swaps", **options: str
) -> DataFrame:
    """Stream a source table's Parquet files from ``folder``, with reader options such as ``maxBytesPerTrigger``."""
    return (
        spark.readStream.schema(to_ddl(SOURCES[table]))
        .options(**FOLDER_OPTIONS | options)
        .parquet(folder)
    )


@dataclass(frozen=True)
class LiveTable:
    """A table under ``output`` that is updated incrementally from a stream.

    On restart, Spark retries the unfinished micro-batch with the same batch ID. Every ``merge`` is idempotent,
    so each row is counted exactly once.
    """

    feed: DataFrame
    output: str
    merge: Callable[[DataFrame, str], None]
    read: Callable[[], DataFrame]

    def start(self, **trigger: bool | str) -> StreamingQuery:
        """Start or resume the streaming query. Keyword arguments are passed to ``DataStreamWriter.trigger``."""
        writer = self.feed.writeStream.foreachBatch(self._take).option(
            "checkpointLocation", f"{self.output}/progress"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop.

        File listing uses a few tasks instead of one per file, unless the session sets the listing parallelism.
        """
        spark = self.feed.sparkSession
        with session_setting(
            spark,
            LISTING_PARALLELISM_KEY,
            spark.conf.get(
                LISTING_PARALLELISM_KEY, DEFAULT_SETTINGS[LISTING_PARALLELISM_KEY]
            ),
        ):
            self.start(availableNow=True).awaitTermination()

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        # Streaming may disable adaptive query execution, which the merge needs to split skewed keys and size files.
        with session_setting(
            batch_df.sparkSession, "spark.sql.adaptive.enabled", "true"
        ):
            batch_df.persist()
            try:
                if batch_df.count():
                    self.merge(batch_df, f"{batch_id:010d}")
            finally:
                batch_df.unpersist()
