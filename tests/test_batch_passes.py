"""Tests that streaming tables avoid redundant micro-batch scans, including for batches with malformed rows."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import udf
from pytest import approx

from tests.tables import timestamp_at, collect_sorted_rows, swap, write_source_tables
from tests.test_streaming import FileStreamSource, catch_up_after_a_crash
from tickyield import read_tables
from tickyield.operators import layout, repeats
from tickyield.session import session_setting
from tickyield.streaming import yields
from tickyield.streaming.deliveries import first_deliveries


class RowReadCounter:
    """Count the rows read from instrumented DataFrames across all Spark jobs."""

    def __init__(self, spark) -> None:
        self.rows = spark.sparkContext.accumulator(0)

    def watch(self, df: DataFrame) -> DataFrame:
        accumulator = self.rows

        def count_row(_):
            accumulator.add(1)
            return True

        return df.filter(udf(count_row, "boolean")("evt_seq"))


@pytest.fixture(autouse=True)
def large_dimensions(spark):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path)


@pytest.fixture
def follow(spark, tmp_path, inbox):
    dimensions = read_tables(
        spark, write_source_tables(tmp_path / "source"), "pools", "tokens", "prices"
    )
    return lambda table_factory: table_factory(
        inbox.feed, lambda: dimensions, str(tmp_path / "out")
    )


@pytest.mark.parametrize(
    "live", [yields.live_sessions, yields.live_buckets, yields.live_swaps]
)
def test_new_swaps_are_scanned_once_for_counting_and_once_for_valuation(
    spark, monkeypatch, inbox, follow, live
):
    counter = RowReadCounter(spark)
    table = follow(live)
    monkeypatch.setattr(
        yields, "first_deliveries", lambda swaps_df, *_: counter.watch(swaps_df)
    )
    inbox.drop(*(swap(seq, timestamp_at(seq, days=seq % 2)) for seq in range(10)))
    table.catch_up()
    assert table.read().selectExpr("sum(fee_usd)").first()[0] == approx(10 * 0.06)
    assert counter.rows.value == 2 * 10


@pytest.mark.parametrize(
    ("live", "swap_count", "kept"),
    [
        (yields.live_sessions, "sum(swap_count)", 5),
        (yields.live_buckets, "sum(swap_count)", 5),
        (yields.live_swaps, "count(*)", 7),
    ],
)
def test_totals_are_correct_with_malformed_duplicate_and_late_swaps(
    inbox, follow, live, swap_count, kept
):
    table = follow(live)
    # Synthetic bad records: null IDs, pools, amounts and ingestion times, and two distinct swaps sharing an ID.
    malformed_swaps = [
        swap(None),
        swap(None),
        swap(2, pool=None),
        swap(3, amount0=None),
        swap(4, ingested_at=None),
    ]
    for swaps in (
        [swap(1), swap(1), *malformed_swaps, swap(5), swap(5, tick=31)],
        [swap(1)],
        [swap(6, ingested_at=timestamp_at(121))],
    ):
        inbox.drop(*swaps)
        table.catch_up()
    assert tuple(table.read().selectExpr(swap_count, "sum(fee_usd)").first()) == (
        kept,
        approx((kept - 1) * 0.06),
    )


def test_skewed_day_partition_is_split_across_write_tasks_by_row_count(
    tmp_path, monkeypatch, inbox, follow
):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 250)
    inbox.drop(
        *(swap(seq, timestamp_at(seq, days=seq // 1_000)) for seq in range(1_010))
    )
    follow(yields.live_swaps).catch_up()
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in (tmp_path / "out" / "table").rglob("*.parquet")
    ]
    assert len(row_counts) == 5 and sum(row_counts) == 1_010 and max(row_counts) < 500


def test_micro_batch_does_not_leak_persisted_rdds(spark, inbox, follow):
    table = follow(yields.live_sessions)
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_persistent_rdds())
    inbox.drop(swap(1))
    catch_up_after_a_crash(table)
    assert (
        collect_sorted_rows(table.read(), "swap_count") == [1]
        and set(get_persistent_rdds()) <= initial_rdd_ids
    )


@pytest.fixture
def deliver(spark, tmp_path):
    def deduplicate_batch(batch_id: str, *swaps: dict) -> list[int | None]:
        (swaps_df,) = read_tables(
            spark, write_source_tables(tmp_path / batch_id, swaps=list(swaps)), "swaps"
        )
        return collect_sorted_rows(
            first_deliveries(swaps_df, str(tmp_path / "out"), batch_id), "evt_seq"
        )

    return deduplicate_batch


def test_seen_ids_are_scanned_once_and_pruned_to_batch_id_range(
    spark, monkeypatch, deliver
):
    counter = RowReadCounter(spark)

    def read_with_counter(reader, *paths, read_parquet=DataFrameReader.parquet):
        df = read_parquet(reader, *paths)
        return counter.watch(df) if "/ids/" in paths[0] else df

    deliver("0", *map(swap, range(20)))
    monkeypatch.setattr(DataFrameReader, "parquet", read_with_counter)
    assert deliver("1", swap(17), swap(19), swap(20), swap(20)) == [20]
    assert counter.rows.value == len([17, 18, 19])


@pytest.mark.parametrize("most_ids", [0, 100])
def test_deduplicates_across_batches_by_id_regardless_of_other_columns(
    monkeypatch, deliver, most_ids
):
    monkeypatch.setattr(repeats, "MAX_BROADCAST_IDS", most_ids)
    # Synthetic bad records: null IDs and ingestion times, and distinct swaps sharing an ID.
    null_ingestion_swap = swap(3, ingested_at=None)
    assert deliver(
        "0", swap(1), swap(1, tick=31), swap(None), swap(None), null_ingestion_swap
    ) == [None, 1, 1, 3]
    assert deliver("1") == []
    assert deliver("2", swap(None)) == [None]
    assert deliver("3", null_ingestion_swap, null_ingestion_swap) == []
    assert deliver(
        "4", swap(1, ingested_at=timestamp_at(60)), swap(2), swap(2), swap(None)
    ) == [None, 2]
