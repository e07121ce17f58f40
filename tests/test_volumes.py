"""Test that jobs minimize shuffles, storage and file listing, and return the same rows under each execution strategy."""

import re
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_tables_equal
from tests.tables import (
    timestamp_at,
    pool,
    make_revision,
    collect_sorted_rows,
    swap,
    write_source_tables,
)
from tests.test_streaming import FileStreamSource
from tickyield import JOBS, read_tables, value_swaps
from tickyield.operators import layout, repeats
from tickyield.plans.compaction import compact_days
from tickyield.session import session_setting
from tickyield.sources.store import DailyTable
from tickyield.sources.tables import MARKET_TABLES
from tickyield.streaming import export_watch, yields
from tickyield.streaming.deliveries import first_deliveries

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def written(spark, monkeypatch) -> list[str]:
    """Capture the query plan of every DataFrame written during a test, from any thread."""
    plans, dataframe_cls = [], type(spark.range(0))

    def write_spy(df, get_writer=dataframe_cls.write.fget):
        plans.append(
            spark._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "formatted"
            )
        )
        return get_writer(df)

    monkeypatch.setattr(dataframe_cls, "write", property(write_spy))
    return plans


@pytest.fixture(params=["10m", "-1"], ids=["small dimensions", "large dimensions"])
def either_join(spark, request):
    with session_setting(spark, BROADCAST_THRESHOLD_KEY, request.param):
        yield


def count_shuffles(column: str, *plans: str) -> int:
    return sum(
        column in input_columns
        for plan in plans
        for input_columns in re.findall(r"\) Exchange\nInput(.*)", plan)
    )


def test_sliding_windows_are_rebuilt_from_same_and_next_day_buckets(
    spark, tmp_path, written
):
    inbox = FileStreamSource(spark, tmp_path)
    output = tmp_path / "out"
    dimensions = read_tables(
        spark, write_source_tables(tmp_path / "source"), "pools", "tokens", "prices"
    )
    table = yields.live_sliding_windows(inbox.feed, lambda: dimensions, str(output))
    for row in (swap(1, timestamp_at(10, days=1)), swap(2, timestamp_at(720))):
        inbox.drop(row)
        table.catch_up()
    window_starts = [
        timestamp_at(last_start - offset)
        for last_start in (720, 1_440)
        for offset in (90, 60, 30, 0)
    ]
    assert collect_sorted_rows(table.read(), "window_start", "swap_count") == [
        (start, 1) for start in window_starts
    ]
    assert spark.read.parquet(*map(str, output.rglob("current"))).count() == 2
    assert count_shuffles("window_start", *written) == 0


def test_sliding_yield_rejects_output_with_per_window_totals(spark, tmp_path):
    Path(tmp_path, "out", "totals").mkdir(parents=True)
    with pytest.raises(ValueError, match="replay into a new folder"):
        JOBS["stream_sliding_yield"](
            spark, write_source_tables(tmp_path, swaps=[swap(1)]), str(tmp_path / "out")
        )


def assert_single_shuffle_before_valuation(plans: list[str]) -> None:
    valuation_plans = [plan for plan in plans if "AS token0_reserve#" in plan]
    assert {
        (count_shuffles("liquidity", plan), count_shuffles("fee_usd", plan))
        for plan in valuation_plans
    } == {(1, 0)}


def test_stream_shuffles_swaps_once_before_valuation(
    spark, tmp_path, written, either_join
):
    metrics_df = JOBS["stream_swap_metrics"](
        spark,
        write_source_tables(
            tmp_path, swaps=[swap(1), swap(1), swap(2, timestamp_at(9), "0xff")]
        ),
    )
    assert collect_sorted_rows(metrics_df, "evt_seq", "fee_usd") == [
        (1, pytest.approx(0.06))
    ]
    assert_single_shuffle_before_valuation(written)


def test_skewed_pool_day_is_split_into_single_day_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 250)
    swaps = [swap(seq, timestamp_at(seq, days=seq // 1_000)) for seq in range(1_010)]
    market_tables = read_tables(
        spark, write_source_tables(tmp_path, swaps=swaps), *MARKET_TABLES
    )
    with session_setting(spark, BROADCAST_THRESHOLD_KEY, "-1"):
        valued_df = value_swaps(*market_tables, by_day=True)
        assert_tables_equal(
            valued_df, value_swaps(*market_tables).select(*valued_df.columns)
        )
        assert value_swaps(
            market_tables[0].limit(0), *market_tables[1:], by_day=True
        ).isEmpty()
        partition_counts_df = (
            valued_df.selectExpr("spark_partition_id() AS task", "event_day")
            .groupBy("task", "event_day")
            .count()
        )
        partition_ids, row_counts = zip(
            *collect_sorted_rows(partition_counts_df, "task", "count")
        )
    assert partition_ids == tuple(range(5)) and max(row_counts) < 500


@pytest.mark.parametrize(("most_ids", "compared"), [(2, [None, 3]), (1, [None, 3, 4])])
def test_deduplication_compares_only_duplicate_ids_within_broadcast_limit(
    spark, tmp_path, monkeypatch, written, most_ids, compared
):
    monkeypatch.setattr(repeats, "MAX_BROADCAST_IDS", most_ids)
    for batch_id, ids, new_ids in (
        ("0", [1, 2], [1, 2]),
        ("1", [2, 3, 3, 4, None], [None, 3, 4]),
    ):
        (swaps_df,) = read_tables(
            spark,
            write_source_tables(tmp_path / batch_id, swaps=list(map(swap, ids))),
            "swaps",
        )
        assert (
            collect_sorted_rows(
                first_deliveries(swaps_df, str(tmp_path / "out"), batch_id), "evt_seq"
            )
            == new_ids
        )
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "out" / "newest")), "evt_seq"
        )
        == compared
    )
    assert not any("BroadcastHashJoin LeftAnti" in plan for plan in written)


def test_compaction_merges_small_files_and_copies_large_files_without_shuffle(
    spark, tmp_path
):
    table = DailyTable(spark, str(tmp_path), {"value": "bigint"})
    for batch_id, row_count in {"large": 30_000, "late": 2, "later": 3}.items():
        batch_df = spark.range(row_count).selectExpr(
            "xxhash64(id) AS value", "date'2024-03-04' AS event_day"
        )
        table.record_batch(batch_df, batch_id)
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "1m"):
        assert compact_days(table) == ["2024-03-04"]
    (batch_dir,) = tmp_path.glob("event_day=*/batch=*")
    assert sorted(
        pq.read_metadata(file).num_rows for file in batch_dir.glob("*.parquet")
    ) == [5, 30_000]


def test_backfill_shuffles_swaps_once_before_valuation(
    spark, tmp_path, written, either_join
):
    source = write_source_tables(
        tmp_path, swaps=[swap(1), swap(2, ingested_at=timestamp_at(days=1))]
    )
    assert collect_sorted_rows(
        JOBS["swap_metrics_backfill"](spark, source), "swap_count", "added_swaps"
    ) == [(2, 1)]
    assert_single_shuffle_before_valuation(written)
    empty_day = timestamp_at(days=5).date()
    assert collect_sorted_rows(
        JOBS["swap_metrics_backfill"](spark, source, empty_day, empty_day),
        "swap_count",
        "added_swaps",
    ) == [(1, 0)]


def test_batch_sorts_swaps_by_pool_and_pushes_down_price_day_filter(
    spark, tmp_path, written
):
    with session_setting(spark, BROADCAST_THRESHOLD_KEY, "-1"):
        sessions_df = JOBS["stream_trading_sessions"](
            spark, write_source_tables(tmp_path, swaps=[swap(1), swap(2)])
        )
    assert collect_sorted_rows(sessions_df, "swap_count", "fee_usd") == [
        (2, pytest.approx(0.12))
    ]
    (valuation_plan,) = (plan for plan in written if "prices.parquet" in plan)
    assert re.search(
        r"\) Sort\nInput.*liquidity.*\nArguments: \[xxhash64\(pool", valuation_plan
    )
    assert "EqualTo(price_day,2024-03-04)" in valuation_plan


def test_directory_listing_does_not_launch_one_task_per_file(spark, tmp_path):
    sc = spark.sparkContext
    job_groups = []
    folder = tmp_path / "in"
    folder.mkdir()
    for index in range(120):
        (folder / f"raw_data_{index}.csv").write_text("pool")
    table = export_watch.live_export_roll_up(spark, str(folder), str(tmp_path / "out"))
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with session_setting(spark, config_key, "1"):
        spark.conf.unset(config_key)
        replace(
            table,
            merge=lambda *_: job_groups.append(
                sc.getLocalProperty("spark.jobGroup.id")
            ),
        ).catch_up()
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(*job_groups)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)
        < 120
    )


def test_restatement_filters_and_values_swaps_in_one_shuffle(spark, tmp_path, written):
    swaps = [swap(1), swap(2, pool="0xf2")]
    pools = [pool("0xF1"), pool("0xF2", "0xB", "0xB")]
    source = write_source_tables(
        tmp_path,
        swaps=swaps,
        pools=pools,
        price_revisions=[make_revision(1, "0xa", 4.0, timestamp_at(1))],
    )
    with session_setting(spark, BROADCAST_THRESHOLD_KEY, "-1"):
        changes_df = JOBS["bucket_restatement"](spark, source)
    assert collect_sorted_rows(changes_df, "pool", "new_fee_usd") == [
        ("0xf1", pytest.approx(0.12))
    ]
    assert max(count_shuffles("liquidity", plan) for plan in written) == 1


def test_input_batches_and_streaming_tables_use_zstd(spark, tmp_path):
    JOBS["stream_repriced_daily_fees"](
        spark,
        write_source_tables(tmp_path / "in", swaps=[swap(1)]),
        str(tmp_path / "out"),
    )
    file_metadata = map(pq.read_metadata, (tmp_path / "out").rglob("*.parquet"))
    assert {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    } == {"ZSTD"}


def test_validation_shuffles_only_duplicate_swaps_with_large_pools_table(
    spark, tmp_path, written
):
    swaps = [swap(1), swap(2), swap(2), swap(3, pool="0xfff")]
    pools = [pool(hex(index)) for index in range(4_000)]
    with session_setting(spark, BROADCAST_THRESHOLD_KEY, "4k"):
        validation_df = JOBS["swap_ingest_validation"](
            spark, write_source_tables(tmp_path, swaps=swaps, pools=pools)
        )
    expected = [(1, 1, "accepted"), (2, 2, "accepted"), (3, 1, "unknown_pool")]
    assert (
        collect_sorted_rows(validation_df, "evt_seq", "copies", "verdict") == expected
    )
    (validation_plan,) = (plan for plan in written if "bad_number" in plan)
    assert (
        count_shuffles("liquidity", validation_plan) == 1
        and "isnotnull(_repeated" in validation_plan
    )


def test_large_export_is_split_into_bounded_part_files(spark, tmp_path):
    source = write_source_tables(
        tmp_path, swaps=[swap(seq, timestamp_at(seq / 100)) for seq in range(45_000)]
    )
    exported_df = JOBS["watchlist_swap_export"](
        spark, source, str(tmp_path / "out"), ["0xf1"]
    )
    parts = [
        path.read_text().splitlines()[1:]
        for path in sorted(tmp_path.glob("out/*/*.csv"))
    ]
    assert max(map(len, parts)) < 25_000 and exported_df.count() == 45_000
    assert [int(line.partition(",")[0]) for part in parts for line in part] == list(
        range(45_000)
    )


@pytest.mark.parametrize(
    ("name", "table"), [("swap_metrics", "out"), ("yield_refresh_run", "out/swaps")]
)
def test_swap_table_uses_one_shuffle_and_one_file_per_small_partition(
    spark, tmp_path, written, either_join, name, table
):
    source = write_source_tables(
        tmp_path,
        swaps=[swap(seq, timestamp_at(seq, days=seq % 2)) for seq in range(40)],
    )
    JOBS[name](spark, source, str(tmp_path / "out"))
    assert [
        pq.read_metadata(file).num_rows
        for file in (tmp_path / table).rglob("*.parquet")
    ] == [20, 20]
    assert_single_shuffle_before_valuation(written)
