"""Test serving the dashboard from stored results and compacting the stored per-swap table."""

from unittest.mock import patch

import pytest

from tests.comparison import assert_tables_equal
from tests.tables import (
    timestamp_at,
    pool,
    collect_sorted_rows,
    swap,
    write_source_tables,
)
from tickyield import JOBS
from tickyield.plans import compaction
from tickyield.plans.core import read_valued_swaps, select_stored_swap_columns
from tickyield.plans.pages import serve_pages, stored_dashboard_pages
from tickyield.plans.refresh import refresh_tables
from tickyield.sources import files
from tickyield.sources.store import DailyTable, swap_table

MINUTES = [(7 * i) % 20 * 210 for i in range(20)]


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    swaps = [swap(seq, timestamp_at(minute)) for seq, minute in enumerate(MINUTES)] + [
        swap(99, pool="0xf2")
    ]
    pools = [pool("0xF1"), pool("0xF2", "0xB", "0xA")]
    return write_source_tables(
        tmp_path_factory.mktemp("source"), swaps=swaps, pools=pools
    )


@pytest.fixture(scope="module")
def stored(spark, source, tmp_path_factory) -> dict[str, str]:
    output_dir = tmp_path_factory.mktemp("stored")
    refresh_tables(spark, source, str(output_dir))
    return {
        "swap_metrics": str(output_dir / "swaps"),
        "buckets": str(output_dir / "buckets"),
    }


@pytest.mark.parametrize("name", ["pair_swap_series", "pair_bucket_series"])
def test_series_are_sorted_by_time_and_only_requested_pair_is_materialized(
    spark, source, stored, name
):
    from_source, from_stored = (
        JOBS[name](spark, tables, "AAA_BBB") for tables in (source, stored)
    )
    for series in (from_source, from_stored):
        assert series.toArrow()["evt_block_time"].to_pylist() == [
            timestamp_at(minute) for minute in sorted(MINUTES)
        ]
    assert set(
        collect_sorted_rows(spark.read.parquet(*from_source.inputFiles()), "pool")
    ) == {"0xf1"}
    assert all(
        any(path in file for path in stored.values())
        for file in from_stored.inputFiles()
    )


def test_pages_from_stored_tables_and_published_files_match(
    spark, source, stored, tmp_path
):
    assert collect_sorted_rows(
        JOBS["latest_snapshot"](spark, {"buckets": stored["buckets"]}), "evt_block_time"
    ) == [timestamp_at(), timestamp_at(3990)]
    pages = stored_dashboard_pages(spark, stored, ["AAA_BBB", "AAA_BBB", "NO_SUCH"])
    actual = [
        (row["page"], row["point_no"], row["evt_block_time"])
        for row in pages.toArrow().to_pylist()
    ]
    expected_points = [(i + 1, timestamp_at(210 * i)) for i in range(20)]
    assert actual[:21] == [
        *(("aggregated", *point) for point in expected_points),
        ("latest", 1, timestamp_at(3990)),
    ]
    assert actual[21:] == [("swap", *point) for point in expected_points]

    swaps_path = str(tmp_path / "swaps")
    buckets_path = str(tmp_path / "buckets")
    JOBS["watchlist_swap_export"](spark, source, swaps_path, ["0xf1", "0xf2"])
    with pytest.raises(FileNotFoundError, match=f"buckets: .* {buckets_path}"):
        serve_pages(spark, ["AAA_BBB"], swaps_path, buckets_path)
    JOBS["bucket_csv_publish"](spark, source, buckets_path)
    assert_tables_equal(
        serve_pages(spark, ["AAA_BBB"], swaps_path, buckets_path), pages
    )


@pytest.fixture
def loaded(spark, source, tmp_path) -> DailyTable:
    """Return a table with two batches in each of the first two daily partitions and one in the third."""
    table = swap_table(spark, str(tmp_path))
    df = select_stored_swap_columns(read_valued_swaps(spark, source))
    table.record_batch(df, "first")
    table.record_batch(
        df.filter("event_day < '2024-03-06'").selectExpr("*", "evt_seq AS note"),
        "second",
    )
    return table


def count_batches_per_day(table_dir) -> list[int]:
    return [
        len(list(partition.glob("batch=*")))
        for partition in sorted(table_dir.glob("event_day=*"))
    ]


@pytest.mark.parametrize("moves", [1, 5])
def test_interrupted_compaction_resumes_and_includes_new_batches(
    spark, loaded, tmp_path, moves
):
    def read_stored_swaps():
        return spark.read.parquet(loaded.path, mergeSchema=True).drop("batch")

    def move_until_failure(
        *args, original_move=files.move, remaining_moves=iter(range(moves))
    ):
        if next(remaining_moves, None) is None:
            raise OSError("stopped")
        original_move(*args)

    original_df = spark.createDataFrame(read_stored_swaps().toArrow())
    with patch.object(files, "move", move_until_failure), pytest.raises(
        OSError, match="stopped"
    ):
        compaction.compact_days(loaded)
    loaded.record_batch(original_df.filter("evt_seq = 99"), "third")
    assert (
        compaction.compact_days(loaded) == ["2024-03-04"]
        and compaction.compact_days(loaded) == []
    )
    assert (
        count_batches_per_day(tmp_path) == [1, 1, 1]
        and (tmp_path / "event_day=2024-03-06" / "batch=first").exists()
    )
    assert_tables_equal(
        read_stored_swaps(), original_df.union(original_df.filter("evt_seq = 99"))
    )


def test_compaction_keeps_original_partitions_when_validation_fails(loaded, tmp_path):
    def overwrite_with_corrupt_rows(table, df, original_overwrite=DailyTable.overwrite):
        original_overwrite(table, df.replace(99, 98, "evt_seq"))

    with patch.object(
        DailyTable, "overwrite", overwrite_with_corrupt_rows
    ), pytest.raises(OSError, match="differs"):
        compaction.compact_days(loaded)
    assert count_batches_per_day(tmp_path) == [2, 2, 1]
    compaction.compact_days(loaded)
    assert count_batches_per_day(tmp_path) == [1, 1, 1] and collect_sorted_rows(
        loaded.read(), "evt_seq"
    )[-2:] == [99, 99]
