"""Test streaming tables against duplicates, late data, restarts and failures, restarting before each micro-batch."""

import os
import time
from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader
from pytest import approx

from tests.odd_market import HEADER
from tests.tables import (
    timestamp_at,
    create_df,
    pool,
    price,
    make_revision,
    collect_sorted_rows,
    swap,
    to_arrow,
    write_source_tables,
)
from tickyield import SourceError, read_table, read_tables
from tickyield.operators.buckets import TOTALS_SCHEMA, filter_complete_buckets
from tickyield.plans.dashboard import get_latest_buckets
from tickyield.plans.maintenance import swap_metrics_backfill
from tickyield.schemas import SOURCES
from tickyield.streaming import alerts, export_watch, repricing, state, yields
from tickyield.streaming.feeds import LiveTable, read_feed
from tickyield.workspace import materialize


class FileStreamSource:
    """A streaming input directory where tests write Parquet files for one source table."""

    def __init__(self, spark, folder: Path, table: str = "swaps") -> None:
        self.folder = folder / f"{table}-inbox"
        self.table = table
        self.folder.mkdir()
        self.feed = read_feed(spark, str(self.folder), table)

    def drop(self, *rows: dict, days_old: int = 0) -> None:
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        staging_path = self.folder / f"_{file_name}"
        pq.write_table(to_arrow(list(rows), SOURCES[self.table]), staging_path)
        os.utime(staging_path, (time.time(), time.time() - 86_400 * days_old))
        staging_path.rename(self.folder / file_name)


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path)


@pytest.fixture
def dimensions(spark, tmp_path):
    return partial(
        read_tables,
        spark,
        write_source_tables(tmp_path / "source"),
        "pools",
        "tokens",
        "prices",
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def catch_up_after_a_crash(table: LiveTable) -> None:
    """Fail between a batch's merge and its checkpoint commit, then restart so that the batch is merged twice."""

    def merge_and_fail(batch_df, batch_id):
        table.merge(batch_df, batch_id)
        raise OSError("stopped")

    with pytest.raises(StreamingQueryException, match="stopped"):
        replace(table, merge=merge_and_fail).catch_up()
    table.catch_up()


def test_late_and_duplicate_swaps_are_stored_exactly_once(inbox, dimensions, output):
    table = yields.live_swaps(inbox.feed, dimensions, output)
    inbox.drop(swap(1), swap(1), swap(2, timestamp_at(days=9)))
    table.catch_up()
    inbox.drop(
        swap(2, timestamp_at(days=9)), swap(3, ingested_at=timestamp_at(days=10))
    )
    catch_up_after_a_crash(table)
    inbox.drop(swap(1), swap(4, timestamp_at(days=11)), days_old=30)
    table.catch_up()
    assert collect_sorted_rows(table.read(), "evt_seq") == [1, 2, 3, 4]


def test_running_stream_reads_prices_added_after_start(
    tmp_path, inbox, dimensions, output
):
    table = yields.live_swaps(inbox.feed, dimensions, output)
    query = table.start()
    try:
        write_source_tables(
            tmp_path / "source",
            prices=[price("0xa", 10.0, timestamp_at(days=99).date())],
        )
        inbox.drop(swap(1, timestamp_at(days=99)))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(table.read(), "fee_usd") == [approx(0.3)]


DEDUPLICATING_STREAMS = {
    "swaps": (yields.live_swaps, "count(*)"),
    "buckets": (yields.live_buckets, "sum(swap_count)"),
    "sliding windows": (yields.live_sliding_windows, "sum(swap_count) / 4"),
    "sessions": (yields.live_sessions, "sum(swap_count)"),
    "daily fees": (repricing.live_daily_fees, "sum(swap_count)"),
}


def live_table(live, spark, tmp_path, inbox, dimensions, output) -> LiveTable:
    if live is repricing.live_daily_fees:
        return live(
            inbox.feed,
            FileStreamSource(spark, tmp_path, "price_revisions").feed,
            dimensions,
            output,
        )
    return live(
        inbox.feed,
        (lambda: dimensions()[0]) if live is alerts.live_price_gaps else dimensions,
        output,
    )


@pytest.mark.parametrize("name", DEDUPLICATING_STREAMS)
def test_processes_late_files_and_ignores_late_duplicates(
    spark, tmp_path, inbox, dimensions, output, name
):
    live, swap_count_expr = DEDUPLICATING_STREAMS[name]
    table = live_table(live, spark, tmp_path, inbox, dimensions, output)
    for days, catch_up in (
        ([5], LiveTable.catch_up),
        ([6], LiveTable.catch_up),
        ([3, 5], catch_up_after_a_crash),
    ):
        inbox.drop(*(swap(day, timestamp_at(days=day)) for day in days))
        catch_up(table)
    inbox.drop(swap(3, timestamp_at(days=3)))
    table.catch_up()
    assert table.read().selectExpr(swap_count_expr).first()[0] == 3
    assert not (Path(output) / "progress" / "state").exists()


@pytest.mark.parametrize(
    "live",
    [
        yields.live_buckets,
        yields.live_sliding_windows,
        alerts.live_price_gaps,
        repricing.live_daily_fees,
    ],
)
def test_batch_read_cost_does_not_grow_with_history(
    spark, tmp_path, inbox, dimensions, output, monkeypatch, live
):
    table = live_table(live, spark, tmp_path, inbox, dimensions, output)
    file_row_counts = []
    read_costs = []

    def parquet_spy(reader, *paths, read_parquet=DataFrameReader.parquet, **options):
        output_files = (
            file
            for path in paths
            if path.startswith(output)
            for file in Path(path).rglob("*.parquet")
        )
        file_row_counts.extend(
            filter(None, (pq.read_metadata(file).num_rows for file in output_files))
        )
        return read_parquet(reader, *paths, **options)

    monkeypatch.setattr(DataFrameReader, "parquet", parquet_spy)
    for seq in range(4):
        file_row_counts.clear()
        inbox.drop(swap(seq, timestamp_at(600 + 6 * seq)))
        table.catch_up()
        read_costs.append((len(file_row_counts), sum(file_row_counts)))
    assert read_costs[0] < read_costs[1] == read_costs[2] == read_costs[3]


def test_upserts_store_only_changes_and_compact_periodically(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(state, "MAX_CHANGE_SETS", 3)
    table = state.KeyedTable(
        spark, str(tmp_path), {"key": "int", "value": "int"}, "key", "value"
    )
    expected, stored_row_counts = {}, []
    for batch_id, changes in enumerate(
        [{1: 1, 2: 2, 3: 3}, {1: 5}, {2: None}, {4: 4}, {2: 7}]
    ):

        def compute_changes(current_df):
            assert dict(collect_sorted_rows(current_df, "key", "value")) == expected
            return create_df(spark, "key int, value int", list(changes.items()))

        for _ in range(2):
            table.upsert(compute_changes, f"{batch_id:010d}")
        expected = {key: value for key, value in (expected | changes).items() if value}
        stored_row_counts.append(spark.read.parquet(str(tmp_path / "table")).count())
    assert dict(
        collect_sorted_rows(table.read(), "key", "value")
    ) == expected and stored_row_counts == [3, 4, 5, 3, 4]


def test_reads_history_only_for_pools_with_invalidated_buckets(spark, capsys):
    def make_totals(*rows):
        records = [
            dict(zip(TOTALS_SCHEMA, (start, "A", "B", address, 1, 0.0, usd, 1, 0, 60)))
            for address, start, usd in rows
        ]
        return materialize(spark.createDataFrame(to_arrow(records, TOTALS_SCHEMA)))

    snapshot_df = get_latest_buckets(
        filter_complete_buckets(
            make_totals(
                ("a", timestamp_at(60), 1.0),
                ("b", timestamp_at(60), 1.0),
                ("c", timestamp_at(60), 1.0),
            )
        )
    )
    updated_df = make_totals(
        ("a", timestamp_at(60), 0.0),
        ("b", timestamp_at(60), 0.0),
        ("c", timestamp_at(), 1.0),
    )
    changes_df = yields.compute_snapshot_changes(
        snapshot_df,
        updated_df,
        lambda: make_totals(("a", timestamp_at(), 1.0), ("c", timestamp_at(60), 1.0)),
    )
    assert collect_sorted_rows(changes_df, "pool", "evt_block_time") == [
        ("a", timestamp_at()),
        ("b", None),
    ]
    changes_df.explain("formatted")
    assert "In(pool, [a,b])" in capsys.readouterr().out
    assert yields.compute_snapshot_changes(
        snapshot_df, make_totals(("c", timestamp_at(), 1.0)), history=None
    ).isEmpty()


def test_replay_ingests_new_rows_once_and_rejects_modified_rows(
    spark, tmp_path, output
):
    def replay(*swaps):
        return yields.stream_latest_snapshot(
            spark, write_source_tables(tmp_path / "source", swaps=list(swaps)), output
        )

    assert collect_sorted_rows(replay(swap(1)), "fee_usd") == [approx(0.06)]
    assert collect_sorted_rows(
        replay(swap(1), swap(1), swap(2, ingested_at=timestamp_at(9))), "fee_usd"
    ) == [approx(0.18)]
    assert collect_sorted_rows(
        yields.stream_latest_snapshot(spark, str(tmp_path / "source"), output),
        "fee_usd",
    ) == [approx(0.18)]
    with pytest.raises(SourceError, match="have changed"):
        replay(swap(1), swap(1), swap(3))


def test_replay_ingests_new_files_and_rejects_appends_to_existing_files(
    spark, tmp_path, output
):
    def replay(**row_counts):
        csv_lines = [HEADER, *["2024-03-04 00:05:00,0xf1,AAA,BBB,0,60,1,1,0.5,0"] * 9]
        rows = [
            (file_name, index + 1, csv_lines[index])
            for file_name, count in row_counts.items()
            for index in range(count + 1)
        ]
        records = [dict(zip(SOURCES["swap_exports"], row)) for row in rows]
        source = write_source_tables(tmp_path / "in", swap_exports=records)
        return dict(
            collect_sorted_rows(
                export_watch.stream_export_files(spark, source, output),
                "file_name",
                "accepted_lines",
            )
        )

    for row_counts in ({"raw_data a:1": 1}, {"raw_data a:1": 1, "raw_data_b": 2}):
        assert replay(**row_counts) == row_counts
    with pytest.raises(SourceError, match="have changed"):
        replay(**{**row_counts, "raw_data_b": 3})


def test_swaps_past_lateness_threshold_are_quarantined(
    spark, inbox, dimensions, output
):
    table = yields.live_buckets(inbox.feed, dimensions, output)
    inbox.drop(swap(1))
    table.catch_up()
    inbox.drop(
        swap(1),
        swap(2, ingested_at=timestamp_at(120)),
        swap(3, ingested_at=timestamp_at(120.001)),
    )
    catch_up_after_a_crash(table)
    assert collect_sorted_rows(table.read(), "swap_count", "fee_usd") == [
        (2, approx(0.12))
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{output}/late"), "evt_seq") == [3]


def test_windows_spanning_midnight_include_swaps_from_both_days(
    inbox, dimensions, output
):
    table = yields.live_sliding_windows(inbox.feed, dimensions, output)
    inbox.drop(swap(1, timestamp_at(-1, days=1)))
    table.catch_up()
    inbox.drop(swap(2, timestamp_at(days=1)))
    catch_up_after_a_crash(table)
    expected_counts = {-120: 1, -90: 2, -60: 2, -30: 2, 0: 1}
    assert collect_sorted_rows(table.read(), "window_start", "swap_count") == [
        (timestamp_at(minutes, days=1), count)
        for minutes, count in expected_counts.items()
    ]


def test_late_swap_merges_sessions_across_midnight(inbox, dimensions, output):
    table = yields.live_sessions(inbox.feed, dimensions, output)
    inbox.drop(
        swap(1, timestamp_at(-20, days=1)),
        swap(2, timestamp_at(40, days=1)),
        swap(3, timestamp_at(70.001, days=1)),
    )
    table.catch_up()
    assert table.read().count() == 3
    inbox.drop(swap(4, timestamp_at(10, days=1), ingested_at=timestamp_at(80, days=1)))
    catch_up_after_a_crash(table)
    assert collect_sorted_rows(table.read(), "started_at", "swap_count") == [
        (timestamp_at(-20, days=1), 3),
        (timestamp_at(70.001, days=1), 1),
    ]


def test_snapshot_tracks_latest_complete_bucket(inbox, dimensions, output):
    table = yields.live_snapshot(inbox.feed, dimensions, output)
    later_time = timestamp_at(days=2)
    steps = [
        (
            [swap(1), swap(2, later_time, amount0="0", liquidity=None)],
            timestamp_at(),
            0.06,
        ),
        ([swap(1), swap(3, later_time, amount0="0")], later_time, 0),
        (
            [swap(4, later_time, amount0="0", liquidity=str(-(10**21)))],
            timestamp_at(),
            0.12,
        ),
    ]
    for swaps, expected_time, expected_fees in steps:
        inbox.drop(*swaps)
        catch_up_after_a_crash(table)
        assert collect_sorted_rows(table.read(), "evt_block_time", "fee_usd") == [
            (expected_time, approx(expected_fees))
        ]


def test_earlier_range_exit_replaces_existing_alert(spark, inbox, output):
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in SOURCES["positions"].items()
    )
    positions_df = create_df(
        spark, schema, [(1, None, "0xF1", 0, 60, "1", timestamp_at(), None)]
    )
    table = alerts.live_exit_alerts(inbox.feed, lambda: positions_df, output)
    inbox.drop(
        swap(1, timestamp_at(-1), tick=99),
        swap(2, tick=0),
        swap(8, timestamp_at(5), tick=60),
    )
    table.catch_up()
    assert collect_sorted_rows(table.read(), "evt_seq", "exit_side") == [(8, "up")]
    inbox.drop(
        swap(7, timestamp_at(5), tick=-1, ingested_at=timestamp_at(days=30)),
        swap(9, timestamp_at(5), tick=-1),
    )
    catch_up_after_a_crash(table)
    assert collect_sorted_rows(table.read(), "evt_seq", "exit_side") == [(7, "down")]


def test_later_closing_tick_updates_price_gap(spark, tmp_path, inbox, output):
    pools_df = read_table(
        spark,
        write_source_tables(
            tmp_path / "source", pools=[pool("0xF1"), pool("0xF2", fee=500)]
        ),
        "pools",
    )
    table = alerts.live_price_gaps(inbox.feed, lambda: pools_df, output)
    inbox.drop(swap(1, tick=35), swap(2, timestamp_at(9), "0xf2", tick=0))
    table.catch_up()
    assert collect_sorted_rows(table.read(), "tick_gap", "beyond_fees") == [(35, False)]
    inbox.drop(
        swap(3, timestamp_at(1), tick=36), swap(4, timestamp_at(8), "0xf2", tick=500)
    )
    catch_up_after_a_crash(table)
    assert collect_sorted_rows(table.read(), "tick_gap", "beyond_fees") == [(36, True)]


def test_price_revisions_apply_to_earlier_and_later_swaps(
    spark, tmp_path, inbox, dimensions, output
):
    revision_source = FileStreamSource(spark, tmp_path, "price_revisions")
    table = repricing.live_daily_fees(
        inbox.feed, revision_source.feed, dimensions, output
    )
    steps = [
        (inbox, [swap(1)], (1, 0, approx(0.06))),
        (
            revision_source,
            [make_revision(1, "0xA", 10.0, timestamp_at(5))],
            (1, 0, approx(0.3)),
        ),
        (inbox, [swap(1), swap(2, timestamp_at(7))], (2, 0, approx(0.6))),
        (
            revision_source,
            [
                make_revision(2, "0xa", None, timestamp_at(9)),
                make_revision(3, "0xa", 7.0, timestamp_at(8)),
            ],
            (2, 2, 0),
        ),
    ]
    for source, rows, expected in steps:
        source.drop(*rows)
        table.catch_up()
        assert collect_sorted_rows(
            table.read(), "swap_count", "unvalued_swaps", "fee_usd"
        ) == [expected]


def test_each_export_file_is_aggregated_exactly_once(spark, tmp_path, output):
    folder = tmp_path / "exports"
    folder.mkdir()
    table = export_watch.live_export_roll_up(spark, str(folder), output)
    # Synthetic files, each with one valid row and one malformed row.
    csv_text = f"{HEADER}\n2024-03-04 00:05:00,0xf1,AAA,BBB,0,60,1,1,0.5,0\ndamaged\n"
    (folder / "raw_data_1.csv").write_text(csv_text)
    table.catch_up()
    for file_name, content in {
        "raw_data_2.csv": csv_text,
        "raw_data_3.csv": "nothing useful",
        "other.csv": csv_text,
    }.items():
        (folder / file_name).write_text(content)
    catch_up_after_a_crash(table)
    table.catch_up()
    assert collect_sorted_rows(table.read(), "file_name", "pair", "fee_usd") == [
        ("raw_data_1.csv", "AAA_BBB", 0.5),
        ("raw_data_2.csv", "AAA_BBB", 0.5),
        ("raw_data_3.csv", None, 0),
    ]
    for dataset in ("buckets", "quarantine"):
        assert collect_sorted_rows(
            spark.read.parquet(f"{output}/{dataset}"), "file_name"
        ) == ["raw_data_1.csv", "raw_data_2.csv"]


def test_backfill_rejects_streaming_table(spark, tmp_path, output):
    source = write_source_tables(tmp_path / "source", swaps=[swap(1)])
    yields.stream_swap_metrics(spark, source, output)
    with pytest.raises(ValueError, match="fed by a stream"):
        swap_metrics_backfill(spark, source, stored=f"{output}/table")
