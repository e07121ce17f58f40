"""Tests for table maintenance: idempotent reruns, recovery from partial failures and late-arriving data."""

from unittest.mock import patch

import pytest
from pytest import approx

from tests.comparison import assert_tables_equal
from tests.tables import (
    DAY,
    timestamp_at,
    price,
    make_revision,
    collect_sorted_rows,
    swap,
    to_arrow,
    write_source_tables,
)
from tickyield import JOBS, bucket_metrics, read_tables, value_swaps
from tickyield.operators.prices import apply_price_revisions
from tickyield.plans import maintenance
from tickyield.plans.core import bucket_yield, swap_metrics
from tickyield.plans.dashboard import latest_snapshot, pair_bucket_series
from tickyield.plans.refresh import refresh_tables, summarize_stages
from tickyield.schemas import BUCKETS, SOURCES
from tickyield.sources.store import DailyTable, bucket_table
from tickyield.sources.tables import MARKET_TABLES


def list_data_files(folder) -> set[str]:
    return {path.name for path in folder.rglob("*.parquet")}


def fail_during_partition_overwrite():
    """Patch ``DailyTable.replace_days`` to fail after deleting the old rows but before writing the new ones."""
    replace_days = DailyTable.replace_days

    def delete_then_fail(table, df, days):
        replace_days(table, df.limit(0), days)
        raise OSError("stopped")

    return patch.object(DailyTable, "replace_days", delete_then_fail)


def test_refresh_runs_only_stale_stages(spark, tmp_path):
    source = write_source_tables(
        tmp_path / "a source", swaps=[swap(1), swap(2, timestamp_at(40))]
    )
    output = str(tmp_path / "out")
    assert refresh_tables(spark, source, output, last_stage="swaps") == ["swaps"]
    assert refresh_tables(spark, source, output) == ["buckets", "latest"]
    assert refresh_tables(spark, source, output) == []
    assert refresh_tables(spark, source, output, width_minutes=60) == [
        "buckets",
        "latest",
    ]
    row_counts = dict(
        collect_sorted_rows(summarize_stages(spark, output), "stage", "row_count")
    )
    assert row_counts == {"swaps": 2, "buckets": 1, "latest": 1}
    write_source_tables(
        tmp_path / "a source", swaps=[swap(1), swap(2, timestamp_at(41))]
    )
    assert refresh_tables(spark, source, output, width_minutes=60) == [
        "swaps",
        "buckets",
        "latest",
    ]


def test_refresh_reruns_partially_written_stage(spark, tmp_path):
    source = write_source_tables(tmp_path, swaps=[swap(1), swap(2, timestamp_at(40))])
    output = str(tmp_path / "out")
    overwrite = DailyTable.overwrite

    def fail_after_partial_write(table, df):
        overwrite(table, df.limit(1))
        raise OSError("stopped")

    with patch.object(DailyTable, "overwrite", fail_after_partial_write), pytest.raises(
        OSError
    ):
        refresh_tables(spark, source, output)
    assert refresh_tables(spark, source, output) == ["swaps", "buckets", "latest"]
    assert collect_sorted_rows(summarize_stages(spark, output), "row_count") == [
        1,
        2,
        2,
    ]


def test_reingestion_adds_only_new_events(spark, tmp_path):
    batch = [swap(1), swap(1), swap(2, amount0="many"), swap(3, pool="0xFF")]
    for batch_id, rows in enumerate([batch, batch, [*batch, swap(4)]]):
        maintenance.swap_ingest_validation(
            spark,
            write_source_tables(tmp_path / str(batch_id), swaps=rows),
            str(tmp_path),
        )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "clean")), "evt_seq"
    ) == [1, 4]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "quarantine")),
        "verdict",
        "contract_address",
        "amount0",
    ) == [
        ("bad_number", "0xf1", "many"),
        ("unknown_pool", "0xFF", str(10**19)),
    ]


def test_resumed_upsert_merges_late_data_without_rewriting_other_partitions(
    spark, tmp_path
):
    swaps = [
        swap(1, liquidity=None),
        swap(2, timestamp_at(days=1)),
        swap(3, timestamp_at(60)),
        swap(4, timestamp_at(1), ingested_at=timestamp_at(days=8)),
    ]
    output = tmp_path / "out"
    for swap_count, expected_starts in (
        (2, [timestamp_at(days=1)]),
        (3, [timestamp_at(60), timestamp_at(days=1)]),
    ):
        partial_source = write_source_tables(
            tmp_path / str(swap_count), swaps=swaps[:swap_count]
        )
        assert (
            collect_sorted_rows(
                maintenance.bucket_incremental_upsert(
                    spark, partial_source, str(output)
                ),
                "evt_block_time",
            )
            == expected_starts
        )
    original_files = list_data_files(output / "table" / "event_day=2024-03-05")

    source = write_source_tables(tmp_path, swaps=swaps)
    with fail_during_partition_overwrite(), pytest.raises(OSError):
        maintenance.bucket_incremental_upsert(spark, source, str(output))
    assert not maintenance.bucket_ledger(spark, str(output)).has_applied(
        "2024-03-11", version=1
    )

    for _ in range(2):
        buckets_df = maintenance.bucket_incremental_upsert(spark, source, str(output))
        assert collect_sorted_rows(
            buckets_df, "evt_block_time", "fee_usd", "load_count"
        ) == [
            (timestamp_at(), approx(0.12), 2),
            (timestamp_at(60), approx(0.06), 1),
            (timestamp_at(days=1), approx(0.06), 1),
        ]
    assert list_data_files(output / "table" / "event_day=2024-03-05") == original_files


def test_backfill_overwrites_only_requested_partitions(spark, tmp_path):
    table_path = tmp_path / "swaps"
    swap_metrics(
        spark,
        write_source_tables(
            tmp_path / "old", swaps=[swap(n, timestamp_at(days=n)) for n in range(3)]
        ),
        str(table_path),
    )
    original_files = list_data_files(table_path / "event_day=2024-03-06")
    source = write_source_tables(
        tmp_path / "new",
        swaps=[swap(0), swap(7, timestamp_at(1_439.99)), swap(8, timestamp_at(days=2))],
    )
    for expected_added in (1, 0):
        report_df = maintenance.swap_metrics_backfill(
            spark, source, DAY, timestamp_at(days=1).date(), str(table_path)
        )
        assert collect_sorted_rows(
            report_df, "event_day", "swap_count", "added_swaps"
        ) == [(DAY, 2, expected_added), (timestamp_at(days=2).date(), 1, 0)]
    assert list_data_files(table_path / "event_day=2024-03-06") == original_files


def test_stale_revision_does_not_restore_deleted_price(spark, tmp_path):
    ledger = maintenance.price_ledger(spark, str(tmp_path))
    batches = {
        "original": [
            price("0xa", 2.0),
            price("0xa", None, timestamp_at(days=1).date()),
        ],
        "withdrawal": [make_revision(1, "0xA", None, timestamp_at(9))],
        "straggler": [make_revision(2, "0xa", 5.0, timestamp_at(8))],
    }
    for name in (*batches, "straggler", "original"):
        ledger.merge(
            spark.createDataFrame(to_arrow(batches[name], SOURCES["price_revisions"])),
            name,
        )
    assert collect_sorted_rows(ledger.read(), "price_day", "price") == [
        (timestamp_at(days=1).date(), None)
    ]


def test_tombstone_overrides_stale_revision_across_runs(spark, tmp_path):
    revisions = {
        "first": make_revision(1, "0xA", None, timestamp_at(9)),
        "second": make_revision(2, "0xa", 5.0, timestamp_at(8)),
    }
    prices = [price("0xa", 2.0), price("0xb", 3.0)]
    log_files_by_run = []
    for name in ("first", "second", "first", "second"):
        source = write_source_tables(
            tmp_path / name, prices=prices, price_revisions=[revisions[name]]
        )
        assert collect_sorted_rows(
            maintenance.price_revision_merge(spark, source, str(tmp_path / "out")),
            "price",
        ) == [3.0]
        log_files_by_run.append(
            set(tmp_path.glob("out/log/*/batch=revisions-*/*.parquet"))
        )
    assert log_files_by_run[0] < log_files_by_run[1] == log_files_by_run[3]


def test_restatements_are_cumulative_even_after_failure(spark, tmp_path):
    table_path = str(tmp_path / "buckets")
    output = str(tmp_path / "out")
    next_day = timestamp_at(days=1).date()
    revisions = [
        make_revision(1, "0xa", 4.0, timestamp_at(1)),
        make_revision(2, "0xa", 6.0, timestamp_at(2), next_day),
    ]
    revisions += [
        make_revision(3, "0xb", None, timestamp_at(3), next_day),
        make_revision(4, "0xa", 2.0, timestamp_at(4)),
    ]

    def write_source(revision_count: int) -> str:
        return write_source_tables(
            tmp_path / "in",
            swaps=[swap(1), swap(2, timestamp_at(days=1))],
            price_revisions=revisions[:revision_count],
        )

    def restate(revision_count: int) -> tuple[list, list]:
        changes_df = maintenance.bucket_restatement(
            spark, write_source(revision_count), output, table_path
        )
        return collect_sorted_rows(
            changes_df, "old_fee_usd", "new_fee_usd"
        ), collect_sorted_rows(bucket_table(spark, table_path).read(), "fee_usd")

    bucket_yield(spark, write_source(0), table_path)
    assert restate(1) == ([approx((0.06, 0.12))], approx([0.06, 0.12]))
    assert restate(2) == ([approx((0.06, 0.18))], approx([0.12, 0.18]))
    with fail_during_partition_overwrite(), pytest.raises(OSError):
        restate(3)
    assert restate(4) == ([approx((0.12, 0.06))], approx([0.06]))


def test_resumed_restatement_matches_full_rebuild(spark, odd_market, tmp_path):
    table_path = str(tmp_path / "buckets")
    output = str(tmp_path / "restatement")
    bucket_yield(spark, odd_market, table_path)
    with fail_during_partition_overwrite(), pytest.raises(OSError):
        maintenance.bucket_restatement(spark, odd_market, output, table_path)
    changes_df = maintenance.bucket_restatement(spark, odd_market, output, table_path)

    assert set(collect_sorted_rows(changes_df, "change_kind")) == {
        "added",
        "removed",
        "updated",
    }
    *unchanged_dfs, prices_df, revisions_df = read_tables(
        spark, odd_market, *MARKET_TABLES, "price_revisions"
    )
    rebuilt_df = bucket_metrics(
        value_swaps(*unchanged_dfs, apply_price_revisions(prices_df, revisions_df))
    )
    assert_tables_equal(
        bucket_table(spark, table_path).read().select(*BUCKETS),
        rebuilt_df.select(*BUCKETS),
    )


def test_dashboard_requires_only_materialized_tables(spark, tmp_path):
    table_paths = [str(tmp_path / name) for name in ("new", "old")]
    for path, event_time in zip(table_paths, (timestamp_at(days=3), timestamp_at())):
        bucket_yield(
            spark,
            write_source_tables(tmp_path / "source", swaps=[swap(1, event_time)]),
            path,
        )
    assert collect_sorted_rows(
        latest_snapshot(spark, {}, table_paths, pairs=["AAA_BBB", "X_Y"]),
        "evt_block_time",
    ) == [timestamp_at(days=3)]
    assert latest_snapshot(spark, {}, table_paths, pairs=["BBB_AAA"]).isEmpty()
    assert collect_sorted_rows(
        pair_bucket_series(spark, {}, "AAA_BBB", table_paths[1]), "point_no"
    ) == [1]
    assert pair_bucket_series(spark, {}, "aaa_bbb", table_paths[1]).isEmpty()


def test_reports_can_read_materialized_tables_instead_of_raw_swaps(
    spark, odd_market, tmp_path
):
    refresh_tables(spark, odd_market, str(tmp_path))
    swaps_source = {"swap_metrics": str(tmp_path / "swaps")}
    buckets_source = {
        "buckets": str(tmp_path / "buckets"),
        "pools": f"{odd_market}/pools.parquet",
    }
    for name, source in (
        ("ex_ante_swap_yield", swaps_source),
        ("fee_tier_comparison", buckets_source),
    ):
        assert_tables_equal(JOBS[name](spark, source), JOBS[name](spark, odd_market))
    with pytest.raises(FileNotFoundError):
        JOBS["daily_pool_yield"](spark, {"buckets": str(tmp_path / "mistyped")})
