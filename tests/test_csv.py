"""Tests for CSV import and export. All file contents, including malformed lines, are synthetic."""

import csv
import math
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_tables_equal
from tests.odd_market import HEADER
from tests.tables import (
    timestamp_at,
    pool,
    collect_sorted_rows,
    swap,
    write_source_tables,
)
from tickyield import SourceError, bucket_metrics
from tickyield.operators.valuation import filter_pools
from tickyield.plans.core import read_valued_swaps
from tickyield.plans.exports import (
    bucket_csv_publish,
    export_file_buckets,
    export_file_import,
    watchlist_swap_export,
)
from tickyield.schemas import BUCKETS
from tickyield.session import session_setting
from tickyield.sources.csv_files import read_bucket_csv
from tickyield.sources.tables import read_table


def read_csv_files(folder) -> list[list[list[str]]]:
    files = []
    for path in sorted(folder.rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            files.append(list(csv.reader(csv_file)))
    return files


def test_import_from_split_files_matches_import_from_lines_table(
    spark, odd_market, tmp_path
):
    folder = tmp_path / "in box+1"
    folder.mkdir()
    lines = pq.read_table(f"{odd_market}/swap_exports.parquet").to_pylist()
    for name, file_lines in groupby(
        lines, key=lambda line: line["file_name"].replace(":", "")
    ):
        (folder / name).write_text(
            "\r\n".join(line["line_text"] for line in file_lines), encoding="utf-8"
        )
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        from_files_df = export_file_import(spark, odd_market, folder=str(folder))
    from_table_df = export_file_import(spark, odd_market)
    assert_tables_equal(
        from_files_df,
        from_table_df.selectExpr(
            "replace(file_name, ':') AS file_name", "* EXCEPT (file_name)"
        ),
    )


def test_rejected_lines_are_quarantined_with_their_reason(spark, tmp_path):
    valid_line = '2024-03-04T01:05:00+01:00,0xF1,"A,""x""",BBB,-120.0,1.5,1e2,NaN,.5,0'
    (tmp_path / "in").mkdir()
    lines = [
        HEADER,
        valid_line,
        "",
        valid_line + '"',
        valid_line.replace("03-04", "02-30"),
        HEADER,
    ]
    (tmp_path / "in" / "raw_data_1.csv").write_text("\n".join(lines))
    (tmp_path / "in" / "raw_data_2.csv").write_text(
        f"evt_block_time,pool\n{valid_line}"
    )
    (tmp_path / "in" / "notes.csv").write_text("\n".join(lines))

    swaps_df = export_file_import(
        spark, {}, str(tmp_path / "out"), str(tmp_path / "in")
    )

    assert collect_sorted_rows(swaps_df, *swaps_df.columns) == [
        (
            "raw_data_1.csv",
            2,
            timestamp_at(5),
            "0xf1",
            'A,"x"',
            "BBB",
            -120,
            None,
            100.0,
            None,
            0.5,
            0.0,
            0.5,
            None,
        )
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / "quarantine")),
        "file_name",
        "line_no",
        "reason",
    ) == [
        ("raw_data_1.csv", 3, "cell_count"),
        ("raw_data_1.csv", 4, "broken_quoting"),
        ("raw_data_1.csv", 5, "bad_time"),
        ("raw_data_1.csv", 6, "repeated_header"),
        ("raw_data_2.csv", 2, "bad_header"),
    ]


def test_multi_file_export_rollup_matches_direct_aggregation(
    spark, small_market, tmp_path
):
    with session_setting(spark, "spark.sql.files.maxRecordsPerFile", "25"):
        watchlist_swap_export(spark, small_market, str(tmp_path / "swaps"))
    rollup_df = export_file_buckets(spark, {}, folder=str(tmp_path / "swaps"))
    watchlist_swaps_df = filter_pools(
        read_valued_swaps(spark, small_market),
        read_table(spark, small_market, "watchlist"),
    )
    assert_tables_equal(
        rollup_df.select(*BUCKETS), bucket_metrics(watchlist_swaps_df).select(*BUCKETS)
    )
    for header, *rows in read_csv_files(tmp_path / "swaps"):
        assert len({row[header.index("pool")] for row in rows}) == 1


def test_export_overwrites_previous_output(spark, small_market, tmp_path):
    pools = collect_sorted_rows(
        watchlist_swap_export(spark, small_market, str(tmp_path)), "pool"
    )
    assert len(set(pools)) > 1
    assert set(
        collect_sorted_rows(
            watchlist_swap_export(spark, small_market, str(tmp_path), pools[:1]), "pool"
        )
    ) == {pools[0]}


def test_writes_one_sorted_series_per_input_file(spark, odd_market, tmp_path):
    buckets_df = export_file_buckets(spark, odd_market, str(tmp_path))
    files = read_csv_files(tmp_path)
    assert sorted(len(file) - 1 for file in files) == collect_sorted_rows(
        buckets_df.groupBy("file_name").count(), "count"
    )
    for header, *rows in files:
        assert header == list(BUCKETS) and rows == sorted(rows)


def test_published_series_are_contiguous_sorted_and_readable_by_pair(
    spark, odd_market, tmp_path
):
    published_df = bucket_csv_publish(spark, odd_market, str(tmp_path), shard_digits=2)
    series = [
        list(rows)
        for file in read_csv_files(tmp_path)
        for _, rows in groupby(file[1:], key=lambda row: row[3])
    ]
    assert len(series) == len(set(collect_sorted_rows(published_df, "pool")))
    assert all(rows == sorted(rows) for rows in series)
    for pair in ("KIVRO_WVELM", "kivro_WVELM", ' a,"b"/c _WVELM', "NO_SUCH"):
        assert_tables_equal(
            read_bucket_csv(spark, str(tmp_path), pair),
            published_df.filter(published_df.pair == pair),
        )


def test_publishes_one_file_per_selected_pool_partitioned_by_pair(spark, tmp_path):
    swaps = [swap(seq, pool=f"0xf{seq}") for seq in (1, 2, 3)]
    source = write_source_tables(
        tmp_path, swaps=swaps, pools=[pool(row["contract_address"]) for row in swaps]
    )
    bucket_csv_publish(spark, source, str(tmp_path / "out"), addresses=["0xF1", "0xF2"])
    assert len(list(tmp_path.glob("out/series=AAA_BBB_*/*.csv"))) == 2
    assert collect_sorted_rows(
        read_bucket_csv(spark, str(tmp_path / "out"), "AAA_BBB"), "pool"
    ) == ["0xf1", "0xf2"]


def test_external_bucket_files_are_read_by_column_name(spark, tmp_path):
    cells = [
        "2024-03-04 00:30:00",
        "AAA",
        "BBB",
        "0xf1",
        "0.5",
        "0.0",
        "-120.0",
        "-60",
        "inf",
    ]
    (tmp_path / "plain.csv").write_text(f"{','.join(BUCKETS)}\n{','.join(cells)}\n")
    reordered = ["7", "Infinity", *cells[-2:0:-1], "2024-03-04 01:30:00+01:00"]
    (tmp_path / "reordered.csv").write_text(
        f",{','.join(reversed(list(BUCKETS)))}\r\n{','.join(reordered)}\r\n"
    )
    expected = (timestamp_at(30), "AAA", "BBB", "0xf1", 0.5, 0.0, -120, -60, math.inf)
    assert collect_sorted_rows(
        read_bucket_csv(spark, str(tmp_path), "AAA_BBB"), *BUCKETS
    ) == [expected, expected]

    (tmp_path / "headless.csv").write_text(",".join(cells))
    with pytest.raises(SourceError, match="headless.csv lacks"):
        read_bucket_csv(spark, str(tmp_path))


def test_nested_exports_are_imported_with_relative_paths(spark, tmp_path):
    for name in (
        "raw_data_a.csv",
        "2024/raw_data_a.csv",
        "2024/notes.csv",
        "raw_data_old/notes.csv",
    ):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(
            f"{HEADER}\n2024-03-04 00:05:00,0xf1,AAA,BBB,0,60,1,1,0.5,0\n"
        )
    imported_df = export_file_import(spark, {}, folder=str(tmp_path))
    assert collect_sorted_rows(imported_df, "file_name") == [
        "2024/raw_data_a.csv",
        "raw_data_a.csv",
    ]
