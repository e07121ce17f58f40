"""Tests for the CLI and checkpoint directory resolution."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.tables import (
    timestamp_at,
    collect_sorted_rows,
    swap,
    to_arrow,
    write_source_tables,
)
from tickyield import JOBS, cli
from tickyield.schemas import SOURCES
from tickyield.workspace import CHECKPOINT_DIR_CONFIG_KEY, get_checkpoint_root


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_every_job_is_listed_in_help_and_has_a_docstring():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in JOBS.items())


def test_options_are_parsed_by_type():
    parse = cli.build_parser().parse_args
    assert (
        parse(["swap_metrics_backfill", "--first-day", "2024-03-04"]).first_day
        == timestamp_at().date()
    )
    assert parse(
        ["yield_forecast", "--cutoff", "2024-03-04T00:30"]
    ).cutoff == timestamp_at(30)
    assert parse(["capital_allocation", "--budget-usd", "2.5"]).budget_usd == 2.5
    assert parse(["swap_metrics", "--addresses", "0x1", "0x2"]).addresses == [
        "0x1",
        "0x2",
    ]


def test_job_runs_with_cli_options(spark, tmp_path):
    source = write_source_tables(tmp_path, swaps=[swap(1), swap(2, timestamp_at(45))])
    result_path = str(tmp_path / "result")
    cli.main(
        [
            "bucket_yield",
            "--source",
            source,
            "--width-minutes",
            "15",
            "--result",
            result_path,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(result_path), "evt_block_time") == [
        timestamp_at(),
        timestamp_at(45),
    ]


def test_missing_table_exits_with_clear_error(capsys):
    with pytest.raises(SystemExit):
        cli.main(["exact_pool_flows"])
    assert "swaps: no location is given" in capsys.readouterr().err


def test_follow_processes_available_data_and_exits(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    pq.write_table(
        to_arrow([swap(1), swap(2)], SOURCES["swaps"]),
        tmp_path / "feed" / "first.parquet",
    )
    path_args = ["--feed", str(tmp_path / "feed"), "--output", str(tmp_path / "out")]
    cli.main(
        [
            "follow",
            "buckets",
            "--source",
            write_source_tables(tmp_path),
            "--batch-bytes",
            "1000000",
            *path_args,
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / "table")), "swap_count"
    ) == [2]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_root(
            SimpleNamespace(
                sparkContext=context, conf={CHECKPOINT_DIR_CONFIG_KEY: "/shared"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONFIG_KEY):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
