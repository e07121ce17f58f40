"""Test the physical plan properties that determine whether jobs scale on a cluster."""

import re
from contextlib import ExitStack

import pytest

from tests.tables import DAY, collect_sorted_rows
from tickyield import JOBS, bucket_metrics, read_table
from tickyield.operators.arrivals import filter_by_date_range
from tickyield.operators.joins import salted_join, skewed_join
from tickyield.operators.ordering import with_adjacent_events
from tickyield.operators.slicing import compute_swap_slices
from tickyield.operators.ticks import select_swap_ticks
from tickyield.plans.core import read_valued_swaps
from tickyield.session import session_setting

NO_BROADCAST = ("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


def test_small_dimensions_shuffle_only_partial_aggregates(spark, small_market, plan_of):
    plan = plan_of(bucket_metrics(read_valued_swaps(spark, small_market)))
    assert plan.count("hashpartitioning") == 1 and "partial_sum" in plan
    assert "SortAggregate" not in plan and "Python" not in plan
    assert "sender" not in plan and "token_name" not in plan


def test_large_dimensions_shuffle_swaps_once(spark, small_market, plan_of):
    with session_setting(spark, *NO_BROADCAST):
        plan = plan_of(read_valued_swaps(spark, small_market))
    assert all(
        "_shards" in columns
        for columns in re.findall(r"\) BroadcastExchange\nInput(.*)", plan)
    )
    assert (
        sum(
            "amount0" in columns
            for columns in re.findall(r"\) Exchange\nInput(.*)", plan)
        )
        == 1
    )
    with session_setting(spark, *NO_BROADCAST):
        assert "sender" not in plan_of(
            bucket_metrics(read_valued_swaps(spark, small_market))
        )


@pytest.mark.parametrize(
    "salt", ["id", "pool"], ids=["distinct rows", "rows that all look alike"]
)
def test_salted_join_distributes_hot_key_and_preserves_rows(spark, salt):
    fact_df = spark.range(0, 9_000, 1, 40).selectExpr(
        "id", "if(id > 900, 1, if(id > 9, id, NULL)) AS pool"
    )
    dim_df = spark.range(500).selectExpr("id AS pool", "2 * id AS fee")
    with session_setting(spark, *NO_BROADCAST), session_setting(
        spark, "spark.sql.adaptive.enabled", "false"
    ):
        joined = salted_join(fact_df, dim_df, ["pool"], salt=[salt], how="left")
        assert collect_sorted_rows(joined, "id", "fee") == collect_sorted_rows(
            fact_df.join(dim_df, "pool", "left"), "id", "fee"
        )
        partition_sizes = (
            joined.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        assert max(collect_sorted_rows(partition_sizes, "count")) < 5_000


def test_skewed_join_splits_hot_key_when_followed_by_aggregation(spark, plan_of):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id > 300, 0, id) AS pool", "xxhash64(id) AS bucket"
    )
    with ExitStack() as stack:
        stack.enter_context(session_setting(spark, *NO_BROADCAST))
        for setting in (
            "skewJoin.skewedPartitionThresholdInBytes",
            "advisoryPartitionSizeInBytes",
        ):
            stack.enter_context(
                session_setting(spark, f"spark.sql.adaptive.{setting}", "20k")
            )
        grouped = (
            skewed_join(df, spark.range(400).toDF("pool"), ["pool"])
            .groupBy("pool", "bucket")
            .count()
        )
        assert grouped.toArrow().num_rows == 60_000
        assert "skew=true" in plan_of(grouped)


@pytest.mark.parametrize(
    "name",
    [
        "crossed_range_fee_split",
        "ex_ante_swap_yield",
        "liquidity_spikes",
        "position_time_in_range",
        "range_visits",
    ]
    + [
        "position_value_vs_hold",
        "sandwich_fees",
        "swap_markout",
        "time_weighted_bucket_yield",
    ],
)
def test_order_dependent_jobs_never_partition_swaps_by_pool_alone(
    spark, small_market, plan_of, name
):
    with session_setting(spark, *NO_BROADCAST):
        plan = plan_of(JOBS[name](spark, small_market))
    pool_shuffle_inputs = re.findall(
        r"\) Exchange\nInput(.*)\nArguments: hashpartitioning\(pool, \d+\)", plan
    )
    assert not any("evt_seq" in columns for columns in pool_shuffle_inputs)
    assert re.search(r"hashpartitioning\(pool, (valued, )?slice, ", plan)
    assert not re.search("Cartesian|NestedLoop|Python|from_json", plan)


@pytest.mark.parametrize(
    "name", ["daily_top_pools", "sender_fee_concentration", "swap_scatter_sample"]
)
def test_partial_top_n_runs_before_shuffle(spark, small_market, plan_of, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(JOBS[name](spark, small_market))
    )


def test_adjacent_event_lookup_shuffles_events_once(spark, small_market, plan_of):
    ticks = select_swap_ticks(read_table(spark, small_market, "swaps"), "sender")
    with session_setting(spark, *NO_BROADCAST):
        plan = plan_of(with_adjacent_events(ticks, compute_swap_slices(ticks), "tick"))
    assert (
        sum(
            "sender" in columns
            for columns in re.findall(r"\) Exchange\nInput(.*)", plan)
        )
        == 1
    )


def test_watchlist_export_scans_swaps_once_with_predicate_pushdown(
    spark, small_market, plan_of, monkeypatch
):
    plans, dataframe_cls = [], type(spark.range(0))

    def capture_write_plan(df, original_write=dataframe_cls.write.fget):
        plans.append(plan_of(df))
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(capture_write_plan))
    JOBS["watchlist_swap_export"](spark, small_market)
    (scan_plan,) = (plan for plan in plans if "swaps.parquet" in plan)
    assert (
        scan_plan.count("swaps.parquet") == 1
        and "LessThanOrEqual(contract_address" in scan_plan
    )
    assert "rangepartitioning" not in scan_plan


def test_pool_pair_and_day_filters_are_pushed_down_to_parquet(
    spark, small_market, plan_of
):
    assert "LessThanOrEqual(contract_address,0xab)" in plan_of(
        read_valued_swaps(spark, small_market, ["0xAb"])
    )
    pool_addresses = [f"0x{i:03x}" for i in range(100)]
    assert "LessThanOrEqual(contract_address,0x003)" in plan_of(
        read_valued_swaps(spark, small_market, pool_addresses)
    )
    assert "EqualTo(symbol0,KIVRO)" in plan_of(
        JOBS["pair_bucket_series"](spark, small_market)
    )
    single_day_swaps = filter_by_date_range(
        read_table(spark, small_market, "swaps"), "evt_block_time", DAY, DAY
    )
    assert "GreaterThanOrEqual(evt_block_time" in plan_of(single_day_swaps)
