"""Test swap and bucket metrics against hand-calculated values, and test source table validation."""

import math
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from tests.comparison import assert_tables_equal
from tests.tables import (
    DAY,
    DEFAULT_MARKET,
    timestamp_at,
    create_df,
    pool,
    price,
    collect_sorted_rows,
    swap,
    token,
    write_source_tables,
)
from tickyield import SourceError, bucket_metrics, read_table, read_tables, value_swaps
from tickyield.functions import pool_math
from tickyield.plans.core import bucket_yield, swap_metrics
from tickyield.plans.dashboard import get_latest_buckets
from tickyield.schemas import SWAP_METRICS
from tickyield.session import session_setting
from tickyield.sources.tables import MARKET_TABLES, conform_to_schema

SELL_TOKEN1 = {"amount0": str(-2 * 10**19), "amount1": str(2 * 10**19), "tick": -30}


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    source = write_source_tables(
        tmp_path_factory.mktemp("golden"),
        tokens=[
            token("0xa", "AAA"),
            token("0xb", "BBB"),
            token("0xc", "CCC", 6),
            token("0xd", "DDD"),
        ],
        pools=[
            pool("0xF1"),
            pool("0xF2", "0xC", "0xD", 500, 10),
            pool("0xF3", "0xA", "0xE"),
        ],
        prices=[
            *(
                price(address, usd)
                for address, usd in {
                    "0xa": 2.0,
                    "0xb": 3.0,
                    "0xc": 1.0,
                    "0xd": 2000.0,
                }.items()
            ),
            price("0xa", 2.0, timestamp_at(days=1).date()),
        ],
        swaps=[
            swap(1, timestamp_at(5)),
            swap(2, timestamp_at(29.99), **SELL_TOKEN1),
            swap(3, timestamp_at(30), tick=60),
            swap(4, timestamp_at(30), tick=-60),
            swap(5, timestamp_at(120), liquidity="0"),
            swap(6, timestamp_at(180), amount0="0", amount1="0", liquidity="0"),
            swap(7, timestamp_at(5, days=1)),
            swap(8, timestamp_at(10, days=1), **SELL_TOKEN1),
            swap(
                9,
                timestamp_at(10),
                "0xf2",
                amount0=str(10**10),
                liquidity=str(10**19),
                tick=200_315,
            ),
            swap(10, timestamp_at(10), "0xf3"),
            swap(11, timestamp_at(10), "0xf4"),
        ],
    )
    return read_tables(spark, source, *MARKET_TABLES)


METRIC_COLUMNS = (
    "low_tick",
    "top_tick",
    "token0_reserve",
    "token1_reserve",
    "fee_usd",
    "reserves_usd",
    "yield_per_dollar",
)


def test_swap_metrics_match_expected_values(golden):
    expected = [
        (1, 0, 60, 1.496554276, 1.501050455, 0.06, 7.496259918, 0.008003991411),
        (2, -60, 0, 1.501050455, 1.496554276, 0.18, 7.491763739, 0.02402638501),
        (3, 60, 120, 2.986382805, 0, 0.06, 5.972765609, 0.01004559762),
        (4, -120, -60, 0, 2.986382805, 0.06, 8.959148414, 0.006697065081),
        (5, 0, 60, 0, 0, 0.06, 0, None),
        (6, 0, 60, 0, 0, 0, 0, None),
        (7, 0, 60, 1.496554276, 1.501050455, 0.06, None, None),
        (8, -60, 0, 1.501050455, 1.496554276, None, None, None),
        (9, 200310, 200320, 111762.6085, 55.90253398, 5, 223567.6765, 2.236459259e-05),
    ]
    expected_approx = [
        tuple(None if value is None else approx(value, rel=1e-9) for value in row)
        for row in expected
    ]
    assert (
        collect_sorted_rows(value_swaps(*golden), "evt_seq", *METRIC_COLUMNS)
        == expected_approx
    )


def test_floor_rule_assigns_negative_boundary_tick_to_upper_range(golden):
    boundary_df = value_swaps(*golden, boundary="floor").filter("evt_seq = 4")
    assert collect_sorted_rows(boundary_df, *METRIC_COLUMNS) == [
        approx((-60, 0, 3.004354063, 0, 0.06, 6.008708125, 0.009985507491), rel=1e-9)
    ]


def test_bucket_metrics_match_expected_values(golden):
    buckets_df = bucket_metrics(value_swaps(*golden))
    rows = collect_sorted_rows(
        buckets_df,
        "pool",
        "evt_block_time",
        "low_tick",
        "top_tick",
        *METRIC_COLUMNS[-3:],
    )
    assert [row[:2] for row in rows] == [
        ("0xf1", timestamp_at(0)),
        ("0xf1", timestamp_at(30)),
        ("0xf1", timestamp_at(120)),
        ("0xf2", timestamp_at(0)),
    ]
    assert [row[2:] for row in rows] == [
        approx((-60, 60, 0.24, 7.494011828, 0.03202556995), rel=1e-9),
        approx((-120, 120, 0.12, 7.465957011, 0.0160729562), rel=1e-9),
        approx((0, 60, 0.06, 0, math.inf), rel=1e-9),
        approx((200310, 200320, 5, 223567.6765, 2.236459259e-05), rel=1e-9),
    ]
    assert collect_sorted_rows(
        get_latest_buckets(buckets_df), "pair", "evt_block_time"
    ) == [("AAA_BBB", timestamp_at(120)), ("CCC_DDD", timestamp_at(0))]


def test_pool_filter_ignores_case_duplicates_and_unknown_addresses(golden):
    assert collect_sorted_rows(
        value_swaps(*golden, addresses=["0xF2", "0xf2", "0x99"]), "evt_seq"
    ) == [9]
    assert value_swaps(*golden, addresses=[]).isEmpty()


@pytest.mark.parametrize("strangers", [0, 40])
def test_pool_filter_matches_all_case_variants_and_excludes_other_pools(
    spark, tmp_path, strangers
):
    swap_addresses = ["0xa1b", "0xA1B", "0xa1B", "0XA1b", "0xB00"]
    swaps = [swap(seq, pool=address) for seq, address in enumerate(swap_addresses)]
    source = write_source_tables(
        tmp_path, swaps=swaps, pools=[pool("0xa1b"), pool("0xb00")]
    )
    filter_addresses = iter(["0xA1b", *(f"0x{index}" for index in range(strangers))])
    assert collect_sorted_rows(
        value_swaps(*read_tables(spark, source, *MARKET_TABLES), filter_addresses),
        "evt_seq",
    ) == [0, 1, 2, 3]


def test_rejects_invalid_parameters(golden):
    with pytest.raises(ValueError, match="boundary"):
        value_swaps(*golden, boundary="nearest")
    with pytest.raises(ValueError, match="divide a day"):
        bucket_metrics(value_swaps(*golden), width_minutes=7)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-887_272, 887_272), st.sampled_from([1, 10, 60, 200])),
        min_size=50,
    )
)
def test_range_contains_tick_and_has_non_negative_reserves(spark, ticks):
    sqrt_prices = [pool_math.sqrt_price(column) for column in ("tick", "low", "top")]
    ranges_df = create_df(spark, "tick int, tick_spacing int", ticks).selectExpr(
        "*",
        f"{pool_math.low_tick()} AS low",
        f"{pool_math.top_tick('low')} AS top",
        pool_math.low_tick(boundary="floor"),
        pool_math.token0_reserve("1e18", sqrt_prices[0], sqrt_prices[2], "1"),
        pool_math.token1_reserve("1e18", sqrt_prices[0], sqrt_prices[1], "1"),
    )
    for tick, spacing, low, top, floor_low, reserve0, reserve1 in ranges_df.collect():
        assert low <= tick <= top == low + spacing and low % spacing == 0
        assert floor_low == tick // spacing * spacing
        assert (low != floor_low) == (tick < 0 and tick % spacing == 0)
        assert reserve0 >= 0 and reserve1 >= 0 and reserve0 + reserve1 > 0


def test_shuffle_and_broadcast_joins_return_same_swaps(spark, odd_market):
    market_tables = read_tables(spark, odd_market, *MARKET_TABLES)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        shuffle_join_result = (
            value_swaps(*market_tables).select(*SWAP_METRICS).toArrow()
        )
    assert_tables_equal(
        shuffle_join_result, value_swaps(*market_tables).select(*SWAP_METRICS)
    )


@pytest.mark.parametrize(
    ("table", "repeat"),
    [
        ("pools", pool("0xf1")),
        ("tokens", token("0xA", "AAA")),
        ("prices", price("0xA", 9.0)),
    ],
)
def test_duplicate_key_fails_job_before_write(spark, tmp_path, table, repeat):
    source = write_source_tables(
        tmp_path, swaps=[swap(1)], **{table: [*DEFAULT_MARKET[table], repeat]}
    )
    with pytest.raises(SourceError, match=f"{table}: .* is listed 2 times"):
        swap_metrics(spark, source, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_reports_all_schema_mismatches(spark):
    with pytest.raises(
        SourceError, match="tokens: symbol is missing; decimals is string, not int"
    ):
        conform_to_schema(
            create_df(spark, "contract_address string, decimals string", []), "tokens"
        )


def test_reads_catalog_tables_with_on_chain_column_names_and_numeric_amounts(
    spark, tmp_path
):
    folder = write_source_tables(tmp_path)
    spark.createDataFrame(
        [
            (
                "0xf1",
                datetime(2024, 3, 4, 0, 5),
                Decimal(10**19),
                -(10**18),
                1e21,
                30,
                "0x7a",
                "stale",
            )
        ],
        "contract_address string, evt_block_time timestamp_ntz, amount0 decimal(38,0), amount1 bigint, "
        "liquidity double, tick bigint, tx_hash string, fee string",
    ).write.saveAsTable("decoded_swaps")
    read_table(spark, folder, "pools").withColumnRenamed(
        "tick_spacing", "tickSpacing"
    ).createTempView("creations")
    quotes_df = create_df(
        spark,
        "contract_address string, day timestamp, price int",
        [("0xa", timestamp_at(), 2), ("0xb", timestamp_at(), 3)],
    )
    quotes_df.createTempView("quotes")
    source = {
        "swaps": "decoded_swaps",
        "pools": "creations",
        "prices": "quotes",
        "tokens": f"{folder}/tokens.parquet",
    }

    result_df = swap_metrics(spark, source, str(tmp_path / "out"))

    assert collect_sorted_rows(result_df, "evt_block_time", "yield_per_dollar") == [
        (timestamp_at(5), approx(0.008003991411))
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")), "tx_hash", "fee", "event_day"
    ) == [("0x7a", 3000, DAY)]


def test_rerun_overwrites_output(spark, tmp_path):
    output = str(tmp_path / "out")
    bucket_yield(
        spark,
        write_source_tables(
            tmp_path / "first", swaps=[swap(1), swap(2, timestamp_at(days=1))]
        ),
        output,
    )
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        rerun_df = bucket_yield(
            spark,
            write_source_tables(
                tmp_path / "second", swaps=[swap(1), swap(3, timestamp_at(1))]
            ),
            output,
        )
    assert collect_sorted_rows(rerun_df, "evt_block_time", "fee_usd") == [
        (timestamp_at(), approx(0.12))
    ]


def test_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    source = write_source_tables(tmp_path, swaps=[swap(1)])
    with pytest.raises(FileExistsError, match="not part of an earlier result"):
        bucket_yield(spark, source, output=source)
    assert (tmp_path / "swaps.parquet").exists()
