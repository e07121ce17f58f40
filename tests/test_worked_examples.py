"""Test the more complex reports against small hand-calculated examples. The default swap pays a $0.06 fee."""

import pytest
from pytest import approx

from tests.tables import (
    timestamp_at,
    pool,
    position,
    price,
    collect_sorted_rows,
    swap,
    write_source_tables,
)
from tickyield import JOBS

# USD reserves for the default test swap.
RESERVES = 7.496259918


@pytest.fixture
def report(spark, tmp_path):
    def run_report(job_name: str, columns: str, **tables: list[dict]) -> list:
        return collect_sorted_rows(
            JOBS[job_name](spark, write_source_tables(tmp_path / job_name, **tables)),
            *columns.split(),
        )

    return run_report


def test_fees_are_split_across_crossed_ranges_by_overlap(report):
    swaps = [swap(1, tick=-30, amount0="0"), swap(2, tick=120), swap(3, tick=120)]
    expected = [
        (-60, approx(0.012)),
        (0, approx(0.024)),
        (60, approx(0.024)),
        (120, approx(0.06)),
    ]
    assert (
        report("crossed_range_fee_split", "low_tick fee_usd", swaps=swaps) == expected
    )


def test_reserves_are_time_weighted_across_buckets(report):
    swaps = [
        swap(1, timestamp_at(10)),
        swap(2, timestamp_at(80), liquidity="1"),
        swap(3, timestamp_at(80), liquidity=str(4 * 10**21)),
    ]
    expected = [(1_200, approx(RESERVES)), (1_800, approx(2 * RESERVES))]
    assert (
        report(
            "time_weighted_bucket_yield",
            "covered_seconds weighted_reserves_usd",
            swaps=swaps,
        )
        == expected
    )


def test_prices_forward_fill_for_one_week_and_stablecoin_pegs_never_expire(report):
    swaps = [swap(day, timestamp_at(days=day)) for day in (0, 7, 8)]
    tables = {
        "prices": [price("0xa", 2.0), price("0xb", 3.0)],
        "stablecoins": [{"contract_address": "0xA"}],
    }
    actual = report(
        "filled_price_buckets",
        "evt_block_time fee_usd filled_swaps",
        swaps=swaps,
        **tables,
    )
    assert actual == [
        (timestamp_at(), approx(0.06), 0),
        (timestamp_at(days=7), approx(0.03), 1),
    ]


def test_position_accrues_fees_and_time_in_range_only_within_bounds(report):
    swaps = [
        swap(1, timestamp_at(0), tick=0),
        swap(2, timestamp_at(10), tick=60),
        swap(3, timestamp_at(20), tick=59),
        swap(4, timestamp_at(40), tick=0),
    ]
    tables = {
        "swaps": swaps,
        "positions": [
            position(1, 0, 60, timestamp_at(-5), timestamp_at(40)),
            position(2, 60, 0),
        ],
    }
    assert report("position_fee_income", "swap_count income_usd", **tables) == [
        (0, 0),
        (2, approx(0.012)),
    ]
    assert report(
        "position_time_in_range", "observed_seconds in_range_share", **tables
    ) == [(2_400, 0), (2_400, 0.75)]


def test_position_underperforms_holding_when_price_rises(report):
    # As the price rises from 1 to 4, one unit of liquidity converts 0.5 token0 into 1 token1; holding is worth 2 token1.
    top_tick = 13_864
    tables = {
        "swaps": [
            swap(1, tick=0, amount0="0"),
            swap(2, timestamp_at(9), tick=top_tick, amount0="0"),
        ],
        "prices": [price("0xa", 4.0), price("0xb", 1.0)],
        "positions": [position(1, 0, top_tick)],
    }
    assert report("position_value_vs_hold", "hold_usd value_ratio", **tables) == [
        approx((200, 0.5), rel=1e-4)
    ]
    assert report("provider_performance", "provider net_return", **tables) == [
        ("0xd1", approx(-0.5, rel=1e-4))
    ]


def test_band_earns_fees_without_divergence_loss_at_constant_price(report):
    # The five-range band holds 15 tokens per 10^21 of liquidity and earns 0.03 tokens per swap after the opening swap.
    swaps = [swap(1), swap(2), swap(3), swap(4, pool="0xf2")]
    tables = {"swaps": swaps, "pools": [pool("0xF1"), pool("0xF2")]}
    actual = report(
        "band_recenter_returns", "pool band_count net_yield divergence_loss", **tables
    )
    assert actual == [
        ("0xf1", 1, approx(2 * 0.03 / 15, rel=0.01), 0),
        ("0xf2", 1, 0, 0),
    ]


def test_price_jump_pays_prorated_fees_to_old_band_only(report):
    # The band from -120 to 180 covers 80 ticks of the 800-tick price jump.
    swaps = [
        swap(1),
        swap(2, tick=100, amount0="0"),
        swap(3, tick=900, amount0="-1", amount1=str(10**19)),
    ]
    actual = report("band_recenter_returns", "band_count fee_yield", swaps=swaps)
    assert actual == [(2, approx(0.1 * 0.03 / 15, rel=0.01))]


def test_markout_uses_price_exactly_five_minutes_after_swap(report):
    zero_amounts = {"amount0": "0", "amount1": "0"}
    swaps = [
        swap(1, tick=0),
        swap(2, timestamp_at(5), tick=-6_932, **zero_amounts),
        swap(3, timestamp_at(5.001), tick=9_000, **zero_amounts),
    ]
    assert report("swap_markout", "gain_usd loss_usd", swaps=swaps) == [
        (0, approx(15, rel=1e-4))
    ]


def test_compares_previous_week_high_yield_range_with_other_ranges(report):
    first_week_swaps = [swap(1), swap(2), swap(3, tick=90), swap(4, tick=150)]
    swaps = [
        *first_week_swaps,
        swap(5, timestamp_at(days=7)),
        swap(6, timestamp_at(days=7), tick=90),
    ]
    actual = report("pocket_persistence", "week pocket_yield lift", swaps=swaps)
    assert actual == [
        (timestamp_at(days=7).date(), approx(0.06 / RESERVES), approx(2, rel=0.01))
    ]


def test_sandwich_attack_also_counts_as_round_trip(report):
    back_run = swap(3, amount0=str(-(10**19)), amount1=str(10**19), sender="0x5E")
    swaps = [swap(1), swap(2, sender="0x77"), back_run, back_run]
    assert report(
        "sandwich_fees", "victim_seq attacker attacker_fee_usd", swaps=swaps
    ) == [(2, "0x5e", approx(0.15))]
    assert report("wash_trading_fees", "round_trip_swaps fee_share", swaps=swaps) == [
        (2, approx(0.15 / 0.21))
    ]
