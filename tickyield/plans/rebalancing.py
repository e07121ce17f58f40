"""Simulate recentering a liquidity band on the price and compute the resulting returns."""

from pyspark.sql import DataFrame, SparkSession

from tickyield.functions.numbers import parse_integer
from tickyield.functions.pool_math import fee_fraction, position_amounts, tick_to_price
from tickyield.functions.sql import agg_exprs, clamp, column_exprs, latest
from tickyield.operators.joins import skewed_join
from tickyield.operators.ordering import (
    deduplicate_events,
    find_runs,
    with_adjacent_events,
)
from tickyield.operators.recentering import with_band_centres
from tickyield.operators.slicing import Slices, compute_swap_slices
from tickyield.operators.ticks import select_swap_ticks, with_ranges
from tickyield.registry import job
from tickyield.sources.tables import Source, read_tables

# Number of tick ranges on each side of the centre range, so 2 gives a band of five ranges.
BAND_REACH = 2


def simulate_recentering(
    ranged_swaps: DataFrame, slices: Slices, reach: int = BAND_REACH
) -> DataFrame:
    """Simulate a liquidity provider who recentres the band whenever the price leaves it.

    Returns one row per band (a run of consecutive swaps), with its tick bounds and ``swap_count``.
    """
    centres = _compute_band_centres(
        ranged_swaps.withColumns(column_exprs(swap_count="1L")),
        slices,
        reach,
        "swap_count",
    )
    runs = find_runs(
        centres,
        slices,
        "centre",
        ["tick_spacing"],
        swap_count="swap_count + later_swap_count",
    )
    return runs.withColumns(column_exprs(**_band_bounds("centre", reach)))


def _compute_band_centres(
    ranged_swaps: DataFrame, slices: Slices, reach: int, sum_column: str
) -> DataFrame:
    if reach < 1:
        raise ValueError(
            f"a band must reach at least one range to each side, not {reach}"
        )
    events = deduplicate_events(
        ranged_swaps, "tick_spacing", "tick", "low_tick", sum_column
    )
    return with_band_centres(events, slices, reach, [sum_column])


def _band_bounds(centre: str, reach: int) -> dict[str, str]:
    return {
        "band_low": f"int(({centre} - {reach}) * tick_spacing)",
        "band_top": f"int(({centre} + {reach + 1}) * tick_spacing)",
    }


@job
def band_recenter_signals(
    spark: SparkSession, source: Source, reach: int = BAND_REACH
) -> DataFrame:
    """List the rebalances needed to keep a band centred on the price.

    Returns one row per band, from the swap that opened it to the first swap outside it. Many short-lived bands
    indicate that the band is too narrow for the pool.
    """
    swaps, pools = read_tables(spark, source, "swaps", "pools")
    ticks = select_swap_ticks(swaps)
    return simulate_recentering(
        with_ranges(ticks, pools), compute_swap_slices(ticks), reach
    ).selectExpr(
        "pool",
        "run_no AS band_no",
        "evt_seq AS opening_seq",
        "evt_block_time AS opened_at",
        "next.evt_block_time AS closed_at",
        "band_low",
        "band_top",
        "swap_count",
    )


def compute_recentering_returns(
    swaps: DataFrame, pools: DataFrame, reach: int = BAND_REACH
) -> DataFrame:
    """Sum the returns on one unit of capital invested in each successive band, per pool with a fee tier.

    A band earns its share of swap fees, incurs divergence loss relative to holding its opening tokens, and pays
    the pool's fee on half its value when it is rebalanced. All values are in token1 at the pool's own price, so
    no USD prices are needed. A band earns no fees from the swap that opens it. Fees from the swap that closes it
    are prorated by the fraction of the tick movement that lay inside the band.
    """
    amount0, amount1, liquidity = map(
        parse_integer, ("amount0", "amount1", "liquidity")
    )
    inflow = (
        f"greatest({amount0}, 0) * {tick_to_price('tick')} + greatest({amount1}, 0)"
    )
    turnover = (
        f"coalesce(try_divide({inflow}, greatest({liquidity}, 0)), 0D) AS turnover"
    )
    ticks = select_swap_ticks(swaps, turnover)
    slices = compute_swap_slices(ticks)
    centres = _compute_band_centres(
        with_ranges(ticks, pools), slices, reach, "turnover"
    )
    clamped_tick = clamp("tick", *_band_bounds("previous.centre", reach).values())
    transitions = with_adjacent_events(
        centres, slices, "centre", "last_tick"
    ).withColumns(
        column_exprs(
            leaving=f"turnover * try_divide({clamped_tick} - previous.last_tick, tick - previous.last_tick)"
        )
    )
    in_band_turnover = "later_turnover + if(centre = previous.centre, turnover, 0D)"
    bands = find_runs(
        transitions,
        slices,
        "centre",
        ["tick", "tick_spacing", "leaving"],
        inside=in_band_turnover,
    ).withColumns(
        column_exprs(
            turnover="inside + coalesce(next.leaving, 0D)",
            **_band_bounds("centre", reach),
        )
    )

    fee_tiers = pools.filter("fee IS NOT NULL").selectExpr("lower(pool) AS pool", "fee")
    latest_ticks = (
        ticks.groupBy("pool")
        .agg(*agg_exprs(last_tick=latest("tick")))
        .join(fee_tiers, "pool")
    )
    valuation_columns = column_exprs(
        end_tick="coalesce(next.tick, last_tick)",
        stake=_band_value("tick", priced_at="tick"),
        held=_band_value("tick", priced_at="end_tick"),
        final=_band_value("end_tick", priced_at="end_tick"),
    )
    aggregations = agg_exprs(
        band_count="count(*)",
        fee_yield=f"sum({fee_fraction()} * turnover / stake)",
        divergence_loss="sum((held - final) / stake)",
        move_cost=f"sum(if(next IS NULL, 0D, {fee_fraction()} * final / 2 / stake))",
        net_yield="fee_yield - divergence_loss - move_cost",
    )
    return (
        skewed_join(bands, latest_ticks, ["pool"])
        .withColumns(valuation_columns)
        .groupBy("pool")
        .agg(*aggregations)
    )


def _band_value(tick: str, priced_at: str) -> str:
    """Build SQL for the token1 value, at tick ``priced_at``, of the tokens one unit of liquidity holds at ``tick``."""
    amount0, amount1 = position_amounts(
        "1D", "band_low", "band_top", tick, unit0="1", unit1="1"
    )
    return f"{amount0} * {tick_to_price(priced_at)} + {amount1}"


@job
def band_recenter_returns(
    spark: SparkSession, source: Source, reach: int = BAND_REACH
) -> DataFrame:
    """Compare the fee yield of a recentred band with its divergence loss and rebalancing costs.

    Returns one row per pool. Run with several ``reach`` values to compare band widths.
    """
    return compute_recentering_returns(
        *read_tables(spark, source, "swaps", "pools"), reach
    )
