"""Range aggregations whose cost does not grow with the product of the input sizes.

Both operators decompose a range into a few aligned blocks and combine them without subtraction. Prefix sum
differences would be simpler, but fees span dozens of orders of magnitude, so small ones would be lost to rounding.
"""

from collections.abc import Sequence
from itertools import pairwise, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickyield.functions.sql import agg_exprs, column_exprs
from tickyield.operators.joins import skewed_join

# Sentinel for an unbounded limit on either axis of a box.
UNBOUNDED = 2**61

# Grid cell sizes, as powers of two. Time: one microsecond, then roughly a minute, an hour and three days.
# Each size is also the page size of the next finer level; the last is a page that spans the whole axis.
_TIME_BITS = (0, 26, 32, 38, 62)
_TICK_BITS = (0, 6, 13, 62)

# For pools with up to this many boxes, testing every point against them is cheaper than building the grid.
SMALL_BOX_COUNT = 256


def sum_over_ranges(
    intervals: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """For each covered ``range_no``, sum ``value_cols`` over the intervals with ``start <= range_no < stop``.

    Each interval is decomposed into at most two aligned blocks per power of two. Identical blocks are summed before
    they are exploded, so ranges crossed by many swaps are expanded only a few times rather than once per swap.
    """
    sum_exprs = {name: f"sum({name})" for name in value_cols}
    return (
        intervals.filter("start < stop")
        .selectExpr("*", "explode(sequence(0, int(ceil(log2(stop - start))))) AS bits")
        .withColumns(
            column_exprs(
                start="-shiftright(-start, bits)", stop="shiftright(stop, bits)"
            )
        )
        .filter("start < stop")
        .selectExpr(
            "*",
            "explode(array(if(start & 1 = 1, start, NULL), if(stop & 1 = 1, stop - 1, NULL))) AS block",
        )
        .filter("block IS NOT NULL")
        .groupBy(*keys, "bits", "block")
        .agg(*agg_exprs(**sum_exprs))
        .selectExpr(
            "*",
            "explode(sequence(shiftleft(block, bits), shiftleft(block + 1, bits) - 1)) AS range_no",
        )
        .groupBy(*keys, "range_no")
        .agg(*agg_exprs(**sum_exprs))
    )


def aggregate_in_boxes(
    points: DataFrame,
    boxes: DataFrame,
    keys: Sequence[str],
    grid_threshold: int = SMALL_BOX_COUNT,
    **agg_funcs: str,
) -> DataFrame:
    """Aggregate the points inside each bounding box of the same pool; empty boxes produce no row.

    Points have ``pool``, ``micros`` and ``tick``. Boxes have ``pool``, ``keys`` and the half-open bounds
    ``micros_from``, ``micros_to``, ``tick_from`` and ``tick_to``; boxes with equal keys are aggregated
    together. ``agg_funcs`` maps point columns to ``sum``, ``min`` or ``max``.

    In pools with more than ``grid_threshold`` boxes, points are pre-aggregated into a multi-resolution grid. A box
    uses the largest cells that fit and covers its margins with smaller ones, reading at most 35 pages of cells
    regardless of how many points it contains.
    """
    aggregates = {name: f"{agg_func}({name})" for name, agg_func in agg_funcs.items()}
    grid_flags = boxes.groupBy("pool").agg(
        *agg_exprs(crowded=f"count(*) > {grid_threshold}")
    )
    grid_levels = _grid_levels_expr(pairwise(_TIME_BITS), pairwise(_TICK_BITS))
    single_level = _grid_levels_expr([(0, _TIME_BITS[-1])], [(0, _TICK_BITS[-1])])

    def explode_levels(df: DataFrame) -> DataFrame:
        return skewed_join(df, grid_flags, ["pool"]).selectExpr(
            "*", f"inline(if(crowded, {grid_levels}, {single_level}))"
        )

    join_keys = ["pool", "micros_bits", "tick_bits", "micros_page", "tick_page"]
    cells = (
        explode_levels(points)
        .withColumns(column_exprs(**_cell_exprs("micros"), **_cell_exprs("tick")))
        .groupBy(*join_keys, "micros", "tick")
        .agg(*agg_exprs(**aggregates))
    )
    sub_boxes = _narrow_to_margins(
        _narrow_to_margins(explode_levels(boxes), "micros"), "tick"
    )
    return (
        skewed_join(cells, sub_boxes, join_keys)
        .filter(
            "micros >= micros_from AND micros < micros_to AND tick >= tick_from AND tick < tick_to"
        )
        .groupBy(*keys)
        .agg(*agg_exprs(**aggregates))
    )


def _grid_levels_expr(time_levels, tick_levels) -> str:
    """Return a SQL array of the cell and page sizes for every combination of time level and tick level."""
    field_names = ("micros_bits", "micros_page_bits", "tick_bits", "tick_page_bits")
    levels = (
        zip(field_names, (*time, *tick))
        for time, tick in product(time_levels, tick_levels)
    )
    structs = (
        f"struct({', '.join(f'{bits} AS {name}' for name, bits in level)})"
        for level in levels
    )
    return f"array({', '.join(structs)})"


def _round_down(expr: str, bits: str) -> str:
    return f"shiftleft(shiftright(bigint({expr}), {bits}), {bits})"


def _round_up(expr: str, bits: str) -> str:
    return f"-{_round_down(f'-bigint({expr})', bits)}"


def _cell_exprs(axis: str) -> dict[str, str]:
    return {
        axis: _round_down(axis, f"{axis}_bits"),
        f"{axis}_page": _round_down(axis, f"{axis}_page_bits"),
    }


def _narrow_to_margins(boxes: DataFrame, axis: str) -> DataFrame:
    """Narrow each box to the two intervals on ``axis`` that this level's cells can cover but coarser cells cannot."""
    start, stop, cell_bits, page_bits = (
        f"{axis}_{suffix}" for suffix in ("from", "to", "bits", "page_bits")
    )
    cells_start = _round_up(start, cell_bits)
    cells_stop = _round_down(stop, cell_bits)
    pages_start = _round_up(start, page_bits)
    pages_stop = _round_down(stop, page_bits)
    margins = f"""array(
        struct({cells_start} AS start, least({pages_start}, {cells_stop}) AS stop),
        struct(greatest({pages_start}, {pages_stop}) AS start, {cells_stop} AS stop))"""
    bounds = {
        start: "_margin.start",
        stop: "_margin.stop",
        f"{axis}_page": _round_down("_margin.start", page_bits),
    }
    return (
        boxes.withColumn("_margin", F.expr(f"explode({margins})"))
        .filter("_margin.start < _margin.stop")
        .withColumns(column_exprs(**bounds))
        .drop("_margin")
    )
