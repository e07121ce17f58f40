"""Order-dependent operations on a pool's swaps that avoid processing a whole pool in one task.

Each slice of a pool's history is processed independently. Only the first and last rows of each slice are then
combined in one task per pool, so that task stays small however busy the pool is.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickyield.functions.sql import (
    PRECEDING_ROWS_FRAME,
    EVENT_ORDER,
    agg_exprs,
    column_exprs,
    earliest,
    latest,
)
from tickyield.operators.slicing import Slices

SLICE_WINDOW = f"PARTITION BY pool, slice ORDER BY {EVENT_ORDER}"

# ``_inside`` is the slice for interior rows and null otherwise, so a pool's boundary rows share one window partition.
_SLICE_BOUNDARY_WINDOW = f"PARTITION BY pool, _inside ORDER BY {EVENT_ORDER}"


def deduplicate_events(swaps: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate swaps, returning their pool, time, id and the given columns.

    Redeliveries are exact duplicates, so this is a hash aggregation that combines them before the shuffle.
    """
    return swaps.selectExpr("pool", "evt_block_time", "evt_seq", *columns).distinct()


def get_closing_ticks(ticks: DataFrame) -> DataFrame:
    """Return the last swap per pool and block. Its tick applies until the pool's next block with a swap."""
    return ticks.groupBy("pool", "evt_block_time").agg(
        *agg_exprs(tick="max_by(tick, evt_seq)", evt_seq="max(evt_seq)")
    )


def with_adjacent_events(
    events: DataFrame, slices: Slices, *columns: str, series: str = "pool"
) -> DataFrame:
    """Add ``previous`` and ``next`` structs of ``columns`` from adjacent events, null at the ends of a series.

    Events are shuffled once, by slice. Each slice's first and last values are aggregated separately and
    joined to the adjacent slices. The ``series`` columns must not be null.
    """
    value_expr = f"struct({', '.join(columns)})"
    keys = [*series.split(", "), "slice"]
    across_slices = f"OVER (PARTITION BY {series} ORDER BY slice)"
    within_slice = f"OVER (PARTITION BY {series}, slice ORDER BY {EVENT_ORDER})"
    sliced_df = slices.number(events)
    boundaries_df = sliced_df.groupBy(*keys).agg(
        *agg_exprs(
            previous=f"lag({latest(value_expr)}) {across_slices}",
            next=f"lead({earliest(value_expr)}) {across_slices}",
        )
    )
    adjacent_exprs = column_exprs(
        previous=f"coalesce(lag({value_expr}) {within_slice}, previous)",
        next=f"coalesce(lead({value_expr}) {within_slice}, next)",
    )
    return sliced_df.join(boundaries_df, keys).withColumns(adjacent_exprs).drop("slice")


def with_tick_as_of(df: DataFrame, ticks: DataFrame, slices: Slices) -> DataFrame:
    """As-of join: add the pool's latest ``tick`` from ``ticks`` at or before ``evt_block_time``.

    Rows of ``df`` need an ``evt_seq`` that is unique per pool and timestamp. They are unioned with the ticks
    into one timeline, and the tick is forward-filled. Each slice starts from the last tick of the preceding
    slices, which is aggregated separately.
    """
    timeline_df = slices.number(
        df.unionByName(
            get_closing_ticks(ticks).drop("evt_seq"), allowMissingColumns=True
        )
    )
    last_tick = "max_by(tick, evt_block_time) FILTER (WHERE tick IS NOT NULL)"
    opening_ticks_df = timeline_df.groupBy("pool", "slice").agg(
        *agg_exprs(
            _opening=f"last({last_tick}, true) OVER (PARTITION BY pool ORDER BY slice {PRECEDING_ROWS_FRAME})"
        )
    )
    return (
        timeline_df.join(opening_ticks_df, ["pool", "slice"])
        .withColumns(
            column_exprs(
                tick=f"coalesce(last(tick, true) OVER ({SLICE_WINDOW}), _opening)"
            )
        )
        .filter("evt_seq IS NOT NULL")
        .drop("slice", "_opening")
    )


def find_runs(
    events: DataFrame,
    slices: Slices,
    value_col: str,
    keep: Sequence[str] = (),
    **sums: str,
) -> DataFrame:
    """Group each pool's consecutive events with the same non-null ``value_col`` into runs (gaps and islands).

    Each run has a 1-based ``run_no``, the named ``sums`` over its events, and the time, id, value and ``keep``
    columns of its first event. ``next`` is a struct of those first-event columns for the following run.
    """
    first_event_cols = ("evt_block_time", "evt_seq", value_col, *keep)
    run_window = "OVER (PARTITION BY pool, _inside, run_no)"
    partial_runs_df = (
        slices.number(events)
        .withColumns(
            column_exprs(
                _same=f"{value_col} <=> lag({value_col}) OVER ({SLICE_WINDOW})"
            )
        )
        .withColumns(
            column_exprs(_piece_no=f"count_if(NOT _same) OVER ({SLICE_WINDOW})")
        )
        .groupBy("pool", "slice", "_piece_no")
        .agg(
            *agg_exprs(
                _first=f"min(struct({', '.join(first_event_cols)}))",
                **{name: f"sum({sql})" for name, sql in sums.items()},
            )
        )
        .selectExpr(
            "*",
            "_first.*",
            "lead(_first) OVER (PARTITION BY pool, slice ORDER BY _piece_no) AS next",
        )
    )
    merged_runs_df = (
        partial_runs_df.withColumns(
            column_exprs(
                _inside="CASE WHEN _piece_no > 1 AND next IS NOT NULL THEN slice END"
            )
        )
        .withColumns(
            column_exprs(
                _continues=f"_piece_no = 1 AND {value_col} <=> lag({value_col}) OVER ({_SLICE_BOUNDARY_WINDOW})",
                next=f"coalesce(next, lead(_first) OVER ({_SLICE_BOUNDARY_WINDOW}))",
            )
        )
        .withColumns(
            column_exprs(
                run_no=f"sum(if(_continues, 0, greatest(_piece_no - 1, 1))) OVER ({_SLICE_BOUNDARY_WINDOW})"
            )
        )
        .withColumns(
            column_exprs(
                next=f"{latest('next')} {run_window}",
                **{name: f"sum({name}) {run_window}" for name in sums},
            )
        )
    )
    # Only runs at slice boundaries are numbered correctly so far; offset the rest from their slice's first run.
    first_run_no = (
        "max(if(_piece_no = 1, run_no, NULL)) OVER (PARTITION BY pool, slice)"
    )
    return (
        merged_runs_df.withColumns(
            column_exprs(run_no=f"{first_run_no} + _piece_no - 1")
        )
        .filter("NOT _continues")
        .selectExpr("pool", "run_no", *first_event_cols, *sums, "next")
    )
