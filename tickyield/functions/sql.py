"""Helpers for using SQL expressions with the DataFrame API, and aggregates shared across jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

EVENT_ORDER = "evt_block_time, evt_seq"
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def column_exprs(**expressions: str) -> dict[str, Column]:
    """Convert named SQL expressions to a column mapping for ``DataFrame.withColumns``."""
    return {name: expr(sql) for name, sql in expressions.items()}


def agg_exprs(**expressions: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``agg`` and ``observe``."""
    return [expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def total(value: str, where: str | None = None) -> str:
    """Sum the non-null values, returning 0 if there are none."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return f"coalesce(sum({value}){filter_clause}, 0D)"


def earliest(value: str) -> str:
    """Return the value from the group's first swap in on-chain order."""
    return f"min_by({value}, struct({EVENT_ORDER}))"


def latest(value: str) -> str:
    """Return the value from the group's last swap in on-chain order."""
    return f"max_by({value}, struct({EVENT_ORDER}))"


def bounded_mean(value: str, window: str) -> str:
    """Compute a window mean floored at the window minimum, so rounding never puts equal values above their mean."""
    return f"greatest(avg({value}) OVER ({window}), min({value}) OVER ({window}))"


def correlation(x: str, y: str) -> str:
    """Return the Pearson correlation clamped to [-1, 1], or null if either input is constant."""
    coefficient = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN {clamp(coefficient, '-1D', '1D')} END"


def clamp(value: str, lower: str, upper: str) -> str:
    """Clamp a non-null value to the given bounds."""
    return f"least(greatest({value}, {lower}), {upper})"
