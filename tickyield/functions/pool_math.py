"""Concentrated-liquidity formulas: ticks, ranges, reserves, fees and yield.

Tick ``t`` represents the price 1.0001^t, in base units of token1 per base unit of token0. Liquidity is
provided between multiples of a pool's tick spacing, and only the range containing the current tick is active.
"""

from typing import Literal

from tickyield.functions.sql import clamp

TICK_BASE = "1.0001D"
MAX_TICK = 887_272
FEE_DENOMINATOR = 1_000_000

Boundary = Literal["below", "floor"]


def tick_to_price(tick: str) -> str:
    """Convert a tick to a price, in base units of token1 per base unit of token0."""
    return f"pow({TICK_BASE}, {tick})"


def sqrt_price(tick: str) -> str:
    """Return the square root of :func:`tick_to_price`."""
    return f"pow({TICK_BASE}, {tick} / 2)"


def log_return(tick_delta: str) -> str:
    """Convert a tick difference to the natural logarithm of the price ratio."""
    return f"({tick_delta} * ln({TICK_BASE}))"


def token_unit(decimals: str) -> str:
    """Return the number of base units in one whole token."""
    return f"pow(10, {decimals})"


def exchange_rate(
    tick: str, decimals0: str = "decimals0", decimals1: str = "decimals1"
) -> str:
    """Return the decimal-adjusted price at a tick, in whole token1 per whole token0."""
    return f"({tick_to_price(tick)} * pow(10, {decimals0} - {decimals1}))"


def low_tick(
    tick: str = "tick", spacing: str = "tick_spacing", boundary: Boundary = "below"
) -> str:
    """Return the lower bound of the active range, or null if the spacing is not positive.

    The boundary modes differ only for a negative tick exactly on a boundary: ``below`` selects the range that
    ends there, matching all published series, and ``floor`` selects the range that starts there.
    """
    if boundary not in ("below", "floor"):
        raise ValueError(f"boundary must be 'below' or 'floor', not {boundary!r}")
    adjusted_tick = (
        f"if({tick} < 0, {tick} - 1, {tick})" if boundary == "below" else tick
    )
    return f"CASE WHEN {spacing} > 0 THEN {adjusted_tick} - pmod({adjusted_tick}, {spacing}) END"


def top_tick(lower_tick: str = "low_tick", spacing: str = "tick_spacing") -> str:
    """Return the upper bound of the range that starts at ``lower_tick``."""
    return f"({lower_tick} + {spacing})"


def token0_reserve(
    liquidity: str, sqrt_current: str, sqrt_upper: str, unit: str
) -> str:
    """Compute the token0 reserve in whole tokens from the square roots of the current and upper-bound prices."""
    return f"(try_divide({liquidity} * ({sqrt_upper} - {sqrt_current}), {sqrt_upper} * {sqrt_current}) / {unit})"


def token1_reserve(
    liquidity: str, sqrt_current: str, sqrt_lower: str, unit: str
) -> str:
    """Compute the token1 reserve in whole tokens from the square roots of the current and lower-bound prices."""
    return f"({liquidity} * ({sqrt_current} - {sqrt_lower}) / {unit})"


def position_amounts(
    liquidity: str,
    lower_tick: str,
    upper_tick: str,
    tick: str,
    unit0: str = "unit0",
    unit1: str = "unit1",
) -> tuple[str, str]:
    """Compute a position's token0 and token1 amounts at a tick, which may be outside the position's range."""
    sqrt_current = sqrt_price(clamp(tick, lower_tick, upper_tick))
    amount0 = token0_reserve(liquidity, sqrt_current, sqrt_price(upper_tick), unit0)
    return amount0, token1_reserve(
        liquidity, sqrt_current, sqrt_price(lower_tick), unit1
    )


def fee_fraction(fee: str = "fee") -> str:
    """Convert a fee tier from parts per million to a fraction."""
    return f"({fee} / {FEE_DENOMINATOR})"


def token_fee(amount: str, fee: str, unit: str) -> str:
    """Compute the fee for one side of a swap in whole tokens. Only the input token is charged."""
    return f"if({amount} > 0, {amount} * {fee} / {FEE_DENOMINATOR} / {unit}, 0D)"


def token_fee_usd(amount: str, fee_amount: str, price: str) -> str:
    """Compute the USD fee for one side of a swap. A price is required only for the input token."""
    return f"if({amount} > 0, {fee_amount} * {price}, 0D)"


def swap_yield(fee_usd: str = "fee_usd", reserves_usd: str = "reserves_usd") -> str:
    """Return the fee per dollar of reserves, or null if reserves are zero."""
    return f"try_divide({fee_usd}, {reserves_usd})"


def period_yield(fee_usd: str = "fee_usd", reserves_usd: str = "reserves_usd") -> str:
    """Compute :func:`swap_yield`, but return infinity for positive fees on zero reserves."""
    return f"if({reserves_usd} = 0 AND {fee_usd} > 0, double('inf'), {swap_yield(fee_usd, reserves_usd)})"


def pair_label(symbol0: str = "symbol0", symbol1: str = "symbol1") -> str:
    """Build a pool's display name. It is not a unique key: multiple pools can share the same label."""
    return f"concat({symbol0}, '_', {symbol1})"
