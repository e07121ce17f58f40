"""Parsing and arithmetic for numeric strings, including 256-bit integers too wide for Spark's numeric types."""

LIMB_DIGITS = 18
LIMB_COUNT = 5
_LIMB_BASE = 10**LIMB_DIGITS


def is_integer(text: str, signed: bool = True) -> str:
    """Check whether the text consists of digits only, with an optional leading minus sign if ``signed``."""
    return rf"({text} RLIKE r'\A{'-?' if signed else ''}[0-9]+\z')"


def parse_integer(text: str, signed: bool = True) -> str:
    """Parse an integer string of any length as a double. Return null for any other input."""
    return f"CASE WHEN {is_integer(text, signed)} THEN double({text}) END"


def is_finite(value: str) -> str:
    """Check that the value is neither infinite nor NaN, which Spark orders above infinity."""
    return f"(abs({value}) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Return the value if it is finite, otherwise null."""
    return f"CASE WHEN {is_finite(value)} THEN {value} END"


def whole(value: str) -> str:
    """Cast a double to an int if the cast is lossless, otherwise return null."""
    return f"CASE WHEN {value} = rint({value}) THEN try_cast({value} AS int) END"


def magnitude_digits(text: str) -> str:
    """Strip the sign and leading zeros from an integer string. Fail if the digits exceed the limbs' capacity."""
    digits = f"trim(LEADING '-0' FROM {text})"
    return f"""CASE WHEN {is_integer(text)} THEN
        if(length({digits}) <= {LIMB_DIGITS * LIMB_COUNT}, {digits},
           raise_error(concat('integer is too wide to add exactly: ', {text}))) END"""


def sum_limbs(digits: str, where: str) -> str:
    """Aggregate digit strings into an exact sum of base-10^18 limbs, least significant first, without carrying.

    Each limb is a regular decimal sum with headroom for 10^20 rows, so it is partially aggregated before the shuffle.
    """
    sum_exprs = []
    for digit_offset in range(0, LIMB_DIGITS * LIMB_COUNT, LIMB_DIGITS):
        limb = (
            f"bigint(substring({digits}, {-digit_offset - LIMB_DIGITS}, {LIMB_DIGITS}))"
        )
        condition = f"{where} AND length({digits}) > {digit_offset}"
        sum_exprs.append(
            f"sum(CASE WHEN {condition} THEN CAST({limb} AS decimal(28, 0)) END)"
        )
    return f"array_compact(array({', '.join(sum_exprs)}))"


def limb_difference_text(left: str, right: str) -> str:
    """Return ``left - right`` as a decimal string, where both operands are results of :func:`sum_limbs`."""
    difference = limbs_to_text(
        f"zip_with({left}, {right}, (a, b) -> coalesce(a, 0) - coalesce(b, 0))"
    )
    negated_difference = limbs_to_text(
        f"zip_with({left}, {right}, (a, b) -> coalesce(b, 0) - coalesce(a, 0))"
    )
    return f"coalesce({difference}, concat('-', {negated_difference}))"


def limbs_to_text(limbs: str) -> str:
    """Propagate carries and format the limbs as a decimal string. Return null if the number is negative."""
    remainder = f"pmod(limb + done.carry, {_LIMB_BASE})"
    return f"""aggregate(
        {limbs},
        struct(0L AS carry, '' AS digits),
        (done, limb) -> struct(
            (limb + done.carry - {remainder}) div {_LIMB_BASE} AS carry,
            concat(lpad(string(bigint({remainder})), {LIMB_DIGITS}, '0'), done.digits) AS digits),
        done -> CASE WHEN done.carry >= 0
                THEN regexp_replace(concat(string(done.carry), done.digits), '^0+(?=.)', '') END)"""
