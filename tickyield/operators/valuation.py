"""Swap valuation: the active range, its reserves, the fee, and the fee per dollar of those reserves."""

from collections.abc import Iterable
from itertools import batched, product
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from tickyield.functions import pool_math
from tickyield.functions.clock import SECONDS_PER_DAY, event_day, time_bucket
from tickyield.functions.numbers import finite_or_null, parse_integer
from tickyield.functions.pool_math import Boundary
from tickyield.functions.sql import agg_exprs, column_exprs
from tickyield.operators.joins import LookupTable, enrich, fits_broadcast, skewed_join

SIDES = (0, 1)

# A swap's pool address. Making it non-nullable avoids a null check in joins that would lower-case every address twice.
SWAP_POOL = "lower(coalesce(contract_address, ''))"

# Case-insensitive pool addresses, as a list or a DataFrame with a ``pool`` column. None means all pools.
PoolList = Iterable[str] | DataFrame | None

# A DataFrame of pools up to this size is collected into a filter; a larger one is joined.
MAX_LISTED_POOLS = 2_000

# Checking more address ranges against Parquet statistics would cost more than data skipping saves.
MAX_PUSHDOWN_RANGES = 25

RANGE_PRICES = {
    "low_tick_price": pool_math.tick_to_price("low_tick"),
    "top_tick_price": pool_math.tick_to_price("top_tick"),
    "sqrt_price": pool_math.sqrt_price("tick"),
    "sqrt_low_tick_price": pool_math.sqrt_price("low_tick"),
    "sqrt_top_tick_price": pool_math.sqrt_price("top_tick"),
    "fee_fraction": pool_math.fee_fraction(),
    "evt_block_time_day": time_bucket(seconds=SECONDS_PER_DAY),
}


def collect_addresses_if_small(addresses: PoolList) -> list[str] | DataFrame | None:
    """Return sorted, distinct lower-case addresses. A DataFrame over ``MAX_LISTED_POOLS`` rows is returned unchanged."""
    if isinstance(addresses, DataFrame):
        rows = (
            addresses.filter("pool IS NOT NULL")
            .select("pool")
            .take(MAX_LISTED_POOLS + 1)
        )
        if len(rows) > MAX_LISTED_POOLS:
            return addresses
        addresses = (address for (address,) in rows)
    return (
        None
        if addresses is None
        else sorted({address.lower() for address in addresses})
    )


def filter_pools(df: DataFrame, addresses: PoolList) -> DataFrame:
    """Filter rows to the given pools. Duplicate and unknown addresses have no effect."""
    if addresses is None:
        return df
    if isinstance(addresses, DataFrame):
        return skewed_join(
            df, addresses.selectExpr("lower(pool) AS pool"), ["pool"], "left_semi"
        )
    return df.filter(col("pool").isin([address.lower() for address in addresses]))


def _push_down_pool_filter(swaps: DataFrame, addresses: list[str]) -> DataFrame:
    """Prefilter raw swaps with a range predicate that, unlike a lower-cased match, is pushed down to Parquet.

    Every case variant of an address's digits sorts between their upper-case and lower-case forms. In a long
    list, adjacent addresses share a range.
    """
    predicate = lit(False)
    batch_size = max(1, ceil(len(addresses) / MAX_PUSHDOWN_RANGES))
    for prefix, digits in product(
        ("0x", "0X"), batched((address[2:] for address in addresses), batch_size)
    ):
        predicate |= col("contract_address").between(
            prefix + min(map(str.upper, digits)), prefix + max(digits)
        )
    return swaps.filter(predicate)


def normalize_swaps(swaps: DataFrame) -> DataFrame:
    """Return swaps with a lower-case ``pool`` and sender, their UTC ``event_day``, and amounts as doubles."""
    normalized_exprs = {
        name: parse_integer(name) for name in ("amount0", "amount1", "liquidity")
    }
    if "sender" in swaps.columns:
        normalized_exprs["sender"] = "lower(sender)"
    return swaps.withColumns(
        column_exprs(pool=SWAP_POOL, event_day=event_day(), **normalized_exprs)
    ).drop("contract_address")


def normalize_pools(pools: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the pool columns needed for valuation, with lower-case addresses, plus any ``extra_cols``."""
    address_exprs = (
        f"lower({name}) AS {name}" for name in ("pool", "token0", "token1")
    )
    return pools.selectExpr(*address_exprs, "fee", "tick_spacing", *extra_cols)


def token_lookup(tokens: DataFrame, side: int) -> LookupTable:
    """Build a lookup of symbol, decimals and ``unit`` (base units per whole token) for a pool's token0 or token1."""
    lookup_df = tokens.selectExpr(
        f"lower(contract_address) AS token{side}",
        f"symbol AS symbol{side}",
        f"decimals AS decimals{side}",
        f"{pool_math.token_unit('decimals')} AS unit{side}",
    )
    return LookupTable(lookup_df, [f"token{side}"])


def price_lookup(prices: DataFrame, side: int, suffix: str = "price") -> LookupTable:
    """Build a lookup of the finite daily dollar price of a pool's token0 or token1, as ``token<side>_<suffix>``."""
    lookup_df = prices.selectExpr(
        f"lower(contract_address) AS token{side}",
        "price_day AS event_day",
        f"{finite_or_null('price')} AS token{side}_{suffix}",
    )
    return LookupTable(lookup_df, [f"token{side}", "event_day"])


def count_swaps_by_pool_day(swaps: DataFrame, **extra_aggs: str) -> DataFrame:
    """Return the ``count`` of raw swaps per ``pool`` and ``event_day``, plus any ``extra_aggs``."""
    return (
        normalize_swaps(swaps)
        .groupBy("pool", "event_day")
        .agg(*agg_exprs(count="count(*)", **extra_aggs))
    )


def join_market(
    df: DataFrame,
    pools: DataFrame,
    tokens: DataFrame,
    prices: DataFrame,
    *extra_lookups: LookupTable,
    by_day: bool = False,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Enrich rows with pool parameters, token metadata and daily prices by ``pool`` and ``event_day``.

    All rows are preserved, with nulls where a lookup has no match. Lookup columns replace input columns of the same name.
    """
    lookups = [
        LookupTable(normalize_pools(pools), ["pool"]),
        *(token_lookup(tokens, side) for side in SIDES),
    ]
    lookups += [*(price_lookup(prices, side) for side in SIDES), *extra_lookups]
    lookup_cols = {
        name
        for lookup in lookups
        for name in lookup.table.columns
        if name not in lookup.keys
    }
    if conflicting_cols := lookup_cols.intersection(df.columns):
        df = df.drop(*conflicting_cols)
    id_cols = [
        name
        for name in ("evt_block_time", "evt_seq", "position_id")
        if name in df.columns
    ]
    return enrich(
        df,
        ["pool", "event_day"],
        lookups,
        salt=["event_day", *id_cols],
        by_day=by_day,
        counts=counts,
    )


def filter_known_tokens(df: DataFrame) -> DataFrame:
    """Keep rows whose pool is known and has decimals for both tokens, which valuation requires."""
    return df.filter("decimals0 IS NOT NULL AND decimals1 IS NOT NULL")


def with_reserves(df: DataFrame, boundary: Boundary = "below") -> DataFrame:
    """Compute or recompute the active range and its reserves, in tokens and in dollars."""
    sqrt_price, sqrt_low_price, sqrt_top_price = map(
        pool_math.sqrt_price, ("tick", "low_tick", "top_tick")
    )
    return _recompute_columns(
        df,
        low_tick=pool_math.low_tick(boundary=boundary),
        top_tick=pool_math.top_tick(),
        token0_reserve=pool_math.token0_reserve(
            "liquidity", sqrt_price, sqrt_top_price, "unit0"
        ),
        token1_reserve=pool_math.token1_reserve(
            "liquidity", sqrt_price, sqrt_low_price, "unit1"
        ),
        token0_reserve_usd="token0_reserve * token0_price",
        token1_reserve_usd="token1_reserve * token1_price",
        reserves_usd="token0_reserve_usd + token1_reserve_usd",
    )


def with_swap_metrics(df: DataFrame, boundary: Boundary = "below") -> DataFrame:
    """Compute or recompute all per-swap metrics for rows enriched by :func:`join_market`.

    The entire fee is attributed to the range of the row's own tick, even if the swap crossed several ranges.
    """
    return _recompute_columns(
        with_reserves(df, boundary),
        price=pool_math.tick_to_price("tick"),
        fee0=pool_math.token_fee("amount0", "fee", "unit0"),
        fee1=pool_math.token_fee("amount1", "fee", "unit1"),
        fee0_usd=pool_math.token_fee_usd("amount0", "fee0", "token0_price"),
        fee1_usd=pool_math.token_fee_usd("amount1", "fee1", "token1_price"),
        fee_usd="fee0_usd + fee1_usd",
        yield_per_dollar=pool_math.swap_yield(),
    )


def _recompute_columns(df: DataFrame, **exprs: str) -> DataFrame:
    """Add columns that may reference one another, first dropping existing columns that would shadow them."""
    if stale_cols := exprs.keys() & df.columns:
        df = df.drop(*stale_cols)
    return df.selectExpr("*", *(f"{sql} AS {name}" for name, sql in exprs.items()))


def with_range_prices(metrics: DataFrame) -> DataFrame:
    """Add the intermediate values needed to manually verify a swap's valuation from an export."""
    return metrics.withColumns(column_exprs(**RANGE_PRICES))


def value_swaps(
    swaps: DataFrame,
    pools: DataFrame,
    tokens: DataFrame,
    prices: DataFrame,
    addresses: PoolList = None,
    boundary: Boundary = "below",
    by_day: bool = False,
    pool_days: DataFrame | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return one row per input swap in a pool with known tokens, with its range, reserves, fees and yield.

    Missing prices are not imputed: metrics that depend on them are null. Extra swap columns pass through. To value
    part of a large history, filter the swaps rather than the result. ``by_day`` partitions the result for a daily
    table, which avoids shuffling the computed metrics. ``pool_days``, a table of distinct ``pool`` and ``event_day``,
    restricts the result to matching swaps; regardless of its size, it adds no shuffle of the swaps.

    For cached swaps, pass their cached :func:`count_swaps_by_pool_day` result as ``counts``. Spark does not reuse
    shuffles of a cached table, so the join with large dimensions would otherwise count the swaps four times.
    """
    addresses = collect_addresses_if_small(addresses)
    if isinstance(addresses, list):
        swaps = _push_down_pool_filter(swaps, addresses)
    df = filter_pools(normalize_swaps(swaps), addresses)
    filter_lookups = []
    if pool_days is not None and fits_broadcast(pool_days):
        df = df.join(broadcast(pool_days), ["pool", "event_day"], "left_semi")
    elif pool_days is not None:
        filter_lookups = [
            LookupTable(
                pool_days.selectExpr("pool", "event_day", "true AS _chosen"),
                ["pool", "event_day"],
            )
        ]
    enriched_df = join_market(
        df, pools, tokens, prices, *filter_lookups, by_day=by_day, counts=counts
    )
    if filter_lookups:
        enriched_df = enriched_df.filter("_chosen").drop("_chosen")
    return with_swap_metrics(filter_known_tokens(enriched_df), boundary)


def pools_with_tokens(pools: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return the pools whose swaps :func:`value_swaps` keeps, with token metadata, for joining to aggregates."""
    enriched_df = normalize_pools(pools)
    for side in SIDES:
        enriched_df = skewed_join(enriched_df, *token_lookup(tokens, side))
    return filter_known_tokens(enriched_df)
