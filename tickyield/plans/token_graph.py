"""Graph analysis of how pools connect tokens to stablecoins, for pricing tokens and cashing out fees."""

from pyspark.sql import DataFrame, SparkSession

from tickyield.functions.pool_math import exchange_rate
from tickyield.functions.sql import agg_exprs, latest
from tickyield.operators.components import connected_components
from tickyield.operators.joins import skewed_join
from tickyield.operators.ordering import deduplicate_events
from tickyield.operators.routes import find_best_routes
from tickyield.operators.valuation import (
    SWAP_POOL,
    normalize_pools,
    normalize_swaps,
    pools_with_tokens,
)
from tickyield.registry import job
from tickyield.sources.tables import Source, read_tables


def _select_stablecoin_tokens(stablecoins: DataFrame) -> DataFrame:
    return stablecoins.selectExpr("lower(contract_address) AS token")


def _build_bidirectional_links(
    pools: DataFrame,
    *keys: str,
    cost: str = "0",
    preference: str = "0",
    rate: str = "1D",
) -> DataFrame:
    """Expand each pool into two directed edges. ``rate`` is the price of token0 in token1."""
    return pools.selectExpr(
        *keys,
        "pool",
        f"bigint({cost}) AS cost",
        f"bigint({preference}) AS preference",
        f"stack(2, token0, token1, {rate}, token1, token0, 1 / {rate}) AS (token, neighbour, rate)",
    )


def find_token_components(pools: DataFrame, stablecoins: DataFrame) -> DataFrame:
    """Label each token with its connected component, the component's size and whether it contains a stablecoin."""
    pools = normalize_pools(pools)
    labels = connected_components(pools.select("token0", "token1")).withColumnRenamed(
        "node", "token"
    )
    token_occurrences = pools.selectExpr("token0 AS token", "true AS by_pool").union(
        _select_stablecoin_tokens(stablecoins).selectExpr("token", "false")
    )
    token_stats = token_occurrences.groupBy("token").agg(
        *agg_exprs(pools="count_if(by_pool)", stable="any(NOT by_pool)")
    )
    component_stats = (
        labels.join(token_stats, "token", "left")
        .groupBy("component")
        .agg(
            *agg_exprs(
                token_count="count(*)",
                pool_count="sum(pools)",
                has_stablecoin="any(stable)",
            )
        )
    )
    return skewed_join(labels, component_stats, ["component"]).selectExpr(
        "token", "* EXCEPT (token)"
    )


@job
def token_components(spark: SparkSession, source: Source) -> DataFrame:
    """Find the token graph's connected components: sets of tokens that can be traded for one another.

    Returns one row per token. A component without a stablecoin has no derived USD prices and no exit route.
    """
    return find_token_components(*read_tables(spark, source, "pools", "stablecoins"))


def derive_prices(
    swaps: DataFrame, pools: DataFrame, tokens: DataFrame, stablecoins: DataFrame
) -> DataFrame:
    """Derive daily USD prices from closing rates along the fewest hops to a stablecoin, preferring busier pools."""
    valid_swaps = normalize_swaps(swaps).filter("tick IS NOT NULL AND liquidity > 0")
    daily_closes = (
        deduplicate_events(valid_swaps, "event_day", "tick")
        .groupBy("pool", "event_day")
        .agg(*agg_exprs(swap_count="count(*)", tick=latest("tick")))
    )
    enriched_closes = daily_closes.join(pools_with_tokens(pools, tokens), "pool")
    edges = _build_bidirectional_links(
        enriched_closes,
        "event_day",
        preference="-swap_count",
        rate=exchange_rate("tick"),
    )
    return find_best_routes(
        edges, _select_stablecoin_tokens(stablecoins), ["event_day"]
    ).selectExpr("token", "event_day", "hops", "pool AS via_pool", "rate AS price_usd")


@job
def token_price_propagation(spark: SparkSession, source: Source) -> DataFrame:
    """Derive USD token prices without relying on a price feed.

    Stablecoins are valued at one dollar, and prices propagate through the pools at each day's closing rates.
    Returns one row per token and day; prices become less reliable as ``hops`` increases.
    """
    return derive_prices(
        *read_tables(spark, source, "swaps", "pools", "tokens", "stablecoins")
    )


def find_exit_routes(
    swaps: DataFrame, pools: DataFrame, stablecoins: DataFrame
) -> DataFrame:
    """Find each token's route to a stablecoin with the lowest sum of fee tiers, using only pools with swaps."""
    traded_pools = swaps.selectExpr(f"{SWAP_POOL} AS pool").distinct()
    eligible_pools = (
        normalize_pools(pools)
        .filter("fee >= 0")
        .join(traded_pools, "pool", "left_semi")
    )
    return find_best_routes(
        _build_bidirectional_links(eligible_pools, cost="fee"),
        _select_stablecoin_tokens(stablecoins),
    ).selectExpr("token", "cost AS total_fee", "hops", "pool AS first_pool")


@job
def cheapest_exit_routes(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the lowest total fee for converting each token to a stablecoin.

    Returns one row per token that can reach a stablecoin, with the sum of fee tiers in parts per million and the
    first pool on the route.
    """
    return find_exit_routes(
        *read_tables(spark, source, "swaps", "pools", "stablecoins")
    )
