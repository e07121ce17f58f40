"""Revisions to the daily price table and forward-filling of missing prices."""

from pyspark.sql import DataFrame

from tickyield.functions.numbers import finite_or_null, is_finite
from tickyield.functions.sql import agg_exprs, column_exprs

PRICE_KEY = ["contract_address", "price_day"]


def prices_to_revisions(prices: DataFrame) -> DataFrame:
    """Convert original prices to revisions with a null id and timestamp, so any real revision takes precedence."""
    return prices.selectExpr(
        *PRICE_KEY,
        "price",
        "bigint(NULL) AS revision_id",
        "timestamp(NULL) AS revised_at",
    )


def winning_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision per token and day. Withdrawals are kept as tombstones that supersede older prices."""
    return (
        revisions.withColumns(column_exprs(contract_address="lower(contract_address)"))
        .groupBy(*PRICE_KEY)
        .agg(*agg_exprs(winner="max(struct(revised_at, revision_id, price))"))
        .selectExpr(
            *PRICE_KEY, "winner.price", "winner.revision_id", "winner.revised_at"
        )
    )


def standing_prices(revisions: DataFrame) -> DataFrame:
    """Return the effective prices, regardless of revision arrival order. A revision with a null price withdraws it."""
    return winning_revisions(revisions).filter(
        "price IS NOT NULL OR revision_id IS NULL"
    )


def apply_price_revisions(prices: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the price table with revisions applied."""
    originals_df = prices_to_revisions(prices)
    return standing_prices(
        originals_df.union(revisions.selectExpr(*originals_df.columns))
    )


def find_changed_prices(prices: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the ``token`` and ``event_day`` of every finite price that the revisions add, update or withdraw."""
    old_prices_df = prices.selectExpr(
        "lower(contract_address) AS contract_address", "price_day", "price AS old_price"
    )
    return (
        winning_revisions(revisions)
        .join(old_prices_df, PRICE_KEY, "left")
        .filter(
            f"{finite_or_null('price')} IS DISTINCT FROM {finite_or_null('old_price')}"
        )
        .selectExpr("contract_address AS token", "price_day AS event_day")
    )


def forward_fill_prices(prices: DataFrame, max_days: int) -> DataFrame:
    """Forward-fill each token's latest finite price for up to ``max_days``, returning only the filled days."""
    next_price_day = (
        "lead(price_day) OVER (PARTITION BY contract_address ORDER BY price_day)"
    )
    return (
        prices.filter(is_finite("price"))
        .selectExpr("lower(contract_address) AS contract_address", "price_day", "price")
        .withColumns(
            column_exprs(
                last_day=f"least(date_add(price_day, {max_days}), date_sub({next_price_day}, 1))"
            )
        )
        .filter("last_day > price_day")
        .selectExpr("*", "explode(sequence(1, datediff(last_day, price_day))) AS age")
        .selectExpr(
            "contract_address", "date_add(price_day, age) AS price_day", "price"
        )
    )
