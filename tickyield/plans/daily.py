"""Daily yields and the cross-pool comparisons derived from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from tickyield.functions.clock import event_day, week_start
from tickyield.functions.pool_math import log_return, pair_label
from tickyield.functions.sql import agg_exprs, column_exprs, correlation, total
from tickyield.operators.buckets import filter_finite_yields
from tickyield.operators.joins import salted_join, skewed_join
from tickyield.operators.ranking import exact_median, with_mean_rank
from tickyield.operators.ticks import aggregate_half_hour_ticks
from tickyield.operators.valuation import SIDES, filter_pools
from tickyield.plans.core import read_buckets, read_valued_swaps
from tickyield.plans.ranges import MIN_RESERVES_USD
from tickyield.registry import job
from tickyield.sources.tables import Source, read_table
from tickyield.workspace import materialize

TOP_POOL_COUNT = 10
PERSISTENCE_LAG_DAYS = (1, 7)
MIN_RANKED_POOLS = 3
MIN_COMMON_DAYS = 7
MIN_REGRESSION_DAYS = 5
MIN_LOG_VOLATILITY_SPREAD = 0.001


def compute_daily_yields(buckets: DataFrame, *keep: str) -> DataFrame:
    """Compute the uncompounded yield per pool and day for a dollar that is always in the active range.

    ``keep`` lists the pool columns to retain. Buckets with infinite yields are excluded from all aggregates.
    """
    aggregates = agg_exprs(
        bucket_count="count(*)",
        fee_usd="sum(fee_usd)",
        reserves_usd="avg(reserves_usd)",
        day_yield="sum(yield_per_dollar)",
    )
    return (
        filter_finite_yields(buckets)
        .groupBy("pool", expr(f"{event_day()} AS event_day"), *keep)
        .agg(*aggregates)
    )


def with_trailing_yields(daily_yields: DataFrame) -> DataFrame:
    """Add the yield over the trailing seven calendar days, its annualized rate, and the cumulative yield."""
    window_spec = "PARTITION BY pool ORDER BY day_no"
    trailing_columns = column_exprs(
        week_yield=f"sum(day_yield) OVER ({window_spec} RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)",
        annual_rate="week_yield * 365 / 7",
        cumulative_yield=f"sum(day_yield) OVER ({window_spec})",
    )
    return (
        daily_yields.withColumns(column_exprs(day_no="unix_date(event_day)"))
        .withColumns(trailing_columns)
        .drop("day_no")
    )


@job
def daily_pool_yield(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each pool's daily, weekly, annualized and cumulative yield.

    Returns one row per pool and day with a finite yield. Other days contribute nothing, and yields are not compounded.
    """
    return with_trailing_yields(compute_daily_yields(read_buckets(spark, source)))


def rank_top_pools(
    daily_yields: DataFrame,
    places: int = TOP_POOL_COUNT,
    min_reserves_usd: float = MIN_RESERVES_USD,
) -> DataFrame:
    """Return each day's top pools by yield, with their previous-day rank. The input must have a ``pair`` column.

    Avoids ranking a full day: each task keeps only its local top N, and a top pool's previous rank is the count of
    pools that ranked at or above it on the previous day.
    """
    eligible_pools = materialize(
        daily_yields.filter(f"reserves_usd >= {min_reserves_usd}")
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY event_day ORDER BY day_yield DESC, pool)"
    )
    top_pools = eligible_pools.withColumns(column_exprs(place=rank_expr)).filter(
        f"place <= {places}"
    )
    previous_day = eligible_pools.selectExpr(
        "date_add(event_day, 1) AS event_day",
        "pool",
        "struct(-day_yield, pool) AS standing",
    )
    # Both broadcasts hold at most ``places`` rows per day.
    top_pools_previous_day = previous_day.join(
        broadcast(top_pools), ["event_day", "pool"], "left_semi"
    )
    previous_ranks = (
        previous_day.selectExpr("event_day", "standing AS rival")
        .join(broadcast(top_pools_previous_day), "event_day")
        .filter("rival <= standing")
        .groupBy("event_day", "pool")
        .agg(*agg_exprs(previous_place="int(count(*))"))
    )
    return top_pools.join(previous_ranks, ["event_day", "pool"], "left").selectExpr(
        "event_day",
        "place",
        "pool",
        "pair",
        "day_yield",
        "fee_usd",
        "reserves_usd",
        "previous_place",
    )


@job
def daily_top_pools(
    spark: SparkSession, source: Source, places: int = TOP_POOL_COUNT
) -> DataFrame:
    """Build the daily leaderboard of pools by yield.

    Pools with under 1,000 USD in the active range are excluded, as their yield is not achievable in practice.
    ``previous_place`` shows whether a pool is new to the leaderboard.
    """
    labelled_buckets = read_buckets(spark, source).withColumns(
        column_exprs(pair=pair_label())
    )
    return rank_top_pools(compute_daily_yields(labelled_buckets, "pair"), places)


def compute_rank_persistence(
    daily_yields: DataFrame, lag_days: Sequence[int] = PERSISTENCE_LAG_DAYS
) -> DataFrame:
    """Compute the Spearman correlation between pools' current and future yields for each day and lag."""

    def future_yield_expr(lag: int) -> str:
        window_spec = f"PARTITION BY pool ORDER BY day_no RANGE BETWEEN {lag} FOLLOWING AND {lag} FOLLOWING"
        return f"struct({lag} AS lag_days, max(day_yield) OVER ({window_spec}) AS later_yield)"

    group_keys = ["event_day", "lag_days"]
    yields = materialize(
        daily_yields.withColumns(column_exprs(day_no="unix_date(event_day)"))
        .withColumns(
            column_exprs(
                outcomes=f"array({', '.join(map(future_yield_expr, lag_days))})"
            )
        )
        .selectExpr("pool", "event_day", "day_yield", "inline(outcomes)")
        .filter("later_yield IS NOT NULL")
        .selectExpr(
            "pool",
            *group_keys,
            "stack(2, false, day_yield, true, later_yield) AS (later, value)",
        )
    )
    return (
        with_mean_rank(yields, [*group_keys, "later"], "value")
        .groupBy(*group_keys, "pool")
        .agg(
            *agg_exprs(
                rank="max(if(later, NULL, mean_rank))",
                later_rank="max(if(later, mean_rank, NULL))",
            )
        )
        .groupBy(*group_keys)
        .agg(
            *agg_exprs(
                pool_count="count(*)",
                rank_correlation=correlation("rank", "later_rank"),
            )
        )
        .filter(f"pool_count >= {MIN_RANKED_POOLS}")
    )


@job
def yield_rank_persistence(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how well pool yield rankings persist after one day and one week.

    Returns one row per day and lag. A correlation near 1 means the ranking was stable; near 0 means it had no
    predictive value.
    """
    return compute_rank_persistence(compute_daily_yields(read_buckets(spark, source)))


def compare_fee_tiers(daily_yields: DataFrame) -> DataFrame:
    """Compute each pool's market share on days when multiple pools of the same token pair have a yield."""
    market_day_keys = ["token0", "token1", "event_day"]
    daily_yields = materialize(daily_yields)
    market_totals = daily_yields.groupBy(*market_day_keys).agg(
        *agg_exprs(
            pool_count="count(*)",
            market_fees="sum(fee_usd)",
            market_reserves="sum(reserves_usd)",
            best="min(struct(-day_yield, pool))",
        )
    )
    comparison_columns = column_exprs(
        fee_share="try_divide(fee_usd, market_fees)",
        reserves_share="try_divide(reserves_usd, market_reserves)",
        is_best="pool = best.pool",
    )
    return (
        skewed_join(
            daily_yields, market_totals.filter("pool_count > 1"), market_day_keys
        )
        .withColumns(comparison_columns)
        .selectExpr(
            "token0",
            "token1",
            "pool",
            "event_day",
            "fee",
            "pool_count",
            "fee_usd",
            "day_yield",
            *comparison_columns,
        )
    )


@job
def fee_tier_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare a token pair's fee tiers to show where to provide liquidity.

    The tier with the largest fee share often does not have the highest yield per dollar. Returns one row per pool
    and day on which another pool with the same tokens also had a yield.
    """
    pool_columns = ("token0", "token1", "fee")
    return compare_fee_tiers(
        compute_daily_yields(read_buckets(spark, source, *pool_columns), *pool_columns)
    )


def roll_up_fees(metrics: DataFrame) -> DataFrame:
    """Aggregate swap counts, pool counts, volume and fees by fee tier and day, with subtotals.

    Swaps are pre-aggregated by pool and day before the cube.
    """
    volume_expr = " + ".join(
        total(
            f"amount{side} / unit{side} * token{side}_price", where=f"amount{side} > 0"
        )
        for side in SIDES
    )
    aggregates = agg_exprs(
        grain="elt(int(grouping_id()) + 1, 'tier_day', 'tier', 'day', 'total')",
        swap_count="sum(swap_count)",
        pool_count="count(DISTINCT pool)",
        volume_usd="sum(volume_usd)",
        fee_usd="sum(fee_usd)",
    )
    return (
        metrics.groupBy("pool", "fee", "event_day")
        .agg(
            *agg_exprs(
                swap_count="count(*)", volume_usd=volume_expr, fee_usd=total("fee_usd")
            )
        )
        .cube("fee", "event_day")
        .agg(*aggregates)
        .selectExpr("grain", "* EXCEPT (grain)")
    )


@job
def fee_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exchange-wide totals by fee tier, by day, by both and overall.

    ``grain`` identifies each row's aggregation level, since a null fee can also mean an unknown fee tier.
    """
    return roll_up_fees(read_valued_swaps(spark, source))


def correlate_with_watchlist(
    daily_yields: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Correlate each watchlist pool's daily yield with every other pool's over their overlapping days.

    Cost scales with the daily table size times the watchlist size; pools outside the watchlist are never joined to
    each other.
    """
    daily_yields = materialize(daily_yields.select("pool", "event_day", "day_yield"))
    watchlist_yields = materialize(
        filter_pools(daily_yields, watchlist).toDF(
            "watched_pool", "event_day", "watched_yield"
        )
    )
    return (
        salted_join(
            daily_yields.withColumnRenamed("pool", "other_pool"),
            watchlist_yields,
            ["event_day"],
            salt=["other_pool"],
        )
        .filter("watched_pool <> other_pool")
        .groupBy("watched_pool", "other_pool")
        .agg(
            *agg_exprs(
                day_count="count(*)",
                correlation=correlation("watched_yield", "day_yield"),
            )
        )
        .filter(f"day_count >= {MIN_COMMON_DAYS}")
    )


@job
def watchlist_yield_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute yield correlations between watchlist pools and all other pools.

    Returns one row per watchlist pool and other pool with at least seven overlapping days. Days missing for either
    pool are ignored.
    """
    return correlate_with_watchlist(
        compute_daily_yields(read_buckets(spark, source)),
        read_table(spark, source, "watchlist"),
    )


def summarize_age_cohorts(daily_yields: DataFrame, pools: DataFrame) -> DataFrame:
    """Aggregate pool activity, fees and median daily yield by creation week and age in weeks."""
    group_keys = ["cohort_week", "age_weeks"]
    pool_cohorts = pools.selectExpr(
        "lower(pool) AS pool", f"{week_start(event_day('created_at'))} AS cohort_week"
    )
    age_expr = f"int(datediff({week_start('event_day')}, cohort_week) div 7)"
    yields_with_age = materialize(
        daily_yields.join(pool_cohorts, "pool").withColumns(
            column_exprs(age_weeks=age_expr)
        )
    )
    return (
        yields_with_age.groupBy(*group_keys)
        .agg(*agg_exprs(active_pools="count(DISTINCT pool)", fee_usd="sum(fee_usd)"))
        .join(exact_median(yields_with_age, group_keys, "day_yield"), group_keys)
        .join(
            pool_cohorts.groupBy("cohort_week").agg(*agg_exprs(cohort_size="count(*)")),
            "cohort_week",
        )
        .selectExpr(
            *group_keys,
            "cohort_size",
            "active_pools",
            "fee_usd",
            "median AS median_day_yield",
        )
    )


@job
def pool_age_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Track pool performance by age, with cohorts defined by creation week.

    Returns one row per cohort and age. Compare ``active_pools`` with ``cohort_size`` to measure retention.
    """
    return summarize_age_cohorts(
        compute_daily_yields(read_buckets(spark, source)),
        read_table(spark, source, "pools"),
    )


def with_volatility(daily_yields: DataFrame, closing_ticks: DataFrame) -> DataFrame:
    """Join daily yields with realized volatility: the square root of the sum of squared half-hour log returns."""
    tick_delta = "(tick - lag(tick) OVER (PARTITION BY pool ORDER BY evt_block_time))"
    daily_volatility = (
        closing_ticks.selectExpr(
            "pool", f"{event_day()} AS event_day", f"{log_return(tick_delta)} AS change"
        )
        .groupBy("pool", "event_day")
        .agg(
            *agg_exprs(
                return_count="count(change)", volatility="sqrt(sum(change * change))"
            )
        )
    )
    return (
        daily_yields.join(daily_volatility, ["pool", "event_day"], "left")
        .withColumns(
            column_exprs(
                return_count="coalesce(return_count, 0)",
                yield_per_risk="try_divide(day_yield, volatility)",
            )
        )
        .selectExpr(
            "pool",
            "event_day",
            "day_yield",
            "return_count",
            "volatility",
            "yield_per_risk",
        )
    )


@job
def volatility_vs_yield(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily yield per unit of realized volatility.

    A high yield may only compensate for price volatility. Returns one row per pool and day with a finite yield.
    """
    closing_ticks = aggregate_half_hour_ticks(read_table(spark, source, "swaps"))
    return with_volatility(
        compute_daily_yields(read_buckets(spark, source)), closing_ticks
    )


def fit_yield_to_volatility(daily_metrics: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log yield on log volatility for each pool."""
    return (
        daily_metrics.filter("day_yield > 0 AND volatility > 0")
        .selectExpr("pool", "ln(volatility) AS x", "ln(day_yield) AS y")
        .groupBy("pool")
        .agg(
            *agg_exprs(
                day_count="count(*)",
                slope="regr_slope(y, x)",
                intercept="regr_intercept(y, x)",
                r_squared=f"pow({correlation('x', 'y')}, 2)",
                spread="max(x) - min(x)",
            )
        )
        .filter(
            f"day_count >= {MIN_REGRESSION_DAYS} AND spread > {MIN_LOG_VOLATILITY_SPREAD}"
        )
        .drop("spread")
    )


@job
def yield_volatility_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the sensitivity of each pool's yield to price volatility.

    The slope is an elasticity: at 1, yield is proportional to volatility. Pools with fewer than five valid days, or
    with near-constant volatility, are skipped.
    """
    return fit_yield_to_volatility(volatility_vs_yield(spark, source))
