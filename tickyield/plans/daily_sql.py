"""DuckDB reference queries for the ``daily`` jobs."""

from tickyield.plans.core_sql import FINITE_BUCKETS_SQL, PAIR, SWAP_METRICS_SQL, day
from tickyield.plans.price_paths_sql import PRICE_CANDLES_SQL


def _correlation(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def _mean_rank(column: str) -> str:
    window_spec = f"PARTITION BY event_day, lag_days ORDER BY {column}"
    return f"(rank() OVER ({window_spec}) + count(*) OVER ({window_spec})) / 2"


DAILY_POOL_YIELD_SQL = f"""
SELECT *, sum(day_yield) OVER (PARTITION BY pool ORDER BY event_day RANGE INTERVAL 6 DAYS PRECEDING) AS week_yield,
    week_yield * 365 / 7 AS annual_rate, sum(day_yield) OVER (PARTITION BY pool ORDER BY event_day) AS cumulative_yield
FROM (SELECT pool, {day()} AS event_day, count(*) AS bucket_count, sum(fee_usd) AS fee_usd,
          avg(reserves_usd) AS reserves_usd, sum(yield_per_dollar) AS day_yield
      FROM ({FINITE_BUCKETS_SQL}) GROUP BY 1, 2)"""

DAILY_TOP_POOLS_SQL = f"""
WITH placed AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY event_day ORDER BY day_yield DESC, pool) AS INT) AS place
    FROM ({DAILY_POOL_YIELD_SQL}) JOIN (SELECT DISTINCT pool, {PAIR} AS pair FROM ({SWAP_METRICS_SQL})) USING (pool)
    WHERE reserves_usd >= 1000)
SELECT t.event_day, t.place, t.pool, t.pair, t.day_yield, t.fee_usd, t.reserves_usd, y.place AS previous_place
FROM placed t LEFT JOIN placed y ON y.pool = t.pool AND y.event_day = t.event_day - 1 WHERE t.place <= 10"""

YIELD_RANK_PERSISTENCE_SQL = f"""
WITH d AS ({DAILY_POOL_YIELD_SQL}),
paired AS (
    SELECT a.event_day, CAST(b.event_day - a.event_day AS INT) AS lag_days, a.day_yield AS early, b.day_yield AS late
    FROM d a JOIN d b ON a.pool = b.pool WHERE lag_days IN (1, 7))
SELECT event_day, lag_days, count(*) AS pool_count, {_correlation("x", "y")} AS rank_correlation
FROM (SELECT *, {_mean_rank("early")} AS x, {_mean_rank("late")} AS y FROM paired)
GROUP BY 1, 2 HAVING count(*) >= 3"""

FEE_TIER_COMPARISON_SQL = f"""
SELECT token0, token1, pool, event_day, fee, count(*) OVER w AS pool_count, fee_usd, day_yield,
    fee_usd / nullif(sum(fee_usd) OVER w, 0) AS fee_share,
    reserves_usd / nullif(sum(reserves_usd) OVER w, 0) AS reserves_share,
    row_number() OVER (w ORDER BY day_yield DESC, pool) = 1 AS is_best
FROM ({DAILY_POOL_YIELD_SQL})
JOIN (SELECT lower(pool) AS pool, lower(token0) AS token0, lower(token1) AS token1, fee FROM pools) USING (pool)
WINDOW w AS (PARTITION BY token0, token1, event_day) QUALIFY pool_count > 1"""

FEE_ROLLUP_SQL = f"""
SELECT ['tier_day', 'tier', 'day', 'total'][grouping(fee, event_day) + 1] AS grain, fee, event_day,
    count(*) AS swap_count, count(DISTINCT pool) AS pool_count,
    coalesce(sum(amount0 / pow(10, decimals0) * token0_price) FILTER (amount0 > 0), 0)
        + coalesce(sum(amount1 / pow(10, decimals1) * token1_price) FILTER (amount1 > 0), 0) AS volume_usd,
    coalesce(sum(fee_usd), 0) AS fee_usd
FROM (SELECT *, {day()} AS event_day FROM ({SWAP_METRICS_SQL})) GROUP BY CUBE (fee, event_day) HAVING count(*) > 0"""

WATCHLIST_YIELD_CORRELATION_SQL = f"""
WITH d AS ({DAILY_POOL_YIELD_SQL})
SELECT w.pool AS watched_pool, o.pool AS other_pool, count(*) AS day_count,
    {_correlation("w.day_yield", "o.day_yield")} AS correlation
FROM d w JOIN d o ON o.event_day = w.event_day AND o.pool <> w.pool
WHERE w.pool IN (SELECT lower(pool) FROM watchlist) GROUP BY 1, 2 HAVING count(*) >= 7"""

POOL_AGE_COHORTS_SQL = f"""
SELECT cohort_week, CAST((date_trunc('week', event_day)::DATE - cohort_week) / 7 AS INT) AS age_weeks, cohort_size,
    count(DISTINCT pool) AS active_pools, sum(fee_usd) AS fee_usd, median(day_yield) AS median_day_yield
FROM ({DAILY_POOL_YIELD_SQL})
JOIN (SELECT lower(pool) AS pool, date_trunc('week', {day("created_at")})::DATE AS cohort_week,
          count(*) OVER (PARTITION BY cohort_week) AS cohort_size
      FROM pools) USING (pool)
GROUP BY 1, 2, 3"""

VOLATILITY_VS_YIELD_SQL = f"""
SELECT pool, event_day, day_yield, count(change) AS return_count, sqrt(sum(change * change)) AS volatility,
    day_yield / nullif(volatility, 0) AS yield_per_risk
FROM ({DAILY_POOL_YIELD_SQL})
LEFT JOIN (SELECT pool, {day()} AS event_day, ln(1.0001::DOUBLE)
               * (close_tick - lag(close_tick) OVER (PARTITION BY pool ORDER BY evt_block_time)) AS change
           FROM ({PRICE_CANDLES_SQL})) USING (pool, event_day)
GROUP BY 1, 2, 3"""

YIELD_VOLATILITY_REGRESSION_SQL = f"""
SELECT pool, count(*) AS day_count, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
    pow({_correlation("x", "y")}, 2) AS r_squared
FROM (SELECT pool, ln(volatility) AS x, ln(day_yield) AS y
      FROM ({VOLATILITY_VS_YIELD_SQL}) WHERE day_yield > 0 AND volatility > 0)
GROUP BY pool HAVING count(*) >= 5 AND max(x) - min(x) > 0.001"""
