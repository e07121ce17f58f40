"""DuckDB SQL reference queries for the jobs in ``variants``."""

from tickyield.plans.core_sql import (
    BUCKET_YIELD_SQL,
    DISTINCT_SWAP_METRICS_SQL,
    CHAIN_ORDER_WINDOW,
    SWAP_METRICS_SQL,
    bucket,
    buckets_sql,
    day,
    low_tick,
    root,
    valued_swaps_sql,
)

FLOOR_BOUNDARY_SWAPS_SQL = f"""
SELECT evt_seq, f.pool, f.tick, f.low_tick, f.top_tick, f.token0_reserve, f.token1_reserve, f.fee_usd,
    f.reserves_usd, f.yield_per_dollar, d.yield_per_dollar AS default_yield,
    coalesce(f.tick < 0 AND f.tick_spacing > 0 AND f.tick % nullif(f.tick_spacing, 0) = 0, false) AS moved
FROM ({valued_swaps_sql(strictly_below="false")}) f JOIN ({DISTINCT_SWAP_METRICS_SQL}) d USING (evt_seq)"""

MULTI_WIDTH_BUCKETS_SQL = " UNION ALL ".join(
    f"""SELECT {minutes} AS width_minutes, *
        FROM ({buckets_sql(SWAP_METRICS_SQL, ", count(*) AS swap_count", bucket(seconds=minutes * 60))})"""
    for minutes in (5, 30, 240, 1440)
)

DENSE_BUCKET_GRID_SQL = f"""
WITH b AS (SELECT *, epoch(evt_block_time)::BIGINT AS known FROM ({BUCKET_YIELD_SQL})),
grid AS (SELECT pool, unnest(generate_series(min(known), max(known), 1800)) AS t FROM b GROUP BY pool)
SELECT grid.pool, to_timestamp(t) AS evt_block_time, CASE WHEN t = known THEN fee_usd ELSE 0 END AS fee_usd,
    reserves_usd, low_tick, top_tick, CASE WHEN t = known THEN yield_per_dollar ELSE 0 END AS yield_per_dollar,
    CAST((t - known) / 1800 AS INT) AS idle_buckets
FROM grid ASOF JOIN b ON b.pool = grid.pool AND t >= known"""

EX_ANTE_SWAP_YIELD_SQL = f"""
SELECT evt_seq, pool, evt_block_time, prior_tick, prior_liquidity,
    prior_liquidity * (b - p) / (b * p) / pow(10, decimals0) * token0_price
        + prior_liquidity * (p - a) / pow(10, decimals1) * token1_price AS prior_reserves_usd,
    fee_usd, yield_per_dollar, fee_usd / nullif(prior_reserves_usd, 0) AS ex_ante_yield
FROM (
    SELECT *, {root("prior_tick")} AS p, {root(low_tick("prior_tick"))} AS a,
        {root(low_tick("prior_tick") + " + tick_spacing")} AS b
    FROM (SELECT *, lag(tick) OVER ({CHAIN_ORDER_WINDOW}) AS prior_tick, lag(liquidity) OVER ({CHAIN_ORDER_WINDOW}) AS prior_liquidity
          FROM ({DISTINCT_SWAP_METRICS_SQL})))"""

TIME_WEIGHTED_BUCKET_YIELD_SQL = f"""
WITH held AS (
    SELECT pool, reserves_usd, epoch_us(evt_block_time) AS since,
        lead(epoch_us(evt_block_time), 1, 4e18::BIGINT) OVER ({CHAIN_ORDER_WINDOW}) AS until
    FROM ({SWAP_METRICS_SQL}) WHERE reserves_usd IS NOT NULL),
spans AS (
    SELECT b.pool, evt_block_time, fee_usd, held.reserves_usd,
        (least(until, epoch_us(evt_block_time) + 1800000000) - greatest(since, epoch_us(evt_block_time))) / 1e6 AS span
    FROM ({BUCKET_YIELD_SQL}) b JOIN held
        ON held.pool = b.pool AND since < epoch_us(evt_block_time) + 1800000000 AND until > epoch_us(evt_block_time))
SELECT pool, evt_block_time, fee_usd, sum(span) AS covered_seconds,
    sum(span * reserves_usd) / covered_seconds AS weighted_reserves_usd,
    fee_usd / nullif(weighted_reserves_usd, 0) AS weighted_yield
FROM spans GROUP BY 1, 2, 3"""

_FILLED_SWAPS = f"""
SELECT f.*, f.token0_price IS DISTINCT FROM m.token0_price OR f.token1_price IS DISTINCT FROM m.token1_price AS filled
FROM ({valued_swaps_sql(prices="filled_prices")}) f JOIN ({DISTINCT_SWAP_METRICS_SQL}) m USING (evt_seq)"""

FILLED_PRICE_BUCKETS_SQL = f"""
WITH filled_prices AS (
    SELECT w.token AS contract_address, w.price_day,
        CASE WHEN k.price_day = w.price_day THEN price
             WHEN w.token IN (SELECT lower(s.contract_address) FROM stablecoins s) THEN 1
             WHEN k.price_day >= w.price_day - 7 THEN price END AS price
    FROM (SELECT DISTINCT unnest([token0, token1]) AS token, {day()} AS price_day FROM ({SWAP_METRICS_SQL})) w
    ASOF LEFT JOIN (SELECT lower(contract_address) AS token, price_day, price FROM prices WHERE isfinite(price)) k
        ON k.token = w.token AND w.price_day >= k.price_day)
{buckets_sql(_FILLED_SWAPS, ", count(*) FILTER (filled) AS filled_swaps")}"""
