"""DuckDB SQL reference queries for the ``quality`` jobs."""

from tickyield.plans.core_sql import (
    BUCKET_YIELD_SQL,
    DISTINCT_SWAP_METRICS_SQL,
    IS_ON_TIME,
    SWAP_METRICS_SQL,
    bucket,
    day,
)


def _exact_sum(amount: str, pattern: str) -> str:
    value = f"CAST(CASE WHEN regexp_full_match({amount}, '{pattern}') THEN {amount} ELSE '0' END AS BIGNUM)"
    return f"CAST(sum({value}) AS VARCHAR)"


DIMENSION_AUDIT_SQL = """
WITH listed AS (SELECT lower(contract_address) FROM tokens),
sound AS (SELECT lower(contract_address) AS token, price_day, price FROM prices WHERE isfinite(price) AND price > 0)
SELECT table_name, lower(address) AS address, problem, count(*) AS row_count
FROM (
    SELECT 'pools', pool, 'bad_fee' FROM pools WHERE fee IS NULL OR fee NOT BETWEEN 0 AND 999999
    UNION ALL SELECT 'pools', pool, 'bad_spacing' FROM pools WHERE coalesce(tick_spacing, 0) < 1
    UNION ALL SELECT 'pools', pool, 'unknown_token' FROM pools
        WHERE lower(token0) NOT IN (FROM listed) OR lower(token1) NOT IN (FROM listed)
    UNION ALL SELECT 'tokens', contract_address, 'no_decimals' FROM tokens WHERE decimals IS NULL
    UNION ALL SELECT 'tokens', contract_address, 'no_symbol' FROM tokens WHERE symbol IS NULL OR symbol = ''
    UNION ALL SELECT 'prices', contract_address, 'unknown_token' FROM prices
        WHERE lower(contract_address) NOT IN (FROM listed)
    UNION ALL SELECT 'prices', contract_address, 'bad_price' FROM prices
        WHERE price IS NULL OR NOT isfinite(price) OR price <= 0
    UNION ALL SELECT 'prices', a.token, 'price_jump'
        FROM sound a JOIN sound b ON a.token = b.token AND a.price_day = b.price_day + 1
        WHERE a.price > 10 * b.price OR b.price > 10 * a.price
) AS found(table_name, address, problem)
GROUP BY 1, 2, 3"""

SWAP_COVERAGE_SQL = f"""
SELECT pool, count(*) AS swap_count,
    count(*) FILTER (fate = 1) AS unknown_pool, count(*) FILTER (fate = 2) AS unknown_token,
    count(*) FILTER (fate = 3) AS unpriced, count(*) FILTER (fate = 4) AS incomplete,
    count(*) FILTER (fate = 5) AS zero_reserves, count(*) FILTER (fate = 6) AS valued,
    valued / swap_count AS valued_share
FROM (
    SELECT lower(s.contract_address) AS pool,
        CASE WHEN p.pool IS NULL THEN 1 WHEN m.pool IS NULL THEN 2 WHEN token0_price + token1_price IS NULL THEN 3
             WHEN fee_usd + reserves_usd IS NULL THEN 4 WHEN reserves_usd = 0 THEN 5 ELSE 6 END AS fate
    FROM swaps s
    LEFT JOIN pools p ON lower(p.pool) = lower(s.contract_address)
    LEFT JOIN ({DISTINCT_SWAP_METRICS_SQL}) m ON m.evt_seq = s.evt_seq)
GROUP BY pool"""

FEE_RECONCILIATION_SQL = f"""
SELECT m.pool, {day("m.evt_block_time")} AS event_day, coalesce(sum(m.fee_usd), 0) AS swap_fee_usd,
    coalesce(sum(m.fee_usd) FILTER (b.pool IS NOT NULL), 0) AS published_fee_usd,
    coalesce(sum(m.fee_usd) FILTER (b.pool IS NULL), 0) AS dropped_fee_usd,
    coalesce(sum(m.fee_usd) FILTER (copy_no > 1), 0) AS repeated_fee_usd,
    count(DISTINCT half_hour) FILTER (b.pool IS NULL) AS dropped_buckets
FROM (SELECT *, {bucket()} AS half_hour, row_number() OVER (PARTITION BY evt_seq) AS copy_no
      FROM ({SWAP_METRICS_SQL})) m
LEFT JOIN ({BUCKET_YIELD_SQL}) b ON b.pool = m.pool AND b.evt_block_time = m.half_hour
GROUP BY 1, 2"""

LATE_SWAP_IMPACT_SQL = f"""
SELECT {day()} AS event_day, count(*) AS swap_count, count(*) FILTER (late) AS late_swaps,
    count(DISTINCT (pool, {bucket()})) FILTER (late) AS affected_buckets,
    coalesce(sum(fee_usd) FILTER (late), 0) AS late_fee_usd, late_fee_usd / nullif(sum(fee_usd), 0) AS late_fee_share,
    max(epoch_us(ingested_at) - epoch_us(evt_block_time)) / 36e8 AS longest_delay_hours
FROM (SELECT *, NOT {IS_ON_TIME} AS late FROM ({DISTINCT_SWAP_METRICS_SQL})) GROUP BY 1"""

PRICE_GAP_RUNS_SQL = f"""
SELECT token, min(event_day) AS first_day, max(event_day) AS last_day,
    CAST(count(DISTINCT event_day) AS INT) AS day_count, count(*) AS swap_count, count(DISTINCT pool) AS pool_count
FROM (
    SELECT *, event_day - CAST(dense_rank() OVER (PARTITION BY token ORDER BY event_day) AS INT) AS gap
    FROM (SELECT pool, {day()} AS event_day,
              unnest(list_distinct([CASE WHEN token0_price IS NULL THEN token0 END,
                                    CASE WHEN token1_price IS NULL THEN token1 END])) AS token
          FROM ({SWAP_METRICS_SQL})))
GROUP BY token, gap"""

PAIR_LABEL_COLLISIONS_SQL = """
SELECT pool, pair, token0, token1, count(*) OVER label AS pool_count,
    count(DISTINCT token0 || token1) OVER label AS market_count, first(pool) OVER by_age AS oldest_pool,
    token0 <> first(token0) OVER by_age OR token1 <> first(token1) OVER by_age AS look_alike
FROM (SELECT lower(pool) AS pool, a.symbol || '_' || b.symbol AS pair, lower(p.token0) AS token0,
          lower(p.token1) AS token1, created_at
      FROM pools p JOIN tokens a ON lower(a.contract_address) = lower(p.token0)
                   JOIN tokens b ON lower(b.contract_address) = lower(p.token1))
WHERE pair IS NOT NULL
WINDOW label AS (PARTITION BY pair), by_age AS (PARTITION BY pair ORDER BY created_at, pool)
QUALIFY pool_count > 1"""

POOL_PRICE_DEVIATION_SQL = f"""
SELECT pool, {day()} AS event_day, count(*) AS swap_count, median(tick::DOUBLE) AS median_tick,
    pow(1.0001::DOUBLE, median_tick) * pow(10, any_value(decimals0 - decimals1)) AS traded_rate,
    any_value(token0_price / token1_price) AS listed_rate, traded_rate / listed_rate AS rate_ratio,
    rate_ratio < 0.8 OR rate_ratio > 1.25 AS suspect
FROM ({DISTINCT_SWAP_METRICS_SQL}) WHERE tick IS NOT NULL AND token0_price > 0 AND token1_price > 0
GROUP BY 1, 2"""

STABLECOIN_DEPEG_DAYS_SQL = f"""
WITH earned AS (
    SELECT unnest(list_distinct([lower(token0), lower(token1)])) AS token, {day()} AS event_day, b.pool, fee_usd
    FROM ({BUCKET_YIELD_SQL}) b JOIN pools p ON lower(p.pool) = b.pool)
SELECT token, event_day, price, count(DISTINCT pool) AS pool_count, coalesce(sum(fee_usd), 0) AS fee_usd
FROM (SELECT lower(contract_address) AS token, price_day AS event_day, price FROM prices)
LEFT JOIN earned USING (token, event_day)
WHERE isfinite(price) AND abs(price - 1) > 0.02 AND token IN (SELECT lower(contract_address) FROM stablecoins)
GROUP BY 1, 2, 3"""

EXACT_POOL_FLOWS_SQL = f"""
SELECT lower(contract_address) AS pool, {day()} AS event_day, count(*) AS swap_count,
    {_exact_sum("amount0", "[0-9]+")} AS inflow0, {_exact_sum("amount1", "[0-9]+")} AS inflow1,
    {_exact_sum("amount0", "-?0*[1-9][0-9]*")} AS net0, {_exact_sum("amount1", "-?0*[1-9][0-9]*")} AS net1
FROM (SELECT DISTINCT * FROM swaps) GROUP BY 1, 2"""
