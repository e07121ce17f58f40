"""DuckDB SQL reference query for the ``liquidity_map`` job."""

from tickyield.plans.core_sql import day, parse_integer_sql

POSITION_LIQUIDITY_MAP_SQL = f"""
WITH days AS (
    SELECT CAST(unnest(generate_series(min({day()}), max({day()}), INTERVAL 1 DAY)) AS DATE) AS event_day FROM swaps),
standing AS MATERIALIZED (
    SELECT lower(pool) AS pool, event_day, tick_lower, tick_upper, {parse_integer_sql("liquidity", "[0-9]+")} AS amount
    FROM positions JOIN days ON {day("opened_at")} <= event_day AND coalesce({day("closed_at")} > event_day, true)
    WHERE tick_lower < tick_upper AND amount > 0),
segments AS (
    SELECT *, lead(low_tick) OVER (PARTITION BY pool, event_day ORDER BY low_tick) AS top_tick
    FROM (SELECT DISTINCT pool, event_day, unnest([tick_lower, tick_upper]) AS low_tick FROM standing)),
covered AS (
    SELECT pool, event_day, low_tick, top_tick, count(*) AS position_count, sum(amount) AS liquidity
    FROM segments JOIN standing USING (pool, event_day)
    WHERE tick_lower <= low_tick AND top_tick <= tick_upper GROUP BY ALL),
closes AS (
    SELECT lower(contract_address) AS pool, {day()} AS traded, last(tick ORDER BY evt_block_time, evt_seq) AS tick
    FROM swaps WHERE tick IS NOT NULL GROUP BY 1, 2)
SELECT covered.*, coalesce(low_tick <= tick AND tick < top_tick, false) AS is_active
FROM covered ASOF LEFT JOIN closes ON closes.pool = covered.pool AND event_day >= traded"""
