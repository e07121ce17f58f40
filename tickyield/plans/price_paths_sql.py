"""DuckDB SQL reference queries for the ``price_paths`` jobs."""

from tickyield.plans.core_sql import (
    DISTINCT_SWAP_METRICS_SQL,
    CHAIN_ORDER_WINDOW,
    bucket,
    low_tick,
)
from tickyield.plans.ranges_sql import RANGE_YIELD_RANKING_SQL

RANGED_SWAPS_SQL = f"""
SELECT lower(p.pool) AS pool, evt_block_time, evt_seq, tick, tick_spacing, {low_tick()} AS low_tick
FROM swaps s JOIN pools p ON lower(p.pool) = lower(s.contract_address) WHERE tick IS NOT NULL AND tick_spacing > 0"""

RANGE_VISITS_SQL = f"""
WITH marked AS (
    SELECT *, low_tick IS DISTINCT FROM lag(low_tick) OVER ({CHAIN_ORDER_WINDOW}) AS opens
    FROM (SELECT DISTINCT * FROM ({RANGED_SWAPS_SQL}))),
visits AS (
    SELECT pool, visit_no, low_tick, min(evt_block_time) AS entered_at, count(*) AS swap_count
    FROM (SELECT *, count(*) FILTER (opens) OVER ({CHAIN_ORDER_WINDOW}) AS visit_no FROM marked) GROUP BY 1, 2, 3)
SELECT pool, visit_no, low_tick, entered_at, lead(entered_at) OVER w AS left_at, swap_count,
    CASE WHEN lead(low_tick) OVER w > low_tick THEN 'up' WHEN left_at IS NOT NULL THEN 'down' END AS exit_side
FROM visits WINDOW w AS (PARTITION BY pool ORDER BY visit_no)"""

RANGE_DWELL_TIME_SQL = f"""
SELECT pool, low_tick, visit_count, dwell_seconds,
    dwell_seconds / nullif(sum(dwell_seconds) OVER (PARTITION BY pool), 0) AS time_share,
    yield_per_dollar / nullif(dwell_seconds / 3600, 0) AS yield_per_hour
FROM (SELECT pool, low_tick, count(*) AS visit_count,
          sum(epoch_us(coalesce(left_at, (SELECT max(evt_block_time) FROM swaps))) - epoch_us(entered_at)) / 1e6
              AS dwell_seconds
      FROM ({RANGE_VISITS_SQL}) GROUP BY 1, 2)
LEFT JOIN ({RANGE_YIELD_RANKING_SQL}) USING (pool, low_tick)"""

RANGE_OCCUPANCY_FORECAST_SQL = f"""
WITH RECURSIVE states AS MATERIALIZED (
    SELECT *, lead(here) OVER (PARTITION BY pool ORDER BY half_hour) AS there
    FROM (SELECT pool, {bucket()} AS half_hour, last(low_tick ORDER BY evt_block_time, evt_seq) AS here
          FROM ({RANGED_SWAPS_SQL}) GROUP BY 1, 2)),
chances AS MATERIALIZED (
    SELECT pool, here, there, count(*) / sum(count(*)) OVER (PARTITION BY pool, here) AS chance
    FROM states WHERE there IS NOT NULL GROUP BY 1, 2, 3),
walk AS (
    SELECT pool, here, here AS start_tick, 0 AS step, 1::DOUBLE AS probability FROM states WHERE there IS NULL
    UNION ALL
    SELECT pool, coalesce(there, here), start_tick, step + 1, sum(probability * coalesce(chance, 1))
    FROM walk LEFT JOIN chances USING (pool, here) WHERE step < 12 GROUP BY 1, 2, 3, 4)
SELECT pool, here AS low_tick, start_tick, probability FROM walk WHERE step = 12"""

PRICE_CANDLES_SQL = f"""
SELECT pool, {bucket("m.evt_block_time")} AS evt_block_time,
    first(rate ORDER BY m.evt_block_time, evt_seq) AS open_rate, max(rate) AS high_rate, min(rate) AS low_rate,
    last(rate ORDER BY m.evt_block_time, evt_seq) AS close_rate,
    last(tick ORDER BY m.evt_block_time, evt_seq) AS close_tick,
    count(*) AS swap_count, coalesce(sum(abs(amount0) / pow(10, decimals0)), 0) AS volume0
FROM (SELECT *, pow(1.0001::DOUBLE, tick) * pow(10, decimals0 - decimals1) AS rate
      FROM ({DISTINCT_SWAP_METRICS_SQL}) WHERE tick IS NOT NULL) m
GROUP BY 1, 2"""
