"""DuckDB reference queries for the ``ranges`` jobs."""

from tickyield.plans.core_sql import (
    DISTINCT_SWAP_METRICS_SQL,
    CHAIN_ORDER_WINDOW,
    SWAP_METRICS_SQL,
    day,
)

_NEWEST_FIRST = "ORDER BY evt_block_time DESC, evt_seq DESC"

RANGE_YIELD_RANKING_SQL = f"""
SELECT *, fee_usd / reserves_usd AS yield_per_dollar,
    CAST(dense_rank() OVER (PARTITION BY pool ORDER BY fee_usd / reserves_usd DESC) AS INT) AS yield_rank
FROM (SELECT pool, low_tick, top_tick, count(*) AS swap_count, coalesce(sum(fee_usd), 0) AS fee_usd,
          avg(reserves_usd) AS reserves_usd
      FROM ({SWAP_METRICS_SQL}) WHERE low_tick IS NOT NULL GROUP BY 1, 2, 3)
WHERE reserves_usd > 0"""

ABOVE_AVERAGE_RANGES_SQL = f"""
SELECT pool, low_tick, top_tick, fee_usd, reserves_usd, yield_per_dollar,
    avg(yield_per_dollar) OVER w AS pool_mean_yield, yield_per_dollar / nullif(pool_mean_yield, 0) AS lift,
    count(*) OVER w AS range_count
FROM ({RANGE_YIELD_RANKING_SQL})
WINDOW w AS (PARTITION BY pool)
QUALIFY pool_mean_yield > 0 AND yield_per_dollar > greatest(pool_mean_yield, min(yield_per_dollar) OVER w)"""

POCKET_PERSISTENCE_SQL = f"""
WITH r AS (
    SELECT pool, date_trunc('week', {day()})::DATE AS week, low_tick,
        coalesce(sum(fee_usd), 0) / avg(reserves_usd) AS earned
    FROM ({SWAP_METRICS_SQL}) WHERE low_tick IS NOT NULL GROUP BY 1, 2, 3 HAVING avg(reserves_usd) > 0),
marked AS (
    SELECT pool, week + 7 AS week, low_tick, earned > greatest(avg(earned) OVER w, min(earned) OVER w) AS pocket
    FROM r WINDOW w AS (PARTITION BY pool, r.week))
SELECT pool, week, count(*) FILTER (pocket) AS pocket_count, count(earned) FILTER (pocket) AS revisited_pockets,
    avg(coalesce(earned, 0)) FILTER (pocket) AS pocket_yield,
    avg(coalesce(earned, 0)) FILTER (NOT pocket) AS other_yield, pocket_yield / nullif(other_yield, 0) AS lift
FROM marked SEMI JOIN r traded USING (pool, week) LEFT JOIN r USING (pool, week, low_tick)
GROUP BY 1, 2 HAVING pocket_count > 0"""

HIGH_YIELD_BANDS_SQL = f"""
WITH marked AS (
    SELECT *, low_tick IS DISTINCT FROM lag(top_tick) OVER (PARTITION BY pool ORDER BY low_tick) AS opens
    FROM ({ABOVE_AVERAGE_RANGES_SQL})),
chained AS (SELECT *, sum(opens::INT) OVER (PARTITION BY pool ORDER BY low_tick) AS band FROM marked),
now AS (SELECT pool, any_value(low_tick {_NEWEST_FIRST}) AS active FROM ({SWAP_METRICS_SQL}) GROUP BY pool)
SELECT pool, min(low_tick) AS low_tick, max(top_tick) AS top_tick, count(*) AS range_count, sum(fee_usd) AS fee_usd,
    sum(reserves_usd) AS reserves_usd, sum(fee_usd) / sum(reserves_usd) AS yield_per_dollar,
    bool_or(low_tick = active) AS is_active
FROM chained JOIN now USING (pool) GROUP BY pool, band"""

BEST_BAND_PER_POOL_SQL = f"""
WITH r AS ({RANGE_YIELD_RANKING_SQL}),
bands AS (
    SELECT pool, band_width, low_tick, low_tick + band_width * (top_tick - low_tick) AS top_tick
    FROM (SELECT *, unnest([3, 10, 30]) AS band_width FROM r)),
best AS (
    SELECT b.*, count(*) AS traded_ranges, sum(yield_per_dollar) / band_width AS band_yield
    FROM bands b JOIN r ON r.pool = b.pool AND r.low_tick >= b.low_tick AND r.top_tick <= b.top_tick
    GROUP BY 1, 2, 3, 4
    WINDOW w AS (PARTITION BY b.pool, band_width)
    QUALIFY band_yield >= max(band_yield) OVER w - 1e-9 * abs(max(band_yield) OVER w))
SELECT * FROM best QUALIFY low_tick = min(low_tick) OVER (PARTITION BY pool, band_width)"""

CROSSED_RANGE_FEE_SPLIT_SQL = f"""
WITH moves AS (
    SELECT pool, tick_spacing, low_tick, fee_usd,
        least(tick, lag(tick) OVER ({CHAIN_ORDER_WINDOW})) AS a, greatest(tick, lag(tick) OVER ({CHAIN_ORDER_WINDOW})) AS b
    FROM ({DISTINCT_SWAP_METRICS_SQL}) WHERE low_tick IS NOT NULL QUALIFY fee_usd > 0),
crossed AS (
    SELECT *, unnest(range(CAST(floor(a / tick_spacing) * tick_spacing AS INT), b, tick_spacing)) AS start
    FROM moves WHERE a < b),
shares AS (
    SELECT pool, tick_spacing, start, fee_usd * (least(b, start + tick_spacing) - greatest(a, start)) / (b - a) AS part
    FROM crossed
    UNION ALL SELECT pool, tick_spacing, low_tick, fee_usd FROM moves WHERE a = b)
SELECT pool, start::INT AS low_tick, (start + tick_spacing)::INT AS top_tick, sum(part) AS fee_usd,
    count(*) AS swap_count
FROM shares GROUP BY 1, 2, 3"""

LIQUIDITY_DEPTH_PROFILE_SQL = f"""
SELECT pool, low_tick, CAST((low_tick - first(low_tick) OVER w) / tick_spacing AS INT) AS range_offset,
    evt_block_time AS observed_at, liquidity, reserves_usd,
    liquidity / nullif(first(liquidity) OVER w, 0) AS relative_depth
FROM (SELECT * FROM ({SWAP_METRICS_SQL}) WHERE low_tick IS NOT NULL AND liquidity IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY pool, low_tick {_NEWEST_FIRST}) = 1)
WINDOW w AS (PARTITION BY pool {_NEWEST_FIRST})"""

CAPITAL_ALLOCATION_SQL = f"""
SELECT pool, low_tick, fee_usd, reserves_usd,
    greatest(sqrt(fee_usd * reserves_usd) * min(water) OVER () - reserves_usd, 0) AS allocation_usd,
    fee_usd * allocation_usd / (reserves_usd + allocation_usd) AS income_usd
FROM (SELECT *, (1000000 + sum(reserves_usd) OVER w) / sum(sqrt(fee_usd * reserves_usd)) OVER w AS water
      FROM ({RANGE_YIELD_RANKING_SQL}) WHERE fee_usd > 0 AND reserves_usd >= 1000
      WINDOW w AS (ORDER BY yield_per_dollar DESC))"""
