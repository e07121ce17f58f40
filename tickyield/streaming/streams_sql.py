"""DuckDB reference queries for the expected contents of each live table once its stream is fully processed."""

from tickyield.plans.core_sql import (
    DISTINCT_SWAP_METRICS_SQL,
    CHAIN_ORDER_WINDOW,
    IS_ON_TIME,
    LATEST_SNAPSHOT_SQL,
    bucket,
    buckets_sql,
    day,
    valued_swaps_sql,
)
from tickyield.plans.exports_sql import EXPORT_FILE_BUCKETS_SQL, EXPORT_FILE_IMPORT_SQL
from tickyield.plans.maintenance_sql import PRICE_REVISION_MERGE_SQL

_ON_TIME_SWAPS = f"SELECT * FROM ({DISTINCT_SWAP_METRICS_SQL}) WHERE {IS_ON_TIME}"
_COUNT = ", count(*) AS swap_count"
_WINDOW_START = f"to_timestamp(epoch({bucket()}) - 1800 * unnest([0, 1, 2, 3]))"

STREAM_SWAP_METRICS_SQL = f"""
SELECT evt_seq, pool, evt_block_time, symbol0, symbol1, low_tick, top_tick, token0_reserve_usd, token1_reserve_usd,
    fee0_usd, fee1_usd, fee_usd, reserves_usd, yield_per_dollar
FROM ({DISTINCT_SWAP_METRICS_SQL})"""

STREAM_BUCKET_YIELD_SQL = buckets_sql(_ON_TIME_SWAPS, _COUNT)

STREAM_LATEST_SNAPSHOT_SQL = LATEST_SNAPSHOT_SQL

STREAM_SLIDING_YIELD_SQL = f"""
SELECT pool, evt_block_time AS window_start, to_timestamp(epoch(evt_block_time) + 7200) AS window_end, swap_count,
    fee_usd, reserves_usd, low_tick, top_tick, yield_per_dollar
FROM ({buckets_sql(_ON_TIME_SWAPS, _COUNT, _WINDOW_START)})"""

STREAM_TRADING_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, epoch_us(evt_block_time) - lag(epoch_us(evt_block_time)) OVER ({CHAIN_ORDER_WINDOW}) > 1800000000 AS opens
    FROM ({_ON_TIME_SWAPS}))
SELECT pool, min(evt_block_time) AS started_at, max(evt_block_time) AS ended_at, count(*) AS swap_count,
    coalesce(sum(fee_usd), 0) AS fee_usd, avg(reserves_usd) AS reserves_usd,
    coalesce(sum(fee_usd), 0) / nullif(avg(reserves_usd), 0) AS yield_per_dollar
FROM (SELECT *, count(*) FILTER (opens) OVER ({CHAIN_ORDER_WINDOW}) AS burst FROM marked) GROUP BY pool, burst"""

STREAM_RANGE_EXIT_ALERTS_SQL = """
SELECT position_id, lower(provider) AS provider, lower(pool) AS pool, breach.evt_seq, breach.evt_block_time,
    breach.tick, CASE WHEN breach.tick < tick_lower THEN 'down' ELSE 'up' END AS exit_side
FROM (SELECT position_id, min(struct_pack(evt_block_time, evt_seq, tick)) AS breach
      FROM positions p JOIN swaps s ON lower(s.contract_address) = lower(p.pool)
      WHERE tick_lower < tick_upper AND (tick < tick_lower OR tick >= tick_upper)
          AND evt_block_time >= opened_at AND (closed_at IS NULL OR evt_block_time < closed_at)
      GROUP BY position_id)
JOIN positions USING (position_id)"""

STREAM_TIER_PRICE_GAPS_SQL = f"""
WITH closes AS (
    SELECT lower(p.pool) AS pool, lower(p.token0) AS token0, lower(p.token1) AS token1, fee,
        {bucket()} AS window_start, last(tick ORDER BY evt_block_time, evt_seq) AS close
    FROM swaps s JOIN pools p ON lower(p.pool) = lower(s.contract_address)
    WHERE tick IS NOT NULL AND fee IS NOT NULL AND {IS_ON_TIME} GROUP BY 1, 2, 3, 4, 5)
SELECT a.pool AS pool_a, b.pool AS pool_b, window_start, a.close - b.close AS tick_gap,
    100 * abs(tick_gap) > a.fee + b.fee AS beyond_fees
FROM closes a JOIN closes b USING (token0, token1, window_start) WHERE a.pool < b.pool"""

STREAM_REPRICED_DAILY_FEES_SQL = f"""
WITH revised AS ({PRICE_REVISION_MERGE_SQL})
SELECT pool, {day()} AS event_day, count(*) AS swap_count, count(*) - count(fee_usd) AS unvalued_swaps,
    coalesce(sum(fee_usd), 0) AS fee_usd
FROM ({valued_swaps_sql("(SELECT DISTINCT * FROM swaps)", "revised")}) GROUP BY 1, 2"""

STREAM_EXPORT_FILES_SQL = f"""
SELECT file_name, any_value(pair) AS pair, coalesce(any_value(accepted), 0) AS accepted_lines,
    count(pair) AS bucket_count, coalesce(sum(fee_usd), 0) AS fee_usd, max(evt_block_time) AS last_bucket
FROM (SELECT DISTINCT file_name FROM swap_exports WHERE starts_with(file_name, 'raw_data'))
LEFT JOIN (SELECT file_name, count(*) AS accepted FROM ({EXPORT_FILE_IMPORT_SQL}) GROUP BY 1) USING (file_name)
LEFT JOIN ({EXPORT_FILE_BUCKETS_SQL}) USING (file_name)
GROUP BY file_name"""
