"""DuckDB SQL reference queries for the ``order_flow`` jobs."""

from tickyield.plans.core_sql import DISTINCT_SWAP_METRICS_SQL, CHAIN_ORDER_WINDOW, day

SWAP_MARKOUT_SQL = f"""
WITH m AS ({DISTINCT_SWAP_METRICS_SQL}),
marks AS (
    SELECT pool, epoch_us(evt_block_time) AS since, arg_max(tick, evt_seq) AS mark
    FROM m WHERE tick IS NOT NULL AND liquidity > 0 GROUP BY 1, 2),
marked AS (
    SELECT m.*, (amount0 * pow(1.0001::DOUBLE, mark) + amount1) / pow(10, decimals1) * token1_price AS markout
    FROM m ASOF JOIN marks ON marks.pool = m.pool AND epoch_us(evt_block_time) + 300000000 >= since)
SELECT pool, {day()} AS event_day, count(*) AS swap_count, sum(greatest(markout, 0)) AS gain_usd,
    sum(greatest(-markout, 0)) AS loss_usd, coalesce(sum(fee_usd), 0) AS fee_usd
FROM marked WHERE markout IS NOT NULL GROUP BY 1, 2"""

LIQUIDITY_SPIKES_SQL = f"""
SELECT evt_seq, pool, evt_block_time, liquidity,
    greatest(lag(liquidity) OVER w, lead(liquidity) OVER w) AS base_liquidity,
    low_tick = lag(low_tick) OVER w AND low_tick = lead(low_tick) OVER w AS same_range,
    fee_usd, fee_usd * (1 - base_liquidity / liquidity) AS diverted_fee_usd
FROM ({DISTINCT_SWAP_METRICS_SQL}) WHERE low_tick IS NOT NULL AND liquidity > 0
WINDOW w AS ({CHAIN_ORDER_WINDOW})
QUALIFY lag(evt_seq) OVER w IS NOT NULL AND lead(evt_seq) OVER w IS NOT NULL AND liquidity > 3 * base_liquidity"""

SENDER_FEE_CONCENTRATION_SQL = f"""
WITH shares AS (
    SELECT *, paid / sum(paid) OVER w AS part, max(paid) OVER w / sum(paid) OVER w AS largest,
        row_number() OVER (w ORDER BY paid DESC) AS place
    FROM (SELECT pool, sender, sum(fee_usd) AS paid
          FROM ({DISTINCT_SWAP_METRICS_SQL}) WHERE sender IS NOT NULL AND fee_usd > 0 GROUP BY 1, 2)
    WINDOW w AS (PARTITION BY pool))
SELECT pool, sum(paid) AS fee_usd, count(*) AS sender_count, min(sender) FILTER (part >= largest - 1e-9) AS top_sender,
    max(part) AS top_share, sum(part) FILTER (place <= 5) AS top5_share, sum(part * part) AS concentration
FROM shares GROUP BY pool"""

SANDWICH_FEES_SQL = f"""
WITH m AS (SELECT *, row_number() OVER ({CHAIN_ORDER_WINDOW}) AS n FROM ({DISTINCT_SWAP_METRICS_SQL}))
SELECT v.evt_seq AS victim_seq, f.evt_seq AS front_seq, b.evt_seq AS back_seq, v.pool, v.evt_block_time,
    f.sender AS attacker, v.fee_usd AS victim_fee_usd, f.fee_usd + b.fee_usd AS attacker_fee_usd
FROM m v JOIN m f ON f.pool = v.pool AND f.n = v.n - 1 JOIN m b ON b.pool = v.pool AND b.n = v.n + 1
WHERE f.evt_block_time = b.evt_block_time AND f.sender = b.sender AND f.sender <> v.sender
    AND v.amount0 <> 0 AND sign(f.amount0) = sign(v.amount0) AND sign(b.amount0) = -sign(v.amount0)"""

WASH_TRADING_FEES_SQL = f"""
SELECT pool, event_day, count(DISTINCT sender) FILTER (returned) AS round_trip_senders,
    count(*) FILTER (returned) AS round_trip_swaps, coalesce(sum(fee_usd) FILTER (returned), 0) AS round_trip_fee_usd,
    round_trip_fee_usd / nullif(sum(fee_usd), 0) AS fee_share
FROM (SELECT *, {day()} AS event_day, sender IS NOT NULL AND amount0 <> 0
          AND abs(sum(amount0) OVER w) <= 0.05 * sum(abs(amount0)) OVER w AS returned
      FROM ({DISTINCT_SWAP_METRICS_SQL}) WINDOW w AS (PARTITION BY pool, sender, {day()}))
GROUP BY 1, 2 HAVING bool_or(returned)"""
