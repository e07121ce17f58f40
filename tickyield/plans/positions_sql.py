"""DuckDB SQL reference queries for the ``positions`` jobs."""

from tickyield.plans.core_sql import (
    DISTINCT_SWAP_METRICS_SQL,
    CHAIN_ORDER_WINDOW,
    day,
    parse_integer_sql,
    root,
)

_HORIZON = "(SELECT max(evt_block_time) FROM swaps)"
_POSITIONS = f"""(
    SELECT * REPLACE (lower(pool) AS pool, lower(provider) AS provider, {parse_integer_sql("liquidity", "[0-9]+")} AS liquidity)
    FROM positions)"""


def _holdings(tick: str) -> str:
    sqrt_lower = root("tick_lower")
    sqrt_upper = root("tick_upper")
    sqrt_price = root(f"least(greatest({tick}, tick_lower), tick_upper)")
    return f"""p.liquidity * ({sqrt_upper} - {sqrt_price}) / ({sqrt_upper} * {sqrt_price}) / pow(10, o.decimals0) * q0.price
               + p.liquidity * ({sqrt_price} - {sqrt_lower}) / pow(10, o.decimals1) * q1.price"""


POSITION_FEE_INCOME_SQL = f"""
SELECT position_id, provider, p.pool, count(m.pool) AS swap_count,
    CASE WHEN p.liquidity IS NOT NULL THEN coalesce(sum(fee_usd * p.liquidity / m.liquidity), 0) END AS income_usd
FROM {_POSITIONS} p
LEFT JOIN (SELECT * FROM ({DISTINCT_SWAP_METRICS_SQL}) WHERE liquidity > 0 AND fee_usd IS NOT NULL) m
    ON m.pool = p.pool AND tick >= tick_lower AND tick < tick_upper
    AND evt_block_time >= opened_at AND evt_block_time < coalesce(closed_at, 'infinity')
GROUP BY position_id, provider, p.pool, p.liquidity"""

POSITION_TIME_IN_RANGE_SQL = f"""
WITH held AS (
    SELECT pool, tick, evt_block_time AS since, coalesce(lead(evt_block_time) OVER ({CHAIN_ORDER_WINDOW}), {_HORIZON}) AS until
    FROM (SELECT *, lower(contract_address) AS pool FROM swaps WHERE tick IS NOT NULL)),
spans AS (
    SELECT *, CASE WHEN tick IS NULL THEN 0 ELSE
        greatest(epoch_us(least(until, closed_at)) - epoch_us(greatest(since, opened_at)), 0) END AS span
    FROM {_POSITIONS} LEFT JOIN held USING (pool))
SELECT position_id, pool, sum(span) / 1e6 AS observed_seconds,
    coalesce(sum(span) FILTER (tick >= tick_lower AND tick < tick_upper), 0) / 1e6 AS in_range_seconds,
    in_range_seconds / nullif(observed_seconds, 0) AS in_range_share
FROM spans GROUP BY 1, 2"""

POSITION_VALUE_VS_HOLD_SQL = f"""
WITH closes AS (
    SELECT * FROM ({DISTINCT_SWAP_METRICS_SQL}) WHERE tick IS NOT NULL
    QUALIFY evt_seq = max(evt_seq) OVER (PARTITION BY pool, evt_block_time)),
quotes AS (SELECT lower(contract_address) AS token, price_day, price FROM prices WHERE isfinite(price))
SELECT position_id, p.pool, o.tick AS open_tick, e.tick AS end_tick, {_holdings("o.tick")} AS hold_usd,
    {_holdings("e.tick")} AS position_usd, position_usd / nullif(hold_usd, 0) AS value_ratio
FROM (SELECT *, greatest(coalesce(closed_at, {_HORIZON}), opened_at) AS ended_at FROM {_POSITIONS}
      WHERE tick_lower < tick_upper AND liquidity IS NOT NULL) p
ASOF JOIN closes o ON o.pool = p.pool AND opened_at >= o.evt_block_time
ASOF JOIN closes e ON e.pool = p.pool AND ended_at >= e.evt_block_time
LEFT JOIN quotes q0 ON q0.token = o.token0 AND q0.price_day = {day("ended_at")}
LEFT JOIN quotes q1 ON q1.token = o.token1 AND q1.price_day = {day("ended_at")}"""

PROVIDER_PERFORMANCE_SQL = f"""
SELECT provider, count(*) AS position_count, count(hold_usd) AS valued_positions,
    count(*) FILTER (income_usd > hold_usd - position_usd) AS winning_positions,
    coalesce(sum(hold_usd), 0) AS capital_usd, coalesce(sum(income_usd) FILTER (hold_usd IS NOT NULL), 0) AS fee_usd,
    coalesce(sum(hold_usd - position_usd), 0) AS divergence_loss_usd,
    (fee_usd - divergence_loss_usd) / nullif(capital_usd, 0) AS net_return
FROM ({POSITION_FEE_INCOME_SQL}) LEFT JOIN ({POSITION_VALUE_VS_HOLD_SQL}) USING (position_id)
WHERE provider IS NOT NULL GROUP BY provider"""
