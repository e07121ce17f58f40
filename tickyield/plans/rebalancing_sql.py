"""DuckDB reference queries for the ``rebalancing`` jobs."""

from tickyield.plans.core_sql import CHAIN_ORDER_WINDOW, parse_integer_sql, root
from tickyield.plans.price_paths_sql import RANGED_SWAPS_SQL


def _value(tick: str, priced_at: str) -> str:
    sqrt_low = root("band_low")
    sqrt_top = root("band_top")
    sqrt_price = root(f"least(greatest({tick}, band_low), band_top)")
    return f"(({sqrt_top} - {sqrt_price}) / ({sqrt_top} * {sqrt_price}) * pow(1.0001::DOUBLE, {priced_at}) + ({sqrt_price} - {sqrt_low}))"


BAND_RECENTER_SIGNALS_SQL = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, low_tick - 2 * tick_spacing AS band_low, low_tick + 3 * tick_spacing AS band_top,
        row_number() OVER ({CHAIN_ORDER_WINDOW}) AS n, count(*) OVER (PARTITION BY pool) AS total
    FROM (SELECT DISTINCT * FROM ({RANGED_SWAPS_SQL}))),
openings AS (
    SELECT pool, n, band_low, band_top FROM numbered WHERE n = 1
    UNION ALL
    SELECT s.pool, min(s.n), arg_min(s.band_low, s.n), arg_min(s.band_top, s.n)
    FROM openings o JOIN numbered s ON s.pool = o.pool AND s.n > o.n
    WHERE s.tick < o.band_low OR s.tick >= o.band_top GROUP BY s.pool)
SELECT pool, row_number() OVER w AS band_no, evt_seq AS opening_seq, evt_block_time AS opened_at,
    lead(evt_block_time) OVER w AS closed_at, band_low, band_top, coalesce(lead(n) OVER w, total + 1) - n AS swap_count
FROM numbered SEMI JOIN openings USING (pool, n) WINDOW w AS (PARTITION BY pool ORDER BY n)"""

BAND_RECENTER_RETURNS_SQL = f"""
WITH events AS (SELECT DISTINCT * FROM ({RANGED_SWAPS_SQL}) JOIN (SELECT * EXCLUDE (tick) FROM swaps) USING (evt_seq)),
placed AS (
    SELECT e.*, band_low, band_top, max(band_no) OVER (PARTITION BY e.pool ORDER BY evt_block_time, evt_seq) AS band,
        (greatest({parse_integer_sql("amount0")}, 0) * pow(1.0001::DOUBLE, tick) + greatest({parse_integer_sql("amount1")}, 0))
            / nullif({parse_integer_sql("liquidity", "[0-9]+")}, 0) AS turnover
    FROM events e LEFT JOIN ({BAND_RECENTER_SIGNALS_SQL}) ON opening_seq = evt_seq),
bands AS (
    SELECT pool, max(band_low) AS band_low, max(band_top) AS band_top,
        coalesce(sum(turnover) FILTER (placed.band_low IS NULL), 0) AS inside,
        lead(first(turnover ORDER BY evt_block_time, evt_seq)) OVER (PARTITION BY pool ORDER BY band) AS leaving,
        last(tick ORDER BY evt_block_time, evt_seq) AS last_tick,
        first(tick ORDER BY evt_block_time, evt_seq) AS open_tick,
        lead(open_tick) OVER (PARTITION BY pool ORDER BY band) AS exit_tick,
        coalesce(exit_tick, last_tick) AS end_tick
    FROM placed GROUP BY pool, band)
SELECT pool, count(*) AS band_count, sum(fee / 1e6 * (inside + coalesce(leaving * part, 0)) / stake) AS fee_yield,
    sum((held - worth) / stake) AS divergence_loss,
    coalesce(sum(fee / 2e6 * worth / stake) FILTER (exit_tick IS NOT NULL), 0) AS move_cost,
    fee_yield - divergence_loss - move_cost AS net_yield
FROM (SELECT *, {_value("open_tick", "open_tick")} AS stake, {_value("open_tick", "end_tick")} AS held,
          {_value("end_tick", "end_tick")} AS worth,
          (least(greatest(exit_tick, band_low), band_top) - last_tick) / (exit_tick - last_tick) AS part
      FROM bands)
JOIN (SELECT lower(pool) AS pool, fee FROM pools WHERE fee IS NOT NULL) USING (pool) GROUP BY pool"""
