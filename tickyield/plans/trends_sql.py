"""DuckDB reference queries for the ``trends`` jobs."""

from tickyield.plans.core_sql import FINITE_BUCKETS_SQL, day

_SPACINGS = "(SELECT lower(pool) AS pool, tick_spacing FROM pools)"

YIELD_MOMENTUM_SIGNAL_SQL = f"""
SELECT pool, evt_block_time, yield_per_dollar, (low_tick + top_tick) / 2 AS mid_tick, count(*) OVER w AS history_count,
    avg(yield_per_dollar) OVER w AS trailing_yield, avg((low_tick + top_tick) / 2) OVER w AS trailing_tick,
    CASE WHEN history_count < 3 THEN NULL
         WHEN yield_per_dollar > greatest(trailing_yield, min(yield_per_dollar) OVER w)
             AND abs(mid_tick - trailing_tick) > tick_spacing THEN 'wide'
         ELSE 'narrow' END AS quote_signal
FROM ({FINITE_BUCKETS_SQL}) JOIN {_SPACINGS} USING (pool)
WINDOW w AS (PARTITION BY pool ORDER BY epoch(evt_block_time) RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING)"""

MOMENTUM_SIGNAL_OUTCOMES_SQL = f"""
WITH s AS (SELECT *, epoch(evt_block_time) AS t FROM ({YIELD_MOMENTUM_SIGNAL_SQL}))
SELECT pool, quote_signal, count(*) AS signal_count, avg(earned) AS mean_forward_yield,
    avg(distance / tick_spacing) AS mean_forward_move
FROM (SELECT s.pool, s.t, s.quote_signal, coalesce(sum(f.yield_per_dollar), 0) AS earned,
          coalesce(max(abs(f.mid_tick - s.mid_tick)), 0) AS distance
      FROM s LEFT JOIN s f ON f.pool = s.pool AND f.t > s.t AND f.t <= s.t + 21600
      WHERE s.quote_signal IS NOT NULL GROUP BY 1, 2, 3)
JOIN {_SPACINGS} USING (pool) GROUP BY 1, 2"""

DECAYED_YIELD_AVERAGE_SQL = f"""
WITH b AS (SELECT *, epoch(evt_block_time) / 3600 AS h FROM ({FINITE_BUCKETS_SQL}))
SELECT b.pool, b.evt_block_time, b.yield_per_dollar,
    sum(e.yield_per_dollar * pow(0.5, (b.h - e.h) / 2)) / sum(pow(0.5, (b.h - e.h) / 2)) AS fast_yield,
    sum(e.yield_per_dollar * pow(0.5, (b.h - e.h) / 24)) / sum(pow(0.5, (b.h - e.h) / 24)) AS slow_yield
FROM b JOIN b e ON e.pool = b.pool AND e.h <= b.h GROUP BY 1, 2, 3"""

YIELD_SEASONALITY_SQL = f"""
SELECT pool, isodow({day()}) >= 6 AS is_weekend, hour(make_timestamp(epoch_us(evt_block_time)))::INT AS hour_of_day,
    count(*) AS bucket_count, avg(yield_per_dollar) AS mean_yield, median(yield_per_dollar) AS median_yield,
    sum(fee_usd) / nullif(sum(sum(fee_usd)) OVER (PARTITION BY pool), 0) AS fee_share
FROM ({FINITE_BUCKETS_SQL}) GROUP BY 1, 2, 3"""

YIELD_SPIKES_SQL = f"""
SELECT *, median(abs(yield_per_dollar - median_yield)) OVER (PARTITION BY pool) AS median_deviation,
    (yield_per_dollar - median_yield) / nullif(median_deviation, 0) AS score
FROM (SELECT pool, evt_block_time, fee_usd, reserves_usd, yield_per_dollar,
          median(yield_per_dollar) OVER (PARTITION BY pool) AS median_yield
      FROM ({FINITE_BUCKETS_SQL}) QUALIFY count(*) OVER (PARTITION BY pool) >= 20)
QUALIFY score > 10"""
