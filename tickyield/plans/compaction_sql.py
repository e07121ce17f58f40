"""DuckDB reference query for the ``compaction`` job."""

from tickyield.plans.core_sql import SWAP_METRICS_SQL, day

SWAP_TABLE_COMPACTION_SQL = f"""
SELECT pool, {day()} AS event_day, count(*) AS swap_count, count(DISTINCT evt_seq) AS event_count,
    count(DISTINCT {day("ingested_at")}) AS load_count, coalesce(sum(fee_usd), 0) AS fee_usd,
    avg(reserves_usd) AS reserves_usd
FROM ({SWAP_METRICS_SQL}) GROUP BY 1, 2"""
