"""DuckDB SQL reference query for the ``pages`` job."""

from tickyield.plans.core_sql import (
    BUCKET_YIELD_SQL,
    LATEST_SNAPSHOT_SQL,
    PAIR,
    SWAP_METRICS_SQL,
)

STORED_DASHBOARD_PAGES_SQL = f"""
SELECT page, {PAIR} AS pair, pool,
    row_number() OVER (PARTITION BY page, pool ORDER BY evt_block_time, evt_seq) AS point_no,
    evt_block_time, evt_seq, symbol0, symbol1, fee_usd, reserves_usd, low_tick, top_tick, yield_per_dollar
FROM (SELECT 'swap' AS page, * FROM ({SWAP_METRICS_SQL})
      UNION ALL BY NAME SELECT 'aggregated' AS page, * FROM ({BUCKET_YIELD_SQL})
      UNION ALL BY NAME SELECT 'latest' AS page, * EXCLUDE (pair) FROM ({LATEST_SNAPSHOT_SQL}))
WHERE {PAIR} IN ('KIVRO_WVELM', 'TALMU_WVELM', 'NERZA_WVELM')"""
