"""DuckDB reference query for the only ``summaries`` job with an exact result."""

from tickyield.plans.price_paths_sql import RANGED_SWAPS_SQL

APPROX_BUSIEST_RANGES_SQL = f"""
SELECT pool, low_tick, count(*) AS estimated_swaps, CAST(sum(count(*)) OVER () AS BIGINT) AS total_swaps
FROM ({RANGED_SWAPS_SQL}) GROUP BY 1, 2 QUALIFY estimated_swaps * 1000 >= total_swaps"""
