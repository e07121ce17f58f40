"""DuckDB SQL reference queries for the ``maintenance`` jobs."""

from tickyield.plans.core_sql import (
    BUCKET_YIELD_SQL,
    IS_ON_TIME,
    SWAP_METRICS_SQL,
    buckets_sql,
    day,
    parse_integer_sql,
    valued_swaps_sql,
)

SWAP_INGEST_VALIDATION_SQL = f"""
SELECT evt_seq, lower(contract_address) AS pool, evt_block_time, copies,
    CASE WHEN {parse_integer_sql("amount0")} + {parse_integer_sql("amount1")} + {parse_integer_sql("liquidity", "[0-9]+")} IS NULL THEN 'bad_number'
         WHEN tick IS NULL OR abs(tick) > 887272 THEN 'bad_tick'
         WHEN sign({parse_integer_sql("amount0")}) * sign({parse_integer_sql("amount1")}) = 1 THEN 'same_sign'
         WHEN lower(contract_address) NOT IN (SELECT lower(p.pool) FROM pools p) THEN 'unknown_pool'
         ELSE 'accepted' END AS verdict
FROM (SELECT *, count(*) AS copies FROM swaps GROUP BY ALL)"""

BUCKET_INCREMENTAL_UPSERT_SQL = buckets_sql(
    f"SELECT *, CAST(date_trunc('week', {day('ingested_at')}) AS DATE) AS week FROM ({SWAP_METRICS_SQL})",
    ", count(*) AS swap_count, count(DISTINCT week) AS load_count, max(week) AS last_load",
)

SWAP_METRICS_BACKFILL_SQL = f"""
SELECT pool, {day()} AS event_day, count(*) AS swap_count, count(*) FILTER (NOT {IS_ON_TIME}) AS added_swaps,
    coalesce(sum(fee_usd), 0) AS fee_usd
FROM ({SWAP_METRICS_SQL}) WHERE {IS_ON_TIME} OR {day()} BETWEEN '2024-02-26' AND '2024-03-10'
GROUP BY 1, 2"""

PRICE_REVISION_MERGE_SQL = """
WITH winners AS (
    SELECT lower(r.contract_address) AS contract_address, price_day, price, revision_id, revised_at
    FROM price_revisions r
    QUALIFY row_number() OVER (PARTITION BY lower(r.contract_address), price_day
                               ORDER BY revised_at DESC, revision_id DESC) = 1)
SELECT * FROM winners WHERE price IS NOT NULL
UNION ALL
SELECT lower(p.contract_address), p.price_day, p.price, NULL, NULL
FROM prices p ANTI JOIN winners w ON w.contract_address = lower(p.contract_address) AND w.price_day = p.price_day"""

BUCKET_RESTATEMENT_SQL = f"""
WITH revised AS ({PRICE_REVISION_MERGE_SQL}),
changed AS (
    SELECT token, price_day
    FROM (SELECT lower(contract_address) AS token, price_day, price FROM prices WHERE isfinite(price)) a
    FULL JOIN (SELECT contract_address AS token, price_day, price FROM revised WHERE isfinite(price)) b
        USING (token, price_day)
    WHERE a.price IS DISTINCT FROM b.price),
compared AS (
    SELECT pool, evt_block_time,
        CASE WHEN o.fee_usd IS NULL THEN 'added' WHEN n.fee_usd IS NULL THEN 'removed'
             ELSE 'updated' END AS change_kind,
        o.fee_usd AS old_fee_usd, n.fee_usd AS new_fee_usd,
        o.reserves_usd AS old_reserves_usd, n.reserves_usd AS new_reserves_usd,
        o.yield_per_dollar AS old_yield, n.yield_per_dollar AS new_yield
    FROM ({BUCKET_YIELD_SQL}) o FULL JOIN ({buckets_sql(valued_swaps_sql(prices="revised"))}) n USING (pool, evt_block_time))
SELECT * FROM compared b
WHERE EXISTS (SELECT 1 FROM pools p JOIN changed c ON c.token IN (lower(p.token0), lower(p.token1))
              WHERE lower(p.pool) = b.pool AND c.price_day = {day("b.evt_block_time")})"""
