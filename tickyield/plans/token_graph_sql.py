"""DuckDB reference queries for the ``token_graph`` jobs."""

from tickyield.plans.core_sql import DISTINCT_SWAP_METRICS_SQL, day

_STABLE = "(SELECT lower(contract_address) FROM stablecoins)"

TOKEN_COMPONENTS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT lower(token0) AS token, lower(token1) AS neighbour FROM pools
    UNION ALL SELECT lower(token1), lower(token0) FROM pools),
reached AS (
    SELECT token, token AS origin FROM links
    UNION SELECT neighbour, origin FROM reached JOIN links USING (token) WHERE origin < neighbour),
labels AS (SELECT token, min(origin) AS component FROM reached GROUP BY token)
SELECT * FROM labels JOIN (
    SELECT component, count(DISTINCT token) AS token_count, count(*) // 2 AS pool_count,
        bool_or(token IN {_STABLE}) AS has_stablecoin
    FROM labels JOIN links USING (token) GROUP BY component) USING (component)"""

TOKEN_PRICE_PROPAGATION_SQL = f"""
WITH RECURSIVE closes AS MATERIALIZED (
    SELECT pool, token0, token1, {day()} AS event_day, count(*) AS trades,
        last(pow(1.0001::DOUBLE, tick) * pow(10, decimals0 - decimals1) ORDER BY evt_block_time, evt_seq) AS rate
    FROM ({DISTINCT_SWAP_METRICS_SQL}) WHERE tick IS NOT NULL AND liquidity > 0 GROUP BY 1, 2, 3, 4),
links AS MATERIALIZED (
    SELECT token0 AS token, token1 AS neighbour, event_day, pool, trades, rate FROM closes
    UNION ALL SELECT token1, token0, event_day, pool, trades, 1 / rate FROM closes),
priced(token, event_day, hops, via_pool, price_usd) USING KEY (token, event_day) AS (
    SELECT DISTINCT token, event_day, 0, NULL::VARCHAR, 1::DOUBLE FROM links WHERE token IN {_STABLE}
    UNION ALL
    SELECT l.token, l.event_day, min(p.hops) + 1, first(l.pool ORDER BY trades DESC, l.pool),
        first(rate * p.price_usd ORDER BY trades DESC, l.pool)
    FROM priced p JOIN links l ON l.neighbour = p.token AND l.event_day = p.event_day
    ANTI JOIN recurring.priced done ON done.token = l.token AND done.event_day = l.event_day
    GROUP BY 1, 2)
SELECT * FROM priced"""

CHEAPEST_EXIT_ROUTES_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([lower(token0), lower(token1)]) AS token, unnest([lower(token1), lower(token0)]) AS neighbour,
        lower(p.pool) AS pool, fee
    FROM pools p WHERE fee >= 0 AND lower(p.pool) IN (SELECT lower(contract_address) FROM swaps)),
best(token, route) USING KEY (token) AS (
    SELECT DISTINCT token, {{total_fee: 0::BIGINT, hops: 0, first_pool: NULL::VARCHAR}}
    FROM links WHERE token IN {_STABLE}
    UNION ALL
    SELECT token, offer
    FROM (SELECT l.token, min({{total_fee: route.total_fee + fee, hops: route.hops + 1, first_pool: pool}}) AS offer
          FROM best b JOIN links l ON l.neighbour = b.token GROUP BY l.token)
    LEFT JOIN recurring.best USING (token) WHERE route IS NULL OR offer < route)
SELECT token, route.* FROM best"""
