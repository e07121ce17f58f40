"""DuckDB reference queries over the source tables for the ``core``, ``dashboard`` and ``refresh`` jobs.

The ``*_sql`` modules define each job's expected output and are not designed to scale. Tests compare the jobs
against them.
"""


def parse_integer_sql(text: str, pattern: str = "-?[0-9]+") -> str:
    """Return SQL that parses an integer string as a double, or null if it is malformed."""
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN CAST({text} AS DOUBLE) END"


def day(timestamp: str = "evt_block_time") -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def bucket(timestamp: str = "evt_block_time", seconds: int | str = 1800) -> str:
    """Return SQL that floors a timestamp to the start of its UTC time bucket."""
    return f"to_timestamp(floor(epoch({timestamp}) / ({seconds})) * ({seconds}))"


def root(tick: str) -> str:
    """Return SQL for the square root of a tick's price."""
    return f"pow(1.0001::DOUBLE, ({tick}) / 2)"


def low_tick(tick: str = "tick", strictly_below: str = "true") -> str:
    """Return SQL for the lower bound of a tick's range."""
    adjusted_tick = f"({tick} - CAST({strictly_below} AND {tick} < 0 AS INT))"
    return f"CASE WHEN tick_spacing > 0 THEN CAST(floor({adjusted_tick} / tick_spacing) * tick_spacing AS INT) END"


def valued_swaps_sql(
    swaps: str = "swaps", prices: str = "prices", strictly_below: str = "true"
) -> str:
    """Return a query that computes all per-swap metrics from the given swaps and prices."""
    sqrt_price = root("tick")
    sqrt_lower = root("low_tick")
    sqrt_upper = root("top_tick")
    return f"""
    WITH described AS MATERIALIZED (
        SELECT evt_seq, evt_block_time, ingested_at, lower(p.pool) AS pool, lower(sender) AS sender,
            lower(p.token0) AS token0, lower(p.token1) AS token1, t0.symbol AS symbol0, t1.symbol AS symbol1,
            t0.decimals AS decimals0, t1.decimals AS decimals1, fee, tick_spacing,
            {parse_integer_sql("s.amount0")} AS amount0, {parse_integer_sql("s.amount1")} AS amount1,
            {parse_integer_sql("s.liquidity")} AS liquidity, tick, {low_tick("tick", strictly_below)} AS low_tick
        FROM {swaps} s
        JOIN pools p ON lower(p.pool) = lower(s.contract_address)
        JOIN tokens t0 ON lower(t0.contract_address) = lower(p.token0) AND t0.decimals IS NOT NULL
        JOIN tokens t1 ON lower(t1.contract_address) = lower(p.token1) AND t1.decimals IS NOT NULL)
    SELECT * EXCLUDE (p0, p1), low_tick + tick_spacing AS top_tick, pow(1.0001::DOUBLE, tick) AS price,
        liquidity * ({sqrt_upper} - {sqrt_price}) / ({sqrt_upper} * {sqrt_price}) / pow(10, decimals0) AS token0_reserve,
        liquidity * ({sqrt_price} - {sqrt_lower}) / pow(10, decimals1) AS token1_reserve,
        CASE WHEN amount0 > 0 THEN amount0 * fee / 1e6 / pow(10, decimals0) ELSE 0 END AS fee0,
        CASE WHEN amount1 > 0 THEN amount1 * fee / 1e6 / pow(10, decimals1) ELSE 0 END AS fee1,
        p0 AS token0_price, p1 AS token1_price,
        token0_reserve * p0 AS token0_reserve_usd, token1_reserve * p1 AS token1_reserve_usd,
        CASE WHEN amount0 > 0 THEN fee0 * p0 ELSE 0 END AS fee0_usd,
        CASE WHEN amount1 > 0 THEN fee1 * p1 ELSE 0 END AS fee1_usd,
        fee0_usd + fee1_usd AS fee_usd, token0_reserve_usd + token1_reserve_usd AS reserves_usd,
        fee_usd / nullif(reserves_usd, 0) AS yield_per_dollar
    FROM (
        SELECT d.*, CASE WHEN isfinite(q0.price) THEN q0.price END AS p0,
            CASE WHEN isfinite(q1.price) THEN q1.price END AS p1
        FROM described d
        LEFT JOIN {prices} q0 ON lower(q0.contract_address) = token0 AND q0.price_day = {day()}
        LEFT JOIN {prices} q1 ON lower(q1.contract_address) = token1 AND q1.price_day = {day()})"""


def buckets_sql(
    metrics_sql: str, extra_aggregates: str = "", bucket_start: str = bucket()
) -> str:
    """Return a query that aggregates valued swaps into buckets with any ``extra_aggregates``.

    Buckets with a null in any column are dropped.
    """
    return f"""
    SELECT * FROM (
        SELECT bucket_start AS evt_block_time, symbol0, symbol1, pool, {BUCKET_AGGREGATES} {extra_aggregates}
        FROM (SELECT *, {bucket_start} AS bucket_start FROM ({metrics_sql})) GROUP BY bucket_start, symbol0, symbol1, pool)
    WHERE COLUMNS(*) IS NOT NULL"""


BUCKET_AGGREGATES = """
    coalesce(sum(fee_usd), 0) AS fee_usd, avg(reserves_usd) AS reserves_usd,
    min(low_tick) AS low_tick, max(top_tick) AS top_tick,
    CASE WHEN avg(reserves_usd) <> 0 THEN coalesce(sum(fee_usd), 0) / avg(reserves_usd)
         WHEN avg(reserves_usd) = 0 AND sum(fee_usd) > 0 THEN 'inf'::DOUBLE END AS yield_per_dollar"""

CHAIN_ORDER_WINDOW = "PARTITION BY pool ORDER BY evt_block_time, evt_seq"
IS_ON_TIME = "epoch_us(ingested_at) - epoch_us(evt_block_time) <= 7200000000"
PAIR = "symbol0 || '_' || symbol1"

SWAP_METRICS_SQL = valued_swaps_sql()

DISTINCT_SWAP_METRICS_SQL = valued_swaps_sql("(SELECT DISTINCT * FROM swaps)")

BUCKET_YIELD_SQL = buckets_sql(SWAP_METRICS_SQL)

FINITE_BUCKETS_SQL = (
    f"SELECT * FROM ({BUCKET_YIELD_SQL}) WHERE isfinite(yield_per_dollar)"
)

LATEST_SNAPSHOT_SQL = f"""
SELECT {PAIR} AS pair, * FROM ({BUCKET_YIELD_SQL})
QUALIFY evt_block_time = max(evt_block_time) OVER (PARTITION BY pool)"""

PAIR_BUCKET_SERIES_SQL = f"""
SELECT row_number() OVER (PARTITION BY pool ORDER BY evt_block_time) AS point_no, *
FROM ({BUCKET_YIELD_SQL}) WHERE {PAIR} = 'KIVRO_WVELM'"""

PAIR_SWAP_SERIES_SQL = f"""
SELECT row_number() OVER ({CHAIN_ORDER_WINDOW}) AS point_no, * FROM ({SWAP_METRICS_SQL}) WHERE {PAIR} = 'KIVRO_WVELM'"""

YIELD_REFRESH_RUN_SQL = f"""
SELECT stage, {day()} AS event_day, count(*) AS row_count, count(DISTINCT pool) AS pool_count,
    coalesce(sum(fee_usd), 0) AS fee_usd
FROM (SELECT 'swaps' AS stage, pool, evt_block_time, fee_usd FROM ({SWAP_METRICS_SQL})
      UNION ALL SELECT 'buckets', pool, evt_block_time, fee_usd FROM ({BUCKET_YIELD_SQL})
      UNION ALL SELECT 'latest', pool, evt_block_time, fee_usd FROM ({LATEST_SNAPSHOT_SQL}))
GROUP BY 1, 2"""
