"""DuckDB SQL reference queries for the ``exports`` jobs."""

from tickyield.plans.core_sql import (
    BUCKET_AGGREGATES,
    BUCKET_YIELD_SQL,
    PAIR,
    SWAP_METRICS_SQL,
    bucket,
)

_LABELS = ("pool", "symbol0", "symbol1")
_TICKS = ("low_tick", "top_tick")
_DOLLARS = ("token0_reserve_usd", "token1_reserve_usd", "fee0_usd", "fee1_usd")


def _cell(name: str) -> str:
    return f"nullif(nullif(nullif(l.cells[list_position(h.cells, '{name}')], ''), 'null'), 'NaN')"


def _number(name: str) -> str:
    value = f"TRY_CAST({_cell(name)} AS DOUBLE)"
    decimal_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({_cell(name)}, '{decimal_pattern}') AND isfinite({value}) THEN {value} END"


def _tick(name: str) -> str:
    return f"CASE WHEN {_number(name)} = floor({_number(name)}) THEN TRY_CAST({_number(name)} AS INT) END"


WATCHLIST_SWAP_EXPORT_SQL = f"""
SELECT *, pow(1.0001::DOUBLE, low_tick) AS low_tick_price, pow(1.0001::DOUBLE, top_tick) AS top_tick_price,
    sqrt(price) AS sqrt_price, sqrt(low_tick_price) AS sqrt_low_tick_price,
    sqrt(top_tick_price) AS sqrt_top_tick_price, fee / 1e6 AS fee_fraction,
    {bucket(seconds=86400)} AS evt_block_time_day
FROM ({SWAP_METRICS_SQL}) WHERE pool IN (SELECT lower(pool) FROM watchlist)"""

EXPORT_FILE_IMPORT_SQL = rf"""
WITH split AS (
    SELECT file_name, line_no,
        [CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
         FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS cells
    FROM swap_exports
    WHERE starts_with(file_name, 'raw_data') AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')),
typed AS (
    SELECT file_name, l.line_no, {_cell("evt_block_time")} AS time_text, lower({_cell("pool")}) AS pool,
        {_cell("symbol0")} AS symbol0, {_cell("symbol1")} AS symbol1,
        {", ".join(f"{_tick(name)} AS {name}" for name in _TICKS)},
        {", ".join(f"{_number(name)} AS {name}" for name in _DOLLARS)}
    FROM split l JOIN split h USING (file_name)
    WHERE h.line_no = 1 AND l.line_no > 1 AND len(l.cells) = len(h.cells)
        AND list_has_all(h.cells, {["evt_block_time", *_LABELS, *_TICKS, *_DOLLARS]}))
SELECT file_name, line_no,
    TRY_CAST(regexp_replace(time_text, '(:\d\d:\d\d(\.\d+)?)(Z| UTC)?$', '\1+00:00') AS TIMESTAMPTZ) AS evt_block_time,
    * EXCLUDE (file_name, line_no, time_text),
    fee0_usd + fee1_usd AS fee_usd, token0_reserve_usd + token1_reserve_usd AS reserves_usd
FROM typed
WHERE regexp_full_match(time_text, '\d{{4}}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z| UTC|[+-]\d\d:?\d\d)?')
    AND evt_block_time IS NOT NULL"""

EXPORT_FILE_BUCKETS_SQL = f"""
SELECT file_name, first({PAIR}) OVER (PARTITION BY file_name ORDER BY evt_block_time) AS pair, * EXCLUDE (file_name)
FROM (
    SELECT file_name, {bucket("i.evt_block_time")} AS evt_block_time,
        any_value(symbol0 ORDER BY i.evt_block_time DESC, line_no DESC) AS symbol0,
        any_value(symbol1 ORDER BY i.evt_block_time DESC, line_no DESC) AS symbol1,
        any_value(pool ORDER BY i.evt_block_time DESC, line_no DESC) AS pool, {BUCKET_AGGREGATES}
    FROM ({EXPORT_FILE_IMPORT_SQL}) i GROUP BY 1, 2)
WHERE COLUMNS(*) IS NOT NULL"""

BUCKET_CSV_PUBLISH_SQL = f"SELECT {PAIR} AS pair, * FROM ({BUCKET_YIELD_SQL})"

BUCKET_HISTORY_UNION_SQL = f"""
SELECT 'export' AS origin, * FROM ({EXPORT_FILE_BUCKETS_SQL})
UNION ALL SELECT 'current', NULL, NULL, * FROM ({BUCKET_YIELD_SQL})"""
