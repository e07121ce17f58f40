"""Helpers for building small source tables in tests. All addresses, symbols and values are synthetic."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickyield.schemas import SOURCES, Schema

START = datetime(2024, 3, 4, tzinfo=UTC)
DAY = START.date()

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(minutes: float = 0, days: int = 0) -> datetime:
    """Return the timestamp at the given offset from ``START``, which is a Monday."""
    return START + timedelta(days=days, minutes=minutes)


def swap(seq: int, time: datetime = START, pool: str = "0xf1", **changes) -> dict:
    """Build a swap row that by default pays a 0.03 token0 fee in a 0.3% pool and has no ingestion delay."""
    return {
        "evt_seq": seq,
        "contract_address": pool,
        "evt_block_time": time,
        "sender": "0x5e",
        "amount0": str(10**19),
        "amount1": str(-(10**19)),
        "liquidity": str(10**21),
        "tick": 30,
        "ingested_at": time,
        **changes,
    }


def pool(
    address: str,
    token0: str = "0xA",
    token1: str = "0xB",
    fee: int | None = 3000,
    tick_spacing: int | None = 60,
) -> dict:
    """Build a row for the pools table."""
    return dict(
        zip(SOURCES["pools"], (address, token0, token1, fee, tick_spacing, START))
    )


def token(address: str, symbol: str | None, decimals: int | None = 18) -> dict:
    """Build a row for the tokens table."""
    return dict(zip(SOURCES["tokens"], (address, symbol, decimals)))


def price(address: str, price_usd: float | None, day: date = DAY) -> dict:
    """Build a row for the prices table."""
    return dict(zip(SOURCES["prices"], (address, day, price_usd)))


def make_revision(
    revision_id: int,
    address: str,
    price_usd: float | None,
    revised_at: datetime,
    day: date = DAY,
) -> dict:
    """Build a row for the price revisions table."""
    return {
        **price(address, price_usd, day),
        "revision_id": revision_id,
        "revised_at": revised_at,
    }


def position(
    position_id: int,
    tick_lower: int,
    tick_upper: int,
    opened_at: datetime = START,
    closed_at: datetime | None = None,
) -> dict:
    """Build a position row with one tenth of the default :func:`swap` liquidity."""
    return dict(
        zip(
            SOURCES["positions"],
            (
                position_id,
                "0xD1",
                "0xF1",
                tick_lower,
                tick_upper,
                str(10**20),
                opened_at,
                closed_at,
            ),
        )
    )


# A single pool with tokens priced at 2 and 3 USD for two weeks.
DEFAULT_MARKET = {
    "pools": [pool("0xF1")],
    "tokens": [token("0xa", "AAA"), token("0xb", "BBB")],
    "prices": [
        price(a, usd, DAY + timedelta(days=n))
        for a, usd in (("0xa", 2.0), ("0xb", 3.0))
        for n in range(14)
    ],
}


def to_arrow(rows: list[dict], schema: Schema) -> pa.Table:
    """Convert rows to an Arrow table with the given schema, filling missing columns with null."""
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()])
    )


def create_df(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string such as 'pool string, tick int'."""
    schema = dict(column.split() for column in schema_ddl.split(","))
    return spark.createDataFrame(
        to_arrow([dict(zip(schema, row, strict=True)) for row in rows], schema)
    )


def write_source_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all source tables to a folder. Omitted tables use their ``DEFAULT_MARKET`` rows, if any, or are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SOURCES.items():
        pq.write_table(
            to_arrow({**DEFAULT_MARKET, **tables}.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as scalars for a single column. Timestamps are in UTC."""
    rows = [
        tuple(row.values())
        for row in df.select(*columns).orderBy(*columns).toArrow().to_pylist()
    ]
    return rows if len(columns) > 1 else [value for (value,) in rows]
