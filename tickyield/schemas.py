"""Schemas of the source and published tables."""

from collections.abc import Mapping

Schema = Mapping[str, str]

SOURCES: dict[str, Schema] = {
    "swaps": {
        "evt_seq": "bigint",
        "contract_address": "string",
        "evt_block_time": "timestamp",
        "sender": "string",
        "amount0": "string",
        "amount1": "string",
        "liquidity": "string",
        "tick": "int",
        "ingested_at": "timestamp",
    },
    "pools": {
        "pool": "string",
        "token0": "string",
        "token1": "string",
        "fee": "int",
        "tick_spacing": "int",
        "created_at": "timestamp",
    },
    "tokens": {"contract_address": "string", "symbol": "string", "decimals": "int"},
    "prices": {"contract_address": "string", "price_day": "date", "price": "double"},
    "price_revisions": {
        "contract_address": "string",
        "price_day": "date",
        "price": "double",
        "revision_id": "bigint",
        "revised_at": "timestamp",
    },
    "positions": {
        "position_id": "bigint",
        "provider": "string",
        "pool": "string",
        "tick_lower": "int",
        "tick_upper": "int",
        "liquidity": "string",
        "opened_at": "timestamp",
        "closed_at": "timestamp",
    },
    "swap_exports": {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    "watchlist": {"pool": "string"},
    "stablecoins": {"contract_address": "string"},
}

# Not required for swap valuation or aggregation, but jobs that order or deduplicate swaps need them.
OPTIONAL_COLUMNS = frozenset({"evt_seq", "sender", "ingested_at", "created_at"})

# Integers of up to 256 bits. They are handled as strings, but a source may store them as numeric types.
WIDE_INTEGER_COLUMNS = frozenset({"amount0", "amount1", "liquidity"})

# Alternative column names used by decoded on-chain tables.
COLUMN_ALIASES = {"tick_spacing": "tickSpacing", "price_day": "day"}

SWAP_METRICS: Schema = {
    "evt_seq": "bigint",
    "evt_block_time": "timestamp",
    "ingested_at": "timestamp",
    **dict.fromkeys(
        ["pool", "sender", "token0", "token1", "symbol0", "symbol1"], "string"
    ),
    **dict.fromkeys(["decimals0", "decimals1", "fee", "tick_spacing"], "int"),
    **dict.fromkeys(["amount0", "amount1", "liquidity"], "double"),
    **dict.fromkeys(["tick", "low_tick", "top_tick"], "int"),
    **dict.fromkeys(
        ["price", "token0_reserve", "token1_reserve", "fee0", "fee1"], "double"
    ),
    **dict.fromkeys(
        ["token0_price", "token1_price", "token0_reserve_usd", "token1_reserve_usd"],
        "double",
    ),
    **dict.fromkeys(
        ["fee0_usd", "fee1_usd", "fee_usd", "reserves_usd", "yield_per_dollar"],
        "double",
    ),
}

BUCKETS: Schema = {
    "evt_block_time": "timestamp",
    "symbol0": "string",
    "symbol1": "string",
    "pool": "string",
    "fee_usd": "double",
    "reserves_usd": "double",
    "low_tick": "int",
    "top_tick": "int",
    "yield_per_dollar": "double",
}

SNAPSHOT: Schema = {"pair": "string", **BUCKETS}


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
