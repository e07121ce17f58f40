"""Generate a small synthetic market with frequent cases of every data quality issue the source tables allow.

All addresses, symbols and intentionally malformed CSV lines are synthetic test data.
"""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

from tests import tables

FIRST_DAY = datetime(2024, 3, 2, tzinfo=UTC)
NUM_DAYS = 12

SYMBOLS = [
    "KIVRO",
    "WVELM",
    "KIVRO",
    ' a,"b"/c ',
    "",
    "null",
    "币\n🌱",
    "kivro",
    "x" * 400,
    None,
    "A_B",
    "END\\",
]
BAD_INTEGERS = [None, "", "many", "1e18", " 5", "+5", "5\n", "1.0", "-", "٥"]
EDGE_CASE_AMOUNTS = [*BAD_INTEGERS, "0", "-0", "007", str(2**255 - 1), str(-(2**255))]
BAD_PRICES = [None, 0.0, math.nan, math.inf, -1.0, 5_000.0]

HEADER = "evt_block_time,pool,symbol0,symbol1,low_tick,top_tick,token0_reserve_usd,token1_reserve_usd,fee0_usd,fee1_usd"
TIMEZONE_SUFFIXES = [
    "",
    "Z",
    " UTC",
    "+0000",
    "+00:00",
    "+01:00",
    "-0330",
    ".250",
    ".123456789Z",
    " CET",
    "z",
    " ",
]
BAD_CELLS = [
    "",
    "null",
    "NaN",
    '""',
    "inf",
    "1e999",
    " 1",
    "1d",
    "-120.0",
    "1.5",
    "1.2E2",
    ".5",
    '"60"',
    "1e12",
]


def write_edge_case_market(folder: Path, seed: int = 1) -> str:
    """Write all source tables and return the folder path."""
    rng = Random(seed)
    pools = _generate_pools(rng)
    swaps = _generate_swaps(rng, len(pools))
    return tables.write_source_tables(
        folder,
        swaps=swaps,
        pools=pools,
        tokens=_generate_tokens(rng),
        prices=_generate_prices(rng),
        price_revisions=_generate_revisions(rng),
        positions=_generate_positions(rng, swaps),
        swap_exports=_generate_export_lines(rng),
        watchlist=[
            {"pool": _make_address(rng, "f", index)}
            for index in (0, 0, 1, 4, 5, 6, 7, 9, 10, 12, 99)
        ],
        stablecoins=[
            {"contract_address": _make_address(rng, "a", index)}
            for index in (3, 3, 7, 98)
        ],
    )


def _make_address(rng: Random, prefix_digit: str, index: int) -> str:
    digits = f"{prefix_digit * 36}{index:04x}"
    return f"0x{rng.choice([digits, digits.upper()])}"


def _maybe_edge_case(rng: Random, default, edge_cases: list, probability: float = 0.06):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_tokens(rng: Random) -> list[dict]:
    return [
        tables.token(
            _make_address(rng, "a", index),
            symbol,
            None if index == 10 else 18 - index % 2,
        )
        for index, symbol in enumerate(SYMBOLS)
    ]


def _generate_pools(rng: Random) -> list[dict]:
    pairs = [(0, 1), (0, 1), (0, 1), *((n, 1) for n in range(2, 13))]
    pairs += [(3, 4), (4, 5), (5, 6), (2, 2), (20, 21), (21, 22)]
    tiers = [(3000, 60), (500, 10), (100, 1), (10000, 200), (0, 10)]
    pool_specs = [(pair, tiers[index % len(tiers)]) for index, pair in enumerate(pairs)]
    pool_specs += [
        ((0, 1), tier) for tier in [(None, 60), (3000, 0), (3000, None), (-5, -10)]
    ]
    return [
        tables.pool(
            _make_address(rng, "f", index),
            *(_make_address(rng, "a", token_index) for token_index in pair),
            *tier,
        )
        | {"created_at": FIRST_DAY + timedelta(days=rng.choice([-30, -9, -9, 0, 10]))}
        for index, (pair, tier) in enumerate(pool_specs)
    ]


def _generate_swaps(rng: Random, pool_count: int) -> list[dict]:
    """Generate bursts of swaps with time gaps at and near block, slice, bucket and session boundaries."""
    event_ids = iter(rng.sample(range(-1_000, 100_000), 20_000))
    rows = []
    for _ in range(260):
        pool_index = _maybe_edge_case(
            rng, rng.randrange(pool_count + 1), [0, 0, 1, 2, 4], 0.5
        )
        event_time = FIRST_DAY + timedelta(
            days=rng.randrange(NUM_DAYS), minutes=rng.choice([0, 25, 600, 1_400])
        )
        tick = rng.randrange(-240, 241, 10)
        address = _make_address(rng, "f", pool_index)
        for _ in range(rng.randrange(1, 16)):
            event_time += timedelta(
                seconds=rng.choice(
                    [0, 0, 0, 0, 12, 0.000_001, 47.5, 300, 1_800, 1_800.000_001]
                )
            )
            tick += rng.choice([0, 0, 1, -1, 10, -10, 60, -60, 200, -330])
            amount = rng.choice([1, -1]) * rng.randrange(10**18, 10**21)
            delay_seconds = _maybe_edge_case(
                rng, 9, [-500, 7_200, 7_200.000_001, 90_000, 700_000], 0.15
            )
            row = tables.swap(
                next(event_ids),
                event_time,
                address,
                sender=_maybe_edge_case(
                    rng,
                    _make_address(rng, "c", rng.choice([0, 0, 0, 1, 1, *range(9)])),
                    [None],
                ),
                amount0=_maybe_edge_case(rng, str(amount), EDGE_CASE_AMOUNTS),
                amount1=_maybe_edge_case(
                    rng, str(-amount // 7), [*EDGE_CASE_AMOUNTS, str(amount)]
                ),
                liquidity=_maybe_edge_case(
                    rng,
                    str(rng.randrange(10**24, 10**25)),
                    [None, "0", "0", "-7", "x"],
                    0.12,
                ),
                tick=_maybe_edge_case(
                    rng, tick, [None] * 9 + [887_272, -887_272] * (pool_index in (0, 3))
                ),
                ingested_at=event_time + timedelta(seconds=delay_seconds),
            )
            rows += [row] * _maybe_edge_case(rng, 1, [2, 3])
    rng.shuffle(rows)
    return rows


def _price(
    rng: Random, token_index: int, day_offset: int, edge_case_probability: float
) -> dict:
    price_usd = _maybe_edge_case(
        rng, rng.uniform(1, 3), BAD_PRICES, edge_case_probability
    )
    return tables.price(
        _make_address(rng, "a", token_index),
        price_usd,
        FIRST_DAY.date() + timedelta(days=day_offset),
    )


def _generate_prices(rng: Random) -> list[dict]:
    price_keys = [
        (token_index, day)
        for token_index in range(14)
        for day in range(-2, NUM_DAYS)
        if token_index != 2 or day < 2
    ]
    return [
        _price(rng, token_index, day, 0.08)
        for token_index, day in price_keys
        if rng.random() > 0.06
    ]


def _generate_revisions(rng: Random) -> list[dict]:
    rows = [
        _price(rng, rng.randrange(4), rng.randrange(NUM_DAYS + 1), 0.4)
        | {
            "revision_id": revision_id,
            "revised_at": FIRST_DAY + timedelta(days=rng.randrange(4)),
        }
        for revision_id in rng.sample(range(1_000), 50)
    ]
    return rows + rows[:5]


def _generate_positions(rng: Random, swaps: list[dict]) -> list[dict]:
    rows = []
    for position_id, sampled_swap in enumerate(rng.sample(swaps, 150)):
        tick_lower = _maybe_edge_case(rng, rng.randrange(-360, 240, 60), [-887_272])
        opened_at = sampled_swap["evt_block_time"] + timedelta(
            days=_maybe_edge_case(rng, 0, [-20, -0.001, 0.3, 20], 0.4)
        )
        duration_seconds = rng.choice([None, None, 0, -60, 12, 1_800, 400_000])
        rows.append(
            {
                "position_id": position_id,
                "provider": _maybe_edge_case(
                    rng, _make_address(rng, "d", position_id % 7), [None]
                ),
                "pool": _maybe_edge_case(
                    rng, sampled_swap["contract_address"], [_make_address(rng, "f", 99)]
                ),
                "tick_lower": tick_lower,
                "tick_upper": _maybe_edge_case(
                    rng,
                    max(tick_lower, -360) + rng.choice([0, -60, 1, 60, 600]),
                    [887_272],
                ),
                "liquidity": _maybe_edge_case(
                    rng, str(rng.randrange(10**23)), [None, "0", "-4", "lots"], 0.15
                ),
                "opened_at": opened_at,
                "closed_at": (
                    None
                    if duration_seconds is None
                    else opened_at + timedelta(seconds=duration_seconds)
                ),
            }
        )
    return rows


def _generate_export_line(rng: Random, columns: list[str]) -> str:
    day = rng.choice([12, 12, 12, 29, 30])
    hour = rng.randrange(3)
    minute = rng.choice([10, 30])
    timestamp = f"2024-02-{day}{rng.choice(' T')}0{hour}:{minute}:00"
    cells = {
        "evt_block_time": timestamp + rng.choice(TIMEZONE_SUFFIXES),
        "pool": _maybe_edge_case(
            rng, _make_address(rng, "f", rng.randrange(2)), ["", "null"], 0.2
        ),
        "symbol0": rng.choice(["AAA", " AAA ", '"A,""x"""', "NaN", "币"]),
        "symbol1": rng.choice(["BBB", '"BBB"', ""]),
        "low_tick": _maybe_edge_case(rng, "-120", BAD_CELLS, 0.3),
        "top_tick": _maybe_edge_case(rng, "60", BAD_CELLS, 0.3),
    }
    default = rng.choice(["0", repr(rng.random())])
    line = ",".join(
        cells.get(column.strip('"'), _maybe_edge_case(rng, default, BAD_CELLS))
        for column in columns
    )
    return _maybe_edge_case(
        rng,
        line,
        ["", line + ",", line[:30], line + '"', '"' + line, '"a"b' + line, HEADER],
        0.12,
    )


def _generate_export_lines(rng: Random) -> list[dict]:
    columns = HEADER.split(",")
    headers = {
        "raw_data_plain.csv": columns,
        "raw_data again+100%.csv": columns,
        "raw_data_reversed é.csv": columns[::-1],
        "raw_data[extra]=1:2": [
            "",
            *(f'"{column}"' for column in columns),
            "fee0_usd",
            "note",
        ],
        "raw_data_short.csv": columns[:-1],
        "raw_data_broken.csv": [*columns, 'a"b'],
        "old_raw_data.csv": columns,
    }
    lines_by_file = {
        file_name: [
            ",".join(header),
            *(_generate_export_line(rng, header) for _ in range(70)),
        ]
        for file_name, header in headers.items()
    }
    lines_by_file["raw_data_header_only.csv"] = [HEADER]
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": line}
        for file_name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]
