"""Helpers for building small test corpora. All texts are synthetic."""

import re
import string
from collections.abc import Iterable
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ta", "ré", "vo", "an", "el"]

# Edge cases for code that assumes text contains words, is ASCII or is reasonably short.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two Words",
    "ÉCOLE école\u00a0no\u2003break \u3000 x\u0085 y 日本語 🙂🙂 e\u0301 \u0301a",
    "nul\x00inside \x1f and ΟΔΟΣ İ it's  12,5 <|endoftext|> end ",
    "line\nline\n\n \nline\r\nline",
    "again and again and again and again",
    "x" * 5_000,
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` words in sentences of 3 to 12 words, with a skewed word frequency distribution."""
    rng, words = Random(seed), []
    while len(words) < n_words:
        ranks = (int(10 ** (4 * rng.random())) for _ in range(rng.randint(3, 12)))
        sentence = [
            "".join(SYLLABLES[int(digit)] for digit in str(rank)) for rank in ranks
        ]
        words += (" ".join(sentence).capitalize() + ".").split()
    return " ".join(words[:n_words]).rstrip(".") + "."


def split_on_whitespace(text: str | None, lower: bool = True) -> list[str]:
    """Split text on ASCII whitespace, lowercasing A-Z by default."""
    case_map = (
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(case_map))


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    n_partitions: int = 3,
    **columns: list,
) -> DataFrame:
    """Create a documents DataFrame with sequential ids from 0, shuffled across partitions."""
    texts = list(texts)
    default_columns = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(["en"] * len(texts), pa.string()),
        "source": pa.array(["web"] * len(texts), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(default_columns | columns)).repartition(
        n_partitions
    )


def collect_records(df: DataFrame, *sort_cols: str) -> list[dict]:
    """Collect rows as dicts, sorted by ``sort_cols`` (``doc_id`` by default)."""
    return (
        df.toArrow()
        .sort_by([(name, "ascending") for name in sort_cols or ["doc_id"]])
        .to_pylist()
    )


def column(df: DataFrame, name: str) -> list:
    """Collect the values of one column, sorted by ``doc_id``."""
    return [row[name] for row in collect_records(df)]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    """Decode token ids from little-endian uint32 bytes."""
    return np.frombuffer(packed_ids, "<u4").tolist()
