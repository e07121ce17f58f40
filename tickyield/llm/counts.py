"""Count words or n-grams over a corpus, and sum a model's values for them per document.

Model size grows with the corpus. The most frequent entries are broadcast as sorted hash arrays, and the rest
are looked up with a join. This keeps hot keys out of the join, and results do not depend on the
broadcast threshold.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tickyield.functions.sql import agg_exprs
from tickyield.llm.arrays import (
    CHUNK_BYTES,
    CHUNK_ROWS,
    pack_byte_windows,
    chunks,
    pad_texts,
    get_parent_indices,
    run_start_mask,
    mix64,
    lookup_indices,
)
from tickyield.operators.joins import skewed_join
from tickyield.workspace import materialize

MAX_BROADCAST_KEYS = 2_000_000
MAX_GRAM_BYTES = 6

# Sentinel bytes for the start and end of a text. Neither occurs in UTF-8.
START, END = 0xFE, 0xFF

_USE_LEVEL = "floor(4 * log2(uses))"


class KeyOccurrences(NamedTuple):
    """Distinct 64-bit ``keys``, with the key's ``index`` and the text's ``row`` for each occurrence."""

    keys: np.ndarray
    index: np.ndarray
    row: np.ndarray


# Extracts the keys from a chunk of texts, yielding one or more batches of occurrences.
KeyExtractor = Callable[[pa.Array], Iterable[KeyOccurrences]]


def byte_grams(texts: pa.Array, width: int) -> Iterator[KeyOccurrences]:
    """Extract the ``width``-byte n-gram ending at each text byte and each end sentinel, packed in big-endian order."""
    data, offsets = pad_texts(texts, bytes([START]) * (width - 1), bytes([END]))
    row_bits = CHUNK_ROWS.bit_length()
    block_size = 2 * CHUNK_BYTES
    for start in range(0, len(data), block_size):
        ngrams = pack_byte_windows(data[start : start + block_size + width - 1], width)[
            :block_size
        ]
        packed = ngrams << row_bits | get_parent_indices(
            offsets.clip(start, start + block_size)
        )
        last_bytes = data[start + width - 1 : start + width - 1 + block_size]
        packed = np.sort(packed[: len(last_bytes)][last_bytes != START])
        ngrams = packed >> row_bits
        is_run_start = run_start_mask(ngrams)
        yield KeyOccurrences(
            ngrams[is_run_start],
            np.cumsum(is_run_start) - 1,
            packed & ((1 << row_bits) - 1),
        )


def count_keys(texts: DataFrame, find: KeyExtractor) -> DataFrame:
    """Count key occurrences in a DataFrame with ``text``, ``model`` (a numeric model ID) and ``training`` columns.

    Returns a materialized table of ``model``, ``key``, ``uses`` (in all texts) and ``count`` (in training texts).
    """
    counts_df = texts.select("model", "training", "text").mapInArrow(
        partial(_count_chunks, find=find), "model long, key long, uses long, count long"
    )
    return materialize(
        counts_df.groupBy("model", "key").agg(
            *agg_exprs(uses="sum(uses)", count="sum(count)")
        )
    )


def sum_values_per_document(
    texts: DataFrame, find: KeyExtractor, table: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Count key occurrences (``n_keys``) and sum their ``value_columns`` per ``doc_id`` and ``model``.

    ``table`` is the output of :func:`count_keys` for the same texts plus the value columns. It is read several times.
    """
    min_level, is_fully_broadcast = _find_broadcast_level(table)
    hot_keys = (
        table.filter(f"{_USE_LEVEL} >= {min_level}")
        .select("model", "key", *value_columns)
        .toArrow()
    )
    hashes = _hash_keys(hot_keys["model"].to_numpy(), hot_keys["key"].to_numpy())
    order = np.argsort(hashes)
    columns = {
        name: np.append(hot_keys[name].to_numpy()[order], 0.0) for name in value_columns
    }
    arrays = texts.sparkSession.sparkContext.broadcast((hashes[order], columns))
    sums_df = texts.select("doc_id", "model", "text").mapInArrow(
        partial(_sum_chunks, find=find, arrays=arrays),
        f"doc_id long, model long, n_keys long, rare array<long>, {', '.join(f'{name} double' for name in value_columns)}",
    )
    if is_fully_broadcast:
        return sums_df.drop("rare")
    sums_df = materialize(sums_df)
    rare_keys_df = sums_df.selectExpr(
        "doc_id", "0L AS n_keys", "model", "explode(rare) AS key"
    )
    rare_keys_df = skewed_join(
        rare_keys_df, table.filter(f"{_USE_LEVEL} < {min_level}"), ["model", "key"]
    )
    combined_df = sums_df.drop("rare").unionByName(
        rare_keys_df.select("doc_id", "model", "n_keys", *value_columns)
    )
    return combined_df.groupBy("doc_id", "model").agg(
        *agg_exprs(**{name: f"sum({name})" for name in ("n_keys", *value_columns)})
    )


def _find_broadcast_level(table: DataFrame) -> tuple[int, bool]:
    """Return the lowest frequency level at and above which keys fit in the broadcast, and whether all keys fit."""
    remaining_capacity = MAX_BROADCAST_KEYS
    level_counts = (
        table.selectExpr(f"{_USE_LEVEL} AS level").groupBy("level").count().collect()
    )
    for level, num_keys in sorted(level_counts, reverse=True):
        remaining_capacity -= num_keys
        if remaining_capacity < 0:
            return level + 1, False
    return 0, True


def _hash_keys(model_ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return mix64(mix64(model_ids) ^ keys.astype(np.uint64))


def _chunk_by_model(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks that each contain rows for a single model."""
    for batch in batches:
        model_ids = batch["model"].to_numpy()
        order = np.argsort(model_ids, kind="stable")
        groups = np.split(order, np.flatnonzero(run_start_mask(model_ids[order]))[1:])
        yield from chunks(
            batch if len(groups) == 1 else batch.take(row_indices)
            for row_indices in groups
        )


def _count_chunks(
    batches: Iterator[pa.RecordBatch], find: KeyExtractor
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunk_by_model(batches):
        is_training = chunk["training"].to_numpy(zero_copy_only=False)
        for keys, key_indices, row_indices in find(chunk["text"]):
            yield pa.record_batch(
                {
                    "model": np.full(len(keys), chunk["model"][0].as_py()),
                    "key": keys,
                    "uses": np.bincount(key_indices, minlength=len(keys)),
                    "count": np.bincount(
                        key_indices[is_training[row_indices]], minlength=len(keys)
                    ),
                }
            )


def _sum_chunks(
    batches: Iterator[pa.RecordBatch], find: KeyExtractor, arrays: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Sum the values found in the broadcast arrays per document, and collect unmatched keys in ``rare``."""
    hashes, columns = arrays.value
    for chunk in _chunk_by_model(batches):
        num_rows, model_id = len(chunk), chunk["model"].to_numpy()[:1]
        n_keys = np.zeros(num_rows, np.int64)
        sums = {name: np.zeros(num_rows) for name in columns}
        rare_keys, rare_rows = [], []
        for keys, key_indices, row_indices in find(chunk["text"]):
            broadcast_indices = lookup_indices(hashes, _hash_keys(model_id, keys))
            n_keys += np.bincount(row_indices, minlength=num_rows)
            for name, column in columns.items():
                sums[name] += np.bincount(
                    row_indices, column[broadcast_indices][key_indices], num_rows
                )
            unmatched_indices = np.flatnonzero((broadcast_indices < 0)[key_indices])
            rare_keys.append(keys[key_indices[unmatched_indices]])
            rare_rows.append(row_indices[unmatched_indices])
        all_rare_rows = np.concatenate(rare_rows)
        order = np.argsort(all_rare_rows, kind="stable")
        rare_key_lists = pa.ListArray.from_arrays(
            np.searchsorted(all_rare_rows[order], range(num_rows + 1)),
            np.concatenate(rare_keys)[order],
        )
        base_columns = {
            "doc_id": chunk["doc_id"],
            "model": chunk["model"],
            "n_keys": n_keys,
            "rare": rare_key_lists,
        }
        yield pa.record_batch(base_columns | sums)
