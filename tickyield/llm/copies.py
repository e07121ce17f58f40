"""Select one representative document per group of near-duplicates for model training.

A text duplicated a thousand times should count as a single observation. Duplicates are detected with a few MinHash keys
over word shingles; minor edits rarely change all of them. This approximation is sufficient for weighting training data,
but is never used to remove documents from a corpus.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from tickyield.functions.sql import agg_exprs
from tickyield.llm.arrays import (
    LOWERCASE_TRANSLATION,
    chunks,
    get_parent_indices,
    mix64,
    split_words,
)

SHINGLE_WORDS = 5

# Each key combines two MinHash values. Texts with 0.9 Jaccard similarity have a 1 in 750 chance of sharing no key.
NUM_DEDUP_KEYS = 4


def deduplicate_by_rank(texts_df: DataFrame, ranks_df: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``rank`` of documents that rank first among their duplicates and near-duplicates.

    ``ranks_df`` assigns a ``rank`` to some documents. The highest rank wins, unranked documents sort last, and ties
    go to the lowest ID. Texts without words are duplicates of each other. Only keys are shuffled, and large groups
    are partially aggregated before the shuffle.
    """
    keys_df = texts_df.select("doc_id", "text").mapInArrow(
        _compute_key_batches, "doc_id long, keys array<long>"
    )
    return (
        keys_df.join(ranks_df, "doc_id", "left")
        .selectExpr("doc_id", "rank", "explode(keys) AS key")
        .groupBy("key")
        .agg(*agg_exprs(first="max(struct(rank, ~doc_id AS earliness, doc_id))"))
        .groupBy("first.doc_id", "first.rank")
        .count()
        .filter(f"count = {NUM_DEDUP_KEYS}")
        .drop("count")
    )


def compute_dedup_keys(texts: pa.Array) -> np.ndarray:
    """Compute a row of ``NUM_DEDUP_KEYS`` MinHash keys per text. Shingles are truncated at the end of the text."""
    words = split_words(texts, LOWERCASE_TRANSLATION)
    word_ids, vocabulary = words.numbered()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)), np.uint64
    )[word_ids]
    remaining_words = words.offsets[get_parent_indices(words.offsets) + 1] - np.arange(
        len(word_hashes)
    )
    shingle_hashes = np.zeros_like(word_hashes)
    for shift in range(SHINGLE_WORDS):
        shingle_hashes = mix64(
            shingle_hashes + np.roll(word_hashes, -shift) * (shift < remaining_words)
        )
    has_words = np.diff(words.offsets) > 0
    minhashes = np.zeros((2 * NUM_DEDUP_KEYS, len(texts)), np.uint64)
    for minhash_row in minhashes:
        shingle_hashes = mix64(shingle_hashes)
        minhash_row[has_words] = np.minimum.reduceat(
            shingle_hashes, words.offsets[:-1][has_words]
        )
    return (
        mix64(minhashes[:NUM_DEDUP_KEYS].T + np.arange(NUM_DEDUP_KEYS, dtype=np.uint64))
        + minhashes[NUM_DEDUP_KEYS:].T
    ).view(np.int64)


def _compute_key_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        keys = pa.ListArray.from_arrays(
            NUM_DEDUP_KEYS * np.arange(len(chunk) + 1),
            compute_dedup_keys(chunk["text"]).ravel(),
        )
        yield pa.record_batch({"doc_id": chunk["doc_id"], "keys": keys})
