"""Packing tokenized documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

The algorithm is online: each piece is placed to minimize the sum of squared counts of open sequences per fill
level. This keeps a few sequences open at every level, so that later pieces can fit exactly.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickyield.functions.sql import agg_exprs, column_exprs
from tickyield.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_parent_indices,
    ranges,
)
from tickyield.llm.corpus import select_document_texts
from tickyield.llm.tokenizer import ID_TYPE, DocumentEncoder
from tickyield.session import get_shuffle_partitions

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


class SumOfSquaresPacker:
    """Online bin packer. ``open_at[level]`` counts the partially filled sequences that hold ``level`` tokens."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open_at = np.zeros(capacity + 1, np.int64)
        self.n_sequences = 0
        self._waiting: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence index and the piece's offset within it."""
        level = self._best_level(length)
        if level:
            sequence_index = self._waiting[level].pop()
            self.open_at[level] -= 1
        else:
            sequence_index = self.n_sequences
            self.n_sequences += 1
        if level + length < self.capacity:
            self._waiting[level + length].append(sequence_index)
            self.open_at[level + length] += 1
        return sequence_index, level

    def _best_level(self, length: int) -> int:
        """Return the fill level that minimizes the sum of squares (highest on ties). Level 0 opens a new sequence."""
        levels = np.append(
            np.flatnonzero(self.open_at[: self.capacity - length + 1])[::-1], 0
        )
        removal_delta = np.where(levels > 0, 1 - 2 * self.open_at[levels], 0)
        insertion_delta = np.where(
            levels + length < self.capacity, 1 + 2 * self.open_at[levels + length], 0
        )
        return int(levels[np.argmin(removal_delta + insertion_delta)])


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    lane_documents: int = 8192,
) -> DataFrame:
    """Tokenize documents and pack all token ids into sequences of at most ``capacity`` tokens.

    Only documents longer than a sequence are split, into full sequences plus a remainder. An empty text yields one
    piece containing only ``end_id``. Documents are hashed by id into buckets (lanes) of about ``lane_documents``.
    Each lane is packed independently in id order, so the result does not depend on partitioning or task retries.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``ids`` (little-endian 32-bit integers), ``sequence_id`` (unique but not consecutive) and ``offset``.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    texts = select_document_texts(docs)
    lanes = max(1, ceil(texts.count() / lane_documents))
    encoder = DocumentEncoder(docs.sparkSession, tokenizer_path, end_id)
    return (
        texts.mapInArrow(
            partial(_split_into_pieces, encoder=encoder, capacity=capacity),
            _PIECES_SCHEMA,
        )
        .withColumns(column_exprs(lane=f"int(pmod(xxhash64(doc_id), {lanes}))"))
        .repartitionById(min(lanes, get_shuffle_partitions(docs.sparkSession)), "lane")
        .sortWithinPartitions("lane", "doc_id", "start")
        .mapInArrow(
            partial(_assign_pieces_to_sequences, lanes=lanes, capacity=capacity),
            f"{_PIECES_SCHEMA}, sequence_id long, offset long",
        )
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate packed pieces into one row per training sequence.

    Returns ``sequence_id``, ``ids`` padded to ``capacity``, ``n_tokens`` before padding, and the ``doc_ids`` and
    ``offsets`` of its pieces, which are used to build attention masks.
    """
    pad_hex = np.array(pad_id, ID_TYPE).tobytes().hex()
    return (
        pieces.groupBy("sequence_id")
        .agg(
            *agg_exprs(
                parts="array_sort(collect_list(struct(offset, doc_id, ids)))",
                n_tokens="sum(length)",
            )
        )
        .selectExpr(
            "sequence_id",
            "concat(aggregate(parts.ids, X'', (earlier, more) -> concat(earlier, more)),"
            f" unhex(repeat('{pad_hex}', int({capacity} - n_tokens)))) AS ids",
            "n_tokens",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], encoder: DocumentEncoder, capacity: int
) -> Iterator[pa.RecordBatch]:
    for chunk, ids, offsets in encoder.encode(batches):
        doc_tokens = np.diff(offsets)
        n_pieces = -(-doc_tokens // capacity)
        doc_indices = get_parent_indices(lengths_to_offsets(n_pieces))
        starts = capacity * ranges(np.zeros_like(n_pieces), n_pieces)
        lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
            }
        )


def _assign_pieces_to_sequences(
    batches: Iterator[pa.RecordBatch], lanes: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    current_lane, packer = None, None
    for batch in batches:
        assignments = np.empty((2, len(batch)), np.int64)
        for index, (lane, length) in enumerate(
            zip(batch["lane"].to_pylist(), batch["length"].to_pylist())
        ):
            if lane != current_lane:
                current_lane = lane
                packer = SumOfSquaresPacker(capacity)
            sequence_index, offset = packer.place(length)
            assignments[:, index] = sequence_index * lanes + lane, offset
        output_batch = batch.drop_columns("lane").append_column(
            "sequence_id", pa.array(assignments[0])
        )
        yield output_batch.append_column("offset", pa.array(assignments[1]))
