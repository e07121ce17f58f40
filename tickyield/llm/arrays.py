"""NumPy representations of text batches, for vectorized document processing in bounded memory.

Ragged lists are stored as one flat array plus *offsets*: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1 << 12
SPACE = ord(" ")

# Translation tables that map ASCII whitespace to spaces. The second also lowercases A-Z.
WHITESPACE_TRANSLATION = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWERCASE_TRANSLATION = WHITESPACE_TRANSLATION.lower()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def lookup_indices(sorted_keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index of each query key in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(query_keys), -1)
    indices = np.searchsorted(sorted_keys, query_keys).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == query_keys, indices, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers, using the SplitMix64 constants."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array. The array must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert ragged numeric lists to an Arrow binary array holding each list's raw bytes."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def pad_texts(
    texts: pa.Array, prefix: bytes, suffix: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Add a prefix and suffix to each text, and return the resulting bytes and offsets."""
    return get_bytes_and_offsets(
        pc.binary_join_element_wise(prefix, texts.cast(pa.binary()), suffix, b"")
    )


def pack_byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Pack the ``width`` bytes (at most 7) at each position into a big-endian integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return (np.ndarray(len(data), ">u8", padded, strides=1) >> (64 - 8 * width)).view(
        np.int64
    )


def chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``CHUNK_BYTES`` of text and ``CHUNK_ROWS`` rows. A larger text gets its own chunk."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())
        start = 0
        while start < len(batch):
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right")
                - 1
                - start
            )
            num_rows = int(np.clip(rows_within_limit, 1, CHUNK_ROWS))
            yield batch.slice(start, num_rows)
            start += num_rows


class WordBatch(NamedTuple):
    """A batch of texts tokenized into words.

    ``joined`` holds all words, each followed by a space, and ``bounds`` holds their offsets in it. ``offsets``
    groups the words by text. ``starts`` holds each word's byte offset in the concatenated original texts.
    """

    joined: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their IDs and the vocabulary (with trailing spaces)."""
        encoded = to_binary_array(self.joined, self.bounds).dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def split_words(
    texts: pa.Array, translation: bytes = WHITESPACE_TRANSLATION
) -> WordBatch:
    """Apply a byte translation table to the texts, then split them into words on spaces."""
    data, offsets = pad_texts(texts, b"", b" ")
    data = np.frombuffer(data.tobytes().translate(translation), np.uint8)
    keep_mask = data != SPACE
    boundaries = np.flatnonzero(np.diff(keep_mask, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    keep_mask[ends] = True
    offsets = np.searchsorted(starts, offsets)
    return WordBatch(
        data[keep_mask],
        lengths_to_offsets(ends - starts + 1),
        offsets,
        starts - get_parent_indices(offsets),
    )
