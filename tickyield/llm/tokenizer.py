"""Tokenize text with a ``tokenizers`` library file, caching the token ids of each distinct word per worker."""

import os
from collections.abc import Iterable, Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickyield.llm.arrays import (
    SPACE,
    to_binary_array,
    get_bytes_and_offsets,
    chunks,
    lengths_to_offsets,
    ranges,
)

# Token ids are stored and returned as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# A worker clears its cache once the cached words exceed this many bytes.
MAX_CACHE_BYTES = 24 << 20
CHUNKS_PER_LOOKUP = 8
WORDS_PER_CALL = 1024

_PUNCTUATION = ".,;:!?#$%&*"
_IS_PUNCTUATION = bytes(chr(byte) in _PUNCTUATION for byte in range(256))
_PROBE = "It's  12 o'clock,\n\tsee: é ü.\r\n x\n\ny  \n" + "".join(
    f" ab{mark}c{mark}" for mark in _PUNCTUATION
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """Encodes whole texts without adding special tokens, and appends ``end_id`` to each.

    The tokenizer file is read on the driver and broadcast, so executors need no local copy. If splitting a text
    into words would change the tokenizer's ids, texts are encoded whole instead.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = _load_tokenizer(definition)
        self.end_id = end_id
        self.n_ids = max(*tokenizer.get_vocab().values(), end_id) + 1
        self._by_word = _supports_word_level_encoding(tokenizer)
        # Workers reuse broadcast values across tasks, so the cache that ``encode`` stores in this one is reused too.
        self._state = spark.sparkContext.broadcast({"definition": definition})

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each chunk of the batches with the token ids of its ``text`` column and their per-document offsets."""
        state = self._state.value
        if "cache" not in state:
            state["cache"] = _WordCache(_load_tokenizer(state["definition"]))
        cache = state["cache"]
        for group in batched(chunks(batches), CHUNKS_PER_LOOKUP):
            pretokenized = [
                (chunk, *_pretokenize(chunk["text"], self._by_word)) for chunk in group
            ]
            for (chunk, _, word_offsets), cache_indices in zip(
                pretokenized, cache.number([words for _, words, _ in pretokenized])
            ):
                starts = cache.bounds[cache_indices]
                lengths = cache.bounds[cache_indices + 1] - starts
                offsets = lengths_to_offsets(lengths)[word_offsets]
                ids = np.insert(
                    cache.ids[ranges(starts, lengths)], offsets[1:], self.end_id
                )
                yield chunk, ids, offsets + np.arange(len(offsets))


class _WordCache:
    """Cache of distinct ``words``, their concatenated token ``ids``, and each word's ``bounds`` within ``ids``."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self._forget()

    def number(self, parts: list[pa.Array]) -> list[np.ndarray]:
        """Return each word's cache index, encoding any cache misses. Indices are valid until the next call."""
        if self.words.nbytes > MAX_CACHE_BYTES:
            self._forget()
        encoded = pa.chunked_array(parts).dictionary_encode().combine_chunks()
        # Look up the cached words in the input words, so that the hash table doesn't grow with the cache.
        positions = pc.index_in(self.words, encoded.dictionary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(encoded.dictionary), -1, np.int32)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.words) + np.arange(len(misses))
        self._add(encoded.dictionary.take(misses))
        pa.default_memory_pool().release_unused()
        return np.split(
            cache_indices[encoded.indices.to_numpy()],
            lengths_to_offsets([*map(len, parts)])[1:-1],
        )

    def _add(self, words: pa.Array) -> None:
        word_batches = (
            words[start : start + WORDS_PER_CALL]
            for start in range(0, len(words), WORDS_PER_CALL)
        )
        if encoded_batches := [
            _encode_words(self.tokenizer, batch) for batch in word_batches
        ]:
            ids, counts = map(np.concatenate, zip(*encoded_batches))
            bounds = np.append(self.bounds, len(self.ids) + np.cumsum(counts))
            self.words, self.ids, self.bounds = (
                pa.concat_arrays([self.words, words]),
                np.append(self.ids, ids),
                bounds,
            )

    def _forget(self) -> None:
        self.words, self.ids, self.bounds = (
            pa.array([], pa.binary()),
            np.empty(0, ID_TYPE),
            lengths_to_offsets([]),
        )


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_words(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each word independently and return the concatenated token ids and the token count per word."""
    texts = [
        word.decode(errors="replace") for word in words.to_numpy(zero_copy_only=False)
    ]
    encoding = tokenizer.encode(texts, is_pretokenized=True, add_special_tokens=False)
    return np.array(encoding.ids, ID_TYPE), np.bincount(
        np.array(encoding.word_ids, np.int64), minlength=len(words)
    )


def _pretokenize(texts: pa.Array, by_word: bool) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly into words, and return the words and each text's word offsets.

    A word ends where a space or line break follows a non-whitespace character, or punctuation follows a letter.
    """
    data, offsets = get_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if by_word:
        prev_byte, next_byte = data[:-1], data[1:]
        is_boundary[1:-1] = ((next_byte == SPACE) | (next_byte == ord("\n"))) & (
            prev_byte > SPACE
        )
        # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three bytes starting with E1 to E3.
        is_boundary[2:] &= prev_byte != 0xC2
        is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
        is_letter = ((prev_byte | 0x20) >= ord("a")) & ((prev_byte | 0x20) <= ord("z"))
        is_boundary[1:-1] |= is_letter & np.frombuffer(
            next_byte.tobytes().translate(_IS_PUNCTUATION), bool
        )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _supports_word_level_encoding(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer splits wherever :func:`_pretokenize` does, on a probe text with its added tokens."""

    def normalize_and_split(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    probe = " ".join(
        [
            _PROBE,
            *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
            "end",
        ]
    )
    words, full_text = (
        _pretokenize(pa.array([probe]), by_word)[0] for by_word in (True, False)
    )
    return (
        tokenizer.pre_tokenizer is not None
        and [
            piece
            for word in words.to_pylist()
            for piece in normalize_and_split(word.decode())
        ]
        == normalize_and_split(probe)
        and np.array_equal(
            _encode_words(tokenizer, words)[0], _encode_words(tokenizer, full_text)[0]
        )
    )
