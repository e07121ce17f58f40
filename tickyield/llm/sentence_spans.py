"""Deduplicate repeated passages using sliding windows (spans) of sentences.

Every span of every document is hashed, and spans are grouped by hash to find each one's first occurrence. First
occurrences are joined back to their documents, and all other spans are duplicates. The first occurrence is a min
aggregate, which is partially aggregated before the shuffle, so even a passage that appears in a third of all
documents causes no skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from tickyield.functions.sql import agg_exprs
from tickyield.llm.arrays import (
    LOWERCASE_TRANSLATION,
    WordBatch,
    to_binary_array,
    get_bytes_and_offsets,
    chunks,
    lengths_to_offsets,
    get_parent_indices,
    split_words,
)
from tickyield.llm.corpus import select_document_texts

# A sentence ends at a line break, or at a word ending in a terminator and an optional closing quote or bracket.
_SENTENCE_TERMINATORS = list(b".!?")
_CLOSING_PUNCTUATION = list(b"\"')]")


@dataclass(frozen=True)
class SpanRule:
    """Length limits for a span, measured from its first sentence.

    A span covers ``sentences`` sentences. It is extended while it has fewer than ``min_words`` words, since runs of
    very short sentences recur by chance, and it ends early once it has ``enough_words``.
    """

    sentences: int = 3
    min_words: int = 16
    enough_words: int = 24

    def __post_init__(self):
        if min(self.sentences, self.min_words, self.enough_words) < 1:
            raise ValueError("a span has at least one sentence and one word")

    def reach(self, sentence_offsets: np.ndarray) -> np.ndarray:
        """Return the exclusive end index of the span starting at each sentence, given the sentences' word offsets."""
        starts = sentence_offsets[:-1]
        word_limit_stops = np.searchsorted(sentence_offsets, starts + self.enough_words)
        capped_stops = np.minimum(
            np.arange(len(starts)) + self.sentences, word_limit_stops
        )
        return np.maximum(
            capped_stops, np.searchsorted(sentence_offsets, starts + self.min_words)
        )


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove every sentence covered by a span that occurred earlier, ordered by ``doc_id`` and then position.

    A span starts at every sentence that has enough text after it, and one more is measured back from the end of the
    text. Spans are compared by a 128-bit hash of their words, with A-Z lower-cased. Texts too short for a span,
    including empty ones, are unchanged. A sentence is removed together with its trailing whitespace.

    Returns one row per document: ``doc_id``, the remaining ``text``, ``n_sentences``, ``removed_sentences``,
    ``removed_words`` and ``removed_chars``.
    """
    texts = select_document_texts(docs)
    first_occurrences = (
        texts.mapInArrow(
            partial(_hash_spans, rule=rule),
            "high long, low long, doc_id long, span long",
        )
        .groupBy("high", "low")
        .agg(*agg_exprs(first_doc="min(doc_id)", span="min_by(span, doc_id)"))
        .selectExpr(
            "first_doc AS doc_id",
            "span div 64 AS block",
            "shiftleft(1L, int(span % 64)) AS bit",
        )
        .groupBy("doc_id", "block")
        .agg(*agg_exprs(bits="bit_or(bit)"))
        .groupBy("doc_id")
        .agg(*agg_exprs(firsts="collect_list(struct(block, bits))"))
    )
    return texts.join(first_occurrences, "doc_id", "left").mapInArrow(
        partial(_remove_spans_from_batches, rule=rule),
        "doc_id long, text string, n_sentences long, removed_sentences long, removed_words long, removed_chars long",
    )


class _Spans(NamedTuple):
    """The spans of a chunk. Each belongs to a ``row`` and covers sentences ``first`` to ``stop`` (exclusive).

    ``words_before`` holds each sentence's word offset, and ``sentence_row`` maps each sentence to its row.
    """

    words: WordBatch
    words_before: np.ndarray
    sentence_row: np.ndarray
    row: np.ndarray
    first: np.ndarray
    stop: np.ndarray


def _find_sentence_offsets(texts: pa.Array, words: WordBatch) -> np.ndarray:
    last_byte, prev_byte = (
        words.joined[words.bounds[1:] - lookback] for lookback in (2, 3)
    )
    is_start = np.append(
        True,
        np.isin(last_byte, _SENTENCE_TERMINATORS)
        | np.isin(last_byte, _CLOSING_PUNCTUATION)
        & np.isin(prev_byte, _SENTENCE_TERMINATORS),
    )
    is_start[
        np.searchsorted(
            words.starts, np.flatnonzero(get_bytes_and_offsets(texts)[0] == ord("\n"))
        )
    ] = True
    is_start[words.offsets] = True
    return np.flatnonzero(is_start)


def _find_spans(texts: pa.Array, rule: SpanRule) -> _Spans:
    words = split_words(texts, LOWERCASE_TRANSLATION)
    sentence_offsets = _find_sentence_offsets(texts, words)
    doc_offsets = np.searchsorted(sentence_offsets, words.offsets)
    row = get_parent_indices(doc_offsets)
    n_sentences = len(sentence_offsets) - 1
    last_sentence = np.flatnonzero(np.diff(row, append=-1))
    backward_starts = (
        n_sentences - rule.reach(sentence_offsets[-1] - sentence_offsets[::-1])[::-1]
    )
    first = np.insert(
        np.arange(n_sentences), last_sentence + 1, backward_starts[last_sentence]
    )
    stop = np.insert(rule.reach(sentence_offsets), last_sentence + 1, last_sentence + 1)
    span_row = np.insert(row, last_sentence + 1, row[last_sentence])
    in_bounds = (first >= doc_offsets[span_row]) & (stop <= doc_offsets[span_row + 1])
    # Deduplicate, since the span measured back from the end may equal a forward span.
    _, unique_indices = np.unique(
        first[in_bounds] * (n_sentences + 1) + stop[in_bounds], return_index=True
    )
    return _Spans(
        words,
        sentence_offsets,
        row,
        *(column[in_bounds][unique_indices] for column in (span_row, first, stop))
    )


def _hash_spans(
    batches: Iterator[pa.RecordBatch], rule: SpanRule
) -> Iterator[pa.RecordBatch]:
    """Yield the hash and index of the first occurrence of each distinct span within each document."""
    for chunk in chunks(batches):
        spans = _find_spans(chunk["text"], rule)
        text, bounds = (
            spans.words.joined.tobytes(),
            spans.words.bounds[spans.words_before],
        )
        byte_ranges = zip(bounds[spans.first].tolist(), bounds[spans.stop].tolist())
        digests = b"".join(
            [xxh3_128_digest(text[start:end]) for start, end in byte_ranges]
        )
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        span_index = np.arange(len(high)) - np.searchsorted(spans.row, spans.row)
        hashed = pa.table(
            {
                "high": high,
                "low": low,
                "doc_id": chunk["doc_id"].take(spans.row),
                "span": span_index,
            }
        )
        first_occurrences = hashed.group_by(
            ["high", "low", "doc_id"], use_threads=False
        ).aggregate([("span", "min")])
        yield from first_occurrences.rename_columns({"span_min": "span"}).select(
            hashed.column_names
        ).to_batches()


def _repeated_span_mask(spans: _Spans, first_occurrences: pa.Array) -> np.ndarray:
    """Return a mask of the spans that are missing from their document's bitset of first occurrences."""
    block, bits = (field.to_numpy() for field in first_occurrences.flatten().flatten())
    row = get_parent_indices(
        lengths_to_offsets(first_occurrences.value_lengths().fill_null(0).to_numpy())
    )
    entry, bit = np.nonzero(bits[:, None] >> np.arange(64) & 1)
    is_repeated = np.ones(len(spans.row), bool)
    is_repeated[(np.searchsorted(spans.row, row) + 64 * block)[entry] + bit] = False
    return is_repeated


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch], rule: SpanRule
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        texts, spans = chunk["text"], _find_spans(chunk["text"], rule)
        is_repeated, n_offsets = _repeated_span_mask(spans, chunk["firsts"]), len(
            spans.words_before
        )
        start_counts, stop_counts = (
            np.bincount(bound[is_repeated], minlength=n_offsets)
            for bound in (spans.first, spans.stop)
        )
        removed = np.flatnonzero(np.cumsum(start_counts - stop_counts))
        row, first_word, stop_word = (
            spans.sentence_row[removed],
            *spans.words_before[[removed, removed + 1]],
        )

        data, offsets = get_bytes_and_offsets(texts)
        starts = spans.words.starts[first_word]
        ends = np.minimum(
            np.append(spans.words.starts, len(data))[stop_word], offsets[row + 1]
        )
        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        removed_bytes = np.bincount(row, ends - starts, len(chunk)).astype(np.int64)
        remaining = (
            to_binary_array(
                data[keep_mask], offsets - lengths_to_offsets(removed_bytes)
            )
            .view(pa.string())
            .cast(texts.type)
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": remaining,
                "n_sentences": np.bincount(spans.sentence_row, minlength=len(chunk)),
                "removed_sentences": np.bincount(row, minlength=len(chunk)),
                "removed_words": np.bincount(
                    row, stop_word - first_word, len(chunk)
                ).astype(np.int64),
                "removed_chars": pc.subtract(
                    pc.utf8_length(texts), pc.utf8_length(remaining)
                ).cast(pa.int64()),
            }
        )
