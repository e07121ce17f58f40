"""Quality filtering with word count and repetition heuristics, followed by a per-language perplexity band.

High perplexity indicates noise or the wrong language; low perplexity indicates boilerplate or repetitive text.
The model is byte-level, so it needs no vocabulary and also captures markup, case and punctuation.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tickyield.functions.sql import agg_exprs, column_exprs
from tickyield.llm.arrays import (
    WordBatch,
    to_binary_array,
    get_bytes_and_offsets,
    chunks,
    get_parent_indices,
    split_words,
)
from tickyield.llm.corpus import select_document_texts, materialize_for_join
from tickyield.llm.counts import (
    MAX_GRAM_BYTES,
    byte_grams,
    count_keys,
    sum_values_per_document,
)
from tickyield.llm.kneser_ney import fit_kneser_ney
from tickyield.operators.joins import salted_join
from tickyield.workspace import materialize

# Characters that are common in markup and spam but rare in prose.
SYMBOLS = b"#*$%&|<>"
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Default training filter. A model trained on markup and spam would not assign them high perplexity.
IS_PROSE = f"100 * regexp_count(text, '[{SYMBOLS.decode()}]') <= octet_length(text)"


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Compute text statistics per ``doc_id``, all 0 for an empty text. Words are split on ASCII whitespace.

    Returns ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line) and ``n_repeat_words`` (words covered by a trigram that repeats within the text).
    """
    schema = ", ".join(f"{name} long" for name in ("doc_id", *STATISTIC_COLUMNS))
    return select_document_texts(docs).mapInArrow(_compute_batch_statistics, schema)


def compute_perplexities(
    docs: DataFrame, order: int = 5, training: str = IS_PROSE
) -> DataFrame:
    """Return ``doc_id``, ``model``, ``n_bytes`` (including the end-of-text marker) and ``perplexity`` per document.

    Each ``lang`` has its own modified Kneser-Ney byte n-gram model, trained on its documents that match the SQL
    predicate ``training``. Documents with no language share a separate model. Training texts are deduplicated,
    since the model would otherwise memorize duplicates and assign them too low a perplexity.
    """
    if not 1 <= order <= MAX_GRAM_BYTES:
        raise ValueError(f"order must be from 1 to {MAX_GRAM_BYTES}")
    texts = select_document_texts(
        docs, model="xxhash64(lang)", training=f"({training}) IS TRUE"
    )
    extract_ngrams = partial(byte_grams, width=order)
    ngrams = count_keys(_exclude_duplicates_from_training(texts), extract_ngrams)
    model = fit_kneser_ney(ngrams, order).selectExpr(
        "model", "key", "uses", "-ln(probability) AS loss"
    )
    return sum_values_per_document(
        texts, extract_ngrams, materialize(model), ["loss"]
    ).selectExpr(
        "doc_id", "model", "n_keys AS n_bytes", "exp(loss / n_keys) AS perplexity"
    )


def compute_perplexity_bands(
    scored: DataFrame, iqr_multiplier: float, min_margin: float
) -> DataFrame:
    """Compute the median log perplexity (``centre``), its ``margin`` and median size (``usual_bytes``) per ``model``.

    The margin is ``iqr_multiplier`` times the interquartile range, and at least ``min_margin``. Duplicates count once
    so that they cannot collapse the band. Values are rounded first to bound the memory used by exact percentiles.
    """
    distinct_scores = scored.selectExpr(
        "model", "n_bytes", "round(ln(perplexity), 9) AS loss"
    ).distinct()
    return (
        distinct_scores.groupBy("model")
        .agg(
            *agg_exprs(
                quartiles="percentile(round(loss, 3), array(0.25, 0.5, 0.75))",
                usual_bytes="exp(percentile(round(ln(n_bytes), 2), 0.5))",
            )
        )
        .selectExpr(
            "model",
            "quartiles[1] AS centre",
            f"greatest({iqr_multiplier}D * (quartiles[2] - quartiles[0]), {min_margin}D) AS margin",
            "usual_bytes",
        )
    )


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    order: int = 5,
    training: str = IS_PROSE,
    iqr_multiplier: float = 3.0,
    min_margin: float = 0.05,
) -> DataFrame:
    """Flag whether each document passes the quality filters for training data.

    ``base_failed`` marks documents with too few words (including empty ones) or too many repeated words. The rest are
    ``kept`` if their ``perplexity`` is between ``min_perplexity`` and ``max_perplexity``, inclusive. This band is
    computed per language from those remaining documents, and is widened for texts shorter than the median, whose
    perplexity has higher variance. The columns from :func:`compute_text_statistics` are also returned.
    """
    base_failed_expr = f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    stats = compute_text_statistics(docs).withColumns(
        column_exprs(base_failed=base_failed_expr)
    )
    scored = materialize(
        stats.join(compute_perplexities(docs, order, training), "doc_id")
    )
    bands = materialize(
        compute_perplexity_bands(
            scored.filter("NOT base_failed"), iqr_multiplier, min_margin
        )
    )
    margin_expr = "margin * sqrt(greatest(1, usual_bytes / n_bytes))"
    return (
        salted_join(scored, bands, ["model"], ["doc_id"], "left")
        .withColumns(
            column_exprs(
                min_perplexity=f"exp(centre - {margin_expr})",
                max_perplexity=f"exp(centre + {margin_expr})",
            )
        )
        .withColumns(
            column_exprs(
                kept="NOT base_failed AND perplexity BETWEEN min_perplexity AND max_perplexity"
            )
        )
        .select(
            "doc_id",
            *STATISTIC_COLUMNS,
            "base_failed",
            "kept",
            "perplexity",
            "min_perplexity",
            "max_perplexity",
        )
    )


def _exclude_duplicates_from_training(texts: DataFrame) -> DataFrame:
    first_ids = (
        texts.filter("training")
        .groupBy("model", xxhash64("text"))
        .agg(*agg_exprs(doc_id="min(doc_id)"))
    )
    excluded_ids = texts.selectExpr("doc_id", "true AS skipped").join(
        first_ids, "doc_id", "left_anti"
    )
    return texts.join(materialize_for_join(excluded_ids), "doc_id", "left").withColumns(
        column_exprs(training="skipped IS NULL")
    )


def _compute_batch_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    for chunk in chunks(batches):
        data, offsets = get_bytes_and_offsets(chunk["text"])
        words = split_words(chunk["text"])
        n_words = np.diff(words.offsets)
        normalized_texts = to_binary_array(
            words.joined, words.bounds[words.offsets]
        ).view(pa.string())
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": n_words,
                "word_chars": pc.utf8_length(normalized_texts).to_numpy() - n_words,
                "n_symbols": np.diff(
                    np.searchsorted(np.flatnonzero(is_symbol[data]), offsets)
                ),
                "n_dup_lines": [
                    _count_duplicate_lines(text)
                    for text in chunk["text"].cast(pa.binary()).to_pylist()
                ],
                "n_repeat_words": _count_repeated_words(words),
            }
        )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: WordBatch, width: int = 3) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text. N-gram ids are built word by word and never collide."""
    word_ids, vocab = words.numbered()
    doc_indices = get_parent_indices(words.offsets)
    starts = np.flatnonzero(
        np.arange(len(doc_indices)) + width <= words.offsets[doc_indices + 1]
    )
    ngram_ids = doc_indices[starts]
    for offset in range(width):
        ngram_keys = pa.array(ngram_ids * len(vocab) + word_ids[starts + offset])
        ngram_ids = ngram_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
    is_repeated = np.zeros(len(doc_indices), bool)
    is_repeated[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(width)
    ] = True
    return np.bincount(doc_indices[is_repeated], minlength=len(words.offsets) - 1)
