"""Document likelihood under language models fitted on the corpus, for ranking and selecting training data.

Both models split text into words on ASCII whitespace and lowercase A-Z. Both train on the documents that match
the SQL predicate ``training_filter`` and score all documents. An empty text is scored on its end-of-text marker
alone.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from tickyield.llm.arrays import (
    LOWERCASE_TRANSLATION,
    to_binary_array,
    get_parent_indices,
    split_words,
)
from tickyield.llm.context_tree import MAX_DEPTH, MIN_DEPTH, context_tree
from tickyield.llm.corpus import select_document_texts
from tickyield.llm.counts import (
    KeyOccurrences,
    byte_grams,
    count_keys,
    sum_values_per_document,
)
from tickyield.workspace import materialize


def compute_context_tree_scores(
    docs: DataFrame, training_filter: str = "true", depth: int = MAX_DEPTH
) -> DataFrame:
    """Compute code lengths using context-tree weighting over the previous ``depth`` bytes.

    Encodes each word with one trailing space, then an end-of-text marker. Returns ``doc_id``, the ``n_bytes`` encoded,
    their log10 probability as ``score``, and ``bits_per_byte``. Without training data, each byte costs 8 bits.
    """
    if not MIN_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from {MIN_DEPTH} to {MAX_DEPTH}")
    texts = _flag_training_texts(docs, training_filter)
    extract_ngrams = partial(_extract_word_byte_ngrams, width=depth + 1)
    model = context_tree(count_keys(texts, extract_ngrams), depth)
    model = materialize(
        model.selectExpr("0L AS model", "key", "uses", "log10(probability) AS score")
    )
    return sum_values_per_document(texts, extract_ngrams, model, ["score"]).selectExpr(
        "doc_id",
        "n_keys AS n_bytes",
        "score",
        "-score * log2(10) / n_keys AS bits_per_byte",
    )


def compute_unigram_scores(
    docs: DataFrame, training_filter: str = "true", smoothing: float = 0.1
) -> DataFrame:
    """Score documents with a baseline unigram model over words and end-of-text tokens, using additive smoothing.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``train_tokens`` (total training tokens)
    and the log10 probability as ``score``. All out-of-vocabulary words share one extra vocabulary entry. Words are
    identified by a 64-bit hash.
    """
    texts = _flag_training_texts(docs, training_filter)
    counts = count_keys(texts, _extract_tokens)
    train_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(count), 0)", "count_if(count > 0)"
    ).first()
    model = counts.selectExpr(
        "*",
        "double(least(count, 1)) AS known",
        f"log10((count + {smoothing}D) / {train_tokens + smoothing * (vocab_size + 1)}D) AS score",
    )
    return sum_values_per_document(
        texts, _extract_tokens, model, ["known", "score"]
    ).selectExpr(
        "doc_id",
        "n_keys AS n_tokens",
        "bigint(known) AS n_known",
        f"{train_tokens}L AS train_tokens",
        "score",
    )


def _flag_training_texts(docs: DataFrame, training_filter: str) -> DataFrame:
    return select_document_texts(
        docs, model="0L", training=f"({training_filter}) IS TRUE"
    )


def _extract_word_byte_ngrams(texts: pa.Array, width: int) -> Iterator[KeyOccurrences]:
    words = split_words(texts, LOWERCASE_TRANSLATION)
    return byte_grams(to_binary_array(words.joined, words.bounds[words.offsets]), width)


def _extract_tokens(texts: pa.Array) -> Iterator[KeyOccurrences]:
    """Yield the hashed words of each text, plus an empty word as its end-of-text token."""
    words = split_words(texts, LOWERCASE_TRANSLATION)
    word_ids, vocab = words.numbered()
    tokens = [*vocab.to_numpy(zero_copy_only=False), b""]
    yield KeyOccurrences(
        np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens)).view(
            np.int64
        ),
        np.append(word_ids, np.full(len(texts), len(vocab))),
        np.append(get_parent_indices(words.offsets), np.arange(len(texts))),
    )
