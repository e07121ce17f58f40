"""A toxicity classifier trained only on confirmed toxic documents and unlabelled text.

Moderation provides positive labels but no confirmed negatives. Non-negative positive-unlabelled (nnPU) learning
(Kiryo et al., 2017) estimates the negative-class risk as the risk on all text minus the positives' contribution, and
keeps that estimate non-negative, since a model could otherwise keep lowering it by overfitting its examples.

Features are word stems (prefixes of a word, up to the whole word), so that inflected forms share features.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, desc, expr

from tickyield.functions.sql import agg_exprs, column_exprs
from tickyield.llm.arrays import (
    SPACE,
    get_bytes_and_offsets,
    chunks,
    lengths_to_offsets,
    get_parent_indices,
    ranges,
    mix64,
    lookup_indices,
    split_words,
)
from tickyield.llm.copies import deduplicate_by_rank
from tickyield.llm.corpus import (
    select_document_texts,
    materialize_for_join,
    deduplicate_by_key,
)
from tickyield.llm.counts import KeyOccurrences, count_keys
from tickyield.llm.linear import LinearModel, SparseMatrix, minimize_with_adam, sigmoid
from tickyield.workspace import materialize_observing

MIN_STEM_BYTES, MAX_STEM_BYTES = 4, 12

# Minimum lift (rate in confirmed toxic documents relative to all documents) and minimum document frequency for a
# stem to be a candidate feature. Candidates are ranked by likelihood ratio.
MIN_LIFT = 3.0
MIN_DOCUMENTS = 4

# Among millions of stems, some reach this log-likelihood ratio by chance, so a stem at this value gets confidence 0.5.
# Lower-confidence stems are regularized more strongly, to stop the classifier from overfitting to rare words.
CHANCE_EVIDENCE = 10.0

# Smoothing term added to each text's word count, so that one word in a short text doesn't inflate a stem's rate.
EXTRA_WORDS = 20

# Maps everything except ASCII letters, digits and non-ASCII bytes to spaces.
_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()


class ToxicityModel(NamedTuple):
    """The sorted hashes of the selected ``stems``, and a ``classifier`` with one weight per stem."""

    stems: np.ndarray
    classifier: LinearModel


_NOTHING_IS_TOXIC = ToxicityModel(
    np.empty(0, np.int64), LinearModel(np.empty(0), -math.inf)
)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    max_positives: int = 10_000,
    max_unlabelled: int = 40_000,
    max_stems: int = 8192,
    penalty: float = 1e-5,
) -> ToxicityModel:
    """Train on the documents marked 1 in ``labels`` (``doc_id``, ``toxic``), with all documents as the unlabelled set.

    ``prior`` is the toxic fraction of the corpus. It defaults to the fraction among labelled documents, which is the
    only use of 0 labels, so pass it explicitly if only toxic documents are labelled. Null labels and labels for
    unknown documents are ignored, and a document is positive if any of its labels is 1.

    Stems are counted over all documents, and the ``max_stems`` most informative are kept. Exact and near duplicates
    count once, so that unrelated words in a heavily duplicated toxic text don't appear toxic. The classifier is fitted
    on at most ``max_positives`` positive and ``max_unlabelled`` arbitrary documents, sampled by a hash of the id.
    If there are no positives or no informative stems, the model scores every text 0.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError("prior must lie between 0 and 1")
    texts = _sanitize_utf8(docs)
    doc_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(*agg_exprs(rank="bool_or(int(toxic) = 1)"))
    )
    deduplicated, metrics = materialize_observing(
        deduplicate_by_rank(texts, doc_labels).withColumnRenamed("rank", "toxic"),
        confirmed="count_if(toxic)",
        labelled="count(toxic)",
        documents="count(*)",
    )
    if not metrics["confirmed"]:
        return _NOTHING_IS_TOXIC
    stems, confidence = _select_informative_stems(
        _flag_confirmed_texts(texts, deduplicated),
        metrics["confirmed"] / (metrics["documents"] + 1),
        max_stems,
    )
    if not len(stems):
        return _NOTHING_IS_TOXIC
    sample = _sample_ids(deduplicated.filter("toxic"), max_positives, True).union(
        _sample_ids(deduplicated, max_unlabelled, False)
    )
    features, positive = _collect_sample_features(
        texts.join(broadcast(sample), "doc_id"), stems
    )
    prior = prior or (metrics["confirmed"] + 0.5) / (metrics["labelled"] + 1)
    initial_model = LinearModel(np.zeros(len(stems)), math.log(prior / (1 - prior)))
    gradient_fn = partial(non_negative_risk_slopes, positive=positive, prior=prior)
    scaled_features = features._replace(
        value=features.value * confidence[features.column]
    )
    fitted = minimize_with_adam(
        scaled_features, initial_model, gradient_fn, penalty, min_weight=0
    )
    return ToxicityModel(stems, LinearModel(fitted.weights * confidence, fitted.bias))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 based only on the text. Empty texts get the minimum score."""
    return select_document_texts(docs).select(
        "doc_id", _toxicity_score_column(model).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the documents that score below the threshold. Scoring runs map-side, so no text is shuffled."""
    return deduplicate_by_key(docs).filter(_toxicity_score_column(model) < threshold)


def non_negative_risk_slopes(
    margins: np.ndarray, positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the prior-corrected risk under the sigmoid loss with respect to the margins.

    The negative-class risk is that of the unlabelled rows minus the prior times that of the positive rows. While
    this estimate is below zero, the gradient only pushes it back up to zero.
    """
    positive_weights = prior * positive / positive.sum()
    negative_weights = ~positive / (~positive).sum() - positive_weights
    score = sigmoid(margins)
    sample_weights = (
        -negative_weights
        if (negative_weights * score).sum() < 0
        else negative_weights - positive_weights
    )
    return sample_weights * score * (1 - score)


def _sanitize_utf8(docs: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 sequences in the texts, since they cannot be lower-cased."""
    return select_document_texts(docs).withColumns(
        column_exprs(text="make_valid_utf8(text)")
    )


def _sample_ids(ids: DataFrame, size: int, positive: bool) -> DataFrame:
    sampled = (
        ids.select("doc_id")
        .orderBy(expr(f"xxhash64(doc_id, {positive})"), "doc_id")
        .limit(size)
    )
    return sampled.withColumns(column_exprs(positive=str(positive)))


def _flag_confirmed_texts(texts: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return deduplicated texts with positives flagged as ``training``. Only duplicate and positive ids are joined."""
    duplicates = texts.selectExpr("doc_id", "false AS training").join(
        deduplicated, "doc_id", "left_anti"
    )
    flags = materialize_for_join(
        duplicates.union(deduplicated.filter("toxic").select("doc_id", "toxic"))
    )
    flagged_texts = texts.join(flags, "doc_id", "left").filter("training IS NOT FALSE")
    return flagged_texts.withColumns(
        column_exprs(model="0L", training="training IS TRUE")
    )


def _select_informative_stems(
    flagged_texts: DataFrame, positive_rate: float, max_stems: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the most informative stems, and a confidence from 0 to 1 for each."""
    counts = count_keys(flagged_texts, _extract_distinct_stems)
    unlabelled_term = f"coalesce((uses - count) * ln((uses - count) / (uses * {1 - positive_rate}D)), 0D)"
    top_stems = (
        counts.filter(
            f"uses >= {MIN_DOCUMENTS} AND count >= 2 AND count >= {MIN_LIFT * positive_rate}D * uses"
        )
        .withColumns(
            column_exprs(
                evidence=f"count * ln(count / (uses * {positive_rate}D)) + {unlabelled_term}"
            )
        )
        .orderBy(desc("evidence"), "key")
        .limit(max_stems)
    )
    stems, evidence = (
        column.to_numpy()
        for column in top_stems.select("key", "evidence").toArrow().sort_by("key")
    )
    return stems, evidence / (evidence + CHANCE_EVIDENCE)


def _collect_sample_features(
    sample: DataFrame, stems: np.ndarray
) -> tuple[SparseMatrix, np.ndarray]:
    """Collect the sample's feature matrix and positive mask, sorted so row order is independent of partitioning."""
    schema = "doc_id long, positive boolean, column array<int>, value array<float>"
    table = sample.mapInArrow(partial(_featurize, stems=stems), schema).toArrow()
    table = table.sort_by([("positive", "ascending"), ("doc_id", "ascending")])
    row = get_parent_indices(
        lengths_to_offsets(pc.list_value_length(table["column"]).to_numpy())
    )
    column, value = (
        pc.list_flatten(table[name]).to_numpy() for name in ("column", "value")
    )
    return SparseMatrix(len(table), row, column, value), table["positive"].to_numpy()


def _hash_word_stems(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the stem hashes of the given distinct words, and the word index of each stem."""
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(words.view(pa.string())))
    word_ids = get_parent_indices(offsets)
    prefix_lengths = np.arange(1, len(data) + 1) - offsets[word_ids]
    cumulative_hashes = lengths_to_offsets(
        mix64(256 * prefix_lengths + data).view(np.int64)
    )
    is_stem = (data == SPACE) | (prefix_lengths >= MIN_STEM_BYTES) & (
        prefix_lengths <= MAX_STEM_BYTES
    )
    return (cumulative_hashes[1:] - cumulative_hashes[offsets[word_ids]])[
        is_stem
    ], word_ids[is_stem]


def _count_stem_occurrences(
    word_ids: np.ndarray,
    row: np.ndarray,
    stem_ids: np.ndarray,
    stem_word_ids: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return row, stem id and count arrays, given the texts' ``word_ids`` and the word each stem belongs to."""
    n_stems = np.bincount(stem_word_ids, minlength=word_ids.max(initial=-1) + 1)
    occurrences = stem_ids[
        ranges(lengths_to_offsets(n_stems)[word_ids], n_stems[word_ids])
    ]
    pairs, counts = np.unique(
        np.repeat(row, n_stems[word_ids]) << 32 | occurrences, return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _extract_distinct_stems(texts: pa.Array) -> Iterator[KeyOccurrences]:
    """Yield the distinct stems of each text."""
    words = split_words(texts, _LETTERS)
    word_ids, vocabulary = words.numbered()
    hashes, stem_word_ids = _hash_word_stems(vocabulary)
    keys, stem_ids = np.unique(hashes, return_inverse=True)
    row, index, _ = _count_stem_occurrences(
        word_ids, get_parent_indices(words.offsets), stem_ids, stem_word_ids
    )
    yield KeyOccurrences(keys, index, row)


def _extract_features(texts: pa.Array, stems: np.ndarray) -> SparseMatrix:
    """Return the square root of each selected stem's smoothed rate per hundred words."""
    words = split_words(texts, _LETTERS)
    word_ids, vocabulary = words.numbered()
    hashes, stem_word_ids = _hash_word_stems(vocabulary)
    stem_ids = lookup_indices(stems, hashes)
    row, column, counts = _count_stem_occurrences(
        word_ids,
        get_parent_indices(words.offsets),
        stem_ids[stem_ids >= 0],
        stem_word_ids[stem_ids >= 0],
    )
    return SparseMatrix(
        len(texts),
        row,
        column,
        np.sqrt(100 * counts / (np.diff(words.offsets)[row] + EXTRA_WORDS)),
    )


def _featurize(
    batches: Iterator[pa.RecordBatch], stems: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        features = _extract_features(chunk["text"], stems)
        offsets = np.searchsorted(features.row, np.arange(len(chunk) + 1))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "positive": chunk["positive"],
                "column": pa.ListArray.from_arrays(
                    offsets, features.column.astype(np.int32)
                ),
                "value": pa.ListArray.from_arrays(
                    offsets, features.value.astype(np.float32)
                ),
            }
        )


def _toxicity_score_column(model: ToxicityModel) -> Column:
    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        features = (
            _extract_features(chunk["text"], model.stems)
            for chunk in chunks([pa.record_batch({"text": texts})])
        )
        return pa.array(
            sigmoid(
                np.concatenate([np.empty(0), *map(model.classifier.margins, features)])
            )
        )

    return score(expr("make_valid_utf8(coalesce(text, ''))"))
