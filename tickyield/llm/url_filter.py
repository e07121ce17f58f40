"""Filter pages by URL using allow and block rules, falling back to a classifier when no rule matches.

The classifier is a logistic regression on hashed character n-grams of the host and path, so it generalizes to
unlisted hosts based on the words they contain.
"""

import string
from collections.abc import Iterator, Sequence
from functools import partial
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when, xxhash64

from tickyield.llm.arrays import (
    pack_byte_windows,
    chunks,
    pad_texts,
    get_parent_indices,
    mix64,
)
from tickyield.llm.corpus import deduplicate_by_key
from tickyield.llm.linear import LinearModel, SparseMatrix, minimize_with_adam, sigmoid

NGRAM_SIZES = (3, 4, 5)
HASH_BITS = 18

_URL_PART_EXPR = "regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', {})".format
HOST_EXPR = f"translate({_URL_PART_EXPR(1)}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
PATH_EXPR = _URL_PART_EXPR(2)


class UrlRule(NamedTuple):
    """An allow or block rule for a lower-case host and all its subdomains, matching paths prefixed by ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def train_url_model(
    labelled_urls: DataFrame, max_examples: int = 5000, penalty: float = 1e-4
) -> LinearModel:
    """Fit the classifier to a table of ``url`` and ``blocked`` (true or 1, false or 0).

    At most ``max_examples`` distinct URLs per class are sampled by hash, and both classes are weighted
    equally. Rows with a null are ignored. If either class is missing, the model scores every URL 0.
    """
    examples = labelled_urls.filter("url IS NOT NULL").selectExpr(
        f"{HOST_EXPR} AS host", f"{PATH_EXPR} AS path", "boolean(blocked) AS blocked"
    )
    blocked, allowed = (
        examples.filter(class_filter)
        .distinct()
        .orderBy(xxhash64("host", "path"))
        .limit(max_examples)
        .toArrow()
        for class_filter in ("blocked", "NOT blocked")
    )
    weights = np.zeros(1 << HASH_BITS)
    if not len(blocked) or not len(allowed):
        return LinearModel(weights, -np.inf)
    sample = pa.concat_tables([blocked, allowed])
    features = _extract_features(
        sample["host"].combine_chunks(), sample["path"].combine_chunks()
    )
    target = sample["blocked"].to_numpy()
    sample_weights = np.where(target, 0.5 / len(blocked), 0.5 / len(allowed))
    active_columns, column = np.unique(features.column, return_inverse=True)
    initial_model = LinearModel(weights[active_columns], 0.0)
    fitted = minimize_with_adam(
        features._replace(column=column),
        initial_model,
        lambda margins: sample_weights * (sigmoid(margins) - target),
        penalty,
    )
    weights[active_columns] = fitted.weights
    return LinearModel(weights, fitted.bias)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: LinearModel,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``host``, ``path``, the matching ``rule``, ``verdict`` and ``score`` per page (``page_id``, ``url``).

    The host follows the first ``://`` and has A-Z lower-cased; the path ends before any query or fragment. Both
    are empty if the URL is null or has no ``://``. The longest matching rule applies, and block rules win ties.
    If no rule matches, a page is blocked when its score is at least ``threshold``. Pages are deduplicated like
    documents: rows with a null id are dropped, and the greatest URL is kept for each id.
    """
    pages = deduplicate_by_key(
        pages.selectExpr("bigint(page_id) AS page_id", "url"), "page_id", "url"
    )
    scored = pages.selectExpr(
        "page_id", f"{HOST_EXPR} AS host", f"{PATH_EXPR} AS path"
    ).mapInArrow(
        partial(_score, model=model),
        "page_id long, host string, path string, score double",
    )
    return scored.withColumn("fit", _match_best_rule(rules)).selectExpr(
        "page_id",
        "host",
        "path",
        "fit.rule",
        f"coalesce(fit.verdict, if(score >= {threshold}D, 'block', 'allow')) AS verdict",
        "score",
    )


def _match_best_rule(rules: Sequence[UrlRule]) -> Column:
    matches = (
        when(
            expr("concat('.', host)").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block"),
        )
    )
    return coalesce(*matches, lit(None).cast("struct<rule string, verdict string>"))


def _extract_features(hosts: pa.Array, paths: pa.Array) -> SparseMatrix:
    """Hash host and path n-grams with boundary markers, length-normalized so a long path cannot outweigh the host."""
    entries = []
    for part, texts in enumerate((hosts, paths)):
        data, offsets = pad_texts(texts, b"^", b"$")
        row = get_parent_indices(offsets)
        for width in NGRAM_SIZES:
            in_bounds = np.arange(len(data)) + width <= offsets[row + 1]
            column = mix64(pack_byte_windows(data, width)[in_bounds] << 1 | part) >> (
                64 - HASH_BITS
            )
            entries.append(
                (
                    row[in_bounds],
                    column.view(np.int64),
                    np.diff(offsets)[row[in_bounds]] ** -0.5,
                )
            )
    return SparseMatrix(len(hosts), *map(np.concatenate, zip(*entries)))


def _score(
    batches: Iterator[pa.RecordBatch], model: LinearModel
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, "path"):
        yield chunk.append_column(
            "score",
            pa.array(
                sigmoid(model.margins(_extract_features(chunk["host"], chunk["path"])))
            ),
        )
