"""Benchmark decontamination using size-partitioned MinHash containment search, built on the DataFrame API.

An item of 30 shingles inside a document of 30,000 has a Jaccard similarity near 0, so fixed-size signatures
cannot detect it. Containment can be estimated from the item's signature alone (Koslicki and Zabeti, 2019), as the
fraction of its smallest hashes that also occur in the document.

Items are partitioned into power-of-two size classes. Each class has its own signature length, maximum hash and
minimum document size. The signature is longer than the number of shingles that a match may be missing, so the
search has no false negatives. Candidates are then verified against the exact shingle text.
"""

from pyspark.sql import DataFrame

from tickyield.functions.sql import agg_exprs, column_exprs
from tickyield.llm.corpus import (
    select_document_texts,
    materialize_for_join,
    exclude_documents,
)
from tickyield.operators.joins import skewed_join
from tickyield.workspace import materialize

# Minimum number of signature hashes a candidate must match, unless the item is too short to require this many.
MIN_SIGNATURE_HITS = 3

# Shingles in more items than this are treated as template text and used in signatures only if no others remain.
TEMPLATE_ITEMS = 8

_WORDS_EXPR = r"regexp_extract_all(lower(text), r'[\p{L}\p{M}\p{N}]+', 0) AS words"


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Find pairs of a document and a benchmark item (``item_id``, ``text``) that meet the containment threshold.

    Words are lowercased runs of letters and digits, so matching ignores case, punctuation and formatting. Items
    shorter than one shingle are indistinguishable from ordinary prose and never match, nor do items with null text.
    An id with multiple texts is reported once, with its best match. A null id is treated like any other id.

    Returns ``doc_id``, ``item_id``, the distinct counts ``shared_shingles`` and ``item_shingles``, and their ratio
    ``containment`` (at least ``threshold``). Uncontaminated documents are omitted.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and a shingle must have a word"
        )
    texts = select_document_texts(docs)
    items = materialize(
        benchmark.selectExpr("item_id", _WORDS_EXPR).selectExpr(
            "item_id", "xxhash64(words) AS item", "words"
        )
    )
    shingles = materialize(
        _build_item_shingles(items.dropDuplicates(["item"]), shingle_words, threshold)
    )
    candidates = materialize(
        _find_candidate_pairs(
            texts, _build_signatures(shingles, threshold), shingle_words
        )
    )
    matches = _verify_candidates(texts, candidates, shingles, shingle_words)
    best_expr = "max(struct(shared_shingles / item_shingles AS containment, shared_shingles, item_shingles))"
    with_ids = skewed_join(
        matches, items.select("item", "item_id").distinct(), ["item"]
    )
    return (
        with_ids.groupBy("doc_id", "item_id")
        .agg(*agg_exprs(best=best_expr))
        .select("doc_id", "item_id", "best.*")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return exclude_documents(
        docs, find_benchmark_matches(docs, benchmark, shingle_words, threshold)
    )


def _shingles_expr(sql_template: str, width: int) -> str:
    """Build SQL for the distinct shingles of ``words``, substituting each one's words into ``sql_template``."""
    shingle_expr = sql_template.format(
        ", ".join(f"words[i + {offset}]" for offset in range(width))
    )
    starts_expr = (
        f"CASE WHEN size(words) >= {width} THEN sequence(0, size(words) - {width}) END"
    )
    return f"array_distinct(transform({starts_expr}, i -> {shingle_expr}))"


def _explode_shingles(df: DataFrame, key_col: str, width: int) -> DataFrame:
    """Explode ``words`` into one row per ``key_col`` and distinct ``shingle`` string, with its search ``hash``."""
    exploded = df.selectExpr(
        key_col,
        f"""explode({_shingles_expr("concat_ws(' ', {})", width)}) AS shingle""",
    )
    return exploded.withColumns(column_exprs(hash="xxhash64(split(shingle, ' '))"))


def _build_item_shingles(items: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return each item's shingles, with their count (``item_shingles``) and the number ``needed`` for a match."""
    shingles = _explode_shingles(items, "item", width).withColumns(
        column_exprs(item_shingles="count(*) OVER (PARTITION BY item)")
    )
    return shingles.withColumns(
        column_exprs(needed=f"bigint(ceil({threshold}BD * item_shingles))")
    )


def _build_signatures(shingles: DataFrame, threshold: float) -> DataFrame:
    """Build each item's bottom-k signature, with its ``size_class`` and the ``min_hits`` required of a match."""
    templates = (
        shingles.groupBy("hash")
        .agg(*agg_exprs(items="count(*)"))
        .filter(f"items > {TEMPLATE_ITEMS}")
    )
    signature_length_expr = (
        f"floor((1 - {threshold}BD) * shiftleft(1L, size_class)) + {MIN_SIGNATURE_HITS}"
    )
    return (
        skewed_join(shingles, templates, ["hash"], "left")
        .withColumns(
            column_exprs(
                size_class="int(ceil(log2(item_shingles)))",
                place="row_number() OVER (PARTITION BY item ORDER BY items NULLS FIRST, hash)",
            )
        )
        .withColumns(
            column_exprs(
                length=f"bigint(least(item_shingles, {signature_length_expr}))"
            )
        )
        .filter("place <= length")
        .selectExpr(
            "hash",
            "item",
            "size_class",
            "needed",
            "length - (item_shingles - needed) AS min_hits",
        )
    )


def _find_candidate_pairs(
    texts: DataFrame, signatures: DataFrame, width: int
) -> DataFrame:
    """Find candidate (``doc_id``, ``item``) pairs.

    Before the join, each document drops hashes above the maximum of all size classes it is long enough to match.
    """
    signatures = materialize_for_join(signatures)
    size_classes = (
        signatures.groupBy("size_class")
        .agg(*agg_exprs(smallest="min(needed)", ceiling="max(hash)"))
        .collect()
    )
    max_hash_cases = " ".join(
        f"WHEN size(words) >= {size_class['smallest'] + width - 1} THEN {size_class['ceiling']}L"
        for size_class in sorted(
            size_classes, key=lambda size_class: -size_class["ceiling"]
        )
    )
    hashes_expr = f"filter({_shingles_expr('xxhash64({})', width)}, hash -> hash <= CASE {max_hash_cases} WHEN true THEN NULL END)"
    doc_hashes = texts.selectExpr("doc_id", _WORDS_EXPR).selectExpr(
        "doc_id", f"explode({hashes_expr}) AS hash"
    )
    return (
        doc_hashes.join(signatures, "hash")
        .groupBy("doc_id", "item", "min_hits")
        .count()
        .filter("count >= min_hits")
        .select("doc_id", "item")
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, shingles: DataFrame, width: int
) -> DataFrame:
    """Keep candidates with enough exact shingle matches. Each document is shingled once for all its items."""
    candidate_docs = texts.join(
        materialize_for_join(candidates.select("doc_id").distinct()),
        "doc_id",
        "left_semi",
    )
    doc_shingles = _explode_shingles(
        candidate_docs.selectExpr("doc_id", _WORDS_EXPR), "doc_id", width
    ).join(
        materialize_for_join(shingles.select("hash").distinct()), "hash", "left_semi"
    )
    return (
        skewed_join(candidates, shingles, ["item"])
        .join(doc_shingles, ["doc_id", "shingle"], "left_semi")
        .groupBy("doc_id", "item", "item_shingles", "needed")
        .agg(*agg_exprs(shared_shingles="count(*)"))
        .filter("shared_shingles >= needed")
    )
