"""Secret scanning that uses ownership to distinguish live credentials from examples, built on the DataFrame API.

A regex cannot distinguish a leaked key from one in a tutorial, but corpus frequency can: an example appears across
many repositories and owners, while a live credential is confined to one. Only hashes of the detected values are
ever shuffled or stored.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    col,
    expr,
    inline,
    length,
    lit,
    regexp_extract_all,
    split,
    struct,
    when,
    zip_with,
)

from tickyield.functions.sql import PRECEDING_ROWS_FRAME, agg_exprs, column_exprs
from tickyield.llm.corpus import (
    select_document_texts,
    materialize_for_join,
    deduplicate_by_key,
)
from tickyield.operators.joins import salted_join
from tickyield.workspace import materialize


class SecretDetector(NamedTuple):
    """A regex whose ``group`` captures the secret and must end the match. Values under ``min_length`` are dropped."""

    kind: str
    pattern: str
    group: int
    min_length: int


# Matches are always reported: assignments to credential-like names, cloud access key ids and long hex strings.
BASE_DETECTORS = (
    SecretDetector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretDetector("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    SecretDetector("hex", r"[0-9a-f]{24,}", 0, 24),
)

# These produce many false positives, so matches are reported only if classified as live: tokens with a well-known
# prefix, passwords in URLs, private key bodies, and any long run of token characters.
BROAD_DETECTORS = (
    SecretDetector(
        "vendor",
        r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]+",
        0,
        20,
    ),
    SecretDetector("url", r"://[^\s:/@]+:([^\s/@]+)(?=@)", 1, 8),
    SecretDetector(
        "pem",
        r"PRIVATE KEY-----\s+([A-Za-z0-9+/][A-Za-z0-9+/=\s]*)(?=\s-----END)",
        1,
        40,
    ),
    SecretDetector("random", r"(?<![A-Za-z0-9+_])[A-Za-z0-9+_]{24,}", 0, 24),
)

DETECTORS = BASE_DETECTORS + BROAD_DETECTORS

# Substrings that mark a value as a placeholder.
PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|placeholder|changeme|redacted|your[_-]|xxxx|123456"
)

# Minimum Shannon entropy per character, over printable ASCII, for a value to count as randomly generated.
MIN_ENTROPY_BITS = 2.8

# Indexing by code point scans from the start of the string, so texts are split into blocks of this size for redaction.
BLOCK_CHARS = 1024

# Maximum end offset of the preceding secrets in the same document.
_MAX_PRECEDING_END = f"max(end) OVER (PARTITION BY doc_id ORDER BY start, end DESC, detector {PRECEDING_ROWS_FRAME})"


@dataclass(frozen=True)
class OwnershipConfig:
    """SQL expressions for a document's owner and repository, and thresholds for classifying a value as an example.

    By default each distinct text counts as one repository, so that mirrors of a leak do not make it an example.
    Null owners are grouped as a single owner, and likewise for repositories.
    """

    owner: str = "source"
    repository: str = "text"
    example_owners: int = 3
    example_repositories: int = 5


def find_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return one row per secret: ``doc_id``, ``kind``, and the value's ``start`` and exclusive ``end`` in code points.

    Matches of one kind are leftmost and non-overlapping; base kinds may overlap each other. Broad matches contained
    in another reported match are dropped. ``value_hash`` identifies the value, and ``n_repositories`` and
    ``n_owners`` are its corpus-wide distinct counts. ``status`` is ``example`` if both meet the ``ownership``
    thresholds, else ``live`` if the value looks randomly generated, else ``weak``. ``detector`` is the index into
    ``DETECTORS``. ``match_start`` is the start of the full match, such as the variable name in an assignment.
    """
    texts = select_document_texts(
        docs,
        owner_hash=f"xxhash64({ownership.owner})",
        repository_hash=f"xxhash64({ownership.repository})",
    )
    candidates = materialize(_find_candidates(texts))
    ownership_counts = candidates.groupBy("value_hash").agg(
        *agg_exprs(
            n_repositories="count(DISTINCT repository_hash)",
            n_owners="count(DISTINCT owner_hash)",
        )
    )
    is_example = f"n_owners >= {ownership.example_owners} AND n_repositories >= {ownership.example_repositories}"
    is_base = f"detector < {len(BASE_DETECTORS)}"
    span_cols = ("start", "end", "match_start")
    return (
        salted_join(
            candidates,
            materialize(ownership_counts),
            ["value_hash"],
            ["doc_id", "start"],
        )
        .withColumns(
            column_exprs(
                status=f"CASE WHEN {is_example} THEN 'example' WHEN generated THEN 'live' ELSE 'weak' END"
            )
        )
        .filter(f"{is_base} OR status = 'live'")
        .withColumns(column_exprs(covered=_MAX_PRECEDING_END))
        .filter(f"{is_base} OR end > coalesce(covered, 0)")
        .select(
            "doc_id",
            "kind",
            "detector",
            *span_cols,
            "status",
            "value_hash",
            "n_repositories",
            "n_owners",
        )
    )


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace every secret not classified as an example with ``mask``. Overlapping secrets share a single mask.

    All documents and columns are preserved. If present, ``n_chars`` is recomputed for redacted texts. Only the
    affected documents are shuffled, as long as their ids are few enough to broadcast.
    """
    gaps = materialize(
        find_secrets(docs, ownership)
        .filter("status <> 'example'")
        .withColumns(column_exprs(covered=_MAX_PRECEDING_END))
        .groupBy("doc_id")
        .agg(
            *agg_exprs(
                gaps="array_sort(collect_list(struct(coalesce(covered, 0) AS since, start AS until))"
                " FILTER (WHERE covered IS NULL OR start > covered))",
                rest="max(end)",
            )
        )
    )
    docs = deduplicate_by_key(docs)
    affected_ids = materialize_for_join(gaps.select("doc_id"))
    last_gap_expr = (
        f"struct(rest AS since, bigint(size(blocks)) * {BLOCK_CHARS} AS until)"
    )
    gap_blocks_expr = f"transform(sequence(gap.since div {BLOCK_CHARS}, gap.until div {BLOCK_CHARS}), i -> get(blocks, int(i)))"
    gap_text_expr = f"substring(array_join({gap_blocks_expr}, ''), int(gap.since % {BLOCK_CHARS}) + 1, int(gap.until - gap.since))"
    redacted_text = array_join(
        expr(
            f"transform(concat(gaps, array({last_gap_expr})), gap -> {gap_text_expr})"
        ),
        mask,
    )
    redacted = (
        docs.selectExpr("doc_id", "struct(*) AS doc")
        .join(affected_ids, "doc_id", "left_semi")
        .join(gaps, "doc_id")
        .withColumns(
            column_exprs(
                blocks=f"regexp_extract_all(doc.text, '(?s).{{1,{BLOCK_CHARS}}}', 0)"
            )
        )
        .select(col("doc").withField("text", redacted_text).alias("doc"))
        .select("doc.*")
    )
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return docs.join(
        affected_ids, docs["doc_id"] == affected_ids["doc_id"], "left_anti"
    ).union(redacted)


def _extract_matches(detector_index: int, detector: SecretDetector) -> Column:
    """Extract matches in order, each with its ``value`` and the ``lengths`` of the full match and preceding gap."""
    pattern = lit(detector.pattern)
    lengths = zip_with(
        split("text", pattern),
        regexp_extract_all("text", pattern, 0),
        lambda gap, match: struct(
            length(gap).alias("skipped"), length(match).alias("matched")
        ),
    )
    values = regexp_extract_all("text", pattern, detector.group)
    matches = arrays_zip(lengths.alias("lengths"), values.alias("value"))
    return struct(
        lit(detector_index).alias("detector"),
        lit(detector.kind).alias("kind"),
        lit(detector.min_length).alias("min_length"),
        when(col("text").rlike(detector.pattern), matches).alias("found"),
    )


def _find_candidates(texts: DataFrame) -> DataFrame:
    """Return every detector's matches, with their offsets, a hash of the value and whether it looks ``generated``."""
    doc_cols = ("doc_id", "owner_hash", "repository_hash")
    char_freqs_expr = "transform(sequence(33, 126), code -> 1 - octet_length(replace(value, chr(code))) / octet_length(value))"
    entropy_expr = f"aggregate({char_freqs_expr}, 0D, (bits, share) -> bits - coalesce(share * log2(share), 0D))"
    is_token_like = f"value RLIKE '[0-9]' AND value RLIKE '[A-Za-z]' AND NOT value RLIKE '{PLACEHOLDER_PATTERN}'"
    return (
        texts.select(
            *doc_cols,
            inline(
                array(*(_extract_matches(*entry) for entry in enumerate(DETECTORS)))
            ),
        )
        .selectExpr(
            *doc_cols,
            "detector",
            "kind",
            "min_length",
            "posexplode(found) AS (number, match)",
        )
        .select("*", "match.*")
        .selectExpr(
            *doc_cols,
            "detector",
            "kind",
            "min_length",
            "number",
            "lengths.*",
            "length(value) AS length",
            "sha2(value, 256) AS value_hash",
            f"{is_token_like} AND {entropy_expr} >= {MIN_ENTROPY_BITS} AS generated",
        )
        .withColumns(
            column_exprs(
                end="sum(skipped + matched) OVER (PARTITION BY doc_id, detector ORDER BY number)"
            )
        )
        .filter("length >= min_length")
        .withColumns(column_exprs(start="end - length", match_start="end - matched"))
        .select(
            *doc_cols,
            "detector",
            "kind",
            "start",
            "end",
            "match_start",
            "value_hash",
            "generated",
        )
    )
