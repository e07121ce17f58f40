"""Tests for near-duplicate detection, repeated span removal and decontamination against brute-force references."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    generate_text,
    collect_records,
    split_on_whitespace,
)
from tests.tables import create_df, collect_sorted_rows
from tickyield.llm import corpus, simhash
from tickyield.llm.decontamination import drop_contaminated, find_benchmark_matches
from tickyield.llm.sentence_spans import SpanRule, remove_repeated_spans
from tickyield.session import session_setting


def plain_fingerprint(text: str | None) -> int:
    words = split_on_whitespace(text)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42)
        for i in range(max(len(words) - 2, 1))
    ]
    majority_bits = [
        bit
        for bit in range(64)
        if words and 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return sum(1 << bit for bit in majority_bits)


def reference_simhash_groups(fingerprints: list[int], radius: int) -> list[int]:
    group_ids = list(range(len(fingerprints)))
    for a, b in combinations(range(len(fingerprints)), 2):
        if (
            group_ids[a] != group_ids[b]
            and (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
        ):
            low, high = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                low if group_id == high else group_id for group_id in group_ids
            ]
    return group_ids


def test_simhash_fingerprints_and_groups_match_reference(spark):
    long_text = generate_text(1, 1500)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.upper().replace("É", "é"),
        long_text + " More.",
        generate_text(2, 1500),
        "a b c d",
        "a b c d",
    ]
    rows = collect_records(simhash.find_near_duplicate_groups(documents(spark, texts)))
    fingerprints = list(map(plain_fingerprint, texts))
    assert [row["fingerprint"] % 2**64 for row in rows] == fingerprints
    assert [row["component_id"] for row in rows] == reference_simhash_groups(
        fingerprints, 2
    )
    assert [row["component_id"] for row in rows[:3] + rows[10:]] == [
        0,
        0,
        0,
        10,
        10,
        10,
        13,
        14,
        14,
    ]


@pytest.mark.parametrize(("radius", "tile"), [(0, 1024), (2, 8), (5, 1024)])
def test_tiled_search_finds_transitive_matches_and_dense_clusters(
    spark, monkeypatch, radius, tile
):
    rng = Random(radius)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(60))]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), rng.randint(0, radius + 1))
        fingerprints.append(
            rng.choice(fingerprints[-30:]) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints += [0xABCDEF << 40 | rng.getrandbits(14) for _ in range(200)]
    rng.shuffle(fingerprints)
    signed_rows = [
        (doc_id, (value + 2**63) % 2**64 - 2**63)
        for doc_id, value in enumerate(fingerprints)
    ]
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, _: docs)
    monkeypatch.setattr(simhash, "TILE_FINGERPRINTS", tile)
    monkeypatch.setattr(simhash, "LANE_FINGERPRINTS", 100)
    groups = simhash.find_near_duplicate_groups(
        create_df(spark, "doc_id bigint, fingerprint bigint", signed_rows),
        radius=radius,
    )
    assert column(groups, "component_id") == reference_simhash_groups(
        fingerprints, radius
    )


def reference_span_removal(texts: list[str | None], rule: SpanRule) -> list[list[str]]:
    def is_span(window):
        n_words = sum(map(len, window))
        return n_words >= rule.min_words and (
            len(window) >= rule.sentences or n_words >= rule.enough_words
        )

    seen, remaining = set(), []
    for text in texts:
        parts = re.split(r"""(?a)(?<=[.!?])\s|(?<=[.!?]["')\]])\s|\n""", text or "")
        sentences = [
            tuple(split_on_whitespace(part))
            for part in parts
            if split_on_whitespace(part)
        ]
        n_sentences, removed = len(sentences), set()
        windows = [
            (a, b)
            for a in range(n_sentences)
            for b in range(a + 1, n_sentences + 1)
            if is_span(sentences[a:b])
        ]
        spans = {
            min(window for window in windows if window[0] == start)
            for start, _ in windows
        }
        spans |= set(
            sorted(window for window in windows if window[1] == n_sentences)[-1:]
        )
        for start, stop in sorted(spans):
            words = sum(sentences[start:stop], ())
            removed |= set(range(start, stop)) if words in seen else set()
            seen.add(words)
        remaining.append(
            [
                word
                for i, sentence in enumerate(sentences)
                if i not in removed
                for word in sentence
            ]
        )
    return remaining


@pytest.mark.parametrize("rule", [SpanRule(), SpanRule(2, 1, 10**6)])
def test_span_removal_matches_brute_force(spark, rule):
    rng = Random(4)
    passages = [generate_text(seed, 45) for seed in range(5)] + [
        'He said "no!" (Yes.) So?\nA heading'
    ]
    parts = (
        [
            rng.choice([*passages, generate_text(rng.randrange(9, 999), 20)])
            for _ in range(4)
        ]
        for _ in range(40)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(rng.choice(" \n").join(part) for part in parts),
        generate_text(7, 900),
        generate_text(7, 1100),
    ]
    rows = collect_records(remove_repeated_spans(documents(spark, texts), rule))
    assert [split_on_whitespace(row["text"]) for row in rows] == reference_span_removal(
        texts, rule
    )
    for row, text in zip(rows, texts, strict=True):
        assert row["removed_words"] == len(split_on_whitespace(text)) - len(
            split_on_whitespace(row["text"])
        )
        assert row["removed_chars"] == len(text or "") - len(row["text"])


def test_span_removal_preserves_first_occurrence_and_surrounding_text(spark):
    passage = (
        "One two three four five six. Seven eight nine ten é twelve!\nA b c d e f g."
    )
    texts = [
        f"First.  {passage}",
        f"\tSécond. {passage.replace('One', 'ONE')}\n\nAfter  it.",
        passage,
        "Hi. Ho. Ha.",
    ]
    deduplicated = column(
        remove_repeated_spans(documents(spark, [*texts, texts[-1]])), "text"
    )
    assert deduplicated == [
        texts[0],
        "\tSécond. After  it.",
        "",
        "Hi. Ho. Ha.",
        "Hi. Ho. Ha.",
    ]


def plain_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(*(words[offset:] for offset in range(5))))


@pytest.mark.parametrize(("threshold", "broadcast_rows"), [(0.8, 10**6), (0.5, -1)])
def test_benchmark_search_matches_brute_force(
    spark, monkeypatch, threshold, broadcast_rows
):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", broadcast_rows)
    rng = Random(5)
    items = [
        generate_text(100 + size, size)
        for size in (4, 5, 6, 9, 14, 20, 36, 37, 70, 300)
    ] + [None, ""]
    items += [
        f"Which of the following is true of {generate_text(seed, 3)}"
        for seed in range(12)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join([generate_text(0, 20_000), *filter(None, items)]),
        "which of the following is true of",
    ]
    for seed in range(150):
        words = rng.choice(items[:10]).split()
        excerpt = " ".join(words[: round(len(words) * rng.uniform(0.4, 1.1))])
        texts.append(
            f"{generate_text(seed, 30)} {rng.choice([excerpt, excerpt.upper(), excerpt.replace(' ', ',\n')])} {generate_text(1, 9)}"
        )
    expected = [
        (doc_id, item_id, len(item_shingles & doc_shingles), len(item_shingles))
        for doc_id, doc_shingles in enumerate(map(plain_shingles, texts))
        for item_id, item_shingles in enumerate(map(plain_shingles, items))
        if item_shingles
        and Fraction(len(item_shingles & doc_shingles), len(item_shingles))
        >= Fraction(str(threshold))
    ]
    benchmark = create_df(spark, "item_id bigint, text string", list(enumerate(items)))
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        matches = find_benchmark_matches(
            documents(spark, texts), benchmark, threshold=threshold
        )
        assert (
            collect_sorted_rows(
                matches, "doc_id", "item_id", "shared_shingles", "item_shingles"
            )
            == expected
        )
    assert (
        min(Counter(n_shared == n_total for *_, n_shared, n_total in expected).values())
        > 10
    )


def test_containment_at_threshold_and_benchmark_edge_cases(spark):
    item = "a b c d e f g h i j k l m n"
    docs = documents(spark, [item[:-4], item[:-6], "clean"])
    benchmark_rows = [
        (1, item),
        (1, item),
        (1, item + " o"),
        (None, item),
        (2, "clean"),
    ]
    matches = find_benchmark_matches(
        docs, create_df(spark, "item_id bigint, text string", benchmark_rows)
    )
    assert collect_sorted_rows(matches, "doc_id", "item_id", "containment") == [
        (0, None, 0.8),
        (0, 1, 0.8),
    ]
    assert (
        drop_contaminated(
            docs, create_df(spark, "item_id bigint, text string", [])
        ).count()
        == 3
    )
