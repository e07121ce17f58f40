"""Tests for quality statistics, Kneser-Ney perplexity and context-tree scores against reference implementations."""

import math
import re
import zlib
from collections import Counter, defaultdict
from random import Random

import pytest
from pytest import approx

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    generate_text,
    collect_records,
    split_on_whitespace,
)
from tickyield.llm import counts, queries
from tickyield.llm.likelihood import compute_context_tree_scores
from tickyield.llm.quality import (
    STATISTIC_COLUMNS,
    evaluate_quality,
    compute_perplexities,
    compute_text_statistics,
)

TEXTS = [*EDGE_CASE_TEXTS, *(generate_text(seed, 40) for seed in range(30))]


def extract_ngrams(data: bytes, width: int) -> list[bytes]:
    padded = b"\xfe" * (width - 1) + data + b"\xff"
    return [padded[i : i + width] for i in range(len(data) + 1)]


def test_text_statistics_match_reference(spark):
    def reference_statistics(text):
        words = split_on_whitespace(text, lower=False)
        lines = [line for line in text.split("\n") if split_on_whitespace(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        frequency = Counter(trigrams)
        repeated = {
            i + offset
            for i, trigram in enumerate(trigrams)
            if frequency[trigram] > 1
            for offset in range(3)
        }
        n_symbols = len(re.findall(r"[#*$%&|<>]", text))
        return [
            len(words),
            sum(map(len, words)),
            n_symbols,
            len(lines) - len(set(lines)),
            len(repeated),
        ]

    texts = [
        *TEXTS,
        "a a a a",
        "a b c",
        "a b c",
        "A b c a b c",
        "<b>$5 & 6%</b> | #*",
        generate_text(1, 250_000),
    ]
    rows = collect_records(compute_text_statistics(documents(spark, texts)))
    assert [[row[name] for name in STATISTIC_COLUMNS] for row in rows] == [
        reference_statistics(text or "") for text in texts
    ]


class ReferenceKneserNey:
    """Recursive, dictionary-based reference implementation of Kneser-Ney smoothing. Singleton n-grams are pruned."""

    def __init__(self, texts: list[bytes], order: int):
        raw_counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in extract_ngrams(text, order)
            for start in range(order)
        )
        continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
        self.raw = raw_counts
        self.after = defaultdict(dict)
        self.sizes = Counter()
        for ngram, count in raw_counts.items():
            count = (
                count
                if len(ngram) == order or ngram[0] == 0xFE
                else continuation_counts[ngram]
            )
            self.after[ngram[:-1]][ngram] = count
            self.sizes[len(ngram), count] += 1

    def discount(self, ngram: bytes, count: int) -> float:
        if self.raw[ngram] <= 1:
            return count
        k = min(count, 3)
        n = [self.sizes[len(ngram), frequency] for frequency in range(5)]
        estimate = (
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
            if n[k] and n[1] + n[2]
            else 0
        )
        return estimate if 0 < estimate < k else k / 2

    def probability(self, ngram: bytes) -> float:
        if not ngram:
            return 1 / 256
        successors = self.after[ngram[:-1]]
        backoff_prob = self.probability(ngram[1:])
        count = successors.get(ngram, 0)
        total_discount = sum(self.discount(*entry) for entry in successors.items())
        return (
            (count - self.discount(ngram, count) + total_discount * backoff_prob)
            / sum(successors.values())
            if successors
            else backoff_prob
        )


@pytest.mark.parametrize(("order", "broadcast_keys"), [(5, 10**6), (3, 100), (1, 0)])
def test_perplexities_match_reference_regardless_of_broadcast_limit(
    spark, monkeypatch, order, broadcast_keys
):
    monkeypatch.setattr(counts, "MAX_BROADCAST_KEYS", broadcast_keys)
    encoded_texts = [(text or "").encode() for text in TEXTS]
    langs = ["unseen"] + ["en", "fr", None] * 13
    models = {
        lang: ReferenceKneserNey(
            [
                text
                for i, text in enumerate(encoded_texts)
                if langs[i] == lang and i % 4
            ],
            order,
        )
        for lang in set(langs)
    }
    assert sum(
        models["en"].probability(b" lom"[5 - order :] + bytes([byte]))
        for byte in range(256)
    ) == approx(1)
    expected = [
        math.exp(
            -sum(
                math.log(models[lang].probability(ngram))
                for ngram in extract_ngrams(text, order)
            )
            / (len(text) + 1)
        )
        for text, lang in zip(encoded_texts, langs, strict=True)
    ]
    actual = compute_perplexities(
        documents(spark, TEXTS, lang=langs), order, training="doc_id % 4 > 0"
    )
    assert column(actual, "perplexity") == approx(expected)


def test_per_language_perplexity_bounds_reject_noise_and_templates_despite_duplicates(
    spark,
):
    rng = Random(6)
    foreign_texts = [
        " ".join(f"{word}{word}q" for word in generate_text(seed, 150).split())
        for seed in range(60)
    ]
    clean_texts = [generate_text(seed, 150) for seed in range(60)] + [
        generate_text(99, 150)
    ] * 3
    # Synthetic low-quality texts: random letters, markup, a repetitive template, and text in the wrong language.
    low_quality_texts = [
        " ".join(
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(150)
        ),
        generate_text(200, 150).replace(" ", " | "),
        " ".join("lo" * (20 + i) for i in range(60)),
        foreign_texts[0],
    ]
    duplicate_heavy_texts = [generate_text(seed, 150) for seed in range(300, 320)] + [
        generate_text(320, 150)
    ] * 40
    texts = [
        *clean_texts,
        *low_quality_texts,
        generate_text(7, 49),
        "to be or not " * 20,
        *foreign_texts,
        *duplicate_heavy_texts,
    ]
    langs = ["en"] * 69 + ["xx"] * 60 + [None] * 60
    rows = collect_records(evaluate_quality(documents(spark, texts, lang=langs)))
    assert [row["doc_id"] for row in rows if row["base_failed"]] == [67, 68]
    assert [row["doc_id"] for row in rows[:149] if not row["kept"]] == list(
        range(63, 69)
    )
    assert (
        rows[63]["perplexity"] > rows[63]["max_perplexity"]
        and rows[65]["perplexity"] < rows[65]["min_perplexity"]
    )


def log_weighted(pairs: list[tuple[bytes, int]]) -> float:
    """Compute the context-tree weighted log probability of (context, bit) pairs directly from the definition."""
    bit_counts = [0, 0]
    log_kt = 0.0
    children = defaultdict(list)
    for context, bit in pairs:
        log_kt += math.log((bit_counts[bit] + 0.5) / (sum(bit_counts) + 1))
        bit_counts[bit] += 1
        if context:
            children[context[-1]].append((context[:-1], bit))
    log_children = sum(map(log_weighted, children.values())) if children else log_kt
    return max(log_kt, log_children) + math.log(
        (1 + math.exp(-abs(log_kt - log_children))) / 2
    )


@pytest.mark.parametrize(("depth", "broadcast_keys"), [(4, 10**6), (2, 20)])
def test_context_tree_scores_are_ratios_of_weighted_probabilities(
    spark, monkeypatch, depth, broadcast_keys
):
    def iter_bit_decisions(text):
        for ngram in extract_ngrams(
            "".join(f"{word} " for word in split_on_whitespace(text)).encode(),
            depth + 1,
        ):
            yield from (
                (
                    (256 + ngram[-1]) >> (8 - bit),
                    (ngram[:-1], ngram[-1] >> (7 - bit) & 1),
                )
                for bit in range(8)
            )

    monkeypatch.setattr(counts, "MAX_BROADCAST_KEYS", broadcast_keys)
    monkeypatch.setattr("tickyield.llm.context_tree.GRAMS_PER_GROUP", 30)
    eval_texts = [None, "Lo  MI\nlomi", "zq 🙂", "abab abab"]
    train_texts = ["abab abab", generate_text(1, 30), "lo mi " * 9, ""]
    trees = defaultdict(list)
    for tree, pair in (
        decision for text in train_texts for decision in iter_bit_decisions(text)
    ):
        trees[tree].append(pair)
    expected = [
        sum(
            log_weighted([*trees[tree], pair]) - log_weighted(trees[tree])
            for tree, pair in iter_bit_decisions(text)
        )
        for text in eval_texts
    ]
    actual = compute_context_tree_scores(
        documents(spark, eval_texts + train_texts), "doc_id >= 4", depth
    )
    assert column(actual, "score")[:4] == approx(
        [value / math.log(10) for value in expected]
    )


def test_untrained_model_scores_long_text_at_eight_bits_per_byte(spark):
    text = generate_text(1, 2000) * 250
    (row,) = collect_records(
        compute_context_tree_scores(documents(spark, [text]), "false")
    )
    assert (row["n_bytes"], row["bits_per_byte"]) == (len(text.encode()) + 2, approx(8))


def test_likelihood_report_includes_unigram_baseline_and_compresses_held_out_text(
    spark, small_market
):
    texts = column(spark.read.parquet(f"{small_market}/documents.parquet"), "text")
    tokenized = [[*split_on_whitespace(text), None] for text in texts]
    held_out_mask = [
        zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in range(len(tokenized))
    ]
    train_counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized, held_out_mask)
        if not is_held_out
        for token in tokens
    )
    smoothed_total = train_counts.total() + 0.1 * (len(train_counts) + 1)
    rows = collect_records(queries.likelihood_scores(spark, small_market))
    for row, tokens, is_held_out in zip(rows, tokenized, held_out_mask, strict=True):
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (
            is_held_out,
            len(tokens),
            train_counts.total(),
        )
        assert row["n_known"] == sum(token in train_counts for token in tokens)
        assert row["base_score"] == approx(
            sum(
                math.log10((train_counts[token] + 0.1) / smoothed_total)
                for token in tokens
            )
        )
    held_out_bits_per_byte = [row["bits_per_byte"] for row in rows if row["held_out"]]
    assert sum(held_out_bits_per_byte) / len(held_out_bits_per_byte) < 3
