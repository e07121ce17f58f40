"""Tests for the toxicity and URL classifiers on held-out data, and for URL rules. Insults and URLs are synthetic."""

from random import Random

import numpy as np
import pytest
from pytest import approx

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    generate_text,
    collect_records,
)
from tests.tables import create_df, collect_sorted_rows
from tickyield.llm import queries
from tickyield.llm.copies import deduplicate_by_rank
from tickyield.llm.linear import sigmoid
from tickyield.llm.toxicity import (
    drop_toxic,
    non_negative_risk_slopes,
    score_toxicity,
    train_toxicity,
)
from tickyield.llm.url_filter import UrlRule, classify_urls, train_url_model

LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_text(
    seed: int, n_words: int, insults=("dolt", "Nitwit,", "BLÖDIAN!")
) -> str:
    rng = Random(seed)
    words = generate_text(seed, n_words).split()
    return " ".join(
        rng.choice(insults) if i % 25 == 5 else word for i, word in enumerate(words)
    )


def test_detects_unlabelled_toxic_documents_from_few_positives_and_class_prior(spark):
    texts = [
        generate_toxic_text(seed, 80) if seed % 8 == 0 else generate_text(seed, 80)
        for seed in range(640)
    ]
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, 1) for doc_id in range(0, 240, 8)] + [(0, 0), (1, None), (None, 1)],
    )
    model = train_toxicity(
        documents(spark, texts), labels, prior=1 / 8, max_unlabelled=400
    )
    eval_texts = [
        *texts[240:],
        generate_toxic_text(1, 30_000),
        generate_toxic_text(2, 80, ["dolts", "nitwitted"]),
        generate_text(1, 30_000),
    ]
    scores = column(
        score_toxicity(documents(spark, eval_texts + EDGE_CASE_TEXTS), model), "score"
    )
    assert [i for i, score in enumerate(scores) if score >= 0.5] == [
        *range(0, 400, 8),
        400,
    ]
    assert (
        scores[401] == max(score for score in scores if score < 0.5) > 2 * scores[402]
    )
    assert 0 <= min(scores) == scores[-len(EDGE_CASE_TEXTS)] and max(scores) <= 1

    retrained_model = train_toxicity(
        documents(spark, texts, 5), labels, prior=1 / 8, max_unlabelled=400
    )
    assert (
        retrained_model.classifier.weights.tolist() == model.classifier.weights.tolist()
    )


def test_deduplication_keeps_one_document_per_group_and_prefers_ranked(spark):
    text = generate_text(1, 400)
    texts = [
        text,
        f"{text} More.",
        text.replace(" ", "\n"),
        generate_text(2, 400),
        generate_text(2, 400),
        "",
        " \n",
        "one",
        "one two",
    ]
    ranks = create_df(spark, "doc_id bigint, rank int", [(1, 5), (2, 3), (99, 9)])
    expected = [(1, 5), (3, None), (5, None), (7, None), (8, None)]
    for n_partitions in (1, 4):
        assert (
            collect_sorted_rows(
                deduplicate_by_rank(documents(spark, texts, n_partitions), ranks),
                "doc_id",
                "rank",
            )
            == expected
        )


def test_heavily_duplicated_toxic_document_does_not_bias_classifier(spark):
    topic = "orchard harvest lantern meadow"
    texts = [
        generate_toxic_text(seed, 80) if seed % 8 == 0 else generate_text(seed, 80)
        for seed in range(400)
    ]
    duplicates = [
        f"{generate_toxic_text(999, 300)} {topic} {topic} copy{i}" for i in range(200)
    ]
    labels = [
        *((doc_id, int(doc_id % 8 == 0)) for doc_id in range(240)),
        *((doc_id, 1) for doc_id in range(400, 600)),
    ]
    model = train_toxicity(
        documents(spark, texts + duplicates), create_df(spark, LABELS_SCHEMA, labels)
    )
    eval_docs = documents(
        spark, [*texts[240:], duplicates[0], f"{generate_text(1000, 20)} {topic}"]
    )
    assert column(drop_toxic(eval_docs, model), "doc_id") == [
        i for i in range(162) if i % 8
    ]


@pytest.mark.parametrize(
    "margins", [[0.3, -0.2, 0.1, 0.4, -1.0], [5.0, 4.0, -6.0, -5.0, -7.0]]
)
def test_non_negative_risk_gradient_matches_finite_differences(margins):
    def clean_risk(logits):
        return sigmoid(logits[2:]).mean() - 0.3 * sigmoid(logits[:2]).mean()

    def objective(logits):
        return (
            0.3 * sigmoid(-logits[:2]).mean() + clean_risk(logits)
            if clean_risk(logits) > 0
            else -clean_risk(logits)
        )

    margins = np.array(margins)
    numeric_gradient = [
        (objective(margins + step) - objective(margins - step)) / 2e-6
        for step in 1e-6 * np.eye(5)
    ]
    assert non_negative_risk_slopes(margins, np.arange(5) < 2, 0.3) == approx(
        numeric_gradient, rel=1e-4
    )


def test_toxicity_scores_are_zero_without_positive_examples(spark):
    # Deliberately append invalid UTF-8 bytes to the first text.
    docs = documents(spark, [generate_toxic_text(1, 50), None]).selectExpr(
        "doc_id", "concat(text, string(X'FFC3')) AS text"
    )
    model = train_toxicity(docs, create_df(spark, LABELS_SCHEMA, [(0, 0), (77, 1)]))
    assert column(score_toxicity(docs, model), "score") == [0, 0]


def test_predicts_held_out_labels_without_leakage(spark, medium_market, tmp_path):
    labels = spark.read.parquet(f"{medium_market}/labels.parquet")
    scores = queries.toxicity_scores(spark, medium_market)
    pairs = collect_sorted_rows(
        scores.filter("held_out").join(labels, "doc_id"), "toxic", "predicted"
    )
    assert pairs.count((1, 1)) > pairs.count((1, 0)) and pairs.count(
        (0, 1)
    ) <= 0.02 * len(pairs)

    flipped_labels = labels.join(scores, "doc_id").selectExpr(
        "doc_id", "if(held_out, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{medium_market}/documents.parquet")
    assert collect_records(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == collect_records(scores)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    rules = [
        UrlRule("block", "net", "/"),
        UrlRule("allow", "example.net", "/en/"),
        UrlRule("allow", "org", "/fr/"),
    ]
    cases = {
        "https://WWW.Example.NET/en/1?q=/de/#top": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?to=http://a.org/fr/": ("example.net", "", None, "allow"),
        "ftp://net/#x": ("net", "/", "net/", "block"),
        "x://Éa.internet/\n": ("Éa.internet", "/\n", None, "allow"),
        "http://a.org/fr/"
        + "x" * 50_000: ("a.org", "/fr/" + "x" * 50_000, "org/fr/", "block"),
        "example.net/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    untrained_model = train_url_model(
        create_df(spark, "url string, blocked int", [("http://a.net/", 1), (None, 0)])
    )
    pages = create_df(
        spark,
        "page_id bigint, url string",
        [*enumerate(cases), (0, None), (None, "http://a.net/")],
    )
    rules.append(UrlRule("block", "org", "/fr/"))
    classified = classify_urls(
        pages.selectExpr("*", "1 AS host", "2 AS fit"), rules, untrained_model
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            classified, "page_id", "host", "path", "rule", "verdict"
        )
    ] == list(cases.values())
    assert classify_urls(pages.limit(0), [], untrained_model).count() == 0


def test_url_classifier_generalizes_to_unseen_hosts(spark):
    rng, rows = Random(7), []
    for seed in range(600):
        name, page = generate_text(seed, 2).lower().rstrip(".").split()
        topic = rng.choice(
            ["casino", "pills", "lottery"]
            if seed % 4 == 0
            else ["news", "garden", "school", "maps"]
        )
        host_and_path = (
            f"{name}{topic}{seed}.test/{page}"
            if seed % 3
            else f"{name}{seed}.test/{topic}/{page}"
        )
        rows.append((seed, f"https://{host_and_path}", int(seed % 4 == 0)))
    pages = create_df(spark, "page_id bigint, url string, blocked int", rows)
    classified = classify_urls(
        pages.filter("page_id >= 300"),
        [],
        train_url_model(pages.filter("page_id < 300"), 100),
    )
    pairs = collect_sorted_rows(classified.join(pages, "page_id"), "blocked", "verdict")
    assert pairs.count((1, "block")) + pairs.count((0, "allow")) >= 0.98 * 300
