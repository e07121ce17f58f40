"""Predefined reports. Each applies one operator to a folder of tables and summarizes its output for comparison."""

from pyspark.sql import DataFrame, SparkSession

from tickyield.functions.sql import agg_exprs, column_exprs
from tickyield.llm.corpus import select_document_texts, held_out, read_corpus
from tickyield.llm.decontamination import find_benchmark_matches
from tickyield.llm.likelihood import compute_context_tree_scores, compute_unigram_scores
from tickyield.llm.packing import pack_documents
from tickyield.llm.quality import evaluate_quality
from tickyield.llm.secret_scan import BASE_DETECTORS, find_secrets
from tickyield.llm.sentence_spans import remove_repeated_spans
from tickyield.llm.simhash import find_near_duplicate_groups
from tickyield.llm.token_files import read_token_files, write_token_files
from tickyield.llm.tokenizer import get_tokenizer_path
from tickyield.llm.toxicity import score_toxicity, train_toxicity
from tickyield.workspace import generate_unique_path


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        read_corpus(spark, folder), get_tokenizer_path("word_bpe_49k.json"), end_id=1
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and perplexity, and whether it passes the quality filters."""
    return evaluate_quality(read_corpus(spark, folder))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with duplicates of earlier spans removed, and the amount removed."""
    return remove_repeated_spans(read_corpus(spark, folder))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the lowest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus(spark, folder))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def token_file_index(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as encoded token files, then read them back to list each document's offset and checksum."""
    output = output or generate_unique_path(spark, "token-files")
    write_token_files(
        read_corpus(spark, folder),
        output,
        get_tokenizer_path("byte_bpe_50k.json"),
        end_id=2,
    )
    return read_token_files(spark, output).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels for model evaluation."""
    docs = read_corpus(spark, folder)
    labels = read_corpus(spark, folder, "labels")
    scores = score_toxicity(
        docs, train_toxicity(docs, labels.filter(f"NOT {held_out(5)}"))
    )
    return scores.selectExpr(
        "doc_id",
        f"{held_out(5)} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return contaminated documents paired with the benchmark items they contain."""
    return find_benchmark_matches(
        read_corpus(spark, folder), read_corpus(spark, folder, "benchmark")
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secret counts by kind and status, their spans, and a hash of the base detectors' spans.

    A base detector's span covers the full match, so an assignment's span starts at the variable name.
    """
    docs = read_corpus(spark, folder)
    is_base = f"detector < {len(BASE_DETECTORS)}"
    kind_aggs = {
        f"n_{detector.kind}": f"count_if(kind = '{detector.kind}')"
        for detector in BASE_DETECTORS
    }
    status_aggs = {
        f"n_{status}": f"count_if(status = '{status}')"
        for status in ("live", "weak", "example")
    }
    spans_expr = "collect_list(struct(start, detector, concat_ws(':', kind, start, end) AS span))"
    span_aggs = {
        "spans": f"array_join(array_sort({spans_expr}).span, ',')",
        "base": f"array_join(array_sort({spans_expr} FILTER (WHERE {is_base})).span, ',')",
    }
    secrets = find_secrets(docs).withColumns(
        column_exprs(start=f"if({is_base}, match_start, start)")
    )
    secrets_by_doc = secrets.groupBy("doc_id").agg(
        *agg_exprs(**kind_aggs, **status_aggs, **span_aggs)
    )
    report = (
        select_document_texts(docs)
        .select("doc_id")
        .join(secrets_by_doc, "doc_id", "left")
        .fillna(0)
        .fillna("")
    )
    return report.selectExpr(
        "doc_id", *kind_aggs, "sha2(base, 256) AS base_sha256", "spans", *status_aggs
    )


def likelihood_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under the context-tree and unigram models, with a tenth held out."""
    docs = read_corpus(spark, folder)
    training_filter = f"NOT {held_out(10)}"
    baseline = compute_unigram_scores(docs, training_filter).withColumnRenamed(
        "score", "base_score"
    )
    return baseline.join(
        compute_context_tree_scores(docs, training_filter), "doc_id"
    ).selectExpr(
        "doc_id",
        f"{held_out(10)} AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_bytes",
        "bits_per_byte",
    )
