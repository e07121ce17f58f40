"""Every operator and stage on tables with nulls, repeats, clashing columns or no rows, and the whole pipeline."""

from concurrent.futures import ThreadPoolExecutor
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    column,
    documents,
    generate_text,
    collect_records,
    unpack_token_ids,
)
from tests.tables import create_df
from tickyield.llm import queries
from tickyield.llm.tokenizer import get_tokenizer_path

BENCHMARK_ITEM = generate_text(1000, 30)
# A credential and an insult, both made up for the test.
SECRET, INSULT = "token=k8Zr1xQw7v", "nitwit"

CONFLICTING_COLUMNS = [
    "count",
    "model",
    "training",
    "score",
    "fingerprint",
    "start",
    "end",
    "lane",
    "words",
    "hash",
    "whole",
]
CONFLICTING_COLUMNS += [
    "doc",
    "gaps",
    "rest",
    "ids",
    "toxic",
    "item_id",
    "kind",
    "n_words",
    "firsts",
    "shard",
    "with.dot",
]

PER_DOCUMENT_QUERIES = [
    queries.packed_pieces,
    queries.quality_verdicts,
    queries.texts_without_repeats,
    queries.simhash_groups,
    queries.token_file_index,
    queries.toxicity_scores,
    queries.secret_report,
    queries.likelihood_scores,
]


def write_corpus(docs: DataFrame, folder, toxic: dict[int, int]) -> str:
    spark = docs.sparkSession
    docs.write.parquet(str(folder / "documents.parquet"))
    create_df(spark, "doc_id bigint, toxic int", list(toxic.items())).write.parquet(
        str(folder / "labels.parquet")
    )
    create_df(
        spark, "item_id bigint, text string", [(0, BENCHMARK_ITEM)]
    ).write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def parallel_map(function, items) -> list:
    with ThreadPoolExecutor(4) as threads:
        return list(threads.map(function, items))


@pytest.fixture(scope="module")
def tidy(spark):
    texts = [
        None,
        "",
        generate_text(1, 60),
        f"{generate_text(2, 60)} {SECRET}",
        f"{BENCHMARK_ITEM} {generate_text(3, 40)}",
        generate_text(1, 60),
    ]
    return documents(spark, texts, lang=["en", None] * 3, source=[None, "web"] * 3)


@pytest.fixture(scope="module")
def untidy(spark, tidy):
    extra = documents(
        spark, ["no id", "", None], doc_id=pa.array([None, 3, 4], pa.int64())
    )
    return (
        tidy.union(tidy)
        .union(extra)
        .selectExpr(
            "*",
            *(f"map(doc_id IS NULL, 7) AS `{name}`" for name in CONFLICTING_COLUMNS),
        )
    )


def test_repeats_and_further_columns_change_no_report(spark, tmp_path, tidy, untidy):
    folders = [
        write_corpus(docs, tmp_path / name, {2: 1})
        for name, docs in (("tidy", tidy), ("untidy", untidy))
    ]

    def compare(report):
        expected, found = (collect_records(report(spark, folder)) for folder in folders)
        assert found == [pytest.approx(row) for row in expected], report.__name__
        return [row["doc_id"] for row in found]

    assert parallel_map(compare, [*PER_DOCUMENT_QUERIES, queries.benchmark_leaks]) == [
        list(range(6))
    ] * len(PER_DOCUMENT_QUERIES) + [[4]]


def test_filters_pass_further_columns_through(spark, tmp_path, untidy):
    folder = write_corpus(untidy, tmp_path, {})

    def kept(stage):
        result = stage[1](spark, untidy, folder)
        assert result.dtypes == untidy.dtypes
        rows = collect_records(result)
        assert rows[0]["text"] is None and all(
            row[name] == [(False, 7)] for row in rows for name in CONFLICTING_COLUMNS
        )
        return [row["doc_id"] for row in rows]

    everything = list(range(6))
    assert parallel_map(kept, corpus_pipeline.STAGES[:-1]) == [
        everything,
        [0, 2, 3, 4],
        [0, 1, 2, 3, 5],
        everything,
    ]


def test_an_empty_table_gives_empty_results(spark, tmp_path, tidy):
    folder = write_corpus(tidy.limit(0), tmp_path, {})
    reports = [corpus_pipeline.run, *PER_DOCUMENT_QUERIES, queries.benchmark_leaks]
    assert parallel_map(
        lambda report: collect_records(report(spark, folder)), reports
    ) == [[]] * len(reports)


def test_decontamination_and_secret_scans_run_no_python_in_tasks(
    spark, tmp_path, tidy, monkeypatch
):
    plans, write = [], type(tidy).write.fget

    def recording(rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return write(rows)

    folder = write_corpus(tidy, tmp_path, {})
    monkeypatch.setattr(type(tidy), "write", property(recording))
    for stage in (corpus_pipeline.remove_benchmark_leaks, corpus_pipeline.mask_secrets):
        recording(
            stage(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
        )
    for node in (
        "EvalPython",
        "InPandas",
        "InArrow",
        "ExistingRDD",
        "Cartesian",
        "NestedLoop",
    ):
        assert not any(node in plan for plan in plans)


def test_every_stage_of_the_pipeline_takes_effect(spark, tmp_path):
    random = Random(9)
    clean = [generate_text(seed, 60) for seed in range(200)]
    toxic = [
        " ".join(random.sample([*generate_text(seed, 60).split(), INSULT, INSULT], 62))
        for seed in range(200, 230)
    ]
    texts = [
        *clean,
        *toxic,
        clean[5].replace(" ", "\n"),
        f"{generate_text(300, 200)} {BENCHMARK_ITEM}",
        f"{generate_text(301, 9)} {SECRET}",
    ]
    labels = {doc_id: int(doc_id >= 200) for doc_id in range(0, 230, 2)}
    pieces = corpus_pipeline.run(
        spark, write_corpus(documents(spark, texts), tmp_path, labels)
    )
    assert column(pieces, "doc_id") == [*range(200), 232]
    masked = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json")).encode(
        f"{generate_text(301, 9)} token=[REDACTED]"
    )
    assert unpack_token_ids(column(pieces, "ids")[-1]) == [*masked.ids, 1]


def test_a_stopped_pipeline_goes_on_after_its_last_finished_stage(
    spark, tmp_path, tidy, monkeypatch
):
    folder = write_corpus(tidy, tmp_path / "tables", {})
    started = []

    def run(second: str) -> list[int]:
        def keeping(name, condition):
            return name, lambda spark, docs, folder: started.append(name) or docs.where(
                condition
            )

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [keeping("first", "doc_id > 0"), keeping("second", second)],
        )
        return column(
            corpus_pipeline.run(spark, folder, str(tmp_path / "output")), "doc_id"
        )

    with pytest.raises(Exception, match="stopped"):
        run("if(doc_id = 3, raise_error('stopped'), true)")
    assert run("doc_id <> 2") == run("doc_id <> 2") == [1, 3, 4, 5] and started == [
        "first",
        "second",
        "second",
    ]
    documents(spark, ["new"], doc_id=[9]).write.parquet(
        f"{folder}/documents.parquet", mode="append"
    )
    assert run("doc_id <> 2") == [1, 3, 4, 5, 9]
