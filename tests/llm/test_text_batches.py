"""Tests that tasks receive long texts in small batches. All texts are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.corpora import column, documents, generate_text
from tests.llm.test_odd_tables import write_corpus
from tickyield.llm import arrays, simhash, tokenizer, toxicity
from tickyield.llm.corpus import read_corpus
from tickyield.session import session_setting

READER_BATCH_SIZE_KEY = "spark.sql.parquet.columnarReaderBatchSize"
ARROW_MAX_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
N_TEXTS, TEXT_BYTES = 200, 60_000


@pytest.fixture(autouse=True)
def default_batch_sizes(spark):
    with session_setting(spark, READER_BATCH_SIZE_KEY, "1"), session_setting(
        spark, ARROW_MAX_BYTES_KEY, "1"
    ):
        spark.conf.unset(READER_BATCH_SIZE_KEY)
        spark.conf.unset(ARROW_MAX_BYTES_KEY)
        yield


@pytest.fixture(scope="module")
def long_texts(spark, tmp_path_factory):
    texts = [
        (f"{generate_text(seed, 100)} " * 200)[:TEXT_BYTES] for seed in range(N_TEXTS)
    ]
    return write_corpus(
        documents(spark, texts, 1), tmp_path_factory.mktemp("long-texts"), {}
    )


@pytest.mark.parametrize(
    ("module", "job"),
    [
        (toxicity, corpus_pipeline.remove_toxic),
        (simhash, corpus_pipeline.remove_near_duplicates),
        (tokenizer, corpus_pipeline.pack_sequences),
        (
            simhash,
            lambda spark, docs, data_dir: simhash.find_near_duplicate_groups(docs),
        ),
    ],
)
def test_processes_all_texts_without_oversized_batches(
    spark, long_texts, monkeypatch, module, job
):
    total_bytes = spark.sparkContext.accumulator(0)
    n_oversized = spark.sparkContext.accumulator(0)

    def record_batch_sizes(batches):
        for batch in batches:
            total_bytes.add(batch.nbytes)
            n_oversized.add(int(batch.nbytes > 5 << 20))
            yield from arrays.chunks([batch])

    monkeypatch.setattr(module, "chunks", record_batch_sizes)
    assert set(
        column(job(spark, read_corpus(spark, long_texts), long_texts), "doc_id")
    ) == set(range(N_TEXTS))
    assert total_bytes.value >= N_TEXTS * TEXT_BYTES
    assert n_oversized.value == 0


def test_pipeline_limits_reader_batch_size_and_preserves_session_settings(
    spark, long_texts, monkeypatch
):
    def get_batch_settings():
        return [
            spark.conf.get(key, None)
            for key in (READER_BATCH_SIZE_KEY, ARROW_MAX_BYTES_KEY)
        ]

    stage_settings = []
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            (
                "only",
                lambda _, docs, data_dir: stage_settings.extend(get_batch_settings())
                or docs,
            )
        ],
    )
    spark.conf.set(ARROW_MAX_BYTES_KEY, "2m")
    corpus_pipeline.run(spark, long_texts)
    assert stage_settings == ["128", "2m"] and get_batch_settings() == [None, "2m"]
