"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All stages except the
last preserve the input columns. See :mod:`tickyield.llm` for how edge-case rows are handled.

Each stage configures the session to use small text batches, which bounds executor memory. These settings persist after
the call because the result is evaluated lazily, on write. :func:`run` restores the original settings.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickyield.llm.corpus import (
    held_out,
    read_corpus,
    read_or_materialize,
    text_batches,
    configure_text_batches,
)
from tickyield.llm.decontamination import drop_contaminated
from tickyield.llm.packing import pack_documents
from tickyield.llm.secret_scan import redact_secrets
from tickyield.llm.simhash import drop_near_duplicates
from tickyield.llm.tokenizer import get_tokenizer_path
from tickyield.llm.toxicity import drop_toxic, train_toxicity
from tickyield.sources.tables import fingerprint_inputs
from tickyield.workspace import generate_unique_path

INPUT_TABLES = ("documents", "labels", "benchmark")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on ``labels``. Without positive labels, nothing is dropped."""
    configure_text_batches(spark)
    labels = read_corpus(spark, sf_dir, "labels").filter(f"NOT {held_out(5)}")
    return drop_toxic(docs, train_toxicity(docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group. Texts without words form one group."""
    configure_text_batches(spark)
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Texts with fewer than five words are always kept."""
    configure_text_batches(spark)
    return drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark"), shingle_words=5, threshold=0.8
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, except widely copied examples. No documents are dropped, and null texts stay null."""
    configure_text_batches(spark)
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids into 2,048-token sequences, one row per document piece. An empty text yields only the EOS id."""
    configure_text_batches(spark)
    pieces = pack_documents(
        docs, get_tokenizer_path("word_bpe_49k.json"), end_id=1, capacity=2048
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet.

    Results are written to the shared scratch directory, or to ``<output>/input_<version>/<stage>``. Rerunning with the
    same ``output`` resumes after the last completed stage. If the input files change, a new version is written
    alongside the old one.
    """
    output_dir = generate_unique_path(spark, "pipeline")
    if output:
        output_dir = f"{output}/input_{fingerprint_inputs(*(read_corpus(spark, sf_dir, name) for name in INPUT_TABLES))}"
    docs = read_corpus(spark, sf_dir)
    with text_batches(spark):
        for name, stage in STAGES:
            docs = read_or_materialize(
                spark, f"{output_dir}/{name}", partial(stage, spark, docs, sf_dir)
            )
    return docs
