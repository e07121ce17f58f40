"""Read and write a corpus as Huffman-coded token ids, in ascending ``doc_id`` order.

Parquet is used as the container format so that Spark commits the files safely on any file system:

- ``segments/shard=<n>``: runs of whole documents. Each row has its token offset in the shard (``shard_offset``),
  its ``doc_ids`` and their ``doc_tokens``, the encoded ``payload`` and its ``checkpoints``.
- ``shards``: the global token offset of each shard (``shard_start``).
- ``code``: the code length in ``bits`` of every ``id``. It is written last, so it serves as a completion marker.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tickyield.functions.sql import agg_exprs, column_exprs
from tickyield.llm.arrays import to_binary_array, lengths_to_offsets
from tickyield.llm.corpus import select_document_texts
from tickyield.llm.huffman import CanonicalHuffmanCode, compute_code_lengths
from tickyield.llm.tokenizer import ID_TYPE, DocumentEncoder
from tickyield.workspace import generate_unique_path

_POSITION_SCHEMA = "shard long, shard_offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>"
_RAW_SEGMENT_SCHEMA = (
    f"{_POSITION_SCHEMA}, ids binary, id array<long>, count array<long>"
)
_SEGMENT_SCHEMA = f"{_POSITION_SCHEMA}, checkpoints array<long>, payload binary"

# Rows are large, so use small row groups to limit writer and reader memory usage.
_SEGMENT_WRITE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, max_bits: int = 20
) -> None:
    """Tokenize documents, append ``end_id`` to each, and write them to a ``path`` with no existing token files.

    The corpus is tokenized once and staged in scratch space, since the Huffman code needs corpus-wide token counts
    before any id can be encoded. An empty text yields only ``end_id``, and an empty table yields files with no rows.
    """
    spark = docs.sparkSession
    staging_path = generate_unique_path(docs.sparkSession, "raw-ids")
    encoder = DocumentEncoder(spark, tokenizer_path, end_id)
    (
        select_document_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .withColumns(column_exprs(shard="spark_partition_id()"))
        .mapInArrow(partial(_tokenize_segments, encoder=encoder), _RAW_SEGMENT_SCHEMA)
        .write.options(compression="zstd", **_SEGMENT_WRITE_OPTIONS)
        .parquet(staging_path)
    )
    raw_segments = spark.read.schema(_RAW_SEGMENT_SCHEMA).parquet(staging_path)
    code_lengths = compute_code_lengths(
        _count_token_ids(raw_segments, encoder.n_ids), max_bits
    )
    (
        raw_segments.drop("id", "count")
        .mapInArrow(
            partial(_encode_segments, code=CanonicalHuffmanCode(code_lengths)),
            _SEGMENT_SCHEMA,
        )
        .sortWithinPartitions("shard", "shard_offset")
        .write.options(**_SEGMENT_WRITE_OPTIONS)
        .parquet(f"{path}/segments", partitionBy="shard")
    )
    shard_sizes = (
        raw_segments.groupBy("shard")
        .agg(*agg_exprs(size="sum(n_tokens)"))
        .toArrow()
        .sort_by("shard")
    )
    shards = pa.table(
        {
            "shard": shard_sizes["shard"],
            "shard_start": lengths_to_offsets(shard_sizes["size"].to_numpy())[:-1],
        }
    )
    spark.createDataFrame(shards).coalesce(1).write.parquet(f"{path}/shards")
    code_table = pa.table({"id": np.arange(len(code_lengths)), "bits": code_lengths})
    spark.createDataFrame(code_table).coalesce(1).write.parquet(f"{path}/code")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    The ids are little-endian unsigned 32-bit integers. No tokenizer is needed to read them.
    """
    code = CanonicalHuffmanCode(
        spark.read.parquet(f"{path}/code").toArrow().sort_by("id")["bits"].to_numpy()
    )
    # Safe to broadcast: one row per output file, regardless of corpus size.
    shards = broadcast(spark.read.parquet(f"{path}/shards"))
    return (
        spark.read.schema(_SEGMENT_SCHEMA)
        .parquet(f"{path}/segments")
        .join(shards, "shard")
        .selectExpr(
            "shard_start + shard_offset AS start",
            "doc_ids",
            "doc_tokens",
            "checkpoints",
            "payload",
        )
        .mapInArrow(
            partial(_decode_segments, code=code),
            "doc_id long, start long, n_tokens long, ids binary",
        )
    )


def _count_token_ids(raw_segments: DataFrame, vocab_size: int) -> np.ndarray:
    totals = (
        raw_segments.selectExpr("inline(arrays_zip(id, count))")
        .groupBy("id")
        .agg(*agg_exprs(count="sum(count)"))
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _tokenize_segments(
    batches: Iterator[pa.RecordBatch], encoder: DocumentEncoder
) -> Iterator[pa.RecordBatch]:
    shard_offset = 0
    for chunk, ids, offsets in encoder.encode(batches):
        counts = np.bincount(ids)
        yield pa.record_batch(
            {
                "shard": [chunk["shard"][0].as_py()],
                "shard_offset": [shard_offset],
                "n_tokens": [len(ids)],
                "doc_ids": [chunk["doc_id"].to_numpy()],
                "doc_tokens": [np.diff(offsets)],
                "ids": [ids.tobytes()],
                "id": [np.flatnonzero(counts)],
                "count": [counts[counts > 0]],
            }
        )
        shard_offset += len(ids)


def _encode_segments(
    batches: Iterator[pa.RecordBatch], code: CanonicalHuffmanCode
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads, checkpoints = zip(
            *(
                code.encode(np.frombuffer(ids.as_buffer(), ID_TYPE))
                for ids in batch["ids"]
            )
        )
        segment_metadata = batch.drop_columns("ids").append_column(
            "checkpoints", pa.array(checkpoints)
        )
        yield segment_metadata.append_column("payload", pa.array(payloads))


def _decode_segments(
    batches: Iterator[pa.RecordBatch], code: CanonicalHuffmanCode
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, doc_tokens, checkpoints, payload in zip(*batch.columns):
            offsets = lengths_to_offsets(doc_tokens.values.to_numpy())
            ids = (
                code.decode(payload.as_py(), checkpoints.values.to_numpy())
                .ravel()
                .astype(ID_TYPE, copy=False)
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": doc_tokens.values,
                    "ids": to_binary_array(ids, offsets),
                }
            )
