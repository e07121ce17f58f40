"""Tests for tokenization, packing and Huffman-coded token files against reference and brute-force results."""

import heapq
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, normalizers

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_records,
    unpack_token_ids,
)
from tickyield.llm import queries
from tickyield.llm.huffman import (
    IDS_PER_BLOCK,
    CanonicalHuffmanCode,
    compute_code_lengths,
)
from tickyield.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_documents
from tickyield.llm.token_files import read_token_files, write_token_files
from tickyield.llm.tokenizer import DocumentEncoder, get_tokenizer_path
from tickyield.session import session_setting

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed, 3 + seed * 7 % 90) for seed in range(60)),
    generate_text(1, 10),
    generate_text(1, 10),
]


def reference_token_ids(
    name: str, texts: list[str | None], eos_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_per_word_encoding_matches_full_text_encoding(spark, monkeypatch, name):
    monkeypatch.setattr("tickyield.llm.tokenizer.MAX_CACHE_BYTES", 2000)
    encoder = DocumentEncoder(spark, get_tokenizer_path(name), 7)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    fragments = [
        *"aZé1.' \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u3000\u0301Σ🙂",
        "'s",
        "  ",
        "<|endoftext|>",
    ]

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(fragments), max_size=25).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_ids_match(texts):
        ((_, ids, offsets),) = encoder.encode([pa.record_batch({"text": texts})])
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_ids_match()


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE))
    tokenizer.normalizer = normalizers.Prepend("start:")
    tokenizer.save(str(tmp_path / "prefixed.json"))
    encoder = DocumentEncoder(spark, str(tmp_path / "prefixed.json"), 7)
    ((_, ids, _),) = encoder.encode([pa.record_batch({"text": ["one two three"]})])
    assert ids.tolist() == [*tokenizer.encode("one two three").ids, 7]


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(levels):
        return sum(
            count**2 for level, count in Counter(levels).items() if 0 < level < 20
        )

    rng, packer, fill_levels = Random(1), SumOfSquaresPacker(20), []
    for length in (rng.randint(1, 20) for _ in range(400)):
        candidates = [
            [*fill_levels[:i], level + length, *fill_levels[i + 1 :]]
            for i, level in enumerate([*fill_levels, 0])
        ]
        sequence_id, offset = packer.place(length)
        assert offset == [*fill_levels, 0][sequence_id]
        fill_levels = candidates[sequence_id]
        assert max(fill_levels) <= 20
        assert sum_of_squares(fill_levels) == min(
            sum_of_squares(candidate)
            for candidate in candidates
            if max(candidate) <= 20
        )


def test_packing_preserves_all_tokens_without_gaps_or_overlaps(spark):
    packed_df = pack_documents(
        documents(spark, TEXTS),
        get_tokenizer_path(WORD_BPE),
        1,
        capacity=64,
        lane_documents=30,
    )
    pieces = collect_records(packed_df, "doc_id", "start")
    ids_by_doc = defaultdict(list)
    sequences = defaultdict(list)
    expected = reference_token_ids(WORD_BPE, TEXTS, 1)
    for piece in pieces:
        assert (piece["start"], piece["doc_tokens"]) == (
            len(ids_by_doc[piece["doc_id"]]),
            len(expected[piece["doc_id"]]),
        )
        assert piece["length"] == len(unpack_token_ids(piece["ids"]))
        ids_by_doc[piece["doc_id"]] += unpack_token_ids(piece["ids"])
    assert list(ids_by_doc.values()) == expected
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == len(sequences[piece["sequence_id"]])
        sequences[piece["sequence_id"]] += unpack_token_ids(piece["ids"])
    assert max(map(len, sequences.values())) == 64
    padded = {
        row["sequence_id"]: unpack_token_ids(row["ids"])
        for row in collect_records(assemble_sequences(packed_df, 9, 64), "n_tokens")
    }
    assert padded == {
        sequence_id: ids + [9] * (64 - len(ids))
        for sequence_id, ids in sequences.items()
    }

    repacked_df = pack_documents(
        documents(spark, TEXTS, 7),
        get_tokenizer_path(WORD_BPE),
        1,
        capacity=64,
        lane_documents=30,
    )
    assert collect_records(repacked_df, "doc_id", "start") == pieces


def test_realistic_corpus_needs_under_five_percent_padding(spark, medium_market):
    pieces = collect_records(queries.packed_pieces(spark, medium_market))
    assert sum(piece["length"] for piece in pieces) > 0.95 * 2048 * len(
        {piece["sequence_id"] for piece in pieces}
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 200), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_codes_are_optimal(counts, max_bits):
    counts = np.array(counts)
    candidates = np.array(list(product(range(1, max_bits + 1), repeat=len(counts))))
    lengths = compute_code_lengths(counts, max_bits)
    assert lengths.max() <= max_bits and (0.5**lengths).sum() == 1
    assert (
        lengths @ counts == (candidates[(0.5**candidates).sum(1) <= 1] @ counts).min()
    )


def test_large_length_limit_matches_standard_huffman_cost():
    counts = np.random.default_rng(2).integers(1, 1000, 300)
    heap, expected_bits = sorted(counts.tolist()), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        expected_bits += merged
    assert compute_code_lengths(counts, 24) @ counts == expected_bits


def test_codes_are_canonical_and_written_msb_first():
    code = CanonicalHuffmanCode(np.array([3, 1, 0, 3, 2]))
    assert code.codes.tolist() == [0b110, 0b0, 0, 0b111, 0b10]
    assert code.encode(np.array([0, 1, 4, 3]))[0] == bytes([0b11001011, 0b10000000])
    with pytest.raises(ValueError, match="no code"):
        code.encode(np.array([2]))
    with pytest.raises(ValueError, match="cannot code"):
        compute_code_lengths(np.ones(5, int), 2)


@pytest.mark.parametrize(
    ("n_ids", "size", "max_bits"),
    [(1, 1, 1), (1, 700, 8), (40, 256, 6), (40, 5001, 24)],
)
def test_blocks_decode_independently(n_ids, size, max_bits):
    ids = np.random.default_rng(3).integers(0, n_ids, size)
    code = CanonicalHuffmanCode(compute_code_lengths(2 ** np.arange(n_ids), max_bits))
    payload, checkpoints = code.encode(ids)
    assert code.decode(payload, checkpoints).ravel()[:size].tolist() == ids.tolist()
    last_block = ids[IDS_PER_BLOCK * (len(checkpoints) - 1) :]
    assert (
        code.decode(payload, checkpoints[-1:])[0, : len(last_block)].tolist()
        == last_block.tolist()
    )


def test_token_files_round_trip_in_document_id_order(spark, tmp_path):
    texts = [*TEXTS, generate_text(9, 200_000), *TEXTS]
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        write_token_files(
            documents(spark, texts), str(tmp_path), get_tokenizer_path(BYTE_BPE), 2
        )
    rows = collect_records(read_token_files(spark, str(tmp_path)))
    expected = reference_token_ids(BYTE_BPE, texts, 2)
    assert [unpack_token_ids(row["ids"]) for row in rows] == expected
    assert [row["start"] + row["n_tokens"] for row in rows] == list(
        accumulate(map(len, expected))
    )
    files = list((tmp_path / "segments").glob("shard=*/*.parquet"))
    assert len(files) == 3 and sum(file.stat().st_size for file in files) < sum(
        map(len, expected)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            documents(spark, ["other"]), str(tmp_path), get_tokenizer_path(BYTE_BPE), 2
        )


def test_index_contains_token_id_checksums(spark, small_market):
    texts = [
        row["text"]
        for row in collect_records(
            spark.read.parquet(f"{small_market}/documents.parquet")
        )
    ]
    expected = [
        zlib.crc32(np.array(ids, "<u4").tobytes())
        for ids in reference_token_ids(BYTE_BPE, texts, 2)
    ]
    assert [
        row["ids_crc32"]
        for row in collect_records(queries.token_file_index(spark, small_market))
    ] == expected
