"""Near-duplicate detection with SimHash (Charikar, 2002) and an exact Hamming distance search.

Distinct fingerprints are compared in pairs of tiles using XOR and popcount. All fingerprints in a tile have the same
popcount, and two tiles whose popcounts differ by more than the radius are never paired.

That alone would still be quadratic, so tiles are built within hash buckets (*lanes*). The 64 bits are split into
``radius + 1`` blocks; fingerprints within the radius must match on some block, and so share that block value's lane.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from tickyield.functions.sql import agg_exprs, column_exprs
from tickyield.llm.arrays import (
    LOWERCASE_TRANSLATION,
    chunks,
    lengths_to_offsets,
    get_parent_indices,
    ranges,
    split_words,
)
from tickyield.llm.corpus import select_document_texts, text_batches, exclude_documents
from tickyield.operators.components import connected_components
from tickyield.operators.joins import salted_join
from tickyield.workspace import materialize, materialize_observing

SEED = 42
LANE_FINGERPRINTS = 8192
TILE_FINGERPRINTS = 1024

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, a long with the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and have A-Z lower-cased. Repeated shingles count each time. A text
    shorter than a shingle is treated as one shingle, and a text without words has fingerprint 0.
    """
    return select_document_texts(docs).mapInArrow(
        partial(_compute_fingerprints, width=shingle_words),
        "doc_id long, fingerprint long",
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in its group.

    Groups are the connected components of fingerprints within Hamming distance ``radius``. Identical fingerprints,
    such as those of all empty documents, are deduplicated before the search, however many documents share them.
    """
    if not 0 <= radius < 64:
        raise ValueError("radius must be from 0 to 63")
    with text_batches(docs.sparkSession):
        doc_fingerprints = materialize(fingerprints(docs, shingle_words))
    distinct_fingerprints, metrics = materialize_observing(
        doc_fingerprints.groupBy("fingerprint").agg(*agg_exprs(node="min(doc_id)")),
        n="count(*)",
    )
    tile_pairs = _build_tile_pairs(
        distinct_fingerprints, max(1, ceil(metrics["n"] / LANE_FINGERPRINTS)), radius
    )
    edges = tile_pairs.mapInArrow(
        partial(_compare_tiles, radius=radius), "node long, root long"
    ).distinct()
    components = distinct_fingerprints.join(
        connected_components(edges), "node", "left"
    ).selectExpr("fingerprint", "coalesce(component, node) AS component_id")
    doc_components = salted_join(
        doc_fingerprints, materialize(components), ["fingerprint"], ["doc_id"]
    )
    return doc_components.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group."""
    return exclude_documents(
        docs,
        find_near_duplicate_groups(docs, shingle_words, radius).filter(
            "doc_id <> component_id"
        ),
    )


def _build_tile_pairs(
    distinct_fingerprints: DataFrame, lanes: int, radius: int
) -> DataFrame:
    """Return the candidate tile pairs (``members`` and ``others``) to compare.

    The tiles of a skewed lane are split into ``parts``. Each pair of parts has its own join key, so that lane's
    work is distributed across the cluster.
    """
    block_bounds = [64 * block // (radius + 1) for block in range(radius + 2)]
    lane_exprs = (
        f"{block * lanes} + pmod(xxhash64(shiftrightunsigned(fingerprint << {low}, {64 - high + low})), {lanes})"
        for block, (low, high) in enumerate(zip(block_bounds, block_bounds[1:]))
    )
    bucketed = distinct_fingerprints.selectExpr(
        "*",
        f"explode(array({', '.join(lane_exprs)})) AS lane",
        "bit_count(fingerprint) AS ones",
    )
    oversized_tiles = (
        bucketed.groupBy("lane", "ones").count().filter(f"count > {TILE_FINGERPRINTS}")
    )
    skewed_lanes = materialize(
        oversized_tiles.groupBy("lane").agg(
            *agg_exprs(parts=f"ceil(max(count) / {TILE_FINGERPRINTS})")
        )
    )
    tiles = materialize(
        salted_join(bucketed, skewed_lanes, ["lane"], ["fingerprint"], "left")
        .withColumns(
            column_exprs(
                parts="coalesce(parts, 1)",
                part="pmod(hash(fingerprint), coalesce(parts, 1))",
            )
        )
        .groupBy("lane", "ones", "parts", "part")
        .agg(*agg_exprs(members="collect_list(struct(fingerprint, node))"))
    ).withColumns(column_exprs(partner="explode(sequence(0, parts - 1))"))
    left_tiles = (
        tiles.withColumns(column_exprs(gap=f"explode(sequence(0, {radius}))"))
        .filter("gap > 0 OR part <= partner")
        .selectExpr("lane", "ones + gap AS ones", "part", "partner", "members")
    )
    right_tiles = tiles.selectExpr(
        "lane", "ones", "partner AS part", "part AS partner", "members AS others"
    )
    return left_tiles.join(
        right_tiles.hint("merge"), ["lane", "ones", "part", "partner"]
    ).select("members", "others")


def _compute_fingerprints(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        words = split_words(chunk["text"], LOWERCASE_TRANSLATION)
        n_words = np.diff(words.offsets)
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        row, first_word = get_parent_indices(lengths_to_offsets(n_shingles)), ranges(
            words.offsets[:-1], n_shingles
        )
        starts, ends = (
            words.bounds[first_word],
            words.bounds[first_word + np.minimum(n_words, width)[row]] - 1,
        )
        text = words.joined.tobytes()
        shingles = (
            text[start:end] for start, end in zip(memoryview(starts), memoryview(ends))
        )
        hashes = np.fromiter(
            (xxh64_intdigest(shingle, SEED) for shingle in shingles),
            "<u8",
            len(first_word),
        )
        bit_counts = [
            np.bincount(256 * row + byte, minlength=256 * len(chunk)).reshape(-1, 256)
            @ _BITS_OF_BYTE
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        majority_bits = np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], bitorder="little"
        )
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "fingerprint": majority_bits.view("<i8")}
        )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare each tile pair and emit only the edges needed to connect fingerprints within the radius."""
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for left_tile, right_tile in zip(*batch.columns):
            left_fingerprints, left_nodes = (
                field.to_numpy() for field in left_tile.values.flatten()
            )
            right_fingerprints, right_nodes = (
                field.to_numpy() for field in right_tile.values.flatten()
            )
            matches = np.flatnonzero(
                np.bitwise_count(
                    (left_fingerprints[:, None] ^ right_fingerprints).view(np.uint64)
                )
                <= radius
            )
            if len(matches):
                rows, columns = np.divmod(matches, len(right_fingerprints))
                edges.append(
                    _compute_spanning_edges(left_nodes[rows], right_nodes[columns])
                )
        yield pa.record_batch(dict(zip(("node", "root"), np.hstack(edges))))


def _compute_spanning_edges(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root node to the lowest node in its connected component, using union-find."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(0), root[endpoints].min(0))
        while (root != root[root]).any():
            root = root[root]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]
