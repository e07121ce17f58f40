"""Length-limited canonical Huffman codes with vectorized encoding and decoding."""

from functools import cached_property

import numpy as np

from tickyield.llm.arrays import pack_byte_windows, lengths_to_offsets, run_start_mask

# A code must fit in four bytes, together with up to seven preceding bits in its first byte.
MAX_CODE_BITS = 24
IDS_PER_BLOCK = 256


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute each id's optimal code length, up to ``max_bits``, using package-merge (Larmore and Hirschberg, 1990).

    Ids with a zero count get length 0 (no code). On tied counts, lower ids get the longer codes.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"cannot code {len(used_ids)} ids in {max_bits} bits; the limit is {MAX_CODE_BITS}"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights, leaf_masks = counts[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([counts[used_ids], weights[:-1:2] + weights[1::2]])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        leaf_masks.append(order < len(used_ids))
    lengths = np.zeros(len(counts), np.int64)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaf_masks):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class CanonicalHuffmanCode:
    """A Huffman code built from per-id code lengths, with codes assigned in ascending order of length, then id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.max_bits = int(lengths.max(initial=0))
        used_ids = np.flatnonzero(lengths)
        self._ordered = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        padding_bits = self.max_bits - lengths[self._ordered]
        self._table_slots = 1 << padding_bits
        self.codes = np.zeros(len(lengths), np.int64)
        self.codes[self._ordered] = (
            lengths_to_offsets(self._table_slots)[:-1] >> padding_bits
        )

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table that maps each ``max_bits``-bit pattern to the id whose code is its prefix."""
        return np.resize(
            np.repeat(self._ordered.astype(np.uint32), self._table_slots),
            1 << self.max_bits,
        )

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode ids MSB first. Return the payload and checkpoints (bit offsets of every ``IDS_PER_BLOCK``-th id)."""
        lengths = self.lengths[ids]
        if not lengths.all():
            raise ValueError(
                "an id has no code: the counts were taken from other texts"
            )
        bit_offsets = lengths_to_offsets(lengths)
        # Align each code within 64 bits; the lower half carries over into the next 32-bit word.
        shifted = (self.codes[ids] << (64 - lengths - (bit_offsets[:-1] & 31))).view(
            np.uint64
        )
        word_pairs = np.bitwise_or.reduceat(
            shifted, np.flatnonzero(run_start_mask(bit_offsets[:-1] >> 5))
        )
        words = np.zeros(len(word_pairs) + 1, np.uint64)
        words[:-1] = word_pairs >> 32
        words[1:] |= word_pairs & 0xFFFFFFFF
        return (
            words.astype(">u4").tobytes()[: (bit_offsets[-1] + 7) // 8],
            bit_offsets[:-1:IDS_PER_BLOCK],
        )

    def decode(self, payload: bytes, checkpoints: np.ndarray) -> np.ndarray:
        """Decode one row of ``IDS_PER_BLOCK`` ids per checkpoint. Values past the payload's last id are arbitrary.

        Blocks are independent, so any subset can be decoded. Each step is one table lookup vectorized across blocks.
        """
        windows = pack_byte_windows(np.frombuffer(payload, np.uint8), 4)
        bit_offsets = np.array(checkpoints, np.int64)
        ids = np.empty((IDS_PER_BLOCK, len(bit_offsets)), np.uint32)
        for step in range(IDS_PER_BLOCK):
            lookahead = (
                windows.take(bit_offsets >> 3, mode="clip") << (bit_offsets & 7)
            ) & 0xFFFFFFFF
            ids[step] = self._table[lookahead >> (32 - self.max_bits)]
            bit_offsets += self.lengths[ids[step]]
        return ids.T
