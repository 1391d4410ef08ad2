"""Length-limited canonical Huffman coding for streams of token IDs.

The code is fully defined by its code lengths. Because these are bounded, an ID is decoded with one table lookup.
A stream records the bit offset of each block of IDs, which allows vectorised decoding and random access by block.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tidewire.llm import arrays

# A codeword must fit in four bytes, starting at any bit offset within the first byte.
MAX_BITS = 25


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits``. IDs that never occur get length 0.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990).
    """
    ids_by_count = np.argsort(counts, kind="stable")[np.count_nonzero(counts == 0) :]
    if not 1 <= max_bits <= MAX_BITS or len(ids_by_count) > 2**max_bits:
        raise ValueError(
            f"max_bits must be at most {MAX_BITS}, and enough for {len(ids_by_count)} different ids"
        )
    leaves = counts[ids_by_count]
    items, leaf_flags = leaves[:0], []
    for _ in range(max_bits):
        items = np.concatenate([leaves, items[:-1:2] + items[1::2]])
        order = np.argsort(items, kind="stable")
        items = items[order]
        leaf_flags.append(order < len(leaves))
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(leaves) - 2, 1)
    for is_leaf in reversed(leaf_flags):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[ids_by_count[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical Huffman code in which ID ``i`` takes ``lengths[i]`` bits. Codewords are ordered by length, then ID."""

    lengths: np.ndarray

    def encode(self, ids: np.ndarray, block_ids: int) -> tuple[bytes, np.ndarray]:
        """Encode one or more IDs, MSB first. Returns the bitstream and the bit offset of each block of ``block_ids`` IDs."""
        entries = self._entries.take(ids)
        lengths = entries & np.uint64(0xFF)
        if not lengths.all():
            raise ValueError("an id has no code")
        ends = np.cumsum(lengths)
        starts = ends - lengths
        # Align each codeword within a 64-bit window that begins at the 32-bit word containing its first bit.
        aligned_codes = (entries ^ lengths) >> (starts & np.uint64(31))
        word_pairs = np.bitwise_or.reduceat(
            aligned_codes, np.flatnonzero(arrays.changes(starts >> np.uint64(5)))
        )
        words = np.append(word_pairs >> np.uint64(32), np.uint64(0))
        words[1:] |= word_pairs & np.uint64(0xFFFFFFFF)
        return words.astype(">u4").tobytes()[: (int(ends[-1]) + 7) // 8], starts[
            ::block_ids
        ].astype(np.int64)

    def decode(
        self, bitstream: bytes, block_offsets: np.ndarray, block_ids: int
    ) -> np.ndarray:
        """Decode ``block_ids`` IDs starting at each bit offset. IDs past the end of the stream are undefined."""
        padded = bitstream + bytes(4 * block_ids + 4)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        max_length = int(self.lengths.max())
        bit_offsets = block_offsets.astype(np.int64)
        decoded = np.empty((block_ids, len(bit_offsets)), np.uint32)
        for entries in decoded:
            lookahead = (
                windows.take(bit_offsets >> 3) >> (32 - max_length - (bit_offsets & 7))
            ) & (2**max_length - 1)
            entries[:] = self._table.take(lookahead)
            bit_offsets += entries & 31
        return (decoded.T >> 5).ravel()

    @cached_property
    def _in_order(self) -> np.ndarray:
        return np.argsort(self.lengths, kind="stable")[
            np.count_nonzero(self.lengths == 0) :
        ]

    @cached_property
    def _entries(self) -> np.ndarray:
        """Encoding table: one 64-bit entry per ID, with the codeword in the high bits and its length in the low bits."""
        lengths = self.lengths[self._in_order].astype(np.int64)
        entries = self.lengths.astype(np.uint64)
        entries[self._in_order] |= arrays.lengths_to_offsets(1 << (32 - lengths))[
            :-1
        ].astype(np.uint64) << np.uint64(32)
        return entries

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table: maps each bit pattern of the maximum code length to its first ID and code length (low 5 bits)."""
        lengths = self.lengths[self._in_order].astype(np.int64)
        return np.repeat(
            (self._in_order << 5 | lengths).astype(np.uint32),
            1 << (lengths.max() - lengths),
        )
