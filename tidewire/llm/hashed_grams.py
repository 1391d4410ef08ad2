"""Vectorised word n-gram hashing for a batch of texts.

Texts are concatenated with a sentinel and tokenised in a single regex pass. A binary search over the
text offsets maps each word to its text, which is used to mask out n-grams that cross a text boundary.
N-gram strings are never materialised: each CRC-32 is computed by combining the CRCs of the words.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from tidewire.llm import arrays

# After lowercasing, a word is a run of digits, lowercase ASCII letters and non-ASCII bytes.
_WORD = re.compile(rb"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)")
_SENTINEL = b"\0"

# Words shorter than this many bytes are appended to a checksum via lookup tables, longer ones individually.
_NUM_PRECOMPUTED_LENGTHS = 64


@dataclass(frozen=True)
class HashedWords:
    """The text index, byte length and CRC-32 of each word in a batch of ``n_texts`` texts."""

    n_texts: int
    owners: np.ndarray
    lengths: np.ndarray
    checksums: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> HashedWords:
        """Tokenise and hash the texts, lowercasing ASCII letters only. Null texts produce no words."""
        encoded_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        text_starts = arrays.lengths_to_offsets(
            _lengths(encoded_texts) + len(_SENTINEL)
        )
        separators_and_words = _WORD.split(_SENTINEL.join(encoded_texts).lower())
        lengths = _lengths(separators_and_words)
        words = separators_and_words[1::2]
        text_indices = (
            np.searchsorted(text_starts, np.cumsum(lengths)[:-1:2], "right") - 1
        )
        return cls(
            len(texts),
            text_indices,
            lengths[1::2],
            np.fromiter(map(zlib.crc32, words), np.uint32, len(words)),
        )

    def grams(
        self, max_n: int, n_buckets: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n from 1 to ``max_n``, yield the text indices and hash buckets of all space-joined n-grams."""
        checksums = self.checksums
        for offset in range(max_n):
            if offset:
                checksums = (
                    _lookup_crc_carries(checksums[:-1], self.lengths[offset:])
                    ^ self.checksums[offset:]
                )
            text_indices = self.owners[offset:]
            in_same_text = text_indices == self.owners[: len(text_indices)]
            yield text_indices[in_same_text], checksums[in_same_text] % np.uint32(
                n_buckets
            )


def _lengths(byte_strings: list[bytes]) -> np.ndarray:
    return np.fromiter(map(len, byte_strings), np.int64, len(byte_strings))


def _crc_carry(checksum: int, length: int) -> int:
    """Return the value to XOR into the CRC-32 of a ``length``-byte word to prepend a text with ``checksum`` and a space."""
    return zlib.crc32(b" " + bytes(length), checksum) ^ zlib.crc32(bytes(length))


@cache
def _build_crc_carry_tables() -> np.ndarray:
    """Build one lookup table per checksum byte. ``_crc_carry`` is affine in the checksum, so it is the XOR of four entries."""
    entries = [
        _crc_carry(value << 8 * byte_index, length)
        ^ (_crc_carry(0, length) if byte_index else 0)
        for byte_index, length, value in np.ndindex(4, _NUM_PRECOMPUTED_LENGTHS, 256)
    ]
    return np.array(entries, np.uint32).reshape(4, -1)


def _lookup_crc_carries(checksums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    row_offsets = np.minimum(lengths, _NUM_PRECOMPUTED_LENGTHS - 1) * 256
    carries = np.zeros(len(checksums), np.uint32)
    for table, byte_values in zip(
        _build_crc_carry_tables(),
        checksums.astype("<u4").view(np.uint8).reshape(-1, 4).T,
    ):
        carries ^= table.take(row_offsets + byte_values)
    for i in np.flatnonzero(lengths >= _NUM_PRECOMPUTED_LENGTHS):
        carries[i] = _crc_carry(int(checksums[i]), int(lengths[i]))
    return carries
