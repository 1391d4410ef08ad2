"""Word splitting and hashing, for Spark column expressions and for vectorised code inside tasks."""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewire.llm import arrays

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Words up to this length use a vectorised hash, eight bytes at a time; longer words are hashed individually.
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# Half-open code point ranges of scripts written without spaces between words.
_UNSPACED_SCRIPTS = {
    "Thai, Lao, Tibetan and Myanmar": (0x0E00, 0x10A0),
    "Khmer": (0x1780, 0x1800),
    "Han and kana": (0x2E80, 0xA000),
    "Han for compatibility": (0xF900, 0xFB00),
    "half-width katakana": (0xFF66, 0xFFA0),
    "rare Han": (0x20000, 0x40000),
}


def split_words(text: Column) -> Column:
    """Split a text column into an array of words. Null text gives an empty array.

    All ASCII whitespace is first replaced with spaces, since splitting on one literal character avoids a regex.
    """
    normalised_text = F.coalesce(text, F.lit(""))
    for char in string.whitespace.replace(" ", ""):
        normalised_text = F.replace(normalised_text, F.lit(char), F.lit(" "))
    return F.array_remove(F.split(normalised_text, " "), "")


def _non_separator_mask(separators: str) -> np.ndarray:
    return ~np.isin(np.arange(256), list(separators.encode()))


_NOT_SPACE = _non_separator_mask(string.whitespace)
_NOT_SPACE_OR_PUNCTUATION = _non_separator_mask(string.whitespace + string.punctuation)


@cache
def _unicode_separator_mask() -> np.ndarray:
    """Return a mask of BMP punctuation and separators. The last entry is false, so higher code points can clip to it."""
    return np.array(
        [
            unicodedata.category(chr(code_point))[0] in "PZ"
            for code_point in range(0x10000)
        ]
    )


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, as byte ranges of ``data``. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace, without normalisation."""
        data, text_offsets = arrays.text_bytes(texts)
        return cls._from_flags(data, text_offsets, _NOT_SPACE.take(data), text_offsets)

    @classmethod
    def lowered(cls, texts: pa.Array) -> Words:
        """Lowercase ASCII letters and split on ASCII whitespace."""
        return cls.of(pc.ascii_lower(texts))

    @classmethod
    def normalised(cls, texts: pa.Array) -> Words:
        """Lowercase and split on whitespace and punctuation. In scripts without spaces, each character is a word."""
        data, text_offsets = arrays.text_bytes(pc.utf8_lower(texts))
        non_ascii = np.flatnonzero(data >= 0x80)
        starts = non_ascii[data[non_ascii] >= 0xC0]
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        lengths = 2 + (code_points >= 0x800).astype(np.int64) + (code_points >= 0x10000)
        in_word = _NOT_SPACE_OR_PUNCTUATION.take(data)
        is_separator = _unicode_separator_mask().take(code_points, mode="clip")
        in_word[arrays.concat_ranges(starts[is_separator], lengths[is_separator])] = (
            False
        )
        is_unspaced = (
            np.searchsorted(
                np.ravel(list(_UNSPACED_SCRIPTS.values())), code_points, "right"
            )
            % 2
            == 1
        )
        return cls._from_flags(
            data,
            text_offsets,
            in_word,
            np.concatenate(
                [text_offsets, starts[is_unspaced], (starts + lengths)[is_unspaced]]
            ),
        )

    @classmethod
    def _from_flags(
        cls,
        data: np.ndarray,
        text_offsets: np.ndarray,
        in_word: np.ndarray,
        splits: np.ndarray,
    ) -> Words:
        """Build words from runs of bytes flagged by ``in_word``, also splitting at the offsets in ``splits``."""
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[splits] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        return cls(
            data,
            starts,
            np.flatnonzero(in_word & ~continues_word[1:]) + 1,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        lengths = self.ends - self.starts
        hashes = arrays.mix(lengths.astype(np.uint64))
        remaining = slice(None)
        for byte_offset in range(0, _SHORT_WORD_BYTES, 8):
            block = uint64_view[self.starts[remaining] + byte_offset]
            block &= _LOW_BYTE_MASKS[np.minimum(lengths[remaining] - byte_offset, 8)]
            hashes[remaining] = arrays.mix(hashes[remaining] ^ block)
            remaining = np.flatnonzero(lengths > byte_offset + 8)
        for index in remaining:
            hashes[index] = xxhash.xxh64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the text index of each sliding window of ``width`` words within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return arrays.concat_ranges(self.offsets[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )

    def spaced(
        self, selection: np.ndarray | slice = slice(None)
    ) -> tuple[bytes, np.ndarray]:
        """Concatenate the selected words, each followed by a space, and return the bytes and word offsets."""
        starts = self.starts[selection]
        lengths = self.ends[selection] - starts + 1
        offsets = arrays.lengths_to_offsets(lengths)
        joined = self.data.take(arrays.concat_ranges(starts, lengths), mode="clip")
        joined[offsets[1:] - 1] = ord(" ")
        return joined.tobytes(), offsets


def ngram_hashes(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """For each word, hash the n-gram at the given relative ``offsets``. Positions past the end count as empty."""
    combined = np.zeros(len(hashes), np.uint64)
    for offset, multiplier in zip(
        offsets, arrays.generate_hash_multipliers(max(offsets) + 1)[list(offsets)]
    ):
        combined[: max(len(hashes) - offset, 0)] += hashes[offset:] * multiplier
    return arrays.mix(combined)
