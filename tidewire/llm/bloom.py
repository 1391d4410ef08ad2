"""A Bloom filter built with Spark and probed inside tasks to drop non-matching values before a shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm import arrays
from tidewire.llm.jobs import map_batches

# Bits per value, capped at 32 MB in total. An overloaded filter has more false positives but no false negatives.
_BITS_PER_VALUE = 128
_MAX_BITS = 2**28
_PROBE_MULTIPLIERS = arrays.generate_hash_multipliers(4, seed=3)

_WORDS_SCHEMA = pa.schema([("index", pa.int64()), ("bits", pa.int64())])


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as an array of 64-bit words whose length is a power of two."""

    words: np.ndarray

    @classmethod
    def of(cls, hashes_df: DataFrame) -> BloomFilter:
        """Build a filter from a single-column DataFrame of 64-bit hashes."""
        n_words = (
            min(
                2 ** max((hashes_df.count() * _BITS_PER_VALUE).bit_length(), 6),
                _MAX_BITS,
            )
            // 64
        )

        def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hashes = batch[0].to_numpy().view(np.uint64)
                for multiplier in _PROBE_MULTIPLIERS:
                    yield pa.record_batch(
                        list(_locate_bit(hashes, multiplier, n_words)),
                        schema=_WORDS_SCHEMA,
                    )

        nonzero_words = (
            map_batches(hashes_df, set_bits, _WORDS_SCHEMA)
            .groupBy("index")
            .agg(F.bit_or("bits").alias("bits"))
            .toArrow()
        )
        words = np.zeros(n_words, np.int64)
        words[nonzero_words["index"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        indices = np.arange(len(hashes))
        for multiplier in _PROBE_MULTIPLIERS:
            word_index, bit_mask = _locate_bit(hashes, multiplier, len(self.words))
            hits = np.flatnonzero(self.words[word_index] & bit_mask)
            indices, hashes = indices[hits], hashes[hits]
        return indices


def _locate_bit(
    hashes: np.ndarray, multiplier: np.uint64, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask of each hash for one probe."""
    bit_index = ((hashes * multiplier) >> np.uint64(59 - n_words.bit_length())).view(
        np.int64
    )
    return bit_index >> 6, np.int64(1) << (bit_index & 63)
