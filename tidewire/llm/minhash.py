"""Shingle sets, MinHash signatures, and an inverted-index similarity join within a block of documents."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tidewire.llm import arrays
from tidewire.llm.words import Words, ngram_hashes

Counts = TypeVar("Counts", np.ndarray, Column)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: a Jaccard ``threshold`` on shingles of ``shingle_words`` words.

    ``miss_rate`` bounds the false negative probability for a pair exactly at the threshold. More
    similar pairs are missed far less often, and pairs below the threshold never match.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    coordinates: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or self.shingle_words < 1
            or self.min_collisions < 1
        ):
            raise ValueError(
                "the threshold must be in (0, 1], with enough coordinates to find a pair at it"
            )

    @cached_property
    def min_collisions(self) -> int:
        """Minimum number of matching signature coordinates required to compare two shingle sets."""
        n, p = self.coordinates, self.threshold
        binomial_cdf = accumulate(
            math.comb(n, count) * p**count * (1 - p) ** (n - count)
            for count in range(n + 1)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def links(self, overlap: Counts, size: Counts, other_size: Counts) -> Counts:
        """Return whether two sets of the given sizes that share ``overlap`` shingles meet the Jaccard threshold."""
        return (
            overlap * self._ratio.denominator
            >= (size + other_size - overlap) * self._ratio.numerator
        )


@dataclass(frozen=True)
class ShingleSets:
    """Distinct 64-bit shingle hashes for a batch of texts. Text ``i`` has ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build the shingle sets. A text with fewer than ``width`` words yields one shingle of all its words."""
        words = Words.lowered(texts)
        word_counts = words.counts
        # Pad each text so that a short text's shingle does not extend into the next text.
        padded_offsets = arrays.lengths_to_offsets(word_counts + width - 1)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[arrays.concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
        sizes = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        hashes = ngram_hashes(padded, range(width))[
            arrays.concat_ranges(padded_offsets[:-1], sizes)
        ]
        offsets = arrays.lengths_to_offsets(sizes)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        distinct_mask = arrays.changes(hashes)
        distinct_mask[offsets[:-1][sizes > 0]] = True
        return cls(
            hashes[distinct_mask],
            arrays.lengths_to_offsets(arrays.segment_sums(distinct_mask, offsets)),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def fingerprints(self) -> list[np.ndarray]:
        """Return a fingerprint of two longs per text. Equal sets have equal fingerprints."""
        halves = (self.hashes, arrays.mix(self.hashes))
        return [
            arrays.segment_sums(half, self.offsets).view(np.int64) for half in halves
        ]

    def signatures(self, coordinates: int) -> np.ndarray:
        """Return one MinHash signature per text. Each entry is a *token*: a hash of a coordinate and its minimum."""
        non_empty = self.sizes > 0
        starts = self.offsets[:-1][non_empty]
        permuted = np.empty_like(self.hashes)
        min_hashes = np.zeros((coordinates, len(non_empty)), np.uint64)
        for coordinate, multiplier in enumerate(
            arrays.generate_hash_multipliers(coordinates, seed=1)
        ):
            min_hashes[coordinate, non_empty] = np.minimum.reduceat(
                np.multiply(self.hashes, multiplier, out=permuted), starts
            )
        return arrays.mix(
            min_hashes.T + arrays.generate_hash_multipliers(coordinates, seed=2)
        ).view(np.int64)


def cluster_block(
    shingle_sets: pa.ListArray,
    signatures: pa.ListArray,
    labels: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Merge the clusters of near duplicates and return the new labels. Each cluster takes its minimum label.

    Each text is added to an inverted index on its tokens and matched against earlier texts. A candidate
    with enough collisions must appear in one of the text's shortest posting lists, the *prefix*, so only
    those are merged. The longer lists are only probed for the resulting candidates. Texts that already
    share a label are not compared, so a cluster of near duplicates costs one comparison per member. A pair
    is also pruned if it would miss the threshold even when every shingle it shares with any text in the
    block counts as overlap.
    """
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    offsets = arrays.lengths_to_offsets(sizes)
    shingles, n_shingles = _factorize(shingle_sets.flatten())
    tokens, n_tokens = _factorize(signatures.flatten())
    n_shared = arrays.segment_sums((np.bincount(shingles) > 1)[shingles], offsets)
    # The smaller text of a matching pair could also match a text of its own size.
    min_size = sizes[similarity.links(n_shared, sizes, sizes)].min(initial=2**32)
    can_match = (sizes > 0) & similarity.links(n_shared, sizes, min_size)
    postings = (np.argsort(tokens, kind="stable") // similarity.coordinates).astype(
        np.int32
    )
    posting_offsets = arrays.lengths_to_offsets(np.bincount(tokens, minlength=n_tokens))
    tokens = tokens.reshape(len(sizes), -1)

    labels = labels.copy()
    posting_counts = np.zeros(n_tokens, np.int64)
    shingle_mask = np.zeros(n_shingles, bool)
    prefix_length = similarity.coordinates - similarity.min_collisions + 1
    for i, signature in enumerate(tokens):
        lengths = posting_counts[signature]
        posting_counts[signature] += 1
        if not can_match[i] or np.count_nonzero(lengths) < similarity.min_collisions:
            continue
        prefix, suffix = np.split(np.argsort(lengths), [prefix_length])
        prefix_collisions = np.bincount(
            postings[
                arrays.concat_ranges(
                    posting_offsets[signature[prefix]], lengths[prefix]
                )
            ]
        )
        candidates = np.flatnonzero(prefix_collisions)
        passes_bound = similarity.links(
            np.minimum(n_shared[candidates], n_shared[i]), sizes[candidates], sizes[i]
        )
        candidates = candidates[passes_bound & (labels[candidates] != labels[i])]
        collisions = prefix_collisions[candidates] + (tokens[candidates] == signature)[
            :, suffix
        ].sum(1)
        candidates = candidates[
            np.argsort(-collisions)[
                : np.count_nonzero(collisions >= similarity.min_collisions)
            ]
        ]

        shingle_mask[shingles[offsets[i] : offsets[i + 1]]] = True
        batch_size = 1
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            is_shared = shingle_mask[
                shingles[arrays.concat_ranges(offsets[batch], sizes[batch])]
            ]
            overlap = arrays.segment_sums(
                is_shared, arrays.lengths_to_offsets(sizes[batch])
            )
            if len(matches := batch[similarity.links(overlap, sizes[batch], sizes[i])]):
                labels_to_merge = np.append(labels[matches], labels[i])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
                candidates = candidates[labels[candidates] != labels[i]]
            batch_size *= 8
        shingle_mask[shingles[offsets[i] : offsets[i + 1]]] = False
    return labels


def _factorize(values: pa.Array) -> tuple[np.ndarray, int]:
    """Dictionary-encode the values, returning zero-based codes and the distinct count."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), len(encoded.dictionary)
