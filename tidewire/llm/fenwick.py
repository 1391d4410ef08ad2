"""A Fenwick tree (binary indexed tree) with vectorised queries."""

from __future__ import annotations

import numpy as np


class FenwickTree:
    """Prefix sums over indexed blocks, each of which has a row of counts.

    Node ``i`` stores the sums of the ``i & -i`` blocks immediately before block ``i``.
    """

    def __init__(self, counts: np.ndarray):
        self._nodes = np.zeros(
            (2 ** len(counts).bit_length(), counts.shape[1]), np.int64
        )
        self._nodes[1 : len(counts) + 1] = counts
        for step in reversed(self._steps()):
            self._nodes[2 * step :: 2 * step] += self._nodes[step : -step : 2 * step]

    def totals_before(self, blocks: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sums for each block."""
        totals = np.zeros((len(blocks), self._nodes.shape[1]), np.int64)
        while blocks.any():
            totals += self._nodes[blocks]
            blocks = blocks & (blocks - 1)
        return totals

    def descend(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the block containing each zero-based rank in the first count column, and its exclusive prefix sums."""
        blocks = np.zeros(len(ranks), np.int64)
        totals = np.zeros((len(ranks), self._nodes.shape[1]), np.int64)
        for step in self._steps():
            next_totals = totals + self._nodes[blocks + step]
            can_advance = next_totals[:, 0] <= ranks
            blocks[can_advance] += step
            totals[can_advance] = next_totals[can_advance]
        return blocks, totals

    def _steps(self) -> list[int]:
        return [
            len(self._nodes) >> level
            for level in range(1, len(self._nodes).bit_length())
        ]
