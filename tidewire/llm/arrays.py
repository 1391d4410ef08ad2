"""NumPy and Arrow helpers for the code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on this many bytes at a time, which bounds a task's memory and suits the CPU's caches.
PIECE_BYTES = 2**20

_CODEC = pa.Codec("zstd", compression_level=1)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def generate_hash_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Odd 64-bit multipliers that look random and are the same on every machine."""
    return (
        mix(
            (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32))
            * np.uint64(0x9E3779B97F4A7C15)
        )
        | 1
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive segments starts, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it. The first row does."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def runs(starts_a_run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run."""
    starts = np.flatnonzero(starts_a_run)
    return starts, np.diff(starts, append=len(starts_a_run))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each segment, which is 0 for an empty one."""
    filled = offsets[1:] > offsets[:-1]
    sums = np.zeros(len(filled), np.int64 if values.dtype == bool else values.dtype)
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=sums.dtype)
    return sums


def find_sorted(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each wanted value is among the sorted ``keys``, and where those that are lie."""
    at = np.searchsorted(keys, wanted)
    found = at < len(keys)
    found[found] = keys[at[found]] == wanted[found]
    return found, at[found]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and the offsets of each in them. A null text has none."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8
    )
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_bytes(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[slice]:
    """Cut between texts into slices of about ``limit`` bytes. A longer text stays whole."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    for start, length in zip(*runs(changes(lengths_to_offsets(sizes)[:-1] // limit))):
        yield slice(int(start), int(start + length))


def pieces(
    batches: Iterable[pa.RecordBatch], limit: int = PIECE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Record batches with a ``text`` column, cut to about ``limit`` bytes of it."""
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], limit):
            yield batch[rows]


def groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """For each value of an integer column by which the rows are sorted, the batches that hold it."""
    parts = (
        batch.slice(start, length)
        for batch in batches
        for start, length in zip(*runs(changes(batch[key].to_numpy())))
    )
    return (group for _, group in groupby(parts, lambda part: part[key][0].as_py()))


def compress(content: bytes) -> bytes:
    """The content in Zstandard, after its length."""
    return len(content).to_bytes(8, "little") + _CODEC.compress(content, asbytes=True)


def decompress(packed: bytes) -> bytes:
    return _CODEC.decompress(
        packed[8:], int.from_bytes(packed[:8], "little"), asbytes=True
    )


def pack(values: np.ndarray) -> bytes:
    """Compress 64-bit integers byte plane by byte plane, so that small or sorted ones take little room."""
    return compress(
        np.ascontiguousarray(values, values.dtype)
        .view(np.uint8)
        .reshape(-1, 8)
        .T.copy()
        .tobytes()
    )


def unpack(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    return (
        np.frombuffer(decompress(packed), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view(dtype)
        .ravel()
    )
