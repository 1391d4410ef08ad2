"""Sharding by minimax contiguous partitioning.

Groups of rows are ordered by key and split into contiguous shards so that the size of the largest
shard is minimised. That capacity is found by binary search with a greedy feasibility check.

There are too many groups to collect to the driver, so the search runs on a histogram: the total size
of each range of keys with a common bit prefix. It may put a boundary anywhere inside a multi-group
range, which can only underestimate the capacity. Spark then refines those ranges and the search repeats
until every boundary falls between two groups. The final capacity is both feasible and a lower bound.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.llm.jobs import (
    Workspace,
    join_null_safe,
    unique_column_name,
    with_struct_fields,
)
from tidewire.llm.ordering import with_row_number

# Each pass collects at most this many ranges, or two for each range that it splits.
_RANGES_PER_PASS = 4096
# A range is skewed if it has more rows than this, and several times the count expected from uniformly hashed keys.
_CROWDED_ROWS = 100_000


class _KeyRange(NamedTuple):
    """Totals for the groups with keys from ``low`` to ``high`` inclusive. Both bounds occur in the data."""

    low: int
    high: int
    size: int
    rows: int

    @property
    def shift(self) -> int:
        """The number of trailing bits in which keys in this range may differ."""
        return ((self.low ^ self.high) % 2**64).bit_length()


def text_size() -> Column:
    """Return the text's size in UTF-8 bytes, plus one for its separator."""
    return F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint") + 1


def text_key() -> Column:
    """Return a hash key that groups identical texts and orders distinct texts pseudorandomly."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    key: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's index within its shard ordered by key and ``doc_id``.

    Rows with the same bigint ``key`` share a shard; the default groups identical texts and treats null
    text as empty. A null key counts as 0, and a ``size`` that is null or below 1 as 1. Duplicate rows
    get consecutive slots, and null ids sort first. Very long texts and large groups are never split,
    so they enlarge their shard. If there are too few groups, some shards are empty.
    """
    if n_shards < 1:
        raise ValueError("shards must be at least 1")
    key = F.coalesce((text_key() if key is None else key).cast("bigint"), F.lit(0))
    size = F.greatest((text_size() if size is None else size).cast("bigint"), F.lit(1))
    workspace = Workspace(docs.sparkSession, "shards")
    sizes = workspace.store(docs.select(key.alias("key"), size.alias("size")))
    histogram, capacity = _find_min_capacity(sizes, n_shards)
    workspace.discard(sizes)

    row_offsets = [0, *accumulate(key_range.rows for key_range in histogram)]
    shard_offsets = [
        row_offsets[boundary]
        for boundary in _balanced_boundaries(histogram, n_shards, capacity)
    ]
    row_number_col = unique_column_name(docs, "row_number")
    if max((key_range.rows for key_range in histogram), default=0) > max(
        _CROWDED_ROWS, 4 * row_offsets[-1] // _RANGES_PER_PASS
    ):
        numbered = _number_rows_with_tiebreaker(docs, key, row_number_col, workspace)
    else:
        numbered = with_row_number(docs, [key, "doc_id"], row_number_col, workspace)
    return with_struct_fields(
        numbered,
        _find_shard_and_slot(F.col(row_number_col) - 1, shard_offsets, 0, n_shards),
    ).drop(row_number_col)


def shuffle_slots(sharded: DataFrame, seed: int = 0) -> DataFrame:
    """Randomly permute the slots within each shard, so that a group's rows aren't read consecutively."""
    workspace = Workspace(sharded.sparkSession, "slots")
    min_slot_col = unique_column_name(sharded, "first")
    numbered = with_row_number(
        sharded, ["shard", F.xxhash64(F.lit(seed), "shard", "slot")], "slot", workspace
    )
    # Small enough to broadcast: one row per shard.
    min_slots = F.broadcast(
        numbered.groupBy("shard").agg(F.min("slot").alias(min_slot_col))
    )
    joined = join_null_safe(numbered, min_slots, {"shard": F.col("shard")})
    return joined.withColumn("slot", F.col("slot") - F.col(min_slot_col)).drop(
        min_slot_col
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write each shard to a new directory, split into files of consecutive slots so no task handles a whole shard."""
    part_col = unique_column_name(sharded, "part")
    parts = sharded.withColumn(part_col, F.floor(F.col("slot") / rows_per_file))
    parts.repartition("shard", part_col).sortWithinPartitions(
        "shard", part_col, "slot"
    ).write.parquet(path, partitionBy=["shard", part_col])


def _number_rows_with_tiebreaker(
    docs: DataFrame, key: Column, row_number_col: str, workspace: Workspace
) -> DataFrame:
    """Number rows by key and id, with a tiebreaker that spreads tied rows across sort tasks.

    The tiebreaker is the row's position in a materialised copy, which is stable across task retries.
    """
    group_col = unique_column_name(docs, "group")
    position_col = unique_column_name(docs, "position")
    stored = workspace.store(docs.withColumn(group_col, key))
    with_position = stored.withColumn(position_col, F.monotonically_increasing_id())
    numbered = with_row_number(
        with_position, [group_col, "doc_id", position_col], row_number_col, workspace
    )
    workspace.discard(stored)
    return numbered.drop(group_col, position_col)


def _find_min_capacity(sizes: DataFrame, n_shards: int) -> tuple[list[_KeyRange], int]:
    """Return a histogram fine enough to partition at the minimum shard capacity, and that capacity."""
    histogram = _split_key_ranges(sizes, {64: []}, _RANGES_PER_PASS.bit_length() - 1)
    while True:
        offsets = [0, *accumulate(key_range.size for key_range in histogram)]
        capacity = bisect_left(
            range(offsets[-1] + 1),
            True,
            key=lambda limit: _greedy_boundaries(histogram, offsets, n_shards, limit)[
                -1
            ]
            == offsets[-1],
        )
        indexed_boundaries = (
            (bisect_right(offsets, boundary) - 1, boundary)
            for boundary in _greedy_boundaries(histogram, offsets, n_shards, capacity)
        )
        split_indices = {
            index
            for index, boundary in indexed_boundaries
            if offsets[index] != boundary
        }
        if not split_indices:
            return histogram, capacity
        # Boundaries shift slightly as the capacity increases, so refine the adjacent ranges too.
        candidates = {
            histogram[index + step]
            for index in split_indices
            for step in (-1, 0, 1)
            if 0 <= index + step < len(histogram)
        }
        to_refine = {key_range for key_range in candidates if key_range.shift}
        prefixes = defaultdict(list)
        for key_range in to_refine:
            prefixes[key_range.shift].append(key_range.low >> key_range.shift)
        refined = _split_key_ranges(
            sizes,
            prefixes,
            max(1, (_RANGES_PER_PASS // len(to_refine)).bit_length() - 1),
        )
        histogram = sorted(
            [key_range for key_range in histogram if key_range not in to_refine]
            + refined
        )


def _split_key_ranges(
    sizes: DataFrame, prefixes: dict[int, list[int]], bits: int
) -> list[_KeyRange]:
    """Aggregate the keys that match ``prefixes`` (keyed by shift) into subranges by their next ``bits`` bits."""

    def subrange_start(shift: int) -> Column:
        next_shift = max(shift - bits, 0)
        matches_prefix = (
            F.shiftright("key", shift).isin(prefixes[shift])
            if shift < 64
            else F.lit(True)
        )
        return F.when(
            matches_prefix, F.shiftleft(F.shiftright("key", next_shift), next_shift)
        )

    ranges = (
        sizes.withColumn("range", reduce(F.coalesce, map(subrange_start, prefixes)))
        .where("range is not null")
        .groupBy("range")
        .agg(F.min("key"), F.max("key"), F.sum("size"), F.count("*"))
    )
    return sorted(_KeyRange(*row[1:]) for row in ranges.collect())


def _greedy_boundaries(
    histogram: Sequence[_KeyRange], offsets: Sequence[int], n_shards: int, capacity: int
) -> list[int]:
    """Return each shard's end offset when filled greedily, without splitting any single-key range."""
    boundaries, boundary = [], 0
    for _ in range(n_shards):
        boundary = min(boundary + capacity, offsets[-1])
        index = bisect_right(offsets, boundary) - 1
        if index < len(histogram) and not histogram[index].shift:
            boundary = offsets[index]
        boundaries.append(boundary)
    return boundaries


def _balanced_boundaries(
    histogram: Sequence[_KeyRange], n_shards: int, capacity: int
) -> list[int]:
    """Return the index of each shard's first range, spreading the remaining data as evenly as the capacity allows."""
    offsets = [0, *accumulate(key_range.size for key_range in histogram)]
    earliest_starts = [len(histogram)]
    for _ in range(n_shards - 1):
        earliest_starts.append(
            bisect_left(offsets, offsets[earliest_starts[-1]] - capacity)
        )
    boundaries = [0]
    for remaining in range(n_shards - 1, 0, -1):
        start = offsets[boundaries[-1]]
        target = start + (offsets[-1] - start) // (remaining + 1)
        upper = bisect_left(offsets, target)
        nearest = min(
            max(upper - 1, 0), upper, key=lambda index: abs(offsets[index] - target)
        )
        boundaries.append(
            min(
                max(nearest, earliest_starts[remaining], boundaries[-1] + 1),
                bisect_right(offsets, start + capacity) - 1,
            )
        )
    return boundaries


def _find_shard_and_slot(
    row_index: Column, shard_offsets: Sequence[int], low: int, high: int
) -> Column:
    """Build an expression that finds a row's shard and slot by binary search over shards ``[low, high)``."""
    if high - low == 1:
        return F.struct(
            F.lit(low).alias("shard"), (row_index - shard_offsets[low]).alias("slot")
        )
    middle = (low + high) // 2
    return F.when(
        row_index < shard_offsets[middle],
        _find_shard_and_slot(row_index, shard_offsets, low, middle),
    ).otherwise(_find_shard_and_slot(row_index, shard_offsets, middle, high))
