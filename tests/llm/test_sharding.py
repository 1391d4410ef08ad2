import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, make_edge_case_rows, with_conflicting_columns
from tidewire.llm import ordering, queries, sharding
from tidewire.llm.sharding import assign_shards, write_shards


def min_shard_capacity(sizes, num_shards):
    @cache
    def min_capacity_from(start, remaining_shards):
        if remaining_shards == 1:
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:split]), min_capacity_from(split, remaining_shards - 1))
            for split in range(start, len(sizes) + 1)
        )

    return min_capacity_from(0, num_shards)


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("hot_rows, key_bits", [(0, 63), (0, 9), (80, 63)])
def test_range_partitioning_minimizes_largest_shard(
    spark, monkeypatch, hot_rows, key_bits
):
    monkeypatch.setattr(sharding, "_RANGES_PER_PASS", 32)
    rng = random.Random(key_bits)
    keys = [rng.randrange(-(2**key_bits), 2**key_bits) for _ in range(150)] + [
        17
    ] * hot_rows
    docs = spark.createDataFrame(
        [(index, key, rng.randint(1, 900)) for index, key in enumerate(keys)],
        "doc_id bigint, key bigint, size bigint",
    )
    rows = (
        assign_shards(docs, 5, F.col("key"), F.col("size"))
        .orderBy("key", "doc_id")
        .collect()
    )

    size_by_key, size_by_shard = Counter(), Counter()
    for row in rows:
        size_by_key[row.key] += row.size
        size_by_shard[row.shard] += row.size
    assert max(size_by_shard.values()) == min_shard_capacity(
        list(size_by_key.values()), 5
    )
    assert set(size_by_shard) == set(range(5))
    assert [(row.shard, row.slot) for row in rows] == sorted(
        (row.shard, row.slot) for row in rows
    )
    assert len({(row.key, row.shard) for row in rows}) == len(size_by_key)
    assert_contiguous_slots(rows)


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    sharded_df = assign_shards(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), 20
    )
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=2)
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter(tuple(row)[:4] for row in rows) == Counter(make_edge_case_rows())
    assert (
        len({row.shard for row in rows if not row.text})
        == len({row.shard for row in rows if row.doc_id == 5})
        == 1
    )
    assert {row["key"] for row in rows} == {"extra"}
    assert_contiguous_slots(rows)


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), 8).count() == 0


def test_query_balances_bytes(spark, data_dir):
    rows = queries.shard_assignment(spark, data_dir).collect()
    size_by_shard = Counter()
    for row in rows:
        size_by_shard[row.shard] += row.size
    assert len(rows) == queries.read_table(spark, data_dir).count() and set(
        size_by_shard
    ) == set(range(8))
    assert max(size_by_shard.values()) < 1.1 * min(size_by_shard.values())
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        {row.text_crc32 for row in rows}
    )
    assert_contiguous_slots(rows)


def test_skewed_duplicate_rows_are_sorted_across_multiple_partitions(
    spark, monkeypatch
):
    duplicates_per_partition = []
    original_in_ranges = ordering._in_ranges

    def in_ranges_spy(df, sort_cols):
        hot_key_df = df.repartitionByRange(8, *sort_cols).where("doc_id = 7")
        duplicates_per_partition.extend(
            row["count"]
            for row in hot_key_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_in_ranges(df, sort_cols)

    monkeypatch.setattr(sharding, "_CROWDED_ROWS", 100)
    monkeypatch.setattr(ordering, "_in_ranges", in_ranges_spy)
    input_rows = [(7, "again")] * 900 + [
        (index, f"text {index}") for index in range(100, 400)
    ]
    docs = with_conflicting_columns(documents(spark, input_rows))
    sharded_df = assign_shards(docs, 3)
    rows = sharded_df.collect()
    assert set(sharded_df.columns) == {*docs.columns, "shard", "slot"}
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(input_rows)
    assert len({row.shard for row in rows if row.doc_id == 7}) == 1
    assert max(duplicates_per_partition) < 450
    assert_contiguous_slots(rows)
