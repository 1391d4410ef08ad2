from collections import Counter, defaultdict
from itertools import product

import pytest
import xxhash

from tests.llm.support import (
    assert_matches_sql,
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)
from tidewire.llm import queries
from tidewire.llm.mixing import assign_round_robin_weights, plan_mix


def water_fill(sizes, weights, budget):
    capped = set()
    while True:
        remaining_budget = budget - sum(3 * sizes[source] for source in capped)
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            s: (
                3 * sizes[s]
                if s in capped
                else remaining_budget * weights[s] / uncapped_weight
            )
            for s in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def spark_hash(*values):
    hashed = 42
    for value in values:
        hashed = xxhash.xxh64_intdigest(value, hashed)
    return hashed.to_bytes(8, "little")


def reference_mix_order(rows, weights, targets, budget):
    """Simulate weighted fair queuing across sources and return the number of words sampled per document."""
    queues = defaultdict(list)
    schedule = []
    sampled_words = Counter()
    for row, epoch in product(rows, range(3)):
        content_hash = spark_hash(f"={row.source}".encode(), row.text.encode())
        shuffle_key = spark_hash(
            bytes(4),
            epoch.to_bytes(4, "little"),
            row.doc_id.to_bytes(8, "little"),
            content_hash,
        )
        queues[row.source].append(
            (
                epoch,
                int.from_bytes(shuffle_key, "little", signed=True),
                row.doc_id,
                row.text,
            )
        )
    for source, queue in queues.items():
        allocated, target = 0, targets[source]
        for *_, doc_id, text in sorted(queue):
            size = len(words(text))
            if allocated < target and (
                allocated + size <= target or size <= 0.05 * target
            ):
                allocated += size
                schedule.append((allocated / weights[source], source, doc_id, size))
    for _, _, doc_id, size in sorted(schedule):
        if sampled_words.total() + size > budget:
            break
        sampled_words[doc_id] += size
    return sampled_words


def test_sources_reach_targets_and_excess_budget_is_redistributed(any_session):
    counts = {"B": 2, "a": 300, "b": 40, "é": 12, None: 60}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (index, generate_text(5 + index % 17, index), "en", source)
        for index, source in enumerate(sources)
    ]
    docs = documents(any_session, rows)
    mix = plan_mix(docs, assign_round_robin_weights(docs, (5, 2, 1)))

    sizes, sampled_words = Counter(), Counter()
    for row in rows:
        sizes[row[3]] += len(words(row[1]))
    targets = water_fill(sizes, dict(zip(counts, (5, 2, 1, 5, 2))), sizes.total())
    assert targets["B"] == 3 * sizes["B"] and targets["é"] == 3 * sizes["é"]
    copies = defaultdict(set)
    for row in mix.summary().collect():
        source = sources[row.doc_id]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken == row.size * row.copies <= 3 * row.size
        sampled_words[source] += row.taken
        copies[source].add(row.copies)
    assert all(abs(sampled_words[source] - targets[source]) <= 21 for source in counts)
    assert all(
        max(copy_counts) - min(copy_counts) <= 1 for copy_counts in copies.values()
    )

    position, first_half = 0, Counter()
    for row in mix.documents().orderBy("mix_position").collect():
        assert row.mix_position == position
        position += len(words(row.text))
        first_half[row.source] += len(words(row.text)) * (position < sizes.total() / 2)
    assert sizes.total() - 21 < position == sampled_words.total() <= sizes.total()
    assert first_half["a"] == pytest.approx(2 * first_half["b"], abs=63)


def test_accepts_custom_budget_and_weights(spark):
    docs = documents(
        spark,
        [
            (index, generate_text(10, index), "en", "xyz"[index % 3])
            for index in range(90)
        ],
    )
    weights = spark.createDataFrame(
        [("x", 1), ("x", 3), ("y", 1), ("unused", 9)], "source string, weight int"
    )
    mixed = plan_mix(docs, weights, budget=400).documents().collect()
    assert Counter(row.source for row in mixed) == {"x": 30, "y": 10}


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    mix = plan_mix(docs, assign_round_robin_weights(docs, (1,)))
    summary = mix.summary().collect()
    mixed = mix.documents().collect()
    assert len(summary) == len(set(make_edge_case_rows()))
    assert sum(row.taken for row in summary) == sum(
        len(words(row.text)) for row in mixed
    )
    assert (
        Counter(row.doc_id for row in mixed)[5] == 6
        and Counter(row.doc_id for row in mixed)[None] >= 3
    )
    assert {row["size"] for row in mixed} == {"extra"}


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    mix = plan_mix(docs, assign_round_robin_weights(docs, (5, 2, 1)))
    assert mix.summary().count() == mix.documents().count() == 0


def test_query_matches_sql_and_reference_and_is_deterministic(
    spark, strained, data_dir
):
    result_df = queries.source_mix(spark, data_dir)
    assert_matches_sql(result_df, queries.SOURCE_SIZES_SQL, data_dir)
    rows = queries.read_table(spark, data_dir).collect()
    results_by_id = collect_by_id(result_df)
    sizes, sampled_words = Counter(), Counter()
    for row in rows:
        sizes[row.source] += len(words(row.text))
        sampled_words[row.source] += results_by_id[row.doc_id].taken
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted(sizes))
    }
    targets = water_fill(sizes, weights, sizes.total())
    expected = reference_mix_order(rows, weights, targets, sizes.total())
    assert (
        Counter({row.doc_id: row.taken for row in results_by_id.values()}) == expected
    )
    assert sampled_words == pytest.approx(targets, rel=0.05)
    rerun_df = queries.source_mix(strained, data_dir)
    assert sorted(result_df.select("doc_id", "taken").collect()) == sorted(
        rerun_df.select("doc_id", "taken").collect()
    )
