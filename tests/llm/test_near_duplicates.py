import random
from itertools import combinations

import pytest

from tests.llm.support import (
    assert_matches_sql,
    collect_by_id,
    documents,
    generate_words,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.support import with_conflicting_columns, words
from tidewire.llm import near_duplicates, queries
from tidewire.llm.jobs import map_batches
from tidewire.llm.minhash import SimilarityConfig
from tidewire.llm.near_duplicates import drop_near_duplicates, find_near_duplicates


def shingles(text):
    tokens = words((text or "").encode().lower().decode())
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, min(len(tokens), 1)))
    }


def all_pairs_components(texts):
    shingle_sets, labels = list(map(shingles, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            labels[a] != labels[b]
            and shingle_sets[a]
            and 4 * len(shingle_sets[a] & shingle_sets[b])
            >= 3 * len(shingle_sets[a] | shingle_sets[b])
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (len(shingle_set), label, label == index)
        for index, (shingle_set, label) in enumerate(zip(shingle_sets, labels))
    ]


def make_near_duplicate_texts():
    """Generate near-duplicates around the threshold, a long transitive chain, and short boilerplate-heavy texts."""
    rng = random.Random(0)
    base_words = generate_words(90, 0)
    chain_words = generate_words(260, 1)
    texts = [
        " ".join(
            word if rng.random() > 0.025 else f"changed{seed}" for word in base_words
        )
        for seed in range(160)
    ]
    texts += [" ".join(chain_words[start : start + 84]) for start in range(0, 170, 10)]
    texts += [
        f"{generate_text(60, 2)} {generate_text(rng.randint(6, 30), 100 + seed)}"
        for seed in range(60)
    ]
    texts += [generate_text(count, 3) for count in (79, 104, 300)] + [
        generate_text(count, 4) for count in (78, 104)
    ]
    texts += [
        "a b",
        "A\tB",
        "a b c",
        "É",
        "é",
        "",
        None,
        " ",
        "x " * 9,
        "x " * 5,
        "x " * 4,
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("block_shingles", [2_000_000, 6_000])
def test_matches_all_pairs_reference(spark, block_shingles):
    texts = make_near_duplicate_texts()
    results_by_id = collect_by_id(
        find_near_duplicates(documents(spark, texts), block_shingles=block_shingles)
    )
    assert [
        tuple(results_by_id[index])[1:] for index in range(len(texts))
    ] == all_pairs_components(texts)


def test_min_collisions_is_derived_from_false_negative_rate():
    assert SimilarityConfig().min_collisions in (71, 72)
    assert SimilarityConfig(threshold=1).min_collisions == 128
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0.3, coordinates=8)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    copies = [
        (10, generate_text(80, 1)),
        (11, generate_text(61, 4)),
        (12, generate_text(66, 5)),
        (13, generate_text(70, 2)),
        (14, generate_text(59_000, 3)),
    ]
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows() + copies))
    rows = find_near_duplicates(docs).collect()
    assert len(rows) == len(make_edge_case_rows()) + len(copies)
    assert {row.doc_id: row.component_id for row in rows if not row.kept} == {
        10: 5,
        11: 6,
        12: 6,
        14: 4,
    }
    deduplicated_df = drop_near_duplicates(docs)
    assert sorted(deduplicated_df.columns) == sorted(docs.columns)
    assert sorted(
        ((row.doc_id, row.text) for row in deduplicated_df.collect()), key=str
    ) == sorted({row[:2] for row in make_edge_case_rows()} | {copies[3]}, key=str)
    assert find_near_duplicates(docs.limit(0)).count() == 0


def test_query_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, data_dir),
        queries.JACCARD_COMPONENTS_SQL,
        data_dir,
    )


def test_identical_rows_are_deduplicated_before_block_comparison(spark, monkeypatch):
    block_row_count = spark.sparkContext.accumulator(0)

    def map_batches_spy(df, func, schema):
        def count_block_rows(batches):
            for batch in batches:
                block_row_count.add(len(batch) if "cell" in batch.schema.names else 0)
                yield batch

        return map_batches(df, lambda batches: func(count_block_rows(batches)), schema)

    monkeypatch.setattr(near_duplicates, "map_batches", map_batches_spy)
    result_df = find_near_duplicates(
        documents(
            spark, [(1, generate_text(80, 1))] * 2000 + [(2, generate_text(82, 1))]
        )
    )
    assert {(row.doc_id, row.component_id) for row in result_df.collect()} == {
        (1, 1),
        (2, 1),
    }
    assert block_row_count.value == 2


def test_skewed_doc_id_is_split_across_blocks_without_losing_edges(spark, monkeypatch):
    cell_sizes, count = [], 150

    def map_batches_spy(df, func, schema):
        if "cell" in df.columns:
            cell_sizes.extend(
                row["count"] for row in df.groupBy("cell").count().collect()
            )
        return map_batches(df, func, schema)

    monkeypatch.setattr(near_duplicates, "map_batches", map_batches_spy)
    originals = [generate_words(80, seed) for seed in range(count)]
    rows = [(0, " ".join(original)) for original in originals]
    rows += [
        (index + 1, " ".join(original[: 78 if index % 2 else 30]))
        for index, original in enumerate(originals)
    ]
    results = find_near_duplicates(
        documents(spark, rows), block_shingles=6_000
    ).collect()
    assert len(results) == len(rows)
    assert {row.doc_id for row in results if row.component_id == 0} == set(
        range(0, count + 1, 2)
    )
    assert max(cell_sizes) < count / 4


def check_and_count_block_rows(spark, monkeypatch, texts):
    """Assert that components match the all-pairs reference and return the number of rows sent to blocks per pass."""
    rows_per_pass = []

    def map_batches_spy(df, func, schema):
        rows_per_pass.extend([df.count()] if "cell" in df.columns else [])
        return map_batches(df, func, schema)

    monkeypatch.setattr(near_duplicates, "map_batches", map_batches_spy)
    results_by_id = collect_by_id(
        find_near_duplicates(documents(spark, texts), block_shingles=30_000)
    )
    assert [
        tuple(results_by_id[index])[1:] for index in range(len(texts))
    ] == all_pairs_components(texts)
    return rows_per_pass


def test_block_rows_scale_linearly_with_templated_pages(spark, monkeypatch):
    pages = [
        f"{generate_text(200, 0)} {generate_text(60, 1 + seed)}" for seed in range(400)
    ]
    (small_run_rows,), (large_run_rows,) = (
        check_and_count_block_rows(spark, monkeypatch, pages[:count])
        for count in (200, 400)
    )
    assert large_run_rows <= 2.5 * small_run_rows


def test_templated_pages_with_duplicates_sections_and_stubs_avoid_pairwise_comparison(
    spark, monkeypatch
):
    pages = [
        f"{generate_text(200, 0)} {generate_text(25, 9000 + seed // 10)} {generate_text(45, 1 + seed)}"
        for seed in range(150)
    ]
    stubs = [
        f"{generate_text(200, 0)} {generate_text(20 + seed % 40, 5000 + seed)}"
        for seed in range(120)
    ]
    rows_per_pass = check_and_count_block_rows(
        spark, monkeypatch, pages + [f"{page} again" for page in pages] + stubs
    )
    assert sum(rows_per_pass[1:]) < len(pages)
