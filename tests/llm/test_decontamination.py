import random
import re
from itertools import combinations

from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import functions as F

from tests.llm.support import (
    collect_by_id,
    documents,
    generate_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tidewire.llm import queries
from tidewire.llm.decontamination import (
    drop_contaminated,
    find_overlaps,
    flag_contamination,
    keep_maximal_overlaps,
)
from tidewire.llm.seed_index import SeedConfig, index_benchmark


def make_benchmark_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id bigint, text string")


def reference_overlaps(doc, item):
    """Check for an overlap by brute force, comparing every item window with every document window."""
    width, max_mismatches = max(
        (entry for entry in SeedConfig().tolerances if entry[0] <= len(item)),
        default=(len(item), 0),
    )
    padded = [""] * width + doc + [""] * width
    doc_windows, item_windows = (
        sliding_window_view(list(map(hash, words)), width) for words in (padded, item)
    )
    return ((doc_windows[:, None] != item_windows).sum(2) <= max_mismatches).any()


def links(docs, index):
    matches_df = (
        find_overlaps(docs, index).drop("item_id").join(index.members, "passage")
    )
    return set(map(tuple, matches_df.select("doc_id", "item_id").distinct().collect()))


def test_seed_masks_cover_all_allowed_substitution_patterns():
    for width, max_mismatches in SeedConfig().tolerances:
        for mismatch_positions in combinations(range(width), max_mismatches):
            assert any(
                all(
                    mask[pos - shift] == "0"
                    for pos in mismatch_positions
                    if 0 <= pos - shift < len(mask)
                )
                for mask in SeedConfig().masks
                for shift in range(width - len(mask) + 1)
            )


def test_matches_brute_force_reference(spark):
    rng = random.Random(0)
    items = [generate_words(length, -length) for length in (5, 8, 12, 14, 16, 30)]
    docs = [
        generate_words(rng.choice([0, 6]), seed)
        + [
            word if rng.random() > 0.2 else "changed"
            for word in items[seed % 6][rng.randrange(3) :]
        ]
        + generate_words(rng.choice([0, 6]), 900 + seed)
        for seed in range(100, 340)
    ]
    texts = [rng.choice([" ", ", ", "\n"]).join(doc).title() for doc in docs]
    actual = collect_by_id(
        flag_contamination(
            documents(spark, texts), make_benchmark_df(spark, map(" ".join, items))
        )
    )
    expected = [
        [item_id for item_id, item in enumerate(items) if reference_overlaps(doc, item)]
        for doc in docs
    ]
    assert 40 < sum(map(bool, expected)) < 200
    assert [actual[doc_id].item_ids for doc_id in range(len(docs))] == expected


def test_overlap_reports_word_offsets_in_document(spark):
    item = generate_words(24, 0)
    text = f"{generate_text(10, 1)} {' '.join(item[:9])} changed {' '.join(item[10:])} {generate_text(10, 2)}"
    row = find_overlaps(
        documents(spark, [text]), make_benchmark_df(spark, [" ".join(item)])
    ).first()
    assert (row.doc_id, row.item_id, row.start, row.end, row.n_matched) == (
        0,
        0,
        10,
        34,
        23,
    )


def test_short_items_match_in_full_and_unsegmented_scripts_match_by_character(spark):
    chinese = "下列哪一位作家写了小说美丽新世界并且生于英国？"
    thai = "ใครเขียนนวนิยาย"
    items = [
        "Who wrote the novel Brave New World?",
        "Aldous Huxley",
        "Zyzzyva",
        chinese,
        thai,
    ]
    expected = {
        "Who wrote the novel Brave New World?": [0],
        "Q: who wrote the novel “Brave New World”? A: ALDOUS\xa0HUXLEY.": [0, 1],
        "Who wrote the play Brave New World? Julian Huxley, zyzzyvas": [],
        "zyzzyva": [2],
        chinese: [3],
        f"问题abc{chinese.replace('作家', '诗人').replace('并且', '，并且')}答案": [3],
        chinese[::-1]: [],
        f"ถาม{thai}นี้": [4],
    }
    actual = flag_contamination(
        documents(spark, list(expected)), make_benchmark_df(spark, items)
    ).collect()
    assert {row.text: row.item_ids for row in actual} == expected


def test_high_frequency_seeds_do_not_drop_matches(spark):
    rng = random.Random(1)
    instructions = [generate_words(9, 0), generate_words(7, 0) + generate_words(3, 1)]

    def generate_words_with_instruction(seed):
        prefix = generate_words(rng.randrange(6), seed, 3)
        suffix = generate_words(8, -seed - 1, 3)
        return prefix + instructions[seed % 3 == 0] + suffix

    items, docs = [generate_words_with_instruction(seed) for seed in range(10, 50)], [
        generate_words_with_instruction(seed) for seed in range(100, 160)
    ]
    docs += [
        [word if rng.random() > 0.15 else "changed" for word in item] for item in items
    ]
    index = index_benchmark(make_benchmark_df(spark, map(" ".join, items)), crowd=6)
    expected = {
        (d, i)
        for d, doc in enumerate(docs)
        for i, item in enumerate(items)
        if reference_overlaps(doc, item)
    }
    assert (
        len(index.probe.crowded) > 1
        and 0.1 < len(expected) / (len(docs) * len(items)) < 0.7
    )
    assert links(documents(spark, map(" ".join, docs)), index) == expected


def test_shared_instruction_matching_scales_linearly(strained):
    def measure_fanout(count):
        index = index_benchmark(
            make_benchmark_df(
                strained,
                (
                    f"{generate_text(16, 0)} {generate_text(12, 1 + n)}"
                    for n in range(count)
                ),
            )
        )
        docs = documents(
            strained,
            [
                f"{generate_text(9, 1000 + n)} {generate_text(16, 0)} {generate_text(9, 2000 + n)}"
                for n in range(count)
            ],
        )
        overlaps_df = find_overlaps(docs, index)
        assert sorted(map(tuple, keep_maximal_overlaps(overlaps_df).collect())) == [
            (n, 0, count, 9, 25, 16) for n in range(count)
        ]
        return (
            overlaps_df.count() / count,
            index.postings.groupBy("seed").count().agg(F.max("count")).first()[0],
        )

    assert measure_fanout(40) == measure_fanout(80)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    benchmark_df = make_benchmark_df(
        spark,
        [
            None,
            "",
            generate_text(20, 1),
            generate_text(20, 1),
            generate_text(20, 2),
            generate_text(20, 4),
            generate_text(50_000, 3),
        ],
    )
    flagged = flag_contamination(docs, benchmark_df).collect()
    assert sorted(row.item_ids for row in flagged if row.contaminated) == [
        [2, 3],
        [2, 3],
        [4],
        [5],
        [6],
    ]
    clean_df = drop_contaminated(docs, benchmark_df)
    assert (
        clean_df.columns == docs.columns
        and clean_df.count() == len(make_edge_case_rows()) - 5
    )
    assert drop_contaminated(docs, benchmark_df.limit(0)).count() == len(
        make_edge_case_rows()
    )
    assert flag_contamination(docs.limit(0), benchmark_df).count() == 0


def test_query_flags_documents_containing_benchmark_items(spark, data_dir):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(row.text)
        for row in queries.read_table(spark, data_dir, "benchmark").collect()
    ]
    texts = {
        row.doc_id: normalize(row.text)
        for row in queries.read_table(spark, data_dir).collect()
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_overlaps(spark, data_dir).collect()
        if row.contaminated
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) < 2 * len(exact_match_ids)
    )
    passages = queries.overlapping_passages(spark, data_dir).collect()
    assert {row.doc_id for row in passages} == flagged_ids
    assert all(11 <= row.n_matched <= row.end - row.start for row in passages)
