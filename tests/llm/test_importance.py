import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tidewire.llm import queries
from tidewire.llm.hashed_grams import HashedWords
from tidewire.llm.importance import (
    sample_by_weight,
    fit_importance,
    resample,
    with_importance_weights,
)

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")
TEXT_FRAGMENTS = st.sampled_from([*"aZ9É😀_ -\n\0\x7f", "w" * 31, "w" * 64])


def split(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def hash_ngram_features(text):
    tokens = split(text)
    ngrams = (
        " ".join(tokens[start : start + n])
        for n in (1, 2, 3)
        for start in range(len(tokens) - n + 1)
    )
    return [zlib.crc32(ngram.encode()) % 10_000 for ngram in ngrams]


def reference_sample(rows, target_texts, percent):
    """Compute the expected importance sample by enumerating every n-gram and sorting all scores."""
    buckets = [hash_ngram_features(row[1]) for row in rows]
    raw_counts = Counter(bucket for doc_buckets in buckets for bucket in doc_buckets)
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngram_features(text)
    )
    n_raw = raw_counts.total() + 10_000
    n_target = target_counts.total() + 10_000
    log_ratios = [
        math.floor(
            1000
            * math.log(
                (target_counts[b] + 1) * n_raw / ((raw_counts[b] + 1) * n_target)
            )
        )
        for b in range(10_000)
    ]
    scored = []
    for (doc_id, *_), doc_buckets in zip(rows, buckets):
        id_hash = int(
            hashlib.sha256(
                f"42:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        weight = sum(log_ratios[bucket] for bucket in doc_buckets)
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scored.append([doc_id, len(doc_buckets), weight, weight + gumbel_noise, None])
    eligible = [result for result, row in zip(scored, rows) if len(split(row[1])) >= 20]
    eligible.sort(key=lambda result: (-result[3], result[0] is None, result[0]))
    for rank, result in enumerate(eligible[: percent * len(eligible) // 100], 1):
        result[4] = rank
    return Counter(map(tuple, scored))


@given(
    st.lists(st.none() | st.lists(TEXT_FRAGMENTS, max_size=14).map("".join), max_size=6)
)
@settings(deadline=None, database=None)
def test_ngrams_do_not_cross_document_boundaries(texts):
    ngrams = HashedWords.of(pa.array(texts, pa.string())).grams(3, 10_000)
    actual = Counter(
        pair
        for doc_indices, buckets in ngrams
        for pair in zip(doc_indices.tolist(), buckets.tolist())
    )
    assert actual == Counter(
        (index, bucket)
        for index, text in enumerate(texts)
        for bucket in hash_ngram_features(text)
    )


def test_matches_reference_with_edge_case_rows_and_conflicting_columns(spark):
    rows = make_edge_case_rows() + [
        (100 + seed, generate_text(15 + seed % 20, seed, 40)) for seed in range(80)
    ]
    rows += [(9, generate_text(30, 9, 40))] * 9
    target_texts = [generate_text(80, 1), None, "", generate_text(500, 9, 40)]
    docs = with_conflicting_columns(documents(spark, rows))
    weighted_df = with_importance_weights(
        docs, fit_importance(docs, documents(spark, target_texts))
    )
    for percent in (7, 100):
        actual = (
            sample_by_weight(weighted_df, percent)
            .select(*COLUMNS, "position")
            .collect()
        )
        assert Counter(tuple(row)[:-1] for row in actual) == reference_sample(
            rows, target_texts, percent
        )
        assert {row.position for row in actual} == {"extra"}


def test_breaks_score_ties_by_lowest_id(spark):
    def collect_sample(weights):
        rows = [(doc_id, 20, weight) for doc_id, weight in weights.items()]
        return sample_by_weight(
            spark.createDataFrame(rows, "doc_id long, n_words long, weight long"), 75
        ).collect()

    tied = collect_sample(
        {
            row.doc_id: -row.score
            for row in collect_sample(dict.fromkeys([None, 3, -1, 2], 0))
        }
    )
    assert {row.doc_id: (row.score, row.rank) for row in tied} == {
        -1: (0, 1),
        2: (0, 2),
        3: (0, 3),
        None: (0, None),
    }


def test_resample_selects_documents_similar_to_target(spark):
    texts = [
        (
            generate_text(60, seed, 30)
            if seed % 10 == 0
            else generate_text(60, seed, 30).replace("a", "o")
        )
        for seed in range(300)
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    sample_df = resample(
        docs, documents(spark, [generate_text(5000, -1, 30)]), percent=8
    )
    assert sample_df.columns == docs.columns
    assert [(row.doc_id % 10, row.score) for row in sample_df.collect()] == [
        (0, "extra")
    ] * 24


def test_handles_empty_corpus_or_target(spark):
    docs = documents(spark, [generate_text(30, seed) for seed in range(10)])
    empty_df = documents(spark, [])
    assert resample(docs, empty_df, percent=50).count() == 5
    assert resample(empty_df, docs).count() == 0


def test_query_matches_reference_sample(spark, data_dir):
    rows = [
        (row.doc_id, row.text) for row in queries.read_table(spark, data_dir).collect()
    ]
    target_texts = [
        row.text for row in queries.read_table(spark, data_dir, "benchmark").collect()
    ]
    result_df = queries.importance_sample(spark, data_dir)
    assert result_df.dtypes == [(name, "bigint") for name in COLUMNS]
    assert Counter(map(tuple, result_df.collect())) == reference_sample(
        rows, target_texts, 5
    )
