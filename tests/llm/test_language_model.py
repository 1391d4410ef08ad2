import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
    words,
)
from tidewire.llm import queries
from tidewire.llm.exchange import MAX_FANOUT, ButterflyNetwork
from tidewire.llm.language_model import score_documents


def tokens(text):
    return [*words((text or "").encode().lower().decode()), None]


def generate_markov_text(seed, length=40):
    """Generate second-order Markov text, where the previous two words usually determine the next."""
    rng, word_ids = random.Random(seed), [0, 1]
    for _ in range(length):
        word_ids.append(
            (3 * word_ids[-1] + 5 * word_ids[-2] + 1) % 13
            if rng.random() < 0.8
            else rng.randrange(25)
        )
    return " ".join(f"w{word_id}" for word_id in word_ids[2:])


def reference_scores(training_texts, texts):
    """Score texts with an in-memory deleted-interpolation trigram model, fitting weights on all exact estimates."""

    def count_ngrams(text):
        padded = ["<s>", "<s>", *tokens(text)]
        ngrams = [
            tuple(padded[end - length : end])
            for end in range(3, len(padded) + 1)
            for length in (1, 2, 3)
        ]
        return Counter(ngrams) + Counter(("context", *ngram[:-1]) for ngram in ngrams)

    total_counts = Counter()
    for text in training_texts:
        total_counts.update(count_ngrams(text))
    uniform_prob = 1 / (
        len({token for text in training_texts for token in tokens(text)}) + 1
    )

    def iter_token_estimates(text, deleted_counts):
        padded = ["<s>", "<s>", *tokens(text)]
        for end in range(3, len(padded) + 1):
            bucket, estimates = 0, [uniform_prob]
            for ngram in (tuple(padded[end - length : end]) for length in (1, 2, 3)):
                if (
                    context_count := total_counts["context", *ngram[:-1]]
                    - deleted_counts["context", *ngram[:-1]]
                ):
                    bucket = (len(ngram), context_count.bit_length() * (len(ngram) > 1))
                    estimates.append(
                        (total_counts[ngram] - deleted_counts[ngram]) / context_count
                    )
            yield bucket, estimates

    held_out_estimates = defaultdict(list)
    weights = {}
    for text in training_texts:
        for bucket, estimates in iter_token_estimates(text, count_ngrams(text)):
            held_out_estimates[bucket].append(estimates)
    for bucket, estimates in held_out_estimates.items():
        estimates, weights[bucket] = np.array(estimates), 1.0
        for _ in range(100):
            weighted_probs = estimates * weights[bucket]
            expected_counts = 1 + (
                weighted_probs / weighted_probs.sum(1, keepdims=True)
            ).sum(0)
            weights[bucket] = expected_counts / expected_counts.sum()
    return [
        sum(
            math.log10(
                sum(
                    w * p
                    for w, p in zip(
                        weights.get(bucket, [1 / len(estimates)] * 4), estimates
                    )
                )
            )
            for bucket, estimates in iter_token_estimates(text, Counter())
        )
        for text in texts
    ]


def test_matches_reference_model_across_many_chunks(spark):
    texts = [generate_markov_text(seed) for seed in range(120)] + [
        "W1 w2",
        "",
        "unknown words",
        None,
    ]
    actual = collect_by_id(
        score_documents(
            documents(spark, texts), F.col("doc_id") % 4 != 2, chunk_tokens=500
        )
    )
    expected = reference_scores(
        [text for doc_id, text in enumerate(texts) if doc_id % 4 != 2], texts
    )
    assert [actual[doc_id].score for doc_id in range(len(texts))] == pytest.approx(
        expected, rel=1e-3
    )
    held_out_rows = [row for row in actual.values() if row.held_out]
    assert sum(row.score for row in held_out_rows) > 0.7 * sum(
        row.base_score for row in held_out_rows
    )


def test_three_level_exchange_matches_direct_exchange(spark):
    docs = documents(spark, [generate_markov_text(seed) for seed in range(120)])
    scored_dfs = (
        score_documents(docs, order=2, chunk_tokens=250, max_fan=fanout)
        for fanout in (99, 3)
    )
    direct_rows, multilevel_rows = (sorted(df.collect()) for df in scored_dfs)
    assert np.ravel(multilevel_rows) == pytest.approx(np.ravel(direct_rows), rel=1e-12)


def test_fanout_and_fanin_stay_bounded_with_many_buckets():
    network = ButterflyNetwork.of(17_000_000)
    keys = np.unique(np.random.default_rng(0).integers(0, 2**64, 200_000, np.uint64))
    assert (
        network.levels == 3
        and len(network.ask(7, keys, np.ones(len(keys), np.int64)))
        == network.fan
        <= MAX_FANOUT
    )
    small_network = ButterflyNetwork.of(4000, max_fan=16)
    requests = (
        small_network.ask(chunk << 33, keys[:1], np.ones(1, np.int64))
        for chunk in range(4000)
    )
    senders_per_node = Counter(request["node"][0].as_py() for request in requests)
    assert max(senders_per_node.values()) < 40


def test_query_approximates_exact_reference_model(spark, data_dir):
    texts = {
        row.doc_id: row.text for row in queries.read_table(spark, data_dir).collect()
    }
    actual = collect_by_id(queries.language_model_scores(spark, data_dir))
    expected = reference_scores(
        [text for doc_id, text in texts.items() if not actual[doc_id].held_out],
        texts.values(),
    )
    assert [actual[doc_id].score for doc_id in texts] == pytest.approx(
        expected, rel=1e-3
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    rows = score_documents(docs, F.col("doc_id") > 3, order=2).collect()
    assert Counter((row.doc_id, row.n_tokens) for row in rows) == Counter(
        (r[0], len(tokens(r[1]))) for r in make_edge_case_rows()
    )
    assert all(
        row.held_out == (row.doc_id is None or row.doc_id <= 3) and -1e9 < row.score < 0
        for row in rows
    )
    untrained_rows = score_documents(docs, F.lit(False)).collect()
    assert {(row.score, row.base_score, row.n_known) for row in untrained_rows} == {
        (0, 0, 0)
    }
    assert score_documents(docs.limit(0)).count() == 0


def test_query_has_exact_counts_and_outperforms_unigram_baseline(spark, data_dir):
    tokens_by_id = {
        row.doc_id: tokens(row.text)
        for row in queries.read_table(spark, data_dir).collect()
    }
    held_out_ids = {
        doc_id for doc_id in tokens_by_id if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in tokens_by_id.keys() - held_out_ids
        for token in tokens_by_id[doc_id]
    )
    total = counts.total()
    actual = collect_by_id(queries.language_model_scores(spark, data_dir))
    for doc_id, doc_tokens in tokens_by_id.items():
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        n_known = sum(token in counts for token in doc_tokens)
        assert tuple(actual[doc_id])[1:6] == (
            doc_id in held_out_ids,
            len(doc_tokens),
            n_known,
            total,
            pytest.approx(base_score),
        )
    assert (
        sum(actual[doc_id].score - actual[doc_id].base_score for doc_id in held_out_ids)
        > 0
    )
