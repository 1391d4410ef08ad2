import math
import random
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tidewire.llm import queries
from tidewire.llm.language_id import (
    ContextTree,
    extract_byte_ngrams,
    identify_languages,
    train_language_models,
)
from tidewire.llm.language_id import sample_training_data

TRAINING_TEXTS = {
    "aa": ["abracadabra alakazam", "a cab", generate_text(30, 0, 50)],
    "bb": ["über öde höhen", "böse bären"],
}


def reference_ppm_bits(training_texts, text, order):
    """Compute the code length in bits, byte by byte, using PPM escape method C with exclusions."""
    counts_by_context = defaultdict(Counter)
    for padded in (
        b"\xff" * order + training_text.encode() for training_text in training_texts
    ):
        for pos in range(order, len(padded)):
            for length in range(order + 1):
                counts_by_context[padded[pos - length : pos]][padded[pos]] += 1
    padded, bits = b"\xff" * order + text.encode(), 0.0
    for pos in range(order, len(padded)):
        excluded = set()
        for byte_counts in filter(
            None,
            (
                counts_by_context[padded[pos - length : pos]]
                for length in range(order, -1, -1)
            ),
        ):
            total = sum(
                count for byte, count in byte_counts.items() if byte not in excluded
            ) + len(byte_counts)
            bits -= math.log2((byte_counts[padded[pos]] or len(byte_counts)) / total)
            if byte_counts[padded[pos]]:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_ppm(spark):
    labelled_rows = [
        (0, text, lang) for lang, texts in TRAINING_TEXTS.items() for text in texts
    ] + [(1, "ignored", None)]
    texts = ["abra", "höhere bären", "z", "😀 qq", "a cab über"]
    actual = collect_by_id(
        identify_languages(
            documents(spark, texts),
            train_language_models(documents(spark, labelled_rows)),
        )
    )
    for doc_id, text in enumerate(texts):
        bits = {
            lang: reference_ppm_bits(training_texts, text, 4)
            for lang, training_texts in TRAINING_TEXTS.items()
        }
        best_lang = min(bits, key=bits.get)
        assert actual[doc_id].lang_pred == best_lang
        assert actual[doc_id].bits_per_byte == pytest.approx(
            bits[best_lang] / len(text.encode())
        )
        runner_up_bits_per_byte = min(8, max(bits.values()) / len(text.encode()))
        assert actual[doc_id].score == pytest.approx(
            1 / (1 + 2 ** (actual[doc_id].bits_per_byte - runner_up_bits_per_byte))
        )


def test_retains_all_ngrams_with_200_languages(spark):
    def generate_language_text(lang_id, length, seed):
        alphabet = random.Random(lang_id).sample(string.ascii_letters, 14)
        return "".join(random.Random(seed).choices(alphabet, k=length))

    text_by_lang = {
        f"l{lang_id:03}": generate_language_text(lang_id, 6000, lang_id)
        for lang_id in range(200)
    }
    models = train_language_models(
        documents(spark, [(0, text, lang) for lang, text in text_by_lang.items()])
    )
    assert sum(len(tree.levels[-1].grams) for tree in models.trees.values()) > 1_100_000
    assert all(
        level.counts.sum() == 6000
        for tree in models.trees.values()
        for level in tree.levels
    )
    texts = [
        (lang_id, generate_language_text(lang_id, 300, -1))
        for lang_id in range(0, 200, 20)
    ]
    for row in identify_languages(documents(spark, texts), models).collect():
        assert row.lang_pred == f"l{row.doc_id:03}"
        assert row.bits_per_byte == pytest.approx(
            reference_ppm_bits([text_by_lang[row.lang_pred]], row.text, 4) / 300
        )


def test_training_sample_is_deduplicated_untruncated_and_capped_per_language(
    any_session,
):
    texts_by_lang = {
        "many": [str(number) for number in range(3000)],
        "wordy": [generate_text(20, seed) for seed in range(50)] + ["x" * 2000],
        "copied": ["again"] * 500 + ["", None],
        "long": ["y" * 3000, "z" * 2500],
    }
    docs = documents(
        any_session,
        [(0, text, lang) for lang, texts in texts_by_lang.items() for text in texts],
    )
    sorted_rows = [
        (row.lang, row.text) for row in docs.orderBy(F.xxhash64("text")).collect()
    ]
    expected = [row for row in sorted_rows if row[0] == "many"][:30] + [
        ("copied", "again"),
        ("long", "z" * 2500),
    ]
    expected += [
        row for row in sorted_rows if row[0] == "wordy" and len(row[1]) < 2000
    ][:3]
    assert sorted(
        map(
            tuple,
            sample_training_data(docs, sample_rows=30, sample_bytes=4000).collect(),
        )
    ) == sorted(expected)
    with pytest.raises(ValueError, match="too many"):
        sample_training_data(docs, sample_rows=30, sample_bytes=1000)


def test_probabilities_sum_to_one_for_each_context():
    tree = ContextTree.of(
        *np.unique(
            extract_byte_ngrams(pa.array(TRAINING_TEXTS["aa"]), 3)[0],
            return_counts=True,
        ),
        3,
    )
    for context in (b"abr", b"xxa", b"zzz", b"\xff\xff\xff"):
        assert np.exp2(
            -tree.code_lengths(int.from_bytes(context) * 256 + np.arange(256))
        ).sum() == pytest.approx(1)


def test_handles_edge_case_rows_and_ties(spark):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + [(8, "123 ?!")])
    )
    rows = identify_languages(docs, train_language_models(docs)).collect()
    assert len(rows) == len(make_edge_case_rows()) + 1
    assert all(
        (row.lang_pred == "und")
        == (row.score == 0)
        == (not row.text or row.doc_id in (2, 8))
        for row in rows
    )
    untrained_models = train_language_models(docs.limit(0))
    assert {
        row.lang_pred for row in identify_languages(docs, untrained_models).collect()
    } == {"und"}
    identical_models = train_language_models(
        documents(spark, [(0, "same", "b"), (1, "same", "a")])
    )
    assert identify_languages(documents(spark, ["same"]), identical_models).select(
        "lang_pred", "score"
    ).first() == ("a", 0.5)
    assert identify_languages(docs.limit(0), identical_models).count() == 0


def test_held_out_accuracy_with_full_and_capped_models(spark, data_dir):
    docs = queries.read_table(spark, data_dir)
    accuracy = F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
    held_out_df = (
        queries.predicted_languages(spark, data_dir)
        .where("held_out")
        .join(docs, "doc_id")
    )
    assert held_out_df.agg(accuracy).first()[0] > 0.97
    assert held_out_df.agg(F.count_distinct("score") / F.count("*")).first()[0] > 0.9
    capped_models = train_language_models(
        docs.where("doc_id % 2 = 0"), sample_rows=10, sample_bytes=40_000
    )
    assert all(
        tree.levels[0].counts.sum() < 20_000 for tree in capped_models.trees.values()
    )
    assert (
        identify_languages(docs.where("doc_id % 2 = 1"), capped_models)
        .agg(accuracy)
        .first()[0]
        > 0.95
    )
