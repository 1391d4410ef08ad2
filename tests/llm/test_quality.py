import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_matches_sql,
    collect_by_id,
    documents,
    generate_words,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
)
from tests.llm.support import with_conflicting_columns, words
from tidewire.llm import queries
from tidewire.llm.quality import (
    ReferenceProfile,
    evaluate_quality,
    keep_quality,
    build_reference_profiles,
)

STOPWORDS = {"en": ["the", "of", "and", "to"], "de": ["der", "die", "und", "zu"]}


def generate_text_with_stopwords(lang, count, seed):
    """Generate synthetic text with about a third of its words replaced by the language's stopwords."""
    rng = random.Random(seed)
    return " ".join(
        rng.choice(STOPWORDS[lang]) if rng.random() < 1 / 3 else w
        for w in generate_words(count, seed, 999)
    )


def jensen_shannon_distance(counts, reference_probs):
    probs = [count / sum(counts) for count in counts]
    return math.sqrt(
        sum(
            x * math.log2(2 * x / (p + q))
            for p, q in zip(probs, reference_probs)
            for x in (p, q)
            if x
        )
        / 2
    )


def test_metrics_match_reference_counts(spark):
    texts = [
        generate_text(count, count, vocab_size)
        for count in (2, 3, 4, 9, 70, 900)
        for vocab_size in (1, 3, 12)
    ]
    texts += [
        "a b c\n\n \n \na b c\na b c \n#<é>|\na b c",
        "a a a a",
        "😀 😀\r\n😀 😀\r",
    ]
    for doc_id, row in collect_by_id(
        evaluate_quality(documents(spark, texts), [])
    ).items():
        tokens, lines = words(texts[doc_id]), [
            line for line in texts[doc_id].split("\n") if words(line)
        ]
        trigrams = [
            tuple(tokens[start : start + 3]) for start in range(len(tokens) - 2)
        ]
        trigram_counts = Counter(trigrams)
        n_repeat_words = len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        )
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (
            len(tokens),
            len("".join(tokens)),
            n_repeat_words,
        )
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_symbols == sum(
            character in "#*$%&|<>" for character in texts[doc_id]
        )
        assert (
            row.base_failed
            == (len(tokens) < 50 or 2 * n_repeat_words > len(tokens))
            == (not row.kept)
        )


def test_distances_are_jensen_shannon(spark):
    text = generate_text_with_stopwords("en", 200, 0) + " Éa 12,\n#"
    reference = ReferenceProfile(
        "en",
        [0.75, 0.15, 0.03, 0.01, 0.04, 0.02, 0.0],
        ["the", "of", "absent"],
        [0.1, 0.05, 0.02],
    )
    row = evaluate_quality(documents(spark, [text]), [reference]).first()
    class_counts = [sum(map(str.islower, text)), text.count(" "), 1, 2, 1, 1, 1]
    top_word_counts = [words(text).count(word) for word in reference.words]
    assert row.class_distance == pytest.approx(
        jensen_shannon_distance(class_counts, reference.classes)
    )
    assert row.word_distance == pytest.approx(
        jensen_shannon_distance(
            [*top_word_counts, row.n_words - sum(top_word_counts)],
            [0.1, 0.05, 0.02, 0.83],
        )
    )


def test_drops_junk_and_keeps_prose_regardless_of_language_label(spark):
    clean_rows = [
        (seed, generate_text_with_stopwords(lang, 55 + 9 * seed, seed), lang)
        for seed, lang in enumerate(["en", "de"] * 30)
    ]
    clean_rows += [
        (60, generate_text_with_stopwords("de", 900, 60), "en"),
        (61, generate_text_with_stopwords("en", 300, 61), None),
        (62, generate_text_with_stopwords("en", 300, 62), "xx"),
    ]
    sample = generate_text_with_stopwords("en", 400, 99)
    junk = [
        sample.upper(),
        sample.replace(" ", "### "),
        " ".join(map(str, range(400))),
        generate_text(400, 9, 999),
        "the end",
    ]
    docs = documents(
        spark, clean_rows + [(100 + index, text) for index, text in enumerate(junk)]
    )
    assert {
        reference.lang for reference in build_reference_profiles(docs).collect()
    } == {"en", "de", None, "xx"}
    quality_df = evaluate_quality(docs)
    assert not any(
        node in get_executed_plan(quality_df) for node in ("Python", "Arrow", "Pandas")
    )
    rows = collect_by_id(quality_df)
    assert {doc_id for doc_id, row in rows.items() if row.kept} == {
        row[0] for row in clean_rows
    }
    assert rows[60].reference_lang == "de"


def test_scores_300_languages_against_their_own_profiles(spark):
    def generate_language_text(lang_index, seed):
        return generate_text_with_stopwords("en", 120, seed).replace(
            "the", generate_text(1, lang_index)
        )

    def count_char_classes(text):
        return [len(text) - text.count(" "), text.count(" "), 0, 0, 0, 0, 0]

    rows = [
        (seed, generate_language_text(seed % 300, seed), f"l{seed % 300}")
        for seed in range(600)
    ]
    rows += [
        (600 + seed, generate_language_text(0, 600 + seed), "l0") for seed in range(40)
    ]
    rows += [
        (
            700 + seed,
            f"{generate_language_text(0, seed)} {generate_text(60 * seed, seed, 999)}",
            "l0",
        )
        for seed in range(1, 9)
    ]
    rows += [
        (
            720 + seed,
            f"{generate_language_text(0, seed)} {generate_text(90 * seed, seed, 9)}",
            "l0",
        )
        for seed in range(1, 5)
    ]
    docs = documents(spark, rows)
    profiles_df = build_reference_profiles(docs)
    profiles = {row.lang: row for row in profiles_df.collect()}
    results_by_id = collect_by_id(evaluate_quality(docs, profiles_df))
    for doc_id, text, lang in rows:
        lang_texts, reference, row = (
            [other_text for _, other_text, label in rows if label == lang],
            profiles[lang],
            results_by_id[doc_id],
        )
        counts = Counter(words(" ".join(lang_texts)))
        top_words = sorted(counts, key=lambda word: (-counts[word], word))[:20]
        word_probs = [counts[word] / counts.total() for word in top_words]
        top_word_counts = list(map(words(text).count, top_words))
        class_counts = [
            sum(column)
            for column in zip(
                (78, 16, 2, 1, 2, 1, 0), *map(count_char_classes, lang_texts)
            )
        ]
        assert (reference.words, reference.n_words) == (top_words, counts.total())
        assert reference.classes == pytest.approx(
            [count / sum(class_counts) for count in class_counts]
        )
        sampling_noise = 1 / row.n_words + 1 / counts.total()
        outlier_score = jensen_shannon_distance(
            count_char_classes(text), reference.classes
        ) ** 2 / (0.2**2 + 3 * sampling_noise)
        word_distance = jensen_shannon_distance(
            [*top_word_counts, row.n_words - sum(top_word_counts)],
            [*word_probs, 1 - sum(word_probs)],
        )
        outlier_score += word_distance**2 / (0.25**2 + 10 * sampling_noise)
        assert row.has_reference and (row.kept and row.reference_lang == lang) == (
            outlier_score <= 1 and not row.base_failed
        )
    assert any(not row.base_failed and not row.kept for row in results_by_id.values())


def test_top_words_are_alphabetic_but_total_includes_all_words(spark):
    rows = [(0, "a-b a-b a-b 12 12 12 it. it. é é Zoo\twords", "xx"), (1, "7 7", None)]
    rows += [(2, " ", "yy"), (3, None, "zz")]
    profiles = {
        row.lang: row
        for row in build_reference_profiles(
            documents(spark, rows), common_words=2
        ).collect()
    }
    assert {
        lang: (row.words, row.word_shares, row.n_words)
        for lang, row in profiles.items()
    } == {
        "xx": (["é", "Zoo"], [2 / 12, 1 / 12], 12),
        None: ([], [], 2),
    }
    assert profiles[None].classes == [0.78, 0.16, 0.02, 0.01, 0.02, 0.01, 0]


def test_drops_junk_in_tiny_corpus_and_flags_missing_reference(spark):
    junk = generate_text_with_stopwords("en", 120, 0).replace(" ", "### ")
    assert not evaluate_quality(documents(spark, [junk])).first().kept
    profiles_df = build_reference_profiles(
        documents(spark, [generate_text_with_stopwords("en", 900, 1)])
    )
    rows = collect_by_id(
        evaluate_quality(
            documents(
                spark,
                [
                    (0, junk, "xx"),
                    (1, generate_text_with_stopwords("en", 200, 2), "xx"),
                ],
            ),
            profiles_df,
        )
    )
    assert [(rows[n].has_reference, rows[n].kept) for n in (0, 1)] == [
        (False, False),
        (False, True),
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    rows = evaluate_quality(docs).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(
        row.base_failed and row.class_distance is None
        for row in rows
        if len(words(row.text)) < 50
    )
    filtered_df = keep_quality(docs)
    assert filtered_df.columns == docs.columns
    assert Counter((row.doc_id, row.kept) for row in filtered_df.collect()) == {
        (row.doc_id, "extra"): 2 if row.doc_id in (5, 6) else 1
        for row in rows
        if not row.base_failed
    }
    assert evaluate_quality(docs.limit(0)).count() == 0


def test_query_matches_sql_and_labels(spark, data_dir):
    quality_df = queries.quality_verdicts(spark, data_dir).cache()
    assert_matches_sql(quality_df, queries.QUALITY_MEASURES_SQL, data_dir)
    labeled_df = quality_df.where("not base_failed").join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    assert (
        labeled_df.agg(
            F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))
        ).first()[0]
        > 0.93
    )
    quality_df.unpersist()
