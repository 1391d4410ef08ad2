"""Tests for PII detection. All names, numbers and addresses are synthetic."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from tests.llm.support import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tidewire.llm import queries
from tidewire.llm.gazetteers import built_in_entries
from tidewire.llm.personal_data import find_personal_data, train_span_model
from tidewire.llm.spans import redact
from tidewire.llm.weak_labels import estimate_reliabilities, fit_classifier


def luhn(digits):
    return (
        sum(
            sum(divmod(2 * int(d), 10)) if index % 2 else int(d)
            for index, d in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def reference_baseline_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match, digits: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match, digits: 16 <= len(digits) <= 19 and luhn(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def test_baseline_spans_match_reference_regexes(spark, data_dir, tmp_path):
    rng = random.Random(0)
    parts = [*"a@._- +1(😀", "b.c", "0255", "256", "1.2.3.4", "4111 1111 1111 1111"]
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(1500)] + [
        "a@b.c_d@e.f",
        None,
    ]
    texts += [row.text for row in queries.read_table(spark, data_dir).collect()]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_by_id(queries.personal_data_spans(spark, str(tmp_path)))
    assert len(rows) == len(texts)
    for doc_id, row in rows.items():
        expected = reference_baseline_spans(texts[doc_id])
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected)
        assert set(expected) <= set(row.spans.split(","))
        if doc_id > 1501:
            extra_spans = [
                span.split(":")
                for span in row.spans.split(",")
                if span and span not in expected
            ]
            assert all(
                kind == "card" and luhn(texts[doc_id][int(start) : int(end)])
                for kind, start, end in extra_spans
            )


PII_CASES = {
    "Please call (212) 555-0142 today": "Please call <phone> today",
    "write to jane.roe [at] gmail [dot] com soon": "write to <email> soon",
    "his SSN is 219-09-9999.": "his SSN is <national_id>.",
    "we met Dr. Maria Schmidt there": "we met Dr. <name> there",
    "Contact Kenji Watanabe about it": "Contact <name> about it",
    "thanks, Łukasz O'Brien": "thanks, <name>",
    "she lives at 42 Wallaby Garden Road now": "she lives at <address> now",
    "he was born on 1984-03-12 at sea": "he was born on <birth_date> at sea",
    "😀 a@example.org, 10.0.0.1": "😀 <email>, <ip>",
}
NON_PII_TEXTS = [
    "your order 212-555-0142 has left",
    "released on 2021-03-12 at 10:30:15",
    "the years (1984) 2001",
    "the General Public License applies",
    "Blue Whales are large, 4111111111111112 of them",
    "look at this dot there",
]


def collect_redactions(docs, model=None):
    redacted_df = find_personal_data(docs, model).select(
        "text", redact(F.col("text"), F.col("personal_data"))
    )
    return {
        text: redacted for text, redacted in redacted_df.collect() if text != redacted
    }


def generate_labeled_sentence(rng, gazetteer_rate):
    """Return a sentence and its PII (kind, value), or None. Most sentences contain no cue for any labeling function."""

    def generate_word(gazetteer_words=""):
        synthetic_word = "".join(
            rng.choice("bdgkmnprstvz") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )
        return (
            rng.choice(gazetteer_words.split())
            if gazetteer_words and rng.random() < gazetteer_rate
            else synthetic_word.title()
        )

    name = f"{generate_word('Anna Carlos Emma Hans Laura Paul')} {generate_word('Becker Davis Lopez Moreau Smith')}"
    organization = f"{generate_word()} {generate_word('Bank College Company Foundation Institute')}"
    number = rng.choice(["{}-{}-{}", "{} {} {}"]).format(
        *(rng.randrange(2 * n, 7 * n) for n in (100, 100, 1000))
    )
    kind, value, templates = rng.choice(
        [
            (
                "name",
                name,
                [
                    "we met {} yesterday",
                    "according to {}, who agreed",
                    "as {} said",
                    "to Dr. {} too",
                ],
            ),
            (
                None,
                organization,
                [
                    "shares of {} fell",
                    "a branch of {} opened",
                    "made in the {} factory",
                ],
            ),
            (
                "phone",
                number,
                ["call {} today", "ring me on {} tonight", "or dial {} for help"],
            ),
            (
                None,
                number,
                [
                    "order number {} was shipped",
                    "invoice number {} was paid",
                    "part number {} was shipped",
                ],
            ),
        ]
    )
    return rng.choice(templates).format(value), kind and (kind, value)


def test_weak_supervision_redacts_pii_and_ignores_lookalikes(spark):
    docs = documents(
        spark,
        [*PII_CASES, *NON_PII_TEXTS] * 5
        + [generate_text(50, seed) for seed in range(20)],
    )
    assert collect_redactions(docs) == PII_CASES


def test_trained_model_generalizes_to_unseen_names(spark, large_data_dir):
    rng = random.Random(0)
    corpus = queries.read_table(spark, large_data_dir).select("doc_id", "text")
    sentences = documents(
        spark, [generate_labeled_sentence(rng, 0.35)[0] for _ in range(2000)]
    )
    training_df = corpus.join(
        sentences.select("doc_id", F.col("text").alias("sentence")), "doc_id", "left"
    )
    model = train_span_model(
        training_df.withColumn("text", F.concat_ws(" ", "sentence", "text"))
    )
    assert (
        collect_redactions(documents(spark, [*PII_CASES, *NON_PII_TEXTS]), model)
        == PII_CASES
    )

    texts, labels = zip(*(generate_labeled_sentence(rng, 0) for _ in range(1000)))
    predicted = {
        (row.doc_id, (span.kind, row.text[span.start : span.end]))
        for row in find_personal_data(documents(spark, texts), model).collect()
        for span in row.personal_data
    }
    expected = {(doc_id, label) for doc_id, label in enumerate(labels) if label}
    predicted_names, expected_names = (
        {span for span in spans if span[1][0] == "name"}
        for spans in (predicted, expected)
    )
    assert len(predicted_names & expected_names) > 0.95 * max(
        len(predicted_names), len(expected_names)
    )
    # Part numbers get the same votes as phone numbers without a context cue, so the two are indistinguishable.
    assert len(predicted & expected) > max(0.85 * len(predicted), 0.9 * len(expected))
    assert all(
        texts[doc_id].startswith("part number") for doc_id, _ in predicted - expected
    )


def test_custom_gazetteer_contributes_votes(spark):
    rows = [
        ("name", "Zuri *", 1),
        ("name", "zuri *", 1),
        ("name", "* Bakery", -1),
        ("name", None, 1),
        (None, "x", 1),
    ]
    entries = built_in_entries(spark).union(
        spark.createDataFrame(rows, "kind string, entry string, vote int")
    )
    docs = documents(spark, ["with Zuri Okafor today", "at Zuri Bakery today"])
    assert collect_redactions(docs) == {}
    model = train_span_model(docs, entries, sample_spans=1)
    assert collect_redactions(docs, model) == {
        "with Zuri Okafor today": "with <name> today"
    }


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    labels = rng.random(30_000) < 0.35
    accuracies = np.array([0.95, 0.8, 0.55])
    votes = np.where(
        (rng.random((len(labels), 3)) < accuracies) == labels[:, None], 1, -1
    )
    votes *= rng.random(votes.shape) < 0.7
    patterns, inverse, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    reliabilities, posteriors = estimate_reliabilities(patterns, counts)
    assert np.allclose(reliabilities[:, 1, 2] / 0.7, accuracies, atol=0.06)
    features = patterns + [1, 4, 7]
    weights = fit_classifier(
        features.ravel(), np.arange(0, features.size + 1, 3), posteriors, counts
    )[1]
    predicted = (weights[features].sum(1) > 0)[inverse]
    assert (predicted == labels).mean() > ((votes.sum(1) > 0) == labels).mean()


def test_handles_edge_case_rows_and_adversarial_texts(spark):
    adversarial_texts = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "1." * 100_000,
        "+1" + " " * 200_000,
        "a at " * 50_000 + " dot ",
    ]
    docs = with_conflicting_columns(
        documents(
            spark,
            make_edge_case_rows()
            + [(20 + n, text) for n, text in enumerate(adversarial_texts)],
        )
    )
    rows = (
        find_personal_data(docs)
        .withColumn("redacted", redact(F.col("text"), F.col("personal_data")))
        .collect()
    )
    assert len(rows) == len(make_edge_case_rows()) + len(adversarial_texts)
    assert all(
        row.personal_data == [] and row.redacted == row.text
        for row in rows
        if row.doc_id != 22
    )
    assert find_personal_data(docs.limit(0)).count() == 0
