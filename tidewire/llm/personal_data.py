"""Personal data (PII) detection using weak supervision.

Loose regexes generate candidate spans. Three labelers vote on each, using a strict regex, a gazetteer and
the preceding context. Expectation-maximisation estimates each labeler's reliability per PII kind from the
votes on the whole corpus. The resulting probabilistic labels train a classifier on span shape, character
and context features. A span's final odds are the classifier's odds times the likelihood ratio of each
non-abstaining vote, so a name that no labeler recognises can still be detected from its context.

Matches of the four base patterns are always reported and are excluded from training.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.llm import arrays
from tidewire.llm.gazetteers import Gazetteer, built_in_entries
from tidewire.llm.jobs import Workspace, make_text_udf
from tidewire.llm.personal_data_rules import NEGATIVE_CONTEXT_PATTERN, RULES
from tidewire.llm.span_features import N_FEATURES, N_GENERAL_FEATURES, span_features
from tidewire.llm.spans import rows_matching, sort_spans
from tidewire.llm.weak_labels import (
    PRIOR_POSITIVE_RATE,
    estimate_reliabilities,
    fit_classifier,
)

PII_KINDS = tuple(RULES)

# Each labeler's prior vote probabilities (negative, abstain, positive) for false and for true spans.
_EXPECTED_VOTES = {
    "regex": [[0.35, 0.57, 0.08], [0.02, 0.28, 0.70]],
    "gazetteer": [[0.30, 0.65, 0.05], [0.01, 0.49, 0.50]],
    "context": [[0.20, 0.78, 0.02], [0.005, 0.545, 0.45]],
}
LABELERS = tuple(_EXPECTED_VOTES)
_MIN_TRUST = 0.75

_BIAS = math.log(PRIOR_POSITIVE_RATE / (1 - PRIOR_POSITIVE_RATE))
# Sample weight for spans on which every labeler abstains. Their labels are also capped at the prior.
_ABSTAIN_WEIGHT = 0.1

_CONTEXT_CHARACTERS = 40
_CANDIDATE_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("base", pa.bool_()),
        ("value", pa.string()),
        ("before", pa.string()),
        ("listed", pa.int32()),
        ("features", pa.list_(pa.int32())),
        ("evidence", pa.float64()),
    ]
)


def _digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_valid_card_number(value: str) -> bool:
    digits = _digits(value)[::-1]
    return (
        16 <= len(digits) <= 19
        and sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0
    )


def _is_valid_ipv4(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


# (prefilter, pattern, validator) for each base kind. The email pattern also consumes non-address words, and the
# IP pattern only starts at the beginning of a digit run. This keeps both linear-time without changing the results.
_BASE_DETECTORS: dict[str, tuple[str, re.Pattern, Callable[[str], bool]]] = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)++)?"),
        lambda value: "@" in value,
    ),
    "ip": ("[0-9]", re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}"), _is_valid_ipv4),
    "card": ("[0-9]", re.compile(r"[0-9]([ -]?[0-9])++"), _is_valid_card_number),
    "phone": (
        "[0-9]",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 8 <= len(_digits(value)) <= 15,
    ),
}
BASE_KINDS = tuple(_BASE_DETECTORS)


@dataclass(frozen=True)
class SpanModel:
    """A trained PII model: the gazetteer, the classifier's feature weights, and the labelers' ``reliabilities``.

    ``reliabilities`` maps each kind to every labeler's vote probabilities (negative, abstain, positive) for
    false and for true spans.
    """

    gazetteer: Gazetteer
    weights: np.ndarray
    reliabilities: dict[str, np.ndarray]


def train_span_model(
    docs: DataFrame, entries: DataFrame | None = None, sample_spans: int = 2000
) -> SpanModel:
    """Train a model on the distinct candidate spans in ``docs``. See ``gazetteers`` for the ``entries`` schema.

    Reliabilities are estimated from the votes on all candidates. The classifier is fitted on a stratified sample
    of about ``sample_spans`` candidates per kind and vote pattern (189 strata), weighted by inverse sampling rate.
    """
    spark = docs.sparkSession
    workspace = Workspace(spark, "spans")
    weights = np.zeros(N_FEATURES)
    gazetteer = Gazetteer.of(built_in_entries(spark) if entries is None else entries)
    span = F.col("span")
    strata_cols = ["kind", "votes"]
    candidates = workspace.store(
        docs.select(F.explode(_candidate_spans(docs, gazetteer, weights)).alias("span"))
        .where(~span["base"])
        .select("span.kind", _labeler_votes(span).alias("votes"), "span.features")
        .distinct()
    )
    strata_counts = workspace.store(candidates.groupBy(*strata_cols).count())
    count_rows = sorted(strata_counts.collect())
    reliabilities = {}
    posteriors = {}
    for kind in PII_KINDS:
        kind_rows = [row for row in count_rows if row.kind == kind]
        votes = np.array([row.votes for row in kind_rows], int).reshape(
            -1, len(LABELERS)
        )
        vote_counts = np.array([row["count"] for row in kind_rows])
        vote_priors = np.array(list(_EXPECTED_VOTES.values()))
        reliabilities[kind], kind_posteriors = estimate_reliabilities(
            votes, vote_counts, vote_priors, _MIN_TRUST
        )
        posteriors |= {
            (kind, *row.votes): probability
            for row, probability in zip(kind_rows, kind_posteriors)
        }

    sample_weight = F.greatest(F.col("count") / sample_spans, F.lit(1.0))
    sample = (
        candidates.join(F.broadcast(strata_counts), strata_cols)
        .withColumns(
            {"hash": F.xxhash64(*candidates.columns), "stands_for": sample_weight}
        )
        .where((F.col("hash") / 2.0**64 + 0.5) * F.col("stands_for") <= 1)
        .toArrow()
    )
    workspace.discard(candidates, strata_counts)
    if len(sample):
        feature_indices, fitted_weights = _fit_span_classifier(
            sample.sort_by("hash"), posteriors
        )
        weights[feature_indices] = fitted_weights
    return SpanModel(gazetteer, weights, reliabilities)


def find_personal_data(
    docs: DataFrame, model: SpanModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Add a ``personal_data`` column of spans, sorted by kind and start, with ``base`` and ``probability`` fields.

    Spans other than base matches need a probability above ``threshold``. Use ``spans.redact`` to redact the results.
    By default the model is trained on ``docs``; pass a trained ``model`` to run on a streaming DataFrame. Null and
    empty texts have no spans, duplicate rows get identical results, and empty input produces an empty result.
    Texts are never truncated or shuffled.
    """
    model = model or train_span_model(docs)

    def log_likelihood_ratios(kind: str) -> Column:
        log_p_given_false, log_p_given_true = np.log(
            model.reliabilities[kind]
        ).swapaxes(0, 1)
        return F.lit(((log_p_given_true - log_p_given_false) * [1, 0, 1]).tolist())

    ratios_by_kind = F.create_map(
        *(
            part
            for kind in PII_KINDS
            for part in (F.lit(kind), log_likelihood_ratios(kind))
        )
    )

    def score_span(span: Column) -> Column:
        terms = F.zip_with(
            _labeler_votes(span),
            ratios_by_kind[span["kind"]],
            lambda vote, ratios: ratios[vote + 1],
        )
        log_odds = F.aggregate(
            terms, _BIAS + span["evidence"], lambda acc, term: acc + term
        )
        probability = F.when(span["base"], 1.0).otherwise(1 / (1 + F.exp(-log_odds)))
        return F.struct(
            *(span[n].alias(n) for n in ("kind", "start", "end", "base")),
            probability.alias("probability"),
        )

    scored = F.transform(
        _candidate_spans(docs, model.gazetteer, model.weights), score_span
    )
    accepted = F.filter(
        scored, lambda span: span["base"] | (span["probability"] > threshold)
    )
    return docs.withColumn(
        "personal_data", sort_spans(accepted, PII_KINDS, kind_first=True)
    )


def _labeler_votes(span: Column) -> Column:
    """Return the span's votes in ``LABELERS`` order: -1 (negative), 0 (abstain) or 1 (positive)."""
    value = span["value"]

    def vote_by_regex(
        text: Column, positive_pattern: str | None, negative_pattern: str | None
    ) -> Column:
        is_negative, is_positive = (
            text.rlike(pattern) if pattern else F.lit(False)
            for pattern in (negative_pattern, positive_pattern)
        )
        return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)

    votes = F.when(span["base"], None)
    luhn_vote = F.when(
        F.call_function("luhn_check", F.translate(value, " -", "")), 1
    ).otherwise(-1)
    for kind, rule in RULES.items():
        pattern_vote = (
            luhn_vote
            if rule.luhn
            else vote_by_regex(value, rule.strict, rule.malformed)
        )
        context_vote = vote_by_regex(span["before"], rule.cue, NEGATIVE_CONTEXT_PATTERN)
        votes = votes.when(
            span["kind"] == kind, F.array(pattern_vote, span["listed"], context_vote)
        )
    return votes


def _candidate_spans(
    docs: DataFrame, gazetteer: Gazetteer, weights: np.ndarray
) -> Column:
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast((gazetteer, weights))
    return make_text_udf(
        spark,
        lambda texts: _extract_candidates(texts, *broadcast_model.value),
        pa.list_(_CANDIDATE_TYPE),
    )(F.col("text"))


def _extract_candidates(
    texts: pa.Array, gazetteer: Gazetteer, weights: np.ndarray
) -> pa.Array:
    """Return each text's base matches, plus the loose matches that don't overlap a base match."""
    prefilter_rows = cache(lambda prefilter: rows_matching(texts, prefilter))
    get_text = cache(lambda row: texts[row].as_py())
    spans_by_row: list[list[dict]] = [[] for _ in range(len(texts))]
    base_masks: dict[int, bytearray] = {}

    def iter_matches(
        prefilter: str, pattern: re.Pattern
    ) -> Iterator[tuple[int, re.Match]]:
        return (
            (row, match)
            for row in prefilter_rows(prefilter)
            for match in pattern.finditer(get_text(row))
        )

    for kind, (prefilter, pattern, is_valid) in _BASE_DETECTORS.items():
        for row, match in iter_matches(prefilter, pattern):
            if is_valid(match[0]):
                spans_by_row[row].append(
                    {
                        "kind": kind,
                        "start": match.start(),
                        "end": match.end(),
                        "base": True,
                    }
                )
                if row not in base_masks:
                    base_masks[row] = bytearray(len(match.string))
                base_masks[row][match.start() : match.end()] = b"\1" * len(match[0])
    for kind, rule in RULES.items():
        spans = []
        for row, match in iter_matches(rule.hint, rule.loose):
            start, end = match.span(rule.loose.groups)
            if row not in base_masks or not any(base_masks[row][start:end]):
                spans.append(_featurize_span(kind, match.string, start, end, weights))
                spans_by_row[row].append(spans[-1])
        for span, vote in zip(
            spans, gazetteer.vote(kind, [span["value"] for span in spans])
        ):
            span["listed"] = vote
    return pa.array(spans_by_row, pa.list_(_CANDIDATE_TYPE))


def _featurize_span(
    kind: str, text: str, start: int, end: int, weights: np.ndarray
) -> dict:
    value = text[start:end]
    left_context = text[max(0, start - _CONTEXT_CHARACTERS) : start]
    features = span_features(
        kind, value, left_context, text[end : end + _CONTEXT_CHARACTERS]
    )
    span = {"kind": kind, "start": start, "end": end, "base": False}
    return span | {
        "value": value,
        "before": left_context,
        "features": features,
        "evidence": weights[features].sum(),
    }


def _fit_span_classifier(
    sample: pa.Table, posteriors: dict[tuple, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the classifier, augmenting the sample with a copy of each span that has only kind and shape features.

    The copies' labels are capped at the prior. This prevents false positives based on shape alone, however
    high a kind's positive rate is.
    """
    votes = sample["votes"].to_pylist()
    soft_labels = np.array(
        [
            posteriors[kind, *span_votes]
            for kind, span_votes in zip(sample["kind"].to_pylist(), votes)
        ]
    )
    has_vote = np.any(votes, axis=1)
    capped_labels = np.minimum(soft_labels, PRIOR_POSITIVE_RATE)
    sample_weights = sample["stands_for"].to_numpy() * np.where(
        has_vote, 1, _ABSTAIN_WEIGHT
    )
    feature_lists = sample["features"].combine_chunks()
    features = feature_lists.flatten().to_numpy()
    sizes = feature_lists.value_lengths()
    general_sizes = np.full(len(sample), N_GENERAL_FEATURES)
    return fit_classifier(
        np.concatenate(
            [
                features,
                features[
                    arrays.concat_ranges(
                        arrays.lengths_to_offsets(sizes)[:-1], general_sizes
                    )
                ],
            ]
        ),
        arrays.lengths_to_offsets(np.concatenate([sizes, general_sizes])),
        np.concatenate([np.where(has_vote, soft_labels, capped_labels), capped_labels]),
        np.tile(sample_weights, 2),
        _BIAS,
    )
