"""Quality filtering based on a document's character class and common word distributions.

Both histograms are compared with a language's reference profile by Jensen-Shannon distance, which ranges
from 0 to 1. Everything here is a Spark expression or aggregate; no Python runs on the executors.

Reference profiles are stored in a table, for any number of languages, and joined to the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions.evaluation import evaluate_once
from tidewire.llm.jobs import Workspace, let, unique_column_name, with_struct_fields
from tidewire.llm.words import WORD_PATTERN, split_words
from tidewire.plans.joins import lookup_join

# Most characters are lowercase or uncased letters and spaces, so strip those before counting the other classes.
_PLAIN_TEXT_PATTERN = r"[a-z \p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_RARER_CLASSES = {
    "capital": r"\p{Lu}\p{Lt}",
    "digit": r"\p{N}",
    "punctuation": r""".,;:!?'"()\p{Pd}\p{Pi}\p{Pf}¿¡…、。，！？""",
    "break": r"\x09-\x0D\p{Z}",
}
CHARACTER_CLASSES = ("letter", "blank", *_RARER_CLASSES, "symbol")

_SYMBOLS = r"#*$%&|<>"
_ALPHABETIC_WORD_PATTERN = r"^[\p{L}\p{M}]+$"
_REFERENCE_SCHEMA = "lang string, classes array<double>, words array<string>, word_shares array<double>, n_words bigint"

# Class counts per 100 characters of typical prose. A prior for every language, so junk alone can't define a profile.
_DEFAULT_CLASS_PERCENTAGES = (78, 16, 2, 1, 2, 1, 0)

# Sentinel keys for aggregating word and character totals alongside per-word counts. They can't collide with a word.
_TOTAL_KEYS = [f" {name}" for name in ("words", *CHARACTER_CLASSES)]


@dataclass(frozen=True)
class ReferenceProfile:
    """A language's distribution over ``CHARACTER_CLASSES`` and the relative frequencies of its most common words.

    ``n_words`` is the sample size in words. If it is omitted, the frequencies are treated as exact.
    """

    lang: str | None
    classes: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]
    n_words: int | None = None


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter.

    Each squared distance is divided by its squared threshold, and the two ratios must sum to at most 1.
    Short texts have noisy histograms, so each squared threshold is increased by its ``noise`` divided by the
    word count, and the common word rule applies only to longer texts. A text that fails for its own language
    may be mislabeled, so it is also compared with the top ``other_languages`` by usage of its most frequent word.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    class_distance: float = 0.2
    class_noise: float = 3.0
    word_distance: float = 0.25
    word_noise: float = 10.0
    min_words_for_word_rule: int = 100
    other_languages: int = 8


def build_reference_profiles(docs: DataFrame, common_words: int = 20) -> DataFrame:
    """Build a table with one ``ReferenceProfile`` row for each ``lang`` (including null) that has at least one word.

    To keep junk out of the profile, character class frequencies use only texts with at least 85% lowercase or
    uncased letters and spaces, and at most 2% symbols. The input is scanned once, and only the result is stored.
    """
    word, totals = F.col("word"), F.col("totals")
    is_total = word.startswith(" ")
    is_alphabetic = word.rlike(_ALPHABETIC_WORD_PATTERN)
    # Drop numbers and words ending in a period before the shuffle. The exact check then runs once per distinct word.
    maybe_alphabetic = (word >= "A") & (
        F.substring(word.cast("binary"), -1, 1) >= F.lit(b"A")
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(
            is_total.desc(), is_alphabetic.desc(), F.desc("count"), word
        )
    )
    language_stats = (
        docs.select(
            F.col("lang").cast("string").alias("lang"),
            F.inline(F.array(_profile_counts(F.col("text")))),
        )
        .select("lang", totals, F.posexplode("names").alias("place", "word"))
        .where(maybe_alphabetic | is_total)
        .groupBy("lang", word)
        .agg(F.sum(F.coalesce(F.get(totals, F.col("place")), F.lit(1))).alias("count"))
        .withColumn("rank", rank)
        .where(F.col("rank") <= len(_TOTAL_KEYS) + common_words)
        .groupBy("lang")
        .agg(
            F.array(
                *(F.max(F.when(word == name, F.col("count"))) for name in _TOTAL_KEYS)
            ).alias("totals"),
            F.sort_array(
                F.collect_list(F.when(is_alphabetic, F.struct("rank", word, "count")))
            ).alias("commonest"),
        )
    )
    smoothed = F.array(
        *(
            totals[index] + prior
            for index, prior in enumerate(_DEFAULT_CLASS_PERCENTAGES, 1)
        )
    )
    return Workspace(docs.sparkSession, "references").store(
        language_stats.where(totals[0] > 0).select(
            "lang",
            F.transform(smoothed, lambda count: count / _array_sum(smoothed)).alias(
                "classes"
            ),
            F.col("commonest.word").alias("words"),
            F.transform("commonest.count", lambda count: count / totals[0]).alias(
                "word_shares"
            ),
            totals[0].alias("n_words"),
        )
    )


def _profile_counts(text: Column) -> Column:
    """Return a struct of ``names`` (``_TOTAL_KEYS``, then the text's words) and ``totals`` (one per total key)."""

    def zero_unless_prose(counts: Column) -> Column:
        is_plain = (counts[0] + counts[1]) * 100 >= _array_sum(counts) * 85
        is_prose = is_plain & (F.element_at(counts, -1) * 50 <= _array_sum(counts))
        return F.when(is_prose, counts).otherwise(
            F.array_repeat(F.lit(0.0), len(CHARACTER_CLASSES))
        )

    def build_counts(words: Column) -> Column:
        totals = F.concat(
            F.array(F.size(words)),
            let(_class_counts(F.coalesce(text, F.lit(""))), zero_unless_prose),
        )
        return F.struct(
            F.concat(F.lit(_TOTAL_KEYS), words).alias("names"),
            totals.cast("array<bigint>").alias("totals"),
        )

    return let(split_words(text), build_counts)


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame | Sequence[ReferenceProfile] | None = None,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics, distances from a reference profile, and a ``kept`` flag to each document.

    ``base_failed`` marks texts that are too short or too repetitive for a meaningful histogram; their
    distances are null. Other texts are compared with the profile for their ``lang``, then with fallback
    profiles as described in ``QualityThresholds``. By default, ``references`` are built from ``docs`` so that
    every language has one; pass them in to run on a stream. If a language has no profile, ``has_reference`` is
    false and the profile with the largest sample is used. With no profiles at all, only the base rules apply.

    Null and empty texts have no words and are rejected. Each row is evaluated independently and without
    truncation, so duplicate rows get identical results and empty input produces empty output.
    """
    if references is None:
        references = build_reference_profiles(docs)
    elif not isinstance(references, DataFrame):
        references = docs.sparkSession.createDataFrame(
            list(map(astuple, references)), _REFERENCE_SCHEMA
        )
    key_col, profile_col, initial_col, top_word_col, fallbacks_col = (
        unique_column_name(docs, name)
        for name in ("label", "own", "first", "clue", "rivals")
    )
    text = F.coalesce("text", F.lit(""))
    reference = F.struct(*references.columns)
    largest_profile = (
        references.orderBy(F.desc("n_words"), "lang")
        .select(F.to_json(reference))
        .first()
    )
    primary_profile = F.coalesce(
        profile_col,
        F.from_json(
            F.lit(largest_profile and largest_profile[0]).cast("string"),
            _REFERENCE_SCHEMA,
        ),
    )

    def evaluate_initial(words: Column, metrics: Column) -> Column:
        n_words = metrics["n_words"]
        failed = (n_words < thresholds.min_words) | (
            100 * metrics["n_repeat_words"] > thresholds.max_repeat_percent * n_words
        )
        return let(
            F.when(
                ~failed,
                _nearest_reference_distances(
                    text, words, F.array_compact(F.array(primary_profile)), thresholds
                ),
            ),
            lambda fit: F.struct(
                metrics.alias("measures"),
                failed.alias("failed"),
                fit.alias("fit"),
                F.when(fit["excess"] > 1, _most_frequent_word(words)).alias("clue"),
            ),
        )

    def build_result(fit: Column) -> Column:
        return F.struct(
            *(
                F.col(initial_col)["measures"][name].alias(name)
                for name in _METRIC_NAMES
            ),
            F.col(initial_col)["failed"].alias("base_failed"),
            (
                ~F.col(initial_col)["failed"]
                & F.coalesce(fit["excess"] <= 1, F.lit(True))
            ).alias("kept"),
            F.col(profile_col).isNotNull().alias("has_reference"),
            *(
                fit[name].alias(name)
                for name in ("reference_lang", "class_distance", "word_distance")
            ),
        )

    # Wrap the language in an array to make the join key null-safe.
    key = F.array(F.col("lang").cast("string"))
    profiles_by_lang = references.groupBy(key.alias(key_col)).agg(
        F.max(reference).alias(profile_col)
    )
    initial_result = let(
        split_words(text),
        lambda words: let(
            _quality_metrics(text, words),
            lambda metrics: evaluate_initial(words, metrics),
        ),
    )
    evaluated = lookup_join(
        docs.withColumn(key_col, key), profiles_by_lang, [key_col], "left"
    ).withColumn(initial_col, evaluate_once(initial_result))
    profiles_by_word = _references_by_word(references, thresholds.other_languages).toDF(
        top_word_col, fallbacks_col
    )
    with_fallbacks = lookup_join(
        evaluated.withColumn(top_word_col, F.col(initial_col)["clue"]),
        profiles_by_word,
        [top_word_col],
        "left",
    )
    fallback_fit = let(
        split_words(text),
        lambda words: _nearest_reference_distances(
            text, words, F.col(fallbacks_col), thresholds
        ),
    )
    best_fit = F.least(
        F.col(initial_col)["fit"],
        F.when(F.col(fallbacks_col).isNotNull(), fallback_fit),
    )
    return with_struct_fields(with_fallbacks, let(best_fit, build_result)).drop(
        key_col, profile_col, initial_col, top_word_col, fallbacks_col
    )


def keep_quality(
    docs: DataFrame,
    references: DataFrame | Sequence[ReferenceProfile] | None = None,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their original columns unchanged."""
    wrapped = docs.select(F.struct("*").alias("row"), "text", "lang")
    return (
        evaluate_quality(wrapped, references, thresholds).where("kept").select("row.*")
    )


_METRIC_NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _quality_metrics(text: Column, words: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    values = (
        F.size(words),
        F.length(F.array_join(words, "")),
        _count_chars(text, _SYMBOLS),
        let(
            lines,
            lambda non_blank: F.size(non_blank) - F.size(F.array_distinct(non_blank)),
        ),
        F.when(F.size(words) > 3, _count_repeated_trigram_words(words)).otherwise(0),
    )
    return F.struct(
        *(
            value.cast("bigint").alias(name)
            for name, value in zip(_METRIC_NAMES, values)
        )
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    Sorting hashes, with each trigram's start position in the low bits, rules out most trigrams cheaply.
    The remaining candidates are sorted by their text, so hash collisions don't affect the result.
    """

    def trigram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(3)]

    hashed = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda start: F.shiftleft(F.xxhash64(*trigram_at(start)), 32) + start,
    )
    candidates = _filter_adjacent_duplicates(
        F.sort_array(hashed), lambda entry: F.shiftright(entry, 32)
    )
    starts = F.transform(
        candidates, lambda entry: entry.bitwiseAND(2**32 - 1).cast("int")
    )
    trigrams = F.transform(
        starts,
        lambda i: F.struct(
            F.concat_ws(" ", *trigram_at(i)).alias("words"), i.alias("start")
        ),
    )
    repeated_starts = _filter_adjacent_duplicates(
        F.sort_array(trigrams), lambda entry: entry["words"]
    )["start"]
    return F.size(
        F.array_distinct(
            F.flatten(F.transform(repeated_starts, lambda i: F.array(i, i + 1, i + 2)))
        )
    )


def _filter_adjacent_duplicates(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    return let(
        entries,
        lambda items: F.filter(
            items,
            lambda entry, i: (key(entry) == key(F.get(items, i - 1)))
            | (key(entry) == key(F.get(items, i + 1))),
        ),
    )


def _most_frequent_word(words: Column) -> Column:
    """Return the most frequent alphabetic word. Ties go to the word that sorts last by code point."""

    def longest_run_word(sorted_words: Column, starts: Column) -> Column:
        def build_run(start: Column, index: Column) -> Column:
            length = F.coalesce(F.get(starts, index + 1), F.size(sorted_words)) - start
            word = sorted_words[start]
            return F.when(
                word.rlike(_ALPHABETIC_WORD_PATTERN),
                F.struct(length.alias("length"), word.alias("word")),
            )

        return F.array_max(F.transform(starts, build_run))["word"]

    def find_mode(sorted_words: Column) -> Column:
        starts = F.transform(
            sorted_words,
            lambda word, i: F.when(~word.eqNullSafe(F.get(sorted_words, i - 1)), i),
        )
        return let(
            F.array_compact(starts),
            lambda run_starts: longest_run_word(sorted_words, run_starts),
        )

    return let(F.sort_array(words), find_mode)


def _references_by_word(references: DataFrame, max_languages: int) -> DataFrame:
    """For each common word, collect the profiles of the languages in which it occurs most often."""
    occurrences = F.col("word_shares")[F.col("place")] * F.coalesce("n_words", F.lit(1))
    return (
        references.select("*", F.posexplode("words").alias("place", "word"))
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("word").orderBy(occurrences.desc(), "lang")
            ),
        )
        .where(F.col("rank") <= max_languages)
        .groupBy("word")
        .agg(F.collect_list(F.struct(*references.columns)))
    )


def _nearest_reference_distances(
    text: Column, words: Column, references: Column, thresholds: QualityThresholds
) -> Column:
    """Return the distances to the nearest reference profile. ``excess`` is above 1 if they exceed the thresholds."""
    n_words = F.size(words)

    def word_divergence(reference: Column) -> Column:
        def count_common_words(candidates: Column) -> Column:
            return F.transform(
                reference["words"],
                lambda word: F.size(candidates)
                - F.size(F.array_remove(candidates, word)),
            )

        # Common words are short, so filtering by length first avoids most comparisons.
        max_length = F.array_max(
            F.transform(reference["words"], lambda word: F.octet_length(word))
        )
        short_words = let(
            max_length,
            lambda size: F.filter(words, lambda word: F.octet_length(word) <= size),
        )
        return _js_divergence(
            _with_remainder_bin(let(short_words, count_common_words), n_words),
            _with_remainder_bin(reference["word_shares"], F.lit(1.0)),
        )

    def score_reference(reference: Column, class_counts: Column) -> Column:
        def normalize(divergence: Column, threshold: float, noise: float) -> Column:
            noise_scale = 1 / n_words + F.coalesce(1 / reference["n_words"], F.lit(0.0))
            return F.coalesce(divergence, F.lit(0.0)) / (
                threshold**2 + noise * noise_scale
            )

        has_enough_words = n_words >= thresholds.min_words_for_word_rule
        return let(
            F.array(
                _js_divergence(class_counts, reference["classes"]),
                F.when(has_enough_words, word_divergence(reference)),
            ),
            lambda divergences: F.struct(
                (
                    normalize(
                        divergences[0],
                        thresholds.class_distance,
                        thresholds.class_noise,
                    )
                    + normalize(
                        divergences[1], thresholds.word_distance, thresholds.word_noise
                    )
                ).alias("excess"),
                reference["lang"].alias("reference_lang"),
                F.sqrt(divergences[0]).alias("class_distance"),
                F.sqrt(divergences[1]).alias("word_distance"),
            ),
        )

    return let(
        _class_counts(text),
        lambda counts: F.array_min(
            F.transform(references, lambda ref: score_reference(ref, counts))
        ),
    )


def _class_counts(text: Column) -> Column:
    """Count the characters in each of ``CHARACTER_CLASSES``."""
    n_spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))

    def build_histogram(remaining: Column) -> Column:
        rare_counts = F.array(
            *(
                _count_chars(remaining, characters)
                for characters in _RARER_CLASSES.values()
            )
        )
        plain_counts = let(
            n_spaces,
            lambda spaces: F.array(
                F.length(text) - F.length(remaining) - spaces, spaces
            ),
        )
        return F.concat(
            plain_counts, _with_remainder_bin(rare_counts, F.length(remaining))
        )

    return let(F.regexp_replace(text, _PLAIN_TEXT_PATTERN, ""), build_histogram)


def _count_chars(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _with_remainder_bin(bins: Column, total: Column) -> Column:
    """Append a histogram bin holding ``total`` minus the sum of ``bins``, clamped at zero."""
    return let(
        bins,
        lambda values: F.concat(
            values, F.array(F.greatest(total - _array_sum(values), F.lit(0.0)))
        ),
    )


def _js_divergence(counts: Column, reference_probs: Column) -> Column:
    """Compute the Jensen-Shannon divergence in bits, which is the square of the distance."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    def compute_divergence(bins: Column, total: Column) -> Column:
        terms = F.zip_with(
            F.transform(bins, lambda count: count / total),
            reference_probs,
            lambda p, q: kl_term(p, q) + kl_term(q, p),
        )
        return F.greatest(_array_sum(terms) / 2, F.lit(0.0))

    return let(
        counts,
        lambda bins: let(
            _array_sum(bins), lambda total: compute_divergence(bins, total)
        ),
    )
