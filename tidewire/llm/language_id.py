"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was
observed, plus the cost of an escape from each longer context (method C, with exclusions). The counts are
static, so a text's code length is an exact sum. The language with the shortest code length is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.llm import arrays
from tidewire.llm.jobs import Workspace, map_batches, make_text_udf, with_struct_fields
from tidewire.plans.joins import lookup_join

UNDETERMINED = "und"

# This byte never occurs in UTF-8, so it can pad the context before a text's first byte.
_PADDING = 0xFF

# Code lengths are computed once per distinct n-gram in each chunk of this size.
_CHUNK_BYTES = 3 * 2**20

# A smaller sample than this is not enough to model a language.
_MIN_BYTES_PER_LANGUAGE = 256

_COUNTS_SCHEMA = pa.schema(
    [("lang", pa.string()), ("gram", pa.int64()), ("n", pa.int64())]
)
_PREDICTION_TYPE = pa.struct(
    [
        ("lang_pred", pa.string()),
        ("score", pa.float64()),
        ("bits_per_byte", pa.float64()),
    ]
)


class _ContextLevel(NamedTuple):
    """Statistics for contexts of one length. Each n-gram is a context plus the next byte, packed into an integer."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    # For each context, the total count of its observed bytes in the next shorter context. An escape excludes them.
    excluded: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """Static PPM statistics for one language, ordered from the empty context to the longest."""

    levels: list[_ContextLevel]

    @classmethod
    def of(
        cls, full_ngrams: np.ndarray, full_counts: np.ndarray, order: int
    ) -> ContextTree:
        """Build all levels from the counts of the highest-order n-grams."""
        levels: list[_ContextLevel] = []
        for length in range(order + 1):
            ngrams, inverse = np.unique(
                _last_bytes(full_ngrams, length + 1), return_inverse=True
            )
            counts = np.bincount(inverse, full_counts)
            starts, escapes = arrays.runs(arrays.changes(ngrams >> 8))
            lower_order_counts = counts
            if levels:
                lower_order_counts = levels[-1].counts[
                    np.searchsorted(levels[-1].grams, _last_bytes(ngrams, length))
                ]
            totals, excluded = (
                np.add.reduceat(values, starts)
                for values in (counts, lower_order_counts)
            )
            levels.append(
                _ContextLevel(
                    ngrams, counts, ngrams[starts] >> 8, totals, escapes, excluded
                )
            )
        return cls(levels)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        probability = np.ones(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length, level in reversed(list(enumerate(self.levels))):
            suffixes = _last_bytes(ngrams[pending], length + 1)
            has_context, context_indices = arrays.find_sorted(
                level.contexts, suffixes >> 8
            )
            rows = pending[has_context]
            has_ngram, ngram_indices = arrays.find_sorted(
                level.grams, suffixes[has_context]
            )
            numerator = level.escapes[context_indices].astype(float)
            denominator = level.totals[context_indices] - excluded[rows] + numerator
            numerator[has_ngram] = level.counts[ngram_indices]
            probability[rows] *= numerator / denominator
            excluded[rows] = level.excluded[context_indices]
            pending = np.delete(pending, np.flatnonzero(has_context)[has_ngram])
        probability[pending] /= 256 - len(self.levels[0].grams)
        return -np.log2(probability)


@dataclass(frozen=True)
class LanguageModels:
    """A context tree for each language, with contexts of up to ``order`` bytes."""

    order: int
    trees: dict[str, ContextTree]


def sample_training_data(
    docs: DataFrame, sample_rows: int, sample_bytes: int
) -> DataFrame:
    """Sample labelled rows for training and return their ``lang`` and ``text``.

    The ``sample_bytes`` budget is split equally between languages. Each language's texts are deduplicated and
    taken untruncated, in hash order, until it reaches ``sample_rows`` or its budget. Texts larger than the budget
    are skipped, unless the language has no others, in which case the shortest is used. Null and empty texts are
    ignored.
    """
    workspace = Workspace(docs.sparkSession, "languages")
    size = F.col("size")
    labelled_df = docs.select(
        F.col("lang").cast("string"), "text", F.xxhash64("text").alias("key")
    )
    labelled_df = labelled_df.where(F.col("lang").isNotNull() & (F.col("text") != ""))
    sizes_df = workspace.store(
        labelled_df.select(
            "lang", "key", F.octet_length("text").alias("size")
        ).distinct()
    )
    n_languages = sizes_df.select("lang").distinct().count()
    bytes_per_language = sample_bytes // max(n_languages, 1)
    if bytes_per_language < _MIN_BYTES_PER_LANGUAGE:
        raise ValueError(
            f"{n_languages} languages are too many for sample_bytes={sample_bytes}"
        )

    language_stats_df = sizes_df.groupBy("lang").agg(
        F.count_if(size <= bytes_per_language).alias("fitting"),
        F.min(F.struct("size", "key"))["key"].alias("shortest"),
    )
    # Hashes are uniform, so the first rows all have low hashes. Prefilter on that so no task gets an entire language.
    expected_rank = (F.col("key") / 2.0**64 + 0.5) * F.col("fitting")
    is_candidate = (size <= bytes_per_language) & (
        expected_rank <= 2 * sample_rows + 100
    )
    running_window = (
        Window.partitionBy("lang")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sampled_keys_df = workspace.store(
        lookup_join(sizes_df, language_stats_df, ["lang"])
        .where(
            F.when(F.col("fitting") > 0, is_candidate).otherwise(
                F.col("key") == F.col("shortest")
            )
        )
        .withColumn(
            "taken",
            (F.count("*").over(running_window) <= sample_rows)
            & (F.sum(size).over(running_window) - size < bytes_per_language),
        )
        .where("taken")
        .select("lang", "key")
    )
    workspace.discard(sizes_df)
    return (
        lookup_join(labelled_df, sampled_keys_df, ["lang", "key"], "left_semi")
        .select("lang", "text")
        .distinct()
    )


def train_language_models(
    docs: DataFrame,
    order: int = 4,
    sample_rows: int = 5000,
    sample_bytes: int = 8 * 2**20,
) -> LanguageModels:
    """Train one model per ``lang`` by counting the byte n-grams of the rows from ``sample_training_data``.

    Every task holds the models in memory. Counts are not pruned, so only the sample size bounds the model size.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be from 0 to 6")
    counts = map_batches(
        sample_training_data(docs, sample_rows, sample_bytes),
        partial(_count_ngrams, order=order),
        _COUNTS_SCHEMA,
    )
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    counts_by_language = counts.group_by("lang", use_threads=False).aggregate(
        [("gram", "list"), ("n", "list")]
    )
    trees = {
        lang.as_py(): ContextTree.of(
            ngrams.values.to_numpy(), ngram_counts.values.to_numpy(), order
        )
        for lang, ngrams, ngram_counts in zip(
            *counts_by_language.sort_by("lang").select(["lang", "gram_list", "n_list"])
        )
    }
    return LanguageModels(order, trees)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, a confidence ``score`` from 0 to 1, and the text's ``bits_per_byte`` in that language.

    The score is the average per-byte odds over the best alternative, expressed as a probability. The alternative
    is the second-best language or a uniform baseline of 8 bits per byte. A tie scores 0.5, and a text that fits
    no language scores less.

    Only the text column is read, with no truncation or shuffle, so this also works on streaming DataFrames. The
    result is ``und`` with score 0 if the text is null or has no letters, or if no language was trained. Ties are
    broken by language name. Duplicate rows get identical results, and empty input produces empty output.
    """
    spark = docs.sparkSession
    broadcast_models = spark.sparkContext.broadcast(models)
    predict_udf = make_text_udf(
        spark,
        lambda texts: _predict(texts, broadcast_models.value),
        _PREDICTION_TYPE,
        _CHUNK_BYTES,
    )
    return with_struct_fields(docs, predict_udf(F.col("text")))


def extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one packed n-gram per byte (the byte and the ``order`` bytes before it), and each text's offsets."""
    data, offsets = arrays.text_bytes(texts)
    padded = np.concatenate([np.full(7, _PADDING, np.uint8), data])
    ngrams = np.ndarray(len(data), ">i8", padded, strides=1).astype(np.int64)
    for position in range(order):
        indices = (offsets[:-1] + position)[np.diff(offsets) > position]
        ngrams[indices] |= -1 << 8 * (position + 1)
    return _last_bytes(ngrams, order + 1), offsets


def _last_bytes(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ngrams & (2 ** (8 * n_bytes) - 1)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for row_slice in arrays.slice_by_bytes(texts, _CHUNK_BYTES):
                ngrams, counts = pc.value_counts(
                    extract_byte_ngrams(texts[row_slice], order)[0]
                ).flatten()
                yield pa.record_batch(
                    [pa.repeat(lang, len(ngrams)), ngrams, counts],
                    schema=_COUNTS_SCHEMA,
                )


def _predict(texts: pa.Array, models: LanguageModels) -> pa.Array:
    ngrams, offsets = extract_byte_ngrams(texts, models.order)
    encoded = pc.dictionary_encode(pa.array(ngrams))
    distinct_ngrams = encoded.dictionary.to_numpy()
    ngram_indices = encoded.indices.to_numpy()
    sort_order = np.argsort(distinct_ngrams)
    total_bits = np.zeros((max(len(models.trees), 1), len(texts)))
    code_lengths = np.empty(len(distinct_ngrams))
    for lang_index, tree in enumerate(models.trees.values()):
        code_lengths[sort_order] = tree.code_lengths(distinct_ngrams[sort_order])
        total_bits[lang_index] = arrays.segment_sums(
            code_lengths.take(ngram_indices), offsets
        )
    is_identifiable = np.asarray(
        pc.match_substring_regex(texts, r"\pL").fill_null(False)
    ) & bool(models.trees)
    bits_per_byte = np.sort(total_bits, axis=0) / np.maximum(np.diff(offsets), 1)
    margin = bits_per_byte[1:].min(0, initial=8) - bits_per_byte[0]
    fields = [
        pa.array([*models.trees, UNDETERMINED]).take(
            np.where(is_identifiable, total_bits.argmin(0), len(models.trees))
        ),
        pa.array(is_identifiable / (1 + np.exp2(-margin))),
        pa.array(bits_per_byte[0], mask=~is_identifiable),
    ]
    return pa.StructArray.from_arrays(fields, fields=list(_PREDICTION_TYPE))
