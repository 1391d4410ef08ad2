"""Importance resampling towards a target distribution (Xie et al., 2023).

The corpus and the target are each modelled as a histogram of hashed word n-grams. A document's weight
is the log-likelihood ratio of its n-grams under the target versus the corpus. Gumbel top-k sampling then
selects documents without replacement, in proportion to that likelihood ratio.

Log ratios are stored as fixed-point integers (thousandths), so sums are exact and order-independent. Each
task emits one histogram regardless of input size, and only the top-scoring candidates are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm import arrays
from tidewire.llm.draws import RANDOM_INT_RANGE, seeded_random_int
from tidewire.llm.hashed_grams import HashedWords
from tidewire.llm.jobs import (
    Workspace,
    map_batches,
    make_text_udf,
    unique_column_name,
    with_struct_fields,
)
from tidewire.llm.ordering import with_row_number

_SCALE = 1000

# The score cutoff for sorting is an approximate quantile. This margin is 100 times its rank error.
_QUANTILE_MARGIN = 0.01

_COUNTS_SCHEMA = pa.schema([("bucket", pa.int64()), ("n", pa.int64())])
_WEIGHTS_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("n_words", "n_features", "weight")]
)


@dataclass(frozen=True)
class ImportanceModel:
    """Scaled log-likelihood ratios (``gains``) per hash bucket, for n-grams of up to ``longest`` words."""

    longest: int
    gains: np.ndarray


def fit_importance(
    docs: DataFrame, target: DataFrame, max_n: int = 3, n_buckets: int = 10_000
) -> ImportanceModel:
    """Fit an importance model from the n-gram counts of both DataFrames, including duplicate texts.

    Counts use add-one smoothing, so either input may be empty. ``n_buckets`` bounds the amount of data
    collected to the driver and later sent to the tasks.
    """
    if max_n < 1 or not 1 <= n_buckets <= 2**22:
        raise ValueError("longest must be at least 1, and buckets from 1 to 2**22")
    corpus_counts, target_counts = (
        _build_ngram_histogram(df, max_n, n_buckets) + 1.0 for df in (docs, target)
    )
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    return ImportanceModel(
        max_n, np.array([math.floor(_SCALE * math.log(ratio)) for ratio in ratios])
    )


def with_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add ``n_words``, ``n_features`` (the n-gram count) and ``weight`` (the sum of their scaled log ratios).

    All three are 0 for null or empty text. Texts are never truncated or shuffled, so this also works on
    streaming DataFrames. Duplicate rows get identical results, and empty input produces empty output.
    """
    return with_struct_fields(
        docs,
        make_text_udf(
            docs.sparkSession, partial(_compute_weights, model=model), _WEIGHTS_TYPE
        )(F.col("text")),
    )


def sample_by_weight(
    weighted_df: DataFrame, percent: float = 5, min_words: int = 20, seed: int = 42
) -> DataFrame:
    """Add a Gumbel-perturbed ``score`` and a 1-based ``rank`` to the output of ``with_importance_weights``.

    Samples ``percent`` of the rows with at least ``min_words`` words, rounded down. Unsampled rows get a
    null rank. Ties are broken by ascending ``doc_id``, nulls last. The noise is determined by ``seed`` and
    ``doc_id``, so duplicate rows tie; they are counted separately and get consecutive ranks.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be from 0 to 100")
    workspace = Workspace(weighted_df.sparkSession, "resampling")
    position_col = unique_column_name(weighted_df, "position")
    gumbel_noise = F.floor(
        -_SCALE * F.log(-F.log((seeded_random_int(seed) + 0.5) / RANDOM_INT_RANGE))
    )
    scored_df = workspace.store(
        weighted_df.withColumn("score", F.col("weight") + gumbel_noise)
    )

    is_eligible = F.col("n_words") >= min_words
    quantile = F.percentile_approx(
        "score", max(1 - percent / 100 - _QUANTILE_MARGIN, 0.0)
    )
    n_eligible, score_cutoff = (
        scored_df.where(is_eligible).agg(F.count("*"), quantile).first()
    )
    is_candidate = is_eligible & (F.col("score") >= (score_cutoff or 0))
    # Use the row's position in the stored table as a tiebreaker, to spread tied rows across sort partitions.
    candidates_df = scored_df.where(is_candidate).withColumn(
        position_col, F.monotonically_increasing_id()
    )
    ranked_df = with_row_number(
        candidates_df,
        [F.desc("score"), F.asc_nulls_last("doc_id"), position_col],
        "rank",
        workspace,
    )
    is_sampled = F.col("rank") <= Fraction(str(percent)) * n_eligible // 100
    unranked_df = scored_df.where(~is_candidate).withColumn(
        "rank", F.lit(None).cast("bigint")
    )
    return unranked_df.unionByName(
        ranked_df.drop(position_col).withColumn(
            "rank", F.when(is_sampled, F.col("rank"))
        )
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: float = 5,
    min_words: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Return a sample of ``docs`` that resembles the texts in ``target``, with all columns unchanged."""
    packed_df = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    weighted_df = with_importance_weights(packed_df, fit_importance(docs, target)).drop(
        "text"
    )
    return (
        sample_by_weight(weighted_df, percent, min_words, seed)
        .where("rank is not null")
        .select("row.*")
    )


def _build_ngram_histogram(docs: DataFrame, max_n: int, n_buckets: int) -> np.ndarray:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in arrays.pieces(batches):
            for _, bucket_ids in HashedWords.of(batch["text"]).grams(max_n, n_buckets):
                counts += np.bincount(bucket_ids, minlength=n_buckets)
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], schema=_COUNTS_SCHEMA
        )

    totals = (
        map_batches(docs.select("text"), count_ngrams, _COUNTS_SCHEMA)
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    histogram = np.zeros(n_buckets, np.int64)
    histogram[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return histogram


def _compute_weights(texts: pa.Array, model: ImportanceModel) -> pa.Array:
    words = HashedWords.of(texts)
    n_features, weights = np.zeros((2, words.n_texts), np.int64)
    for text_indices, bucket_ids in words.grams(model.longest, len(model.gains)):
        counts = np.bincount(text_indices, minlength=words.n_texts)
        n_features += counts
        weights += arrays.segment_sums(
            model.gains[bucket_ids], arrays.lengths_to_offsets(counts)
        )
    n_words = np.bincount(words.owners, minlength=words.n_texts)
    return pa.StructArray.from_arrays(
        [n_words, n_features, weights], fields=list(_WEIGHTS_TYPE)
    )
