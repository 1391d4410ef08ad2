"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates a uniform distribution with the maximum-likelihood estimate of each order.
The weights depend on the longest observed context and its frequency. They are fitted by
expectation-maximisation on leave-one-out estimates, which exclude each training document's own counts.

Counts are never pruned or collected on one machine. Documents are stored as *chunks* of token IDs. Each
chunk sends its distinct n-grams and local counts through the butterfly network in ``exchange``, and receives
the global counts in the same order. A chunk sends each n-gram once, regardless of its frequency.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidewire.llm import arrays
from tidewire.llm.exchange import (
    MAX_FANOUT,
    REQUEST_SCHEMA,
    ButterflyNetwork,
    unpack_totals,
)
from tidewire.llm.jobs import Workspace, freeing_shuffles, map_batches
from tidewire.llm.words import Words
from tidewire.plans.sizing import shuffle_tasks

# Target tokens per chunk. This is also roughly the maximum number of n-grams an exchange node receives.
_CHUNK_TOKENS = 1_000_000

_START, _END, _CHAIN = arrays.generate_hash_multipliers(3, seed=4)

# To fit the weights, the held-out tokens of each weight class are binned by their estimates on a log2 grid, and
# each cell is represented by its mean estimates. The grid size bounds the data collected to the driver.
_LEVEL_BITS = 6
_LEVELS = 2**_LEVEL_BITS
_MAX_ORDER = 4

_CHUNKS_SCHEMA = pa.schema(
    [
        ("doc_ids", pa.list_(pa.int64())),
        *(
            (name, pa.binary())
            for name in ("lengths", "training", "vocabulary", "tokens")
        ),
        *((name, pa.int64()) for name in ("train_tokens", "train_docs")),
    ]
)
_SCORES_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("held_out", pa.bool_()),
        *((name, pa.int64()) for name in ("n_tokens", "n_known", "train_tokens")),
        ("base_score", pa.float64()),
        ("score", pa.float64()),
    ]
)


class _CorpusStats(NamedTuple):
    """Token count, document count and vocabulary size of the training data, plus the model order."""

    tokens: int
    docs: int
    vocabulary: int
    order: int


def score_documents(
    docs: DataFrame,
    training: Column | None = None,
    order: int = 3,
    chunk_tokens: int = _CHUNK_TOKENS,
    max_fan: int = MAX_FANOUT,
) -> DataFrame:
    """Train on the rows where ``training`` is true (all rows by default) and score every row.

    Tokens are ASCII-lowercased words followed by an end token. Returns ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``train_tokens`` (training set size), ``score``
    (log10 probability), ``base_score`` (the same under an add-one unigram model) and ``perplexity``.

    A null or empty text is a single end token, and a very long text enlarges its chunk. Rows where
    ``training`` is null are held out. Rows are not deduplicated, and IDs, including nulls, are passed
    through unchanged. With no training rows every score is 0, and empty input produces empty output.
    ``chunk_tokens`` and ``max_fan`` tune execution and do not affect the result.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be from 1 to {_MAX_ORDER}")
    spark = docs.sparkSession
    workspace = Workspace(spark, "language-model")
    training = F.lit(True) if training is None else F.coalesce(training, F.lit(False))
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), training.alias("training"), "text"
    )
    chunks_df = workspace.store(
        map_batches(
            texts_df, partial(_encode_chunks, chunk_tokens=chunk_tokens), _CHUNKS_SCHEMA
        ).withColumn("chunk", F.monotonically_increasing_id())
    )
    totals = chunks_df.agg(
        F.count("*"), F.sum("train_tokens"), F.sum("train_docs")
    ).first()
    n_chunks, train_tokens, train_docs = (total or 0 for total in totals)
    network = ButterflyNetwork.of(
        max(n_chunks, min(2 * shuffle_tasks(spark), max_fan)), max_fan
    )

    # Process orders sequentially, so only one order's requests are on disk at a time.
    responses_by_order = [
        network.answer(
            map_batches(
                chunks_df,
                partial(_request_ngram_counts, length=length, network=network),
                REQUEST_SCHEMA,
            ),
            workspace,
        )
        for length in range(1, order + 1)
    ]
    corpus = _CorpusStats(
        train_tokens,
        train_docs,
        responses_by_order[0].agg(F.sum("distinct")).first()[0] or 0,
        order,
    )
    responses_df = reduce(
        DataFrame.union,
        (
            df.withColumn("length", F.lit(n))
            for n, df in enumerate(responses_by_order, 1)
        ),
    )

    def map_chunks(
        func: Callable[[_Chunk, pa.Table], pa.Table], schema: pa.Schema
    ) -> DataFrame:
        cogrouped = chunks_df.groupBy("chunk").cogroup(responses_df.groupBy("sender"))
        return cogrouped.applyInArrow(
            lambda chunk, counts: func(_Chunk.of(chunk), counts),
            from_arrow_schema(schema),
        )

    with freeing_shuffles(spark):
        cells = map_chunks(
            partial(_aggregate_deleted_estimates, corpus=corpus), _cell_schema(order)
        )
        cells = cells.groupBy("cell").sum(*cells.columns[1:]).toArrow().sort_by("cell")
    weights = _fit_weights(
        cells[0].to_numpy(),
        np.stack([column.to_numpy() for column in cells.columns[1:]]),
        corpus,
    )
    scores_df = workspace.store(
        map_chunks(
            partial(_score_chunk, corpus=corpus, weights=weights), _SCORES_SCHEMA
        )
    )
    workspace.discard(chunks_df, *responses_by_order)
    return scores_df.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


@dataclass(frozen=True)
class _Chunk:
    """A batch of documents stored as a flat sequence of token hashes."""

    doc_ids: pa.Array
    lengths: np.ndarray
    training: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, row: pa.Table | pa.RecordBatch) -> _Chunk:
        lengths, training, token_ids = (
            arrays.unpack(row[name][0].as_py())
            for name in ("lengths", "training", "tokens")
        )
        vocabulary = arrays.unpack(row["vocabulary"][0].as_py(), np.uint64)
        return cls(
            row["doc_ids"][0].values, lengths, training > 0, vocabulary[token_ids]
        )

    @property
    def offsets(self) -> np.ndarray:
        return arrays.lengths_to_offsets(self.lengths)

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token within each document, using ``fill_value`` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def grams(self) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each token, for n = 1, 2 and so on."""
        ngrams = self.tokens
        while True:
            yield ngrams
            ngrams = arrays.mix(self.previous(ngrams, _START) * _CHAIN + self.tokens)

    def estimates(
        self, answers: pa.Table, corpus: _CorpusStats, deleted: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's weight class and its maximum-likelihood estimate for each order, starting at 1.

        If ``deleted`` is true, the counts exclude the token's own document (leave-one-out).
        """
        doc_indices = np.repeat(
            np.arange(len(self.lengths), dtype=np.uint64), self.lengths
        )
        context_counts = corpus.tokens - np.repeat(self.lengths * deleted, self.lengths)
        classes = np.zeros(len(self.tokens), np.int64)
        estimates = np.zeros((corpus.order, len(self.tokens)))
        for length, ngrams in enumerate(islice(self.grams(), corpus.order), 1):
            totals = unpack_totals(answers.filter(pc.equal(answers["length"], length)))
            counts = totals[np.unique(ngrams, return_inverse=True)[1]]
            if deleted:
                _, inverse, in_doc_counts = np.unique(
                    ngrams + doc_indices, return_inverse=True, return_counts=True
                )
                counts -= in_doc_counts[inverse]
            has_context = context_counts > 0
            np.divide(
                counts, context_counts, out=estimates[length - 1], where=has_context
            )
            classes[has_context] = length * _LEVELS + np.frexp(
                context_counts[has_context]
            )[1] * (length > 1)
            # Each n-gram is the context of the next token. The start context occurs once per document.
            context_counts = self.previous(counts, corpus.docs - deleted)
        return classes, estimates


def _encode_chunks(
    batches: Iterator[pa.RecordBatch], chunk_tokens: int
) -> Iterator[pa.RecordBatch]:
    def build_chunk(buffer: list[tuple]) -> pa.RecordBatch:
        doc_ids, lengths, training, tokens = zip(*buffer)
        lengths = np.concatenate(lengths)
        training = np.concatenate(training)
        encoded = pc.dictionary_encode(pa.array(np.concatenate(tokens)))
        token_ids = encoded.indices.to_numpy().astype(np.int64)
        arrays_to_pack = (
            lengths,
            training.astype(np.int64),
            encoded.dictionary.to_numpy(),
            token_ids,
        )
        totals = (lengths[training].sum(), training.sum())
        row = [
            pa.concat_arrays(doc_ids).to_pylist(),
            *map(arrays.pack, arrays_to_pack),
            *totals,
        ]
        return pa.record_batch([[value] for value in row], schema=_CHUNKS_SCHEMA)

    buffer, n_buffered_tokens = [], 0
    for batch in arrays.pieces(batches, min(arrays.PIECE_BYTES, chunk_tokens)):
        words = Words.lowered(batch["text"])
        tokens = np.insert(words.hashes(), words.offsets[1:], _END)
        buffer.append(
            (
                batch["doc_id"],
                words.counts + 1,
                batch["training"].to_numpy(zero_copy_only=False),
                tokens,
            )
        )
        n_buffered_tokens += len(tokens)
        if n_buffered_tokens >= chunk_tokens:
            yield build_chunk(buffer)
            buffer, n_buffered_tokens = [], 0
    if buffer:
        yield build_chunk(buffer)


def _request_ngram_counts(
    batches: Iterator[pa.RecordBatch], length: int, network: ButterflyNetwork
) -> Iterator[pa.RecordBatch]:
    """Yield requests containing each chunk's distinct n-grams and their counts in its training documents."""
    for row in (
        batch.slice(index, 1) for batch in batches for index in range(len(batch))
    ):
        chunk = _Chunk.of(row)
        ngrams, inverse = np.unique(
            next(islice(chunk.grams(), length - 1, None)), return_inverse=True
        )
        counts = np.bincount(
            inverse[np.repeat(chunk.training, chunk.lengths)], minlength=len(ngrams)
        )
        yield network.ask(row["chunk"][0].as_py(), ngrams, counts)


def _cell_schema(order: int) -> pa.Schema:
    return pa.schema(
        [
            ("cell", pa.int64()),
            *((f"share_{length}", pa.float64()) for length in range(order + 1)),
        ]
    )


def _aggregate_deleted_estimates(
    chunk: _Chunk, answers: pa.Table, corpus: _CorpusStats
) -> pa.Table:
    """Sum the training tokens' leave-one-out estimates per grid cell. Level 0 represents an estimate of 0.

    Only the ratios between a token's estimates matter, so they are normalized to sum to 1.
    """
    cells, estimates = chunk.estimates(answers, corpus, deleted=True)
    is_training = np.repeat(chunk.training, chunk.lengths)
    cells, estimates = cells[is_training], [
        estimate[is_training] for estimate in estimates
    ]
    for estimate in estimates:
        cells = cells << _LEVEL_BITS | np.minimum(
            2 - np.frexp(estimate)[1], _LEVELS - 1
        ) * (estimate > 0)
    estimates.insert(0, 1 / (corpus.vocabulary + 1))
    encoded = pc.dictionary_encode(pa.array(cells))
    scale = 1 / sum(estimates)
    sums = (np.bincount(encoded.indices, estimate * scale) for estimate in estimates)
    return pa.table([encoded.dictionary, *sums], schema=_cell_schema(corpus.order))


def _fit_weights(
    cells: np.ndarray,
    estimates: np.ndarray,
    corpus: _CorpusStats,
    n_iterations: int = 100,
) -> np.ndarray:
    """Fit per-class interpolation weights by EM, for the uniform distribution and each order with an observed context."""
    token_counts = estimates.sum(0)
    classes = cells >> (_LEVEL_BITS * corpus.order)
    n_classes = (corpus.order + 1) * _LEVELS
    # Each active component gets a pseudocount of 1, which keeps its weight positive.
    is_active = np.arange(corpus.order + 1)[:, None] <= np.arange(n_classes) // _LEVELS
    weights = is_active / is_active.sum(0)
    for _ in range(n_iterations):
        expected_counts = weights[:, classes] * estimates
        expected_counts *= token_counts / expected_counts.sum(0)
        smoothed_counts = is_active + np.stack(
            [np.bincount(classes, counts, n_classes) for counts in expected_counts]
        )
        weights = smoothed_counts / smoothed_counts.sum(0)
    return weights


def _score_chunk(
    chunk: _Chunk, answers: pa.Table, corpus: _CorpusStats, weights: np.ndarray
) -> pa.Table:
    classes, estimates = chunk.estimates(answers, corpus)
    interpolated_probs = weights[0][classes] / (corpus.vocabulary + 1)
    for weight, estimate in zip(weights[1:], estimates):
        interpolated_probs += weight[classes] * estimate
    add_one_probs = (np.rint(estimates[0] * corpus.tokens) + 1) / (
        corpus.tokens + corpus.vocabulary + 1
    )
    n_known, base_score, score = (
        arrays.segment_sums(values, chunk.offsets)
        for values in (
            estimates[0] > 0,
            np.log10(add_one_probs),
            np.log10(interpolated_probs),
        )
    )
    counts = (chunk.lengths, n_known, np.full(len(n_known), corpus.tokens))
    return pa.table(
        [chunk.doc_ids, ~chunk.training, *counts, base_score, score],
        schema=_SCORES_SCHEMA,
    )
