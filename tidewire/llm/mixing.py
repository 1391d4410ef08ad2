"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is the
source's cumulative word count, including that document, divided by the source's weight. The queues
are merged by finish time and truncated at the budget, so every prefix of the mix also has the target
proportions. When a source exhausts its epochs, its remaining share is redistributed to the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.llm.jobs import Workspace, join_null_safe
from tidewire.llm.ordering import with_row_number, with_running_total
from tidewire.llm.words import split_words
from tidewire.plans.joins import lookup_join

_QUEUE_ORDER = ("queue", "epoch", "shuffled", "content")


@dataclass(frozen=True)
class MixPlan:
    """A plan of which documents are sampled and in what order. It does not store their text."""

    _docs: DataFrame
    _entries: DataFrame
    _sources: DataFrame
    _schedule: DataFrame

    def documents(self) -> DataFrame:
        """Return each input row once per time it is sampled, with its ``epoch`` and ``mix_position``.

        ``mix_position`` is the document's zero-based word offset in the mix.
        """
        samples = self._schedule.select("doc_id", "content", "epoch", "mix_position")
        return join_null_safe(
            self._docs,
            samples,
            {"doc_id": F.col("doc_id"), "content": _content_hash()},
            "inner",
        )

    def summary(self) -> DataFrame:
        """Return each document's ``size``, its source's size and ``target``, the words ``taken``, and ``copies``."""
        sample_counts = self._schedule.groupBy("doc_id", "content").agg(
            F.count("*").alias("copies")
        )
        entries = join_null_safe(
            self._entries,
            sample_counts,
            {"doc_id": F.col("doc_id"), "content": F.col("content")},
        )
        copies = F.coalesce("copies", F.lit(0))
        return lookup_join(
            entries, self._sources, ["queue"], source=self._entries
        ).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (copies * F.col("words")).alias("taken"),
            copies.alias("copies"),
        )


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the sources, sorted by code point with nulls last."""
    workspace = Workspace(docs.sparkSession, "weights")
    ranked = with_row_number(
        docs.select("source").distinct(),
        [F.asc_nulls_last("source")],
        "rank",
        workspace,
    )
    weight_index = ((F.col("rank") - 1) % len(weight_cycle)).cast("int")
    return ranked.select(
        "source",
        F.lit([float(weight) for weight in weight_cycle])[weight_index].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    tolerance: float = 0.05,
) -> MixPlan:
    """Sample whole documents so that each ``source`` contributes words in proportion to its ``weight``.

    ``budget`` is in words and defaults to the input's total word count. Each document is sampled at most
    ``max_epochs`` times. A document that would push its source over the target is skipped if it is longer
    than ``tolerance`` times that target. This keeps very long texts from skewing the mix, and each source
    ends within that fraction of its target unless it runs out of documents that fit.

    A null source is treated like any other. Sources without a positive weight contribute nothing, and a
    source with multiple weights uses the maximum. Null and empty texts have size 0. Rows with the same id,
    source and text are all counted, are sampled or skipped together, and share one summary row. Ties are
    broken by a hash of those columns, so reruns are deterministic. Empty input produces an empty mix.
    """
    if max_epochs < 1:
        raise ValueError("max_epochs must be at least 1")
    workspace = Workspace(docs.sparkSession, "mix")
    word_count = F.size(split_words(F.col("text"))).cast("bigint")
    entries = workspace.store(
        docs.select(
            "doc_id",
            _content_hash().alias("content"),
            _source_key().alias("queue"),
            word_count.alias("size"),
        )
        .groupBy("doc_id", "content", "queue", "size")
        .agg(F.sum("size").alias("words"))
    )
    weights = weights.groupBy(_source_key().alias("queue")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = workspace.store(
        entries.groupBy("queue")
        .agg(F.sum("words").alias("source_size"))
        .join(weights, "queue", "left")
        .withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    sources = sources.withColumn(
        "target", _allocate_budget(sources, budget, max_epochs)
    )

    epoch = F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    shuffle_key = F.xxhash64(F.lit(seed), "epoch", "doc_id", "content")
    candidates = entries.withColumn("epoch", epoch).withColumn("shuffled", shuffle_key)
    selected = _fill_source_quotas(
        candidates,
        sources.where("weight > 0").drop("source_size"),
        tolerance,
        workspace,
    )
    with_finish_time = selected.withColumn("finish", F.col("given") / F.col("weight"))
    merged = with_running_total(
        with_finish_time, ["finish", *_QUEUE_ORDER], "words", "served", workspace
    )
    schedule = merged.where(F.col("served") <= budget).withColumn(
        "mix_position", F.col("served") - F.col("words")
    )
    return MixPlan(docs, entries, sources, schedule)


def _fill_source_quotas(
    candidates: DataFrame, sources: DataFrame, tolerance: float, workspace: Workspace
) -> DataFrame:
    """Select candidates until each source reaches its target, with its running word count as ``given``.

    A source that skips an oversized document gets another pass over only the later candidates that could still fit.
    """
    words = F.col("words")
    cumulative_words = F.col("given")
    target = F.col("target")
    columns = candidates.columns
    sources = sources.withColumn("before", F.lit(0).cast("bigint"))
    selected_dfs = []

    def is_oversized(new_total: Column) -> Column:
        return (new_total > target) & (words > tolerance * target)

    while True:
        queued = with_running_total(
            candidates, _QUEUE_ORDER, "words", "queued", workspace
        )
        queue_offsets = queued.groupBy("queue").agg(
            F.min(F.col("queued") - words).alias("head")
        )
        with_offsets = lookup_join(
            queued, workspace.store(queue_offsets.join(sources, "queue")), ["queue"]
        )
        eligible = with_offsets.withColumn(
            "given", F.col("before") + F.col("queued") - F.col("head")
        )
        eligible = eligible.where(cumulative_words - words < target)
        selected_dfs.append(
            eligible.where(~is_oversized(cumulative_words)).select(
                *columns, "weight", "given"
            )
        )
        oversized = eligible.where(is_oversized(cumulative_words)).withColumns(
            {"before": cumulative_words - words, "halt": F.col("queued")}
        )
        if oversized.isEmpty():
            return reduce(DataFrame.union, selected_dfs)
        sources = workspace.store(
            oversized.select("queue", "weight", "target", "before", "halt")
        )
        remaining = lookup_join(queued, sources, ["queue"]).where(
            F.col("queued") - words >= F.col("halt")
        )
        candidates = remaining.where(~is_oversized(F.col("before") + words)).select(
            *columns
        )


def _content_hash() -> Column:
    return F.xxhash64(_source_key(), "text")


def _source_key() -> Column:
    """Encode the source as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _allocate_budget(sources: DataFrame, budget: int, max_epochs: int) -> Column:
    """Allocate the budget by weight, iteratively redistributing any excess over a source's epoch limit."""
    weight = F.col("weight")
    capacity = F.col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > capacity
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, capacity)), F.sum(F.when(~is_capped, weight))
        ).first()
        if not uncapped_weight or (
            new_rate := (budget - (capped_words or 0)) / uncapped_weight
        ) <= words_per_weight * (1 + 1e-12):
            return F.least(weight * words_per_weight, capacity.cast("double"))
        words_per_weight = new_rate
