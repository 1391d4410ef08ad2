"""Inverted index of a benchmark's spaced seeds, with a bounded number of comparisons per seed.

At each position, a mask selects some words and ignores the rest, so its hash, a *seed*, is unaffected by
changes to the ignored words. Each seed maps to candidate *passages*, which a document is then compared
against. A passage is usually a whole benchmark item.

A seed that occurs in many items, such as one from a shared instruction, is *hot*. Its items are trimmed to
the context around it, and the words that a majority have at the same offset form its *core*. A document
either matches an item on core words only, or there is a nearest non-core word that they share. For the first
case, the item's non-core words are masked, which collapses many items into one passage. For the second, the
item is indexed under the seed extended by that word, which at most half of the items share. This repeats until
no seed is hot, without losing any overlap. Based on the trees of Cole, Gottlieb and Lewenstein (2004).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm import arrays
from tidewire.llm.bloom import BloomFilter
from tidewire.llm.jobs import Workspace, map_batches
from tidewire.llm.words import Words, ngram_hashes
from tidewire.plans.joins import lookup_join

# A seed with more distinct occurrences than this is hot. Affects how passages are built, never which overlaps are found.
_HOT_SEED_THRESHOLD = 16
_MASKED_WORD = 0

# A window of ``width`` words overlaps if ``needed`` of them match. ``position`` is the seed's start index in ``words``.
_PASSAGE_FIELDS = [
    ("width", pa.int32()),
    ("needed", pa.int32()),
    ("words", pa.list_(pa.int64())),
]
_PASSAGE_COLUMNS = [name for name, _ in _PASSAGE_FIELDS]
_SEED_FIELDS = [("seed", pa.int64()), ("position", pa.int32())]
_ITEM_SCHEMA = pa.schema(
    [
        ("item_id", pa.int64()),
        ("passage", pa.int64()),
        *_PASSAGE_FIELDS,
        ("seeds", pa.list_(pa.struct([*_SEED_FIELDS, ("span", pa.int32())]))),
    ]
)
_CONTEXT_SCHEMA = pa.schema([("item_id", pa.int64()), *_PASSAGE_FIELDS, *_SEED_FIELDS])
_VARIANT_SCHEMA = _CONTEXT_SCHEMA.append(pa.field("lengthened", pa.bool_()))


@dataclass(frozen=True)
class SeedConfig:
    """Seed masks and overlap thresholds.

    ``tolerances`` holds pairs of window width and maximum substitutions. An item overlaps a document
    if any of its windows does, using the largest listed width that fits the item. The default masks
    detect every such window, regardless of where the substitutions are. An item shorter than every
    listed width must match exactly and in full.
    """

    masks: tuple[str, ...] = (
        "111111",
        "11001111",
        "11010111",
        "11101011",
        "1110010011",
        "11001010011",
        "1100101000011",
    )
    tolerances: tuple[tuple[int, int], ...] = ((8, 1), (11, 2), (14, 3), (16, 4))

    @property
    def shortest(self) -> int:
        return min(self.tolerances)[0]

    def window(self, n_words: int) -> tuple[int, int]:
        """Return an item's window width and the minimum number of words that must match."""
        width, substitutions = max(
            (entry for entry in self.tolerances if entry[0] <= n_words),
            default=(n_words, 0),
        )
        return width, width - substitutions


@dataclass(frozen=True)
class SeedProbe:
    """Task-side prefilter for seeds that may be in an index. Windows extend at most ``reach`` words from their seed.

    ``crowded`` holds one Bloom filter of hot seeds per round of seed extension.
    """

    masks: tuple[str, ...]
    reach: int
    known: BloomFilter
    crowded: tuple[BloomFilter, ...]

    def hits(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each candidate seed, given word hashes and text offsets."""
        candidates = [
            _extract_seeds(mask, hashes, offsets, self.known) for mask in self.masks
        ]
        starts, seeds = map(np.concatenate, zip(*candidates))
        steps = np.arange(-self.reach, self.reach + 1)
        for hot_filter in self.crowded:
            hot_indices = hot_filter.passing(seeds)
            extended = _extend_seeds(
                seeds[hot_indices, None],
                steps,
                hashes.take(starts[hot_indices, None] + steps, mode="clip"),
            ).ravel()
            hit_indices = self.known.passing(extended)
            starts = starts[hot_indices][hit_indices // len(steps)]
            seeds = extended[hit_indices]
            candidates.append((starts, seeds))
        return tuple(map(np.concatenate, zip(*candidates)))


@dataclass(frozen=True)
class SeedIndex:
    """A benchmark index that can be reused across corpora.

    ``postings`` maps each ``seed`` to a ``passage`` and its ``position`` in it. ``passages`` holds each passage's
    words, minimum ``item_id`` and ``n_items``. ``members`` maps each passage to all of its ``item_id`` values.
    """

    postings: DataFrame
    passages: DataFrame
    members: DataFrame
    probe: SeedProbe


def index_benchmark(
    benchmark: DataFrame,
    seeds: SeedConfig = SeedConfig(),
    crowd: int = _HOT_SEED_THRESHOLD,
) -> SeedIndex:
    """Index an ``(item_id, text)`` table, dropping duplicate rows and items with no words."""
    workspace = Workspace(benchmark.sparkSession, "benchmark")
    texts = benchmark.select(
        F.col("item_id").cast("bigint"),
        F.xxhash64("item_id", "text").alias("passage"),
        "text",
    )
    items = workspace.store(
        map_batches(
            texts.distinct(), partial(_extract_item_seeds, seeds=seeds), _ITEM_SCHEMA
        ).where("width > 0")
    )
    item_seeds = items.select(
        "item_id", "passage", *_PASSAGE_COLUMNS, F.inline("seeds")
    )
    postings = item_seeds.select("seed", "passage", "position")
    members = items.drop("seeds")

    hot_seeds = workspace.store(
        postings.groupBy("seed").count().where(F.col("count") > crowd).select("seed")
    )
    hot_seeds_by_round = []
    if not hot_seeds.isEmpty():
        contexts = lookup_join(
            _extract_seed_contexts(item_seeds), hot_seeds, ["seed"], "left_semi"
        )
        contexts, hot_seeds_by_round = _split_hot_seeds(contexts, crowd, workspace)
        contexts = contexts.withColumn("passage", F.xxhash64(*_PASSAGE_COLUMNS))
        context_postings = contexts.select(*postings.columns).distinct()
        postings = workspace.store(
            lookup_join(postings, hot_seeds, ["seed"], "left_anti").unionByName(
                context_postings
            )
        )
        members = workspace.store(
            members.unionByName(contexts.select(*members.columns).distinct())
        )

    aggregations = (F.min("item_id").alias("item_id"), F.count("*").alias("n_items"))
    passages = workspace.store(
        members.groupBy("passage", *_PASSAGE_COLUMNS).agg(*aggregations)
    )
    short_widths = (
        items.where(F.col("width") < seeds.shortest)
        .select("width")
        .distinct()
        .collect()
    )
    probe = SeedProbe(
        tuple(
            dict.fromkeys([*seeds.masks, *("1" * row.width for row in short_widths)])
        ),
        max(seeds.tolerances)[0] - 1,
        BloomFilter.of(
            reduce(DataFrame.union, hot_seeds_by_round, postings.select("seed"))
        ),
        tuple(map(BloomFilter.of, hot_seeds_by_round)),
    )
    return SeedIndex(postings, passages, members.select("passage", "item_id"), probe)


def _extract_seeds(
    mask: str,
    hashes: np.ndarray,
    offsets: np.ndarray,
    bloom_filter: BloomFilter | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each seed that lies within one text and passes the optional filter."""
    seed_hashes = ngram_hashes(
        hashes, [index for index, flag in enumerate(mask) if flag == "1"]
    )
    starts = (
        np.arange(len(seed_hashes))
        if bloom_filter is None
        else bloom_filter.passing(seed_hashes)
    )
    starts = starts[
        starts + len(mask) <= offsets[np.searchsorted(offsets, starts, "right")]
    ]
    return starts, seed_hashes[starts]


def _extend_seeds(
    seeds: np.ndarray, steps: np.ndarray, words: np.ndarray
) -> np.ndarray:
    """Extend each seed's hash with one more word, at offset ``steps`` from the start of the seed."""
    return arrays.mix(arrays.mix(seeds + steps.view(np.uint64)) ^ words)


def _extract_item_seeds(
    batches: Iterator[pa.RecordBatch], seeds: SeedConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each item's word hashes and seeds. A short item gets a single seed covering all its words."""
    for chunk in arrays.pieces(batches):
        words = Words.normalised(chunk["text"])
        hashes, counts = words.hashes(), words.counts
        item_indices = np.repeat(np.arange(len(chunk)), counts)
        mask_rules = [(mask, counts >= seeds.shortest) for mask in seeds.masks]
        mask_rules += [
            ("1" * length, counts == length) for length in range(1, seeds.shortest)
        ]
        extracted = []
        for mask, is_applicable in mask_rules:
            starts, seed_hashes = _extract_seeds(mask, hashes, words.offsets)
            extracted.append(
                np.stack(
                    [
                        starts,
                        seed_hashes.view(np.int64),
                        np.full(len(starts), len(mask)),
                    ]
                )[:, is_applicable[item_indices[starts]]]
            )
        extracted = np.hstack(extracted)
        starts, seed_hashes, spans = extracted[:, np.argsort(extracted[0])]
        positions = starts - words.offsets[item_indices[starts]]
        seed_structs = pa.StructArray.from_arrays(
            [seed_hashes, positions, spans], ["seed", "position", "span"]
        )
        yield pa.record_batch(
            [
                chunk["item_id"],
                chunk["passage"],
                *zip(*map(seeds.window, counts.tolist())),
                pa.ListArray.from_arrays(words.offsets, hashes.view(np.int64)),
                pa.ListArray.from_arrays(
                    np.searchsorted(starts, words.offsets), seed_structs
                ),
            ],
            schema=_ITEM_SCHEMA,
        )


def _extract_seed_contexts(item_seeds: DataFrame) -> DataFrame:
    """Trim each seed's item to the windows that contain the whole seed."""
    position = F.col("position")
    width = F.col("width")
    start = F.greatest(position + F.col("span") - width, F.lit(0))
    context_columns = {
        "words": F.slice("words", start + 1, position + width - start),
        "position": position - start,
    }
    return item_seeds.withColumns(context_columns).select(*_CONTEXT_SCHEMA.names)


def _split_hot_seeds(
    contexts: DataFrame, crowd: int, workspace: Workspace
) -> tuple[DataFrame, list[DataFrame]]:
    """Return contexts with the same overlaps but no hot seeds, and the seeds that were extended in each round."""
    resolved, hot_seeds_by_round = [], []
    while True:
        contexts = workspace.store(contexts.select(*_CONTEXT_SCHEMA.names).distinct())
        distinct_contexts = contexts.drop("item_id").distinct()
        hot_seeds = workspace.store(
            distinct_contexts.groupBy("seed").count().where(F.col("count") > crowd)
        )
        if hot_seeds.isEmpty():
            return reduce(DataFrame.unionByName, resolved, contexts), hot_seeds_by_round
        cores = (
            lookup_join(distinct_contexts, hot_seeds, ["seed"], source=contexts)
            .select(
                "seed", "count", "position", F.posexplode("words").alias("at", "word")
            )
            .groupBy(
                "seed", "count", (F.col("at") - F.col("position")).alias("step"), "word"
            )
            .agg(F.count("*").alias("n_places"))
            .where(2 * F.col("n_places") > F.col("count"))
            .groupBy("seed")
            .agg(F.collect_list(F.struct("step", "word")).alias("core"))
        )
        hot_contexts = lookup_join(contexts, workspace.store(cores), ["seed"])
        variants = workspace.store(
            map_batches(hot_contexts, _expand_contexts, _VARIANT_SCHEMA)
        )
        resolved.append(lookup_join(contexts, hot_seeds, ["seed"], "left_anti"))
        resolved.append(variants.where("not lengthened").drop("lengthened"))
        hot_seeds_by_round.append(hot_seeds.select("seed"))
        contexts = variants.where("lengthened")


def _expand_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        variants = [
            variant
            for context in batch.to_pylist()
            for variant in _generate_variants(context)
        ]
        seeds, steps, words = (
            np.array([row[name] for row in variants], np.int64)
            for name in ("seed", "step", "word")
        )
        extended = _extend_seeds(
            seeds.view(np.uint64), steps, words.view(np.uint64)
        ).view(np.int64)
        variant_batch = pa.RecordBatch.from_pylist(variants, _VARIANT_SCHEMA)
        yield variant_batch.set_column(
            _VARIANT_SCHEMA.names.index("seed"),
            "seed",
            np.where(words == _MASKED_WORD, seeds, extended),
        )


def _generate_variants(context: dict) -> Iterator[dict]:
    """Yield a variant per non-core word, with nearer non-core words masked, then one with all of them masked.

    Stops early once no window has enough unmasked words to match.
    """
    words = list(context["words"])
    position = context["position"]
    min_matches = context["needed"]
    core = {entry["step"] + position: entry["word"] for entry in context["core"]}
    non_core = (
        index
        for index, word in enumerate(words)
        if word not in (_MASKED_WORD, core.get(index))
    )
    for index in sorted(non_core, key=lambda index: abs(index - position)):
        yield context | {
            "words": list(words),
            "lengthened": True,
            "step": index - position,
            "word": words[index],
        }
        words[index] = _MASKED_WORD
        unmasked = [index for index, word in enumerate(words) if word != _MASKED_WORD]
        if all(
            last - first >= context["width"]
            for first, last in zip(unmasked, unmasked[min_matches - 1 :])
        ):
            return
    yield context | {
        "words": words,
        "lengthened": False,
        "step": 0,
        "word": _MASKED_WORD,
    }
