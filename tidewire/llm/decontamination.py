"""Benchmark decontamination using spaced-seed hashing. See ``seed_index`` for how seeds are defined.

A single scan hashes the corpus under every mask. When a seed passes the benchmark's Bloom filter, the
surrounding word hashes are extracted as an *excerpt*, so text is never shuffled. Excerpts are then joined
to the benchmark on seed. Each hit determines an alignment between a passage and an excerpt, along which
the two are compared word by word.

Words are lowercased and stripped of punctuation before comparison. In scripts written without spaces,
each character counts as a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.llm import arrays
from tidewire.llm.jobs import (
    Workspace,
    join_null_safe,
    let,
    map_batches,
    with_struct_fields,
)
from tidewire.llm.seed_index import SeedIndex, SeedProbe, index_benchmark
from tidewire.llm.words import Words
from tidewire.plans.joins import lookup_join
from tidewire.plans.sizing import fits_broadcast

_EXCERPTS_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("doc_id", "key", "first_word")),
        ("quoted", pa.list_(pa.int64())),
        ("hits", pa.list_(pa.struct([("seed", pa.int64()), ("at", pa.int32())]))),
    ]
)


def find_overlaps(docs: DataFrame, benchmark: DataFrame | SeedIndex) -> DataFrame:
    """Return one row per overlap between a document and a passage of an ``(item_id, text)`` table or its index.

    Each row has ``doc_id``, the overlap's ``start`` and ``end`` word offsets in the document, and the number
    of matching words, ``n_matched``. ``key`` is a hash of the document's ID and text. A ``passage`` shared by
    several items is reported once, with its minimum ``item_id`` and its ``n_items``; join it to the
    index's ``members`` to get all of them.

    Every item with at least one word is used, so filter out items too short to indicate contamination. Null
    and empty texts never match, long texts are not truncated, and null IDs are passed through. Rows with the
    same ID and text are reported once. If either table is empty, the result is empty.
    """
    index = (
        benchmark if isinstance(benchmark, SeedIndex) else index_benchmark(benchmark)
    )
    spark = docs.sparkSession
    workspace = Workspace(spark, "overlaps")
    broadcast_probe = spark.sparkContext.broadcast(index.probe)
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), _doc_join_key().alias("key"), "text"
    )
    excerpts_df = map_batches(
        texts_df,
        lambda batches: _extract_excerpts(batches, broadcast_probe.value),
        _EXCERPTS_SCHEMA,
    )
    excerpts_df = workspace.store(
        excerpts_df.withColumn("excerpt", F.xxhash64("key", "first_word"))
    )

    position = F.col("position")
    width = F.col("width")
    alignments_df = workspace.store(
        lookup_join(
            excerpts_df.select("excerpt", F.inline("hits")), index.postings, ["seed"]
        )
        .groupBy("excerpt", "passage", (F.col("at") - position).alias("shift"))
        .agg(F.min(position).alias("first_hit"), F.max(position).alias("last_hit"))
    )
    # Trim each passage to the windows that contain a hit, so long passages are not carried through the join.
    slice_start = F.greatest(F.col("first_hit") - width + 1, F.lit(0))
    candidates_df = lookup_join(alignments_df, index.passages, ["passage"]).withColumns(
        {
            "words": F.slice(
                "words", slice_start + 1, F.col("last_hit") + width - slice_start
            ),
            "shift": F.col("shift") + slice_start,
        }
    )
    spans_df = with_struct_fields(
        candidates_df.join(excerpts_df.drop("hits").distinct(), "excerpt"),
        _overlap_span(),
    )
    columns = (
        "doc_id",
        "key",
        "passage",
        "item_id",
        "n_items",
        "start",
        "end",
        "n_matched",
    )
    overlaps_df = workspace.store(
        spans_df.where("n_matched is not null").select(*columns)
    )
    workspace.discard(excerpts_df, alignments_df)
    return overlaps_df


def keep_maximal_overlaps(overlaps_df: DataFrame) -> DataFrame:
    """Drop ``find_overlaps`` rows contained in another overlap of the same document and ``item_id``."""
    window = Window.partitionBy("key", "item_id").orderBy(
        "start", *map(F.desc, ("end", "n_matched", "n_items"))
    )
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = overlaps_df.withColumn(
        "inside", (F.col("end") <= max_previous_end).eqNullSafe(True)
    )
    return flagged_df.where("not inside").drop("inside", "key", "passage")


def flag_contamination(docs: DataFrame, benchmark: DataFrame | SeedIndex) -> DataFrame:
    """Add a ``contaminated`` flag, the overlapping ``item_ids`` and the maximum ``n_matched`` to each row."""
    findings_df = (
        find_overlaps(docs, benchmark)
        .groupBy("doc_id", "key")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("n_matched").alias("n_matched"),
        )
    )
    return _join_findings(docs, findings_df, "left").withColumns(
        {
            "contaminated": F.col("n_matched").isNotNull(),
            "item_ids": F.coalesce("item_ids", F.array().cast("array<bigint>")),
            "n_matched": F.coalesce("n_matched", F.lit(0)),
        }
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame | SeedIndex) -> DataFrame:
    """Drop rows that overlap any benchmark item, leaving the rest unchanged."""
    return _join_findings(
        docs,
        find_overlaps(docs, benchmark).select("doc_id", "key").distinct(),
        "left_anti",
    )


def _doc_join_key() -> Column:
    return F.xxhash64(F.col("doc_id").cast("bigint"), "text")


def _join_findings(docs: DataFrame, findings_df: DataFrame, how: str) -> DataFrame:
    findings_df = (
        F.broadcast(findings_df) if fits_broadcast(findings_df) else findings_df
    )
    return join_null_safe(
        docs, findings_df, {"doc_id": F.col("doc_id"), "key": _doc_join_key()}, how
    )


def _extract_excerpts(
    batches: Iterator[pa.RecordBatch], probe: SeedProbe
) -> Iterator[pa.RecordBatch]:
    """Yield the word hashes within ``probe.reach`` of each run of hits, with the hits' offsets in that excerpt."""
    for batch in arrays.pieces(batches):
        words = Words.normalised(batch["text"])
        hashes = words.hashes()
        positions, seeds = probe.hits(hashes, words.offsets)
        order = np.argsort(positions)
        positions, seeds = positions[order], seeds[order]
        doc_indices = np.searchsorted(words.offsets, positions, "right") - 1
        run_starts, n_hits = arrays.runs(
            arrays.changes(doc_indices)
            | (np.diff(positions, prepend=0) > 2 * probe.reach)
        )
        doc_indices = doc_indices[run_starts]
        starts = np.maximum(
            positions[run_starts] - probe.reach, words.offsets[doc_indices]
        )
        lengths = (
            np.minimum(
                positions[run_starts + n_hits - 1] + probe.reach + 1,
                words.offsets[doc_indices + 1],
            )
            - starts
        )
        excerpt_hashes = hashes[arrays.concat_ranges(starts, lengths)].view(np.int64)
        hits = pa.StructArray.from_arrays(
            [seeds.view(np.int64), positions - np.repeat(starts, n_hits)],
            ["seed", "at"],
        )
        yield pa.record_batch(
            [
                batch["doc_id"].take(doc_indices),
                batch["key"].take(doc_indices),
                starts - words.offsets[doc_indices],
                pa.ListArray.from_arrays(
                    arrays.lengths_to_offsets(lengths), excerpt_hashes
                ),
                pa.ListArray.from_arrays(arrays.lengths_to_offsets(n_hits), hits),
            ],
            schema=_EXCERPTS_SCHEMA,
        )


def _overlap_span() -> Column:
    """Return the span of the windows in which enough ``words`` match ``quoted`` at offset ``shift``, or nulls."""
    shift = F.col("shift")
    min_matches = F.col("needed")
    matches = F.transform(
        "words", lambda word, i: F.when(word == F.get("quoted", shift + i), shift + i)
    )

    def compute_span(positions: Column) -> Column:
        def index_if_window_start(position: Column, i: Column) -> Column:
            return F.when(
                F.get(positions, i + min_matches - 1) - position < F.col("width"), i
            )

        def merge_windows(window_starts: Column) -> Column:
            first = F.array_min(window_starts)
            last = F.array_max(window_starts) + min_matches - 1
            return F.struct(
                (F.col("first_word") + positions[first]).alias("start"),
                (F.col("first_word") + positions[last] + 1).alias("end"),
                (last - first + 1).cast("bigint").alias("n_matched"),
            )

        return let(F.transform(positions, index_if_window_start), merge_windows)

    return let(F.array_compact(matches), compute_span)
