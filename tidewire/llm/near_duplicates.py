"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are linked up front, and only the one with the lowest id continues.
2. Each document is indexed by its signature tokens, one per (coordinate, value) pair. Two documents with
   enough collisions must share a token in their *prefixes*, the few rarest tokens of each.
3. Prefix posting lists with the same smallest document, the *pivot*, form a *neighbourhood*. One task
   processes its texts: it counts collisions, verifies candidates on the full shingle sets, and emits one
   edge per merged document. Candidate pairs are never materialised as rows.
4. A neighbourhood too large for one task is split into overlapping blocks that all contain the pivot,
   so a cluster of near duplicates still forms one connected component.
5. If multiple components remain, an exact bound prunes texts that cannot match: a pair's overlap is at most
   the number of shingles either has left, starting from their rarest shared shingle. This prunes all pages
   that share only a template. The rest are compared block by block using stored sets and signatures.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.llm import arrays
from tidewire.llm.jobs import Workspace, join_null_safe, map_batches
from tidewire.llm.minhash import ShingleSets, SimilarityConfig, cluster_block
from tidewire.plans.graphs import connected_components
from tidewire.plans.joins import lookup_join

# Approximate block size in shingles, counting a fixed overhead for each document's signature and row.
_BLOCK_SHINGLES = 500_000
_DOCUMENT_SHINGLES = 500
# Blocks of a split neighbourhood don't have to find every edge, so they are smaller by this factor.
_FINER = 4

# Composite key of a text. The variant distinguishes texts with the same id, and is 0 when all ids are unique.
_TEXT = ("doc_id", "variant")
_FINGERPRINT = ("fingerprint_a", "fingerprint_b")
_HASHES = pa.list_(pa.int64())
_SKETCHES = pa.schema(
    [
        *((name, pa.int64()) for name in (*_TEXT, "n_shingles", *_FINGERPRINT)),
        ("tokens", _HASHES),
    ]
)
_SETS = pa.schema(
    [
        *((name, pa.int64()) for name in (*_TEXT, "label")),
        ("shingles", _HASHES),
        ("tokens", _HASHES),
    ]
)
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = _BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the lowest id in the row's connected component, and ``kept`` is whether the row
    has that id. Matching is case-insensitive for ASCII letters, and clustering is transitive.

    Texts that are null or have no words match nothing. Rows with a null id also match nothing and are
    kept. Rows that share an id are treated as one document with the matches of all its texts. Texts are
    never truncated before shingling. Empty input produces an empty result.
    """
    workspace = Workspace(docs.sparkSession, "near-duplicates")
    has_duplicate_ids = _has_duplicate_ids(docs.where(F.col("doc_id").isNotNull()))
    variant = F.xxhash64("text") if has_duplicate_ids else F.lit(0).cast("bigint")
    texts = docs.select(
        F.col("doc_id").cast("bigint"), variant.alias("variant"), "text"
    )
    sketches = workspace.store(
        map_batches(texts, partial(_compute_sketches, similarity=similarity), _SKETCHES)
    )
    doc_stats = workspace.store(sketches.drop("tokens"))
    is_matchable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    passthrough_aggs = (
        F.any_value("n_shingles").alias("size"),
        F.any_value("tokens").alias("tokens"),
    )
    distinct_sketches = workspace.store(
        sketches.where(is_matchable)
        .groupBy(*_FINGERPRINT)
        .agg(
            F.min(F.struct(*_TEXT)).alias("first"),
            F.count("*").alias("copies"),
            *passthrough_aggs,
        )
    )
    workspace.discard(sketches)
    canonical_ids = distinct_sketches.where("copies > 1").select(
        *_FINGERPRINT, F.col("first.doc_id").alias("first")
    )
    exact_duplicates = lookup_join(
        doc_stats.where(is_matchable), canonical_ids, _FINGERPRINT
    ).where("doc_id != first")
    members = _build_neighbourhoods(
        distinct_sketches, similarity, block_shingles, workspace
    )
    # Block sizes assume one row per text, so drop any duplicate rows.
    texts = texts.distinct() if has_duplicate_ids else texts

    def find_edges(cells: DataFrame, contents: DataFrame) -> DataFrame:
        cell_rows = lookup_join(contents, workspace.store(cells), _TEXT).drop(*_TEXT)
        cell_rows = cell_rows.repartition("cell").sortWithinPartitions("cell")
        return map_batches(
            cell_rows, partial(_cluster_cells, similarity=similarity), _LINKS
        )

    edges = workspace.store(
        find_edges(_build_intra_block_cells(members), texts).union(
            exact_duplicates.select("doc_id", "first")
        )
    )
    workspace.discard(distinct_sketches)
    components = connected_components(edges)
    if not (
        unresolved := _find_unresolved_members(
            members.where("blocks > 1"), components, workspace
        )
    ).isEmpty():
        labelled = lookup_join(texts, unresolved, _TEXT).select(*_TEXT, "label", "text")
        shingle_sets = workspace.store(
            map_batches(
                labelled, partial(_with_shingle_sets, similarity=similarity), _SETS
            )
        )
        cells = _build_cross_block_cells(
            _build_candidate_neighbourhoods(shingle_sets, similarity, workspace),
            block_shingles,
            workspace,
        )
        if not cells.isEmpty():
            new_edges = workspace.store(find_edges(cells, shingle_sets.drop("label")))
            components = (
                components
                if new_edges.isEmpty()
                else connected_components(new_edges.union(components))
            )
        workspace.discard(shingle_sets)

    component_id = F.coalesce("component", "doc_id")
    return doc_stats.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, unchanged.

    Rows with the same id and text are deduplicated deterministically, using a row hash as the tiebreaker.
    """
    clusters = find_near_duplicates(docs, similarity)
    if _has_duplicate_ids(clusters):
        keyed_rows = docs.select(
            "doc_id", F.sha2("text", 256).alias("digest"), F.struct("*").alias("row")
        )
        canonical_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        docs = keyed_rows.groupBy("doc_id", "digest").agg(canonical_row).select("row.*")
    return join_null_safe(
        docs,
        clusters.where("not kept").select("doc_id"),
        {"doc_id": F.col("doc_id")},
        "left_anti",
    )


def _has_duplicate_ids(df: DataFrame) -> bool:
    """Check for duplicate ids. Ids are usually unique, which avoids shuffling the texts to deduplicate rows."""
    return not df.groupBy("doc_id").count().where("count > 1").isEmpty()


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.pieces(batches):
        shingle_sets = ShingleSets.of(chunk["text"], similarity.shingle_words)
        key_columns = (chunk[name] for name in _TEXT)
        yield pa.record_batch(
            [
                *key_columns,
                shingle_sets.sizes,
                *shingle_sets.fingerprints(),
                _compute_signature_tokens(shingle_sets, similarity),
            ],
            schema=_SKETCHES,
        )


def _with_shingle_sets(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Replace the ``text`` column with ``shingles`` and ``tokens``."""
    for chunk in arrays.pieces(batches):
        shingle_sets = ShingleSets.of(chunk["text"], similarity.shingle_words)
        shingles = pa.ListArray.from_arrays(
            shingle_sets.offsets, shingle_sets.hashes.view(np.int64)
        )
        batch = chunk.drop_columns("text").append_column("shingles", shingles)
        yield batch.append_column(
            "tokens", _compute_signature_tokens(shingle_sets, similarity)
        )


def _compute_signature_tokens(
    shingle_sets: ShingleSets, similarity: SimilarityConfig
) -> pa.ListArray:
    offsets = np.arange(len(shingle_sets.offsets)) * similarity.coordinates
    return pa.ListArray.from_arrays(
        offsets, shingle_sets.signatures(similarity.coordinates).ravel()
    )


def _text_key() -> Column:
    return F.col("doc_id").bitwiseXOR(F.col("variant"))


def _doc_weight() -> Column:
    return (F.col("size") + _DOCUMENT_SHINGLES).alias("weight")


def _build_neighbourhoods(
    distinct_sketches: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
    workspace: Workspace,
) -> DataFrame:
    """Return ``(pivot, doc_id, variant, weight, blocks)`` for the members of each neighbourhood, keyed by pivot.

    Aggregates are materialised before being joined back so that Spark can split a hot token's skewed partition.
    """
    postings = distinct_sketches.select(
        "first.*", _doc_weight(), F.explode("tokens").alias("token")
    )
    shared_tokens = workspace.store(
        postings.groupBy("token").count().where("count > 1")
    )
    # Tokens unique to one document are the rarest: they count towards its prefix but produce no candidates.
    shared_prefix_length = F.size("rarest") - (similarity.min_collisions - 1)
    prefixes = workspace.store(
        postings.join(shared_tokens, "token")
        .groupBy(*_TEXT, "weight")
        .agg(F.sort_array(F.collect_list(F.struct("count", "token"))).alias("rarest"))
        .where(shared_prefix_length > 0)
        .select(
            *_TEXT,
            "weight",
            F.explode(F.slice(F.col("rarest.token"), 1, shared_prefix_length)).alias(
                "token"
            ),
        )
    )
    pivot = F.min(F.struct("weight", _text_key().alias("name")))["name"].alias("pivot")
    pivots = workspace.store(
        prefixes.groupBy("token")
        .agg(pivot, F.count("*").alias("count"))
        .where("count > 1")
    )
    members = workspace.store(
        prefixes.join(pivots, "token").select("pivot", *_TEXT, "weight").distinct()
    )
    load_factor = F.sum("weight") / block_shingles
    block_counts = (
        F.when(load_factor > 1, F.ceil(load_factor * _FINER))
        .otherwise(1)
        .alias("blocks")
    )
    block_counts = workspace.store(members.groupBy("pivot").agg(block_counts))
    workspace.discard(shared_tokens, prefixes, pivots)
    return members.join(block_counts, "pivot")


def _assign_block(n_blocks_col: str, salt: Column | int = 0) -> Column:
    return F.pmod(F.xxhash64("pivot", *_TEXT, F.lit(salt)), n_blocks_col)


def _build_intra_block_cells(members: DataFrame) -> DataFrame:
    """Assign members to cells (comparison groups), with one cell per block.

    A split neighbourhood is hash-partitioned twice with different salts. Its pivot is replicated to every
    block of the first partitioning.
    """
    salt = F.explode(F.sequence(F.lit(0), (F.col("blocks") > 1).cast("int")))
    should_replicate = (_text_key() == F.col("pivot")) & (F.col("deal") == 0)
    hashed_block = F.array(_assign_block("blocks", F.col("deal")))
    block_ids = F.when(
        should_replicate, F.sequence(F.lit(0), F.col("blocks") - 1)
    ).otherwise(hashed_block)
    assignments = members.withColumn("deal", salt).withColumn(
        "block", F.explode(block_ids)
    )
    return assignments.select(
        F.xxhash64("pivot", "deal", "block").alias("cell"),
        *_TEXT,
        F.col("doc_id").alias("label"),
    )


def _find_unresolved_members(
    split_members: DataFrame, components: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the texts of split neighbourhoods that span multiple components, with their component as ``label``."""
    labelled = workspace.store(
        split_members.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        ).select("pivot", *_TEXT, F.coalesce("component", "doc_id").alias("label"))
    )
    if labelled.isEmpty():
        return labelled.drop("pivot")
    unresolved_pivots = (
        labelled.groupBy("pivot")
        .agg(_has_multiple_labels())
        .where("several")
        .select("pivot")
    )
    return workspace.store(
        lookup_join(labelled, unresolved_pivots, ["pivot"], "left_semi")
        .drop("pivot")
        .distinct()
    )


def _has_multiple_labels() -> Column:
    return (F.min("label") < F.max("label")).alias("several")


def _build_candidate_neighbourhoods(
    shingle_sets: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Build neighbourhoods, as ``(pivot, doc_id, variant, weight, label)``, that cover every cross-label match.

    Shingles that occur under multiple labels are ordered globally, rarest first. The number of shingles each
    text has ``left``, starting from a pair's first shared shingle, is an upper bound on the pair's overlap.
    At that shingle, the smaller text of a matching pair therefore has enough left to match a text of its own
    size, and both have enough to match the smallest text that meets this condition.
    """
    size, n_remaining = F.col("size"), F.col("left")
    postings = shingle_sets.select(
        *_TEXT,
        "label",
        F.size("shingles").cast("bigint").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shared_shingles = postings.groupBy("shingle").agg(
        F.count("*").alias("count"), _has_multiple_labels()
    )
    shared_shingles = workspace.store(shared_shingles.where("several").drop("several"))
    prefixes = workspace.store(
        lookup_join(postings, shared_shingles, ["shingle"])
        .groupBy(*_TEXT, "label", size)
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "shingle")), asc=False).alias(
                "commonest"
            )
        )
        .select(
            *_TEXT,
            "label",
            size,
            F.posexplode("commonest.shingle").alias("left", "shingle"),
        )
        .withColumn("left", n_remaining.cast("bigint") + 1)
        .where(similarity.links(n_remaining, size, n_remaining))
    )
    smallest_text = F.min(F.struct(size, _text_key().alias("name"))).alias("smallest")
    pivots = workspace.store(
        prefixes.where(similarity.links(n_remaining, size, size))
        .groupBy("shingle")
        .agg(smallest_text)
    )
    members = workspace.store(
        lookup_join(prefixes, pivots, ["shingle"])
        .where(similarity.links(n_remaining, size, F.col("smallest.size")))
        .select(F.col("smallest.name").alias("pivot"), *_TEXT, _doc_weight(), "label")
        .distinct()
    )
    workspace.discard(shared_shingles, prefixes, pivots)
    return members


def _build_cross_block_cells(
    labelled: DataFrame, block_shingles: int, workspace: Workspace
) -> DataFrame:
    """Build cells that cover every pair in a neighbourhood, except pairs within its largest component.

    Members outside that component go in the outer blocks, which are numbered first. Each cell pairs two blocks,
    at least one of them outer. The cost scales with the number of outer members times the neighbourhood size.
    """
    weight = F.col("weight")
    largest_component = F.max(F.struct("weight", "label"))
    block_layout = workspace.store(
        labelled.groupBy("pivot", "label")
        .agg(F.sum(weight).alias("weight"))
        .groupBy("pivot")
        .agg(
            largest_component["label"].alias("largest"),
            F.ceil((F.sum(weight) - F.max(weight)) / block_shingles).alias("outer"),
            F.ceil(F.max(weight) / block_shingles).alias("inner"),
        )
        .where("outer > 0")
    )
    in_largest = F.col("label") == F.col("largest")
    n_outer_blocks = F.col("outer")
    block_id = F.when(in_largest, n_outer_blocks + _assign_block("inner")).otherwise(
        _assign_block("outer")
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_largest, n_outer_blocks).otherwise(n_outer_blocks + F.col("inner"))
        - 1,
    )
    return (
        labelled.join(block_layout, "pivot")
        .select(
            "pivot",
            *_TEXT,
            "label",
            block_id.alias("block"),
            F.explode(paired_blocks).alias("partner"),
        )
        .where("block != partner")
        .select(
            F.xxhash64(
                "pivot", F.least("block", "partner"), F.greatest("block", "partner")
            ).alias("cell"),
            *_TEXT,
            "label",
        )
    )


def _cluster_cells(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Cluster each cell's texts or shingle sets. Small cells are batched together, which can only add true matches."""

    def compute_edges(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        combined = [pa.concat_batches(buffer)]
        table = pa.Table.from_batches(
            _with_shingle_sets(combined, similarity)
            if "text" in buffer[0].schema.names
            else combined
        )
        old_labels = table["label"].to_numpy()
        new_labels = cluster_block(
            table["shingles"].combine_chunks(),
            table["tokens"].combine_chunks(),
            old_labels,
            similarity,
        )
        return pa.record_batch(
            [
                old_labels[old_labels != new_labels],
                new_labels[old_labels != new_labels],
            ],
            schema=_LINKS,
        )

    buffer, buffered_bytes = [], 0
    for cell in arrays.groups(batches, "cell"):
        for batch in cell:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
        if buffered_bytes >= arrays.PIECE_BYTES:
            yield compute_edges(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield compute_edges(buffer)
