"""Exact substring deduplication using super-k-mer partitioning.

A window's minimiser is the minimum hash of its short n-grams, so identical windows have the same minimiser
and adjacent windows usually do. Each run of windows with one minimiser is shuffled to that minimiser's
bucket as a single string, a *fragment*. Each word is therefore shuffled about three times, rather than once
per window containing it. Within a bucket, sorting the windows by their words finds the exact duplicates.

Each task emits a passage shared by many documents only once. A minimiser that is frequent across many
distinct contexts is *hot*: to avoid skew, its windows are spread over all buckets by their own hash.

The bucket count grows with the corpus. To bound the messages each task emits, fragments are routed through
a butterfly network, and each level drops the text of the duplicates it sees. Every level costs a shuffle,
so nodes are assigned several buckets before a level is added: one level handles 32 GB, and two handle 128 TB.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.llm import arrays
from tidewire.llm.exchange import ButterflyNetwork
from tidewire.llm.jobs import (
    Workspace,
    join_null_safe,
    map_batches,
    make_text_udf,
    unique_column_name,
    with_struct_fields,
)
from tidewire.llm.words import Words, ngram_hashes
from tidewire.plans.sizing import shuffle_tasks

_MINIMISER_WORDS = 4

# Input text size per bucket, and how much fragment data a task buffers before packing or sorting it.
_BUCKET_BYTES = 2**20
_GATHER_BYTES = 16 * 2**20
_SORT_BYTES = 5 * 2**20

# Messages smaller than about 4 KB are expensive to pack and compress poorly.
_MAX_FAN = _GATHER_BYTES // 4096

# A task holds one node's fragments in memory at a time, about three times the input text size of its buckets.
_NODE_BUCKETS = 8

# Hot minimisers are detected from a sample. They only affect bucket assignment, never the result.
_SAMPLE_FRACTION = 0.02
_MAX_CROWDED = 2**18

# A location identifies a run of windows in one text. ``variant`` distinguishes texts that share an id.
_PLACE = ("id", "variant", "start", "windows")
_PLACES = pa.schema([(name, pa.int64()) for name in _PLACE])
# Shuffle message schema. If ``words`` is set, ``places`` also holds each fragment's bucket and byte length.
_PARCELS = pa.schema(
    [("node", pa.int64()), ("places", pa.binary()), ("words", pa.binary())]
)
_LOADS = pa.schema([("route", pa.int64()), ("windows", pa.int64())])
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_RESULT = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("kept_text", pa.string()),
        ("removed", _SPANS),
    ]
)


def remove_repeated_passages(
    docs: DataFrame,
    width: int = 20,
    bucket_bytes: int = _BUCKET_BYTES,
    max_fan: int = _MAX_FAN,
    node_buckets: int = _NODE_BUCKETS,
) -> DataFrame:
    """Remove every word in a window of ``width`` words that duplicates an earlier window in the corpus.

    Earlier means a smaller ``doc_id``, or a smaller start within the same text. Adds ``n_words``,
    ``n_removed``, ``kept_text`` (the remaining words joined by single spaces) and ``removed`` (spans of
    word positions, end exclusive).

    Null and empty texts have no words and yield an empty ``kept_text``. Rows with the same id and text count
    as one document and get identical results. Null ids sort last, and different texts with the same id are
    ordered by CRC-32. Texts are never truncated, and empty input produces empty output.

    ``bucket_bytes`` is the input text size per bucket, ``max_fan`` the maximum fan-out of a node, and
    ``node_buckets`` the maximum number of buckets a node sorts. These affect performance, never the result.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    spark = docs.sparkSession
    doc_keys = _document_key_columns()
    texts = docs.select(*(key.alias(name) for name, key in doc_keys.items()), "text")
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(math.ceil(total_bytes / bucket_bytes), 2 * shuffle_tasks(spark))
    hot_minimisers = spark.sparkContext.broadcast(
        _find_hot_minimisers(texts, width, total_bytes / n_buckets)
    )

    network, per_node = _plan_shuffle_network(n_buckets, max_fan, node_buckets)

    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _emit_fragments(
            batches,
            width,
            hot_minimisers.value,
            network,
            TaskContext.get().partitionId(),
            per_node,
        )

    def shuffle_by_node(messages: DataFrame) -> DataFrame:
        return messages.repartition("node").sortWithinPartitions("node")

    messages = map_batches(texts, emit_messages, _PARCELS)
    for level in range(1, network.levels):
        messages = map_batches(
            shuffle_by_node(messages),
            partial(_forward_fragments, network=network, level=level),
            _PARCELS,
        )
    duplicates = map_batches(
        shuffle_by_node(messages), partial(_reduce_fragments, width=width), _PLACES
    )
    span = F.struct(
        "start", (F.col("start") + F.col("windows") + (width - 1)).alias("end")
    )
    spans_col = unique_column_name(docs, "repeats")
    spans = Workspace(spark, "passages").store(
        duplicates.groupBy(*doc_keys).agg(F.collect_set(span).alias(spans_col))
    )
    remove_spans_udf = make_text_udf(spark, _remove_spans, _RESULT)
    return with_struct_fields(
        join_null_safe(docs, spans, doc_keys),
        remove_spans_udf(F.col("text"), F.col(spans_col)),
    ).drop(spans_col)


def _plan_shuffle_network(
    n_buckets: int, max_fan: int, node_buckets: int
) -> tuple[ButterflyNetwork, int]:
    """Return the network with the fewest levels, then the smallest nodes, and its bucket count per final node."""
    levels = ButterflyNetwork.of(math.ceil(n_buckets / node_buckets), max_fan).levels
    network = ButterflyNetwork.of(min(n_buckets, max_fan**levels), max_fan)
    return network, math.ceil(n_buckets / network.nodes)


def _document_key_columns() -> dict[str, Column]:
    doc_id = F.col("doc_id").cast("bigint")
    text = F.coalesce("text", F.lit("")).cast("binary")
    # Enough texts may have a null id for CRC-32 alone to collide, so use a wider hash for them.
    wide_hash = F.shiftleft(F.crc32(text), 31) + F.xxhash64(text).bitwiseAND(2**31 - 1)
    return {
        "id": F.coalesce(doc_id, F.lit(2**63 - 1)),
        "variant": F.when(doc_id.isNull(), wide_hash).otherwise(F.crc32(text)),
    }


def _find_hot_minimisers(
    texts: DataFrame, width: int, bucket_bytes: float
) -> np.ndarray:
    """Return the minimisers whose distinct fragments alone would fill a large fraction of a bucket."""

    def emit_window_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for fragments in _batch_fragments(batches, width, np.empty(0, np.int64)):
            is_first = _is_first_occurrence(fragments["words"])
            yield fragments.select(_LOADS.names).filter(is_first)

    # Half a bucket's windows at about six bytes per word, with a floor so that a few fragments never count as hot.
    threshold = max(bucket_bytes / 12 * _SAMPLE_FRACTION, 8 * width)
    hot_routes = (
        map_batches(
            texts.sample(fraction=_SAMPLE_FRACTION, seed=0), emit_window_counts, _LOADS
        )
        .groupBy("route")
        .agg(F.sum("windows").alias("windows"))
        .where(F.col("windows") > threshold)
        .orderBy(F.desc("windows"))
        .limit(_MAX_CROWDED)
    )
    return np.sort(hot_routes.toArrow()["route"].to_numpy())


def _extract_fragments(
    chunk: pa.RecordBatch, width: int, hot_minimisers: np.ndarray
) -> pa.RecordBatch:
    """Return each fragment's location and words, and the ``route`` key that determines its bucket."""
    words = Words.of(chunk["text"])
    hashes = words.hashes()
    first_word, text_indices = words.windows(width)
    ngram_size = min(_MINIMISER_WORDS, width)
    routes = _sliding_min(
        ngram_hashes(hashes, range(ngram_size)).view(np.int64), width - ngram_size + 1
    )[first_word]
    hot_windows = arrays.find_sorted(hot_minimisers, routes)[0]
    routes[hot_windows] = _window_sums(hashes, first_word[hot_windows], width).view(
        np.int64
    )
    run_starts, window_counts = arrays.runs(arrays.changes(routes, text_indices))
    first_word = first_word[run_starts]
    text_indices = text_indices[run_starts]
    content, offsets = words.spaced()
    bounds = zip(
        offsets[first_word].tolist(),
        offsets[first_word + window_counts + width - 1].tolist(),
    )
    return pa.record_batch(
        {
            "id": chunk["id"].take(text_indices),
            "variant": chunk["variant"].take(text_indices),
            "start": first_word - words.offsets[text_indices],
            "windows": window_counts,
            "route": routes[run_starts],
            "words": pa.array(
                [content[start:end] for start, end in bounds], pa.large_binary()
            ),
        }
    )


def _batch_fragments(
    batches: Iterable[pa.RecordBatch], width: int, hot_minimisers: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the fragments of many texts per batch, sorted and deduplicated by location."""

    def flush() -> pa.RecordBatch:
        fragments = pa.concat_batches(buffer)
        buffer.clear()
        return fragments.take(_distinct_span_indices(_places(fragments)))

    buffer: list[pa.RecordBatch] = []
    for chunk in arrays.pieces(batches):
        buffer.append(_extract_fragments(chunk, width, hot_minimisers))
        if sum(fragments["words"].nbytes for fragments in buffer) >= _GATHER_BYTES:
            yield flush()
    if buffer:
        yield flush()


def _is_first_occurrence(words: pa.Array) -> np.ndarray:
    """Return a mask marking the first occurrence of each distinct fragment text."""
    codes = pc.dictionary_encode(words).indices.to_numpy()
    return np.unique(codes, return_index=True)[1][codes] == np.arange(len(codes))


def _emit_fragments(
    batches: Iterator[pa.RecordBatch],
    width: int,
    hot_minimisers: np.ndarray,
    network: ButterflyNetwork,
    partition_id: int = 0,
    per_node: int = 1,
) -> Iterator[pa.RecordBatch]:
    """Split texts into fragments and emit the first-level messages that route them to their buckets."""
    batch_ids = count(partition_id << 32)
    for fragments in _batch_fragments(batches, width, hot_minimisers):
        address = network.address_of(np.array([next(batch_ids)]))[0]
        buckets = network.address_of(fragments["route"].to_numpy(), per_node)
        yield from _pack_fragments(
            _places(fragments), fragments["words"], buckets, network, address, 0
        )
        # Otherwise Arrow's allocator would retain this batch's memory while allocating the next.
        del fragments
        pa.default_memory_pool().release_unused()


def _forward_fragments(
    batches: Iterator[pa.RecordBatch], network: ButterflyNetwork, level: int
) -> Iterator[pa.RecordBatch]:
    """Forward each node's input to the next level. A node receives about as much data as a final-level node.

    Each node's fragments are sorted first, so routing is deterministic across task retries.
    """
    for node_batches in arrays.groups(batches, "node"):
        messages = pa.Table.from_batches(node_batches)
        address, (duplicates, locations, words, buckets) = messages["node"][
            0
        ].as_py(), _unpack_fragments(messages)
        order = _distinct_span_indices(locations)
        locations = locations[:, order]
        words = words.take(order)
        buckets = buckets[order]
        yield _pack_repeats(duplicates, network, address, level)
        yield from _pack_fragments(locations, words, buckets, network, address, level)


def _pack_fragments(
    locations: np.ndarray,
    words: pa.Array,
    buckets: np.ndarray,
    network: ButterflyNetwork,
    address: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    """Pack fragments, presorted by location, into one message per destination node. Duplicates are sent without text.

    Duplicates share a destination, so nodes are processed in chunks to limit how much text is copied at a time.
    """
    metadata = np.vstack([locations, buckets, pc.binary_length(words).to_numpy()])
    nodes = network.step(address, level, buckets)
    is_duplicate = np.ones(len(words), bool)
    chunk_ids = arrays.mix(nodes.view(np.uint64)) % np.uint64(
        words.nbytes // arrays.PIECE_BYTES + 1
    )
    for chunk_id in np.unique(chunk_ids):
        rows = np.flatnonzero(chunk_ids == chunk_id)
        rows = rows[_is_first_occurrence(words.take(rows))]
        is_duplicate[rows] = False
        order, node_ranges = _group_by_node(nodes[rows])
        chunk_metadata, (data, offsets) = metadata[:, rows[order]], arrays.text_bytes(
            words.take(rows[order])
        )
        yield _parcels(
            (
                node,
                arrays.pack(chunk_metadata[:, start:end]),
                arrays.compress(data[offsets[start] : offsets[end]]),
            )
            for node, start, end in node_ranges
        )
    yield _pack_repeats(locations[:, is_duplicate], network, address, level)


def _pack_repeats(
    locations: np.ndarray, network: ButterflyNetwork, address: int, level: int
) -> pa.RecordBatch:
    """Pack the locations of known duplicates. Any bucket can take them, so they are partitioned by id."""
    order, node_ranges = _group_by_node(
        network.step(
            address, level, network.address_of(np.ascontiguousarray(locations[0]))
        )
    )
    return _parcels(
        (node, arrays.pack(locations[:, order[start:end]]), None)
        for node, start, end in node_ranges
    )


def _group_by_node(
    nodes: np.ndarray,
) -> tuple[np.ndarray, Iterable[tuple[int, int, int]]]:
    """Return the indices that sort rows by node, and each ``(node, start, end)`` range in that order."""
    order = np.argsort(nodes, kind="stable")
    starts, counts = arrays.runs(arrays.changes(nodes[order]))
    return order, zip(nodes[order[starts]], starts, starts + counts)


def _parcels(rows: Iterable[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(list(rows), pa.struct(_PARCELS)))


def _unpack_fragments(
    messages: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Return the locations of known duplicates, and each fragment's location, words and bucket."""
    duplicates = [np.empty((len(_PLACE), 0), np.int64)]
    metadata = [np.empty((len(_PLACE) + 2, 0), np.int64)]
    contents = []
    for packed_locations, packed_words in zip(
        messages["places"].to_pylist(), messages["words"].to_pylist()
    ):
        if packed_words is None:
            duplicates.append(arrays.unpack(packed_locations).reshape(len(_PLACE), -1))
        else:
            metadata.append(
                arrays.unpack(packed_locations).reshape(len(_PLACE) + 2, -1)
            )
            contents.append(arrays.decompress(packed_words))
    locations, (buckets, sizes) = np.split(np.hstack(metadata), [len(_PLACE)])
    return (
        np.hstack(duplicates),
        locations,
        _split_at_offsets(b"".join(contents), arrays.lengths_to_offsets(sizes)),
        buckets,
    )


def _split_at_offsets(content: bytes, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy array of the byte slices between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _reduce_fragments(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the locations of duplicate windows by bucketing each node's fragments and sorting one bucket at a time."""
    for node_batches in arrays.groups(batches, "node"):
        buffers = defaultdict(partial(_Bucket, width))
        for messages in (
            batch[rows]
            for batch in node_batches
            for rows in arrays.slice_by_bytes(batch["words"])
        ):
            known_duplicates, locations, words, buckets = _unpack_fragments(messages)
            bucket_masks = (
                (bucket_id, buckets == bucket_id) for bucket_id in np.unique(buckets)
            )
            new_duplicates = [
                buffers[bucket_id].add(locations[:, mask], words.filter(mask))
                for bucket_id, mask in bucket_masks
            ]
            yield _merge_adjacent_spans(np.hstack([known_duplicates, *new_duplicates]))
        while buffers:
            yield _merge_adjacent_spans(buffers.popitem()[1].repeats())


class _Bucket:
    """Buffer of fragments whose windows are sorted together. Above a size limit, fully duplicate fragments are dropped."""

    def __init__(self, width: int):
        self._width, self._limit = width, _SORT_BYTES
        self._places: list[np.ndarray] = []
        self._words: list[bytes] = []

    def add(self, locations: np.ndarray, words: pa.Array) -> np.ndarray:
        """Buffer fragments and return the locations of any duplicates found by compaction."""
        self._places.append(locations)
        self._words.append(arrays.text_bytes(words)[0].tobytes())
        if sum(map(len, self._words)) <= self._limit:
            return locations[:, :0]
        duplicates, self._places, self._words = _compact_fragments(
            np.hstack(self._places), b"".join(self._words), self._width
        )
        self._limit = max(self._limit, 2 * len(self._words[0]))
        return duplicates

    def repeats(self) -> np.ndarray:
        return _find_duplicate_windows(
            np.hstack(self._places), b"".join(self._words), self._width
        )[0]


def _find_duplicate_windows(
    locations: np.ndarray, content: bytes, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the location and fragment index of each window that duplicates an earlier one."""
    data = np.frombuffer(content, np.uint8)
    window_counts = locations[3]
    bounds = np.append(0, np.flatnonzero(data == ord(" ")) + 1)
    words = Words(
        data,
        bounds[:-1],
        bounds[1:] - 1,
        arrays.lengths_to_offsets(window_counts + width - 1),
    )
    first_word, fragment_indices = words.windows(width)

    # A window with a unique sum of word hashes cannot be a duplicate, so it skips the exact comparison.
    sums = _window_sums(words.hashes(), first_word, width)
    order = np.argsort(sums)
    counts = arrays.runs(arrays.changes(sums[order]))[1]
    candidates = order[np.repeat(counts > 1, counts)]
    first_word = first_word[candidates]
    fragment_indices = fragment_indices[candidates]
    candidate_fragments = np.unique(fragment_indices)
    word_ids = np.zeros(len(words.starts), np.int32)
    word_indices = arrays.concat_ranges(
        words.offsets[candidate_fragments], words.counts[candidate_fragments]
    )
    word_ids[word_indices] = pc.dictionary_encode(
        _split_at_offsets(content, bounds).take(word_indices)
    ).indices.to_numpy()
    window_keys = np.ascontiguousarray(
        sliding_window_view(word_ids, width)[first_word]
    ).view(f"V{word_ids.itemsize * width}")
    group_ids = np.unique(window_keys.ravel(), return_inverse=True)[1]

    window_locations = locations[:, fragment_indices]
    window_locations[2] += first_word - words.offsets[fragment_indices]
    window_locations[3] = 1
    order = np.lexsort((*window_locations[2::-1], group_ids))
    window_locations = window_locations[:, order]
    fragment_indices = fragment_indices[order]
    group_starts, counts = arrays.runs(arrays.changes(group_ids[order]))
    is_duplicate = (
        window_locations != window_locations[:, np.repeat(group_starts, counts)]
    ).any(0)
    return window_locations[:, is_duplicate], fragment_indices[is_duplicate]


def _compact_fragments(
    locations: np.ndarray, content: bytes, width: int
) -> tuple[np.ndarray, list[np.ndarray], list[bytes]]:
    """Return the duplicates found so far, and the distinct fragments that contain some window's first occurrence."""
    duplicates, fragment_indices = _find_duplicate_windows(locations, content, width)
    distinct = _distinct_span_indices(locations)
    keep_mask = np.zeros(locations.shape[1], bool)
    keep_mask[distinct] = (
        np.bincount(fragment_indices, minlength=len(keep_mask)) < locations[3]
    )[distinct]
    words = Words.of(pa.array([content], pa.large_binary()))
    return (
        duplicates,
        [locations[:, keep_mask]],
        [words.spaced(np.repeat(keep_mask, locations[3] + width - 1))[0]],
    )


def _merge_adjacent_spans(locations: np.ndarray) -> pa.RecordBatch:
    """Merge contiguous runs of windows within each text."""
    ids, variants, starts, window_counts = locations[:, np.lexsort(locations[2::-1])]
    is_run_start = arrays.changes(ids, variants)
    is_run_start[1:] |= starts[1:] != starts[:-1] + window_counts[:-1]
    run_starts = np.flatnonzero(is_run_start)
    return pa.record_batch(
        [
            ids[run_starts],
            variants[run_starts],
            starts[run_starts],
            arrays.segment_sums(window_counts, np.append(run_starts, len(ids))),
        ],
        schema=_PLACES,
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the words covered by ``spans`` from each text. Spans may overlap."""
    words = Words.of(texts)
    base_offsets = np.repeat(
        words.offsets[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    start_counts, end_counts = (
        np.bincount(
            base_offsets + spans.flatten().field(name).to_numpy(),
            minlength=len(words.starts) + 1,
        )
        for name in ("start", "end")
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    n_removed = arrays.segment_sums(is_removed, words.offsets)
    content, offsets = words.spaced(~is_removed)
    bounds = offsets[arrays.lengths_to_offsets(words.counts - n_removed)].tolist()
    kept_texts = pa.array(
        [content[start:end][:-1] for start, end in zip(bounds, bounds[1:])], pa.string()
    )

    text_indices = np.repeat(np.arange(len(texts)), words.counts)
    run_starts, lengths = arrays.runs(arrays.changes(is_removed, text_indices))
    run_starts, lengths = (
        run_starts[is_removed[run_starts]],
        lengths[is_removed[run_starts]],
    )
    starts = run_starts - words.offsets[text_indices[run_starts]]
    merged = pa.StructArray.from_arrays([starts, starts + lengths], ["start", "end"])
    merged = pa.ListArray.from_arrays(
        np.searchsorted(run_starts, words.offsets).astype(np.int32), merged
    )
    return pa.StructArray.from_arrays(
        [words.counts, n_removed, kept_texts, merged], fields=list(_RESULT)
    )


def _places(fragments: pa.RecordBatch) -> np.ndarray:
    return np.stack([fragments[name].to_numpy() for name in _PLACE])


def _distinct_span_indices(locations: np.ndarray) -> np.ndarray:
    """Return one index per distinct location, sorted by location."""
    order = np.lexsort(locations[::-1])
    return order[arrays.changes(*locations[:, order])]


def _window_sums(hashes: np.ndarray, first_word: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
    return prefix_sums[first_word + width] - prefix_sums[first_word]


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the sliding minimum over ``width`` values, doubling the window size on each pass."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
