import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    assert_matches_sql,
    documents,
    generate_words,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.support import with_conflicting_columns, words
from tidewire.llm import arrays, queries, substrings
from tidewire.llm.exchange import ButterflyNetwork
from tidewire.llm.substrings import remove_repeated_passages
from tidewire.plans.sizing import shuffle_tasks


def find_repeated_windows(rows, width):
    """Map each distinct (id, text) pair to the start offsets of its word windows that occurred earlier."""
    seen, repeats = set(), {}
    sorted_rows = sorted(
        {row[:2] for row in rows},
        key=lambda r: (r[0] is None, r[0], zlib.crc32((r[1] or "").encode())),
    )
    for row in sorted_rows:
        row_words, repeats[row] = words(row[1]), set()
        for start in range(len(row_words) - width + 1):
            if (window := tuple(row_words[start : start + width])) in seen:
                repeats[row].add(start)
            seen.add(window)
    return repeats


def assert_matches_reference(docs_df, rows, width, **network_options):
    repeats = find_repeated_windows(rows, width)
    actual = remove_repeated_passages(docs_df, width, **network_options).collect()
    assert len(actual) == len(rows)
    for row in actual:
        removed = {
            start + offset
            for start in repeats[row.doc_id, row.text]
            for offset in range(width)
        }
        assert row.kept_text == " ".join(
            word for index, word in enumerate(words(row.text)) if index not in removed
        )
        assert (row.n_words, row.n_removed) == (len(words(row.text)), len(removed))
        assert [
            index for span in row.removed for index in range(span.start, span.end)
        ] == sorted(removed)


def make_overlapping_rows():
    rng = random.Random(0)
    passage = generate_words(70, 0)
    texts = [
        rng.choice([" ", "\n", " \t "]).join(
            generate_words(rng.randrange(30), seed, 4)
            + passage[rng.randrange(40) : rng.randrange(30, 70)] * (seed % 3)
        )
        for seed in range(150)
    ]
    texts += [
        "a " * 90,
        " ".join(passage).upper(),
        generate_text(400, 1, 2),
        generate_text(400, 1, 2),
    ]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize("width", [1, 6, 20])
def test_matches_reference_implementation(spark, width):
    assert_matches_reference(
        documents(spark, make_overlapping_rows()), make_overlapping_rows(), width
    )


@pytest.mark.parametrize(("node_buckets", "levels"), [(1, 3), (2, 2), (8, 1)])
def test_matches_reference_for_any_number_of_shuffle_levels(
    spark, node_buckets, levels
):
    assert (
        substrings._plan_shuffle_network(2 * shuffle_tasks(spark), 3, node_buckets)[
            0
        ].levels
        == levels
    )
    rows = (
        make_overlapping_rows()
        + make_overlapping_rows()[:40]
        + [(1001, None), (1002, ""), (None, generate_text(400, 1, 2))]
    )
    assert_matches_reference(
        documents(spark, rows), rows, 20, max_fan=3, node_buckets=node_buckets
    )


@pytest.mark.parametrize(
    ("gigabytes", "levels", "per_node"),
    [(1, 1, 1), (5, 1, 2), (32, 1, 8), (33, 2, 1), (10**5, 2, 7)],
)
def test_planner_increases_buckets_per_node_before_adding_level(
    gigabytes, levels, per_node
):
    network, actual_per_node = substrings._plan_shuffle_network(
        1024 * gigabytes, substrings._MAX_FAN, substrings._NODE_BUCKETS
    )
    assert (network.levels, actual_per_node) == (levels, per_node)
    assert (
        network.fan <= substrings._MAX_FAN
        and network.nodes * per_node >= 1024 * gigabytes
    )


def group_messages_by_level(messages, network):
    """Return the messages received at each level of the shuffle network, sorted by node."""
    messages_by_level = [pa.Table.from_batches(messages).sort_by("node")]
    for level in range(1, network.levels):
        forwarded = substrings._forward_fragments(
            messages_by_level[-1].to_batches(50), network, level
        )
        messages_by_level.append(pa.Table.from_batches(forwarded).sort_by("node"))
    return messages_by_level


@pytest.mark.parametrize(
    "network",
    [ButterflyNetwork(3, 1), ButterflyNetwork(2, 4), ButterflyNetwork(465, 3)],
)
@pytest.mark.parametrize("crowded_share", [0, 2])
@pytest.mark.parametrize("per_node", [1, 5])
def test_small_buffers_and_hot_minimisers_do_not_affect_results(
    monkeypatch, per_node, crowded_share, network
):
    monkeypatch.setattr(substrings, "_GATHER_BYTES", 3000)
    monkeypatch.setattr(substrings, "_SORT_BYTES", 3000)
    monkeypatch.setattr(arrays, "PIECE_BYTES", 1000)
    rows = make_overlapping_rows()
    ids, texts = zip(*rows)
    batch = pa.record_batch({"id": ids, "variant": [0] * len(rows), "text": texts})
    routes = np.unique(
        substrings._extract_fragments(batch, 20, np.empty(0, np.int64))[
            "route"
        ].to_numpy()
    )
    hot_minimisers = routes[::crowded_share] if crowded_share else routes[:0]
    batches = (batch.slice(start, 7) for start in range(0, len(rows), 7))
    messages = substrings._emit_fragments(
        batches, 20, hot_minimisers, network, per_node=per_node
    )
    actual = {row: set() for row in rows}
    for locations in substrings._reduce_fragments(
        group_messages_by_level(messages, network)[-1].to_batches(50), 20
    ):
        for location in locations.to_pylist():
            actual[location["id"], dict(rows)[location["id"]]].update(
                range(location["start"], location["start"] + location["windows"])
            )
    assert actual == find_repeated_windows(rows, 20)


def test_shuffled_text_is_about_three_times_input_size():
    batch = pa.record_batch(
        {"id": [0], "variant": [0], "text": [generate_text(20_000, 0)]}
    )
    messages = pa.Table.from_batches(
        substrings._emit_fragments(
            [batch], 20, np.empty(0, np.int64), ButterflyNetwork.of(8)
        )
    )
    assert (
        sum(
            len(arrays.decompress(compressed))
            for compressed in messages["words"].to_pylist()
        )
        < 3.3 * batch["text"].nbytes
    )


def test_message_count_is_bounded_by_fan_out_with_100_million_buckets():
    network = ButterflyNetwork.of(10**8, substrings._MAX_FAN)
    batch = pa.record_batch(
        {"id": [0], "variant": [0], "text": [generate_text(60_000, 0)]}
    )
    assert (
        len(substrings._extract_fragments(batch, 20, np.empty(0, np.int64)))
        > 10 * network.fan
    )
    assert (
        sum(
            map(
                len,
                substrings._emit_fragments([batch], 20, np.empty(0, np.int64), network),
            )
        )
        <= network.fan
    )


def test_passage_shared_by_all_tasks_is_deduplicated_per_level_in_any_order():
    network = ButterflyNetwork(4, 3)
    columns = {"variant": [0], "text": [generate_text(20, 0)]}
    emitted = [
        message
        for task in range(300)
        for message in substrings._emit_fragments(
            [pa.record_batch({"id": [task], **columns})],
            20,
            np.empty(0, int),
            network,
            task,
        )
    ]
    messages_by_level = group_messages_by_level(emitted, network)
    assert [len(messages["words"].drop_null()) for messages in messages_by_level] == [
        300,
        16,
        4,
    ]
    assert (
        group_messages_by_level(emitted[::-1], network)[-1].drop_null()
        == messages_by_level[-1].drop_null()
    )
    repeats = pa.Table.from_batches(
        substrings._reduce_fragments(messages_by_level[-1].to_batches(), 20)
    )
    assert sorted(repeats["id"].to_pylist()) == list(range(1, 300))


def test_detects_hot_minimisers_for_line_shared_by_all_documents(spark):
    texts = [
        f"{generate_text(20, seed)} {generate_text(12, -1)} {generate_text(20, 9000 + seed)}"
        for seed in range(1, 3000)
    ]
    docs_df = documents(spark, texts).selectExpr(
        "doc_id as id", "0L as variant", "text"
    )
    assert 0 < len(substrings._find_hot_minimisers(docs_df, 20, 50_000)) <= 9


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = make_edge_case_rows() + [
        (None, generate_text(80, 1), "en", "web"),
        (6, generate_text(61, 4), "en", "web"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert_matches_reference(docs_df, rows, 20)
    assert remove_repeated_passages(docs_df.limit(0)).count() == 0


def test_query_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.repeated_passages(spark, data_dir), queries.KEPT_WORDS_SQL, data_dir
    )


def test_distinguishes_null_id_texts_with_colliding_checksums(spark):
    texts = [f"{word} {generate_text(30, 1)}" for word in ("plumless", "buckeroo")]
    assert len({zlib.crc32(text.encode()) for text in texts}) == 1
    deduplicated_df = remove_repeated_passages(
        documents(spark, [(None, text) for text in texts])
    )
    assert sorted(row.n_removed for row in deduplicated_df.collect()) == [0, 30]


def test_batching_and_compaction_deduplicate_identical_rows():
    def collect_fragments(copies):
        batch = pa.record_batch(
            {
                "id": [7] * copies,
                "variant": [0] * copies,
                "text": [generate_text(60, 1)] * copies,
            }
        )
        return pa.concat_batches(
            substrings._batch_fragments([batch], 20, np.empty(0, np.int64))
        )

    fragments = collect_fragments(1)
    assert collect_fragments(500) == fragments
    locations = substrings._places(fragments)
    word_bytes = b"".join(fragments["words"].to_pylist())
    repeats, (compacted_locations,), (compacted_words,) = substrings._compact_fragments(
        np.tile(locations, 50), word_bytes * 50, 20
    )
    assert (
        repeats.size == 0
        and np.array_equal(compacted_locations, locations)
        and compacted_words == word_bytes
    )
