"""Serving many definitions does each piece of work once. All keys and payloads are made up for the tests."""

import os
from pathlib import Path

import pytest

from tests import plain_aes
from tests.support import (
    append_log_file,
    make_arrow_table,
    to_multiset,
    make_df,
    get_query_plan,
)
from tidewire.schemas import MESSAGE_LOG_SCHEMA, TABLE_SCHEMAS
from tidewire.sinks.files import HadoopDirectory
from tidewire.sources.logs import stream_log
from tidewire.streaming.fanout import SubscriptionRunner


@pytest.fixture
def write_plans(monkeypatch):
    """The physical plan of the latest write to each table, once the caches that it reads are filled."""
    plans = {}
    write_parquet = HadoopDirectory.write_parquet

    def noting(folder, prefix, rows, *arguments):
        written = write_parquet(folder, prefix, rows, *arguments)
        plans[Path(folder.path).name] = get_query_plan(rows).partition(
            "== Physical Plan =="
        )[2]
        return written

    monkeypatch.setattr(HadoopDirectory, "write_parquet", noting)
    return plans


def run_fanout(session, folder, definitions, *batches, decrypt=False):
    """Serve ``(config_id, reference_name, channels, cipher_key)`` with batches of ``(channel, timetoken, payload)``."""
    for number, batch in enumerate(batches):
        deliveries = [
            (1, channel, timetoken, None, payload, None, None)
            for channel, timetoken, payload in batch
        ]
        append_log_file(
            folder / "log", make_arrow_table(MESSAGE_LOG_SCHEMA, deliveries)
        )
        # A stream takes files in the order of their times, which could otherwise tie.
        os.utime(folder / "log" / f"part-{number}.parquet", (number + 1, number + 1))
    named = [
        dict(zip(("config_id", "reference_name", "channels", "cipher_key"), row))
        for row in definitions
    ]
    runner = SubscriptionRunner(session, str(folder / "out"))
    feed = stream_log(session, str(folder / "log"), files_per_batch=1)
    runner.start(
        make_df(session, TABLE_SCHEMAS["subscription_configs"], named),
        feed,
        decrypt=decrypt,
    ).awaitTermination()
    return runner


def test_lineage_needs_no_join_or_shuffle_of_its_own(
    any_session, tmp_path, write_plans
):
    channels = [f"channel{n}" for n in range(40)]
    definitions = [(1, "name", ",".join(channels), None)]
    runner = run_fanout(
        any_session,
        tmp_path,
        definitions,
        [(channel, 1, "text") for channel in channels],
    )
    above_the_cache = write_plans["lineage"].partition("InMemoryTableScan")[0]
    assert "Join" not in above_the_cache and "Exchange" not in above_the_cache
    assert (runner.lineage.read().count(), len(runner.lineage.read().inputFiles())) == (
        40,
        1,
    )


def test_shared_names_repeated_ids_and_nulls_are_counted_right(any_session, tmp_path):
    definitions = [
        *[(n, "shared", "a,b,a", None) for n in (1, 2)],
        *[(3, "twice", "a", None)] * 2,
        (None, "no-id", "a", None),
        (4, "blank", "", None),
        (5, "idle", "quiet", None),
        (6, "nothing", None, None),
    ]
    first = [
        *[("a", 5, "é")] * 3,
        ("b", 7, None),
        ("", 8, "x"),
        (None, 9, "x"),
        ("unlisted", 9, "x"),
    ]
    runner = run_fanout(
        any_session, tmp_path, definitions, first, [], [("a", 2, "late")]
    )
    assert to_multiset(runner.totals()) == to_multiset(
        [
            *[(n, "shared", 5, 2, 10, 2, 7) for n in (1, 2)],
            *[(3, "twice", 8, 1, 20, 2, 5)] * 2,
            (None, "no-id", 0, 0, 0, None, None),
            (4, "blank", 1, 1, 1, 8, 8),
            (5, "idle", 0, 0, 0, None, None),
            (6, "nothing", 0, 0, 0, None, None),
        ]
    )
    on_a = [(name, "a", 4, 2, 5) for name in ("shared", "twice", "no-id")]
    assert to_multiset(runner.lineage.read()) == to_multiset(
        [*on_a, ("shared", "b", 1, 7, 7), ("blank", "", 1, 8, 8)]
    )


def test_copies_of_a_message_are_not_shuffled_to_meet_their_keys(
    strained, tmp_path, write_plans
):
    definitions = [
        (1, "right", "a", "key"),
        (2, "wrong", "a", "other"),
        (3, "twice", "a", "key"),
        (3, "twice", None, None),
        (None, "no-id", "a", "key"),
    ]
    sealed = plain_aes.encrypt_payload(b"hello", "key", "GCM", bytes(12))
    batch = [*[("a", 1, sealed)] * 3, ("a", 2, None), (None, 3, sealed)]
    runner = run_fanout(strained, tmp_path, definitions, [], batch, decrypt=True)
    assert to_multiset(
        runner.records.read().select("config_id", "payload")
    ) == to_multiset(
        [(1, "hello"), (3, "hello"), (3, sealed)] * 3
        + [(1, None), (2, None), (3, None), (3, None)]
    )
    assert to_multiset(
        runner.quarantine.read().select("config_id", "error", "ciphertext")
    ) == to_multiset(
        [(2, "undecryptable", sealed), (None, "unknown_config", sealed)] * 3
        + [(None, "unknown_config", None)]
    )
    last_join = write_plans["records"].partition("SortMergeJoin")[2].splitlines()[0]
    assert (
        "channel" in last_join
        and "_row_salt" in last_join
        and "config_id" not in last_join
    )
