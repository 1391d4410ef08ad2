"""Streaming view results are unaffected by out-of-order micro-batches, crashes and restarts."""

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    append_log_file,
    make_arrow_table,
    assert_matches_sql,
    to_multiset,
    crash_at_commit,
    make_df,
    read_parquet_rows,
    timetoken,
)
from tidewire.queries.index import sql_of
from tidewire.schemas import MESSAGE_LOG_SCHEMA, TABLE_SCHEMAS
from tidewire.sinks.table import BatchId
from tidewire.sources.logs import read_table, stream_log
from tidewire.streaming import dedupe, state, traffic
from tidewire.streaming.changes import DefinitionStore, MembershipStore

VIEWS = {
    "stream_deduplicate": (dedupe.DistinctMessages, "feed_messages"),
    "stream_reading_rollup": (dedupe.ReadingRollup, "feed_messages"),
    "stream_window_counts": (traffic.WindowCounts, "feed_messages"),
    "stream_publisher_floods": (traffic.PublisherFloods, "feed_messages"),
    "stream_publisher_sessions": (traffic.PublisherSessions, "feed_messages"),
    "stream_channel_silences": (traffic.ChannelSilences, "feed_messages"),
    "stream_latest_message": (state.LatestMessages, "feed_messages"),
    "stream_command_acks": (state.CommandAcks, "feed_messages"),
    "stream_connection_state": (state.ConnectionStates, "connection_events"),
}


def make_shuffled_stream(spark, data_dir, table_name, log_dir):
    rows = read_parquet_rows(data_dir, table_name)
    Random(0).shuffle(rows)
    for file_index in range(3):
        append_log_file(
            log_dir, make_arrow_table(TABLE_SCHEMAS[table_name], rows[file_index::3])
        )
    return stream_log(spark, str(log_dir), TABLE_SCHEMAS[table_name], files_per_batch=1)


@pytest.mark.parametrize("name", VIEWS)
def test_view_matches_sql_across_batches_and_restarts(
    spark, awkward_dir, tmp_path, name
):
    view_cls, table_name = VIEWS[name]
    stream_df = make_shuffled_stream(spark, awkward_dir, table_name, tmp_path / "log")
    # Views with two tables crash between the two commits of their second batch; the others after their last commit.
    with crash_at_commit(3, after_it=True):
        view_cls(spark, str(tmp_path / "view")).catch_up(stream_df)
    assert_matches_sql(
        view_cls(spark, str(tmp_path / "view")).catch_up(stream_df),
        sql_of(name),
        awkward_dir,
    )


def test_every_delivery_is_counted_or_recorded_as_late(spark, awkward_dir, tmp_path):
    feed_df = read_table(spark, awkward_dir, "feed_messages")
    view = traffic.WindowCounts(spark, str(tmp_path))
    view.apply(view.prepare(feed_df), BatchId("test", 0))
    late_count = view.too_late.read().count()
    assert (
        0
        < late_count
        == feed_df.count() - view.result().agg(F.sum("n_messages")).first()[0]
    )


def process_batches(view, *batches):
    for batch_number, rows in enumerate(batches):
        view.apply(
            view.prepare(make_df(view.spark, MESSAGE_LOG_SCHEMA, rows)),
            BatchId("test", batch_number),
        )
    return view.result()


def test_next_day_ack_matches_late_arriving_command(spark, tmp_path):
    midnight = timetoken("2025-03-10")

    def make_message(delivery_id, message_type, ticks):
        return {
            "delivery_id": delivery_id,
            "channel": "c",
            "timetoken": ticks,
            "payload": f'{{"type":"{message_type}","request_id":"r"}}',
        }

    batches = (
        [make_message(1, "ack", midnight + 9)],
        [make_message(2, "command", midnight - 1)],
        [make_message(3, "ack", midnight + 5)],
    )
    assert to_multiset(
        process_batches(state.CommandAcks(spark, str(tmp_path)), *batches)
    ) == to_multiset([(2, "c", "r", midnight - 1, 3, 6)])


def test_detects_flood_across_midnight_and_batches(spark, tmp_path):
    midnight = timetoken("2025-03-10")
    batches = (
        [{"publisher": "p", "timetoken": ticks, "payload": "é"}] * 10
        for ticks in (midnight, midnight - 1)
    )
    floods_df = process_batches(traffic.PublisherFloods(spark, str(tmp_path)), *batches)
    assert to_multiset(
        floods_df.select(
            F.unix_seconds("window_start") - midnight // 10**7,
            "n_messages",
            "payload_bytes",
        )
    ) == to_multiset((start, 20, 40) for start in (-45, -30, -15))


def test_detects_flood_spread_evenly_over_window(spark, tmp_path):
    start = timetoken("2025-03-10T12:00:45")
    messages = [
        {"publisher": "p", "timetoken": start + step * 15 * 10**7} for step in range(4)
    ] * 5
    floods_df = process_batches(
        traffic.PublisherFloods(spark, str(tmp_path)), messages[:-1], messages[-1:]
    )
    assert to_multiset(
        floods_df.select(F.unix_seconds("window_start"), "n_messages")
    ) == to_multiset([(start // 10**7, 20)])


def test_late_message_merges_sessions_and_splits_silence(spark, tmp_path):
    start = timetoken("2025-03-09T23:30:00")

    def make_messages_at(*minutes):
        return [
            {"publisher": "p", "channel": "c", "timetoken": start + minute * 60 * 10**7}
            for minute in minutes
        ]

    def to_minute_offsets(df, *columns):
        return df.withColumns(
            {name: (F.unix_seconds(name) - start // 10**7) / 60 for name in columns}
        )

    batches = (
        make_messages_at(-9000, 0),
        make_messages_at(50, 4000),
        make_messages_at(25),
    )
    view = traffic.PublisherSessions(spark, str(tmp_path / "sessions"))
    assert to_multiset(
        to_minute_offsets(process_batches(view, *batches), "started_at", "ended_at")
    ) == to_multiset(
        [("p", -9000, -9000, 1, 1), ("p", 0, 50, 3, 1), ("p", 4000, 4000, 1, 1)]
    )
    # The later batches do not affect the first session, so its partition is written only once.
    assert (
        sum(folder.endswith("2025-03-03") for folder in view.runs.manifest().folders)
        == 1
    )
    silences_df = process_batches(
        traffic.ChannelSilences(spark, str(tmp_path / "silences")), *batches
    )
    assert to_multiset(
        to_minute_offsets(silences_df, "silent_from", "resumed_at").drop("duration_us")
    ) == to_multiset([("c", -9000, 0), ("c", 0, 25), ("c", 25, 50), ("c", 50, 4000)])


@pytest.mark.parametrize(
    "name", ["stream_publisher_sessions", "stream_channel_silences"]
)
def test_late_message_rewrites_only_adjacent_sessions(spark, tmp_path, name):
    def make_messages_at(*minutes):
        timetokens = (
            timetoken("2025-03-10") + minute * 60 * 10**7 for minute in minutes
        )
        return [
            {"publisher": "p", "channel": "c", "timetoken": ticks}
            for ticks in timetokens
        ]

    # Seed 240 hourly sessions, then add late messages: before all, between two, just before one, and in two distant gaps.
    batches = [
        make_messages_at(*range(0, 240 * 60, 60)),
        make_messages_at(-500),
        make_messages_at(90),
        make_messages_at(178),
        make_messages_at(1000, 9000),
    ]
    view = VIEWS[name][0](spark, str(tmp_path / "view"))
    seen_files = set()
    for batch_number, rows in enumerate(batches):
        view.apply(
            view.prepare(make_df(spark, MESSAGE_LOG_SCHEMA, rows)),
            BatchId("test", batch_number),
        )
        new_files = set((tmp_path / "view").rglob("*.parquet")) - seen_files
        seen_files |= new_files
        # Each message writes its new session, plus a retraction and a replacement for up to two adjacent sessions.
        assert (
            0
            < sum(pq.read_metadata(path).num_rows for path in new_files)
            <= 5 * len(rows)
        )
    pq.write_table(
        make_arrow_table(MESSAGE_LOG_SCHEMA, sum(batches, [])),
        tmp_path / "feed_messages.parquet",
    )
    assert_matches_sql(view.result(), sql_of(name), str(tmp_path))


def test_definition_store_handles_out_of_order_and_duplicate_changes(
    spark, awkward_dir, tmp_path
):
    store = DefinitionStore(spark, str(tmp_path / "store"))
    store.follow(
        make_shuffled_stream(spark, awkward_dir, "config_changes", tmp_path / "log")
    ).awaitTermination()
    store.seed(read_table(spark, awkward_dir, "subscription_configs"))
    store.append(
        read_table(spark, awkward_dir, "config_changes").where("change_id % 2 = 0")
    )
    columns = ["config_id", "channels", "subscriber_key", "last_change_id"]
    expected_sql = (
        f"SELECT {', '.join(columns)} FROM ({sql_of('merge_config_changes')})"
    )
    assert_matches_sql(store.current().select(*columns), expected_sql, awkward_dir)


def test_membership_store_handles_out_of_order_and_duplicate_changes(
    spark, awkward_dir, tmp_path
):
    store = MembershipStore(spark, str(tmp_path / "store"))
    store.seed(read_table(spark, awkward_dir, "channel_groups"))
    store.follow(
        make_shuffled_stream(spark, awkward_dir, "group_changes", tmp_path / "log")
    ).awaitTermination()
    store.append(read_table(spark, awkward_dir, "group_changes"))
    assert_matches_sql(store.current(), sql_of("merge_group_changes"), awkward_dir)
