"""Tests for channel lists, filters and routing on batch and streaming DataFrames."""

import pytest

from tests.support import (
    append_log_file,
    make_arrow_table,
    to_multiset,
    make_df,
    get_query_plan,
    read_parquet_rows,
)
from tidewire.operators import routing
from tidewire.operators.envelope import with_event_time
from tidewire.options import split_channels
from tidewire.queries.index import QUERIES
from tidewire.schemas import MESSAGE_LOG_SCHEMA
from tidewire.sources.logs import read_table, stream_log

CHANNEL_LIST_CASES = {
    "a,b,a": {"a", "b"},
    "a, b": {"a", " b"},
    "a,,b": {"a", "", "b"},
    "a,b,,": {"a", "b"},
    ",a": {"", "a"},
    "A,a": {"A", "a"},
    "a,\n": {"a", "\n"},
    "": {""},
    ",": set(),
}


def test_channel_list_splitting_matches_in_spark_and_python(spark):
    definitions_df = make_df(
        spark,
        "text string, channels string",
        [(text, text) for text in [*CHANNEL_LIST_CASES, None]],
    )
    assert to_multiset(routing.expand_channels(definitions_df)) == to_multiset(
        [
            (text, name)
            for text in CHANNEL_LIST_CASES
            for name in CHANNEL_LIST_CASES[text]
        ]
    )
    assert {
        text: set(split_channels(text)) for text in CHANNEL_LIST_CASES
    } == CHANNEL_LIST_CASES


def test_expand_channels_optionally_trims_names(spark):
    expanded_df = routing.expand_channels(
        make_df(spark, "channels string", [(" a , b c,a , ",)]), trim=True
    )
    assert to_multiset(expanded_df) == to_multiset([("a",), ("b c",)])


@pytest.mark.parametrize(
    ("channels", "kept"),
    [("a,*", ["a", "a"]), ([], []), (["", "A"], ["", "A"]), (",", [])],
)
def test_filter_channels_uses_exact_match(spark, channels, kept):
    messages_df = make_df(
        spark, "channel string", [("a",), ("a",), ("A",), ("a ",), ("",), (None,)]
    )
    assert (
        sorted(
            row.channel
            for row in routing.filter_channels(messages_df, channels).collect()
        )
        == kept
    )


def test_adjacent_replay_ranges_have_no_overlap_or_gap(spark):
    base = 17415648000000000
    messages_df = make_df(
        spark,
        "channel string, timetoken bigint",
        [("a", base + n) for n in (0, 1, 1, 2, 3, 4)],
    )
    first_df = routing.replay_range(messages_df, "a", base, base + 1)
    second_df = routing.replay_range(messages_df, "a", base + 1, base + 3)
    assert to_multiset(first_df) == to_multiset([("a", base + 1)] * 2)
    assert to_multiset(first_df) + to_multiset(second_df) == to_multiset(
        routing.replay_range(messages_df, "a", base, base + 3)
    )


def test_subscribes_only_to_selected_groups(spark):
    membership_df = make_df(
        spark,
        "group_name string, channel string",
        [("g", "a"), ("g", "a"), ("h", "a"), (None, "b")],
    )
    messages_df = make_df(
        spark, "channel string, subscription string", [("a", "stored"), ("b", None)]
    )
    assert to_multiset(
        routing.resolve_channel_groups(messages_df, membership_df, ["g"])
    ) == to_multiset([("a", "g")])
    assert to_multiset(
        routing.resolve_channel_groups(messages_df, membership_df, [], ["a", "a"])
    ) == to_multiset([("a", None)])


def test_streaming_routing_matches_batch(any_session, awkward_dir, tmp_path):
    deliveries = read_parquet_rows(awkward_dir, "feed_messages")
    for file_index in range(3):
        append_log_file(
            tmp_path / "log",
            make_arrow_table(MESSAGE_LOG_SCHEMA, deliveries[file_index::3]),
        )
    definitions_df = read_table(any_session, awkward_dir, "subscription_configs")
    membership_df = read_table(any_session, awkward_dir, "channel_groups")

    def transform(messages_df):
        filtered_df = routing.filter_channels(
            messages_df, routing.listed_channels(definitions_df)
        )
        routed_df = routing.route_subscriptions(
            routing.resolve_channel_groups(filtered_df, membership_df), definitions_df
        )
        return with_event_time(routed_df).select(
            "config_id", "delivery_id", "subscription", routed_df.timetoken
        )

    stream_df = transform(
        stream_log(any_session, str(tmp_path / "log"), files_per_batch=1)
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    ).trigger(availableNow=True)
    writer.start(str(tmp_path / "out")).awaitTermination()
    expected = to_multiset(
        transform(read_table(any_session, awkward_dir, "feed_messages"))
    )
    assert (
        expected
        and to_multiset(any_session.read.parquet(str(tmp_path / "out"))) == expected
    )


def test_replay_pushes_filters_down_to_scan(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    pushed_filters = get_query_plan(QUERIES["replay_range"](spark, data_dir)).partition(
        "PushedFilters"
    )[2]
    assert all(
        predicate in pushed_filters
        for predicate in (
            "In(channel",
            "GreaterThan(timetoken",
            "LessThanOrEqual(timetoken",
        )
    )
    assert "received_at" not in pushed_filters


def test_routing_avoids_shuffle_when_definitions_are_small(spark, strained, data_dir):
    assert "Exchange hashpartitioning" not in get_query_plan(
        QUERIES["route_subscriptions"](spark, data_dir)
    )
    assert "BroadcastExchange" not in get_query_plan(
        QUERIES["route_subscriptions"](strained, data_dir)
    )
