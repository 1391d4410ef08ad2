"""Tests that streaming ingestion writes each message unchanged and exactly once, regardless of when a run stops."""

import json
import os

import pytest

from tests.support import (
    append_log_file,
    make_arrow_table,
    assert_matches_sql,
    to_multiset,
    crash_at_commit,
    get_query_plan,
    records,
    read_parquet_rows,
    timetoken,
)
from tidewire.options import InvalidOptions, Subscription
from tidewire.queries.ingestion import RUN_SUBSCRIPTIONS_SQL
from tidewire.queries.routing import ROUTE_SUBSCRIPTIONS_SQL
from tidewire.schemas import ENVELOPE, MESSAGE_LOG_SCHEMA
from tidewire.sinks.messages import MessageTable
from tidewire.sources import logs
from tidewire.sources.logs import read_table, stream_log
from tidewire.streaming.fanout import SubscriptionRunner
from tidewire.streaming.ingest import Subscriber, write_message_stream


@pytest.fixture
def deliveries(awkward_dir):
    return read_parquet_rows(awkward_dir, "feed_messages")


def to_envelope_multiset(deliveries):
    return to_multiset(
        tuple(delivery[name] for name in ENVELOPE) for delivery in deliveries
    )


def run_landing(spark, base_dir):
    table = MessageTable(spark, str(base_dir / "table"))
    query = write_message_stream(
        stream_log(spark, str(base_dir / "log"), files_per_batch=1),
        table,
        str(base_dir / "checkpoint"),
    )
    query.awaitTermination()
    return table, query


def test_each_run_ingests_only_new_files(spark, deliveries, tmp_path):
    for batch in (deliveries[:200], deliveries[200:400]):
        append_log_file(tmp_path / "log", make_arrow_table(MESSAGE_LOG_SCHEMA, batch))
    run_landing(spark, tmp_path)
    append_log_file(
        tmp_path / "log", make_arrow_table(MESSAGE_LOG_SCHEMA, deliveries[400:])
    )
    # A file copied in with an old modification time must still be treated as new.
    os.utime(tmp_path / "log" / "part-2.parquet", (1e9, 1e9))
    _, second_query = run_landing(spark, tmp_path)
    table, third_query = run_landing(spark, tmp_path)

    ingested_counts = [
        progress.observedMetrics["landed"].n_messages
        for progress in second_query.recentProgress
    ]
    assert ingested_counts == [len(deliveries) - 400]
    assert sum(progress.numInputRows for progress in third_query.recentProgress) == 0
    assert to_multiset(table.replay()) == to_envelope_multiset(deliveries)
    assert to_multiset(table.read().select("delivery_id", "run_number")) == to_multiset(
        (delivery["delivery_id"], 1 if n < 400 else 2)
        for n, delivery in enumerate(deliveries)
    )


def test_running_stream_picks_up_new_files(spark, deliveries, tmp_path):
    (tmp_path / "log").mkdir()
    table = MessageTable(spark, str(tmp_path / "table"))
    query = write_message_stream(
        stream_log(spark, str(tmp_path / "log")),
        table,
        str(tmp_path / "checkpoint"),
        every="1 second",
    )
    try:
        for end in (10, 20):
            append_log_file(
                tmp_path / "log",
                make_arrow_table(MESSAGE_LOG_SCHEMA, deliveries[end - 10 : end]),
            )
            query.processAllAvailable()
            assert query.isActive and to_multiset(
                table.replay()
            ) == to_envelope_multiset(deliveries[:end])
    finally:
        query.stop()


def test_backlog_is_processed_in_bounded_batches(
    spark, deliveries, tmp_path, monkeypatch
):
    monkeypatch.setattr(logs, "_BATCH_BYTES_PER_TASK", 1)
    for file_index in range(2):
        append_log_file(
            tmp_path / "log",
            make_arrow_table(MESSAGE_LOG_SCHEMA, deliveries[file_index::2]),
        )
    table = MessageTable(spark, str(tmp_path / "table"))
    write_message_stream(
        stream_log(spark, str(tmp_path / "log")), table, str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert table.manifest().version == 2 and to_multiset(
        table.replay()
    ) == to_envelope_multiset(deliveries)


@pytest.mark.parametrize("after_commit", [False, True])
def test_interrupted_batch_is_written_exactly_once(
    spark, deliveries, tmp_path, after_commit
):
    for file_index in range(2):
        append_log_file(
            tmp_path / "log",
            make_arrow_table(MESSAGE_LOG_SCHEMA, deliveries[file_index::2]),
        )
    with crash_at_commit(1, after_commit):
        run_landing(spark, tmp_path)
    committed_count = MessageTable(spark, str(tmp_path / "table")).read().count()
    assert committed_count in (
        {len(deliveries[::2]), len(deliveries[1::2])} if after_commit else {0}
    )
    assert to_multiset(
        run_landing(spark, tmp_path)[0].replay()
    ) == to_envelope_multiset(deliveries)


def test_replay_prunes_date_partitions(spark, awkward_dir, deliveries, tmp_path):
    table = MessageTable(spark, str(tmp_path))
    table.add(read_table(spark, awkward_dir, "feed_messages"))
    after = timetoken("2025-03-10") - 1
    until = timetoken("2025-03-17")
    replayed_df = table.replay(["lobby", ""], after, until)
    assert to_multiset(replayed_df) == to_envelope_multiset(
        d
        for d in deliveries
        if d["channel"] in ("lobby", "") and after < d["timetoken"] <= until
    )
    assert "2025-03-09" in get_query_plan(replayed_df).partition("PartitionFilters")[2]


def test_json_log_subscription_starts_after_timetoken_and_registers_lineage(
    spark, tmp_path
):
    messages = [
        {"channel": channel, "timetoken": 17 * 10**15 + n}
        for n in range(3)
        for channel in ("a", "b", None)
    ]
    (tmp_path / "log [1].json").write_text("\n".join(map(json.dumps, messages)))
    for _ in range(2):
        subscriber = Subscriber(spark, str(tmp_path / "out"))
        query = subscriber.follow_log(
            Subscription("news", "a,a"),
            str(tmp_path / "log [1].json"),
            file_format="json",
            after=17 * 10**15,
        )
        query.awaitTermination()
    assert query.name == "news"
    assert to_multiset(subscriber.messages.replay()) == to_multiset(
        ("a", 17 * 10**15 + n, None, None, None) for n in (1, 2)
    )
    assert to_multiset(
        subscriber.lineage.read().select("reference_name", "channel")
    ) == to_multiset([("news", "a")])


def test_invalid_subscription_is_rejected_before_anything_is_written(spark, tmp_path):
    with pytest.raises(InvalidOptions):
        Subscriber(spark, str(tmp_path / "out")).follow_log(
            Subscription("no spaces", "a"), str(tmp_path)
        )
    assert not (tmp_path / "out").exists()


def test_subscription_fanout_is_exactly_once_after_crash(
    spark, awkward_dir, deliveries, tmp_path
):
    for file_index in range(2):
        append_log_file(
            tmp_path / "log",
            make_arrow_table(MESSAGE_LOG_SCHEMA, deliveries[file_index::2]),
        )

    def run_subscriptions():
        runner = SubscriptionRunner(spark, str(tmp_path / "out"))
        feed_df = stream_log(spark, str(tmp_path / "log"), files_per_batch=1)
        runner.start(
            read_table(spark, awkward_dir, "subscription_configs"), feed_df
        ).awaitTermination()
        return runner

    # The fourth commit writes the first batch's lineage, after its records have been committed.
    with crash_at_commit(4):
        run_subscriptions()
    runner = run_subscriptions()
    assert_matches_sql(runner.totals(), RUN_SUBSCRIPTIONS_SQL, awkward_dir)

    routed_sql = f"SELECT * FROM ({ROUTE_SUBSCRIPTIONS_SQL}) SEMI JOIN ({RUN_SUBSCRIPTIONS_SQL}) USING (config_id)"
    lineage_sql = f"SELECT reference_name, channel, count(DISTINCT delivery_id) AS n_messages FROM ({routed_sql}) GROUP BY ALL"
    assert_matches_sql(
        runner.lineage.read().select("reference_name", "channel", "n_messages"),
        lineage_sql,
        awkward_dir,
    )
    busiest_config_id = max(
        records(runner.totals()), key=lambda row: row["n_messages"]
    )["config_id"]
    assert_matches_sql(
        runner.records_of(busiest_config_id),
        f"SELECT {', '.join(ENVELOPE)} FROM ({routed_sql}) WHERE config_id = {busiest_config_id}",
        awkward_dir,
    )
    assert (
        runner.rejected.read().select("config_id").distinct().count()
        + runner.accepted.read().count()
        == 40
    )
