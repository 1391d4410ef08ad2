"""Tests for the ``channel_feed`` source: options, offsets, partitioning and reconnection. No network is used."""

import json
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests import plain_aes
from tests.support import (
    append_log_file,
    make_arrow_table,
    to_multiset,
    crash_at_commit,
)
from tidewire.options import InvalidOptions
from tidewire.schemas import ENVELOPE_SCHEMA
from tidewire.sources.adapters import (
    ENVELOPE_ARROW_SCHEMA,
    FeedAdapter,
    ChannelSlice,
    ParquetLogAdapter,
)
from tidewire.sources.connector import FeedReader, FeedUnavailableError, read_feed
from tidewire.sources.ledger import FileLedger, LedgerOffset, RowGroup
from tidewire.streaming.ingest import Subscriber

BASE_TIMETOKEN = 17415648000000000
# Dummy key, for tests only.
OPTIONS = {
    "referenceName": "remote",
    "subscriber-key": "made-up-key",
    "channels": "a,b",
    "start-timetoken": "0",
}
LOG_ADAPTER_OPTIONS = OPTIONS | {
    "adapter": "tidewire.sources.adapters:ParquetLogAdapter"
}
SCRIPTED_ADAPTER_OPTIONS = OPTIONS | {"adapter": f"{__name__}:ScriptedFeed"}


def make_envelope(channel, tick, payload=None):
    return (channel, BASE_TIMETOKEN + tick, None, payload, None)


class ScriptedFeed(FeedAdapter):
    """Fake feed of six messages. Each connection fails after the message count given by the next ``script`` entry."""

    script: list[int] = []
    last_built = None

    def __init__(self, subscription, options):
        super().__init__(subscription, options)
        ScriptedFeed.last_built = self
        self.breaks_after = self.script.pop(0) if self.script else None

    def head(self):
        if self.breaks_after is not None:
            raise TimeoutError
        return BASE_TIMETOKEN + 6

    def fetch(self, channel, after, until):
        table = make_arrow_table(
            ENVELOPE_SCHEMA,
            [make_envelope(channel, 1 + n // 2, str(n)) for n in range(6)],
        )
        yield from table.slice(0, self.breaks_after).to_batches(max_chunksize=2)
        if self.breaks_after is not None:
            raise ConnectionResetError


def make_scripted_reader(monkeypatch, script, **options):
    monkeypatch.setattr(ScriptedFeed, "script", script)
    retry_delays = []
    overrides = {name.replace("_", "-"): value for name, value in options.items()}
    return (
        FeedReader(SCRIPTED_ADAPTER_OPTIONS | overrides, retry_delays.append),
        retry_delays,
    )


def make_log_options(base_dir, **options):
    paths = {"log-path": str(base_dir / "log"), "ledger-path": str(base_dir / "ledger")}
    return (
        LOG_ADAPTER_OPTIONS
        | paths
        | {name.replace("_", "-"): str(value) for name, value in options.items()}
    )


def restart_reader(options, offset):
    """Create a new reader and pass it the checkpointed offset, as Spark does on restart."""
    reader = FeedReader(options)
    reader.partitions(offset, offset)
    return reader


def read_all(reader, partitions):
    table = pa.Table.from_batches(
        [batch for partition in partitions for batch in reader.read(partition)],
        ENVELOPE_ARROW_SCHEMA,
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def test_interrupted_fetch_resumes_without_loss_or_duplicates(monkeypatch):
    reader, retry_delays = make_scripted_reader(
        monkeypatch, [3, 0, 1, 5], reconnection_policy="exponential"
    )
    assert [
        row[3] for row in read_all(reader, [ChannelSlice("a", 0, BASE_TIMETOKEN + 6)])
    ] == list("012345")
    assert retry_delays == [1, 2, 4, 1]


@pytest.mark.parametrize(
    ("options", "expected_waits"),
    [
        ({}, [3] * 5),
        ({"reconnection_policy": "none"}, []),
        (
            {"reconnection_policy": "Exponential", "max_reconnect_attempts": "7"},
            [1, 2, 4, 8, 16, 32, 32],
        ),
    ],
)
def test_source_fails_after_exhausting_reconnection_policy(
    monkeypatch, options, expected_waits
):
    for request in (
        lambda reader: reader.latestOffset(),
        lambda reader: read_all(reader, [ChannelSlice("a", 0, 1)]),
    ):
        reader, retry_delays = make_scripted_reader(monkeypatch, [0] * 20, **options)
        with pytest.raises(FeedUnavailableError):
            request(reader)
        assert retry_delays == expected_waits


def test_adapter_receives_connection_options(monkeypatch):
    proxy_options = {
        "use_proxy": "true",
        "proxy_type": "HTTP",
        "proxy_hostname": "proxy.example",
        "proxy_port": "3128",
    }
    make_scripted_reader(
        monkeypatch, [], secure="false", connection_timeout="9", **proxy_options
    )[0].latestOffset()
    subscription = ScriptedFeed.last_built.subscription
    assert (subscription.subscriber_key, subscription.secure) == ("made-up-key", False)
    assert (subscription.connection_timeout, subscription.subscribe_timeout) == (9, 310)
    assert (
        subscription.use_proxy,
        subscription.proxy_hostname,
        subscription.proxy_port,
    ) == (True, "proxy.example", 3128)


def test_initial_offset_defaults_to_latest():
    options = {
        name: value
        for name, value in SCRIPTED_ADAPTER_OPTIONS.items()
        if name != "start-timetoken"
    }
    assert FeedReader(options).initialOffset() == {"timetoken": BASE_TIMETOKEN + 6}
    future_start_reader = FeedReader(
        SCRIPTED_ADAPTER_OPTIONS | {"start-timetoken": str(BASE_TIMETOKEN + 9)}
    )
    assert (
        future_start_reader.initialOffset()
        == future_start_reader.latestOffset()
        == {"timetoken": BASE_TIMETOKEN + 9}
    )


def test_large_offset_range_yields_bounded_number_of_contiguous_partitions():
    reader = FeedReader(
        SCRIPTED_ADAPTER_OPTIONS | {"channels": "a", "max-slices": "60"}
    )
    partitions = reader.partitions({"timetoken": 0}, {"timetoken": BASE_TIMETOKEN})
    assert 30 < len(partitions) <= 60
    assert [partition.after for partition in partitions] + [BASE_TIMETOKEN] == [0] + [
        partition.until for partition in partitions
    ]


@pytest.mark.parametrize("statistics", [True, False])
@pytest.mark.parametrize("slice_rows", [1, 5, 1000])
def test_reads_each_message_exactly_once_regardless_of_partitioning(
    tmp_path, slice_rows, statistics
):
    rows = [
        make_envelope(channel, n * 7 % 10)
        for n in range(20)
        for channel in ("a", "b", "A", None)
    ]
    pq.write_table(
        make_arrow_table(ENVELOPE_SCHEMA, sorted(rows, key=lambda row: row[1])),
        tmp_path / "log",
        row_group_size=3,
        write_statistics=statistics,
    )
    reader = FeedReader(make_log_options(tmp_path, slice_rows=slice_rows))
    partitions = reader.partitions({"timetoken": BASE_TIMETOKEN}, reader.latestOffset())
    assert (len(partitions) > 2) == (slice_rows < 1000)
    assert to_multiset(read_all(reader, partitions)) == to_multiset(
        row for row in rows if row[0] in ("a", "b") and row[1] > BASE_TIMETOKEN
    )


def test_reports_all_invalid_options_before_starting(spark):
    with pytest.raises(InvalidOptions) as exc_info:
        read_feed(
            spark,
            {
                "referenceName": "a b",
                "channels": "a",
                "use-proxy": "true",
                "start-timetoken": "soon",
            },
        )
    invalid_properties = [
        "referenceName",
        "subscriber-key",
        "proxy-type",
        "proxy-hostname",
        "proxy-port",
    ]
    assert {failure.property for failure in exc_info.value.failures} == {
        *invalid_properties,
        "adapter",
        "start-timetoken",
    }
    with pytest.raises(InvalidOptions) as exc_info:
        read_feed(spark, LOG_ADAPTER_OPTIONS | {"max-batch-rows": "0"})
    assert {failure.property for failure in exc_info.value.failures} == {
        "log-path",
        "ledger-path",
        "max-batch-rows",
    }
    with pytest.raises(InvalidOptions, match="adapter .not_found"):
        read_feed(spark, OPTIONS | {"adapter": "nowhere:Nothing"})


def test_every_session_can_register_the_source(spark, tmp_path):
    for session in reversed([spark.newSession(), spark.newSession()]):
        assert read_feed(session, make_log_options(tmp_path)).isStreaming


def test_restart_resumes_from_checkpoint_and_decrypts(spark, tmp_path):
    def publish_and_ingest(*ticks):
        encrypted_rows = [
            make_envelope(
                "a",
                n,
                plain_aes.encrypt_payload(
                    str(n).encode(), "made-up-cipher", "GCM", bytes(12)
                ),
            )
            for n in ticks
        ]
        append_log_file(
            tmp_path / "log", make_arrow_table(ENVELOPE_SCHEMA, encrypted_rows)
        )
        subscriber = Subscriber(spark, str(tmp_path / "out"))
        options = LOG_ADAPTER_OPTIONS | {
            "log-path": str(tmp_path / "log"),
            "cipher-key": "made-up-cipher",
        }
        subscriber.follow_feed(options).awaitTermination()
        return to_multiset(subscriber.messages.replay())

    assert publish_and_ingest(1, 1) == to_multiset(
        make_envelope("a", n, str(n)) for n in (1, 1)
    )
    assert publish_and_ingest(2, 3) == to_multiset(
        make_envelope("a", n, str(n)) for n in (1, 1, 2, 3)
    )


def test_delivers_late_arriving_messages_across_restarts(spark, data_dir, tmp_path):
    feed = pq.read_table(f"{data_dir}/feed_messages.parquet")
    options = LOG_ADAPTER_OPTIONS | {
        "log-path": str(tmp_path / "log"),
        "channels": "lobby,alerts",
    }
    days = pc.day(feed["received_at"])
    for day_range in (range(1, 12), range(12, 20), range(20, 32)):
        for day in day_range:
            append_log_file(tmp_path / "log", feed.filter(pc.equal(days, day)))
        subscriber = Subscriber(spark, str(tmp_path / "out"))
        subscriber.follow_feed(options).awaitTermination()
    expected = feed.filter(pc.field("channel").isin(["lobby", "alerts"])).select(
        ENVELOPE_ARROW_SCHEMA.names
    )
    assert to_multiset(subscriber.messages.replay()) == to_multiset(
        tuple(row.values()) for row in expected.to_pylist()
    )


def test_reads_each_row_group_and_footer_once(tmp_path):
    channels = [f"c{index}" for index in range(200)]
    reader = FeedReader(make_log_options(tmp_path, channels=",".join(channels)))
    offset = reader.initialOffset()
    for day in range(3):
        rows = [make_envelope(channel, 100 - day) for channel in channels]
        append_log_file(tmp_path / "log", make_arrow_table(ENVELOPE_SCHEMA, rows))
        start_offset = offset
        offset = reader.latestOffset()
        (partition,) = reader.partitions(start_offset, offset)
        assert len(partition.row_groups) == 1 and read_all(reader, [partition]) == rows
        # Corrupt the consumed file to verify that it is never reopened.
        consumed_file = tmp_path / "log" / f"part-{day}.parquet"
        consumed_file.write_bytes(bytes(consumed_file.stat().st_size))
        reader = restart_reader(
            make_log_options(tmp_path, channels=",".join(channels)), offset
        )


def write_log_file(base_dir, name, ticks, written_at=None):
    """Write a Parquet file with two rows per row group to the log directory."""
    path = base_dir / "log" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(ENVELOPE_SCHEMA, [make_envelope("a", tick) for tick in ticks]),
        path,
        row_group_size=2,
    )
    os.utime(path, written_at and (written_at, written_at))
    return path


def test_ingests_backlog_in_batches_and_backdated_file_exactly_once(spark, tmp_path):
    options = LOG_ADAPTER_OPTIONS | {
        "log-path": str(tmp_path / "log"),
        "max-batch-rows": "4",
    }
    expiring_file = write_log_file(tmp_path, "b.parquet", range(1, 7), written_at=1000)
    write_log_file(tmp_path, "day=2/c.parquet", range(7, 13))
    write_log_file(tmp_path, "_temporary/d.parquet", [99])
    # The first commit records lineage, so the third belongs to the second micro-batch.
    with crash_at_commit(3, after_it=True):
        Subscriber(spark, str(tmp_path / "out")).follow_feed(options)
    subscriber = Subscriber(spark, str(tmp_path / "out"))
    assert subscriber.messages.read().count() == 8

    write_log_file(tmp_path, "a.parquet", [3], written_at=500)
    subscriber.follow_feed(options)
    expiring_file.unlink()
    write_log_file(tmp_path, "b.parquet", [4, 5], written_at=1000)
    assert not subscriber.follow_feed(options).isActive
    assert to_multiset(subscriber.messages.replay()) == to_multiset(
        make_envelope("a", tick) for tick in [*range(1, 13), 3, 4, 5]
    )
    assert subscriber.messages.manifest().version == 5


def test_serialized_offsets_stay_small_and_backlog_is_listed_once(
    tmp_path, monkeypatch
):
    list_calls = []
    original_list = ParquetLogAdapter._list
    monkeypatch.setattr(
        ParquetLogAdapter,
        "_list",
        lambda adapter: list_calls.append(1) or original_list(adapter),
    )
    monkeypatch.setattr("tidewire.sources.adapters._FILES_PER_PAGE", 7)
    for index in range(60):
        write_log_file(tmp_path, f"{index}.parquet", [index] * (index % 4))
    reader = FeedReader(make_log_options(tmp_path, max_batch_rows=10, catch_up=True))
    offset, batches = reader.initialOffset(), []
    while (end_offset := reader.latestOffset()) != offset:
        batches.append(read_all(reader, reader.partitions(offset, end_offset)))
        offset = end_offset
        write_log_file(tmp_path, f"later-{len(batches)}.parquet", [0])
        assert len(json.dumps(offset)) < 120
    assert len(list_calls) == 1 and all(9 <= len(batch) <= 10 for batch in batches[:-1])
    assert to_multiset(sum(batches, [])) == to_multiset(
        make_envelope("a", index) for index in range(60) for _ in range(index % 4)
    )
    reader = restart_reader(make_log_options(tmp_path), offset)
    assert read_all(reader, reader.partitions(offset, reader.latestOffset())) == [
        make_envelope("a", 0)
    ] * len(batches)


def test_timetoken_only_feed_is_batched_on_partition_boundaries():
    start = BASE_TIMETOKEN + 6 - 10 * 600 * 10**7
    reader = FeedReader(
        SCRIPTED_ADAPTER_OPTIONS
        | {"start-timetoken": str(start), "slice-rows": "10", "max-batch-rows": "80"}
    )
    assert [
        (reader.latestOffset()["timetoken"] - start) // (600 * 10**7) for _ in range(4)
    ] == [4, 8, 10, 10]


def test_reads_only_new_files_without_start_offset(tmp_path):
    options = {
        name: value
        for name, value in make_log_options(tmp_path, max_batch_rows=9).items()
        if value != "0"
    }
    write_log_file(tmp_path, "old.parquet", [5])
    reader = FeedReader(options)
    offset = reader.latestOffset()
    write_log_file(tmp_path, "new.parquet", [1])
    assert reader.initialOffset() == offset
    assert read_all(reader, reader.partitions(offset, reader.latestOffset())) == [
        make_envelope("a", 1)
    ]


def test_file_expiring_during_reconnect_does_not_drop_messages_from_other_files(
    tmp_path, monkeypatch
):
    write_log_file(tmp_path, "1.parquet", [1, 2])
    write_log_file(tmp_path, "2.parquet", [3, 4, 5])
    retry_delays = []
    original_fragment = ParquetLogAdapter._fragment

    def failing_fragment(adapter, name, row_groups=None):
        if name == ("1.parquet" if retry_delays else "2.parquet"):
            raise FileNotFoundError if retry_delays else TimeoutError
        return original_fragment(adapter, name, row_groups)

    reader = FeedReader(
        make_log_options(tmp_path, skip_missing_files=True), retry_delays.append
    )
    partitions = reader.partitions(reader.initialOffset(), reader.latestOffset())
    monkeypatch.setattr(ParquetLogAdapter, "_fragment", failing_fragment)
    assert read_all(reader, partitions) == [
        make_envelope("a", tick) for tick in range(1, 6)
    ]
    assert len(partitions) == len(retry_delays) == 1


def test_stream_fails_when_ledger_or_unread_file_is_missing(tmp_path):
    missing_file = write_log_file(tmp_path, "a.parquet", [1])
    _ = write_log_file(tmp_path, "b.parquet", [2])
    reader = FeedReader(make_log_options(tmp_path, reconnection_policy="none"))
    offset = reader.latestOffset()
    partitions = reader.partitions(reader.initialOffset(), offset)
    missing_file.unlink()
    with pytest.raises(FeedUnavailableError):
        read_all(reader, partitions)
    assert read_all(
        FeedReader(make_log_options(tmp_path, skip_missing_files=True)), partitions
    ) == [make_envelope("a", 2)]
    reader = restart_reader(
        make_log_options(tmp_path, ledger_path=tmp_path / "another"), offset
    )
    with pytest.raises(ValueError, match="isn't in this ledger"):
        reader.partitions(offset, reader.latestOffset())


def test_reopening_large_ledger_reads_few_pages(tmp_path, monkeypatch):
    ledger = FileLedger(str(tmp_path))
    concurrent_ledger = FileLedger(str(tmp_path))
    for index in range(100):
        ledger.record([str(index)], [RowGroup(str(index), 0, 1, index % 70)])
    with pytest.raises(RuntimeError, match="another stream"):
        concurrent_ledger.record(["other"], [])
    pages_read = set()
    original_read = FileLedger._read
    monkeypatch.setattr(
        FileLedger,
        "_read",
        lambda instance, page: pages_read.add(page) or original_read(instance, page),
    )
    reopened = FileLedger(f"file:{tmp_path}")
    assert pages_read == {64, 96, 100} and (reopened.head, reopened.end) == (
        69,
        LedgerOffset(100, 1),
    )
    assert (
        reopened.knows([str(index) for index in range(102)])
        == [True] * 100 + [False] * 2
    )
