"""Tests for channel groups on remote and encrypted feeds. All keys are dummy test values, and no network is used."""

import json
import pickle
from collections import defaultdict

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests import plain_aes
from tests.support import (
    append_log_file,
    make_arrow_table,
    to_multiset,
    crash_at_commit,
    parse_utc_timestamp,
    read_parquet_rows,
    timetoken,
)
from tidewire.functions.crypto import PER_MESSAGE
from tidewire.options import InvalidOptions
from tidewire.queries.security import DEMO_ARCHIVE_KEY
from tidewire.schemas import ENVELOPE_SCHEMA, TABLE_SCHEMAS
from tidewire.sources.adapters import FeedAdapter
from tidewire.sources.connector import FeedReader
from tidewire.sources.members import GroupMembers
from tidewire.streaming.groups import ChannelGroups
from tidewire.streaming.ingest import Subscriber

OPTIONS = {
    "referenceName": "groups",
    "subscriber-key": "made-up-key",
    "start-timetoken": "0",
    "adapter": "tidewire.sources.adapters:ParquetLogAdapter",
}


def reference_group_feed(data_dir, log_rows, channels, key, group_names=None):
    """Compute the expected output from group membership as of each delivery, using an independent AES implementation."""
    membership_history = defaultdict(lambda: defaultdict(list))
    for row in read_parquet_rows(data_dir, "channel_groups"):
        membership_history[row["channel"]][row["group_name"]].append(
            (parse_utc_timestamp("0001-01-01"), 0, True)
        )
    for row in read_parquet_rows(data_dir, "group_changes"):
        membership_history[row["channel"]][row["group_name"]].append(
            (row["changed_at"], row["change_id"], row["added"])
        )
    expected = []
    for row in (
        row for row in log_rows if row["channel"] is not None and row["timetoken"] > 0
    ):
        subscriptions = [None] * (row["channel"] in channels)
        for group, changes in membership_history[row["channel"]].items():
            latest_change = max(
                (change for change in changes if change[0] <= row["received_at"]),
                default=[False],
            )
            subscriptions += [group] * (
                latest_change[-1]
                and group is not None
                and (group_names is None or group in group_names)
            )
        ciphertext = row["payload"] if subscriptions else None
        payload = (
            None
            if ciphertext is None
            else plain_aes.unseal(ciphertext, key, row["cipher_mode"])
        )
        error = "undecryptable" if ciphertext is not None and payload is None else None
        expected += [
            (
                row["channel"],
                row["timetoken"],
                row["publisher"],
                payload,
                subscription,
                error,
            )
            for subscription in subscriptions
        ]
    return to_multiset(expected)


def test_encrypted_group_feed_recovers_from_crash_without_data_loss(
    spark, run, data_dir, tmp_path
):
    options = OPTIONS | {
        "channels": "alerts",
        "cipher-key": DEMO_ARCHIVE_KEY,
        "log-path": str(tmp_path / "log"),
    }
    table_paths = [
        f"{data_dir}/{name}.parquet" for name in ("channel_groups", "group_changes")
    ]
    output_dir = tmp_path / "out"
    log_table = pq.read_table(f"{data_dir}/encrypted_log.parquet")
    first_batch_mask = pc.less(pc.day(log_table["received_at"]), 17)
    append_log_file(tmp_path / "log", log_table.filter(first_batch_mask))
    # Crash after writing the decrypted messages but before quarantining the undecryptable ones.
    with crash_at_commit(3):
        Subscriber(spark, str(output_dir)).follow_feed_groups(
            options, ChannelGroups(*table_paths), cipher=PER_MESSAGE
        )
    append_log_file(tmp_path / "log", log_table.filter(pc.invert(first_batch_mask)))
    (tmp_path / "options").write_text(json.dumps(options))
    assert (
        run(
            "pull-groups",
            tmp_path / "options",
            *table_paths,
            output_dir,
            "--cipher",
            PER_MESSAGE,
        )
        == 0
    )

    subscriber = Subscriber(spark, str(output_dir))
    assert to_multiset(subscriber.outcomes()) == reference_group_feed(
        data_dir, log_table.to_pylist(), ["alerts"], DEMO_ARCHIVE_KEY
    )
    assert (
        subscriber.quarantine.read().count()
        == subscriber.quarantine.read().dropna(subset="ciphertext").count()
        > 0
    )
    lineage_df = subscriber.lineage.read().select("reference_name", "channel")
    assert to_multiset(lineage_df) == to_multiset(
        [("groups", "alerts"), ("groups", None)]
    )
    assert not any(
        DEMO_ARCHIVE_KEY.encode() in path.read_bytes()
        for path in output_dir.rglob("*")
        if path.is_file()
    )


def test_subscribe_groups_accepts_cipher_key_and_mode(spark, run, data_dir, tmp_path):
    (tmp_path / "key").write_text(DEMO_ARCHIVE_KEY)
    table_paths = [
        f"{data_dir}/{name}.parquet"
        for name in ("encrypted_log", "channel_groups", "group_changes")
    ]
    options = [
        "--groups",
        "public,devices",
        "--cipher-key-file",
        tmp_path / "key",
        "--cipher",
        "CBC",
    ]
    assert (
        run("subscribe-groups", "name", *table_paths, tmp_path / "out", *options) == 0
    )
    log_rows = [
        row | {"cipher_mode": "CBC"}
        for row in read_parquet_rows(data_dir, "encrypted_log")
    ]
    expected = reference_group_feed(
        data_dir, log_rows, [], DEMO_ARCHIVE_KEY, ["public", "devices"]
    )
    assert (
        expected
        and to_multiset(Subscriber(spark, str(tmp_path / "out")).outcomes()) == expected
    )


class DailyFeed(FeedAdapter):
    """Fake adapter that fetches per channel, returning one message for each timetoken in the ``times`` file."""

    def head(self):
        return max(self._times())

    def cuts(self, after, until):
        return []

    def fetch(self, channel, after, until):
        assert channel != "unwanted"
        rows = [
            (channel, time, None, None, None)
            for time in self._times()
            if after < time <= until
        ]
        return iter(make_arrow_table(ENVELOPE_SCHEMA, rows).to_batches())

    def _times(self):
        return pq.read_table(self.options["times"])["timetoken"].to_pylist()


def test_custom_adapter_fetches_channels_added_mid_stream(spark, tmp_path):
    def publish(day):
        append_log_file(
            tmp_path / "times",
            make_arrow_table("timetoken bigint", [(timetoken(f"2025-03-0{day}"),)]),
        )

    def append_membership_change(change_id, channel, added):
        row = (change_id, "g", channel, added, parse_utc_timestamp("2025-03-02"))
        append_log_file(
            tmp_path / "changes",
            make_arrow_table(TABLE_SCHEMAS["group_changes"], [row]),
        )

    members = [("g", "a"), ("g", None), ("other", "unwanted")]
    append_log_file(
        tmp_path / "members", make_arrow_table(TABLE_SCHEMAS["channel_groups"], members)
    )
    append_membership_change(0, "c", False)
    publish(1)
    groups = ChannelGroups(str(tmp_path / "members"), str(tmp_path / "changes"), ["g"])
    options = OPTIONS | {
        "channels": "c",
        "adapter": f"{__name__}:DailyFeed",
        "times": str(tmp_path / "times"),
    }
    subscriber = Subscriber(spark, str(tmp_path / "out"))
    query = subscriber.follow_feed_groups(options, groups, every="1 second")
    query.processAllAvailable()
    append_membership_change(1, "a", False)
    append_membership_change(2, "b", True)
    publish(2)
    query.processAllAvailable()
    query.stop()
    day1_timetoken = timetoken("2025-03-01")
    day2_timetoken = timetoken("2025-03-02")
    assert to_multiset(
        subscriber.messages.read().select("timetoken", "channel", "subscription")
    ) == to_multiset(
        [
            (day1_timetoken, "a", "g"),
            (day1_timetoken, "c", None),
            (day2_timetoken, "b", "g"),
            (day2_timetoken, "c", None),
        ]
    )


class BrittleFeed(FeedAdapter):
    """Fake adapter with two messages per channel. Each connection resets after the first message of its fifth fetch."""

    asked = 0

    def head(self):
        return 2

    def fetch(self, channel, after, until):
        self.asked += 1
        for batch in make_arrow_table(
            ENVELOPE_SCHEMA, [(channel, time, None, None, None) for time in (1, 2)]
        ).to_batches(1):
            yield batch
            if self.asked == 5:
                raise ConnectionResetError


def make_flaky_reader(membership_dir, members, sleep=lambda seconds: None, **options):
    append_log_file(
        membership_dir, make_arrow_table(TABLE_SCHEMAS["channel_groups"], members)
    )
    default_options = {
        "channels": "c0",
        "adapter": f"{__name__}:BrittleFeed",
        "membership-paths": json.dumps([str(membership_dir)]),
    }
    return FeedReader(
        OPTIONS
        | default_options
        | {name.replace("_", "-"): value for name, value in options.items()},
        sleep,
    )


def plan_partitions(reader):
    return reader.partitions(reader.initialOffset(), reader.latestOffset())


def read_partitions(reader, partitions):
    batches = (batch for partition in partitions for batch in reader.read(partition))
    return sorted(
        (row["channel"], row["timetoken"])
        for batch in batches
        for row in batch.to_pylist()
    )


def test_large_group_partitions_omit_channel_names_and_read_each_channel_once(
    tmp_path, monkeypatch
):
    channels = [f"c{i}" for i in range(1500)] + ["", "é/#"]
    members = (
        [("g", name) for name in channels]
        + [("h", name) for name in channels[::3]]
        + [("h", "c7")] * 1000
    )
    reader = make_flaky_reader(
        tmp_path, [*members, ("g", None), (None, "stray")], max_slices="20"
    )
    with monkeypatch.context() as patch:
        patch.delattr(GroupMembers, "share")
        partitions = plan_partitions(reader)
    assert (
        len(partitions) == 1 + 20
        and max(len(pickle.dumps(partition)) for partition in partitions) < 200
    )
    rows_by_partition = [
        read_partitions(reader, [partition]) for partition in partitions
    ]
    assert max(map(len, rows_by_partition)) < 1.5 * 2 * len(channels) / 20
    assert sorted(sum(rows_by_partition, [])) == sorted(
        (name, time) for name in channels for time in (1, 2)
    )


def test_channel_added_during_reconnect_does_not_skip_or_duplicate_messages(tmp_path):
    def add_channel_on_sleep(seconds):
        append_log_file(
            tmp_path,
            make_arrow_table(TABLE_SCHEMAS["channel_groups"], [("g", "a newcomer")]),
        )

    reader = make_flaky_reader(
        tmp_path, [("g", f"c{i}") for i in range(10)], add_channel_on_sleep
    )
    assert read_partitions(reader, plan_partitions(reader)) == [
        (f"c{i}", time) for i in range(10) for time in (1, 2)
    ]


def test_empty_groups_read_only_directly_subscribed_channels(tmp_path):
    for members, groups in [
        ([], "null"),
        ([("g", "a")], '["h"]'),
        ([("g", "a")], "[]"),
    ]:
        reader = make_flaky_reader(tmp_path, members, channel_groups=groups)
        assert read_partitions(reader, plan_partitions(reader)) == [
            ("c0", 1),
            ("c0", 2),
        ]
    with pytest.raises(InvalidOptions, match="slice-channels"):
        make_flaky_reader(tmp_path, [], slice_channels="0")


def test_invalid_options_are_rejected_before_anything_is_written(spark, tmp_path):
    subscriber = Subscriber(spark, str(tmp_path / "out"))
    groups = ChannelGroups("members", "changes")
    options = OPTIONS | {"channels": "a", "log-path": "log"}
    with pytest.raises(InvalidOptions, match="reconnection-policy"):
        subscriber.follow_feed_groups(
            options | {"reconnection-policy": "often"}, groups
        )
    with pytest.raises(InvalidOptions, match="cipher-mode"):
        subscriber.follow_feed_groups(options, groups, cipher="ECB")
    assert not (tmp_path / "out").exists()
