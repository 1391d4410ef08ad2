"""Tests for encrypted subscriptions, channel groups and typed tables. All keys are dummy test values."""

import json
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tests import plain_aes
from tests.support import (
    append_log_file,
    make_arrow_table,
    to_multiset,
    crash_at_commit,
    parse_utc_timestamp,
    get_query_plan,
    read_parquet_rows,
)
from tidewire.operators.definitions import valid_definitions
from tidewire.options import InvalidOptions, Subscription, split_channels
from tidewire.queries import payloads, security, traffic
from tidewire.schemas import ENVELOPE_SCHEMA, MESSAGE_LOG_SCHEMA, TABLE_SCHEMAS
from tidewire.sources.logs import read_table, stream_log, stream_table
from tidewire.streaming.fanout import SubscriptionRunner
from tidewire.streaming.ingest import Subscriber
from tidewire.streaming.typed import TypedTables


def test_each_definition_decrypts_with_its_own_key(
    spark, strained, awkward_dir, tmp_path
):
    definitions_df = read_table(spark, awkward_dir, "subscription_configs")
    expected = []
    for definition in (
        valid_definitions(definitions_df).where("channels IS NOT NULL").collect()
    ):
        for row in read_parquet_rows(awkward_dir, "sealed_messages"):
            if row["channel"] in split_channels(definition.channels):
                payload, error = row["payload"], None
                if definition.cipher_key is not None and payload is not None:
                    payload = plain_aes.unseal(
                        payload, definition.cipher_key, row["cipher_mode"]
                    )
                    error = "undecryptable" if payload is None else None
                expected.append(
                    (definition.config_id, row["sealed_id"], payload, error)
                )
    result_df = security.run_keyed_subscriptions(strained, awkward_dir)
    assert to_multiset(
        result_df.select("config_id", "sealed_id", "payload", "error")
    ) == to_multiset(expected)

    feed_df = stream_table(spark, awkward_dir, "sealed_messages").withColumnRenamed(
        "sealed_id", "delivery_id"
    )
    with crash_at_commit(4):
        SubscriptionRunner(spark, str(tmp_path)).start(
            definitions_df, feed_df, decrypt=True
        ).awaitTermination()
    runner = SubscriptionRunner(spark, str(tmp_path))
    runner.start(definitions_df, feed_df, decrypt=True).awaitTermination()
    assert to_multiset(
        runner.outcomes().select("config_id", "delivery_id", "payload", "error")
    ) == to_multiset(expected)
    assert (
        runner.quarantine.read().count()
        == runner.quarantine.read().dropna(subset="ciphertext").count()
        > 0
    )


def test_decrypts_cbc_feed_and_quarantines_undecryptable_messages(spark, run, tmp_path):
    raw_payloads = [
        plain_aes.encrypt_payload(b"hello", "made-up", "CBC", bytes(16)),
        "not sealed",
        None,
    ]
    append_log_file(
        tmp_path / "log",
        make_arrow_table(
            ENVELOPE_SCHEMA, [("a", 1, None, payload, None) for payload in raw_payloads]
        ),
    )
    (tmp_path / "key").write_text("made-up")
    options = [
        "--cipher-key-file",
        tmp_path / "key",
        "--cipher",
        "CBC",
        "--undecryptable",
        "quarantine",
    ]
    assert (
        run("subscribe", "name", "a", tmp_path / "log", tmp_path / "out", *options) == 0
    )
    subscriber = Subscriber(spark, str(tmp_path / "out"))
    assert to_multiset(subscriber.messages.read().select("payload")) == to_multiset(
        [("hello",), (None,)]
    )
    assert to_multiset(
        subscriber.quarantine.read().select("ciphertext", "error")
    ) == to_multiset([("not sealed", "undecryptable")])
    with pytest.raises(InvalidOptions, match="cipher-mode"):
        subscriber.follow_log(
            Subscription("name", "a", cipher_key="made-up"),
            str(tmp_path / "log"),
            cipher="ECB",
        )


def test_running_subscription_applies_group_membership_changes(spark, run, tmp_path):
    def append_deliveries(day):
        rows = [
            (
                day,
                channel,
                1,
                None,
                None,
                "stale",
                parse_utc_timestamp(f"2025-03-0{day}"),
            )
            for channel in "abc"
        ]
        append_log_file(tmp_path / "log", make_arrow_table(MESSAGE_LOG_SCHEMA, rows))

    def append_group_change(change_id, channel, added):
        row = (change_id, "g", channel, added, parse_utc_timestamp("2025-03-02"))
        append_log_file(
            tmp_path / "changes",
            make_arrow_table(TABLE_SCHEMAS["group_changes"], [row]),
        )

    append_log_file(
        tmp_path / "groups",
        make_arrow_table(TABLE_SCHEMAS["channel_groups"], [("g", "a"), ("other", "a")]),
    )
    append_group_change(0, "unused", True)
    append_deliveries(1)
    paths = [str(tmp_path / name) for name in ("log", "groups", "changes", "out")]
    subscriber = Subscriber(spark, paths[3])
    query = subscriber.follow_groups(
        Subscription("name", "c"), *paths[:3], groups=["g"], every="1 second"
    )
    query.processAllAvailable()
    append_group_change(1, "a", False)
    append_group_change(2, "b", True)
    append_deliveries(2)
    query.processAllAvailable()
    query.stop()
    append_deliveries(3)
    assert run("subscribe-groups", "name", *paths, "--groups", "g") == 0
    assert to_multiset(
        subscriber.messages.read().select("delivery_id", "channel", "subscription")
    ) == to_multiset(
        [(1, "a", "g"), (1, "c", None), (2, "b", "g"), (2, "c", None), (3, "b", "g")]
    )


def reference_typed_row(payload, schemas):
    """Return a payload's expected destination and non-null columns, using Python's JSON parser."""

    def reject_constant(constant):
        raise ValueError(constant)

    def iter_leaf_fields(schema, parsed_json):
        for field in schema:
            value = (
                parsed_json.get(field.name) if isinstance(parsed_json, dict) else None
            )
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_fields(field.dataType, value)
            elif (
                type(value)
                is {"string": str, "double": float, "boolean": bool}[
                    field.dataType.simpleString()
                ]
            ):
                yield field.name, value

    try:
        parsed_json = json.loads(
            payload, parse_int=float, parse_constant=reject_constant
        )
        return {
            "destination": parsed_json["type"],
            **dict(iter_leaf_fields(schemas[parsed_json["type"]], parsed_json)),
        }
    except (TypeError, ValueError, KeyError):
        return {"destination": "quarantine"} | (
            {} if payload is None else {"raw_payload": payload}
        )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_each_delivery_is_written_to_exactly_one_typed_table_after_crash(
    spark, request, run, tmp_path, folder
):
    folder = request.getfixturevalue(folder)
    schemas = {
        message_type: StructType.fromDDL(schema)
        for message_type, schema in payloads.MESSAGE_TYPES.items()
    }
    typed_tables = TypedTables(spark, str(tmp_path / "out"), payloads.MESSAGE_TYPES)
    with crash_at_commit(3):
        typed_tables.catch_up(stream_table(spark, folder, "feed_messages"))
    (tmp_path / "schemas").write_text(json.dumps(payloads.MESSAGE_TYPES))
    assert (
        run(
            "split-types",
            tmp_path / "schemas",
            Path(folder, "feed_messages.parquet"),
            tmp_path / "out",
        )
        == 0
    )
    result_rows = (
        typed_tables.result()
        .drop("channel", "timetoken", "publisher")
        .orderBy("delivery_id")
        .collect()
    )
    feed_rows = sorted(
        read_parquet_rows(folder, "feed_messages"), key=lambda row: row["delivery_id"]
    )
    assert [
        {name: value for name, value in row.asDict().items() if value is not None}
        for row in result_rows
    ] == [
        {
            "delivery_id": row["delivery_id"],
            **reference_typed_row(row["payload"], schemas),
        }
        for row in feed_rows
    ]


def test_batch_conversions_and_columns_do_not_grow_with_type_count(
    spark, awkward_dir, tmp_path
):
    def count_conversions_and_columns(n_types):
        schemas = {
            f"kind{n}": f"text{n} string, number{n} double" for n in range(n_types)
        }
        batch_df = TypedTables(spark, str(tmp_path), schemas).prepare(
            read_table(spark, awkward_dir, "feed_messages")
        )
        return get_query_plan(batch_df).partition("== Physical Plan ==")[2].count(
            "schemaOfVariant"
        ), len(batch_df.columns)

    assert (
        count_conversions_and_columns(2) == count_conversions_and_columns(6)
        and count_conversions_and_columns(2)[0] == 3
    )


def test_each_type_applies_own_schema_to_malformed_and_duplicate_deliveries(
    spark, tmp_path
):
    schemas = {
        "a": "x string, y double, raw_payload string",
        "b.c": "y string, deep struct<x: double, z: boolean>",
    }
    # These are synthetic payloads; some are intentionally malformed.
    typed_payloads = [
        '{"type":"a","x":"one","y":2,"raw_payload":"own","deep":{"x":3}}',
        '{"type":"b.c","x":"other","y":"two","deep":{"x":3,"z":false}}',
        '{"type":"a","x":1,"y":"2"}',
        '{"type":"b.c","x":"other","y":2,"deep":null}',
    ]
    invalid_payloads = [
        '{"type":"quarantine"}',
        '{"type":["a"]}',
        '{"type":null}',
        '{"type":"a"} x',
        "{}",
        "",
        None,
    ]
    deliveries = [
        (1, None, 1, None, payload, None, None)
        for payload in typed_payloads + invalid_payloads
    ]
    append_log_file(
        tmp_path / "log", make_arrow_table(MESSAGE_LOG_SCHEMA, deliveries * 2)
    )
    append_log_file(tmp_path / "log", make_arrow_table(MESSAGE_LOG_SCHEMA, []))
    typed_tables = TypedTables(spark, str(tmp_path / "out"), schemas)
    typed_tables.catch_up(stream_log(spark, str(tmp_path / "log"), files_per_batch=1))
    assert {
        destination: to_multiset(table.read().select(*table.columns[4:-1]))
        for destination, table in typed_tables.tables.items()
    } == {
        "a": {("one", 2.0, "own"): 2, (None, None, None): 2},
        "b.c": {("two", 3.0, False): 2, (None, None, None): 2},
        "quarantine": {(payload,): 2 for payload in invalid_payloads},
    }


def test_channel_tail_applies_limit_before_shuffle(spark, data_dir):
    physical_plan = get_query_plan(traffic.channel_tail(spark, data_dir)).partition(
        "== Physical Plan =="
    )[2]
    assert (
        physical_plan.count("Exchange") == 1
        and "WindowGroupLimit" in physical_plan.partition("Exchange")[2]
    )
