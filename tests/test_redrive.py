"""Tests for redriving quarantined messages. All keys and messages are dummy test values."""

from collections import defaultdict

import pytest

from tests import plain_aes
from tests.support import (
    append_log_file,
    make_arrow_table,
    to_multiset,
    crash_at_commit,
    make_df,
    parse_utc_timestamp,
    read_parquet_rows,
)
from tidewire.jobs.redrive import Redrive
from tidewire.options import Subscription
from tidewire.queries import security
from tidewire.schemas import ENVELOPE, ENVELOPE_SCHEMA, TABLE_SCHEMAS
from tidewire.streaming.fanout import SubscriptionRunner
from tidewire.streaming.ingest import SealedReceiver, Subscriber

KEYS_SCHEMA = "config_id bigint, key_id bigint, cipher_key string"


def reference_redrive(folder):
    """Yield the expected redrive rows by trying each key with an independent AES implementation."""
    initial_keys = {
        row["config_id"]: row["cipher_key"]
        for row in read_parquet_rows(folder, "subscription_configs")
    }
    rotated_keys = defaultdict(dict)
    for row in sorted(
        read_parquet_rows(folder, "config_changes"), key=lambda row: -row["change_id"]
    ):
        if not row["deleted"] and row["cipher_key"] is not None:
            rotated_keys[row["config_id"]].setdefault(
                row["cipher_key"], row["change_id"]
            )

    def get_outcome(config_id, ciphertext, mode):
        if config_id in initial_keys:
            if initial_keys[config_id] is None or ciphertext is None:
                return ciphertext, "landed", None
            if (
                plaintext := plain_aes.unseal(ciphertext, initial_keys[config_id], mode)
            ) is not None:
                return plaintext, "landed", None
        for key, change_id in rotated_keys[config_id].items():
            if (
                ciphertext is not None
                and (plaintext := plain_aes.unseal(ciphertext, key, mode)) is not None
            ):
                return plaintext, "recovered", change_id
        return ciphertext, "quarantined", None

    for row in read_parquet_rows(folder, "sealed_messages"):
        row["payload"], *outcome = get_outcome(
            row["config_id"], row["payload"], row["cipher_mode"]
        )
        yield *(row[name] for name in ("sealed_id", "config_id", *ENVELOPE)), *outcome


@pytest.mark.parametrize(
    ("session", "folder"), [("spark", "data_dir"), ("strained", "awkward_dir")]
)
def test_redrive_query_matches_brute_force(request, session, folder):
    folder = request.getfixturevalue(folder)
    expected = to_multiset(reference_redrive(folder))
    assert {row[-2] for row in expected} == {"landed", "recovered", "quarantined"}
    assert (
        to_multiset(
            security.redrive_quarantine(request.getfixturevalue(session), folder)
        )
        == expected
    )


def quarantine(table, *messages):
    """Encrypt each (plaintext, key) pair and append it to the table for definition 1, without a message ID."""
    ciphertexts = (
        plain_aes.encrypt_payload(plaintext.encode(), key, "GCM", bytes(12))
        for plaintext, key in messages
    )
    rows = [
        {
            "config_id": 1,
            "timetoken": 1,
            "error": "undecryptable",
            "ciphertext": ciphertext,
        }
        for ciphertext in ciphertexts
    ]
    table.append(make_df(table.spark, table.layout.schema, rows))


@pytest.mark.parametrize("commit", [2, 3])
def test_interrupted_redrive_is_exactly_once_despite_new_keys_and_messages(
    spark, tmp_path, commit
):
    def redrive(*keys):
        restarted_receiver = SealedReceiver(spark, str(tmp_path))
        return Redrive(
            restarted_receiver.quarantine, restarted_receiver.records
        ).with_definition_keys(make_df(spark, KEYS_SCHEMA, keys))

    receiver = SealedReceiver(spark, str(tmp_path))
    quarantine(
        receiver.quarantine,
        *[("twice", "first-key")] * 2,
        ("once", "second-key"),
        ("never", "?"),
    )
    with crash_at_commit(commit):
        redrive((1, 5, "first-key"))
    quarantine(receiver.quarantine, ("twice", "first-key"))
    assert (
        redrive((1, 6, "second-key"), (1, 7, "second-key"), (2, 8, "?"), (1, 9, None))
        == 1
    )
    assert redrive((1, 5, "first-key")) == (3 if commit == 2 else 1)
    assert to_multiset(receiver.records.read().select("payload", "key_id")) == {
        ("twice", 5): 3,
        ("once", 7): 1,
    }
    assert receiver.quarantine.read().count() == 1

    manifests_before = receiver.records.manifest(), receiver.quarantine.manifest()
    assert redrive((1, 5, "first-key"), (1, 7, "second-key")) == 0
    assert (
        receiver.records.manifest(),
        receiver.quarantine.manifest(),
    ) == manifests_before
    stored_bytes = b"".join(
        path.read_bytes()
        for path in (tmp_path / "quarantine").rglob("*")
        if path.is_file()
    )
    assert b"first-key" not in stored_bytes and b"twice" not in stored_bytes


def test_rejects_conflicting_keys_for_same_key_id(spark, tmp_path):
    receiver = SealedReceiver(spark, str(tmp_path))
    keys_df = make_df(spark, KEYS_SCHEMA, [(1, 1, "a"), (1, 1, "b")])
    with pytest.raises(ValueError, match="two different keys"):
        Redrive(receiver.quarantine, receiver.records).with_definition_keys(keys_df)


def test_redrive_of_served_definitions_uses_keys_from_change_log(
    spark, run, tmp_path, capsys
):
    runner = SubscriptionRunner(spark, str(tmp_path / "out"))
    quarantine(runner.quarantine, ("hello", "new-key"), ("lost", "deleted-key"))
    base_change = {"config_id": 1, "changed_at": parse_utc_timestamp("2025-03-01")}
    changes = [
        base_change | {"change_id": 1, "deleted": False, "cipher_key": "new-key"},
        base_change | {"change_id": 2, "deleted": True, "cipher_key": "deleted-key"},
    ]
    append_log_file(
        tmp_path / "changes", make_arrow_table(TABLE_SCHEMAS["config_changes"], changes)
    )
    assert (
        run("redrive-definitions", "serve", tmp_path / "out", tmp_path / "changes") == 0
    )
    assert capsys.readouterr().out == "1\n"
    assert (
        to_multiset(runner.records_of(1).select("payload")) == {("hello",): 1}
        and runner.quarantine.read().count() == 1
    )


def test_subscription_recovers_from_wrong_key_and_wrong_cipher_mode(
    spark, run, tmp_path
):
    ciphertexts = [
        plain_aes.encrypt_payload(b"cbc", "right", "CBC", bytes(16)),
        plain_aes.encrypt_payload(b"gcm", "right", "GCM", bytes(12)),
    ]
    append_log_file(
        tmp_path / "log",
        make_arrow_table(
            ENVELOPE_SCHEMA,
            [("a", 1, None, payload, None) for payload in [*ciphertexts, "junk"]],
        ),
    )
    subscriber = Subscriber(spark, str(tmp_path / "out"))
    subscription = Subscription("name", "a", cipher_key="wrong")
    decrypt_options = {"cipher": "CBC", "undecryptable": "quarantine"}
    subscriber.follow_log(
        subscription, str(tmp_path / "log"), **decrypt_options
    ).awaitTermination()
    (tmp_path / "key").write_text("right")
    assert run("redrive", tmp_path / "out", tmp_path / "key") == 0
    assert to_multiset(subscriber.messages.read().select("payload", "origin")) == {
        ("cbc", "redrive"): 1
    }
    assert (
        Redrive(subscriber.quarantine, subscriber.messages).with_key("right", "GCM")
        == 1
    )
    outcomes_df = subscriber.outcomes().select("payload", "error")
    assert to_multiset(outcomes_df) == to_multiset(
        [("cbc", None), ("gcm", None), (None, "undecryptable")]
    )
