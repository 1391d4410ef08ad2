"""Tests for encryption and signing, verified against an AES implementation independent of Spark's."""

import base64
import hashlib
import hmac
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import plain_aes
from tests.support import (
    EPOCH,
    to_multiset,
    make_df,
    get_query_plan,
    records,
    read_parquet_rows,
)
from tidewire.functions.crypto import CBC, KNOWN_LAYOUTS, CipherLayout
from tidewire.operators import encryption
from tidewire.queries import security
from tidewire.sources.logs import read_table, stream_table
from tidewire.streaming.ingest import SealedReceiver

# All keys are dummy test values. The payload was generated with ``openssl enc -aes-256-cbc``.
KEY = "fixture-key"
OPENSSL_PAYLOAD = "AAECAwQFBgcICQoLDA0OD7HuWw4XyPI/Jr5B2U7weF8="
OPENSSL_PLAINTEXT = '{"k": 69}'


@pytest.fixture(
    params=[("spark", "data_dir"), ("strained", "awkward_dir")],
    ids=["realistic", "awkward"],
)
def setting(request):
    return tuple(map(request.getfixturevalue, request.param))


def make_payloads_df(spark, *payloads):
    return make_df(spark, "payload string", [(payload,) for payload in payloads])


def load_cipher_keys(data_dir):
    return {
        row["config_id"]: row["cipher_key"]
        for row in read_parquet_rows(data_dir, "subscription_configs")
    }


def collect_by_id(df, *columns):
    return {
        row["sealed_id"]: tuple(row[name] for name in columns) for row in records(df)
    }


def test_decrypts_openssl_payload(spark):
    assert plain_aes.unseal(OPENSSL_PAYLOAD, KEY, CBC) == OPENSSL_PLAINTEXT
    assert (
        encryption.decrypt_payloads(make_payloads_df(spark, OPENSSL_PAYLOAD), KEY, CBC)
        .first()
        .payload
        == OPENSSL_PLAINTEXT
    )


@pytest.mark.parametrize("cipher", ["GCM", "CBC"])
def test_encrypt_decrypt_round_trip(spark, cipher):
    plaintext_df = make_payloads_df(spark, None, "", "é\r\n" * 5000)
    assert to_multiset(
        encryption.decrypt_payloads(
            encryption.encrypt_payloads(plaintext_df, KEY, cipher), KEY, cipher
        )
    ) == to_multiset(plaintext_df)


def test_wrong_key_follows_error_mode_and_missing_key_is_noop(spark):
    encrypted_df = make_payloads_df(
        spark, plain_aes.encrypt_payload(b"hello", KEY, "GCM", bytes(12)), None
    )
    flagged_df = encryption.decrypt_payloads(encrypted_df, "other", mode="flag")
    assert to_multiset(flagged_df) == to_multiset(
        [(None, "undecryptable"), (None, None)]
    )
    assert to_multiset(
        encryption.decrypt_payloads(encrypted_df, "other", mode="drop")
    ) == to_multiset([(None,)])
    with pytest.raises(Exception, match="undecryptable"):
        encryption.decrypt_payloads(encrypted_df, "other").collect()
    assert to_multiset(encryption.decrypt_payloads(encrypted_df, None)) == to_multiset(
        encrypted_df
    )


def test_encrypted_log_preserves_payloads_and_uses_unique_ivs(spark, awkward_dir):
    plaintext_by_id = {
        row["delivery_id"]: row["payload"]
        for row in read_parquet_rows(awkward_dir, "feed_messages")
    }
    log_rows = records(security.encrypt_payloads(spark, awkward_dir))
    encrypted_rows = [row for row in log_rows if row["payload"] is not None]
    assert len(log_rows) == len(plaintext_by_id) and len(encrypted_rows) == sum(
        payload is not None for payload in plaintext_by_id.values()
    )
    for row in encrypted_rows:
        plaintext = plaintext_by_id[row["delivery_id"]]
        assert (
            plain_aes.unseal(row["payload"], security.DEMO_ARCHIVE_KEY, "GCM")
            == plaintext
        )
        assert (
            row["n_bytes"] == 28 + len(plaintext.encode())
            and "\n" not in row["payload"]
        )
    assert {row["delivery_id"] for row in log_rows} == plaintext_by_id.keys()
    assert len({row["payload"][:16] for row in encrypted_rows}) == len(encrypted_rows)


def test_stream_is_decrypted_with_each_subscription_key(setting):
    spark, data_dir = setting
    keys = load_cipher_keys(data_dir)

    def get_expected_result(row):
        if row["config_id"] not in keys:
            return None, "unknown_config"
        if keys[row["config_id"]] is None or row["payload"] is None:
            return row["payload"], None
        plaintext = plain_aes.unseal(
            row["payload"], keys[row["config_id"]], row["cipher_mode"]
        )
        return plaintext, "undecryptable" if plaintext is None else None

    expected = {
        row["sealed_id"]: get_expected_result(row)
        for row in read_parquet_rows(data_dir, "sealed_messages")
    }
    assert (
        collect_by_id(
            security.encrypted_subscribe_stream(spark, data_dir), "payload", "error"
        )
        == expected
    )
    assert {error for _, error in expected.values()} == {
        None,
        "unknown_config",
        "undecryptable",
    }


def test_quarantine_preserves_ciphertext_and_keys_are_not_persisted(
    spark, awkward_dir, tmp_path
):
    receiver = SealedReceiver(spark, str(tmp_path))
    configs_df = read_table(spark, awkward_dir, "subscription_configs")
    receiver.start(
        stream_table(spark, awkward_dir, "sealed_messages"), configs_df
    ).awaitTermination()
    input_payloads = {
        row["sealed_id"]: (row["payload"],)
        for row in read_parquet_rows(awkward_dir, "sealed_messages")
    }
    assert (
        collect_by_id(receiver.quarantine.read(), "ciphertext").items()
        < input_payloads.items()
    )
    output_bytes = b"".join(
        path.read_bytes() for path in Path(tmp_path).rglob("*") if path.is_file()
    )
    assert (
        b"made-up-key" not in output_bytes
        and hashlib.sha256(b"made-up-key-1").digest() not in output_bytes
    )


def read_key_history_tables(spark, data_dir):
    return [
        read_table(spark, data_dir, name)
        for name in ("sealed_messages", "subscription_configs", "config_changes")
    ]


def test_key_history_falls_back_to_earlier_keys(setting):
    spark, data_dir = setting
    changes_by_config = defaultdict(list)
    for change in sorted(
        read_parquet_rows(data_dir, "config_changes"),
        key=lambda row: (row["changed_at"], row["change_id"]),
    ):
        if not change["deleted"]:
            changes_by_config[change["config_id"]].append(change)
    initial_keys = load_cipher_keys(data_dir)

    def get_expected_result(row):
        published_at = EPOCH + timedelta(microseconds=row["timetoken"] // 10)
        keys = (
            [initial_keys[row["config_id"]]] if row["config_id"] in initial_keys else []
        )
        keys += [
            change["cipher_key"]
            for change in changes_by_config[row["config_id"]]
            if change["changed_at"] <= published_at
        ]
        if not keys:
            return "unknown_config", None
        if keys[-1] is None or row["payload"] is None:
            return "plain", row["payload"]
        for key_age, key in enumerate(reversed(keys)):
            if (
                key is not None
                and (
                    plaintext := plain_aes.unseal(
                        row["payload"], key, row["cipher_mode"]
                    )
                )
                is not None
            ):
                return "earlier_key" if key_age else "current_key", plaintext
        return "undecryptable", None

    expected = {
        row["sealed_id"]: get_expected_result(row)
        for row in read_parquet_rows(data_dir, "sealed_messages")
    }
    result_df = security.decrypt_with_key_history(spark, data_dir)
    assert collect_by_id(
        result_df, "status", "payload"
    ) == expected and result_df.count() == len(expected)
    assert len({status for status, _ in expected.values()}) == 5
    by_period_df = encryption.decrypt_with_key_history(
        *read_key_history_tables(spark, data_dir), ring_versions=1
    )
    assert collect_by_id(
        by_period_df, "status", "payload"
    ) == expected and by_period_df.count() == len(expected)


def test_short_key_histories_scan_archive_once(spark, data_dir):
    decrypted_df = encryption.decrypt_with_key_history(
        *read_key_history_tables(spark, data_dir), ring_versions=10**6
    )
    plan = decrypted_df._jdf.queryExecution().optimizedPlan().toString()
    # One aesDecrypt call uses the current key. The other retries failed rows with each earlier key.
    assert plan.count("Relation [sealed_id") == 1 and plan.count("aesDecrypt") == 2


@pytest.mark.parametrize("ring_versions", [0, 64])
def test_null_timetoken_uses_initial_key(spark, ring_versions):
    encrypted_df = make_df(
        spark,
        "sealed_id bigint, config_id bigint, timetoken bigint, payload string, cipher_mode string",
        [
            (1, 7, None, OPENSSL_PAYLOAD, CBC),
            (2, 7, 10**16, OPENSSL_PAYLOAD, CBC),
            (3, None, None, "text", None),
        ],
    )
    configs_df = make_df(spark, "config_id bigint, cipher_key string", [(7, KEY)])
    changes_df = make_df(
        spark,
        "config_id bigint, cipher_key string, changed_at timestamp, change_id bigint, deleted boolean",
        [(7, "next-key", EPOCH + timedelta(days=1), 1, False)],
    )
    decrypted_df = encryption.decrypt_with_key_history(
        encrypted_df, configs_df, changes_df, ring_versions
    )
    assert collect_by_id(decrypted_df, "status", "payload") == {
        1: ("current_key", OPENSSL_PLAINTEXT),
        2: ("earlier_key", OPENSSL_PLAINTEXT),
        3: ("unknown_config", None),
    }


def test_key_rotation_preserves_all_messages(setting):
    spark, data_dir = setting
    keys = load_cipher_keys(data_dir)
    rotated_by_id = collect_by_id(
        security.rotate_cipher_key(spark, data_dir),
        "status",
        "cipher_mode",
        "payload",
        "n_bytes",
    )
    for row in read_parquet_rows(data_dir, "sealed_messages"):
        key, (status, mode, payload, n_bytes) = keys.get(
            row["config_id"]
        ), rotated_by_id.pop(row["sealed_id"])
        if key is None or row["payload"] is None:
            assert (status, mode, payload, n_bytes) == (
                "skipped",
                row["cipher_mode"],
                row["payload"],
                None,
            )
        elif (
            plaintext := plain_aes.unseal(row["payload"], key, row["cipher_mode"])
        ) is None:
            assert (status, mode, payload, n_bytes) == (
                "undecryptable",
                row["cipher_mode"],
                row["payload"],
                None,
            )
        else:
            assert (status, mode, n_bytes) == (
                "rotated",
                "GCM",
                28 + len(plaintext.encode()),
            )
            assert plain_aes.unseal(payload, security.DEMO_NEXT_KEY, "GCM") == plaintext
    assert not rotated_by_id


def test_archive_decryption_detects_cipher_mode(setting):
    spark, data_dir = setting
    keys = load_cipher_keys(data_dir)

    def get_expected_result(row):
        if row["config_id"] not in keys:
            return "unknown_config", None, None
        if keys[row["config_id"]] is None or row["payload"] is None:
            return "plain", None, row["payload"]
        for mode in ("GCM", "CBC"):
            if (
                plaintext := plain_aes.unseal(
                    row["payload"], keys[row["config_id"]], mode
                )
            ) is not None:
                return "decrypted", mode.lower(), plaintext
        return "undecryptable", None, None

    expected = {
        row["sealed_id"]: get_expected_result(row)
        for row in read_parquet_rows(data_dir, "sealed_messages")
    }
    assert (
        collect_by_id(
            security.decrypt_service_archive(spark, data_dir),
            "status",
            "layout",
            "payload",
        )
        == expected
    )


def test_cipher_layout_supports_custom_key_derivation_and_fixed_iv(spark):
    iv = b"made-up fixed iv"
    ciphertext = plain_aes.encrypt_cbc(
        hashlib.md5(KEY.encode()).hexdigest().encode(), iv, b"two\nlines"
    )
    quoted_payload = (
        '"' + base64.b64encode(ciphertext).decode().replace("/", "\\/") + '"'
    )
    layouts = (
        *KNOWN_LAYOUTS,
        CipherLayout("old client", CBC, lambda key: F.md5(key).cast("binary"), iv),
    )
    decrypted_df = encryption.decrypt_archive(
        make_df(
            spark,
            "config_id bigint, payload string",
            [(1, quoted_payload), (1, OPENSSL_PAYLOAD)],
        ),
        make_df(spark, "config_id bigint, cipher_key string", [(1, KEY)]),
        layouts,
    )
    assert to_multiset(decrypted_df) == to_multiset(
        [
            (1, "two\nlines", "decrypted", "old client"),
            (1, OPENSSL_PLAINTEXT, "decrypted", "cbc"),
        ]
    )


@pytest.mark.parametrize("secret", ["", "made-up", "é" * 32, "é" * 33])
def test_signatures_are_standard_hmacs(spark, secret):
    messages_df = make_df(
        spark, "channel string, timetoken bigint, payload string", [(None, -5, "é\n")]
    )
    signed_df = encryption.sign_messages(messages_df, secret)
    assert (
        signed_df.first().signature
        == hmac.new(secret.encode(), "\n-5\né\n".encode(), hashlib.sha256).hexdigest()
    )
    with_tampered_df = signed_df.unionByName(
        signed_df.withColumn("timetoken", F.lit(5))
    )
    verdicts_df = encryption.verify_signatures(with_tampered_df, secret).select(
        "timetoken", "verdict"
    )
    assert to_multiset(verdicts_df) == to_multiset([(-5, "valid"), (5, "invalid")])


def test_query_plans_do_not_leak_keys(spark, data_dir):
    encrypted_df, configs_df = (
        read_table(spark, data_dir, name)
        for name in ("sealed_messages", "subscription_configs")
    )
    plans = "".join(
        get_query_plan(df).lower()
        for df in (
            encryption.encrypt_payloads(encrypted_df, KEY),
            encryption.decrypt_payloads(encrypted_df, KEY),
            encryption.rotate_cipher_key(encrypted_df, configs_df, KEY),
            encryption.verify_signatures(encrypted_df, KEY),
        )
    )
    key_variants = (
        KEY.encode(),
        hashlib.sha256(KEY.encode()).digest(),
        bytes(byte ^ 0x36 for byte in KEY.encode()),
    )
    assert KEY not in plans and not any(
        key_bytes.hex() in plans for key_bytes in key_variants
    )
