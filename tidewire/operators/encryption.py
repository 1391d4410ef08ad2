"""Message encryption, decryption, key rotation and signature verification. See ``functions.crypto`` for the format.

Keys never appear as query plan literals or output columns, and checkpoints never contain keys or plaintext.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.functions import crypto, time
from tidewire.functions.evaluation import evaluate_once
from tidewire.functions.strict_json import json_string
from tidewire.functions.text import ascii_lower
from tidewire.operators.changes import CHANGE_ORDER, definition_log, validity_periods
from tidewire.operators.envelope import handle_errors
from tidewire.options import ValidationFailure, InvalidOptions
from tidewire.plans.joins import interval_join, lookup_join
from tidewire.plans.sizing import fits_broadcast, shuffle_tasks
from tidewire.session import checkpoint_dataframe

# Definitions with at most this many versions have all their keys joined to each message as an array.
_MAX_KEYRING_VERSIONS = 64
_MIN_TIMESTAMP_MICROS = -(2**63)


def encrypt_payloads(
    messages: DataFrame, cipher_key: str, cipher: str = crypto.GCM
) -> DataFrame:
    """Replace each payload with its ciphertext. Identical payloads produce different ciphertexts."""
    key = crypto.derive_aes_key(messages.sparkSession, cipher_key)
    return messages.withColumn(
        "payload", crypto.encrypt_to_base64(F.col("payload"), key, cipher)
    )


def check_cipher(cipher: str) -> None:
    """Raise ``InvalidOptions`` unless ``cipher`` is one of ``crypto.CIPHERS``."""
    if cipher not in crypto.CIPHERS:
        raise InvalidOptions([ValidationFailure("cipher-mode", "unsupported_value")])


def decrypt_payloads(
    messages: DataFrame,
    cipher_key: str | None,
    cipher: str = crypto.GCM,
    mode: str = "fail",
) -> DataFrame:
    """Decrypt all payloads with one cipher key, or leave them unchanged if the key is ``None``.

    Payloads that fail to decrypt get the error ``undecryptable``. ``mode`` is a ``handle_errors`` mode,
    or ``quarantine``, which flags failures and preserves the original payload in ``ciphertext``.
    """
    check_cipher(cipher)
    key = (
        F.lit(None).cast("binary")
        if cipher_key is None
        else crypto.derive_aes_key(messages.sparkSession, cipher_key)
    )
    decrypted = _try_decrypt(
        messages, key, None if cipher == crypto.PER_MESSAGE else F.lit(cipher)
    )
    result_columns = _decryption_result_columns(key)
    if mode == "quarantine":
        mode, result_columns["ciphertext"] = "flag", F.when(
            result_columns["error"].isNotNull(), F.col("payload")
        )
    return handle_errors(decrypted.withColumns(result_columns).drop("plaintext"), mode)


def decrypt_by_definition(
    messages: DataFrame,
    definitions: DataFrame,
    broadcast: bool | None = None,
    routes: DataFrame | None = None,
) -> DataFrame:
    """Decrypt each message using its ``cipher_mode`` and the cipher key for its ``config_id``.

    Adds ``error``: ``unknown_config``, ``undecryptable`` or null. On error, ``payload`` is null and the
    original is preserved in ``ciphertext``. When decrypting many batches, pass the result of
    ``keys_fit_broadcast`` as ``broadcast``.

    With ``routes``, a large table of ``config_id`` and ``channel``, input messages have no ``config_id``
    and produce one row per route for their channel. They are shuffled once, before the fan-out.
    """
    if routes is None:
        keyed = _with_definition_key(messages, definitions, broadcast)
        columns = messages.columns
    else:
        keyed = _with_route_keys(messages, routes, definitions, broadcast)
        columns = ["config_id", *messages.columns]
    result_columns = _decryption_result_columns(F.col("_key"))
    has_definition = F.col("_known").isNotNull()
    error = F.when(has_definition, result_columns["error"]).otherwise("unknown_config")
    return (
        _try_decrypt(keyed, F.col("_key"))
        .withColumns(
            {
                "payload": F.when(has_definition, result_columns["payload"]),
                "error": error,
                "ciphertext": F.when(error.isNotNull(), F.col("payload")),
            }
        )
        .select(*columns, "error", "ciphertext")
    )


def keys_fit_broadcast(definitions: DataFrame) -> bool:
    """Return whether the definitions' key table is small enough to broadcast."""
    return fits_broadcast(_definition_keys(definitions))


def rotate_cipher_key(
    messages: DataFrame, definitions: DataFrame, new_cipher_key: str
) -> DataFrame:
    """Decrypt messages with their definitions' keys and re-encrypt them with one new key in GCM mode.

    Adds ``status``: ``rotated``, ``skipped`` (not encrypted) or ``undecryptable``. The last two keep
    their payload and mode. Plaintext exists only as an intermediate value within a task.
    """
    is_decrypted = F.col("plaintext").isNotNull()
    reencrypted = crypto.encrypt_to_base64(
        F.col("plaintext"), crypto.derive_aes_key(messages.sparkSession, new_cipher_key)
    )
    status = (
        F.when(is_decrypted, "rotated")
        .when(_is_encrypted(F.col("_key")), "undecryptable")
        .otherwise("skipped")
    )
    return (
        _try_decrypt(_with_definition_key(messages, definitions), F.col("_key"))
        .withColumns(
            {
                "status": status,
                "payload": F.when(is_decrypted, reencrypted).otherwise(
                    F.col("payload")
                ),
                "cipher_mode": F.when(is_decrypted, crypto.GCM).otherwise(
                    F.col("cipher_mode")
                ),
            }
        )
        .select(*messages.columns, "status")
    )


def decrypt_with_key_history(
    messages: DataFrame,
    definitions: DataFrame,
    changes: DataFrame,
    ring_versions: int = _MAX_KEYRING_VERSIONS,
) -> DataFrame:
    """Decrypt with the key in effect at publish time, falling back to the definition's earlier keys.

    Adds ``status``: ``current_key``, ``earlier_key``, ``plain``, ``unknown_config`` or ``undecryptable``.
    Earlier keys are tried only if the current key fails, and each distinct key is tried once.
    A message without a timetoken is treated as published before all changes.

    ``ring_versions`` affects only the query plan, not the result. Definitions with more versions than
    that have their keys joined by validity period, so no task has to collect a long history.
    """
    versions = (
        definition_log(definitions, changes, "cipher_key")
        .where(~F.col("deleted"))
        .dropna(subset="config_id")
    )
    long_history_ids = checkpoint_dataframe(
        versions.groupBy("config_id")
        .count()
        .where(F.col("count") > ring_versions)
        .drop("count")
    )
    if long_history_ids.isEmpty():
        return _decrypt_with_keyrings(messages, versions)
    broadcast = fits_broadcast(long_history_ids)

    def filter_by_history(df: DataFrame, how: str) -> DataFrame:
        return lookup_join(df, long_history_ids, ["config_id"], how, broadcast).select(
            *df.columns
        )

    keyring_results = _decrypt_with_keyrings(
        filter_by_history(messages, "left_anti"),
        filter_by_history(versions, "left_anti"),
    )
    return keyring_results.unionByName(
        _decrypt_by_period(
            checkpoint_dataframe(filter_by_history(messages, "left_semi")),
            filter_by_history(versions, "left_semi"),
        )
    )


def _decrypt_with_keyrings(messages: DataFrame, versions: DataFrame) -> DataFrame:
    """Decrypt in one pass by joining each message to its definition's keyring (all keys, newest first)."""
    valid_from = F.coalesce(F.unix_micros("changed_at"), F.lit(_MIN_TIMESTAMP_MICROS))
    version = F.struct(
        _version(),
        valid_from.alias("since"),
        crypto.aes_key_of("cipher_key").alias("key"),
    )
    keyrings = versions.groupBy("config_id").agg(
        F.sort_array(F.collect_list(version), asc=False).alias("_ring")
    )
    keys = F.col("_keys")
    current_key = F.get("_keys", 0)

    def try_next_key(acc: Column, key: Column) -> Column:
        return F.coalesce(
            acc,
            crypto.decrypt(
                crypto.from_base64(F.col("payload")), key, F.col("cipher_mode")
            ),
        )

    fallback_plaintext = F.aggregate(
        F.array_except(F.array_compact(keys), F.array(current_key)),
        F.lit(None).cast("string"),
        try_next_key,
    )
    keyed = lookup_join(messages, keyrings, ["config_id"], "left").select(
        *messages.columns,
        F.filter("_ring", lambda entry: entry["since"] <= _publish_time_micros())[
            "key"
        ].alias("_keys"),
    )
    first_pass = _try_decrypt(keyed, current_key).withColumn(
        "status", _current_key_status(F.size(keys) > 0, current_key)
    )
    return (
        first_pass.withColumn(
            "_earlier",
            evaluate_once(F.when(F.col("status").isNull(), fallback_plaintext)),
        )
        .withColumns(
            {
                "payload": F.coalesce(_resolve_payload(), "_earlier"),
                "status": F.coalesce("status", _fallback_key_status(F.col("_earlier"))),
            }
        )
        .select(*messages.columns, "status")
    )


def _decrypt_by_period(messages: DataFrame, versions: DataFrame) -> DataFrame:
    """Decrypt in two passes, retrying failures with earlier keys. Supports key histories of any length."""
    # Checkpoints store only the version, never the key, which is joined just before decryption.
    keys = versions.select(
        "config_id", _version(), crypto.aes_key_of("cipher_key").alias("_key")
    ).distinct()
    broadcast = fits_broadcast(keys)

    def try_version_key(df: DataFrame) -> DataFrame:
        return _try_decrypt(
            lookup_join(df, keys, ["config_id", "_version"], "left", broadcast),
            F.col("_key"),
        )

    status = F.col("status")
    initial_status = _current_key_status(F.col("_version").isNotNull(), F.col("_key"))
    first_pass = try_version_key(_with_version(messages, versions)).withColumn(
        "status", initial_status
    )
    failed = checkpoint_dataframe(
        first_pass.where(status.isNull()).select(
            *messages.columns, F.col("_version").alias("_tried")
        )
    )
    resolved = first_pass.where(status.isNotNull()).withColumn(
        "payload", _resolve_payload()
    )
    # Repartition to avoid skew: all retries for a definition with many keys would otherwise run in one task.
    repartitioned = failed.repartition(
        shuffle_tasks(messages.sparkSession), "sealed_id"
    )
    candidates = interval_join(
        repartitioned, _key_periods(versions), ["config_id"], _publish_time_micros()
    )
    attempts = try_version_key(candidates.where(F.col("_version") != F.col("_tried")))
    successes = attempts.where(F.col("plaintext").isNotNull()).select(
        *messages.columns, "_version", "plaintext"
    )
    fallback_results = (
        failed.unionByName(successes, allowMissingColumns=True)
        .groupBy(*(name for name in messages.columns if name != "payload"))
        .agg(F.max_by("plaintext", "_version").alias("payload"))
        .withColumn("status", _fallback_key_status(F.col("payload")))
    )
    return resolved.select(*messages.columns, "status").unionByName(fallback_results)


def _publish_time_micros() -> Column:
    return F.coalesce(time.event_micros(), F.lit(_MIN_TIMESTAMP_MICROS))


def _current_key_status(has_version: Column, key: Column) -> Column:
    """Return the status after trying the current key, or null if earlier keys must be tried."""
    return (
        F.when(~has_version.eqNullSafe(True), "unknown_config")
        .when(~_is_encrypted(key), "plain")
        .when(F.col("plaintext").isNotNull(), "current_key")
    )


def _fallback_key_status(plaintext: Column) -> Column:
    return F.when(plaintext.isNull(), "undecryptable").otherwise("earlier_key")


def _resolve_payload() -> Column:
    return F.when(F.col("status") == "plain", F.col("payload")).otherwise(
        F.col("plaintext")
    )


def _with_version(messages: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the ``_version`` in effect at publish time, or null if there was none."""
    periods = validity_periods(
        versions.select("config_id", *CHANGE_ORDER), ["config_id"]
    )
    periods = checkpoint_dataframe(
        periods.select("config_id", _version(), "valid_from", "valid_to")
    )
    min_valid_from = F.min(
        F.coalesce(F.unix_micros("valid_from"), F.lit(_MIN_TIMESTAMP_MICROS))
    )
    joined = lookup_join(
        messages,
        periods.groupBy("config_id").agg(min_valid_from.alias("_since")),
        ["config_id"],
        "left",
    )

    def to_join_key(config_id: Column) -> Column:
        return F.coalesce(config_id.cast("string"), F.lit(""))

    # Add an unbounded sentinel period with an empty join key to match messages that have no version.
    intervals = periods.unionByName(
        messages.sparkSession.range(1, numPartitions=1).select(),
        allowMissingColumns=True,
    )
    intervals = intervals.withColumn("_owner", to_join_key(F.col("config_id"))).drop(
        "config_id"
    )
    keyed = joined.withColumn(
        "_owner",
        to_join_key(
            F.when(F.col("_since") <= _publish_time_micros(), F.col("config_id"))
        ),
    )
    return interval_join(keyed, intervals, ["_owner"], _publish_time_micros()).select(
        *messages.columns, "_version"
    )


def _key_periods(versions: DataFrame) -> DataFrame:
    """Return validity periods per definition and key, so each key used so far maps to its latest version."""
    key_id = F.sha2(F.sha2("cipher_key", 512), 256)
    key_versions = versions.dropna(subset="cipher_key").select(
        "config_id", key_id.alias("key_id"), *CHANGE_ORDER
    )
    periods = validity_periods(key_versions, ["config_id", "key_id"])
    return checkpoint_dataframe(
        periods.select("config_id", _version(), "valid_from", "valid_to")
    )


def decrypt_archive(
    archive: DataFrame,
    definitions: DataFrame,
    layouts: Sequence[crypto.CipherLayout] = crypto.KNOWN_LAYOUTS,
) -> DataFrame:
    """Decrypt messages with an unknown cipher layout by trying each layout in order.

    Adds the matching ``layout`` and a ``status``: ``decrypted``, ``plain``, ``unknown_config`` or
    ``undecryptable``. Clients that publish JSON send quoted Base64, which is unquoted first.
    """
    keys = definitions.select(
        "config_id", F.col("cipher_key").alias("_key"), F.lit(True).alias("_known")
    )
    key, attempt = F.col("_key"), F.col("_attempt")
    quoted = F.when(F.col("payload").startswith('"'), F.col("payload"))
    unquoted = F.coalesce(json_string(F.try_parse_json(quoted)), "payload")

    def try_layout(layout: crypto.CipherLayout) -> Column:
        # Each layout is evaluated only for messages that all earlier layouts failed to decrypt.
        return F.concat(F.lit(f"{layout.name}\n"), layout.open(F.col("_data"), key))

    status = (
        F.when(F.col("_known").isNull(), "unknown_config")
        .when(~_is_encrypted(key), "plain")
        .when(attempt.isNotNull(), "decrypted")
        .otherwise("undecryptable")
    )
    layout, plaintext = (F.split(attempt, "\n", 2)[index] for index in (0, 1))
    return (
        lookup_join(archive, keys, ["config_id"], "left")
        .withColumn(
            "_data",
            evaluate_once(F.when(key.isNotNull(), crypto.from_base64(unquoted))),
        )
        .withColumn("_attempt", evaluate_once(F.coalesce(*map(try_layout, layouts))))
        .withColumns({"status": status, "layout": layout})
        .withColumn(
            "payload",
            F.when(F.col("status") == "plain", F.col("payload")).otherwise(plaintext),
        )
        .select(*archive.columns, "status", "layout")
    )


def sign_messages(messages: DataFrame, secret_key: str) -> DataFrame:
    """Set ``signature`` to the HMAC of each message. Sign after encrypting, and use a different secret."""
    return messages.withColumn("signature", _expected_signature(messages, secret_key))


def verify_signatures(messages: DataFrame, secret_key: str) -> DataFrame:
    """Verify each message's signature and add ``verdict``: ``valid``, ``invalid`` or ``unsigned``."""
    verdict = (
        F.when(F.col("signature").isNull(), "unsigned")
        .when(
            ascii_lower("signature") == _expected_signature(messages, secret_key),
            "valid",
        )
        .otherwise("invalid")
    )
    return messages.withColumn("verdict", verdict)


def _expected_signature(messages: DataFrame, secret_key: str) -> Column:
    """Compute the HMAC-SHA256 of the channel, timetoken and stored payload, joined by newlines."""
    fields = (
        F.coalesce(F.col(name).cast("string"), F.lit(""))
        for name in ("channel", "timetoken", "payload")
    )
    return crypto.hmac_sha256(
        messages.sparkSession, F.concat_ws("\n", *fields), secret_key
    )


def _definition_keys(definitions: DataFrame) -> DataFrame:
    return definitions.select(
        "config_id",
        crypto.aes_key_of("cipher_key").alias("_key"),
        F.lit(True).alias("_known"),
    )


def _with_definition_key(
    messages: DataFrame, definitions: DataFrame, broadcast: bool | None = None
) -> DataFrame:
    return lookup_join(
        messages, _definition_keys(definitions), ["config_id"], "left", broadcast
    )


def _with_route_keys(
    messages: DataFrame,
    routes: DataFrame,
    definitions: DataFrame,
    broadcast: bool | None,
) -> DataFrame:
    # Fan-out and decryption run in the same task, so detect hot channels from the row count after fan-out.
    fanned_out = lookup_join(messages, routes, ["channel"], small=False)
    keyed_routes = _with_definition_key(routes, definitions, broadcast)
    return lookup_join(
        messages, keyed_routes, ["channel"], small=False, source=fanned_out
    )


def _version() -> Column:
    return F.struct(*CHANGE_ORDER).alias("_version")


def _is_encrypted(key: Column) -> Column:
    return key.isNotNull() & F.col("payload").isNotNull()


def _try_decrypt(
    messages: DataFrame, key: Column, cipher: Column | None = None
) -> DataFrame:
    """Add ``plaintext``, which is null unless decryption succeeds."""
    cipher = F.col("cipher_mode") if cipher is None else cipher
    return (
        messages.withColumn(
            "_data", F.when(key.isNotNull(), crypto.from_base64(F.col("payload")))
        )
        .withColumn(
            "plaintext", evaluate_once(crypto.decrypt(F.col("_data"), key, cipher))
        )
        .drop("_data")
    )


def _decryption_result_columns(key: Column) -> dict[str, Column]:
    return {
        "payload": F.when(key.isNull(), F.col("payload")).otherwise(F.col("plaintext")),
        "error": F.when(
            _is_encrypted(key) & F.col("plaintext").isNull(), "undecryptable"
        ),
    }
