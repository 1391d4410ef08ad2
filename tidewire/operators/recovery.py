"""Retry decryption of quarantined messages with additional keys. ``ciphertext`` holds the original payload.

A key table has a ``config_id``, a ``cipher_key``, and a ``key_id`` that identifies the key in results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.functions import crypto
from tidewire.plans.joins import lookup_join
from tidewire.plans.sizing import shuffle_tasks


def extract_keys_from_changes(changes: DataFrame) -> DataFrame:
    """Extract cipher keys from definition changes, skipping deletes and using ``change_id`` as the ``key_id``."""
    return changes.where(~F.col("deleted")).select(
        "config_id", F.col("change_id").alias("key_id"), "cipher_key"
    )


def usable_keys(keys: DataFrame) -> DataFrame:
    """Deduplicate keys per definition, keeping the highest ``key_id`` of each. Rows with nulls are dropped."""
    keys = keys.select(
        "config_id", "key_id", crypto.aes_key_of("cipher_key").alias("_key")
    ).dropna()
    deduped = keys.groupBy("config_id", "_key").agg(F.max("key_id").alias("key_id"))
    if not deduped.groupBy("config_id", "key_id").count().where("count > 1").isEmpty():
        raise ValueError("a key_id names two different keys of one definition")
    return deduped


def recoverable_messages(quarantined: DataFrame, keys: DataFrame) -> DataFrame:
    """Return messages that any of the ``usable_keys`` decrypts, still encrypted, with the highest matching ``key_id``.

    Duplicate messages are tried only once, and only successful matches are shuffled afterwards.
    """
    columns = quarantined.columns
    tasks = shuffle_tasks(quarantined.sparkSession)
    # A small input can fan out into many decryption attempts, so repartition across all tasks regardless of size.
    deduped = (
        quarantined.groupBy(*columns)
        .agg(F.count("*").alias("_copies"))
        .repartition(tasks, F.xxhash64(*columns))
    )
    decoded = deduped.withColumn("_data", crypto.from_base64(F.col("ciphertext")))
    return (
        lookup_join(decoded, keys, ["config_id"], source=quarantined)
        .where(_decrypt(F.col("_data")).isNotNull())
        .groupBy(*columns, "_copies")
        .agg(F.max("key_id").alias("key_id"))
        .select(
            *columns,
            F.explode(F.array_repeat("key_id", F.col("_copies").cast("int"))).alias(
                "key_id"
            ),
        )
    )


def decrypt_by_key_id(recoverable: DataFrame, keys: DataFrame) -> DataFrame:
    """Decrypt the output of ``recoverable_messages`` into the ``payload`` column."""
    plaintext = _decrypt(crypto.from_base64(F.col("ciphertext")))
    return (
        lookup_join(recoverable, keys, ["config_id", "key_id"])
        .withColumn("payload", plaintext)
        .drop("_key")
    )


def _decrypt(ciphertext: Column) -> Column:
    return crypto.decrypt(ciphertext, F.col("_key"), F.col("cipher_mode"))
