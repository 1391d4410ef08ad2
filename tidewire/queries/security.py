"""Queries for encrypted and signed messages. The default keys are for demonstration only; pass your own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions.crypto import decoded_length
from tidewire.jobs import archives
from tidewire.jobs.redrive import Redrive
from tidewire.operators import encryption
from tidewire.operators.recovery import extract_keys_from_changes
from tidewire.queries import sql
from tidewire.schemas import ENVELOPE
from tidewire.session import new_work_dir
from tidewire.sources.logs import read_table, stream_table
from tidewire.streaming.fanout import SubscriptionRunner
from tidewire.streaming.ingest import SealedReceiver

DEMO_ARCHIVE_KEY = "demo-archive-key"
DEMO_NEXT_KEY = "demo-next-key"
DEMO_SIGNING_SECRET = "demo-signing-secret"


def encrypted_subscribe_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the encrypted messages as a stream, and return each with its decrypted payload or error."""
    receiver = SealedReceiver(spark, new_work_dir(spark, "sealed"))
    definitions_df = read_table(spark, data_dir, "subscription_configs")
    receiver.start(
        stream_table(spark, data_dir, "sealed_messages"), definitions_df
    ).awaitTermination()
    return receiver.outcomes()


def redrive_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the encrypted messages, redrive the quarantined ones, and return each message's final state.

    The redrive retries decryption with keys from later config changes.
    """
    receiver = SealedReceiver(spark, new_work_dir(spark, "redrive"))
    definitions_df = read_table(spark, data_dir, "subscription_configs")
    receiver.start(
        stream_table(spark, data_dir, "sealed_messages"), definitions_df
    ).awaitTermination()
    keys_df = extract_keys_from_changes(read_table(spark, data_dir, "config_changes"))
    Redrive(receiver.quarantine, receiver.records).with_definition_keys(keys_df)

    state = F.when(F.col("key_id").isNull(), "landed").otherwise("recovered")
    ingested_df = receiver.records.read().withColumns(
        {"state": state, "change_id": F.col("key_id")}
    )
    failed_df = receiver.quarantine.read().withColumns(
        {"state": F.lit("quarantined"), "payload": F.col("ciphertext")}
    )
    combined_df = ingested_df.unionByName(failed_df, allowMissingColumns=True)
    return combined_df.select("sealed_id", "config_id", *ENVELOPE, "state", "change_id")


def run_keyed_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all valid definitions in a single pass over the encrypted messages, each with its own cipher key."""
    runner = SubscriptionRunner(spark, new_work_dir(spark, "keyed-subscriptions"))
    feed_df = stream_table(spark, data_dir, "sealed_messages").withColumnRenamed(
        "sealed_id", "delivery_id"
    )
    runner.start(
        read_table(spark, data_dir, "subscription_configs"), feed_df, decrypt=True
    ).awaitTermination()
    return runner.outcomes().withColumnRenamed("delivery_id", "sealed_id")


def encrypt_payloads(
    spark: SparkSession, data_dir: str, cipher_key: str = DEMO_ARCHIVE_KEY
) -> DataFrame:
    """Write an encrypted copy of the feed log, and return it with each payload's size in bytes."""
    feed_df = read_table(spark, data_dir, "feed_messages").drop("received_at")
    encrypted_df = archives.write_encrypted_log(
        feed_df, cipher_key, new_work_dir(spark, "encrypted-log")
    )
    return encrypted_df.withColumn("n_bytes", decoded_length(F.col("payload")))


def decrypt_with_key_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decrypt messages across key rotations, and report which key succeeded."""
    encrypted_df = read_table(spark, data_dir, "sealed_messages").drop(
        "publisher", "subscription", "signature"
    )
    decrypted_df = encryption.decrypt_with_key_history(
        encrypted_df,
        read_table(spark, data_dir, "subscription_configs"),
        read_table(spark, data_dir, "config_changes"),
    )
    return decrypted_df.select(
        "sealed_id", "config_id", "channel", "timetoken", "status", "payload"
    )


def decrypt_service_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decrypt messages whose cipher mode is unknown, and report the ciphertext layout detected for each."""
    archive_df = read_table(spark, data_dir, "sealed_messages").drop(
        "cipher_mode", "signature"
    )
    return encryption.decrypt_archive(
        archive_df, read_table(spark, data_dir, "subscription_configs")
    )


def rotate_cipher_key(
    spark: SparkSession, data_dir: str, new_cipher_key: str = DEMO_NEXT_KEY
) -> DataFrame:
    """Write a copy of the messages re-encrypted with a new key, and return each with its rotation status."""
    rekeyed_df = archives.write_rekeyed_log(
        read_table(spark, data_dir, "sealed_messages"),
        read_table(spark, data_dir, "subscription_configs"),
        new_cipher_key,
        new_work_dir(spark, "rekeyed-log"),
    )
    n_bytes = F.when(F.col("status") == "rotated", decoded_length(F.col("payload")))
    return rekeyed_df.select(
        "sealed_id",
        "channel",
        "timetoken",
        "status",
        "cipher_mode",
        "payload",
        n_bytes.alias("n_bytes"),
    )


def sign_messages(
    spark: SparkSession, data_dir: str, secret_key: str = DEMO_SIGNING_SECRET
) -> DataFrame:
    """Write a signed copy of the feed log, and return it."""
    feed_df = read_table(spark, data_dir, "feed_messages").drop("received_at")
    return archives.write_signed_log(
        feed_df, secret_key, new_work_dir(spark, "signed-log")
    )


_SIGNATURE = sql.hmac_sha256(
    "concat(channel, chr(10), timetoken, chr(10), payload)", DEMO_SIGNING_SECRET
)

SIGN_MESSAGES_SQL = f"SELECT delivery_id, {sql.ENVELOPE_COLUMNS}, {_SIGNATURE} AS signature FROM feed_messages"


def verify_signatures(
    spark: SparkSession, data_dir: str, secret_key: str = DEMO_SIGNING_SECRET
) -> DataFrame:
    """Report whether each message in ``sealed_messages`` has a valid, invalid or missing signature."""
    verified_df = encryption.verify_signatures(
        read_table(spark, data_dir, "sealed_messages"), secret_key
    )
    return verified_df.select("sealed_id", "channel", "timetoken", "verdict")


VERIFY_SIGNATURES_SQL = f"""
    SELECT sealed_id, channel, timetoken,
           CASE WHEN signature IS NULL THEN 'unsigned'
                WHEN {sql.ascii_lower("signature")} = {_SIGNATURE} THEN 'valid' ELSE 'invalid' END AS verdict
    FROM sealed_messages
"""
