"""Jobs that derive a new table from a message log. Each reads back and returns its output."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewire.operators import encryption, estimates, payloads


def _write_to_new_path(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet and read it back. The path must not exist, so a job can never overwrite its own input."""
    df.write.parquet(path, mode="errorifexists")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_encrypted_log(messages: DataFrame, cipher_key: str, path: str) -> DataFrame:
    """Write the messages with their payloads encrypted."""
    return _write_to_new_path(encryption.encrypt_payloads(messages, cipher_key), path)


def write_signed_log(messages: DataFrame, secret_key: str, path: str) -> DataFrame:
    """Write the messages with a ``signature`` column for tamper detection."""
    return _write_to_new_path(encryption.sign_messages(messages, secret_key), path)


def write_rekeyed_log(
    encrypted: DataFrame, definitions: DataFrame, new_cipher_key: str, path: str
) -> DataFrame:
    """Re-encrypt messages with the new key where possible, and write all of them with a ``status`` column."""
    return _write_to_new_path(
        encryption.rotate_cipher_key(encrypted, definitions, new_cipher_key), path
    )


def write_readings(deliveries: DataFrame, path: str) -> DataFrame:
    """Write the sensor readings as a typed table."""
    columns = (
        "delivery_id",
        "channel",
        "timetoken",
        "publisher",
        "temp",
        "battery",
        "firmware",
        "n_mistyped",
    )
    return _write_to_new_path(
        payloads.parse_readings(deliveries).select(*columns), path
    )


def write_publisher_sketches(messages: DataFrame, path: str) -> DataFrame:
    """Write daily sketches for estimating distinct publisher counts over any date range."""
    return _write_to_new_path(estimates.publisher_sketches(messages), path)
