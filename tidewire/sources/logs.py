"""Batch and streaming readers for tables and append-only logs, using explicit schemas."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.plans.sizing import shuffle_tasks
from tidewire.schemas import MESSAGE_LOG_SCHEMA, TABLE_SCHEMAS
from tidewire.sinks.files import is_file

_BATCH_BYTES_PER_TASK = 256 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``. The schema is inferred only for tables not in ``TABLE_SCHEMAS``."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table from ``data_dir`` as a stream."""
    return stream_log(
        spark,
        table_path(data_dir, name),
        TABLE_SCHEMAS[name],
        files_per_batch=files_per_batch,
    )


def stream_log(
    spark: SparkSession,
    path: str,
    schema: str = MESSAGE_LOG_SCHEMA,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a log of Parquet or JSON files as a stream, starting from the first file.

    Progress is tracked as the set of processed files, so late messages are never skipped. A backlog is
    processed in micro-batches of ``files_per_batch`` files, or by default in batches sized for the cluster.
    """
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("maxFileAge", "36500d")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", shuffle_tasks(spark) * _BATCH_BYTES_PER_TASK
        )
    if is_file(spark, path):
        # The file source requires a directory or glob, so build a glob that matches only this file.
        file_name = path.rpartition("/")[2]
        path = (
            path.removesuffix(file_name)
            + "{"
            + re.sub(r"([\\{}\[\]*?,])", r"\\\1", file_name)
            + "}"
        )
    return reader.load(path)


def read_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read JSON Lines dumps as text, returning each ``line`` with its ``file_name``."""
    lines = spark.read.option("recursiveFileLookup", True).text(path)
    return lines.select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )
