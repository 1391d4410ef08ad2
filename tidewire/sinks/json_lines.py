"""Daily JSON Lines exports, which other systems can read without this library."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewire.functions import time
from tidewire.schemas import ENVELOPE, ENVELOPE_SCHEMA


def export_json_lines(messages: DataFrame, path: str) -> None:
    """Write messages as JSON Lines, partitioned by ``event_date`` (UTC).

    Uses dynamic partition overwrite, so only the dates present in ``messages`` are replaced.
    No shuffle is needed: logs and landing tables are already ordered by time, so each task writes few dates.
    """
    (
        messages.select(*ENVELOPE, time.event_date().alias("event_date"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .json(path)
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read exported messages with their ``event_date`` partition column. Malformed lines fail the read."""
    df = (
        spark.read.schema(f"{ENVELOPE_SCHEMA}, event_date date")
        .option("mode", "FAILFAST")
        .json(path)
    )
    return df.select("event_date", *ENVELOPE)
