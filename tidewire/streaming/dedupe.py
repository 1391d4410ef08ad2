"""Streaming deduplication with no limit on how late a duplicate can arrive.

A duplicate has the same timetoken as the original, and the table of seen messages is sorted by timetoken.
Each micro-batch is therefore checked only against the stored digests for the minutes it covers.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions import time
from tidewire.functions.text import fingerprint
from tidewire.operators.delivery import drop_null_channels
from tidewire.operators.payloads import parse_readings
from tidewire.plans.joins import lookup_join
from tidewire.session import cached
from tidewire.sinks.merges import aggregate_by_key
from tidewire.sinks.table import BatchId, TableSpec, Table
from tidewire.streaming.view import StreamView

# Two deliveries are duplicates if they match on all of these columns.
_DEDUP_KEY_COLUMNS = ("channel", "timetoken", "publisher", "payload")

_HOURLY_READINGS_SPEC = TableSpec(
    "channel string, hour_start timestamp, n_readings bigint, min_temp double, max_temp double, sum_temp double, "
    "event_date date",
    day="event_date",
    merge=aggregate_by_key(
        ["channel", "hour_start", "event_date"],
        n_readings=F.sum,
        min_temp=F.min,
        max_temp=F.max,
        sum_temp=F.sum,
    ),
)


def _with_digest_and_event_date(messages: DataFrame) -> DataFrame:
    return messages.withColumns(
        {"digest": fingerprint(*_DEDUP_KEY_COLUMNS), "event_date": time.event_date()}
    )


@contextmanager
def _deduplicate_against_seen(rows: DataFrame, seen: Table) -> Iterator[DataFrame]:
    """Yield a DataFrame of the distinct rows whose digest isn't in ``seen``."""
    if seen.is_new():
        yield rows.distinct()
        return
    with cached(rows.distinct()) as distinct_rows:
        seen_digests = seen.read_near(distinct_rows, "timetoken").select("digest")
        # The stored digests may far outnumber the batch, so filter them with a semi join to avoid shuffling them.
        duplicate_digests = lookup_join(
            seen_digests, distinct_rows.select("digest"), ["digest"], "left_semi"
        )
        yield distinct_rows.join(duplicate_digests, "digest", "left_anti")


class DistinctMessages(StreamView):
    """Maintains a table of unique messages, which also serves as the deduplication state."""

    def __init__(self, spark: SparkSession, destination: str):
        super().__init__(spark, destination)
        schema = "channel string, timetoken bigint, publisher string, payload string, digest binary, event_date date"
        spec = TableSpec(schema, day="event_date", sort_by=("timetoken",), fold=True)
        self.messages = self.table("messages", spec)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _with_digest_and_event_date(stream.select(*_DEDUP_KEY_COLUMNS))

    def apply(self, rows: DataFrame, batch_id: BatchId) -> None:
        with _deduplicate_against_seen(rows, self.messages) as new_messages:
            self.messages.append(new_messages, batch_id)

    def result(self) -> DataFrame:
        return self.messages.read().select(*_DEDUP_KEY_COLUMNS)


class ReadingRollup(StreamView):
    """Maintains the count, min, max and mean of deduplicated temperature readings per channel and UTC hour."""

    def __init__(self, spark: SparkSession, destination: str):
        super().__init__(spark, destination)
        seen_schema = "digest binary, timetoken bigint, event_date date"
        self.seen = self.table(
            "seen",
            TableSpec(seen_schema, day="event_date", sort_by=("timetoken",), fold=True),
        )
        self.hours = self.table("hours", _HOURLY_READINGS_SPEC)

    def prepare(self, stream: DataFrame) -> DataFrame:
        readings = _with_digest_and_event_date(
            parse_readings(drop_null_channels(stream)).dropna(subset="temp")
        )
        return readings.select("digest", "channel", "timetoken", "temp", "event_date")

    def apply(self, rows: DataFrame, batch_id: BatchId) -> None:
        with _deduplicate_against_seen(rows, self.seen) as new_readings, cached(
            new_readings
        ):
            measures = dict.fromkeys(
                ("min_temp", "max_temp", "sum_temp"), F.col("temp")
            )
            hourly_updates = new_readings.withColumns(
                {
                    "hour_start": time.event_period_start(time.HOUR),
                    "n_readings": F.lit(1),
                    **measures,
                }
            )
            # Mark readings as seen last, so a replay after a crash between the writes still treats them as new.
            self.hours.append(hourly_updates, batch_id)
            self.seen.append(new_readings.hint("rebalance", "event_date"), batch_id)

    def result(self) -> DataFrame:
        mean_temp = F.col("sum_temp") / F.col("n_readings")
        return self.hours.read().select(
            "channel",
            "hour_start",
            "n_readings",
            "min_temp",
            "max_temp",
            mean_temp.alias("mean_temp"),
        )
