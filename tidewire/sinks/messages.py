"""The landing table, which durably stores received messages for replay."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions import time
from tidewire.operators.routing import Channels, replay_range
from tidewire.schemas import ENVELOPE, ENVELOPE_SCHEMA
from tidewire.sinks.table import BatchId, TableSpec, Table

# Partition by date rather than channel: channel has high cardinality, and partition paths can't
# distinguish null from an empty string. Sorting by channel enables data skipping on channel filters.
MESSAGES_SPEC = TableSpec(
    f"delivery_id bigint, {ENVELOPE_SCHEMA}, origin string, run_number int, event_date date",
    day="event_date",
    sort_by=("channel", "timetoken"),
    fold=True,
)


class MessageTable(Table):
    """A table of message envelopes with their source ``delivery_id`` (if any), ``origin`` and run number."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, MESSAGES_SPEC)

    def next_run(self) -> int:
        """Return the next run number. Only runs that committed a write are counted."""
        return self.manifest().marks.get("run", 0) + 1

    def add(
        self,
        messages: DataFrame,
        batch: BatchId | None = None,
        origin: str = "feed",
        run: int | None = None,
    ) -> None:
        """Append messages in one commit, without a shuffle."""
        run = run or self.next_run()
        df = messages.select(
            (
                "delivery_id"
                if "delivery_id" in messages.columns
                else F.lit(None).alias("delivery_id")
            ),
            *ENVELOPE,
            F.lit(origin).alias("origin"),
            F.lit(run).alias("run_number"),
            time.event_date().alias("event_date"),
        )
        self.append(df, batch, run=run)

    def replay(
        self,
        channels: Channels | None = None,
        after: int | None = None,
        until: int | None = None,
    ) -> DataFrame:
        """Return the envelopes selected by ``replay_range``, scanning only the date partitions in the range."""
        ticks_per_day = time.DAY * time.TICKS_PER_MICROSECOND
        first_day = -math.inf if after is None else after // ticks_per_day
        last_day = math.inf if until is None else until // ticks_per_day
        df = self.read(self.days_where(lambda day: first_day <= day <= last_day))
        # days_where always includes dates outside the years 1 to 9999, so let Spark prune those partitions.
        if after is not None:
            df = df.where(
                F.col("event_date") >= time.day_number_to_date(F.lit(first_day))
            )
        if until is not None:
            df = df.where(
                F.col("event_date") <= time.day_number_to_date(F.lit(last_day))
            )
        return replay_range(df, channels, after, until).select(*ENVELOPE)
