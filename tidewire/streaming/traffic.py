"""Streaming event-time traffic views: window counts, publisher floods, sessions and channel silences."""

from __future__ import annotations

from contextlib import nullcontext
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions import time
from tidewire.functions.text import payload_bytes
from tidewire.operators import traffic
from tidewire.options import DEFAULTS
from tidewire.plans.joins import interval_join, lookup_join
from tidewire.schemas import MESSAGE_LOG_SCHEMA
from tidewire.session import cached, checkpoint_dataframe
from tidewire.sinks.merges import aggregate_by_key, sum_signed_rows
from tidewire.sinks.table import (
    BatchId,
    TableSpec,
    build_covering_ranges,
    collect_epoch_minutes,
)
from tidewire.streaming.view import StreamView


def _build_volume_spec(key: str, merge_with=F.sum) -> TableSpec:
    return TableSpec(
        f"{key} string, window_start timestamp, n_messages bigint, payload_bytes bigint, event_date date",
        day="event_date",
        sort_by=("window_start",),
        merge=aggregate_by_key(
            [key, "window_start", "event_date"],
            n_messages=merge_with,
            payload_bytes=merge_with,
        ),
    )


def _to_window_volumes(messages: DataFrame, key: str, window_seconds: int) -> DataFrame:
    """Map each message to its key, tumbling window, message count (1) and payload size."""
    window_start = time.event_period_start(window_seconds * time.SECOND)
    return messages.select(
        key,
        window_start.alias("window_start"),
        F.lit(1).cast("bigint").alias("n_messages"),
        payload_bytes().alias("payload_bytes"),
        time.utc_date(window_start).alias("event_date"),
    )


class WindowCounts(StreamView):
    """Counts messages and payload bytes per channel in tumbling windows.

    A delivery received more than ``lateness_seconds`` after its event time goes to ``too_late`` instead.
    Lateness uses the row's own timestamps rather than a watermark, so backlogs and restarts don't affect it.
    """

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        window_seconds: int = 300,
        lateness_seconds: int = 3600,
    ):
        super().__init__(spark, destination)
        self.window_seconds = window_seconds
        self.lateness_seconds = lateness_seconds
        self.counts = self.table("counts", _build_volume_spec("channel"))
        self.too_late = self.table("too_late", TableSpec(MESSAGE_LOG_SCHEMA, fold=True))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        lag_us = F.unix_micros("received_at") - time.event_micros()
        return stream_df.select(
            *self.too_late.columns,
            (lag_us > self.lateness_seconds * time.SECOND).alias("is_late"),
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.counts.append(
            _to_window_volumes(
                batch_df.where(~F.col("is_late")), "channel", self.window_seconds
            ),
            batch_id,
        )
        self.too_late.append(batch_df.where("is_late"), batch_id)

    def result(self) -> DataFrame:
        return self.counts.read().drop("event_date")


class PublisherFloods(StreamView):
    """Detects floods: sliding windows in which a publisher sent at least ``threshold`` messages.

    Counts are stored per slide interval (step), so a message is stored once rather than once per window.
    After each micro-batch, the affected windows are re-aggregated and those meeting the threshold are upserted.
    """

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        window_seconds: int = 60,
        slide_seconds: int = 15,
        threshold: int = 20,
    ):
        if window_seconds % slide_seconds:
            raise ValueError("a window must be a whole number of slides")
        super().__init__(spark, destination)
        self.window_seconds = window_seconds
        self.slide_seconds = slide_seconds
        self.threshold = threshold
        self.steps = self.table("steps", _build_volume_spec("publisher"))
        # Window totals never decrease, so merging with max keeps the latest values.
        self.floods = self.table(
            "floods", _build_volume_spec("publisher", merge_with=F.max)
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _to_window_volumes(
            stream_df.dropna(subset="publisher"), "publisher", self.slide_seconds
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        is_first_batch = self.steps.is_new()
        self.steps.append(batch_df, batch_id)
        with (
            nullcontext(self.steps.read())
            if is_first_batch
            else cached(self._touched_by(batch_df))
        ) as steps:
            self.floods.append(self._floods(steps), batch_id)

    def _touched_by(self, batch_df: DataFrame) -> DataFrame:
        return self._around(
            batch_df,
            self.steps.read_near(
                batch_df, "window_start", self.window_seconds * time.SECOND
            ),
        )

    def _around(self, target_steps: DataFrame, steps: DataFrame) -> DataFrame:
        """Return the steps of every window that contains one of ``target_steps``.

        Adjacent windows may be partially included. This is safe because their totals can only be undercounted.
        """
        period = time.floor_div(
            F.unix_micros("window_start"), self.window_seconds * time.SECOND
        )
        nearby_periods = target_steps.select(
            "publisher", F.explode(F.sequence(period - 1, period + 1)).alias("period")
        ).distinct()
        return lookup_join(
            steps.withColumn("period", period),
            nearby_periods,
            ["publisher", "period"],
            "left_semi",
        )

    def _floods(self, steps: DataFrame) -> DataFrame:
        # A flood must have a step with at least threshold * slide / window messages, which prunes nearly all windows.
        candidate_steps = steps.where(
            F.col("n_messages") * self.window_seconds
            >= self.threshold * self.slide_seconds
        )
        window = F.window(
            "window_start",
            f"{self.window_seconds} seconds",
            f"{self.slide_seconds} seconds",
        )
        return (
            self._around(candidate_steps, steps)
            .groupBy("publisher", window)
            .agg(
                F.sum("n_messages").alias("n_messages"),
                F.sum("payload_bytes").alias("payload_bytes"),
            )
            .where(F.col("n_messages") >= self.threshold)
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "event_date": time.utc_date("window.start"),
                }
            )
        )

    def result(self) -> DataFrame:
        return self.floods.read().drop("event_date")


class _ActivityRuns(StreamView):
    """Incrementally maintains a table of ``traffic.activity_runs`` per key, allowing arbitrarily late messages.

    Each run is stored with its ``reach``: the event-time interval from ``since_us`` to ``until_us`` in which a
    message can change it. Runs are partitioned by that interval's end date. Each micro-batch reads only the runs
    whose interval contains one of its event times, merges them with its messages, then retracts the old rows and
    inserts the new ones in a single commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        gap_seconds: int,
        keys: tuple[str, ...],
        reach: dict[str, Column],
    ):
        super().__init__(spark, destination)
        self.gap_seconds = gap_seconds
        self._keys = keys
        self._reach = reach
        key_ddl = "".join(f"{key} string, " for key in keys)
        time_ddl = "first_us bigint, last_us bigint, since_us bigint, until_us bigint"
        schema = f"{key_ddl}{time_ddl}, n_messages bigint, sign int, day date"
        self.runs = self.table(
            "runs",
            TableSpec(
                schema, day="day", sort_by=("until_us",), merge=sum_signed_rows("sign")
            ),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*self._keys, "timetoken")

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(
            traffic.activity_spans(batch_df, self.gap_seconds, *self._keys)
        ) as spans:
            affected_runs = self.reached_by(spans)
            combined_spans = spans.unionByName(
                self._as_spans(affected_runs).select(*spans.columns)
            )
            merged_runs = traffic.activity_runs(
                combined_spans, self.gap_seconds, *self._keys
            ).where("n_messages > 0")
            day = time.day_number_to_date(time.floor_div(F.col("until_us"), time.DAY))
            inserts = (
                merged_runs.withColumns(self._reach)
                .withColumns({"sign": F.lit(1), "day": day})
                .select(*self.runs.columns)
            )
            self.runs.append(
                inserts.unionByName(affected_runs.withColumn("sign", F.lit(-1))),
                batch_id,
            )

    def reached_by(self, spans: DataFrame) -> DataFrame:
        """Return the stored runs that the given ``traffic.activity_spans`` can affect.

        A span is always shorter than a run's ``reach`` interval, so they overlap only if the interval
        contains one of the span's endpoints.
        """
        # Join on a hash of the key so that null keys also match.
        join_key = F.xxhash64(self._keys[0])
        since = F.col("since_us")
        until = F.col("until_us")
        endpoints = (
            spans.groupBy(
                join_key.alias("key"),
                time.floor_div(F.col("first_us"), self.gap_seconds * time.SECOND),
            )
            .agg(
                F.array_distinct(F.array(F.min("first_us"), F.max("last_us"))).alias(
                    "ends"
                )
            )
            .select("key", F.explode("ends").alias("at"))
        )
        if self.runs.is_new() or not (
            minutes := collect_epoch_minutes(endpoints, F.col("at"))
        ):
            return self.runs.read(())
        # These range predicates are pushed down to the scan, which skips non-matching row groups.
        ranges = build_covering_ranges(minutes)
        predicates = (
            (until.isNull() | (until >= low)) & (since.isNull() | (since <= high))
            for low, high in ranges
        )
        stored_runs = self.runs.read(
            self.runs.days_where(
                lambda day: day >= minutes[0] * time.MINUTE // time.DAY
            )
        )
        run_intervals = stored_runs.where(reduce(or_, predicates)).withColumns(
            {
                "key": join_key,
                "valid_from": F.timestamp_micros(since),
                "valid_to": F.timestamp_micros(until + 1),
            }
        )
        with cached(
            lookup_join(
                run_intervals, endpoints.select("key").distinct(), ["key"], "left_semi"
            )
        ) as candidates:
            return checkpoint_dataframe(
                interval_join(endpoints, candidates, ["key"], F.col("at"))
                .select(*self.runs.columns)
                .distinct()
            )

    def _as_spans(self, runs: DataFrame) -> DataFrame:
        return runs


class PublisherSessions(_ActivityRuns):
    """Sessionizes each publisher's messages, starting a new session after a gap of more than ``gap_seconds``."""

    def __init__(self, spark: SparkSession, destination: str, gap_seconds: int = 1800):
        gap_us = gap_seconds * time.SECOND
        reach = {
            "since_us": F.col("first_us") - gap_us,
            "until_us": F.col("last_us") + gap_us,
        }
        super().__init__(
            spark, destination, gap_seconds, ("publisher", "channel"), reach
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return super().prepare(stream_df.dropna(subset="publisher"))

    def result(self) -> DataFrame:
        return traffic.publisher_sessions(self.runs.read())


class ChannelSilences(_ActivityRuns):
    """Detects periods of channel inactivity long enough for a subscribe request to time out."""

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        gap_seconds: int = DEFAULTS["subscribe_timeout"],
    ):
        reach = {"since_us": F.col("paused_us"), "until_us": F.col("resumed_us")}
        super().__init__(spark, destination, gap_seconds, ("channel",), reach)

    def result(self) -> DataFrame:
        return traffic.channel_silences(
            self.runs.read().withColumnRenamed("until_us", "resumed_us"),
            self.gap_seconds,
        )

    def _as_spans(self, runs: DataFrame) -> DataFrame:
        """Convert runs to spans, adding zero-message placeholders for adjacent runs to avoid reading them."""
        boundaries = runs.select(
            "channel",
            F.explode(F.array_compact(F.array("since_us", "until_us"))).alias(
                "first_us"
            ),
        )
        placeholders = boundaries.withColumns(
            {"last_us": F.col("first_us"), "n_messages": F.lit(0)}
        )
        return runs.select(*placeholders.columns).unionByName(placeholders)
