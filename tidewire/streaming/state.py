"""Current-state tables, upserted after each micro-batch: latest messages, acknowledgements and connections."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions import time
from tidewire.operators import outages
from tidewire.operators.payloads import command_signals, match_acks
from tidewire.plans.joins import lookup_join
from tidewire.session import cached
from tidewire.sinks.merges import keep_latest_version
from tidewire.sinks.table import BatchId, TableSpec
from tidewire.streaming.view import StreamView


class LatestMessages(StreamView):
    """Maintains the latest message and message count for each channel and publisher.

    The state is one row per key and doesn't grow over time, so it suits Spark's state store.
    Update mode emits only the keys that changed in each batch.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, destination: str):
        super().__init__(spark, destination)
        schema = (
            "channel string, publisher string, delivery_id bigint, timetoken bigint, "
            "payload string, subscription string, n_messages bigint"
        )
        self.latest = self.table(
            "latest",
            TableSpec(
                schema,
                merge=keep_latest_version(["channel", "publisher"], "n_messages"),
            ),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        latest_message = F.max(
            F.struct("timetoken", "delivery_id", "payload", "subscription")
        )
        return (
            stream.dropna(subset=["channel", "publisher"])
            .groupBy("channel", "publisher")
            .agg(latest_message.alias("latest"), F.count("*").alias("n_messages"))
            .select("channel", "publisher", "latest.*", "n_messages")
        )

    def apply(self, rows: DataFrame, batch_id: BatchId) -> None:
        # Omit the batch ID: a replayed batch must run for the state store to commit it. The upsert is idempotent.
        self.latest.append(rows)

    def result(self) -> DataFrame:
        return self.latest.read()


def _keep_first_ack(matches: DataFrame) -> DataFrame:
    command_keys = ("delivery_id", "channel", "request_id", "timetoken", "event_date")
    first_ack = F.min(
        F.when(
            F.col("ack_delivery_id").isNotNull(),
            F.struct("latency_ticks", "ack_delivery_id"),
        )
    )
    return (
        matches.groupBy(*command_keys)
        .agg(first_ack.alias("ack"))
        .select(*command_keys, "ack.*")
    )


class CommandAcks(StreamView):
    """Matches each command to its first acknowledgement within the timeout, or to nulls if there is none yet.

    Commands and acknowledgements can arrive out of order and days late, so both are stored. Each batch
    recomputes matches only for the requests it contains, within the minutes around its timetokens.
    """

    def __init__(
        self, spark: SparkSession, destination: str, timeout_seconds: int = 60
    ):
        super().__init__(spark, destination)
        self.timeout_seconds = timeout_seconds
        base_schema = (
            "delivery_id bigint, channel string, request_id string, timetoken bigint"
        )
        signals_schema = f"{base_schema}, is_ack boolean, event_date date"
        matches_schema = f"{base_schema}, ack_delivery_id bigint, latency_ticks bigint, event_date date"
        self.signals = self.table(
            "signals",
            TableSpec(
                signals_schema, day="event_date", sort_by=("timetoken",), fold=True
            ),
        )
        self.matches = self.table(
            "matches",
            TableSpec(matches_schema, day="event_date", merge=_keep_first_ack),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return command_signals(stream).withColumn("event_date", time.event_date())

    def apply(self, rows: DataFrame, batch_id: BatchId) -> None:
        with cached(rows):
            is_first_batch = self.signals.is_new()
            self.signals.append(rows, batch_id)
            with (
                nullcontext(rows)
                if is_first_batch
                else cached(self._signals_near(rows))
            ) as signals:
                matches = match_acks(signals, self.timeout_seconds)
                self.matches.append(
                    matches.withColumn("event_date", time.event_date()), batch_id
                )

    def _signals_near(self, rows: DataFrame) -> DataFrame:
        candidate_signals = self.signals.read_near(
            rows, "timetoken", self.timeout_seconds * time.SECOND
        )
        join_keys = ["channel", "request_id"]
        return lookup_join(
            candidate_signals,
            rows.select(*join_keys).distinct(),
            join_keys,
            "left_semi",
        )

    def result(self) -> DataFrame:
        return self.matches.read().drop("event_date")


class ConnectionStates(StreamView):
    """Maintains each receiver's current connection state.

    A late ``connected`` event changes which retries count, so the events since each receiver's last
    connection are stored. Each batch recomputes the state of the affected receivers from those events.
    """

    def __init__(self, spark: SparkSession, destination: str):
        super().__init__(spark, destination)
        events_schema = (
            "event_id bigint, config_id bigint, occurred_at timestamp, status string"
        )
        states_schema = (
            "config_id bigint, state string, last_event_at timestamp, down_since timestamp, "
            "n_failed_retries bigint, revision bigint"
        )
        self.recent = self.table(
            "recent_events",
            TableSpec(events_schema, merge=outages.events_since_last_connect),
        )
        self.states = self.table(
            "states",
            TableSpec(
                states_schema, merge=keep_latest_version(["config_id"], "revision")
            ),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(F.col("status").isin(*outages.STATUSES)).select(
            *self.recent.columns
        )

    def apply(self, rows: DataFrame, batch_id: BatchId) -> None:
        self.recent.append(rows, batch_id)
        affected_events = lookup_join(
            self.recent.read(),
            rows.select("config_id").distinct(),
            ["config_id"],
            "left_semi",
        )
        revision = F.lit(self.recent.manifest().version)
        self.states.append(
            outages.connection_state(affected_events).withColumn("revision", revision),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.states.read().drop("revision")
