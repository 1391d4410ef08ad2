"""Fan out a feed to any number of subscriptions in a single pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewire.functions import time
from tidewire.functions.text import payload_bytes
from tidewire.operators.catalog import channel_totals
from tidewire.operators.definitions import valid_definitions, validate_subscriptions
from tidewire.operators.encryption import decrypt_by_definition, keys_fit_broadcast
from tidewire.operators.routing import listed_channels
from tidewire.plans.joins import lookup_join
from tidewire.plans.sizing import fits_broadcast
from tidewire.schemas import ENVELOPE, ENVELOPE_SCHEMA
from tidewire.session import cached, cached_to_size, checkpoint_dataframe
from tidewire.sinks.registry import REJECTIONS_SPEC, INCREMENTAL_LINEAGE_SPEC
from tidewire.sinks.table import BatchId, TableSpec, Table
from tidewire.streaming.ingest import quarantine_error_rows
from tidewire.streaming.runner import for_each_batch

_DELIVERY_SCHEMA = f"config_id bigint, delivery_id bigint, {ENVELOPE_SCHEMA}"
_RECORDS_SPEC = TableSpec(
    f"{_DELIVERY_SCHEMA}, event_date date",
    day="event_date",
    sort_by=("config_id", "timetoken"),
    fold=True,
)
_QUARANTINE_SPEC = TableSpec(
    f"{_DELIVERY_SCHEMA}, error string, ciphertext string, cipher_mode string",
    sort_by=("config_id",),
    fold=True,
)
_ACCEPTED_CONFIGS_SPEC = TableSpec(
    "config_id bigint, reference_name string, channels string"
)


class SubscriptionRunner:
    """Routes a stream to every valid definition and maintains these tables under ``destination``:

    ``accepted`` and ``rejected``
        The valid definitions, and the validation failures of the invalid ones.
    ``records``
        Each definition's envelopes, sorted by ``config_id`` to enable data skipping.
    ``quarantine``
        Messages that failed decryption with a definition's key, stored as received.
    ``lineage``
        Delivery totals per reference name and channel.
    """

    def __init__(self, spark: SparkSession, destination: str):
        self.accepted = Table(spark, f"{destination}/accepted", _ACCEPTED_CONFIGS_SPEC)
        self.rejected = Table(spark, f"{destination}/rejected", REJECTIONS_SPEC)
        self.records = Table(spark, f"{destination}/records", _RECORDS_SPEC)
        self.quarantine = Table(spark, f"{destination}/quarantine", _QUARANTINE_SPEC)
        self.lineage = Table(spark, f"{destination}/lineage", INCREMENTAL_LINEAGE_SPEC)
        self._checkpoint = f"{destination}/checkpoint"

    def start(
        self,
        definitions: DataFrame,
        feed: DataFrame,
        every: str | None = None,
        decrypt: bool = False,
    ) -> StreamingQuery:
        """Start the query for a snapshot of the definitions. Invalid ones are recorded and skipped.

        With ``decrypt``, payloads are decrypted for definitions that have a cipher key. Two feed columns
        are optional: ``cipher_mode`` gives each message's encryption mode, and ``delivery_id`` is passed through.
        """
        self.rejected.replace(validate_subscriptions(definitions))
        self.accepted.replace(valid_definitions(definitions))
        # Expand and size the routes once. They contain no cipher keys, and each batch uses a subset of them.
        all_routes = checkpoint_dataframe(
            listed_channels(self.accepted.read(), "config_id", "reference_name")
        )
        can_broadcast_routes = fits_broadcast(all_routes)
        can_broadcast_keys = decrypt and keys_fit_broadcast(definitions)

        def route_messages(rows: DataFrame, routes: DataFrame) -> DataFrame:
            if decrypt and not (can_broadcast_routes or can_broadcast_keys):
                # Both joins shuffle, so join the cipher keys to the routes before fanning out the messages.
                return decrypt_by_definition(
                    rows, definitions, can_broadcast_keys, routes
                )
            routed_rows = lookup_join(
                rows, routes, ["channel"], small=can_broadcast_routes
            )
            return (
                decrypt_by_definition(routed_rows, definitions, can_broadcast_keys)
                if decrypt
                else routed_rows
            )

        def process_batch(rows: DataFrame, batch_id: BatchId) -> None:
            with cached(rows), cached_to_size(
                _get_active_routes(rows, all_routes, can_broadcast_routes)
            ) as active_routes:
                # Broadcasting the active routes would race the join to populate the cache, reading the batch twice.
                routes = (all_routes if can_broadcast_routes else active_routes).select(
                    "config_id", "channel"
                )
                routed_rows = route_messages(rows, routes).withColumn(
                    "event_date", time.event_date()
                )
                if decrypt:
                    quarantine_error_rows(
                        routed_rows, batch_id, self.records.append, self.quarantine
                    )
                else:
                    self.records.append(routed_rows, batch_id)
                # Definitions that share a reference name are one source, so deduplicate to avoid double counting.
                self.lineage.append(
                    active_routes.drop("config_id").distinct(), batch_id
                )

        optional_columns = {"delivery_id": "bigint", "cipher_mode": "string"}
        missing_columns = {
            name: F.lit(None).cast(dtype)
            for name, dtype in optional_columns.items()
            if name not in feed.columns
        }
        return for_each_batch(
            feed.withColumns(missing_columns).select(*ENVELOPE, *optional_columns),
            process_batch,
            self._checkpoint,
            every,
        )

    def outcomes(self) -> DataFrame:
        """Return all deliveries to accepted definitions, with a null ``error`` unless decryption failed."""
        delivery_columns = ("delivery_id", *ENVELOPE)
        quarantined_rows = self.quarantine.read().select(
            "config_id", *delivery_columns, "error"
        )
        deliveries = self.records.read().unionByName(
            quarantined_rows, allowMissingColumns=True
        )
        reference_names = self.accepted.read().select("config_id", "reference_name")
        return lookup_join(deliveries, reference_names, ["config_id"]).select(
            *reference_names.columns, *delivery_columns, "error"
        )

    def records_of(self, config_id: int) -> DataFrame:
        """Return the envelopes delivered to one definition."""
        return (
            self.records.read().where(F.col("config_id") == config_id).select(*ENVELOPE)
        )

    def totals(self) -> DataFrame:
        """Return output statistics for each accepted definition, with zero counts if it has no records."""
        record_stats = (
            self.records.read()
            .groupBy("config_id")
            .agg(
                F.count("*").alias("n_messages"),
                F.count_distinct("channel").alias("n_channels"),
                F.sum(payload_bytes()).alias("payload_bytes"),
                F.min("timetoken").alias("first_timetoken"),
                F.max("timetoken").alias("last_timetoken"),
            )
        )
        accepted_definitions = self.accepted.read().select(
            "config_id", "reference_name"
        )
        return accepted_definitions.join(record_stats, "config_id", "left").fillna(
            0, ["n_messages", "n_channels", "payload_bytes"]
        )


def _get_active_routes(
    rows: DataFrame, routes: DataFrame, can_broadcast_routes: bool
) -> DataFrame:
    """Return the routes that have messages in this batch, joined with their channel totals."""
    totals = channel_totals(rows)
    # The totals have one row per channel, so there is no need to compute them just to detect skewed keys.
    return lookup_join(
        totals, routes, ["channel"], small=can_broadcast_routes, source=totals.limit(0)
    )
