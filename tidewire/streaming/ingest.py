"""Streaming ingestion of messages from a log or remote feed into landing tables.

Late and duplicate messages are not filtered out. Each job checkpoints its offsets and resumes from
them on restart. ``every`` is the trigger interval; see ``runner.for_each_batch``.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import CaseInsensitiveDict
from pyspark.sql.streaming import StreamingQuery

from tidewire.functions.crypto import GCM, PER_MESSAGE
from tidewire.operators.encryption import (
    check_cipher,
    decrypt_by_definition,
    decrypt_payloads,
    keys_fit_broadcast,
)
from tidewire.operators.envelope import check_envelope
from tidewire.operators.routing import replay_range
from tidewire.options import Subscription
from tidewire.plans.sizing import shuffle_tasks
from tidewire.schemas import ENVELOPE, ENVELOPE_SCHEMA, MESSAGE_LOG_SCHEMA
from tidewire.session import cached
from tidewire.sinks.files import HadoopDirectory
from tidewire.sinks.messages import MessageTable
from tidewire.sinks.registry import FLOWS_SPEC
from tidewire.sinks.table import BatchId, TableSpec, Table
from tidewire.sources.connector import read_feed
from tidewire.sources.logs import stream_log
from tidewire.streaming.groups import ChannelGroups
from tidewire.streaming.runner import drain_and_stop, for_each_batch

_QUARANTINE_SPEC = TableSpec(
    f"delivery_id bigint, {ENVELOPE_SCHEMA}, error string, ciphertext string, cipher_mode string",
    fold=True,
    optional=("delivery_id",),
)

_BATCH_ROWS_PER_TASK = 1_000_000
_IMMEDIATE_TRIGGER_INTERVAL = "0 seconds"


def write_message_stream(
    stream: DataFrame,
    table: MessageTable,
    checkpoint_path: str,
    every: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append a stream of messages to a landing table, with one atomic commit per micro-batch.

    Each batch's row count and timetoken range are reported in the query progress as the ``landed`` metrics.
    """
    observed_stream = stream.select(
        *(column for column in stream.columns if column in table.columns)
    ).observe(
        "landed",
        F.count("*").alias("n_messages"),
        F.min("timetoken").alias("first_timetoken"),
        F.max("timetoken").alias("last_timetoken"),
    )
    return for_each_batch(
        observed_stream,
        partial(table.add, run=table.next_run()),
        checkpoint_path,
        every,
        query_name,
    )


def quarantine_error_rows(
    rows: DataFrame,
    batch_id: BatchId,
    write_valid: Callable[[DataFrame, BatchId], None],
    quarantine: Table,
) -> None:
    """Pass rows with a null ``error`` to ``write_valid`` and append the rest to ``quarantine``."""
    with cached(rows):
        write_valid(rows.where(F.col("error").isNull()), batch_id)
        quarantine.append(rows.where(F.col("error").isNotNull()), batch_id)


def subscribe(
    spark: SparkSession,
    subscription: Subscription,
    source: str,
    file_format: str = "parquet",
    after: int | None = None,
    files_per_batch: int | None = None,
    undecryptable: str = "fail",
    cipher: str = GCM,
) -> DataFrame:
    """Stream the envelopes on a subscription's channels from the log at ``source``.

    The options are validated first. Payloads are decrypted if the subscription has a cipher key;
    ``cipher`` and ``undecryptable`` are passed to ``decrypt_payloads`` as the cipher and error-handling mode.
    """
    subscription.validate()
    log_stream = stream_log(
        spark,
        source,
        _with_cipher_mode_field(ENVELOPE_SCHEMA, cipher),
        file_format,
        files_per_batch,
    )
    envelopes = check_envelope(
        replay_range(log_stream, subscription.channel_names, after)
    )
    if subscription.cipher_key is None:
        return envelopes
    return decrypt_payloads(envelopes, subscription.cipher_key, cipher, undecryptable)


def _with_cipher_mode_field(schema: str, cipher: str) -> str:
    check_cipher(cipher)
    return f"{schema}, cipher_mode string" if cipher == PER_MESSAGE else schema


class Subscriber:
    """Ingests one subscription and manages its ``messages`` table, ``lineage`` table and checkpoint.

    With ``undecryptable="quarantine"``, messages that fail decryption are written to ``quarantine`` with
    their ciphertext, so ``jobs.redrive.Redrive`` can recover them.
    """

    def __init__(self, spark: SparkSession, destination: str):
        self.spark = spark
        self.messages = MessageTable(spark, f"{destination}/messages")
        self.quarantine = Table(spark, f"{destination}/quarantine", _QUARANTINE_SPEC)
        self.lineage = Table(spark, f"{destination}/lineage", FLOWS_SPEC)
        self._checkpoint = f"{destination}/checkpoint"

    def follow_log(
        self,
        subscription: Subscription,
        source: str,
        every: str | None = None,
        cipher: str = GCM,
        **reading,
    ) -> StreamingQuery:
        """Ingest the subscription's messages from a log. ``reading`` options are forwarded to ``subscribe``."""
        stream = subscribe(self.spark, subscription, source, cipher=cipher, **reading)
        return self._start(stream, subscription, source, cipher, every)

    def follow_feed(
        self,
        options: Mapping[str, str],
        every: str | None = None,
        undecryptable: str = "fail",
        cipher: str = GCM,
    ) -> StreamingQuery:
        """Ingest messages from a remote feed using the given ``channel_feed`` source options.

        A backlog is processed in batches sized for the cluster unless ``max-batch-rows`` is set. Without
        ``every``, this blocks until all available data is processed and the query has stopped.
        """
        stream = read_feed(
            self.spark, self._source_options(options, every), undecryptable, cipher
        )
        subscription = Subscription.from_properties(options)
        query = self._start(
            stream,
            subscription,
            options["adapter"],
            cipher,
            every or _IMMEDIATE_TRIGGER_INTERVAL,
        )
        return query if every else drain_and_stop(query)

    def follow_groups(
        self,
        subscription: Subscription,
        source: str,
        membership_path: str,
        changes_path: str,
        groups: Collection[str] | None = None,
        every: str | None = None,
        cipher: str = GCM,
    ) -> StreamingQuery:
        """Ingest deliveries from a log for the selected ``ChannelGroups`` and the subscription's own channels.

        If the subscription has a cipher key, payloads are decrypted and failures are quarantined.
        """
        subscription.validate()
        log_stream = stream_log(
            self.spark, source, _with_cipher_mode_field(MESSAGE_LOG_SCHEMA, cipher)
        ).drop("subscription")
        return self._start_groups(
            log_stream,
            subscription,
            source,
            ChannelGroups(membership_path, changes_path, groups),
            cipher,
            every,
        )

    def follow_feed_groups(
        self,
        options: Mapping[str, str],
        groups: ChannelGroups,
        every: str | None = None,
        cipher: str = GCM,
    ) -> StreamingQuery:
        """Ingest group deliveries as in ``follow_groups``, reading a remote feed as in ``follow_feed``."""
        source_options = self._source_options(
            {**options, **groups.source_options(self.spark), "cipher-key": None}, every
        )
        feed = read_feed(self.spark, source_options, cipher=cipher)
        subscription = Subscription.from_properties(options)
        query = self._start_groups(
            feed,
            subscription,
            options["adapter"],
            groups,
            cipher,
            every or _IMMEDIATE_TRIGGER_INTERVAL,
        )
        return query if every else drain_and_stop(query)

    def outcomes(self) -> DataFrame:
        """Return all envelopes received so far, with a null ``error`` unless decryption failed."""
        quarantined_rows = self.quarantine.read().select(*ENVELOPE, "error")
        return self.messages.replay().unionByName(
            quarantined_rows, allowMissingColumns=True
        )

    def _source_options(
        self, options: Mapping[str, str], every: str | None
    ) -> Mapping[str, str]:
        defaults = {
            "ledger-path": HadoopDirectory(
                self.spark, f"{self._checkpoint}/ledger"
            ).path,
            "max-batch-rows": str(shuffle_tasks(self.spark) * _BATCH_ROWS_PER_TASK),
            "catch-up": str(every is None),
        }
        return CaseInsensitiveDict({**defaults, **options})

    def _start(
        self,
        stream: DataFrame,
        subscription: Subscription,
        source: str,
        cipher: str,
        every: str | None,
    ) -> StreamingQuery:
        self._register(subscription, source)
        if "ciphertext" not in stream.columns:
            return write_message_stream(
                stream,
                self.messages,
                self._checkpoint,
                every,
                subscription.reference_name,
            )
        return for_each_batch(
            stream,
            self._keeper(cipher),
            self._checkpoint,
            every,
            subscription.reference_name,
        )

    def _start_groups(
        self,
        stream: DataFrame,
        subscription: Subscription,
        source: str,
        groups: ChannelGroups,
        cipher: str,
        every: str | None,
    ) -> StreamingQuery:
        route_deliveries = groups.router(self.spark, subscription.channel_names)
        write_batch = self._keeper(cipher)

        def process_batch(rows: DataFrame, batch_id: BatchId) -> None:
            routed_rows = route_deliveries(rows)
            cipher_key = subscription.cipher_key
            write_batch(
                (
                    routed_rows
                    if cipher_key is None
                    else decrypt_payloads(routed_rows, cipher_key, cipher, "quarantine")
                ),
                batch_id,
            )

        self._register(subscription, source, any_channel=True)
        return for_each_batch(
            stream, process_batch, self._checkpoint, every, subscription.reference_name
        )

    def _keeper(self, cipher: str) -> Callable[[DataFrame, BatchId], None]:
        """Return a batch writer for one run. It quarantines decryption failures with the attempted cipher mode."""
        append_messages = partial(self.messages.add, run=self.messages.next_run())

        def write_batch(rows: DataFrame, batch_id: BatchId) -> None:
            if "ciphertext" not in rows.columns:
                append_messages(rows, batch_id)
            else:
                rows_with_mode = (
                    rows
                    if cipher == PER_MESSAGE
                    else rows.withColumn("cipher_mode", F.lit(cipher))
                )
                quarantine_error_rows(
                    rows_with_mode, batch_id, append_messages, self.quarantine
                )

        return write_batch

    def _register(
        self, subscription: Subscription, source: str, any_channel: bool = False
    ) -> None:
        """Record lineage for the subscription's reference name. A null channel represents its groups' channels."""
        channels = subscription.channel_names + [None] * any_channel
        self.lineage.append(
            self.spark.range(1, numPartitions=1).select(
                F.lit(subscription.reference_name).alias("reference_name"),
                F.lit(source).alias("source"),
                F.explode(F.lit(channels).cast("array<string>")).alias("channel"),
                F.lit(self.messages.path).alias("destination"),
            )
        )


class SealedReceiver:
    """Decrypts a stream of messages using each definition's cipher key.

    Decrypted messages are written to ``records``. Failures are written to ``quarantine`` as received, with
    their ``error``, and don't stop the stream. Records recovered from quarantine by ``jobs.redrive.Redrive``
    include the ``key_id`` of the key that decrypted them.
    """

    _COLUMNS = ("sealed_id", "config_id", *ENVELOPE)
    _COMMON = f"sealed_id bigint, config_id bigint, {ENVELOPE_SCHEMA}"

    def __init__(self, spark: SparkSession, destination: str):
        records_spec = TableSpec(
            f"{self._COMMON}, key_id bigint", fold=True, optional=("key_id",)
        )
        self.records = Table(spark, f"{destination}/records", records_spec)
        quarantine_schema = (
            f"{self._COMMON}, error string, ciphertext string, cipher_mode string"
        )
        self.quarantine = Table(
            spark, f"{destination}/quarantine", TableSpec(quarantine_schema, fold=True)
        )
        self._checkpoint = f"{destination}/checkpoint"

    def start(
        self,
        encrypted_stream: DataFrame,
        definitions: DataFrame,
        every: str | None = None,
    ) -> StreamingQuery:
        can_broadcast_keys = keys_fit_broadcast(definitions)

        def process_batch(rows: DataFrame, batch_id: BatchId) -> None:
            decrypted_rows = decrypt_by_definition(
                rows, definitions, can_broadcast_keys
            )
            quarantine_error_rows(
                decrypted_rows, batch_id, self.records.append, self.quarantine
            )

        return for_each_batch(
            encrypted_stream.select(*self._COLUMNS, "cipher_mode"),
            process_batch,
            self._checkpoint,
            every,
        )

    def outcomes(self) -> DataFrame:
        """Return all messages received so far, with a null ``error`` unless decryption failed."""
        quarantined_rows = self.quarantine.read().select(*self._COLUMNS, "error")
        return (
            self.records.read()
            .select(*self._COLUMNS)
            .unionByName(quarantined_rows, allowMissingColumns=True)
        )
