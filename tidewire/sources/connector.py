"""The ``channel_feed`` streaming source, which reads channels from a remote feed through an adapter.

It accepts the subscription options in ``tidewire.options``, plus the following:

``adapter``
    The ``FeedAdapter`` class, as ``module:Class``. It must be importable on the executors.
``start-timetoken``
    Read messages after this timetoken. By default a new stream starts at the feed's latest offset.
``max-batch-rows``
    Process a backlog in micro-batches of about this many rows. Spark's ``availableNow`` trigger runs only one batch
    for a Python source, so use ``catch-up`` and ``streaming.runner.drain_and_stop`` to process a full backlog.
``catch-up``
    If ``true``, read only the messages that were available when this run started.
``delivery-details``
    If ``true``, add ``delivery_id``, ``received_at`` and ``cipher_mode``, which are null if the feed lacks them.
``membership-paths`` and ``channel-groups``
    Also fetch the channels in the given groups; see ``streaming.groups.ChannelGroups``.
``slice-channels``
    The approximate number of group channels fetched per task.

An offset is a timetoken plus any fields the adapter adds to track arrivals, and Spark saves it
in the checkpoint. The adapter divides each micro-batch into input partitions, which are read on the executors.
"""

from __future__ import annotations

import pkgutil
import re
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    CaseInsensitiveDict,
    DataSource,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tidewire.functions.crypto import GCM, PER_MESSAGE
from tidewire.operators.encryption import check_cipher, decrypt_payloads
from tidewire.operators.envelope import check_envelope
from tidewire.options import ValidationFailure, InvalidOptions, Subscription
from tidewire.session import ship_package
from tidewire.sources.adapters import (
    ENVELOPE_ARROW_SCHEMA,
    FeedAdapter,
    get_source_schema,
    is_option_enabled,
)

T = TypeVar("T")

_SOURCE_OPTION_PATTERNS = {
    "start-timetoken": "-?[0-9]+",
    "max-batch-rows": "[1-9][0-9]*",
    "slice-rows": "[1-9][0-9]*",
    "slice-channels": "[1-9][0-9]*",
    "slice-seconds": "[1-9][0-9]*",
    "max-slices": "[1-9][0-9]*",
    "catch-up": "(?i)true|false",
    "delivery-details": "(?i)true|false",
}


class FeedUnavailableError(ConnectionError):
    """Raised when the feed is still unreachable after the reconnection policy's retries are exhausted."""


class FeedReader(DataSourceStreamReader):
    """Tracks an adapter's offsets and reads its partitions, retrying under the subscription's reconnection policy."""

    def __init__(
        self, options: Mapping[str, str], sleep: Callable[[float], None] = time.sleep
    ):
        self._options = CaseInsensitiveDict(options)
        self._subscription = validate_source_options(self._options)
        self._sleep = sleep
        start_timetoken = self._options.get("start-timetoken")
        self._start = None if start_timetoken is None else int(start_timetoken)
        self._feed: FeedAdapter | None = None
        self._initial = None if start_timetoken is None else {"timetoken": self._start}
        # The end offset of the latest batch, and the target feed offset that batches advance toward.
        self._reached: dict | None = None
        self._goal: dict | None = None

    def initialOffset(self) -> dict:
        if self._initial is None:
            self._initial = self._goal = self._position()
        return self._initial

    def latestOffset(self) -> dict:
        """Return the end offset of the next batch. The feed is polled again only after the backlog is processed."""
        start = self._reached or self.initialOffset()
        max_rows = self._options.get("max-batch-rows")
        if self._goal is None or (
            self._reached == self._goal
            and not is_option_enabled(self._options, "catch-up")
        ):
            self._goal = self._position()
        if max_rows is None or start == self._goal:
            self._reached = self._goal
        else:
            self._reached = self._call(
                lambda adapter: adapter.advance(start, self._goal, int(max_rows))
            )
        return self._reached

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        # On restart, Spark first requests the empty range at the checkpointed offset.
        self._reached = self._reached or end
        return (
            [] if start == end else self._call(lambda adapter: adapter.plan(start, end))
        )

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for split in self._call(lambda adapter: adapter.divide(partition)):
            yield from self._read_piece(split)

    def _read_piece(self, split: InputPartition) -> Iterator[pa.RecordBatch]:
        """Stream one split. After a reconnection, skip the rows already emitted to avoid duplicates."""
        rows_emitted = 0
        retry_delays = self._subscription.reconnection_waits()
        while True:
            try:
                rows_read = 0
                for batch in self._connect().read(split):
                    new_rows = batch.slice(
                        min(max(rows_emitted - rows_read, 0), batch.num_rows)
                    )
                    rows_read += batch.num_rows
                    if new_rows.num_rows:
                        rows_emitted += new_rows.num_rows
                        retry_delays = self._subscription.reconnection_waits()
                        yield _conform_to_schema(
                            new_rows, get_source_schema(self._options)
                        )
                return
            except OSError as error:
                self._wait_or_give_up(retry_delays, error)

    def _position(self) -> dict:
        offset = self._call(lambda adapter: adapter.position())
        return (
            offset
            if self._start is None
            else offset | {"timetoken": max(offset["timetoken"], self._start)}
        )

    def _connect(self) -> FeedAdapter:
        """Get or create the adapter, which is cached until it loses its connection."""
        if self._feed is None:
            self._feed = pkgutil.resolve_name(self._options["adapter"])(
                self._subscription, self._options
            )
        return self._feed

    def _call(self, request: Callable[[FeedAdapter], T]) -> T:
        retry_delays = self._subscription.reconnection_waits()
        while True:
            try:
                return request(self._connect())
            except OSError as error:
                self._wait_or_give_up(retry_delays, error)

    def _wait_or_give_up(self, retry_delays: Iterator[int], error: OSError) -> None:
        self._feed, delay = None, next(retry_delays, None)
        if delay is None:
            raise FeedUnavailableError(
                f"gave up on the feed of {self._subscription.reference_name}"
            ) from error
        self._sleep(delay)


def _conform_to_schema(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    """Project and cast a batch to ``schema``. Envelope columns are required; other missing columns become null."""
    for field in schema:
        if field.name not in (*batch.schema.names, *ENVELOPE_ARROW_SCHEMA.names):
            batch = batch.append_column(field, pa.nulls(batch.num_rows, field.type))
    return batch.select(schema.names).cast(schema)


class ChannelFeedDataSource(DataSource):
    """The ``channel_feed`` data source. Register it with ``register``, or let ``read_feed`` do so."""

    @classmethod
    def name(cls) -> str:
        return "channel_feed"

    def schema(self) -> StructType:
        validate_source_options(self.options)
        return from_arrow_schema(get_source_schema(self.options))

    def streamReader(self, schema: StructType) -> FeedReader:
        return FeedReader(self.options)


def validate_source_options(options: Mapping[str, str]) -> Subscription:
    """Validate source options and return their ``Subscription``. Raise ``InvalidOptions`` listing all failures."""
    failures = _validate_adapter_options(options)
    for name, pattern in _SOURCE_OPTION_PATTERNS.items():
        if name in options and not re.fullmatch(pattern, options[name]):
            failures.append(ValidationFailure(name, "unparsable"))
    if options.get("cipher-key") is not None:
        # Spark may log source options, so ``read_feed`` never passes the key to the source.
        failures.append(ValidationFailure("cipher-key", "not_a_source_option"))
    try:
        subscription = Subscription.from_properties(options)
    except InvalidOptions as error:
        raise InvalidOptions(error.failures + failures) from None
    if failures:
        raise InvalidOptions(failures)
    return subscription


def _validate_adapter_options(options: Mapping[str, str]) -> list[ValidationFailure]:
    if not options.get("adapter"):
        return [ValidationFailure("adapter", "missing")]
    try:
        required = pkgutil.resolve_name(options["adapter"]).required_options
    except (ImportError, AttributeError, ValueError):
        return [ValidationFailure("adapter", "not_found")]
    return [
        ValidationFailure(name, "missing") for name in required if not options.get(name)
    ]


def register(spark: SparkSession) -> None:
    """Register the data source for use with ``spark.readStream.format("channel_feed")``."""
    ship_package(spark)
    # Spark checks for name conflicts in the thread's active session, which may differ from ``spark``.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(ChannelFeedDataSource)


def read_feed(
    spark: SparkSession,
    options: Mapping[str, str],
    undecryptable: str = "fail",
    cipher: str = GCM,
) -> DataFrame:
    """Read a remote feed as a stream of envelopes, decrypting payloads if ``cipher-key`` is set.

    ``cipher`` and ``undecryptable`` are passed to ``decrypt_payloads`` as its cipher and error mode. If the
    cipher is specified per message, ``delivery-details`` is enabled automatically.
    """
    options = CaseInsensitiveDict(options)
    cipher_key = options.pop("cipher-key", None)
    validate_source_options(options)
    check_cipher(cipher)
    if cipher == PER_MESSAGE:
        options["delivery-details"] = "true"
    register(spark)
    stream = check_envelope(
        spark.readStream.format(ChannelFeedDataSource.name()).options(**options).load()
    )
    return (
        stream
        if cipher_key is None
        else decrypt_payloads(stream, cipher_key, cipher, undecryptable)
    )
