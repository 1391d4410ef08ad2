"""Base class for incrementally maintained views of a stream.

Messages can arrive days late and must still be counted, which rules out watermarks. Without one, Spark's
state store would grow unbounded on the executors, so these views keep their state in tables instead.
Each micro-batch is reduced to rows that can be merged in any order and appended to their date partitions.
Results don't depend on batch boundaries, and retaining old partitions adds no processing cost.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewire.sinks.table import BatchId, TableSpec, Table
from tidewire.streaming.runner import for_each_batch


class StreamView(ABC):
    """A materialized view of a stream, with its tables and checkpoint stored under ``destination``."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, destination: str):
        self.spark = spark
        self.destination = destination

    def table(self, name: str, spec: TableSpec) -> Table:
        return Table(self.spark, f"{self.destination}/{name}", spec)

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream into the view's input. Only data selected here is read from the source."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Process one micro-batch of prepared rows. The same batch is replayed after a crash."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the view's result over all data processed so far."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint. ``trigger_interval`` is passed to ``runner.for_each_batch``."""
        checkpoint = f"{self.destination}/checkpoint"
        return for_each_batch(
            self.prepare(stream_df),
            self.apply,
            checkpoint,
            trigger_interval,
            output_mode=self.output_mode,
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()
