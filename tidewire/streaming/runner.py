"""Helpers for running ``foreachBatch`` queries with exactly-once writes.

On restart, Spark replays the micro-batch that was in progress. Each batch has an ID that a ``Table``
commits together with the rows, so a replayed write is detected and skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidewire.sinks.table import BatchId, Table


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, BatchId], None],
    checkpoint_path: str,
    every: str | None = None,
    query_name: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch.

    ``every`` is the trigger interval, e.g. ``"1 minute"``. Without it, the query processes all available
    data and stops. Select and filter before calling this: operations inside ``process_batch`` aren't
    pushed down to the file scan.
    """

    def on_batch(rows: DataFrame, epoch_id: int) -> None:
        # The query ID is stored in the checkpoint. A new checkpoint gets a new ID and restarts batch numbers at 0.
        process_batch(
            rows,
            BatchId(
                rows.sparkSession.sparkContext.getLocalProperty(
                    "sql.streaming.queryId"
                ),
                epoch_id,
            ),
        )

    writer = (
        stream.writeStream.foreachBatch(on_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return (writer.queryName(query_name) if query_name else writer).start()


def drain_and_stop(query: StreamingQuery) -> StreamingQuery:
    """Block until the query has processed all available data, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return query


def append_stream_to_table(
    stream: DataFrame, table: Table, checkpoint_path: str, every: str | None = None
) -> StreamingQuery:
    """Append each micro-batch to a table. This is an upsert if the table has a merge function."""
    return for_each_batch(stream, table.append, checkpoint_path, every)
