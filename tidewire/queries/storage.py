"""Queries that backfill stored messages from history, measure data loss and export messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewire.jobs import maintenance
from tidewire.operators import history
from tidewire.queries import sql
from tidewire.schemas import ENVELOPE
from tidewire.session import new_work_dir
from tidewire.sinks import json_lines
from tidewire.sinks.messages import MessageTable
from tidewire.sources.logs import read_table


def backfill_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed log, backfill missing messages from history, and return the table with each row's origin."""
    table = MessageTable(spark, new_work_dir(spark, "landed"))
    table.add(read_table(spark, data_dir, "feed_messages"))
    maintenance.backfill_from_history(
        table, read_table(spark, data_dir, "history_pages")
    )
    return table.read().select(*ENVELOPE, "origin")


_HISTORY_MESSAGES = """
    SELECT channel, entry.timetoken, entry.publisher, entry.payload
    FROM (SELECT *, unnest(messages) AS entry, generate_subscripts(messages, 1) AS position FROM history_pages)
    WHERE channel IS NOT NULL AND entry.timetoken IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY channel, entry.timetoken ORDER BY fetched_at DESC, page_id DESC, position DESC
    ) = 1
"""

BACKFILL_FROM_HISTORY_SQL = f"""
    SELECT {sql.ENVELOPE_COLUMNS}, 'feed' AS origin FROM feed_messages
    UNION ALL
    SELECT *, NULL, 'history' FROM ({_HISTORY_MESSAGES}) ANTI JOIN feed_messages USING (channel, timetoken)
"""


def reconcile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed log against the stored history, per channel and day."""
    return history.reconcile_history(
        read_table(spark, data_dir, "feed_messages"),
        read_table(spark, data_dir, "history_pages"),
    )


RECONCILE_HISTORY_SQL = f"""
    WITH f AS (SELECT * FROM ({sql.FIRST_DELIVERIES}) SEMI JOIN history_pages USING (channel)),
    h AS ({_HISTORY_MESSAGES}),
    compared AS (
        SELECT channel, timetoken,
               CASE WHEN h.channel IS NULL THEN 'feed' WHEN f.channel IS NULL THEN 'history'
                    WHEN f.publisher IS NOT DISTINCT FROM h.publisher AND f.payload IS NOT DISTINCT FROM h.payload
                    THEN 'same' ELSE 'different' END AS outcome
        FROM f FULL JOIN h USING (channel, timetoken)
    )
    SELECT channel, {sql.EVENT_DATE} AS event_date,
           count(*) FILTER (outcome = 'same') AS n_same, count(*) FILTER (outcome = 'different') AS n_different,
           count(*) FILTER (outcome = 'feed') AS n_only_feed, count(*) FILTER (outcome = 'history') AS n_only_history
    FROM compared GROUP BY ALL
"""


def export_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed log as JSON Lines partitioned by day, then read back and return the export."""
    path = new_work_dir(spark, "export")
    json_lines.export_json_lines(read_table(spark, data_dir, "feed_messages"), path)
    return json_lines.read_export(spark, path)


EXPORT_JSON_LINES_SQL = (
    f"SELECT {sql.EVENT_DATE} AS event_date, {sql.ENVELOPE_COLUMNS} FROM feed_messages"
)
