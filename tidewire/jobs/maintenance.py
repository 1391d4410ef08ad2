"""Maintenance jobs for a landing table: backfill from history, retention and compaction.

Each step is a single atomic commit, so an interrupted run leaves the table consistent and is safe to retry.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.functions import time
from tidewire.operators.history import history_entries, missing_messages
from tidewire.operators.routing import Channels, filter_channels
from tidewire.sinks.messages import MessageTable
from tidewire.sinks.table import collect_dates_within


def backfill_from_history(
    table: MessageTable, pages: DataFrame, channels: Channels | None = None
) -> None:
    """Insert history messages that are missing from the table, with origin ``history``.

    Only the date partitions covered by ``pages`` are read. If the table holds a subset of channels, pass
    them as ``channels``; otherwise the history of every other channel is inserted too.
    """
    if channels is not None:
        pages = filter_channels(pages, channels)
    existing_df = table.read(
        collect_dates_within(history_entries(pages), time.event_micros())
    )
    missing_df = missing_messages(existing_df, pages).withColumn(
        "subscription", F.lit(None)
    )
    table.add(missing_df.hint("rebalance"), origin="history")


def expire_and_compact(
    table: MessageTable, today: date, retention_days: int
) -> list[str]:
    """Drop event date partitions older than ``today - retention_days`` and compact the rest.

    The library never deletes folders written by another run. Expired and superseded folders are removed from
    the table, and their paths are returned for the storage system to clean up; see ``Table.unused_folders``.
    """
    cutoff_date = (today - timedelta(retention_days)).isoformat()
    # ISO dates sort lexicographically, except for years after 9999, which have a leading plus sign.
    table.drop_days(
        {day for day in table.days() if day < cutoff_date and not day.startswith("+")}
    )
    table.compact()
    table.purge()
    return table.unused_folders()
