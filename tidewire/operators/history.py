"""Reconcile the delivery log against the service's paginated message history.

A message is keyed by channel and timetoken. Pages can overlap and be refetched, so the entry from the
most recently fetched page is used as the history version of a message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.functions import time
from tidewire.functions.text import fingerprint
from tidewire.operators.routing import filter_channels
from tidewire.schemas import ARRIVAL_ORDER

MESSAGE_KEY = ("channel", "timetoken")
_ENTRY_ORDER = ("fetched_at", "page_id", "position")


def history_entries(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per entry, with its page and position. Drop null channels and timetokens."""
    return (
        pages.select(
            "channel",
            "fetched_at",
            "page_id",
            F.posexplode("messages").alias("position", "entry"),
        )
        .select("channel", "entry.*", *_ENTRY_ORDER)
        .dropna(subset=list(MESSAGE_KEY))
    )


def missing_messages(ingested: DataFrame, pages: DataFrame) -> DataFrame:
    """Return history messages missing from ``ingested``, as ``(channel, timetoken, publisher, payload)``.

    Uses a union and a single aggregation instead of a join, so partial aggregation collapses
    duplicates before the shuffle.
    """
    entries = history_entries(pages).select(
        *MESSAGE_KEY,
        F.struct(*_ENTRY_ORDER, "publisher", "payload").alias("entry"),
        F.lit(False).alias("landed"),
    )
    ingested_keys = filter_channels(ingested.select(*MESSAGE_KEY), pages).withColumn(
        "landed", F.lit(True)
    )
    return (
        entries.unionByName(ingested_keys, allowMissingColumns=True)
        .groupBy(*MESSAGE_KEY)
        .agg(F.max("entry").alias("entry"), F.max("landed").alias("landed"))
        .where(~F.col("landed"))
        .select(*MESSAGE_KEY, "entry.publisher", "entry.payload")
    )


def reconcile_history(deliveries: DataFrame, pages: DataFrame) -> DataFrame:
    """Count matching, mismatched, feed-only and history-only messages per channel and UTC day.

    Only channels with history are included. The feed version of a message is its first delivery.
    Content is hashed before the shuffle.
    """
    digest = fingerprint("publisher", "payload").alias("content")
    feed_df = filter_channels(
        deliveries.select(*MESSAGE_KEY, F.struct(*ARRIVAL_ORDER, digest).alias("feed")),
        pages,
    )
    history_df = history_entries(pages).select(
        *MESSAGE_KEY, F.struct(*_ENTRY_ORDER, digest).alias("history")
    )
    feed, history = F.col("feed"), F.col("history")
    return (
        feed_df.unionByName(history_df, allowMissingColumns=True)
        .groupBy(*MESSAGE_KEY)
        .agg(
            F.min(feed)["content"].alias("feed"),
            F.max(history)["content"].alias("history"),
        )
        .groupBy("channel", time.event_date().alias("event_date"))
        .agg(
            F.count_if(feed == history).alias("n_same"),
            F.count_if(feed != history).alias("n_different"),
            F.count_if(history.isNull()).alias("n_only_feed"),
            F.count_if(feed.isNull()).alias("n_only_history"),
        )
    )
