"""Delivery quality: lag, out-of-order and duplicate deliveries, and the latest messages per channel.

A delivery is one row of the log. A message is keyed by channel and timetoken, and may be redelivered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions import time
from tidewire.functions.text import fingerprint
from tidewire.plans.ordered import OrderedGroups, agg_preceding, agg_overall
from tidewire.schemas import ARRIVAL_ORDER

MESSAGE_KEY = ("channel", "timetoken")


def drop_null_channels(deliveries: DataFrame) -> DataFrame:
    """Drop rows with a null channel. The empty string is a valid channel name."""
    return deliveries.where(F.col("channel").isNotNull())


def first_deliveries(deliveries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate to one row per message, keeping the given columns from its earliest delivery."""
    first = F.min_by(F.struct(*columns), F.struct(*ARRIVAL_ORDER))
    return (
        drop_null_channels(deliveries)
        .groupBy(*MESSAGE_KEY)
        .agg(first.alias("first"))
        .select(*MESSAGE_KEY, "first.*")
    )


def delivery_lag(
    deliveries: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of publish-to-receipt lag per channel and UTC day.

    Ranks come from a sorted scan, so no task has to buffer a group's values as ``percentile`` would.
    """
    lag = F.col("lag")
    lags = deliveries.select(
        "channel",
        time.utc_date("received_at").alias("received_date"),
        (F.unix_micros("received_at") - time.event_micros()).alias("lag"),
        "delivery_id",
    )
    ranked = OrderedGroups.of(
        lags, ["channel", "received_date"], ["lag", "delivery_id"]
    ).add(n_before=agg_preceding(F.sum, F.lit(1)), n=agg_overall(F.sum, F.lit(1)))

    def compute_percentile(percent: int) -> Column:
        reaches_rank = (F.coalesce("n_before", F.lit(0)) + 1) * 100 >= F.col(
            "n"
        ) * percent
        return F.min(F.when(reaches_rank, lag)).alias(f"p{percent}_us")

    return ranked.rows.groupBy("channel", "received_date").agg(
        F.count("*").alias("n_messages"),
        F.count_if(lag < 0).alias("n_negative"),
        *map(compute_percentile, percentiles),
        F.max(lag).alias("max_us"),
    )


def out_of_order_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return deliveries whose timetoken was below their channel's high-water mark on arrival.

    A consumer that resumes by timetoken skips these, losing any that aren't a ``redelivery``.
    """
    log = drop_null_channels(deliveries).select(
        "delivery_id", *MESSAGE_KEY, "received_at"
    )
    by_channel = OrderedGroups.of(log, ["channel"], ARRIVAL_ORDER).add(
        newest_before=agg_preceding(F.max, F.col("timetoken"))
    )
    by_message = OrderedGroups.of(
        by_channel.rows, MESSAGE_KEY, ARRIVAL_ORDER, source=log
    )
    flagged = by_message.add(redelivery=agg_preceding(F.max, F.lit(True))).rows.fillna(
        False, "redelivery"
    )
    return flagged.where(F.col("timetoken") < F.col("newest_before"))


def redelivery_report(deliveries: DataFrame) -> DataFrame:
    """Report the delivery count, time span and number of distinct versions of each redelivered message.

    Versions are compared by digest to avoid shuffling payloads.
    """
    first_delivery = F.min("first")
    return (
        drop_null_channels(deliveries)
        .groupBy(*MESSAGE_KEY, fingerprint("publisher", "payload"))
        .agg(
            F.count("*").alias("n"),
            F.min(F.struct(*ARRIVAL_ORDER)).alias("first"),
            F.max("received_at").alias("last_at"),
        )
        .groupBy(*MESSAGE_KEY)
        .agg(
            F.sum("n").alias("n_deliveries"),
            F.count("*").alias("n_versions"),
            first_delivery["delivery_id"].alias("first_delivery_id"),
            time.micros_between(first_delivery["received_at"], F.max("last_at")).alias(
                "spread_us"
            ),
        )
        .where(F.col("n_deliveries") > 1)
    )


def channel_tail(deliveries: DataFrame, length: int = 100) -> DataFrame:
    """Return each channel's latest messages, ranked by ``recency``, for subscribers that need to catch up.

    The latest timetokens are selected before deduplication. Up to Spark's window group limit threshold
    (1,000 by default), the limit is also applied before the shuffle, so each task shuffles only
    ``length`` messages for a hot channel.
    """
    recency = F.dense_rank().over(
        Window.partitionBy("channel").orderBy(F.desc("timetoken"))
    )
    latest = (
        drop_null_channels(deliveries)
        .withColumn("recency", recency)
        .where(F.col("recency") <= length)
    )
    deduplicated = first_deliveries(
        latest, ["recency", "delivery_id", "publisher", "payload", "subscription"]
    )
    return deduplicated.select(
        "channel",
        "recency",
        "delivery_id",
        "timetoken",
        "publisher",
        "payload",
        "subscription",
    )
