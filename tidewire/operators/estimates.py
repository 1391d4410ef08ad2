"""Sampling, sketches and top-N rankings for queries that don't need to retain every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions import time
from tidewire.operators.delivery import drop_null_channels

# 2**14 registers give a standard error of 0.8%. Small sets are stored sparsely and counted almost exactly.
_SKETCH_BITS = 14


def sample_channel_messages(
    deliveries: DataFrame, size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample each channel uniformly without replacement, adding ``sample_no`` and the channel's ``n_messages``.

    Selects the deliveries with the lowest ID hashes, so the sample depends on the seed, not on row order.
    Spark also applies the limit before the shuffle, so few rows are shuffled even for a hot channel.
    """
    deliveries = drop_null_channels(deliveries)
    hash_window = Window.partitionBy("channel").orderBy(
        F.xxhash64(F.lit(seed), "delivery_id"), "delivery_id"
    )
    sampled = deliveries.withColumn(
        "sample_no", F.row_number().over(hash_window)
    ).where(F.col("sample_no") <= size)
    return sampled.join(
        deliveries.groupBy("channel").agg(F.count("*").alias("n_messages")), "channel"
    )


def publisher_sketches(messages: DataFrame) -> DataFrame:
    """Compute the message count and a HyperLogLog sketch of publishers per channel and UTC day.

    Publisher names are hashed first because the sketch ignores empty strings.
    """
    return (
        messages.dropna(subset=["channel", "publisher"])
        .groupBy("channel", time.event_date().alias("event_date"))
        .agg(
            F.count("*").alias("n_messages"),
            F.hll_sketch_agg(F.xxhash64("publisher"), _SKETCH_BITS).alias("sketch"),
        )
    )


def _estimate_cardinality(sketch: str) -> Column:
    # Union the sketch with itself so the estimate depends only on its registers, not on insertion order.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def distinct_publishers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct publishers per channel across all days. Filter ``sketches`` to select a date range."""
    merged = sketches.groupBy("channel").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select(
        "channel", _estimate_cardinality("sketch").alias("n_publishers")
    )


def trailing_distinct_publishers(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct publishers for each daily sketch and the rolling window of ``days`` ending that day."""
    trailing_window = (
        Window.partitionBy("channel")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(1 - days, 0)
    )
    return sketches.withColumn(
        "trailing", F.hll_union_agg("sketch").over(trailing_window)
    ).select(
        "channel",
        "event_date",
        "n_messages",
        _estimate_cardinality("sketch").alias("day_publishers"),
        _estimate_cardinality("trailing").alias("week_publishers"),
    )


def payload_size_quantiles(
    messages: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Compute the count, maximum and approximate percentiles of non-null payload sizes in bytes per channel.

    Each estimate is an observed size, with a relative rank error of at most ``1 / accuracy``.
    """
    size = F.octet_length("payload")
    quantiles = F.percentile_approx(
        size, [percent / 100 for percent in percentiles], accuracy
    )
    return (
        messages.dropna(subset="payload")
        .groupBy("channel")
        .agg(
            F.count("*").alias("n_payloads"),
            *(
                quantiles[index].alias(f"p{percent}_bytes")
                for index, percent in enumerate(percentiles)
            ),
            F.max(size).alias("max_bytes"),
        )
    )


def top_publishers(deliveries: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top publishers by delivery count per UTC receipt date, with rank ``place`` and daily total ``n_day``.

    The counts are exact. A frequent-items sketch would shuffle less, but on a low-volume day with a
    uniform distribution it finds no definite heavy hitters and returns fewer rows than requested.
    Here each task shuffles one partial count per publisher and day, and then only its local top N.
    """
    counts = (
        deliveries.dropna(subset="publisher")
        .groupBy(time.utc_date("received_at").alias("received_date"), "publisher")
        .agg(F.count("*").alias("n_estimated"))
    )
    rank_window = Window.partitionBy("received_date").orderBy(
        F.desc("n_estimated"), "publisher"
    )
    top_ranked = counts.withColumn("place", F.row_number().over(rank_window)).where(
        F.col("place") <= top_n
    )
    totals = counts.groupBy("received_date").agg(F.sum("n_estimated").alias("n_day"))
    return top_ranked.join(totals, "received_date").select(
        "received_date", "place", "publisher", "n_estimated", "n_day"
    )
