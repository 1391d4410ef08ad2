"""Samples, estimates and models for feed exploration and capacity planning.

These queries have no exact result to express in reference SQL. Tests check each against its error bound instead.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidewire.jobs import archives
from tidewire.operators import capacity, estimates, learning
from tidewire.session import new_work_dir
from tidewire.sources.logs import read_table

TRAIN_FROM = date(2025, 3, 3)
TRAIN_UNTIL = date(2025, 3, 23)


def sample_channel_messages(
    spark: SparkSession, data_dir: str, size: int = 20
) -> DataFrame:
    """Return a small, unbiased, reproducible sample of messages from each channel."""
    sample_df = estimates.sample_channel_messages(
        read_table(spark, data_dir, "feed_messages"), size
    )
    return sample_df.select(
        "channel",
        "sample_no",
        "n_messages",
        "delivery_id",
        "timetoken",
        "publisher",
        "payload",
    )


def approx_distinct_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate each channel's distinct publishers per day and trailing week."""
    feed_df = read_table(spark, data_dir, "feed_messages")
    sketches_df = archives.write_publisher_sketches(
        feed_df, new_work_dir(spark, "sketches")
    )
    return estimates.trailing_distinct_publishers(sketches_df)


def approx_payload_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payload size quantiles per channel."""
    return estimates.payload_size_quantiles(
        read_table(spark, data_dir, "feed_messages")
    )


def approx_heavy_publishers(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Estimate each day's top publishers by message volume."""
    return estimates.top_publishers(read_table(spark, data_dir, "feed_messages"), top)


def balance_receivers(
    spark: SparkSession, data_dir: str, receivers: int = 16
) -> DataFrame:
    """Assign all channels to receiver connections so that the load is approximately balanced."""
    return capacity.balance_receivers(
        read_table(spark, data_dir, "feed_messages"), receivers
    )


def forecast_channel_volume(
    spark: SparkSession,
    data_dir: str,
    first_day: date = TRAIN_FROM,
    last_day: date = TRAIN_UNTIL,
) -> DataFrame:
    """Return forecast and actual daily message counts per channel for the week after the training period."""
    return capacity.forecast_channel_volume(
        read_table(spark, data_dir, "feed_messages"), first_day, last_day
    )


def classify_automated_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each publisher is automated (a device or a program)."""
    return learning.classify_automated_publishers(
        read_table(spark, data_dir, "feed_messages"),
        read_table(spark, data_dir, "publisher_labels"),
    )


def cluster_channel_profiles(
    spark: SparkSession, data_dir: str, clusters: int = 6
) -> DataFrame:
    """Cluster the higher-volume channels by their hourly activity profiles."""
    return learning.cluster_channel_profiles(
        read_table(spark, data_dir, "feed_messages"), clusters
    )
