"""Traffic metrics by channel, publisher and time. Every delivery is counted, including duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions import time
from tidewire.functions.text import payload_bytes
from tidewire.operators.delivery import drop_null_channels
from tidewire.plans.ordered import OrderedGroups, after, agg_preceding, agg_overall
from tidewire.session import checkpoint_dataframe

# Rollup grains, indexed by ``grouping_id``.
_GRAINS = ("family_day", "family", "day", "total")


def channel_family() -> Column:
    """Return the channel name prefix before the first dot."""
    return F.substring_index("channel", ".", 1)


def channel_summary(messages: DataFrame) -> DataFrame:
    """Compute message count, distinct publishers, bytes and timetoken range per channel, including the null channel."""
    return messages.groupBy("channel").agg(
        F.count("*").alias("n_messages"),
        F.count_distinct("publisher").alias("n_publishers"),
        F.sum(payload_bytes()).alias("payload_bytes"),
        F.min("timetoken").alias("first_timetoken"),
        F.max("timetoken").alias("last_timetoken"),
    )


def traffic_rollup(messages: DataFrame) -> DataFrame:
    """Aggregate traffic by channel family and UTC day, with subtotals for each and a grand total.

    A cube with two exact distinct counts would expand every message into twelve rows. To avoid this,
    messages are pre-aggregated by channel and by publisher, and only those counts are cubed.
    """
    is_channel = F.col("is_channel")
    name = F.col("name")
    dimensions = F.array(
        F.struct(F.lit(True).alias("is_channel"), F.col("channel").alias("name")),
        F.struct(F.lit(False).alias("is_channel"), F.col("publisher").alias("name")),
    )
    daily = (
        messages.select(
            channel_family().alias("family"),
            time.event_date().alias("event_date"),
            payload_bytes().alias("bytes"),
            F.inline(dimensions),
        )
        .groupBy("family", "event_date", is_channel, name)
        .agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
    )
    grouping_sets = [["family", "event_date"], ["family"], ["event_date"], []]
    grain = F.get(
        F.lit(list(_GRAINS)),
        (F.grouping("family") * 2 + F.grouping("event_date")).cast("int"),
    )
    totals_by_name = daily.groupingSets(
        [[*columns, "is_channel", "name"] for columns in grouping_sets],
        "family",
        "event_date",
        "is_channel",
        "name",
    ).agg(grain.alias("grain"), F.sum("n").alias("n"), F.sum("bytes").alias("bytes"))
    return totals_by_name.groupBy("grain", "family", "event_date").agg(
        F.sum(F.when(is_channel, F.col("n"))).alias("n_messages"),
        F.count(F.when(is_channel, name)).alias("n_channels"),
        F.count(F.when(~is_channel, name)).alias("n_publishers"),
        F.sum(F.when(is_channel, F.col("bytes"))).alias("payload_bytes"),
    )


def traffic_spikes(
    messages: DataFrame,
    baseline_hours: int = 168,
    z_threshold: int = 4,
    min_messages: int = 10,
) -> DataFrame:
    """Find hours when a channel exceeds its baseline mean by more than ``z_threshold`` standard deviations.

    The baseline is the preceding ``baseline_hours``, including empty hours. An hour is evaluated only once
    the feed covers a full baseline. The window runs over hourly counts, so it doesn't grow with traffic.
    The comparison uses integer arithmetic to avoid floating-point errors at the threshold.
    """
    hourly = checkpoint_dataframe(
        messages.groupBy("channel", time.event_period(time.HOUR).alias("hour")).agg(
            F.count("*").alias("n_messages")
        )
    )
    first_hour = hourly.agg(F.min("hour")).first()[0] or 0
    window = Window.partitionBy("channel").orderBy("hour")
    n = F.col("n_messages")
    total = F.col("total")
    scaled_variance = F.col("spread")

    def square(value: Column) -> Column:
        return value.cast("decimal(17, 0)") * value.cast("decimal(17, 0)")

    def baseline_sum(value: Column) -> Column:
        """Sum the baseline by subtracting two running sums. A sliding frame would be recomputed for every row."""
        sum_before_hour, sum_before_baseline = (
            F.coalesce(
                F.sum(value).over(
                    window.rangeBetween(Window.unboundedPreceding, -1 - offset)
                ),
                F.lit(0),
            )
            for offset in (0, baseline_hours)
        )
        return sum_before_hour - sum_before_baseline

    scaled_deviation = n * baseline_hours - total
    return (
        drop_null_channels(hourly)
        .withColumns({"total": baseline_sum(n), "squares": baseline_sum(square(n))})
        .withColumn("spread", F.col("squares") * baseline_hours - square(total))
        .where((F.col("hour") >= first_hour + baseline_hours) & (n >= min_messages))
        .where(
            (scaled_deviation > 0)
            & (square(scaled_deviation) > scaled_variance * z_threshold**2)
        )
        .select(
            "channel",
            F.timestamp_micros(F.col("hour") * time.HOUR).alias("hour_start"),
            n,
            (total / baseline_hours).alias("baseline_mean"),
            (F.sqrt(scaled_variance) / baseline_hours).alias("baseline_sd"),
        )
    )


def activity_spans(messages: DataFrame, gap_seconds: int, *keys: str) -> DataFrame:
    """Compute the first event time, last event time and message count per key and time bucket.

    Buckets are ``gap_seconds`` wide, so none can contain a longer gap. Sessions and inactivity gaps can be
    derived exactly from the spans, and the span count per key is bounded by the time range regardless of volume.
    """
    event_us = time.event_micros()
    return (
        messages.groupBy(
            *keys, time.event_period(gap_seconds * time.SECOND).alias("slot")
        )
        .agg(
            F.min(event_us).alias("first_us"),
            F.max(event_us).alias("last_us"),
            F.count("*").alias("n_messages"),
        )
        .drop("slot")
    )


def activity_runs(
    spans: DataFrame, gap_seconds: int, key: str, *subkeys: str
) -> DataFrame:
    """Sessionize each key's spans into runs, splitting at gaps longer than ``gap_seconds``.

    A run has one row per value of ``subkeys``, with that group's ``n_messages`` and the whole run's
    ``first_us`` and ``last_us``. ``paused_us`` is the end of the key's previous run and ``resumed_us``
    is the start of its next run, or null if there is none. Runs can be passed back in as spans.
    """
    start = F.col("first_us")
    prev_end = F.col("reached_us")
    is_new_run = F.coalesce(start - prev_end > gap_seconds * time.SECOND, F.lit(True))
    merged = spans.groupBy(key, *subkeys, start).agg(
        F.max("last_us").alias("last_us"), F.sum("n_messages").alias("n")
    )
    with_bounds = (
        OrderedGroups.of(merged, [key], ["first_us", *subkeys], source=spans)
        .add(
            reached_us=agg_preceding(F.max, F.col("last_us")),
            newest_us=agg_overall(F.max, F.col("last_us")),
        )
        .add(
            opened_us=agg_preceding(F.max, F.when(is_new_run, start)),
            paused_us=agg_preceding(F.max, F.when(is_new_run, prev_end)),
            closed_us=after(F.min, F.when(is_new_run, prev_end)),
            resumed_us=after(F.min, F.when(is_new_run, start)),
        )
    )
    bounds = {
        "first_us": F.when(is_new_run, start).otherwise(F.col("opened_us")),
        "last_us": F.coalesce("closed_us", "newest_us"),
        "paused_us": F.when(is_new_run, prev_end).otherwise(F.col("paused_us")),
    }
    runs = with_bounds.rows.withColumns(bounds).groupBy(
        key, *subkeys, *bounds, "resumed_us"
    )
    return runs.agg(F.sum("n").alias("n_messages"))


def publisher_sessions(runs: DataFrame) -> DataFrame:
    """Return one row per session from ``activity_runs`` keyed by publisher, with channel as the subkey."""
    return runs.groupBy(
        "publisher",
        F.timestamp_micros("first_us").alias("started_at"),
        F.timestamp_micros("last_us").alias("ended_at"),
    ).agg(
        F.sum("n_messages").alias("n_messages"), F.count("channel").alias("n_channels")
    )


def channel_silences(runs: DataFrame, gap_seconds: int) -> DataFrame:
    """Find inactivity gaps longer than ``gap_seconds`` from ``activity_runs`` keyed by channel.

    If a channel is still inactive at the feed's latest event time, its last gap has a null ``resumed_at``.
    """
    latest_event_us = (
        runs.where(F.col("resumed_us").isNull()).agg(F.max("last_us")).first()[0]
    )
    return (
        drop_null_channels(runs)
        .select(
            "channel",
            F.timestamp_micros("last_us").alias("silent_from"),
            F.timestamp_micros("resumed_us").alias("resumed_at"),
            (F.coalesce("resumed_us", F.lit(latest_event_us)) - F.col("last_us")).alias(
                "duration_us"
            ),
        )
        .where(F.col("duration_us") > gap_seconds * time.SECOND)
    )
