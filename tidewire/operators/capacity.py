"""Receiver capacity planning: balance channels across connections and forecast their volume."""

from __future__ import annotations

import heapq
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions import time
from tidewire.operators.delivery import drop_null_channels
from tidewire.plans.ordered import OrderedGroups, agg_preceding
from tidewire.session import checkpoint_dataframe

# Number of largest channels, per receiver, to assign greedily on the driver.
_PLACED_PER_RECEIVER = 16

# A daily count is a burst if it is this many Poisson standard deviations above 1.5 times the
# channel's mean, unless the channel reaches that level about once a week.
_BURST_DEVIATIONS = 4
# Weight of the feed-wide weekend share as a prior for each channel, as a pseudo-count of messages.
_PRIOR_MESSAGES = 30


def balance_receivers(messages: DataFrame, n_receivers: int = 16) -> DataFrame:
    """Assign each channel to one of ``n_receivers`` receivers so that loads are approximately balanced.

    The largest channels dominate the balance, so each is greedily assigned to the least loaded receiver.
    The rest, however many, are sorted by size and fill each receiver up to a common target load (water-filling).
    In both phases, a receiver stays at or below the mean load until its smallest channel is assigned.
    """
    if n_receivers < 1:
        raise ValueError("there must be at least one receiver")
    channel_counts = (
        drop_null_channels(messages)
        .groupBy("channel")
        .agg(F.count("*").alias("n_messages"))
    )
    # Put all channels in a single group, which ``OrderedGroups`` splits into slices if it is large.
    sizes = checkpoint_dataframe(
        channel_counts.withColumns(
            {"line": F.lit(0), "smallness": -F.col("n_messages")}
        )
    )
    total_load = sizes.agg(F.sum("n_messages")).first()[0] or 0
    largest = (
        sizes.select("n_messages")
        .orderBy(F.desc("n_messages"))
        .take(n_receivers * _PLACED_PER_RECEIVER)
    )

    loads = [(0, receiver) for receiver in range(n_receivers)]
    assignments = []
    for (size,) in largest:
        load, receiver = loads[0]
        heapq.heapreplace(loads, (load + size, receiver))
        assignments.append(receiver)
    available_receivers, boundaries = _fill_remaining_capacity(
        sorted(loads), total_load
    )

    ranked = OrderedGroups.of(sizes, ["line"], ["smallness", "channel"]).add(
        n_before=agg_preceding(F.sum, F.lit(1)),
        volume_before=agg_preceding(F.sum, F.col("n_messages")),
    )
    rank = F.coalesce("n_before", F.lit(0))
    bucket = F.size(
        F.filter(
            F.lit(boundaries).cast("array<double>"),
            lambda boundary: boundary <= F.col("volume_before"),
        )
    )
    receiver = F.when(
        rank < len(assignments),
        F.get(F.lit(assignments).cast("array<int>"), rank.cast("int")),
    ).otherwise(F.get(F.lit(available_receivers), bucket))
    return ranked.rows.select("channel", "n_messages", receiver.alias("receiver"))


def _fill_remaining_capacity(
    loads: list[tuple[int, int]], total_load: int
) -> tuple[list[int], list[float]]:
    """Return the receivers with spare capacity and the cumulative volume boundaries between them."""
    assigned_load = sum(load for load, _ in loads)
    # The target load is lowest when the remaining volume is shared by exactly the receivers below it.
    cumulative_loads = accumulate(load for load, _ in loads)
    target_load = min(
        (total_load - assigned_load + load) / n
        for n, load in enumerate(cumulative_loads, 1)
    )
    underloaded = [(load, receiver) for load, receiver in loads if load <= target_load]
    boundaries = accumulate(
        (target_load - load for load, _ in underloaded[:-1]), initial=assigned_load
    )
    return [receiver for _, receiver in underloaded], [
        float(volume) for volume in boundaries
    ][1:]


def forecast_channel_volume(
    messages: DataFrame, first_day: date, last_day: date, horizon: int = 7
) -> DataFrame:
    """Forecast each channel's daily message count for the ``horizon`` days after a training period.

    The forecast is the channel's baseline weekly volume times the day-of-week share. Bursts are clipped
    from the baseline and redistributed across all channels, since they are expected to recur elsewhere.
    Each channel's weekend share is shrunk towards the feed-wide share when its data is sparse.
    ``n_actual`` is the count observed so far for the forecast date and does not affect the forecast.
    """
    n_days = (last_day - first_day).days + 1
    if n_days < 7:
        raise ValueError("the training period must cover every day of the week")
    day, n = F.col("day"), F.col("n")
    in_training = day <= F.lit(last_day)
    daily = (
        drop_null_channels(messages)
        .groupBy("channel", time.event_date().alias("day"))
        .agg(F.count("*").alias("n"))
        .where(day.between(first_day, last_day + timedelta(horizon)))
    )

    # Window partitions stay small: each channel has at most one row per day, regardless of traffic.
    train_count = F.when(in_training, n)
    channel_window = (
        Window.partitionBy("channel")
        .orderBy(train_count.desc())
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    mean = F.sum(train_count).over(channel_window) / n_days
    weekly_peak = F.nth_value(train_count, max(2, n_days // 7)).over(channel_window)
    burst_threshold = F.greatest(
        1.5 * mean + _BURST_DEVIATIONS * F.sqrt(mean + 0.5), weekly_peak
    )
    clipped_count = F.when(in_training, F.least(n, burst_threshold))
    weekday_occurrences = [
        len(range((weekday - first_day.weekday()) % 7, n_days, 7))
        for weekday in range(7)
    ]
    per_week = F.col("steady") / F.get(F.lit(weekday_occurrences), F.weekday(day))
    daily = checkpoint_dataframe(
        daily.withColumn("steady", clipped_count).withColumn("per_week", per_week)
    )

    weekday_aggs = (
        F.sum(F.when(F.weekday(day) == weekday, F.col("per_week")))
        for weekday in range(7)
    )
    feed_totals = daily.where(in_training).agg(F.sum(n), F.sum("steady"), *weekday_aggs)
    observed_total, clipped_total, *weekly_profile = (
        value or 1e-9 for value in feed_totals.first()
    )
    weekend_share = (
        F.col("weekend")
        + _PRIOR_MESSAGES * 7 / n_days * sum(weekly_profile[5:]) / sum(weekly_profile)
    ) / (F.col("weekly") + _PRIOR_MESSAGES * 7 / n_days)

    def build_forecast(forecast_date: date) -> Column:
        weekday = forecast_date.weekday()
        scale = (
            weekend_share / sum(weekly_profile[5:])
            if weekday >= 5
            else (1 - weekend_share) / sum(weekly_profile[:5])
        )
        return F.struct(
            F.lit(forecast_date).alias("forecast_date"),
            F.col("n_train"),
            F.coalesce(
                F.try_element_at("actuals", F.lit(forecast_date)), F.lit(0)
            ).alias("n_actual"),
            (
                F.col("weekly")
                * scale
                * (weekly_profile[weekday] * observed_total / clipped_total)
            ).alias("forecast"),
        )

    return (
        daily.groupBy("channel")
        .agg(
            F.sum(F.when(in_training, n)).alias("n_train"),
            F.sum("per_week").alias("weekly"),
            F.sum(
                F.when(
                    F.weekday(day) >= 5, F.coalesce("per_week", F.lit(0.0))
                ).otherwise(0.0)
            ).alias("weekend"),
            F.map_from_entries(
                F.collect_list(F.when(~in_training, F.struct(day, n)))
            ).alias("actuals"),
        )
        .where(F.col("n_train") > 0)
        .select(
            "channel",
            F.inline(
                F.array(
                    *(
                        build_forecast(last_day + timedelta(offset + 1))
                        for offset in range(horizon)
                    )
                )
            ),
        )
    )
