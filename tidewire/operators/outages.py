"""Derive outages from receiver connection events.

Each receiver's events are deduplicated and ordered by ``occurred_at``, then ``event_id``.
An outage starts at a ``disconnected`` event if no outage is open, and ends at the next ``connected`` event.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.functions import time
from tidewire.operators.definitions import option_or_default, reconnection_policy
from tidewire.operators.routing import expand_channels
from tidewire.options import LINEAR_WAIT, MAX_EXPONENTIAL_WAIT, RECONNECTION_POLICIES
from tidewire.plans.joins import interval_join, lookup_join
from tidewire.plans.ordered import OrderedGroups, agg_preceding, agg_overall
from tidewire.session import checkpoint_dataframe

CONNECTED, DISCONNECTED, RETRY_FAILED, GAVE_UP = STATUSES = (
    "connected",
    "disconnected",
    "retry_failed",
    "gave_up",
)
_EVENT_ORDER = ("occurred_at", "event_id")


def _has_status(*statuses: str) -> Column:
    return F.col("status").isin(*statuses)


def _position(*statuses: str) -> Column:
    """Return the event's sort key if it has one of the given statuses, otherwise null."""
    return F.when(_has_status(*statuses), F.struct(*_EVENT_ORDER))


def _in_order(events: DataFrame) -> OrderedGroups:
    return OrderedGroups.of(
        events.where(_has_status(*STATUSES)).distinct(),
        ["config_id"],
        _EVENT_ORDER,
        source=events,
    )


def _is_later(position: str, than: str) -> Column:
    """Return whether ``position`` is non-null and ``than`` is either null or earlier."""
    return F.coalesce(F.col(position) > F.col(than), F.col(position).isNotNull())


def _outage_events(events: DataFrame) -> OrderedGroups:
    """Select each outage's start, retry, give-up and end events. ``_start`` identifies the outage of each."""
    was_down = _is_later("last_down", than="last_up")
    return (
        _in_order(events)
        .add(
            last_up=agg_preceding(F.max, _position(CONNECTED)),
            last_down=agg_preceding(F.max, _position(DISCONNECTED)),
        )
        .where(was_down != _has_status(DISCONNECTED))
        .add(earlier_start=agg_preceding(F.max, _position(DISCONNECTED)))
    )


def _start() -> Column:
    return F.coalesce(_position(DISCONNECTED), F.col("earlier_start"))


def outage_intervals(events: DataFrame) -> DataFrame:
    """Return one row per outage with its duration, failed retries and outcome. ``ended_at`` is null if ongoing."""
    return (
        _outage_events(events)
        .rows.groupBy("config_id", _start()["event_id"].alias("start_event_id"))
        .agg(
            F.min("occurred_at").alias("started_at"),
            F.max(F.when(_has_status(CONNECTED), F.col("occurred_at"))).alias(
                "ended_at"
            ),
            F.count_if(_has_status(RETRY_FAILED)).alias("n_failed_retries"),
            F.max(_has_status(GAVE_UP)).alias("gave_up"),
            F.max(F.when(_has_status(DISCONNECTED), F.col("reason"))).alias("reason"),
        )
        .select(
            "start_event_id",
            "config_id",
            "started_at",
            "ended_at",
            time.micros_between("started_at", "ended_at").alias("duration_us"),
            "n_failed_retries",
            "gave_up",
            "reason",
        )
    )


def missed_during_outages(
    messages: DataFrame, definitions: DataFrame, events: DataFrame
) -> DataFrame:
    """Return messages published on a definition's channels during an outage, with the outage's ids prepended."""
    outages = outage_intervals(events).select(
        "config_id", "start_event_id", "started_at", "ended_at"
    )
    with_channels = lookup_join(
        outages,
        definitions.select("config_id", "channels"),
        ["config_id"],
        source=events,
    )
    channel_outages = expand_channels(checkpoint_dataframe(with_channels))
    missed = interval_join(
        messages,
        channel_outages,
        ["channel"],
        time.event_micros(),
        "started_at",
        "ended_at",
    )
    return missed.select("config_id", "start_event_id", *messages.columns)


def reconnect_policy_audit(
    events: DataFrame, definitions: DataFrame, tolerance_seconds: int = 1
) -> DataFrame:
    """Check each outage's retry delays and attempt count against its definition's reconnection policy.

    Failed retries and the successful reconnection count as attempts, unless the receiver had already given up.
    Definitions with an unknown policy are excluded.
    """
    policy = F.col("policy")
    policies = (
        definitions.withColumn("policy", reconnection_policy())
        .where(policy.isin(*RECONNECTION_POLICIES))
        .select(
            "config_id",
            policy,
            F.when(policy == "none", 0)
            .otherwise(option_or_default("max_reconnect_attempts"))
            .alias("n_allowed"),
        )
    )
    outage_events = _outage_events(events).rows.select(
        "config_id",
        _start()["event_id"].alias("start_event_id"),
        "status",
        *_EVENT_ORDER,
    )
    # Only the outage's start event precedes its first attempt, so ``n_before`` is the 1-based attempt number.
    numbered_events = (
        OrderedGroups.of(
            checkpoint_dataframe(outage_events), ["start_event_id"], _EVENT_ORDER
        )
        .add(
            n_before=agg_preceding(F.sum, F.lit(1)),
            previous_at=agg_preceding(F.max, F.col("occurred_at")),
            had_given_up=agg_preceding(F.max, _has_status(GAVE_UP)),
        )
        .rows
    )
    is_attempt = _has_status(RETRY_FAILED, CONNECTED) & ~F.col("had_given_up")
    backoff = F.least(
        F.pow(2, F.col("n_before") - 1), F.lit(MAX_EXPONENTIAL_WAIT)
    ).cast("bigint")
    delay_us = (
        F.when(policy == "linear", LINEAR_WAIT).when(policy == "exponential", backoff)
        * time.SECOND
    )
    off_schedule = (
        F.abs(time.micros_between("previous_at", "occurred_at") - delay_us)
        > tolerance_seconds * time.SECOND
    )
    return (
        lookup_join(numbered_events, policies, ["config_id"], source=events)
        .groupBy("start_event_id", "config_id", "policy", "n_allowed")
        .agg(
            F.count_if(is_attempt).alias("n_attempts"),
            F.count_if(is_attempt & off_schedule).alias("n_off_schedule"),
        )
        .select(
            "start_event_id",
            "config_id",
            "policy",
            "n_attempts",
            "n_allowed",
            "n_off_schedule",
            (
                (F.col("n_attempts") <= F.col("n_allowed"))
                & (F.col("n_off_schedule") == 0)
            ).alias("compliant"),
        )
    )


def subscription_availability(
    events: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute downtime, new outages and availability per receiver and UTC day over an inclusive date range."""
    first, last = ((day - date(1970, 1, 1)).days for day in (start_date, end_date))
    if first > last:
        raise ValueError("the period ends before it starts")
    start = F.col("start")
    end = F.col("end")
    day = F.col("day")
    outages = (
        outage_intervals(events)
        .select(
            "config_id",
            F.unix_micros("started_at").alias("start"),
            F.coalesce(F.unix_micros("ended_at"), F.lit((last + 1) * time.DAY)).alias(
                "end"
            ),
        )
        .where((start < (last + 1) * time.DAY) & (end >= first * time.DAY))
    )
    start_day = time.floor_div(start, time.DAY)
    outage_days = F.sequence(
        F.greatest(start_day, F.lit(first)),
        F.least(time.floor_div(end, time.DAY), F.lit(last)),
    )
    downtime = outages.withColumn("day", F.explode(outage_days)).select(
        "config_id",
        day,
        (F.least(end, (day + 1) * time.DAY) - F.greatest(start, day * time.DAY)).alias(
            "down_us"
        ),
        (start_day == day).alias("starts"),
    )
    date_spine = (
        events.select("config_id")
        .distinct()
        .select(
            "config_id",
            F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"),
            F.lit(0).alias("down_us"),
        )
    )
    return (
        downtime.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("config_id", time.day_number_to_date(day).alias("report_date"))
        .agg(F.sum("down_us").alias("down_us"), F.count_if("starts").alias("n_outages"))
        .withColumn("availability", 1 - F.col("down_us") / time.DAY)
    )


def events_since_last_connect(events: DataFrame) -> DataFrame:
    """Return each receiver's events from its last ``connected`` event onward, or all if it never connected.

    Earlier events are safe to drop: they cannot affect ``connection_state``, even if more events arrive.
    """
    return (
        _in_order(events)
        .add(last_up=agg_overall(F.max, _position(CONNECTED)))
        .rows.where(
            F.col("last_up").isNull() | (F.struct(*_EVENT_ORDER) >= F.col("last_up"))
        )
        .drop("last_up")
    )


def connection_state(recent_events: DataFrame) -> DataFrame:
    """Derive each receiver's state (``up``, ``reconnecting`` or ``stopped``) from ``events_since_last_connect``."""
    last_status = F.max_by("status", F.struct(*_EVENT_ORDER))
    state = (
        F.when(last_status == CONNECTED, "up")
        .when(last_status == GAVE_UP, "stopped")
        .otherwise("reconnecting")
    )
    return recent_events.groupBy("config_id").agg(
        state.alias("state"),
        F.max("occurred_at").alias("last_event_at"),
        F.min(F.when(~_has_status(CONNECTED), F.col("occurred_at"))).alias(
            "down_since"
        ),
        F.count_if(_has_status(RETRY_FAILED)).alias("n_failed_retries"),
    )
