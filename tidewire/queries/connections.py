"""Receiver connection queries: outages, their impact, and reconnection policy compliance."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidewire.operators import outages
from tidewire.queries import sql
from tidewire.session import new_work_dir
from tidewire.sources.logs import read_table, stream_table
from tidewire.streaming.state import ConnectionStates

# Shared CTEs: deduplicated events with row numbers, and outages bounded by their start and end row numbers.
_EVENTS_AND_OUTAGES = """
    numbered AS (
        SELECT *, epoch_us(occurred_at) AS us,
               row_number() OVER (PARTITION BY config_id ORDER BY occurred_at, event_id) AS n
        FROM (SELECT DISTINCT * FROM connection_events)
    ),
    turns AS (
        SELECT * FROM numbered WHERE status IN ('connected', 'disconnected')
        QUALIFY status <> lag(status, 1, 'connected') OVER (PARTITION BY config_id ORDER BY n)
    ),
    outages AS (
        SELECT event_id AS start_event_id, config_id, reason, n AS start_n, us AS start_us,
               lead(n) OVER later AS end_n, lead(us) OVER later AS end_us
        FROM turns WINDOW later AS (PARTITION BY config_id ORDER BY n) QUALIFY status = 'disconnected'
    ),
    inside AS (
        SELECT start_event_id, start_us, status, n, us FROM outages JOIN numbered USING (config_id)
        WHERE n >= start_n AND (end_n IS NULL OR n <= end_n)
    )
"""


def outage_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outage with its duration, failed retry count and outcome."""
    return outages.outage_intervals(read_table(spark, data_dir, "connection_events"))


OUTAGE_INTERVALS_SQL = f"""
    WITH {_EVENTS_AND_OUTAGES}
    SELECT start_event_id, config_id, make_timestamp(o.start_us) AS started_at, make_timestamp(end_us) AS ended_at,
           end_us - o.start_us AS duration_us, count(*) FILTER (status = 'retry_failed') AS n_failed_retries,
           bool_or(status = 'gave_up') AS gave_up, reason
    FROM outages o JOIN inside USING (start_event_id) GROUP BY ALL
"""


def missed_during_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages to backfill: those published on a definition's channels during each outage."""
    return outages.missed_during_outages(
        read_table(spark, data_dir, "feed_messages").drop("received_at"),
        read_table(spark, data_dir, "subscription_configs"),
        read_table(spark, data_dir, "connection_events"),
    )


MISSED_DURING_OUTAGES_SQL = f"""
    WITH {_EVENTS_AND_OUTAGES}
    SELECT config_id, start_event_id, delivery_id, {sql.ENVELOPE_COLUMNS}
    FROM outages JOIN ({sql.explode_channels()}) USING (config_id) JOIN feed_messages USING (channel)
    WHERE {sql.EVENT_US} >= start_us AND (end_us IS NULL OR {sql.EVENT_US} < end_us)
"""


def reconnect_policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each outage's retries against its definition's backoff schedule and attempt limit."""
    return outages.reconnect_policy_audit(
        read_table(spark, data_dir, "connection_events"),
        read_table(spark, data_dir, "subscription_configs"),
    )


RECONNECT_POLICY_AUDIT_SQL = f"""
    WITH {_EVENTS_AND_OUTAGES},
    attempts AS (
        SELECT start_event_id, row_number() OVER earlier AS k, us - lag(us, 1, start_us) OVER earlier AS waited
        FROM inside i
        WHERE status IN ('retry_failed', 'connected')
          AND NOT EXISTS (
              SELECT 1 FROM inside g WHERE g.start_event_id = i.start_event_id AND g.status = 'gave_up' AND g.n < i.n
          )
        WINDOW earlier AS (PARTITION BY start_event_id ORDER BY n)
    ),
    policies AS (
        SELECT config_id, {sql.ascii_lower("coalesce(reconnection_policy, 'linear')")} AS policy,
               CASE WHEN policy = 'none' THEN 0 ELSE coalesce(max_reconnect_attempts, 5) END AS n_allowed
        FROM subscription_configs WHERE policy IN ('none', 'linear', 'exponential')
    ),
    counted AS (
        SELECT start_event_id, config_id, policy, count(k) AS n_attempts, n_allowed,
               count(*) FILTER (abs(waited - 1e6 * CASE policy WHEN 'linear' THEN 3
                   WHEN 'exponential' THEN pow(2, least(k - 1, 5)) END) > 1e6) AS n_off_schedule
        FROM outages JOIN policies USING (config_id) LEFT JOIN attempts USING (start_event_id) GROUP BY ALL
    )
    SELECT *, n_attempts <= n_allowed AND n_off_schedule = 0 AS compliant FROM counted
"""

REPORT_FROM = date(2025, 3, 3)
REPORT_UNTIL = date(2025, 3, 30)


def subscription_availability(
    spark: SparkSession,
    data_dir: str,
    first_day: date = REPORT_FROM,
    last_day: date = REPORT_UNTIL,
) -> DataFrame:
    """Return daily downtime and availability per receiver over the reporting period."""
    return outages.subscription_availability(
        read_table(spark, data_dir, "connection_events"), first_day, last_day
    )


SUBSCRIPTION_AVAILABILITY_SQL = f"""
    WITH {_EVENTS_AND_OUTAGES},
    calendar AS (
        SELECT config_id, CAST(day AS DATE) AS report_date, epoch_us(day) AS day_us, day_us + 86400000000 AS next_us
        FROM (SELECT DISTINCT config_id FROM connection_events),
             generate_series(TIMESTAMP '{REPORT_FROM}', TIMESTAMP '{REPORT_UNTIL}', INTERVAL 1 DAY) days(day)
    ),
    downtime AS (
        SELECT config_id, report_date,
               CAST(coalesce(sum(greatest(0, least(coalesce(end_us, next_us), next_us) - greatest(start_us, day_us)))
                   FILTER (start_us IS NOT NULL), 0) AS BIGINT) AS down_us,
               count(*) FILTER (start_us >= day_us AND start_us < next_us) AS n_outages
        FROM calendar LEFT JOIN outages USING (config_id) GROUP BY ALL
    )
    SELECT *, 1 - down_us / 86400000000 AS availability FROM downtime
"""


def stream_connection_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the connection event stream and return each receiver's final state."""
    view = ConnectionStates(spark, new_work_dir(spark, "connections"))
    return view.catch_up(stream_table(spark, data_dir, "connection_events"))


STREAM_CONNECTION_STATE_SQL = f"""
    WITH {_EVENTS_AND_OUTAGES},
    known AS (
        SELECT *, n > coalesce(max(n) FILTER (status = 'connected') OVER (PARTITION BY config_id), 0) AS since_up
        FROM numbered WHERE status IN ('connected', 'disconnected', 'retry_failed', 'gave_up')
    )
    SELECT config_id,
           CASE arg_max(status, n) WHEN 'connected' THEN 'up' WHEN 'gave_up' THEN 'stopped'
                ELSE 'reconnecting' END AS state,
           make_timestamp(max(us)) AS last_event_at, make_timestamp(min(us) FILTER (since_up)) AS down_since,
           count(*) FILTER (since_up AND status = 'retry_failed') AS n_failed_retries
    FROM known GROUP BY config_id
"""
