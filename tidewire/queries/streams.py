"""Streaming queries over the feed. Each returns its result after processing all available data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewire.queries import sql
from tidewire.session import new_work_dir
from tidewire.sources.logs import stream_table
from tidewire.streaming.dedupe import DistinctMessages, ReadingRollup
from tidewire.streaming.state import CommandAcks, LatestMessages
from tidewire.streaming.traffic import (
    ChannelSilences,
    PublisherFloods,
    PublisherSessions,
    WindowCounts,
)
from tidewire.streaming.view import StreamView


def _run_stream_view(
    view: type[StreamView], spark: SparkSession, data_dir: str
) -> DataFrame:
    return view(spark, new_work_dir(spark, view.__name__)).catch_up(
        stream_table(spark, data_dir, "feed_messages")
    )


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, returning one row per distinct message."""
    return _run_stream_view(DistinctMessages, spark, data_dir)


STREAM_DEDUPLICATE_SQL = (
    "SELECT DISTINCT channel, timetoken, publisher, payload FROM feed_messages"
)


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic per channel in five-minute tumbling windows, dropping deliveries over an hour late."""
    return _run_stream_view(WindowCounts, spark, data_dir)


STREAM_WINDOW_COUNTS_SQL = f"""
    SELECT channel, time_bucket(INTERVAL 5 MINUTE, {sql.EVENT_TIME}) AS window_start, count(*) AS n_messages,
           CAST(sum({sql.PAYLOAD_BYTES}) AS BIGINT) AS payload_bytes
    FROM feed_messages WHERE epoch_us(received_at) - {sql.EVENT_US} <= 3600000000 GROUP BY ALL
"""


def stream_publisher_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-minute windows, sliding every 15 seconds, in which a publisher sent at least 20 messages."""
    return _run_stream_view(PublisherFloods, spark, data_dir)


STREAM_PUBLISHER_FLOODS_SQL = f"""
    SELECT publisher, time_bucket(INTERVAL 15 SECOND, {sql.EVENT_TIME}) - to_seconds(15 * back) AS window_start,
           count(*) AS n_messages, CAST(sum({sql.PAYLOAD_BYTES}) AS BIGINT) AS payload_bytes
    FROM feed_messages, range(4) steps(back) WHERE publisher IS NOT NULL GROUP BY ALL HAVING count(*) >= 20
"""


def stream_publisher_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each publisher's messages using a 30-minute inactivity gap."""
    return _run_stream_view(PublisherSessions, spark, data_dir)


STREAM_PUBLISHER_SESSIONS_SQL = f"""
    WITH gaps AS (
        SELECT *, us - lag(us) OVER (PARTITION BY publisher ORDER BY us) AS gap
        FROM (SELECT publisher, channel, {sql.EVENT_US} AS us FROM feed_messages WHERE publisher IS NOT NULL)
    ),
    numbered AS (
        SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY publisher ORDER BY us) AS session FROM gaps
    )
    SELECT publisher, make_timestamp(min(us)) AS started_at, make_timestamp(max(us)) AS ended_at,
           count(*) AS n_messages, count(DISTINCT channel) AS n_channels
    FROM numbered GROUP BY publisher, session
"""


def stream_channel_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a channel was inactive for longer than the default subscribe timeout."""
    return _run_stream_view(ChannelSilences, spark, data_dir)


STREAM_CHANNEL_SILENCES_SQL = f"""
    WITH times AS (SELECT DISTINCT channel, {sql.EVENT_US} AS us FROM feed_messages),
    gaps AS (
        SELECT *, lead(us) OVER (PARTITION BY channel ORDER BY us) AS next_us, max(us) OVER () AS now_us FROM times
    )
    SELECT channel, make_timestamp(us) AS silent_from, make_timestamp(next_us) AS resumed_at,
           coalesce(next_us, now_us) - us AS duration_us
    FROM gaps WHERE channel IS NOT NULL AND duration_us > 310000000
"""


def stream_latest_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest message for each channel and publisher."""
    return _run_stream_view(LatestMessages, spark, data_dir)


STREAM_LATEST_MESSAGE_SQL = """
    SELECT channel, publisher, delivery_id, timetoken, payload, subscription,
           count(*) OVER (PARTITION BY channel, publisher) AS n_messages
    FROM feed_messages WHERE channel IS NOT NULL AND publisher IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY channel, publisher ORDER BY timetoken DESC, delivery_id DESC) = 1
"""


def stream_command_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each command with its first matching acknowledgement within one minute, if any."""
    return _run_stream_view(CommandAcks, spark, data_dir)


_DOCUMENTS = f"""
    SELECT *, {sql.json_object("payload")} AS doc, {sql.json_string("doc", "type")} AS kind
    FROM feed_messages WHERE channel IS NOT NULL
"""

STREAM_COMMAND_ACKS_SQL = f"""
    WITH signals AS (SELECT *, {sql.json_string("doc", "request_id")} AS request_id FROM ({_DOCUMENTS}))
    SELECT c.delivery_id, c.channel, c.request_id, c.timetoken,
           a.delivery_id AS ack_delivery_id, a.timetoken - c.timetoken AS latency_ticks
    FROM (SELECT * FROM signals WHERE kind = 'command' AND request_id IS NOT NULL) c
    LEFT JOIN (SELECT * FROM signals WHERE kind = 'ack') a
      ON a.channel = c.channel AND a.request_id = c.request_id
     AND a.timetoken BETWEEN c.timetoken AND c.timetoken + 600000000
    QUALIFY row_number() OVER (PARTITION BY c.delivery_id ORDER BY a.timetoken, a.delivery_id) = 1
"""


def stream_reading_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deduplicated temperature readings by channel and hour."""
    return _run_stream_view(ReadingRollup, spark, data_dir)


STREAM_READING_ROLLUP_SQL = f"""
    SELECT channel, date_trunc('hour', {sql.EVENT_TIME}) AS hour_start, count(*) AS n_readings,
           min(degrees) AS min_temp, max(degrees) AS max_temp, avg(degrees) AS mean_temp
    FROM (
        SELECT DISTINCT channel, timetoken, publisher, payload, {sql.json_number("doc", "temp")} AS degrees
        FROM ({_DOCUMENTS}) WHERE kind = 'reading'
    )
    WHERE degrees IS NOT NULL GROUP BY ALL
"""
