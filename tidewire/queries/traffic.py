"""Reports on feed traffic and delivery quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewire.operators import delivery, traffic
from tidewire.queries import sql
from tidewire.sources.logs import read_table


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count, distinct publisher count, payload bytes and timetoken range per channel."""
    return traffic.channel_summary(read_table(spark, data_dir, "feed_messages"))


CHANNEL_SUMMARY_SQL = f"""
    SELECT channel, count(*) AS n_messages, count(DISTINCT publisher) AS n_publishers,
           CAST(sum({sql.PAYLOAD_BYTES}) AS BIGINT) AS payload_bytes,
           min(timetoken) AS first_timetoken, max(timetoken) AS last_timetoken
    FROM feed_messages GROUP BY ALL
"""


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by channel family and day, with subtotals and a grand total."""
    return traffic.traffic_rollup(read_table(spark, data_dir, "feed_messages"))


TRAFFIC_ROLLUP_SQL = f"""
    SELECT ['family_day', 'family', 'day', 'total'][grouping(family, event_date) + 1] AS grain, family, event_date,
           count(*) AS n_messages, count(DISTINCT channel) AS n_channels, count(DISTINCT publisher) AS n_publishers,
           CAST(sum({sql.PAYLOAD_BYTES}) AS BIGINT) AS payload_bytes
    FROM (SELECT *, string_split(channel, '.')[1] AS family, {sql.EVENT_DATE} AS event_date FROM feed_messages)
    GROUP BY CUBE (family, event_date) HAVING count(*) > 0
"""


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a channel's message count far exceeded its trailing seven-day baseline."""
    return traffic.traffic_spikes(read_table(spark, data_dir, "feed_messages"))


TRAFFIC_SPIKES_SQL = f"""
    WITH hourly AS (
        SELECT channel, date_trunc('hour', {sql.EVENT_TIME}) AS hour_start, count(*) AS n
        FROM feed_messages GROUP BY ALL
    ),
    baselines AS (
        SELECT h.channel, h.hour_start, h.n, h.hour_start - to_hours(back) AS earlier
        FROM hourly h, generate_series(1, 168) hours(back)
        WHERE h.channel IS NOT NULL AND h.n >= 10
          AND h.hour_start >= (SELECT min(hour_start) FROM hourly) + INTERVAL 168 HOUR
    )
    SELECT b.channel, b.hour_start, b.n AS n_messages,
           avg(coalesce(e.n, 0)) AS baseline_mean, stddev_pop(coalesce(e.n, 0)) AS baseline_sd
    FROM baselines b LEFT JOIN hourly e ON e.channel = b.channel AND e.hour_start = b.earlier
    GROUP BY ALL HAVING b.n > baseline_mean + 4 * baseline_sd
"""


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of publish-to-receive latency, per channel and day."""
    return delivery.delivery_lag(read_table(spark, data_dir, "feed_messages"))


DELIVERY_LAG_SQL = f"""
    SELECT channel, received_date, len(lags) AS n_messages, n_negative, lags[(50 * len(lags) + 99) // 100] AS p50_us,
           lags[(95 * len(lags) + 99) // 100] AS p95_us, lags[(99 * len(lags) + 99) // 100] AS p99_us,
           lags[-1] AS max_us
    FROM (
        SELECT channel, received_date, list(lag ORDER BY lag) AS lags, count(*) FILTER (lag < 0) AS n_negative
        FROM (
            SELECT channel, {sql.RECEIVED_DATE} AS received_date, epoch_us(received_at) - {sql.EVENT_US} AS lag
            FROM feed_messages
        )
        GROUP BY ALL
    )
"""


def out_of_order_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-order deliveries, which a consumer resuming from a timetoken would skip."""
    return delivery.out_of_order_deliveries(
        read_table(spark, data_dir, "feed_messages")
    )


OUT_OF_ORDER_DELIVERIES_SQL = """
    SELECT delivery_id, channel, timetoken, make_timestamp(epoch_us(received_at)) AS received_at,
           max(timetoken) OVER (
               PARTITION BY channel ORDER BY m.received_at, delivery_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS newest_before,
           row_number() OVER (PARTITION BY channel, timetoken ORDER BY m.received_at, delivery_id) > 1 AS redelivery
    FROM feed_messages m WHERE channel IS NOT NULL QUALIFY timetoken < newest_before
"""


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report messages delivered more than once, and whether the duplicates conflict."""
    return delivery.redelivery_report(read_table(spark, data_dir, "feed_messages"))


REDELIVERY_REPORT_SQL = """
    SELECT channel, timetoken, count(*) AS n_deliveries, count(DISTINCT (publisher, payload)) AS n_versions,
           first(delivery_id ORDER BY received_at, delivery_id) AS first_delivery_id,
           epoch_us(max(received_at)) - epoch_us(min(received_at)) AS spread_us
    FROM feed_messages WHERE channel IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""


def channel_tail(spark: SparkSession, data_dir: str, length: int = 100) -> DataFrame:
    """Return the latest ``length`` messages for each channel."""
    return delivery.channel_tail(read_table(spark, data_dir, "feed_messages"), length)


CHANNEL_TAIL_SQL = f"""
    SELECT channel, CAST(row_number() OVER (PARTITION BY channel ORDER BY timetoken DESC) AS INTEGER) AS recency,
           delivery_id, timetoken, publisher, payload, subscription
    FROM ({sql.FIRST_DELIVERIES}) QUALIFY recency <= 100
"""
