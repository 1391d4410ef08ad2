"""Message ingestion queries: subscribing, pulling a feed, loading dumps and external tables, and replaying."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewire.jobs.loading import DumpLoader, import_events
from tidewire.operators import envelope, routing
from tidewire.options import Subscription
from tidewire.queries import sql
from tidewire.queries.definitions import VALID_DEFINITIONS_SQL
from tidewire.schemas import ENVELOPE
from tidewire.session import new_work_dir
from tidewire.sources.logs import read_table, stream_table, table_path
from tidewire.streaming.fanout import SubscriptionRunner
from tidewire.streaming.ingest import Subscriber

MAIN_FEED = Subscription(
    "main_feed", "lobby,alerts,telemetry.gateway,salon.café,telemetry.*"
)


def subscribe_stream(
    spark: SparkSession, data_dir: str, subscription: Subscription = MAIN_FEED
) -> DataFrame:
    """Stream the feed log, write the envelopes that match the subscription, and return them."""
    subscriber = Subscriber(spark, new_work_dir(spark, "subscriber"))
    subscriber.follow_log(
        subscription, table_path(data_dir, "feed_messages")
    ).awaitTermination()
    return subscriber.messages.replay()


SUBSCRIBE_STREAM_SQL = f"""
    SELECT {sql.ENVELOPE_COLUMNS} FROM feed_messages WHERE channel IN ({sql.to_sql_string_list(MAIN_FEED.channel_names)})
"""

GROUP_FEED = Subscription("group_feed", "alerts,status/eu=1")


def subscribe_groups_stream(
    spark: SparkSession, data_dir: str, subscription: Subscription = GROUP_FEED
) -> DataFrame:
    """Stream the feed log for all channel groups and the subscription's channels, applying membership changes."""
    subscriber = Subscriber(spark, new_work_dir(spark, "group-subscriber"))
    paths = (
        table_path(data_dir, name)
        for name in ("feed_messages", "channel_groups", "group_changes")
    )
    subscriber.follow_groups(subscription, *paths).awaitTermination()
    return subscriber.messages.read().select("delivery_id", *ENVELOPE)


SUBSCRIBE_GROUPS_STREAM_SQL = f"""
    WITH log AS (SELECT *, true AS added FROM channel_groups UNION ALL BY NAME SELECT * FROM group_changes)
    SELECT delivery_id, channel, timetoken, publisher, payload, group_name AS subscription
    FROM feed_messages JOIN log USING (channel)
    WHERE group_name IS NOT NULL AND (changed_at IS NULL OR changed_at <= received_at)
    QUALIFY added AND 1 = row_number() OVER (
        PARTITION BY delivery_id, group_name ORDER BY changed_at DESC NULLS LAST, change_id DESC
    )
    UNION ALL
    SELECT delivery_id, channel, timetoken, publisher, payload, NULL
    FROM feed_messages WHERE channel IN ({sql.to_sql_string_list(GROUP_FEED.channel_names)})
"""

REMOTE_CHANNELS = "lobby,control.main,fleet.positions,status/eu=1"


def connector_stream(
    spark: SparkSession, data_dir: str, channels: str = REMOTE_CHANNELS
) -> DataFrame:
    """Read channels through the ``channel_feed`` source, using the feed log to simulate the service."""
    options = {
        "referenceName": "remote_feed",
        "subscriber-key": "demo-key",
        "channels": channels,
        "start-timetoken": "0",
        "adapter": "tidewire.sources.adapters:ParquetLogAdapter",
        "log-path": table_path(data_dir, "feed_messages"),
    }
    subscriber = Subscriber(spark, new_work_dir(spark, "connector"))
    subscriber.follow_feed(options).awaitTermination()
    return subscriber.messages.replay()


CONNECTOR_STREAM_SQL = f"""
    SELECT {sql.ENVELOPE_COLUMNS} FROM feed_messages
    WHERE channel IN ({sql.to_sql_string_list(REMOTE_CHANNELS.split(","))}) AND timetoken > 0
"""


def run_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out the feed to all valid definitions in one pass and return the output totals for each."""
    runner = SubscriptionRunner(spark, new_work_dir(spark, "subscriptions"))
    definitions = read_table(spark, data_dir, "subscription_configs")
    runner.start(
        definitions, stream_table(spark, data_dir, "feed_messages")
    ).awaitTermination()
    return runner.totals()


RUN_SUBSCRIPTIONS_SQL = f"""
    WITH valid AS ({VALID_DEFINITIONS_SQL}),
    records AS (SELECT config_id, m.* FROM ({sql.explode_channels("valid")}) JOIN feed_messages m USING (channel))
    SELECT config_id, reference_name, count(delivery_id) AS n_messages, count(DISTINCT channel) AS n_channels,
           CAST(sum({sql.PAYLOAD_BYTES}) AS BIGINT) AS payload_bytes,
           min(timetoken) AS first_timetoken, max(timetoken) AS last_timetoken
    FROM valid LEFT JOIN records USING (config_id) GROUP BY ALL
"""

REPLAYED_CHANNELS = ("lobby", "alerts", "telemetry.gateway", "fleet.positions")
# Midnight UTC on 10 and on 20 March 2025.
REPLAY_AFTER = 17415648000000000
REPLAY_UNTIL = 17424288000000000


def replay_range(
    spark: SparkSession,
    data_dir: str,
    channels: routing.Channels = REPLAYED_CHANNELS,
    after: int = REPLAY_AFTER,
    until: int = REPLAY_UNTIL,
) -> DataFrame:
    """Return the stored envelopes for ``channels`` where ``after < timetoken <= until``."""
    return routing.replay_range(
        read_table(spark, data_dir, "feed_messages"), channels, after, until
    ).select(*ENVELOPE)


REPLAY_RANGE_SQL = f"""
    SELECT {sql.ENVELOPE_COLUMNS} FROM feed_messages
    WHERE channel IN ({sql.to_sql_string_list(REPLAYED_CHANNELS)}) AND timetoken > {REPLAY_AFTER} AND timetoken <= {REPLAY_UNTIL}
"""


def with_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery with the event timestamp and UTC date derived from its timetoken."""
    return envelope.with_event_time(
        read_table(spark, data_dir, "feed_messages").drop("received_at")
    )


WITH_EVENT_TIME_SQL = f"""
    SELECT delivery_id, {sql.ENVELOPE_COLUMNS}, {sql.EVENT_TIME} AS event_time, {sql.EVENT_DATE} AS event_date
    FROM feed_messages
"""


def to_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert ``events`` to envelopes with one channel per event type. Rows without a timestamp are quarantined."""
    mapping = {
        "channel": "event_type",
        "timetoken": "ts",
        "publisher": "user_id",
        "payload": "props",
    }
    return import_events(
        read_table(spark, data_dir, "events"),
        mapping,
        new_work_dir(spark, "timeless-events"),
    )


TO_ENVELOPE_SQL = """
    SELECT event_type AS channel, epoch_us(ts) * 10 AS timetoken, CAST(user_id AS VARCHAR) AS publisher,
           props AS payload, CAST(NULL AS VARCHAR) AS subscription
    FROM events WHERE ts IS NOT NULL
"""


def validate_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed timetoken or the parse error for each line of the dump files."""
    lines = envelope.parse_json_lines(
        read_table(spark, data_dir, "feed_lines"), mode="flag"
    )
    return lines.select("line_id", "file_name", "timetoken", "error")


_PARSED_LINES = f"""
    SELECT *, CASE WHEN regexp_full_match(raw, '-?[0-9]+') THEN TRY_CAST(raw AS BIGINT) END AS timetoken
    FROM (SELECT *, {sql.json_object("line")} AS doc, json_extract_string(doc, '$.timestamp') AS raw FROM feed_lines)
"""

CHECK_ENVELOPE_SQL = f"""
    SELECT line_id, file_name, timetoken,
           CASE WHEN doc IS NULL THEN 'malformed' WHEN raw IS NULL THEN 'missing_timetoken'
                WHEN timetoken IS NULL THEN 'invalid_timetoken' END AS error
    FROM ({_PARSED_LINES})
"""


def ingest_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON Lines dumps, quarantine invalid lines, and return the valid ones as envelopes."""
    loader = DumpLoader(spark, new_work_dir(spark, "dumps"))
    loader.load(read_table(spark, data_dir, "feed_lines"))
    return loader.records.read()


INGEST_JSON_LINES_SQL = f"""
    SELECT file_name, json_extract_string(doc, '$.channel') AS channel, timetoken,
           json_extract_string(doc, '$.publisher') AS publisher, json_extract_string(doc, '$.payload') AS payload,
           json_extract_string(doc, '$.subscription') AS subscription
    FROM ({_PARSED_LINES}) WHERE timetoken IS NOT NULL
"""
