"""Queries for current and point-in-time routing by channel and group, and the resulting channel catalog."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tidewire.jobs.deployment import Deployment
from tidewire.operators import catalog, changes, routing
from tidewire.queries import sql
from tidewire.queries.definitions import DEFINITION_VERSIONS_SQL
from tidewire.session import new_work_dir
from tidewire.sources.logs import read_table


def _read_feed_and_subscription_configs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "feed_messages"), read_table(
        spark, data_dir, "subscription_configs"
    )


def filter_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter deliveries to channels listed by at least one definition, without duplicating rows."""
    feed_df, definitions_df = _read_feed_and_subscription_configs(spark, data_dir)
    return routing.filter_channels(
        feed_df.drop("received_at"), routing.listed_channels(definitions_df)
    )


FILTER_CHANNELS_SQL = f"""
    SELECT delivery_id, {sql.ENVELOPE_COLUMNS} FROM feed_messages SEMI JOIN ({sql.explode_channels()}) USING (channel)
"""


def route_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out each delivery to every definition that lists its channel."""
    feed_df, definitions_df = _read_feed_and_subscription_configs(spark, data_dir)
    return routing.route_subscriptions(feed_df.drop("received_at"), definitions_df)


ROUTE_SUBSCRIPTIONS_SQL = f"""
    SELECT config_id, reference_name, delivery_id, {sql.ENVELOPE_COLUMNS}
    FROM feed_messages JOIN ({sql.explode_channels()}) USING (channel)
"""

DIRECT_CHANNELS = ("alerts", "status/eu=1")


def resolve_channel_groups(
    spark: SparkSession, data_dir: str, channels: Collection[str] = DIRECT_CHANNELS
) -> DataFrame:
    """Subscribe to every channel group and directly to ``channels``.

    The ``subscription`` column holds the group name, or null for a direct subscription.
    """
    feed_df = read_table(spark, data_dir, "feed_messages").drop("received_at")
    return routing.resolve_channel_groups(
        feed_df, read_table(spark, data_dir, "channel_groups"), channels=channels
    )


RESOLVE_CHANNEL_GROUPS_SQL = f"""
    SELECT delivery_id, channel, timetoken, publisher, payload, group_name AS subscription
    FROM feed_messages JOIN (SELECT DISTINCT * FROM channel_groups WHERE group_name IS NOT NULL) USING (channel)
    UNION ALL
    SELECT delivery_id, channel, timetoken, publisher, payload, NULL
    FROM feed_messages WHERE channel IN ({sql.to_sql_string_list(DIRECT_CHANNELS)})
"""


def route_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out each delivery to every definition that listed its channel at publish time."""
    feed_df, definitions_df = _read_feed_and_subscription_configs(spark, data_dir)
    routed_df = changes.route_as_of(
        feed_df.select("delivery_id", "channel", "timetoken"),
        definitions_df,
        read_table(spark, data_dir, "config_changes"),
    )
    return routed_df.select(
        "config_id",
        "delivery_id",
        "change_id",
        "reference_name",
        "channel",
        "timetoken",
    )


ROUTE_AS_OF_SQL = f"""
    WITH versions AS ({DEFINITION_VERSIONS_SQL})
    SELECT config_id, delivery_id, change_id, reference_name, channel, timetoken
    FROM feed_messages JOIN ({sql.explode_channels("versions")}) USING (channel)
    WHERE (from_us IS NULL OR from_us <= {sql.EVENT_US}) AND (to_us IS NULL OR {sql.EVENT_US} < to_us)
"""


def resolve_groups_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out each delivery to every channel group that contained its channel at publish time."""
    return changes.resolve_groups_as_of(
        read_table(spark, data_dir, "feed_messages").drop("received_at"),
        read_table(spark, data_dir, "channel_groups"),
        read_table(spark, data_dir, "group_changes"),
    )


RESOLVE_GROUPS_AS_OF_SQL = f"""
    WITH log AS (SELECT *, true AS added FROM channel_groups UNION ALL BY NAME SELECT * FROM group_changes)
    SELECT delivery_id, channel, timetoken, publisher, payload, group_name AS subscription
    FROM feed_messages JOIN log USING (channel)
    WHERE group_name IS NOT NULL AND (changed_at IS NULL OR epoch_us(changed_at) <= {sql.EVENT_US})
    QUALIFY added AND 1 = row_number() OVER (
        PARTITION BY delivery_id, group_name ORDER BY changed_at DESC NULLS LAST, change_id DESC
    )
"""


def audit_group_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group and channel, count deliveries received through the group while the channel wasn't a member."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("feed_messages", "channel_groups", "group_changes")
    )
    return changes.audit_group_deliveries(*tables)


AUDIT_GROUP_DELIVERIES_SQL = f"""
    WITH judged AS (
        SELECT subscription AS group_name, channel, timetoken, NOT coalesce(
            (SELECT added FROM group_changes c
             WHERE c.group_name = m.subscription AND c.channel = m.channel AND epoch_us(changed_at) <= {sql.EVENT_US}
             ORDER BY changed_at DESC, change_id DESC LIMIT 1),
            EXISTS (SELECT 1 FROM channel_groups g WHERE g.group_name = m.subscription AND g.channel = m.channel)
        ) AS outside
        FROM feed_messages m WHERE subscription IS NOT NULL AND channel IS NOT NULL
    )
    SELECT group_name, channel, count(*) AS n_deliveries, count(*) FILTER (outside) AS n_outside,
           min(timetoken) FILTER (outside) AS first_outside, max(timetoken) FILTER (outside) AS last_outside
    FROM judged GROUP BY ALL
"""


def ingest_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record message counts per named source and channel, and return the lineage table."""
    deployment = Deployment(spark, new_work_dir(spark, "deployment"))
    return deployment.recount_lineage(
        *_read_feed_and_subscription_configs(spark, data_dir)
    )


INGEST_LINEAGE_SQL = f"""
    SELECT reference_name, channel, count(*) AS n_messages, min(timetoken) AS first_timetoken,
           max(timetoken) AS last_timetoken
    FROM feed_messages JOIN (SELECT DISTINCT reference_name, channel FROM ({sql.explode_channels()})) USING (channel)
    WHERE reference_name IS NOT NULL GROUP BY ALL
"""


def channel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel catalog, marking each channel as active, idle or unsubscribed."""
    return catalog.channel_coverage(
        *_read_feed_and_subscription_configs(spark, data_dir)
    )


_LIVE_CHANNELS = """
    SELECT channel, count(*) AS n, max(timetoken) AS last_timetoken
    FROM feed_messages WHERE channel IS NOT NULL GROUP BY ALL
"""

CHANNEL_COVERAGE_SQL = f"""
    SELECT channel, coalesce(listings, 0) AS n_definitions, coalesce(n, 0) AS n_messages, last_timetoken,
           CASE WHEN listings IS NULL THEN 'unsubscribed' WHEN n IS NULL THEN 'idle' ELSE 'active' END AS status
    FROM ({_LIVE_CHANNELS})
    FULL JOIN (SELECT channel, count(*) AS listings FROM ({sql.explode_channels()}) GROUP BY ALL) USING (channel)
"""


def channel_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find traffic that definitions miss because a channel name differs only in case or surrounding spaces."""
    return catalog.channel_name_mismatches(
        *_read_feed_and_subscription_configs(spark, data_dir)
    )


CHANNEL_NAME_MISMATCHES_SQL = f"""
    WITH listed AS ({sql.explode_channels()}), live AS ({_LIVE_CHANNELS})
    SELECT l.config_id, l.channel AS listed_name, missed.channel, missed.n AS n_missed, coalesce(got.n, 0) AS n_received
    FROM listed l
    JOIN live missed ON {sql.ascii_lower("trim(l.channel, ' ')")} = {sql.ascii_lower("trim(missed.channel, ' ')")}
    LEFT JOIN live got ON got.channel = l.channel
    WHERE trim(l.channel, ' ') <> ''
      AND NOT EXISTS (SELECT 1 FROM listed own WHERE own.config_id = l.config_id AND own.channel = missed.channel)
"""


def subscription_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of definitions that share channels, with the number of messages both receive."""
    return catalog.subscription_overlap(
        *_read_feed_and_subscription_configs(spark, data_dir)
    )


_NAMED_CHANNELS = f"""
    SELECT config_id, channel, count(*) OVER (PARTITION BY config_id) AS size FROM ({sql.explode_channels()}) WHERE channel <> ''
"""

SUBSCRIPTION_OVERLAP_SQL = f"""
    WITH named AS ({_NAMED_CHANNELS})
    SELECT a.config_id AS config_a, b.config_id AS config_b, count(*) AS n_shared,
           count(*) / (a.size + b.size - count(*)) AS jaccard, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_messages
    FROM named a JOIN named b USING (channel) LEFT JOIN ({_LIVE_CHANNELS}) USING (channel)
    WHERE a.config_id < b.config_id GROUP BY a.config_id, b.config_id, a.size, b.size
"""


def subscription_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of definitions linked by shared channels. Each can be migrated independently."""
    return catalog.subscription_clusters(
        read_table(spark, data_dir, "subscription_configs")
    )


SUBSCRIPTION_CLUSTERS_SQL = f"""
    WITH RECURSIVE named AS ({_NAMED_CHANNELS}),
    links AS (SELECT DISTINCT a.config_id AS here, b.config_id AS there FROM named a JOIN named b USING (channel)),
    reached(config_id, origin) AS (
        SELECT config_id, config_id FROM subscription_configs
        UNION SELECT there, origin FROM reached JOIN links ON here = config_id WHERE origin < there
    ),
    members AS (SELECT config_id, min(origin) AS cluster_id FROM reached GROUP BY ALL),
    sizes AS (
        SELECT cluster_id, count(DISTINCT config_id) AS n_definitions, count(DISTINCT channel) AS n_channels
        FROM members LEFT JOIN named USING (config_id) GROUP BY ALL
    )
    SELECT config_id, cluster_id, n_definitions, n_channels FROM members JOIN sizes USING (cluster_id)
"""


def usage_by_subscriber_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily usage per subscriber key: message counts before and after fan-out, and routed bytes."""
    return catalog.usage_by_subscriber_key(
        *_read_feed_and_subscription_configs(spark, data_dir)
    )


USAGE_BY_SUBSCRIBER_KEY_SQL = f"""
    SELECT subscriber_key, {sql.RECEIVED_DATE} AS usage_date, count(DISTINCT delivery_id) AS n_messages,
           count(*) AS n_routed,
           CAST(sum({sql.PAYLOAD_BYTES}) AS BIGINT) AS routed_bytes, count(DISTINCT config_id) AS n_definitions
    FROM feed_messages JOIN ({sql.explode_channels()}) USING (channel) WHERE subscriber_key IS NOT NULL GROUP BY ALL
"""
