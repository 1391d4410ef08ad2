"""Subscription definitions and channel groups: binding, validating, deploying, and applying changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.jobs.deployment import Deployment
from tidewire.operators import changes, definitions, routing
from tidewire.options import OPTIONS
from tidewire.queries import sql
from tidewire.session import new_work_dir
from tidewire.sources.logs import read_table, stream_table
from tidewire.streaming.changes import DefinitionStore, MembershipStore


def bind_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bind the submitted properties to typed options with defaults, and list those that fail to bind."""
    deployment = Deployment(spark, new_work_dir(spark, "deployment"))
    return deployment.bind(read_table(spark, data_dir, "deploy_requests")).select(
        "request_id",
        "reference_name",
        "channels",
        "subscriber_key",
        "connection_timeout",
        "subscribe_timeout",
        "max_reconnect_attempts",
        "secure",
        "reconnection_policy",
        "use_proxy",
        "proxy_type",
        "proxy_hostname",
        "proxy_port",
        "bad_properties",
    )


BIND_OPTIONS_SQL = f"""
    WITH entries AS (
        SELECT request_id, unnest(properties) AS entry, generate_subscripts(properties, 1) AS position
        FROM deploy_requests
    ),
    given AS (
        SELECT request_id, entry.name AS name, arg_max(entry.value, position) AS text
        FROM entries WHERE entry.value IS NOT NULL GROUP BY ALL
    ),
    options AS (
        SELECT request_id, name, kind, required, coalesce(text, fallback) AS text
        FROM deploy_requests, (VALUES
            ('referenceName', 'text', true, NULL),
            ('channels', 'text', true, NULL),
            ('subscriber-key', 'text', true, NULL),
            ('connection-timeout', 'int', false, '5'),
            ('subscribe-timeout', 'int', false, '310'),
            ('max-reconnect-attempts', 'int', false, '5'),
            ('secure', 'bool', false, 'true'),
            ('reconnection-policy', 'text', false, 'Linear'),
            ('use-proxy', 'bool', false, 'false'),
            ('proxy-type', 'text', false, 'None'),
            ('proxy-hostname', 'text', false, NULL),
            ('proxy-port', 'int', false, NULL)
        ) known(name, kind, required, fallback),
        LATERAL (
            SELECT max(text) AS text
            FROM given g WHERE g.request_id = deploy_requests.request_id AND g.name = known.name
        )
    ),
    bound AS (
        SELECT *, CASE WHEN kind = 'text' THEN text
                       WHEN kind = 'bool' AND {sql.ascii_lower("text")} IN ('true', 'false') THEN text
                       WHEN kind = 'int' AND regexp_full_match(text, '[+-]?[0-9]+')
                            AND TRY_CAST(text AS INTEGER) IS NOT NULL THEN text END AS value
        FROM options
    )
    SELECT request_id,
           max(value) FILTER (name = 'referenceName') AS reference_name,
           max(value) FILTER (name = 'channels') AS channels,
           max(value) FILTER (name = 'subscriber-key') AS subscriber_key,
           CAST(max(value) FILTER (name = 'connection-timeout') AS INTEGER) AS connection_timeout,
           CAST(max(value) FILTER (name = 'subscribe-timeout') AS INTEGER) AS subscribe_timeout,
           CAST(max(value) FILTER (name = 'max-reconnect-attempts') AS INTEGER) AS max_reconnect_attempts,
           CAST(max(value) FILTER (name = 'secure') AS BOOLEAN) AS secure,
           max(value) FILTER (name = 'reconnection-policy') AS reconnection_policy,
           CAST(max(value) FILTER (name = 'use-proxy') AS BOOLEAN) AS use_proxy,
           max(value) FILTER (name = 'proxy-type') AS proxy_type,
           max(value) FILTER (name = 'proxy-hostname') AS proxy_hostname,
           CAST(max(value) FILTER (name = 'proxy-port') AS INTEGER) AS proxy_port,
           coalesce(string_agg(name, ',' ORDER BY name) FILTER (value IS NULL AND (required OR text IS NOT NULL)), '')
               AS bad_properties
    FROM bound GROUP BY request_id
"""


def validate_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployment rule violations for each definition."""
    return definitions.validate_subscriptions(
        read_table(spark, data_dir, "subscription_configs")
    )


_POLICY = sql.ascii_lower("reconnection_policy")
_PROXY_TYPE = sql.ascii_lower("proxy_type")

# Lateral subquery that returns the rules violated by each input row's options.
_BROKEN_RULES = f"""
    LATERAL (SELECT property, rule FROM (VALUES
        ('referenceName', 'invalid_name', NOT regexp_full_match(coalesce(reference_name, ''), '[A-Za-z0-9_.-]+')),
        ('reconnection-policy', 'unsupported_value', {_POLICY} NOT IN ('none', 'linear', 'exponential')),
        ('proxy-type', 'proxy_type_none', use_proxy AND (proxy_type IS NULL OR {_PROXY_TYPE} = 'none')),
        ('proxy-type', 'unsupported_value', use_proxy AND {_PROXY_TYPE} NOT IN ('none', 'http', 'socks', 'direct')),
        ('proxy-hostname', 'missing', use_proxy AND proxy_hostname IS NULL),
        ('proxy-port', 'missing', use_proxy AND proxy_port IS NULL)
    ) rules(property, rule, broken) WHERE broken)
"""

VALIDATE_SUBSCRIPTIONS_SQL = (
    f"SELECT config_id, property, rule FROM subscription_configs, {_BROKEN_RULES}"
)

VALID_DEFINITIONS_SQL = f"SELECT * FROM subscription_configs ANTI JOIN ({VALIDATE_SUBSCRIPTIONS_SQL}) USING (config_id)"


def validate_deploy_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation errors for each submitted request: binding failures and rule violations."""
    return definitions.validate_requests(read_table(spark, data_dir, "deploy_requests"))


VALIDATE_DEPLOY_REQUESTS_SQL = f"""
    WITH requests AS (SELECT *, string_split(bad_properties, ',') AS bad FROM ({BIND_OPTIONS_SQL}))
    SELECT request_id, property,
           if(property IN ('referenceName', 'channels', 'subscriber-key'), 'missing', 'unparsable') AS rule
    FROM (SELECT request_id, unnest(bad) AS property FROM requests WHERE bad_properties <> '')
    UNION ALL
    SELECT request_id, property, rule FROM requests, {_BROKEN_RULES} WHERE NOT list_contains(bad, property)
"""


def validate_subscriptions_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each definition's violations of documented requirements that deployment doesn't enforce."""
    return definitions.strict_failures(
        read_table(spark, data_dir, "subscription_configs")
    )


VALIDATE_SUBSCRIPTIONS_STRICT_SQL = """
    SELECT config_id, property, rule
    FROM (SELECT *, count(reference_name) OVER (PARTITION BY reference_name) AS holders FROM subscription_configs),
    LATERAL (VALUES
        ('channels', 'missing', replace(coalesce(channels, ''), ',', '') = ''),
        ('subscriber-key', 'missing', subscriber_key IS NULL OR subscriber_key = ''),
        ('connection-timeout', 'out_of_range', connection_timeout < 0),
        ('subscribe-timeout', 'out_of_range', subscribe_timeout < 0),
        ('max-reconnect-attempts', 'out_of_range', max_reconnect_attempts NOT BETWEEN 1 AND 100),
        ('proxy-port', 'out_of_range', proxy_port NOT BETWEEN 0 AND 65535),
        ('referenceName', 'duplicate', holders > 1)
    ) rules(property, rule, broken) WHERE broken
"""


def deploy_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy all definitions and return the acceptance status and effective options of each."""
    deployment = Deployment(spark, new_work_dir(spark, "deployment"))
    return deployment.deploy(read_table(spark, data_dir, "subscription_configs"))


DEPLOY_SUBSCRIPTIONS_SQL = f"""
    WITH failures AS (SELECT config_id, count(*) AS n FROM ({VALIDATE_SUBSCRIPTIONS_SQL}) GROUP BY ALL),
    settings AS (
        SELECT config_id, reference_name AS dataset,
               coalesce(lower(reconnection_policy), 'linear') AS reconnection_policy,
               coalesce(connection_timeout, 5) AS connection_timeout,
               coalesce(subscribe_timeout, 310) AS subscribe_timeout,
               coalesce(max_reconnect_attempts, 5) AS max_reconnect_attempts, coalesce(secure, true) AS secure,
               coalesce(use_proxy, false) AS use_proxy, cipher_key IS NOT NULL AS encrypted
        FROM subscription_configs ANTI JOIN failures USING (config_id)
    )
    SELECT config_id, n IS NULL AS accepted, CAST(coalesce(n, 0) AS INTEGER) AS n_failures,
           settings.* EXCLUDE (config_id)
    FROM subscription_configs LEFT JOIN failures USING (config_id) LEFT JOIN settings USING (config_id)
"""


def expand_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each definition's channel list into one row per channel."""
    return routing.listed_channels(
        read_table(spark, data_dir, "subscription_configs"),
        "config_id",
        "reference_name",
    )


EXPAND_CHANNELS_SQL = (
    f"SELECT config_id, reference_name, channel FROM ({sql.explode_channels()})"
)


def merge_config_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the definition store, merge the change stream, and return the current, non-deleted definitions."""
    store = DefinitionStore(spark, new_work_dir(spark, "definitions"))
    store.seed(read_table(spark, data_dir, "subscription_configs"))
    store.follow(
        stream_table(spark, data_dir, "config_changes", files_per_batch=100)
    ).awaitTermination()
    return store.current().select(
        "config_id",
        "reference_name",
        "channels",
        "subscriber_key",
        "reconnection_policy",
        "subscribe_timeout",
        "use_proxy",
        F.col("cipher_key").isNotNull().alias("encrypted"),
        "last_change_id",
    )


_DEFINITION_LOG = """
    SELECT *, false AS deleted FROM subscription_configs UNION ALL BY NAME SELECT DISTINCT * FROM config_changes
"""

MERGE_CONFIG_CHANGES_SQL = f"""
    SELECT config_id, reference_name, channels, subscriber_key, reconnection_policy, subscribe_timeout, use_proxy,
           cipher_key IS NOT NULL AS encrypted, change_id AS last_change_id
    FROM ({_DEFINITION_LOG})
    QUALIFY row_number() OVER (PARTITION BY config_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
        AND NOT deleted
"""


def definition_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the options that each change modified and whether the resulting definition is valid."""
    return changes.definition_change_report(
        read_table(spark, data_dir, "subscription_configs"),
        read_table(spark, data_dir, "config_changes"),
    )


_TOUCHED_OPTIONS = ", ".join(
    f"if({option.column} IS DISTINCT FROM lag({option.column}) OVER versions, '{option.name}', NULL)"
    for option in OPTIONS
)

DEFINITION_CHANGE_REPORT_SQL = f"""
    WITH log AS (SELECT row_number() OVER () AS n, * FROM ({_DEFINITION_LOG})),
    judged AS (SELECT *, if(deleted, NULL, n NOT IN (SELECT n FROM log, {_BROKEN_RULES})) AS is_valid FROM log),
    compared AS (
        SELECT *, concat_ws(',', {_TOUCHED_OPTIONS}) AS touched, lag(is_valid) OVER versions AS was_valid
        FROM judged WINDOW versions AS (PARTITION BY config_id ORDER BY changed_at NULLS FIRST, change_id)
    )
    SELECT change_id, config_id, make_timestamp(epoch_us(changed_at)) AS changed_at,
           CASE WHEN is_valid IS NULL THEN if(was_valid IS NULL, 'unchanged', 'deleted')
                WHEN was_valid IS NULL THEN 'created' ELSE if(touched = '', 'unchanged', 'altered') END AS action,
           if(action = 'altered', touched, NULL) AS changed_options, was_valid, is_valid
    FROM compared WHERE change_id IS NOT NULL
"""


def channel_list_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity intervals of each channel in each definition's channel list."""
    return changes.channel_list_history(
        read_table(spark, data_dir, "subscription_configs"),
        read_table(spark, data_dir, "config_changes"),
    )


# Every definition version that took effect, with its version number and validity interval in microseconds.
DEFINITION_VERSIONS_SQL = f"""
    SELECT config_id, change_id, reference_name, CASE WHEN NOT deleted THEN channels END AS channels,
           row_number() OVER versions AS version, epoch_us(changed_at) AS from_us,
           lead(epoch_us(changed_at)) OVER versions AS to_us
    FROM (
        SELECT * FROM ({_DEFINITION_LOG})
        QUALIFY row_number() OVER (PARTITION BY config_id, changed_at ORDER BY change_id DESC) = 1
    )
    WINDOW versions AS (PARTITION BY config_id ORDER BY changed_at NULLS FIRST)
"""

CHANNEL_LIST_HISTORY_SQL = f"""
    WITH versions AS ({DEFINITION_VERSIONS_SQL}),
    runs AS (
        SELECT *, version - row_number() OVER (PARTITION BY config_id, channel ORDER BY version) AS run
        FROM ({sql.explode_channels("versions")})
    )
    SELECT config_id, channel, make_timestamp(first(from_us ORDER BY version)) AS valid_from,
           make_timestamp(last(to_us ORDER BY version)) AS valid_to
    FROM runs GROUP BY config_id, channel, run
"""


def merge_group_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the membership store, merge the change stream, and return the current channel group members."""
    store = MembershipStore(spark, new_work_dir(spark, "membership"))
    store.seed(read_table(spark, data_dir, "channel_groups"))
    store.follow(
        stream_table(spark, data_dir, "group_changes", files_per_batch=100)
    ).awaitTermination()
    return store.current()


MERGE_GROUP_CHANGES_SQL = """
    SELECT group_name, channel, change_id AS last_change_id, count(*) OVER (PARTITION BY group_name) AS group_size
    FROM (
        SELECT * FROM (SELECT *, true AS added FROM channel_groups UNION ALL BY NAME SELECT * FROM group_changes)
        WHERE group_name IS NOT NULL AND channel IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY group_name, channel ORDER BY changed_at DESC NULLS LAST, change_id DESC
        ) = 1
    )
    WHERE added
"""
