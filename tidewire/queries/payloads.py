"""Queries that profile and parse message payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewire.jobs import archives
from tidewire.operators import payloads
from tidewire.queries import sql
from tidewire.session import new_work_dir
from tidewire.sources.logs import read_table, stream_table
from tidewire.streaming.typed import TypedTables


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields and their types per channel, including when each was first and last seen."""
    return payloads.payload_field_profile(read_table(spark, data_dir, "feed_messages"))


PAYLOAD_FIELD_PROFILE_SQL = f"""
    WITH documents AS (SELECT *, {sql.json_object("payload")} AS doc FROM feed_messages),
    members AS (
        SELECT channel, timetoken, member.key AS field,
               CASE member.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
                    WHEN 'DOUBLE' THEN 'number' ELSE lower(member.type) END AS json_type
        FROM documents, json_each(doc) member
        UNION ALL
        SELECT channel, timetoken, NULL,
               CASE WHEN payload IS NULL THEN 'no_payload' WHEN doc IS NULL THEN 'not_object' ELSE 'empty_object' END
        FROM documents WHERE doc IS NULL OR len(json_keys(doc)) = 0
    )
    SELECT channel, field, json_type, count(*) AS n_messages, min(timetoken) AS first_timetoken,
           max(timetoken) AS last_timetoken
    FROM members GROUP BY ALL
"""


MESSAGE_TYPES = {
    "chat": "text string, reply_to string",
    "reading": "temp double, battery double, firmware string",
    "command": "request_id string, action string",
    "ack": "request_id string, ok boolean",
    "position": "lat double, lon double, speed double",
    "alert": "level string, detail struct<code: double, note: string>",
}


def split_feed_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each delivery to the table for its message type, or to quarantine, and return the combined tables."""
    tables = TypedTables(spark, new_work_dir(spark, "typed"), MESSAGE_TYPES)
    return tables.catch_up(stream_table(spark, data_dir, "feed_messages"))


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sensor readings to a typed table, and return it."""
    return archives.write_readings(
        read_table(spark, data_dir, "feed_messages"), new_work_dir(spark, "readings")
    )


PARSE_READINGS_SQL = f"""
    WITH typed AS (
        SELECT delivery_id, channel, timetoken, publisher, doc, {sql.json_number("doc", "temp")} AS "temp",
               CASE WHEN json_type(doc, '$.battery') IN ('BIGINT', 'UBIGINT')
                    THEN TRY_CAST(json_extract_string(doc, '$.battery') AS INTEGER) END AS battery,
               {sql.json_string("doc", "firmware")} AS firmware
        FROM (SELECT *, {sql.json_object("payload")} AS doc FROM feed_messages)
        WHERE {sql.json_string("doc", "type")} = 'reading'
    )
    SELECT * EXCLUDE (doc),
           CAST("temp" IS NULL AND json_extract_string(doc, '$.temp') IS NOT NULL AS INTEGER)
           + CAST(battery IS NULL AND json_extract_string(doc, '$.battery') IS NOT NULL AS INTEGER)
           + CAST(firmware IS NULL AND json_extract_string(doc, '$.firmware') IS NOT NULL AS INTEGER) AS n_mistyped
    FROM typed
"""


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reply with its parent, depth, thread root and thread size."""
    return payloads.reply_threads(read_table(spark, data_dir, "feed_messages"))


REPLY_THREADS_SQL = f"""
    WITH RECURSIVE messages AS (
        SELECT channel, timetoken, {sql.json_object("payload")} AS doc,
               {sql.json_string("doc", "reply_to")} AS reply_to,
               CASE WHEN regexp_full_match(reply_to, '[0-9]+') THEN TRY_CAST(reply_to AS BIGINT) END AS wanted
        FROM ({sql.FIRST_DELIVERIES})
    ),
    links AS (
        SELECT m.channel, m.timetoken, p.timetoken AS parent
        FROM messages m
        JOIN messages p ON p.channel = m.channel AND p.timetoken = m.wanted AND p.timetoken < m.timetoken
    ),
    ancestors AS (
        SELECT *, parent AS ancestor, 1 AS depth FROM links
        UNION ALL
        SELECT a.channel, a.timetoken, a.parent, up.parent, depth + 1
        FROM ancestors a JOIN links up ON up.channel = a.channel AND up.timetoken = a.ancestor
    ),
    rooted AS (
        SELECT channel, timetoken, parent AS parent_timetoken, min(ancestor) AS root_timetoken, max(depth) AS depth
        FROM ancestors GROUP BY ALL
    )
    SELECT *, count(*) OVER (PARTITION BY channel, root_timetoken) + 1 AS thread_size FROM rooted
"""
