"""SQL fragments shared by the DuckDB reference queries."""

from collections.abc import Iterable

ENVELOPE_COLUMNS = "channel, timetoken, publisher, payload, subscription"

# The event time in microseconds, as a timestamp and as a date, and the received date. All are UTC.
EVENT_US = "(timetoken // 10 - CAST(timetoken % 10 < 0 AS BIGINT))"
EVENT_TIME = f"make_timestamp({EVENT_US})"
EVENT_DATE = f"CAST({EVENT_TIME} AS DATE)"
RECEIVED_DATE = "CAST(make_timestamp(epoch_us(received_at)) AS DATE)"

PAYLOAD_BYTES = "coalesce(strlen(payload), 0)"

# Deduplicate on (channel, timetoken), keeping the earliest delivery.
FIRST_DELIVERIES = """
    SELECT * FROM feed_messages WHERE channel IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY channel, timetoken ORDER BY received_at, delivery_id) = 1
"""


def explode_channels(relation: str = "subscription_configs") -> str:
    """Return SQL that explodes each row's comma-separated ``channels`` into one row per distinct ``channel``."""
    return f"""
        SELECT * EXCLUDE (channels), unnest(list_distinct(string_split(rtrim(channels, ','), ','))) AS channel
        FROM {relation} WHERE NOT regexp_full_match(channels, ',+')
    """


def ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def json_object(expr: str) -> str:
    """Return SQL that casts ``expr`` to JSON, yielding null unless it is a valid JSON object."""
    return f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN CAST({expr} AS JSON) END END"


def json_string(document: str, field: str) -> str:
    """Return SQL that extracts ``field`` as text, yielding null unless it is a JSON string."""
    return (
        f"CASE WHEN json_type({document}, '$.{field}') = 'VARCHAR' "
        f"THEN json_extract_string({document}, '$.{field}') END"
    )


def json_number(document: str, field: str) -> str:
    """Return SQL that extracts ``field`` as a double, yielding null unless it is a JSON number."""
    return (
        f"CASE WHEN json_type({document}, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN CAST(json_extract_string({document}, '$.{field}') AS DOUBLE) END"
    )


def hmac_sha256(expr: str, secret_key: str) -> str:
    """Return SQL for the hex-encoded HMAC-SHA256 of ``expr``. The key must be at most 64 bytes."""
    inner, outer = (
        bytes(byte ^ pad for byte in secret_key.encode().ljust(64, b"\0")).hex()
        for pad in (0x36, 0x5C)
    )
    return f"sha256(from_hex('{outer}') || from_hex(sha256(from_hex('{inner}') || encode({expr}))))"


def to_sql_string_list(values: Iterable[str]) -> str:
    """Format ``values`` as a comma-separated list of escaped SQL string literals."""
    return ", ".join("'" + value.replace("'", "''") + "'" for value in values)
