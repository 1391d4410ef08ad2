"""Schemas for the message envelope that every source emits, and for the input tables."""

from tidewire.options import OPTIONS_SCHEMA

# The envelope is a single message as received by a subscriber. Only the timetoken is required.
ENVELOPE_TYPES = {
    "channel": "string",
    "timetoken": "bigint",
    "publisher": "string",
    "payload": "string",
    "subscription": "string",
}
ENVELOPE = tuple(ENVELOPE_TYPES)
ENVELOPE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in ENVELOPE_TYPES.items()
)

# Sort keys that order a log's deliveries by arrival.
ARRIVAL_ORDER = ("received_at", "delivery_id")

MESSAGE_LOG_SCHEMA = f"delivery_id bigint, {ENVELOPE_SCHEMA}, received_at timestamp"

TABLE_SCHEMAS = {
    # The feed log, with one row per delivery. A message may be delivered late, and more than once.
    "feed_messages": MESSAGE_LOG_SCHEMA,
    # Raw, unparsed lines from JSON Lines dumps.
    "feed_lines": "line_id bigint, file_name string, line string",
    # Messages received under definitions that may set a cipher key.
    "sealed_messages": f"sealed_id bigint, config_id bigint, {ENVELOPE_SCHEMA}, cipher_mode string, signature string",
    # The log of a feed whose publishers share one cipher key.
    "encrypted_log": f"entry_id bigint, {ENVELOPE_SCHEMA}, cipher_mode string, received_at timestamp",
    # The service's paginated message history for a subset of channels. Pages may overlap.
    "history_pages": (
        "page_id bigint, channel string, fetched_at timestamp, "
        "messages array<struct<timetoken: bigint, publisher: string, payload: string>>"
    ),
    # The initial, unvalidated snapshot of subscription definitions, and a change log of replacements and deletes.
    "subscription_configs": f"config_id bigint, {OPTIONS_SCHEMA}",
    "config_changes": f"change_id bigint, config_id bigint, changed_at timestamp, deleted boolean, {OPTIONS_SCHEMA}",
    # Raw definitions as submitted, with all values as strings.
    "deploy_requests": (
        "request_id bigint, submitted_at timestamp, properties array<struct<name: string, value: string>>"
    ),
    # The initial snapshot of channel group membership, and a change log of additions and removals.
    "channel_groups": "group_name string, channel string",
    "group_changes": "change_id bigint, group_name string, channel string, added boolean, changed_at timestamp",
    # Connection status events from each definition's receiver.
    "connection_events": "event_id bigint, config_id bigint, occurred_at timestamp, status string, reason string",
    # Labeled publishers (1 for a device or program, 0 for a person), split into folds for training and testing.
    "publisher_labels": "publisher string, automated int, fold int",
}
