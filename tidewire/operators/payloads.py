"""Parse payloads into field profiles, sensor readings, commands and reply threads.

A payload is valid only if it is exactly one strict JSON object. Anything else is skipped without
raising an error. Payloads that cannot match the requested type are filtered out before parsing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.functions import time
from tidewire.functions.strict_json import (
    json_int,
    json_number,
    json_string,
    json_type,
    might_contain_words,
    with_json_object,
)
from tidewire.functions.text import fully_matches
from tidewire.operators.delivery import (
    MESSAGE_KEY,
    first_deliveries,
    drop_null_channels,
)
from tidewire.plans.graphs import find_roots
from tidewire.plans.joins import lookup_join
from tidewire.plans.ordered import OrderedGroups, after
from tidewire.session import checkpoint_dataframe

# Maps each sensor reading field to its parser.
_READING_MEMBERS = {"temp": json_number, "battery": json_int, "firmware": json_string}


def payload_field_profile(messages: DataFrame) -> DataFrame:
    """Return the message count and timetoken range per channel, top-level field and JSON type.

    A payload without fields is counted under a null field, as ``no_payload``, ``not_object`` or ``empty_object``.
    """
    field_type = (
        F.when(F.col("field").isNotNull(), json_type(F.col("value")))
        .when(F.col("is_object"), "empty_object")
        .when(F.col("has_payload"), "not_object")
        .otherwise("no_payload")
    )
    return (
        with_json_object(messages, F.col("payload"))
        .select(
            *MESSAGE_KEY,
            F.col("payload").isNotNull().alias("has_payload"),
            F.col("json").isNotNull().alias("is_object"),
            F.explode_outer("json").alias("field", "value"),
        )
        .groupBy("channel", "field", field_type.alias("json_type"))
        .agg(
            F.count("*").alias("n_messages"),
            F.min("timetoken").alias("first_timetoken"),
            F.max("timetoken").alias("last_timetoken"),
        )
    )


def _filter_by_payload_type(
    messages: DataFrame, types: list[str], fields: list[str]
) -> DataFrame:
    """Filter messages to the given payload types, parsing ``fields`` as variants in the ``json`` column."""
    candidates = messages.where(might_contain_words(F.col("payload"), *types))
    parsed = with_json_object(
        candidates,
        F.col("payload"),
        {"type": "string", **dict.fromkeys(fields, "variant")},
    )
    return parsed.where(F.col("json.type").isin(types))


def parse_readings(messages: DataFrame) -> DataFrame:
    """Return messages of type ``reading``, with ``temp``, ``battery`` and ``firmware`` as typed columns.

    Fields of the wrong type become null and are counted in ``n_mistyped``. Missing or null fields are not counted.
    """
    typed_columns = {
        name: parser(F.col("json")[name]) for name, parser in _READING_MEMBERS.items()
    }
    mistyped_flags = [
        F.col(name).isNull()
        & ~F.is_variant_null(F.col("json")[name])
        & F.col("json")[name].isNotNull()
        for name in typed_columns
    ]
    return (
        _filter_by_payload_type(messages, ["reading"], list(typed_columns))
        .withColumns(typed_columns)
        .withColumn("n_mistyped", sum(flag.cast("int") for flag in mistyped_flags))
        .drop("json")
    )


def command_signals(deliveries: DataFrame) -> DataFrame:
    """Extract commands and acknowledgements that have a non-null channel and a string ``request_id``."""
    return (
        _filter_by_payload_type(
            drop_null_channels(deliveries), ["command", "ack"], ["request_id"]
        )
        .select(
            "delivery_id",
            "channel",
            json_string(F.col("json.request_id")).alias("request_id"),
            "timetoken",
            (F.col("json.type") == "ack").alias("is_ack"),
        )
        .dropna(subset="request_id")
    )


def match_acks(signals: DataFrame, timeout_seconds: int = 60) -> DataFrame:
    """Match each command from ``command_signals`` to its first ack, or to nulls if none is within the timeout.

    Commands and acks are sorted into one timeline, which avoids a many-to-many join on reused request ids.
    """
    timeline = OrderedGroups.of(
        signals, ["channel", "request_id"], ["timetoken", "is_ack", "delivery_id"]
    ).add(
        ack=after(F.min, F.when(F.col("is_ack"), F.struct("timetoken", "delivery_id")))
    )
    latency = F.try_subtract("ack.timetoken", "timetoken")
    within_timeout = (
        latency <= timeout_seconds * time.SECOND * time.TICKS_PER_MICROSECOND
    )
    return timeline.rows.where(~F.col("is_ack")).select(
        "delivery_id",
        "channel",
        "request_id",
        "timetoken",
        F.when(within_timeout, F.col("ack.delivery_id")).alias("ack_delivery_id"),
        F.when(within_timeout, latency).alias("latency_ticks"),
    )


def reply_threads(deliveries: DataFrame) -> DataFrame:
    """Return each reply with its parent, thread root, depth and thread size.

    ``reply_to`` must reference an earlier message in the same channel, which prevents cycles.
    """
    payload = F.col("payload")
    reply_to = json_string(F.col("json.reply_to"))
    parsed = with_json_object(
        drop_null_channels(deliveries),
        F.when(might_contain_words(payload, "reply_to"), payload),
        {"reply_to": "variant"},
    ).withColumn(
        "parent", F.when(fully_matches(reply_to, "[0-9]+"), reply_to.try_cast("bigint"))
    )
    messages = checkpoint_dataframe(
        first_deliveries(parsed, ["parent"]).withColumnRenamed("timetoken", "node")
    )

    parents = messages.select("channel", F.col("node").alias("parent"))
    edges = lookup_join(
        messages.where(F.col("parent") < F.col("node")),
        parents,
        ["channel", "parent"],
        "left_semi",
    )
    replies = find_roots(edges, ["channel"])
    thread_sizes = replies.groupBy("channel", "root").agg(
        (F.count("*") + 1).alias("thread_size")
    )
    return lookup_join(replies, thread_sizes, ["channel", "root"]).select(
        "channel",
        F.col("node").alias("timetoken"),
        F.col("parent").alias("parent_timetoken"),
        F.col("root").alias("root_timetoken"),
        "depth",
        "thread_size",
    )
