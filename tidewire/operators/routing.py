"""Route messages to subscriptions. Channel names are always matched exactly.

Messages can be a batch or streaming DataFrame unless a function states otherwise.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.functions.text import channel_names
from tidewire.options import split_channels
from tidewire.plans.joins import lookup_join

Channels = str | Collection[str] | DataFrame


def expand_channels(definitions: DataFrame, trim: bool = False) -> DataFrame:
    """Explode ``channels`` into one row per definition and distinct ``channel``, dropping the original column."""
    return definitions.withColumn(
        "channel", F.explode(channel_names(F.col("channels"), trim))
    ).drop("channels")


def listed_channels(definitions: DataFrame, *columns: str) -> DataFrame:
    """Apply ``expand_channels``, keeping only ``channel`` and the given definition columns."""
    return expand_channels(definitions.select(*columns, "channels"))


def filter_channels(messages: DataFrame, channels: Channels) -> DataFrame:
    """Filter messages by a comma-separated string, a collection of names, or a DataFrame's ``channel`` column.

    Literal names are pushed down to the file scan as a filter. A DataFrame can be any size, so it is semi-joined.
    """
    if isinstance(channels, DataFrame):
        distinct_channels = channels.select("channel").distinct()
        return lookup_join(
            messages, distinct_channels, ["channel"], "left_semi"
        ).select(*messages.columns)
    names = (
        split_channels(channels) if isinstance(channels, str) else sorted(set(channels))
    )
    return messages.where(F.col("channel").isin(names))


def replay_range(
    messages: DataFrame,
    channels: Channels | None = None,
    after: int | None = None,
    until: int | None = None,
) -> DataFrame:
    """Return messages with ``after < timetoken <= until``, so adjacent ranges have no overlap or gap."""
    if after is not None:
        messages = messages.where(F.col("timetoken") > after)
    if until is not None:
        messages = messages.where(F.col("timetoken") <= until)
    return messages if channels is None else filter_channels(messages, channels)


def route_subscriptions(messages: DataFrame, definitions: DataFrame) -> DataFrame:
    """Join each message to every definition listing its channel, prepending ``config_id`` and ``reference_name``."""
    routes = listed_channels(definitions, "config_id", "reference_name")
    return lookup_join(messages, routes, ["channel"]).select(
        "config_id", "reference_name", *messages.columns
    )


def resolve_channel_groups(
    messages: DataFrame,
    membership: DataFrame,
    groups: Collection[str] | None = None,
    channels: Collection[str] = (),
) -> DataFrame:
    """Route messages by channel group (all groups by default) and by direct channel subscription.

    A message produces one row per group containing its channel, with ``subscription`` set to the group
    name, plus one row with a null ``subscription`` if its channel is subscribed to directly.
    """
    members = membership.dropna(subset=["group_name", "channel"])
    if groups is not None:
        members = members.where(F.col("group_name").isin(list(groups)))
    direct_channels = membership.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(channels)).cast("array<string>")).alias("channel")
    )
    routes = (
        members.select("channel", F.col("group_name").alias("subscription"))
        .unionByName(direct_channels, allowMissingColumns=True)
        .distinct()
    )
    columns = dict.fromkeys([*messages.columns, "subscription"])
    return lookup_join(messages.drop("subscription"), routes, ["channel"]).select(
        *columns
    )
