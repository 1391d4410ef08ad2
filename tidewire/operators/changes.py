"""Change logs for definitions and channel groups: current state, history and point-in-time routing.

Each consists of an initial snapshot and a change log. Snapshot rows have no start time, so they are
treated as changes with null ``changed_at`` and ``change_id``, which sort first. Changes are ordered
by ``changed_at``, then ``change_id``; they may be duplicated and arrive out of order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.functions import time
from tidewire.functions.text import channel_names, fingerprint
from tidewire.operators.definitions import is_valid
from tidewire.operators.routing import expand_channels
from tidewire.options import OPTION_COLUMNS, OPTIONS
from tidewire.plans.joins import interval_join, lookup_join
from tidewire.plans.ordered import OrderedGroups, after, agg_preceding
from tidewire.session import checkpoint_dataframe

CHANGE_ORDER = ("changed_at", "change_id")
MEMBERSHIP_KEY = ("group_name", "channel")


def as_changes(snapshot: DataFrame, **constants: bool) -> DataFrame:
    """Convert snapshot rows to change records that sort before all other changes."""
    null_columns = {
        "changed_at": F.lit(None).cast("timestamp"),
        "change_id": F.lit(None).cast("bigint"),
    }
    return snapshot.withColumns(
        null_columns | {name: F.lit(value) for name, value in constants.items()}
    )


def latest_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change per key. Tombstones are kept so late, older changes can't undo a delete."""
    value_columns = [name for name in changes.columns if name not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*CHANGE_ORDER))
    return changes.groupBy(*keys).agg(latest.alias("latest")).select(*keys, "latest.*")


def definition_log(
    definitions: DataFrame, changes: DataFrame, *options: str
) -> DataFrame:
    """Return all definition versions with the given options, which are null for deletes."""
    log = as_changes(
        definitions.select("config_id", *options), deleted=False
    ).unionByName(changes.select("config_id", *options, *CHANGE_ORDER, "deleted"))
    return log.withColumns(
        {name: F.when(~F.col("deleted"), F.col(name)) for name in options}
    )


def membership_log(membership: DataFrame, changes: DataFrame) -> DataFrame:
    """Return all channel group additions and removals, dropping rows with a null group or channel."""
    snapshot = as_changes(membership.select(*MEMBERSHIP_KEY), added=True)
    return snapshot.unionByName(changes.select(*snapshot.columns)).dropna(
        subset=list(MEMBERSHIP_KEY)
    )


def current_members(latest: DataFrame) -> DataFrame:
    """Return current members and their group sizes, given the latest membership changes."""
    members = latest.where("added").select(
        *MEMBERSHIP_KEY, F.col("change_id").alias("last_change_id")
    )
    group_sizes = members.groupBy("group_name").agg(F.count("*").alias("group_size"))
    return lookup_join(members, group_sizes, ["group_name"])


def validity_periods(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the SCD Type 2 period ``[valid_from, valid_to)`` in which each change is the latest for its key.

    A null bound is open-ended. Changes superseded at the same timestamp are dropped.
    """
    versions = latest_changes(
        log.withColumn("valid_from", F.col("changed_at")), [*keys, "valid_from"]
    )
    ordered_versions = OrderedGroups.of(versions, keys, ["valid_from"], source=log)
    return ordered_versions.add(valid_to=after(F.min, F.col("valid_from"))).rows


def channel_list_history(definitions: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the maximal contiguous periods in which each definition listed each channel.

    Only the differences between consecutive lists are exploded: adding a channel opens a period,
    and the next removal of that channel closes it.
    """
    log = definition_log(definitions, changes, "channels").withColumn(
        "valid_from", F.col("changed_at")
    )
    versions = latest_changes(log, ["config_id", "valid_from"])
    channel_lists = (
        OrderedGroups.of(versions, ["config_id"], ["valid_from"], source=log)
        .add(previous=agg_preceding(F.max, F.struct("valid_from", "channels")))
        .rows.select(
            "config_id",
            "valid_from",
            channel_names(F.col("channels")).alias("now"),
            channel_names(F.col("previous.channels")).alias("earlier"),
        )
    )
    changed_channels = F.concat(
        F.array_except("now", "earlier"), F.array_except("earlier", "now")
    )
    boundaries = channel_lists.withColumn(
        "channel", F.explode(changed_channels)
    ).select(
        "config_id",
        "channel",
        "valid_from",
        F.array_contains("now", F.col("channel")).alias("opens"),
    )
    return (
        OrderedGroups.of(
            checkpoint_dataframe(boundaries), ["config_id", "channel"], ["valid_from"]
        )
        .add(valid_to=after(F.min, F.col("valid_from")))
        .rows.where("opens")
        .drop("opens")
    )


def definition_change_report(definitions: DataFrame, changes: DataFrame) -> DataFrame:
    """Report how each change affected its definition, to help find the one that broke a subscription.

    ``action`` is ``created``, ``altered``, ``deleted`` or ``unchanged``, and ``changed_options`` lists the altered
    options. ``was_valid`` and ``is_valid`` are null if no definition existed before or after, respectively.
    Secrets are compared by digest, and option values are never included in the output.
    """
    values = (
        (
            fingerprint(option.column).alias(option.column)
            if option.secret
            else option.column
        )
        for option in OPTIONS
    )
    log = definition_log(definitions, changes, *OPTION_COLUMNS)
    state = F.when(~F.col("deleted"), F.struct(*values, is_valid().alias("valid")))
    versions = log.select("config_id", *CHANGE_ORDER, state.alias("state")).distinct()
    ordered_versions = OrderedGroups.of(
        versions, ["config_id"], CHANGE_ORDER, source=log
    )

    old, new = F.col("previous.state"), F.col("state")
    changed = (
        F.when(~old[option.column].eqNullSafe(new[option.column]), option.name)
        for option in OPTIONS
    )
    action = (
        F.when(old.eqNullSafe(new), "unchanged")
        .when(old.isNull(), "created")
        .when(new.isNull(), "deleted")
    )
    return (
        ordered_versions.add(
            previous=agg_preceding(F.max, F.struct(*CHANGE_ORDER, "state"))
        )
        .rows.where(F.col("change_id").isNotNull())
        .select(
            "change_id",
            "config_id",
            "changed_at",
            action.otherwise("altered").alias("action"),
            F.when(old != new, F.concat_ws(",", *changed)).alias("changed_options"),
            old["valid"].alias("was_valid"),
            new["valid"].alias("is_valid"),
        )
    )


def route_as_of(
    messages: DataFrame, definitions: DataFrame, changes: DataFrame
) -> DataFrame:
    """Route each message using the definition versions in effect at publish time.

    Adds ``config_id``, the version's ``change_id`` and its ``reference_name``.
    """
    versions = validity_periods(
        definition_log(definitions, changes, "reference_name", "channels"),
        ["config_id"],
    )
    id_columns = ("config_id", "change_id", "reference_name")
    routes = expand_channels(
        checkpoint_dataframe(
            versions.select(*id_columns, "channels", "valid_from", "valid_to")
        )
    )
    return interval_join(messages, routes, ["channel"], time.event_micros()).select(
        *id_columns, *messages.columns
    )


def resolve_groups_as_of(
    messages: DataFrame, membership: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return one row per message and group (``subscription``) that contained its channel at publish time."""
    return route_by_periods(
        messages,
        checkpoint_dataframe(group_periods(membership, changes)),
        time.event_micros(),
    )


def group_periods(membership: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the group membership periods of each ``channel``, with the group name in ``subscription``."""
    periods = validity_periods(
        membership_log(membership, changes), MEMBERSHIP_KEY
    ).where("added")
    return periods.select(
        "channel", F.col("group_name").alias("subscription"), "valid_from", "valid_to"
    )


def route_by_periods(
    messages: DataFrame, periods: DataFrame, as_of: Column
) -> DataFrame:
    """Join each message to its channel's periods that contain ``as_of``, taking ``subscription`` from the period."""
    resolved = interval_join(messages.drop("subscription"), periods, ["channel"], as_of)
    return resolved.select(*dict.fromkeys([*messages.columns, "subscription"]))


def with_latest_change(
    messages: DataFrame,
    log: DataFrame,
    keys: Sequence[str],
    id_column: str,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Add ``change``: a struct of the key's latest change at or before the message's event time.

    The struct contains ``changed_at``, ``change_id`` and the given columns, and is null if there is no
    such change. This as-of join unions and sorts messages and changes, so its cost doesn't depend on
    the number of changes per key.
    """
    changes = log.select(
        *keys,
        F.unix_micros("changed_at").alias("_at"),
        F.lit(False).alias("_is_message"),
        F.col("change_id").alias(id_column),
        F.struct(*CHANGE_ORDER, *columns).alias("_change"),
    ).distinct()
    timeline = messages.withColumns(
        {"_at": time.event_micros(), "_is_message": F.lit(True)}
    ).unionByName(changes, allowMissingColumns=True)
    return (
        OrderedGroups.of(timeline, keys, ["_at", "_is_message", id_column])
        .add(change=agg_preceding(F.max, F.col("_change")))
        .rows.where("_is_message")
        .select(*messages.columns, "change")
    )


def audit_group_deliveries(
    deliveries: DataFrame, membership: DataFrame, changes: DataFrame
) -> DataFrame:
    """Per group and channel, count deliveries made through the group while the channel wasn't a member."""
    keyed = deliveries.withColumn("group_name", F.col("subscription")).dropna(
        subset=list(MEMBERSHIP_KEY)
    )
    keyed = keyed.select(*MEMBERSHIP_KEY, "timetoken", "delivery_id")
    joined = with_latest_change(
        keyed,
        membership_log(membership, changes),
        MEMBERSHIP_KEY,
        "delivery_id",
        ["added"],
    )
    non_member_timetoken = F.when(
        ~F.col("change.added").eqNullSafe(True), F.col("timetoken")
    )
    return joined.groupBy(*MEMBERSHIP_KEY).agg(
        F.count("*").alias("n_deliveries"),
        F.count(non_member_timetoken).alias("n_outside"),
        F.min(non_member_timetoken).alias("first_outside"),
        F.max(non_member_timetoken).alias("last_outside"),
    )
