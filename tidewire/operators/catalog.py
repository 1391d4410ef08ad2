"""Lineage, coverage, usage and overlap reports over subscription definitions and message traffic.

Raw messages are never joined to definitions. The feed is first aggregated by channel, so the
fan-out to subscriptions multiplies only the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.functions import time
from tidewire.functions.text import ascii_lower, channel_names, payload_bytes
from tidewire.operators.routing import listed_channels
from tidewire.plans.graphs import connected_components
from tidewire.plans.joins import lookup_join
from tidewire.plans.sizing import fits_broadcast, shuffle_tasks
from tidewire.session import checkpoint_dataframe

# Approximate number of definitions per block in the per-channel self-join. Blocks are compared pairwise.
_OVERLAP_BLOCK = 500


def channel_totals(messages: DataFrame) -> DataFrame:
    """Return the message count and timetoken range of each non-null channel."""
    return (
        messages.where(F.col("channel").isNotNull())
        .groupBy("channel")
        .agg(
            F.count("*").alias("n_messages"),
            F.min("timetoken").alias("first_timetoken"),
            F.max("timetoken").alias("last_timetoken"),
        )
    )


def ingest_lineage(messages: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return message totals for each named source and each channel it receives.

    Definitions with the same reference name are treated as one source, so a message counts once per source.
    """
    sources = listed_channels(
        definitions.dropna(subset="reference_name"), "reference_name"
    ).distinct()
    totals = checkpoint_dataframe(channel_totals(messages))
    return lookup_join(sources, totals, ["channel"]).select(
        "reference_name", *totals.columns
    )


def channel_coverage(messages: DataFrame, definitions: DataFrame) -> DataFrame:
    """Classify every known channel as ``active``, ``unsubscribed`` (no definition lists it) or ``idle`` (no traffic)."""
    channel_refs = messages.select("channel", "timetoken").unionByName(
        listed_channels(definitions, "config_id"), allowMissingColumns=True
    )
    status = (
        F.when(F.col("n_definitions") == 0, "unsubscribed")
        .when(F.col("n_messages") == 0, "idle")
        .otherwise("active")
    )
    return (
        channel_refs.where(F.col("channel").isNotNull())
        .groupBy("channel")
        .agg(
            F.count("config_id").alias("n_definitions"),
            F.count("timetoken").alias("n_messages"),
            F.max("timetoken").alias("last_timetoken"),
        )
        .withColumn("status", status)
    )


def channel_name_mismatches(messages: DataFrame, definitions: DataFrame) -> DataFrame:
    """Find channels with traffic that a definition misses only because of surrounding spaces or ASCII case."""

    def normalise_name(name: Column) -> Column:
        return ascii_lower(F.trim(name))

    live_channels = checkpoint_dataframe(
        channel_totals(messages)
        .select(
            "channel", "n_messages", normalise_name(F.col("channel")).alias("likeness")
        )
        .where(F.col("likeness") != "")
    )
    can_broadcast = fits_broadcast(live_channels)
    name_variants = (
        listed_channels(definitions, "config_id")
        .groupBy("config_id", normalise_name(F.col("channel")).alias("likeness"))
        .agg(F.collect_list("channel").alias("listed"))
    )
    mismatches = (
        lookup_join(name_variants, live_channels, ["likeness"], small=can_broadcast)
        .where(~F.array_contains("listed", F.col("channel")))
        .select(
            "config_id",
            F.explode("listed").alias("listed_name"),
            "channel",
            F.col("n_messages").alias("n_missed"),
        )
    )
    received_counts = live_channels.select(
        F.col("channel").alias("listed_name"), F.col("n_messages").alias("n_received")
    )
    return (
        lookup_join(mismatches, received_counts, ["listed_name"], "left", can_broadcast)
        .select("config_id", "listed_name", "channel", "n_missed", "n_received")
        .fillna(0, "n_received")
    )


def usage_by_subscriber_key(deliveries: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return daily usage per subscriber key: distinct deliveries, plus the copies and bytes routed to its definitions."""
    daily_totals = checkpoint_dataframe(
        deliveries.groupBy(
            "channel", time.utc_date("received_at").alias("usage_date")
        ).agg(F.count("*").alias("n"), F.sum(payload_bytes()).alias("bytes"))
    )
    # One row per definition and channel, plus a rollup row (null ``config_id``) per subscriber key and channel.
    subscriptions = (
        listed_channels(
            definitions.dropna(subset="subscriber_key"), "subscriber_key", "config_id"
        )
        .withColumn("config_id", F.explode(F.array("config_id", F.lit(None))))
        .distinct()
    )
    is_rollup = F.col("config_id").isNull()
    return (
        lookup_join(subscriptions, daily_totals, ["channel"])
        .groupBy("subscriber_key", "usage_date")
        .agg(
            F.sum(F.when(is_rollup, F.col("n"))).alias("n_messages"),
            F.sum(F.when(~is_rollup, F.col("n"))).alias("n_routed"),
            F.sum(F.when(~is_rollup, F.col("bytes"))).alias("routed_bytes"),
            F.count_distinct("config_id").alias("n_definitions"),
        )
    )


def _non_empty_channels(definitions: DataFrame) -> DataFrame:
    """Return ``(config_id, n_listed, channel)`` rows, excluding empty names, which don't count as shared channels."""
    names = F.array_remove(channel_names(F.col("channels")), "")
    return definitions.select("config_id", names.alias("names")).select(
        "config_id",
        F.size("names").alias("n_listed"),
        F.explode("names").alias("channel"),
    )


def subscription_overlap(messages: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return pairs of definitions that share channels, with their Jaccard index and shared message count.

    Only pairs that share a channel are generated, and each of them appears in the result. The definitions
    on a heavily subscribed channel are split into blocks, which spreads its pairs across tasks to avoid skew.
    """
    subscriptions = _non_empty_channels(definitions)
    # Union messages in with a null ``config_id``, so a single aggregation computes both counts.
    shared_channels = checkpoint_dataframe(
        subscriptions.unionByName(messages.select("channel"), allowMissingColumns=True)
        .groupBy("channel")
        .agg(
            F.count("config_id").alias("n_definitions"),
            F.count_if(F.col("config_id").isNull()).alias("n_messages"),
        )
        .where(F.col("n_definitions") > 1)
        .select(
            "channel",
            "n_messages",
            F.ceil(F.col("n_definitions") / _OVERLAP_BLOCK).alias("n_blocks"),
        )
    )
    shared_subscriptions = lookup_join(subscriptions, shared_channels, ["channel"])

    def build_join_side(suffix: str, other_suffix: str, *columns: str) -> DataFrame:
        return shared_subscriptions.select(
            "channel",
            F.pmod(F.xxhash64("config_id"), F.col("n_blocks")).alias(f"block_{suffix}"),
            F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias(
                f"block_{other_suffix}"
            ),
            F.col("config_id").alias(f"config_{suffix}"),
            F.col("n_listed").alias(f"n_listed_{suffix}"),
            *columns,
        ).repartition(
            shuffle_tasks(shared_subscriptions.sparkSession),
            "channel",
            "block_a",
            "block_b",
        )

    jaccard = F.col("n_shared") / (F.col("n_listed") - F.col("n_shared"))
    return (
        build_join_side("a", "b", "n_messages")
        .join(
            build_join_side("b", "a").hint("merge"), ["channel", "block_a", "block_b"]
        )
        .where(F.col("config_a") < F.col("config_b"))
        .groupBy(
            "config_a",
            "config_b",
            (F.col("n_listed_a") + F.col("n_listed_b")).alias("n_listed"),
        )
        .agg(F.count("*").alias("n_shared"), F.sum("n_messages").alias("n_messages"))
        .select(
            "config_a", "config_b", "n_shared", jaccard.alias("jaccard"), "n_messages"
        )
    )


def subscription_clusters(definitions: DataFrame) -> DataFrame:
    """Cluster definitions into connected components, where definitions that share a channel are connected.

    Each definition on a channel gets an edge only to the channel's owner, its minimum ``config_id``.
    This gives the same components as adding an edge for every pair.
    """
    subscriptions = _non_empty_channels(definitions).drop("n_listed")
    owners = checkpoint_dataframe(
        subscriptions.groupBy("channel").agg(F.min("config_id").alias("owner"))
    )
    edges = lookup_join(subscriptions, owners, ["channel"]).select(
        F.col("config_id").alias("a"), F.col("owner").alias("b")
    )
    components = connected_components(edges).withColumnRenamed("node", "config_id")

    # Attribute each channel to its owner, so that summing over a cluster counts it once.
    owned_channels = owners.select(
        F.col("owner").alias("config_id"), F.lit(1).alias("n_owned")
    )
    members = checkpoint_dataframe(
        definitions.select("config_id", F.lit(0).alias("n_owned"))
        .unionByName(owned_channels)
        .unionByName(components, allowMissingColumns=True)
        .groupBy("config_id")
        .agg(
            F.coalesce(F.min("component"), F.col("config_id")).alias("cluster_id"),
            F.sum("n_owned").alias("n_owned"),
        )
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("n_definitions"), F.sum("n_owned").alias("n_channels")
    )
    return lookup_join(members, cluster_sizes, ["cluster_id"]).select(
        "config_id", "cluster_id", "n_definitions", "n_channels"
    )
