"""Subscriptions to channel groups whose membership changes while a stream is running."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions import time
from tidewire.operators.changes import group_periods, route_by_periods
from tidewire.schemas import TABLE_SCHEMAS
from tidewire.session import checkpoint_dataframe
from tidewire.sinks.files import HadoopDirectory


@dataclass(frozen=True)
class ChannelGroups:
    """The channel groups to subscribe to. Defaults to all groups.

    ``membership`` and ``changes`` are the paths of the initial snapshot and its change log. The log is checked
    for new files before every micro-batch. A change must be logged before the deliveries it applies to.
    """

    membership: str
    changes: str
    names: Collection[str] | None = None

    def router(
        self, spark: SparkSession, channels: Collection[str] = ()
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a function that routes a batch of deliveries by point-in-time group membership.

        Each delivery produces one row per group that contained its channel at ``received_at``, with the group
        as its ``subscription``, plus one row with a null ``subscription`` if its channel is in ``channels``.
        If ``received_at`` is null, the timetoken's event time is used instead.
        """
        channel_col = F.explode(F.lit(list(channels)).cast("array<string>"))
        direct_channels = spark.range(1, numPartitions=1).select(
            channel_col.alias("channel")
        )

        def read_parquet(table_name: str, path: str) -> DataFrame:
            return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)

        @lru_cache(maxsize=1)
        def load_membership_periods(change_files: frozenset[str]) -> DataFrame:
            periods = group_periods(
                read_parquet("channel_groups", self.membership),
                read_parquet("group_changes", self.changes),
            )
            if self.names is not None:
                periods = periods.where(F.col("subscription").isin(list(self.names)))
            return checkpoint_dataframe(
                periods.unionByName(direct_channels, allowMissingColumns=True)
            )

        def route_deliveries(deliveries: DataFrame) -> DataFrame:
            periods = load_membership_periods(
                frozenset(read_parquet("group_changes", self.changes).inputFiles())
            )
            return route_by_periods(
                deliveries,
                periods,
                F.coalesce(F.unix_micros("received_at"), time.event_micros()),
            )

        return route_deliveries

    def source_options(self, spark: SparkSession) -> dict[str, str]:
        """Return the options the ``channel_feed`` source needs to fetch the groups' channels."""
        return {
            "membership-paths": json.dumps(
                [
                    HadoopDirectory(spark, path).path
                    for path in (self.membership, self.changes)
                ]
            ),
            "channel-groups": json.dumps(
                None if self.names is None else list(self.names)
            ),
            "delivery-details": "true",
        }
