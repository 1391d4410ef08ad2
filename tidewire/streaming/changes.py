"""Definition and group membership tables maintained from change data capture (CDC) logs.

Each table keeps the latest change per key, including tombstones. Merges are therefore idempotent and
order-independent: a late-arriving older change can't overwrite a newer row or restore a deleted one.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewire.operators.changes import (
    MEMBERSHIP_KEY,
    as_changes,
    current_members,
    latest_changes,
)
from tidewire.options import OPTION_COLUMNS
from tidewire.schemas import TABLE_SCHEMAS
from tidewire.sinks.table import TableSpec, Table
from tidewire.streaming.runner import append_stream_to_table


class DefinitionStore(Table):
    """Table of subscription definitions with all sixteen options. It contains cipher keys, so restrict access."""

    def __init__(self, spark: SparkSession, path: str):
        spec = TableSpec(
            TABLE_SCHEMAS["config_changes"],
            merge=partial(latest_changes, keys=["config_id"]),
        )
        super().__init__(spark, path, spec)

    def seed(self, definitions: DataFrame) -> None:
        """Write the initial snapshot of the definitions."""
        self.append(as_changes(definitions, deleted=False))

    def follow(self, changes: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that merges each micro-batch of changes into the table."""
        return append_stream_to_table(changes, self, f"{self.path}/checkpoint", every)

    def current(self) -> DataFrame:
        """Return the non-deleted definitions, each with its ``last_change_id`` if it has been changed."""
        active_definitions = self.read().where(~F.col("deleted"))
        return active_definitions.select(
            "config_id", *OPTION_COLUMNS, F.col("change_id").alias("last_change_id")
        )


class MembershipStore(Table):
    """Table of the channels in each channel group."""

    def __init__(self, spark: SparkSession, path: str):
        def merge_changes(changes: DataFrame) -> DataFrame:
            return latest_changes(
                changes.dropna(subset=list(MEMBERSHIP_KEY)), MEMBERSHIP_KEY
            )

        super().__init__(
            spark, path, TableSpec(TABLE_SCHEMAS["group_changes"], merge=merge_changes)
        )

    def seed(self, membership: DataFrame) -> None:
        """Write the initial snapshot of group membership."""
        self.append(as_changes(membership, added=True))

    def follow(self, changes: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that merges each micro-batch of additions and removals into the table."""
        return append_stream_to_table(changes, self, f"{self.path}/checkpoint", every)

    def current(self) -> DataFrame:
        """Return the current members, each with its ``last_change_id`` and group size."""
        return current_members(self.read())
