"""Merge strategies for table rows that share a key. Each is commutative and associative."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MergeFunction = Callable[[DataFrame], DataFrame]


def aggregate_by_key(
    keys: Sequence[str], **aggregations: Callable[[str], Column]
) -> MergeFunction:
    """Return a merge function that aggregates each given column by key with ``F.sum``, ``F.min`` or ``F.max``."""

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
        )

    return merge


def keep_latest_version(keys: Sequence[str], version_column: str) -> MergeFunction:
    """Return a merge function that keeps the row with the highest ``version_column`` for each key."""

    def merge(df: DataFrame) -> DataFrame:
        value_struct = F.struct(*(name for name in df.columns if name not in keys))
        return (
            df.groupBy(*keys)
            .agg(F.max_by(value_struct, version_column).alias("row"))
            .select(*keys, "row.*")
        )

    return merge


def sum_signed_rows(sign_column: str) -> MergeFunction:
    """Return a merge function that sums ``sign_column`` over otherwise identical rows, so -1 retracts +1."""

    def merge(df: DataFrame) -> DataFrame:
        group_columns = (name for name in df.columns if name != sign_column)
        return (
            df.groupBy(*group_columns)
            .agg(F.sum(sign_column).alias(sign_column))
            .where(F.col(sign_column) != 0)
        )

    return merge
