"""Broadcast size checks and hot key detection for choosing a query plan.

Each check runs one small Spark job. They affect only the plan, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# A key must exceed this row count to be treated as hot.
MIN_HOT_ROWS = "spark.tidewire.minHotRows"
_DEFAULT_MIN_HOT_ROWS = 100_000

# Maximum in-memory size of a broadcast table.
MAX_BROADCAST_BYTES = "spark.tidewire.maxBroadcastBytes"
_DEFAULT_MAX_BROADCAST_BYTES = 64 * 2**20

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLED_HOT_ROWS = 1000

# Hash table overhead in bytes, per row and per field.
_ROW_OVERHEAD = 32
_FIELD_OVERHEAD = 8


class HotKeys(NamedTuple):
    """A predicate matching keys too large for one task, and the number of splits the largest needs."""

    matches: Column
    pieces: int


def shuffle_tasks(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the keys with more rows than an average shuffle partition, or ``None`` if there are none.

    There are always fewer hot keys than partitions, so the collected result doesn't grow with the data.
    Keys are identified by their hash, which handles nulls; a collision only splits a key unnecessarily.
    """
    spark = df.sparkSession
    num_partitions = shuffle_tasks(spark)
    min_hot_rows = int(spark.conf.get(MIN_HOT_ROWS, str(_DEFAULT_MIN_HOT_ROWS)))
    fraction = min(1.0, _SAMPLED_HOT_ROWS / min_hot_rows)
    key_hash = F.xxhash64(*keys)
    top_keys = (
        df.select(key_hash.alias("key"))
        .sample(fraction=fraction, seed=0)
        .rollup("key")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") > min_hot_rows * fraction)
        .orderBy(F.desc("size"))
        .take(num_partitions + 1)
    )
    key_counts = {row.key: row.size for row in top_keys}
    rows_per_partition = key_counts.pop(None, 0) / num_partitions
    hot_key_counts = {
        key: count for key, count in key_counts.items() if count > rows_per_partition
    }
    if not hot_key_counts:
        return None
    return HotKeys(
        key_hash.isin(list(hot_key_counts)),
        math.ceil(max(hot_key_counts.values()) / rows_per_partition),
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated in-memory size of ``df`` is within ``MAX_BROADCAST_BYTES``.

    Spark's own estimate comes from compressed file sizes and doesn't account for a channel list
    exploding into hundreds of rows. Always returns ``False`` if the session disables broadcast joins.
    """
    conf = df.sparkSession.conf
    if conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    max_bytes = int(conf.get(MAX_BROADCAST_BYTES, str(_DEFAULT_MAX_BROADCAST_BYTES)))
    row_bytes = F.lit(_ROW_OVERHEAD + _FIELD_OVERHEAD * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            row_bytes += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes
