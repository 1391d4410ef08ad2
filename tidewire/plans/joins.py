"""Skew-resistant joins between a large message table and a definition table of any size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.plans.sizing import HotKeys, find_hot_keys, fits_broadcast, shuffle_tasks
from tidewire.session import checkpoint_dataframe

# Interval joins bin time into cells whose widths are powers of 2**_CELL_BITS microseconds.
_CELL_BITS = 6
_WHOLE_TIMELINE_BITS = 63
_INTERVAL_COUNT_THRESHOLD = 2**_CELL_BITS
_EARLIEST, _LATEST = -(2**63), 2**63 - 1


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    small: bool | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join, spreading hot keys across tasks.

    ``lookup_df`` is measured and broadcast if it fits, which avoids shuffling ``df``. Otherwise both
    sides are shuffled, with hot keys salted. ``lookup_df`` is evaluated more than once, so checkpoint
    it first if it is expensive. If an upper bound on its size is known, pass the result of
    ``fits_broadcast`` as ``small``. If ``df`` is expensive, pass the ``source`` that its keys come
    from to detect hot keys there instead.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df) if small is None else small:
        return df.join(F.broadcast(lookup_df), keys, how)

    if df.isStreaming:
        # A stream can't be measured in advance, so every key is salted. Using the square root of the task
        # count balances a hot key's rows per task against replication of the lookup table.
        left_hot_keys = HotKeys(
            F.lit(True), math.isqrt(shuffle_tasks(df.sparkSession)) + 1
        )
    else:
        left_hot_keys = find_hot_keys(df if source is None else source, keys)
    lookup_hot_keys = find_hot_keys(lookup_df, keys) if how == "inner" else None
    salt_cols = []
    if left_hot_keys:
        df, lookup_df = _salt_hot_keys(df, lookup_df, left_hot_keys, "_row_salt")
        salt_cols.append("_row_salt")
    if lookup_hot_keys:
        lookup_df, df = _salt_hot_keys(lookup_df, df, lookup_hot_keys, "_lookup_salt")
        salt_cols.append("_lookup_salt")
    return df.join(lookup_df.hint("merge"), keys + salt_cols, how).drop(*salt_cols)


def _salt_hot_keys(
    df: DataFrame, other_df: DataFrame, hot_keys: HotKeys, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in ``df`` and replicate the matching rows of ``other_df`` for each salt value.

    The salt is derived from a row's values and its partition ID, which spreads even exact duplicates.
    Unlike a random salt, it stays the same when a lost task is retried.
    """
    num_salts = F.when(hot_keys.matches, hot_keys.pieces).otherwise(1).cast("bigint")
    return (
        df.withColumn(
            salt_col,
            F.pmod(
                F.hash(*df.columns).cast("bigint") + F.spark_partition_id(), num_salts
            ),
        ),
        other_df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    point_us: Column,
    start_col: str = "valid_from",
    end_col: str = "valid_to",
) -> DataFrame:
    """Join each point to the intervals with the same key where ``start_col <= point_us < end_col``.

    ``point_us`` is in microseconds; ``start_col`` and ``end_col`` name timestamp columns (null means unbounded).

    Joining on the key alone would compare every message of a busy channel with every interval of
    that channel. To avoid this, keys with many intervals are binned into time cells of several widths.
    Each interval is assigned to one or two cells of the narrowest width that covers its length, and
    each point probes the cell containing it at every width in use.
    """
    keys = list(keys)
    start_us = F.col("_first")
    end_us = F.col("_past_last")
    duration_us = end_us.cast("double") - start_us.cast("double")
    ranges = (
        intervals.withColumn(
            "_first", F.coalesce(F.unix_micros(start_col), F.lit(_EARLIEST))
        )
        .withColumn("_past_last", F.coalesce(F.unix_micros(end_col), F.lit(_LATEST)))
        .where(start_us < end_us)
        .withColumn(
            "_bits",
            F.ceil(F.log2(F.greatest(duration_us, F.lit(1.0))) / _CELL_BITS)
            * _CELL_BITS,
        )
        .withColumn("_bits", F.least("_bits", F.lit(_WHOLE_TIMELINE_BITS)).cast("int"))
    )
    dense_keys = checkpoint_dataframe(
        ranges.groupBy(*keys)
        .agg(F.count("*").alias("_intervals"), F.collect_set("_bits").alias("_widths"))
        .where(F.col("_intervals") > _INTERVAL_COUNT_THRESHOLD)
        .drop("_intervals")
    )
    in_interval = (start_us <= point_us) & (point_us < end_us)
    temp_cols = ("_first", "_past_last", "_bits", "_widths", "_cell")
    if dense_keys.isEmpty():
        return lookup_join(points, ranges, keys).where(in_interval).drop(*temp_cols)

    def to_cell_index(micros: Column) -> Column:
        return F.when(F.col("_bits") == _WHOLE_TIMELINE_BITS, 0).otherwise(
            F.call_function("shiftright", micros, F.col("_bits"))
        )

    can_broadcast = fits_broadcast(dense_keys)
    interval_cells = (
        lookup_join(ranges, dense_keys, keys, "left", can_broadcast)
        .withColumn(
            "_bits",
            F.when(F.col("_widths").isNull(), _WHOLE_TIMELINE_BITS).otherwise(
                F.col("_bits")
            ),
        )
        .withColumn(
            "_cell",
            F.explode(F.sequence(to_cell_index(start_us), to_cell_index(end_us - 1))),
        )
        .drop("_widths")
    )
    point_cells = (
        lookup_join(points, dense_keys, keys, "left", can_broadcast)
        .withColumn(
            "_bits",
            F.explode(F.coalesce("_widths", F.array(F.lit(_WHOLE_TIMELINE_BITS)))),
        )
        .withColumn("_cell", to_cell_index(point_us))
        .drop("_widths")
    )
    return (
        lookup_join(point_cells, interval_cells, [*keys, "_bits", "_cell"])
        .where(in_interval)
        .drop(*temp_cols)
    )
