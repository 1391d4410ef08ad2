"""Global row numbers and running totals without a single-partition sort.

Rows are range-partitioned and sorted. Each partition computes local totals, which are then offset by the
total of all preceding partitions. Range bounds are sampled, so the partitions are materialised first.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tidewire.llm.jobs import Workspace, map_batches, unique_column_name

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def with_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str, workspace: Workspace
) -> DataFrame:
    """Add a global row number starting at 1. Ties are broken arbitrarily."""
    partitioned, range_id_col = _in_ranges(rows, order)
    local_row_number = F.monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1) + 1
    return add_range_offsets(
        workspace.store(partitioned.withColumn(name, local_row_number)),
        range_id_col,
        name,
    )


def with_running_total(
    rows: DataFrame,
    order: Sequence[Column | str],
    value: str,
    name: str,
    workspace: Workspace,
) -> DataFrame:
    """Add an inclusive running total of ``value``, which must be a non-null, non-negative long column."""

    def add_local_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            values = batch[value].to_numpy()
            yield batch.append_column(name, pa.array(total + np.cumsum(values)))
            total += values.sum()

    partitioned, range_id_col = _in_ranges(rows, order)
    local_totals = map_batches(
        partitioned,
        add_local_totals,
        to_arrow_schema(partitioned.schema).append(pa.field(name, pa.int64())),
    )
    return add_range_offsets(workspace.store(local_totals), range_id_col, name)


def _in_ranges(rows: DataFrame, order: Sequence[Column | str]) -> tuple[DataFrame, str]:
    range_id_col = unique_column_name(rows, "range_id")
    partitioned = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return partitioned.withColumn(range_id_col, F.spark_partition_id()), range_id_col


def add_range_offsets(rows: DataFrame, range_id_col: str, name: str) -> DataFrame:
    """Convert running totals within each materialised range partition into global running totals."""
    offset_col = unique_column_name(rows, "earlier")
    # There is one row per sort partition, so the window and the broadcast are small.
    totals = rows.groupBy(range_id_col).agg(F.max(name).alias(name))
    offsets = totals.select(
        range_id_col,
        (F.sum(name).over(Window.orderBy(range_id_col)) - F.col(name)).alias(
            offset_col
        ),
    )
    global_totals = rows.join(F.broadcast(offsets), range_id_col).withColumn(
        name, F.col(name) + F.col(offset_col)
    )
    return global_totals.drop(range_id_col, offset_col)
