"""Spark helpers for intermediate tables, Arrow UDFs and result columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tidewire.llm import arrays
from tidewire.session import new_work_dir, ship_package
from tidewire.sinks.files import HadoopDirectory

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a query ends, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


class Workspace:
    """Intermediate tables for a single run, kept in shared storage so they survive executor loss."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = HadoopDirectory(spark, new_work_dir(spark, label))
        self._tables: list[tuple[DataFrame, str]] = []

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return it with size statistics and truncated lineage."""
        with freeing_shuffles(self._spark):
            name = self._folder.write_parquet("table-", df)
        stored_df = self._spark.read.schema(df.schema).parquet(
            f"{self._folder.path}/{name}"
        )
        self._tables.append((stored_df, name))
        return stored_df

    def discard(self, *dfs: DataFrame) -> None:
        """Delete the files backing DataFrames returned by ``store``. They must not be read afterwards."""
        for stored_df, name in self._tables:
            if any(stored_df is df for df in dfs):
                self._folder.remove_own(name)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, from_arrow_schema(schema))


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: pa.DataType,
    slice_bytes: int = arrays.PIECE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on row slices, sized to about ``slice_bytes`` of the first column."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[row_slice] for column in columns))
            for row_slice in arrays.slice_by_bytes(columns[0], slice_bytes)
        ]
        return pa.chunked_array(results, return_type).combine_chunks()

    ship_package(spark)
    return F.arrow_udf(apply_in_slices, from_arrow_type(return_type))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names.

    The struct goes through a generator (``explode``) so that Spark does not re-evaluate it for each field
    or for a downstream filter on a field.
    """
    struct_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(struct_col, F.explode(F.array(struct_expr)))
    return struct_df.withColumns(
        {
            name: F.col(struct_col)[name]
            for name in struct_df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def join_null_safe(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Mapping[str, Column],
    how: str = "left",
) -> DataFrame:
    """Join with null-safe equality, adding the non-key columns of ``right_df`` to ``left_df``.

    ``keys`` maps each join column of ``right_df`` to an expression on ``left_df``. Column names shared by
    both sides do not cause ambiguous references.
    """
    left_key_col = unique_column_name(left_df, "own_keys")
    right_row_col = unique_column_name(left_df, "facts")
    # Compute the join keys first, so columns needed only to derive them aren't shuffled.
    keyed_df = left_df.withColumn(
        left_key_col, F.struct(*(key.alias(name) for name, key in keys.items()))
    )
    packed_df = right_df.select(F.struct(*right_df.columns).alias(right_row_col))
    joined_df = keyed_df.join(
        packed_df,
        [
            F.col(left_key_col)[name].eqNullSafe(F.col(right_row_col)[name])
            for name in keys
        ],
        how,
    )
    if how not in ("left_semi", "left_anti"):
        joined_df = joined_df.withColumns(
            {
                name: F.col(right_row_col)[name]
                for name in right_df.columns
                if name not in keys
            }
        )
    return joined_df.drop(left_key_col, right_row_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if it is reused or referenced in nested lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
