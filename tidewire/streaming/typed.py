"""Split a stream of raw payloads into one typed table per message type."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidewire.functions import time
from tidewire.functions.strict_json import (
    json_boolean,
    json_number,
    json_string,
    with_json_object,
)
from tidewire.session import cached
from tidewire.sinks.table import BatchId, TableSpec
from tidewire.streaming.view import StreamView

QUARANTINE = "quarantine"

_COMMON = "delivery_id bigint, channel string, timetoken bigint, publisher string"
_JSON_EXTRACTORS = {
    "string": json_string,
    "double": json_number,
    "boolean": json_boolean,
}


class _PayloadField(NamedTuple):
    """A typed table column, with its JSON ``path`` and its staging column (``held_in``) in the prepared batch."""

    name: str
    type: str
    path: tuple[str, ...]
    held_in: str


class TypedTables(StreamView):
    """Routes each delivery to the table for its payload's ``type``, or unchanged to ``quarantine`` if none matches.

    ``schemas`` maps each type to a DDL schema, such as ``"level string, detail struct<code: double>"``. String,
    double and boolean fields at any depth are flattened into columns named after the leaf field. A column is null
    if its field is missing or has another JSON type. Each payload is parsed once, regardless of the number of tables.
    """

    def __init__(
        self, spark: SparkSession, destination: str, schemas: Mapping[str, str]
    ):
        super().__init__(spark, destination)
        if QUARANTINE in schemas:
            raise ValueError(f"no type may be called {QUARANTINE}")
        self._schemas = {
            message_type: StructType.fromDDL(schema)
            for message_type, schema in schemas.items()
        }
        self._members = {
            message_type: list(_members(schema))
            for message_type, schema in self._schemas.items()
        }
        ddl_by_type = {
            message_type: ", ".join(f"{field.name} {field.type}" for field in fields)
            for message_type, fields in self._members.items()
        }
        self.tables = {
            name: self.table(
                name,
                TableSpec(
                    f"{_COMMON}, {ddl}, event_date date", day="event_date", fold=True
                ),
            )
            for name, ddl in (ddl_by_type | {QUARANTINE: "raw_payload string"}).items()
        }

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        field_names = [
            "type",
            *(name for schema in self._schemas.values() for name in schema.names),
        ]
        declared_type = F.col("_type")
        destination = F.col("destination")
        staging_exprs = defaultdict(list)
        for message_type, fields in self._members.items():
            for field in fields:
                staging_exprs[field.held_in, field.type].append(
                    F.when(destination == message_type, _extract_variant(field.path))
                )
        # Variant extraction is expensive, and Spark re-evaluates an expression at each use unless it is a column.
        return (
            with_json_object(
                stream_df, F.col("payload"), dict.fromkeys(field_names, "variant")
            )
            .withColumn("_type", json_string(F.col("json.type")))
            .withColumn(
                "destination",
                F.when(
                    declared_type.isin(list(self._schemas)), declared_type
                ).otherwise(QUARANTINE),
            )
            .withColumns(
                {
                    column: F.coalesce(*variants)
                    for (column, _), variants in staging_exprs.items()
                }
            )
            .select(
                *StructType.fromDDL(_COMMON).names,
                time.event_date().alias("event_date"),
                destination,
                F.when(destination == QUARANTINE, F.col("payload")).alias(
                    "raw_payload"
                ),
                *(
                    _JSON_EXTRACTORS[json_type](F.col(column)).alias(column)
                    for column, json_type in staging_exprs
                ),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df):
            for name, table in self.tables.items():
                payload_columns = {
                    field.name: F.col(field.held_in)
                    for field in self._members.get(name, ())
                }
                table.append(
                    batch_df.where(F.col("destination") == name).withColumns(
                        payload_columns
                    ),
                    batch_id,
                )

    def result(self) -> DataFrame:
        """Return the union of all tables, with each row's table name in ``destination``."""
        common_columns = StructType.fromDDL(_COMMON).names
        table_dfs = (
            table.read().select(
                *common_columns,
                F.lit(name).alias("destination"),
                *table.columns[len(common_columns) : -1],
            )
            for name, table in self.tables.items()
        )
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            table_dfs,
        )


def _members(schema: StructType) -> Iterator[_PayloadField]:
    """Yield the schema's leaf fields, each assigned to a staging column.

    A row has only one message type, so all types share the staging columns. For example, every type's
    second string field is stored in ``_string_2``.
    """
    type_counts = Counter()
    for field, path in _iter_leaf_fields(schema):
        json_type = field.dataType.simpleString()
        type_counts[json_type] += 1
        yield _PayloadField(
            field.name, json_type, path, f"_{json_type}_{type_counts[json_type]}"
        )


def _iter_leaf_fields(
    schema: StructType, prefix: tuple[str, ...] = ()
) -> Iterator[tuple[StructField, tuple[str, ...]]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_fields(field.dataType, (*prefix, field.name))
        elif field.dataType.simpleString() in _JSON_EXTRACTORS:
            yield field, (*prefix, field.name)
        else:
            raise ValueError(
                f"{field.name} must be a struct or one of {', '.join(_JSON_EXTRACTORS)}"
            )


def _extract_variant(path: tuple[str, ...]) -> Column:
    value = F.col("json")[path[0]]
    return (
        F.try_variant_get(value, ".".join(["$", *path[1:]]), "variant")
        if path[1:]
        else value
    )
