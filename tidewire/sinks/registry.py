"""Tables for the dataset registry and per-dataset lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.schemas import ENVELOPE_SCHEMA
from tidewire.sinks.merges import aggregate_by_key, keep_latest_version
from tidewire.sinks.table import TableSpec, Table

# One row per reference name, with the schema of its records.
DATASETS_SPEC = TableSpec(
    "reference_name string, record_schema string", merge=DataFrame.distinct
)

# The validation rules that each rejected config failed.
REJECTIONS_SPEC = TableSpec("config_id bigint, property string, rule string")

# The source and destination of each dataset's records.
FLOWS_SPEC = TableSpec(
    "reference_name string, source string, channel string, destination string",
    merge=DataFrame.distinct,
)

_LINEAGE_KEY_COLUMNS = ("reference_name", "channel")
_LINEAGE_SCHEMA = "reference_name string, channel string, n_messages bigint, first_timetoken bigint, last_timetoken bigint"

# Totals per source and channel, updated incrementally by each micro-batch.
INCREMENTAL_LINEAGE_SPEC = TableSpec(
    _LINEAGE_SCHEMA,
    merge=aggregate_by_key(
        _LINEAGE_KEY_COLUMNS,
        n_messages=F.sum,
        first_timetoken=F.min,
        last_timetoken=F.max,
    ),
)

# Totals per source and channel, fully recomputed by a batch job. Only the highest revision is kept.
RECOMPUTED_LINEAGE_SPEC = TableSpec(
    f"{_LINEAGE_SCHEMA}, revision bigint",
    merge=keep_latest_version(_LINEAGE_KEY_COLUMNS, "revision"),
)


def register_datasets(datasets_table: Table, names_df: DataFrame) -> None:
    """Upsert each ``reference_name`` with the envelope schema. Skip the write if all are already registered."""
    entries = names_df.select(
        "reference_name", F.lit(ENVELOPE_SCHEMA).alias("record_schema")
    )
    if not datasets_table.is_new():
        entries = entries.distinct().join(
            datasets_table.read(), entries.columns, "left_anti"
        )
        if entries.isEmpty():
            return
    datasets_table.append(entries)
