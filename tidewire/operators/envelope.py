"""The five-column message envelope: schema mapping, timetoken validation and event time."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tidewire.functions import time
from tidewire.functions.raw_json import extract_raw_members
from tidewire.functions.strict_json import with_json_object
from tidewire.functions.text import fully_matches
from tidewire.schemas import ENVELOPE

ERROR_MODES = ("flag", "drop", "fail")

# The field that holds the timetoken in a JSON Lines dump. All other fields match their column names.
_JSON_TIMETOKEN_FIELD = "timestamp"


def handle_errors(df: DataFrame, mode: str) -> DataFrame:
    """Handle the ``error`` column: ``flag`` keeps it, ``drop`` removes invalid rows, ``fail`` raises on one."""
    if mode not in ERROR_MODES:
        raise ValueError(f"mode must be one of {', '.join(ERROR_MODES)}, not {mode!r}")
    if mode == "flag":
        return df
    is_valid = F.col("error").isNull()
    if mode == "fail":
        is_valid = F.when(is_valid, True).otherwise(
            F.raise_error(F.concat(F.lit("bad message: "), F.col("error")))
        )
    return df.where(is_valid).drop("error")


def check_envelope(df: DataFrame, mode: str = "fail") -> DataFrame:
    """Convert the raw ``timetoken`` column to bigint and handle missing or invalid values.

    Accepts integers, integer strings or timestamps. Timestamps without a time zone are interpreted
    as UTC. The errors are ``missing_timetoken`` and ``invalid_timetoken``; see ``handle_errors``.
    """
    raw = F.col("timetoken")
    timetoken = _as_timetoken(raw, df.schema["timetoken"].dataType)
    error = F.when(raw.isNull(), "missing_timetoken").when(
        timetoken.isNull(), "invalid_timetoken"
    )
    return handle_errors(df.withColumns({"timetoken": timetoken, "error": error}), mode)


def _as_timetoken(raw: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return raw.cast("bigint")
    if isinstance(data_type, StringType):
        return F.when(fully_matches(raw, "-?[0-9]+"), raw.try_cast("bigint"))
    if isinstance(data_type, TimestampType):
        return time.timestamp_to_timetoken(raw)
    if isinstance(data_type, TimestampNTZType):
        return time.timestamp_ntz_to_timetoken(raw)
    raise TypeError(
        f"a column of type {data_type.simpleString()} can't hold a timetoken exactly"
    )


def to_envelope(
    df: DataFrame, mapping: Mapping[str, str] | None = None, mode: str = "fail"
) -> DataFrame:
    """Map a batch or streaming DataFrame to the envelope schema.

    ``mapping`` maps envelope columns to source columns; by default, columns are matched by name.
    Unmapped envelope columns are null, extra columns are dropped, and the timetoken is validated
    by ``check_envelope``.
    """
    if mapping is None:
        mapping = {name: name for name in ENVELOPE if name in df.columns}
    if "timetoken" not in mapping:
        raise ValueError("the mapping has no source for the required column timetoken")
    if unknown := sorted(set(mapping) - set(ENVELOPE)):
        raise ValueError(f"not envelope columns: {', '.join(unknown)}")

    def resolve_column(name: str) -> Column:
        column = F.col(mapping[name]) if name in mapping else F.lit(None)
        return (column if name == "timetoken" else column.cast("string")).alias(name)

    return check_envelope(df.select(*map(resolve_column, ENVELOPE)), mode)


def parse_json_lines(lines: DataFrame, mode: str = "flag") -> DataFrame:
    """Parse the JSON in ``line`` and add the envelope columns.

    Lines that aren't exactly one strict JSON object get the error ``malformed``; the rest are validated
    by ``check_envelope``. Non-string fields are kept as JSON text, with numbers preserved exactly.
    """
    json_fields = {
        name: _JSON_TIMETOKEN_FIELD if name == "timetoken" else name
        for name in ENVELOPE
    }
    parsed = with_json_object(
        lines, F.col("line"), dict.fromkeys(json_fields.values(), "string")
    )
    text_columns = [name for name in ENVELOPE if name != "timetoken"]
    raw_values = extract_raw_members(
        lines.sparkSession,
        F.when(F.col("json").isNotNull(), F.col("line")),
        text_columns,
    )
    columns = {
        name: F.coalesce(raw_values[name], F.col("json")[name]) for name in text_columns
    }
    columns["timetoken"] = F.col("json")[_JSON_TIMETOKEN_FIELD]
    validated = check_envelope(
        parsed.withColumns({name: columns[name] for name in ENVELOPE}), "flag"
    )
    error = F.when(F.col("json").isNull(), "malformed").otherwise(F.col("error"))
    return handle_errors(validated.withColumn("error", error).drop("json"), mode)


def with_event_time(messages: DataFrame) -> DataFrame:
    """Add ``event_time`` and its UTC ``event_date``. The timetoken is kept for its 10x higher precision."""
    return messages.withColumns(
        {"event_time": time.event_time(), "event_date": time.event_date()}
    )
