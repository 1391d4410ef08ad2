"""Strict parsing of text that must be exactly one JSON object, as defined by RFC 8259."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.functions.evaluation import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_GUARD_FIELD = "_guard"


def with_json_object(
    df: DataFrame,
    text: Column,
    members: Mapping[str, str] | None = None,
    name: str = "json",
) -> DataFrame:
    """Parse ``text`` into the column ``name``, which is null unless the text is exactly one JSON object.

    With ``members``, a mapping from member name to ``string`` or ``variant``, the column is a struct
    of those members. A ``string`` member stores non-string values as JSON text, while a ``variant``
    preserves the type. Without ``members``, the column is a map of all members to variants.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is parsed as the
    middle of a three-element array, between guards that contain its own hash and so can't be forged.
    """
    if members is None:
        element_type = "map<string, variant>"
    else:
        fields = ", ".join(
            f"`{member}`: {dtype}"
            for member, dtype in {**members, _GUARD_FIELD: "string"}.items()
        )
        element_type = f"struct<{fields}>"

    text_hash = F.xxhash64("_text").cast("string")
    guard = F.concat(F.lit(f'{{"{_GUARD_FIELD}":"'), text_hash, F.lit('"}'))
    guarded = F.concat(
        F.lit('{"items":['),
        guard,
        F.lit(","),
        F.col("_text"),
        F.lit(","),
        guard,
        F.lit("]}"),
    )
    parsed = F.from_json(
        guarded, f"items array<{element_type}>, corrupt string", _STRICT_JSON_OPTIONS
    )

    items = F.col("_parsed.items")
    guards_match = [
        F.get(items, position)[_GUARD_FIELD].try_cast("string") == text_hash
        for position in (0, 2)
    ]
    is_valid = (
        F.col("_parsed.corrupt").isNull()
        & (F.size(items) == 3)
        & guards_match[0]
        & guards_match[1]
    )
    return (
        df.withColumn("_text", F.when(text.rlike(r"\A[ \t\r\n]*\{"), text))
        .withColumn("_parsed", evaluate_once(parsed))
        .withColumn(name, F.when(is_valid, F.get(items, 1)))
        .drop("_text", "_parsed")
    )


def might_contain_words(text: Column, *words: str) -> Column:
    """Build a cheap prefilter that is false only if no JSON string in the text can equal one of the words."""
    condition = text.contains("\\u")
    for word in words:
        condition = condition | text.contains(f'"{word}"')
    return condition


def json_type(value: Column) -> Column:
    """The kind of a variant: string, number, boolean, null, array or object. Null if it is absent."""
    type_names = {
        "STRI": "string",
        "BOOL": "boolean",
        "VOID": "null",
        "ARRA": "array",
        "OBJE": "object",
    }
    type_names |= dict.fromkeys(("BIGI", "DECI", "DOUB"), "number")
    type_by_prefix = F.create_map(
        *(F.lit(item) for pair in type_names.items() for item in pair)
    )
    return F.try_element_at(
        type_by_prefix, F.substring(F.schema_of_variant(value), 1, 4)
    )


def json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_number(value: Column) -> Column:
    """Return a variant's value if it is a JSON number, otherwise null. Quoted numbers yield null."""
    return F.when(json_type(value) == "number", value.try_cast("double"))


def json_boolean(value: Column) -> Column:
    """Return a variant's value if it is a JSON boolean, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def json_int(value: Column) -> Column:
    """Return a variant's value if it is a 32-bit integer with no fraction or exponent, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("int"))
