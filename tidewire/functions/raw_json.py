"""Extract the raw JSON text of an object's members.

Spark's parser converts numbers to doubles when it extracts a member as text, so this is the only
parsing step that runs in Python. A prefilter limits it to the few inputs that may need it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tidewire.session import ship_package

_DECODER = json.JSONDecoder(parse_int=str, parse_float=str)
_TOKEN_SEPARATORS = re.compile(r"[ \t\r\n:,]*")
_STRING_OR_SPACE = re.compile(r'("(?:[^"\\]++|\\.)*+")|[ \t\r\n]+')


def extract_raw_members(
    spark: SparkSession, json_text: Column, names: Sequence[str]
) -> Column:
    """Return a struct with the minified raw text of each named member that is a number, array or object.

    ``json_text`` must be null or a single valid JSON object. Missing members and other types yield null.
    """
    struct_type = pa.struct([(name, pa.string()) for name in names])

    def extract_members(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and _parse_unquoted_members(text) for text in texts.to_pylist()],
            struct_type,
        )

    # Member names may also contain Unicode escapes.
    is_candidate = json_text.rlike(
        rf'(?:"(?:{"|".join(names)})|\\u00\w*)"\s*:\s*[-0-9\[{{]'
    )
    ship_package(spark)
    return F.arrow_udf(extract_members, from_arrow_type(struct_type))(
        F.when(is_candidate, json_text)
    )


def _parse_unquoted_members(text: str) -> dict[str, str | None]:
    members, pos = {}, text.index("{") + 1
    while text[pos := _TOKEN_SEPARATORS.match(text, pos).end()] != "}":
        name, pos = _DECODER.raw_decode(text, pos)
        start = _TOKEN_SEPARATORS.match(text, pos).end()
        pos = _DECODER.raw_decode(text, start)[1]
        members[name] = (
            None
            if text[start] in '"tfn'
            else _STRING_OR_SPACE.sub(r"\1", text[start:pos])
        )
    return members
