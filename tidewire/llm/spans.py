"""Text spans: structs of ``kind``, ``start`` and ``end``. Offsets are in code points and ``end`` is exclusive."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewire.llm.jobs import let


def rows_matching(texts: pa.Array, pattern: str) -> list[int]:
    """Return the indices of texts containing ``pattern``. RE2 prefilters in linear time, so Python only handles matches."""
    return np.flatnonzero(
        pc.match_substring_regex(texts, pattern).fill_null(False)
    ).tolist()


def sort_spans(spans: Column, kinds: Sequence[str], kind_first: bool = False) -> Column:
    """Sort spans by start, then by their kind's position in ``kinds``. ``kind_first`` swaps the two sort keys."""

    def with_sort_keys(span: Column) -> Column:
        keys = [span["start"], F.array_position(F.lit(list(kinds)), span["kind"])]
        first, second = reversed(keys) if kind_first else keys
        return F.struct(
            first.alias("first"), second.alias("second"), span.alias("span")
        )

    return F.sort_array(F.transform(spans, with_sort_keys))["span"]


def list_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with ``<kind>``. Overlapping spans are merged, and null text stays null."""

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = F.substring(text, acc["end"] + 1, span["start"] - acc["end"])
        with_placeholder = F.concat(
            acc["text"], preceding_text, F.lit("<"), span["kind"], F.lit(">")
        )
        return F.struct(
            F.when(span["start"] < acc["end"], acc["text"])
            .otherwise(with_placeholder)
            .alias("text"),
            F.greatest(acc["end"], span["end"]).alias("end"),
        )

    fields = ("start", "end", "kind")
    sorted_spans = F.sort_array(
        F.transform(
            spans, lambda span: F.struct(*(span[name].alias(name) for name in fields))
        )
    )
    redacted = F.aggregate(
        sorted_spans,
        F.struct(F.lit("").alias("text"), F.lit(0).alias("end")),
        redact_span,
    )
    return let(
        redacted,
        lambda acc: F.concat(
            acc["text"], F.substring(text, acc["end"] + 1, F.length(text))
        ),
    )
