"""Prevent repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expression: Column) -> Column:
    """Evaluate an expression only once per row. The result must be selected as a top-level column.

    Predicate pushdown inlines an expression into every filter that references its column, which doubles
    the cost of parsing or decrypting. A single-row generator acts as a barrier to that pushdown.
    """
    return F.explode(F.array(expression))
