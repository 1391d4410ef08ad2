"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewire.queries import (
    connections,
    definitions,
    ingestion,
    payloads,
    planning,
    routing,
    security,
    storage,
    streams,
    traffic,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    definitions,
    routing,
    security,
    storage,
    connections,
    traffic,
    streams,
    payloads,
    planning,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def sql_of(name: str) -> str | None:
    """Return the DuckDB SQL equivalent of a query with its default arguments, or ``None`` if there is none."""
    return getattr(sys.modules[QUERIES[name].__module__], f"{name.upper()}_SQL", None)
