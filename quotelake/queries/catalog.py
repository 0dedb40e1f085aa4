"""Look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quotelake.queries import (
    arrivals,
    files,
    ingest,
    maintenance,
    market,
    models,
    refine,
    steps,
    streams,
    trend,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingest,
    refine,
    arrivals,
    files,
    maintenance,
    streams,
    trend,
    market,
    models,
    steps,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_of(query: Query) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
