"""Registry of built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedwharf.queries import (
    catalog,
    extracts,
    ingest,
    listing,
    staged,
    streams,
    tables,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (ingest, listing, staged, tables, catalog, extracts, streams)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
