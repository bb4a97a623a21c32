"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from routemark.queries import (
    catalog,
    diagnostics,
    dumps,
    exchange,
    labelling,
    labels,
    streams,
    usage,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public functions in the query modules with the signature ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in (
            labelling,
            exchange,
            dumps,
            labels,
            diagnostics,
            catalog,
            usage,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if inspect.getmodule(function) is module
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def sql_definition(query: Query) -> str | None:
    """Return the reference SQL for a query, or None if it is not defined."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
