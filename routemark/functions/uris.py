"""Extract components of a raw request URI. Nothing is URL-decoded, because rules match the URI as it was logged."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    length,
    split,
    substr,
    substring_index,
    transform,
)


def path_of(uri: Column) -> Column:
    """Return the URI path: the text before the first ``?``."""
    return substring_index(uri, "?", 1)


def path_prefix(uri: Column, depth: int) -> Column:
    """Return the first ``depth`` path segments: ``/a/b/c/d?x`` at depth 3 gives ``/a/b/c``."""
    return substring_index(path_of(uri), "/", depth + 1)


def parameter_names(uri: Column) -> Column:
    """Return the distinct, non-empty parameter names in the query string."""
    query = substr(uri, length(path_of(uri)) + 2)
    names = transform(split(query, "&"), lambda param: substring_index(param, "=", 1))
    return array_remove(array_distinct(names), "")
