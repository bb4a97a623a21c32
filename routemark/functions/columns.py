"""General-purpose column helpers."""

import json
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    from_json,
    lit,
    octet_length,
    sha2,
    unix_micros,
    when,
)

_DIGEST_LENGTH = 64


def is_pending() -> Column:
    """Check whether an event is unlabelled. An empty string counts as a label."""
    return col("op_id").isNull()


def is_labelled() -> Column:
    return col("op_id").isNotNull()


def all_not_null(*col_names: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return reduce(and_, [col(name).isNotNull() for name in col_names])


def is_distinct_from(left: str, right: str) -> Column:
    """Test two columns for null-safe inequality: two nulls are equal, and null differs from any value."""
    return ~col(left).eqNullSafe(col(right))


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build a single literal from a list or dict. ``lit`` would build an expression for each element."""
    return from_json(lit(json.dumps(value)), data_type)


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated once per row.

    The optimizer inlines a regular column's expression into every filter on it, but cannot inline
    the output of a generator.
    """
    return explode(array(expression))


def hash_if_long(text: Column) -> Column:
    """Return an equality key of at most 64 bytes: the text itself if short, otherwise its SHA-256 digest."""
    return when(octet_length(text) < _DIGEST_LENGTH, text).otherwise(sha2(text, 256))


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the given order."""
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )


def latency_us() -> Column:
    """Return the latency from request arrival to the event's stage, in microseconds."""
    return unix_micros("stage_ts") - unix_micros("request_ts")
