"""Filters, lookups and per-key summaries of the event log.

Each summary uses partial aggregation, so a hot key is reduced to one row per task before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lower, when

from routemark.functions.columns import all_not_null, is_labelled, is_pending
from routemark.functions.verbs import verb_to_method
from routemark.operators.skew import even_join, skew_join
from routemark.schemas import KEY
from routemark.session import fits_broadcast


def filter_by_label_state(events: DataFrame, pending: bool) -> DataFrame:
    """Return the pending events if ``pending`` is true, otherwise the labelled events."""
    return events.filter(is_pending() if pending else is_labelled())


def with_method(df: DataFrame) -> DataFrame:
    """Add the ``method`` for each row's verb, or null if the verb is unknown."""
    return df.withColumn("method", verb_to_method(col("verb")))


def find_events(events: DataFrame, **filters: str) -> DataFrame:
    """Filter events by column equality, e.g. ``find_events(log, request_uri="/x", verb="get")``.

    The predicates are pushed down to the scan.
    """
    for column, value in filters.items():
        events = events.filter(col(column) == value)
    return events


def lookup_events(events: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Semi-join ``events`` to ``lookup_keys`` on all columns of ``lookup_keys``.

    The lookup can be by audit id, URI, URI and verb, or label. Audit ids are UUIDs and are
    compared case-insensitively; all other columns must match exactly.
    """
    join_keys = {
        f"_{name}": lower(name) if name == "audit_id" else col(name)
        for name in lookup_keys.columns
    }
    distinct_keys = lookup_keys.withColumns(join_keys).select(*join_keys).distinct()
    candidates = events.filter(all_not_null(*lookup_keys.columns)).withColumns(
        join_keys
    )
    # A request has only a few stages, so its id is never a hot key.
    join = even_join if "audit_id" in lookup_keys.columns else skew_join
    return join(candidates, distinct_keys, list(join_keys), "left_semi").select(
        *events.columns
    )


def prune_to_keys(events: DataFrame, targets: DataFrame) -> DataFrame:
    """Filter events to the keys in ``targets`` if those can be broadcast, else return all events to avoid a shuffle."""
    keys = targets.select(*KEY).distinct()
    return events.join(keys, KEY, "left_semi") if fits_broadcast(keys) else events


def key_counts(events: DataFrame) -> DataFrame:
    """Count pending (``n_pending``) and labelled (``n_labelled``) events per key."""
    return events.groupBy(*KEY).agg(
        count_if(is_pending()).alias("n_pending"), count("op_id").alias("n_labelled")
    )


def key_summary(events: DataFrame) -> DataFrame:
    """Return ``key_counts`` plus each key's ``least_label`` and ``greatest_label``.

    Spark needs a sort aggregate for min/max on strings, so events are first counted by label with a hash aggregate.
    """
    label_counts = events.groupBy(*KEY, "op_id").count()
    return label_counts.groupBy(*KEY).agg(
        F.sum(when(is_pending(), col("count")).otherwise(0)).alias("n_pending"),
        F.sum(when(is_labelled(), col("count")).otherwise(0)).alias("n_labelled"),
        F.min("op_id").alias("least_label"),
        F.max("op_id").alias("greatest_label"),
    )


def pending_keys(events: DataFrame) -> DataFrame:
    """Return each key that has pending events, with their count as ``n_pending``."""
    return events.filter(is_pending()).groupBy(*KEY).agg(count("*").alias("n_pending"))


def pending_uris(events: DataFrame) -> DataFrame:
    """Return each URI that has pending events, with their count as ``n_pending``."""
    return (
        events.filter(is_pending())
        .groupBy("request_uri")
        .agg(count("*").alias("n_pending"))
    )


def key_traffic(events: DataFrame) -> DataFrame:
    """Count all events per key, labelled or not, as ``n_events``."""
    return events.groupBy(*KEY).agg(count("*").alias("n_events"))


def label_mapping(events: DataFrame) -> DataFrame:
    """Count labelled events per ``(request_uri, verb, op_id)`` as ``n_events``. A key may have multiple labels."""
    return (
        events.filter(is_labelled())
        .groupBy(*KEY, "op_id")
        .agg(count("*").alias("n_events"))
    )


def min_labels(events: DataFrame, group_by: list[str] = KEY) -> DataFrame:
    """Return the minimum label per key or request, as a deterministic tie-break when any label is acceptable."""
    return (
        events.filter(is_labelled())
        .groupBy(*group_by)
        .agg(F.min("op_id").alias("op_id"))
    )


def max_labels(events: DataFrame) -> DataFrame:
    """Return the maximum label per key, which is the one an exported script assigns last."""
    return events.filter(is_labelled()).groupBy(*KEY).agg(F.max("op_id").alias("op_id"))
