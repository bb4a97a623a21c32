"""Upsert a delivery feed into the event log, and diff two snapshots of the log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    max_by,
    struct,
    when,
)

from routemark.functions.columns import is_distinct_from, matching_condition_names
from routemark.operators.bloom import split_by_keys
from routemark.operators.constraints import (
    comparable_columns,
    lacks_required,
    missing_columns,
)
from routemark.schemas import EVENT_COLUMNS, PRIMARY_KEY


def latest_rows(df: DataFrame, key_columns: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key.

    Unlike a window function, this partially aggregates hot keys before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in key_columns]
    latest = df.groupBy(*key_columns).agg(
        max_by(struct(*value_columns), order_by).alias("_latest")
    )
    return latest.select(*key_columns, "_latest.*").select(*df.columns)


def accepted_deliveries(feed: DataFrame) -> DataFrame:
    """Return each event's latest delivery with no nulls in the required columns."""
    return latest_rows(feed.filter(~lacks_required()), PRIMARY_KEY, "delivery_id")


def rejected_deliveries(feed: DataFrame) -> DataFrame:
    """Return the deliveries with a null in a required column, unchanged except for an added ``reason``."""
    reason = concat(lit("null in "), array_join(missing_columns(), ", "))
    return feed.filter(lacks_required()).withColumn("reason", reason)


def merge_feed(events: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the feed into the log and add each row's ``outcome``: ``inserted``, ``replaced`` or ``kept``.

    An unlabelled delivery inherits the stored label if its URI and verb are unchanged. Nearly all stored events
    are absent from the feed, so a Bloom filter is used to avoid shuffling them.
    """
    candidates, unmatched = split_by_keys(
        events.select(*EVENT_COLUMNS), feed, PRIMARY_KEY
    )
    sides = {"stored": candidates, "delivered": accepted_deliveries(feed)}
    target, source = (
        side.select(*PRIMARY_KEY, struct(*EVENT_COLUMNS).alias(name))
        for name, side in sides.items()
    )
    stored = col("stored")
    delivered = col("delivered")
    same_key = (stored["request_uri"] == delivered["request_uri"]) & (
        stored["verb"] == delivered["verb"]
    )
    upserted = delivered.withField(
        "op_id", coalesce(delivered["op_id"], when(same_key, stored["op_id"]))
    )
    outcome = (
        when(delivered.isNull(), "kept")
        .when(stored.isNull(), "inserted")
        .otherwise("replaced")
    )
    event = coalesce(upserted, stored).alias("event")
    merged = target.join(source, PRIMARY_KEY, "full").select(
        event, outcome.alias("outcome")
    )
    return unmatched.withColumn("outcome", lit("kept")).union(
        merged.select("event.*", "outcome")
    )


def snapshot_diff(snapshot: DataFrame, origin: DataFrame) -> DataFrame:
    """Return the events ``added``, ``purged`` or ``changed`` in ``origin`` since ``snapshot``, with changed columns."""
    value_columns = [name for name in EVENT_COLUMNS if name not in PRIMARY_KEY]

    def pack_values(events: DataFrame, name: str) -> DataFrame:
        return events.select(*comparable_columns()).select(
            *PRIMARY_KEY, struct(*value_columns).alias(name)
        )

    drifted = (
        pack_values(snapshot, "copy")
        .join(pack_values(origin, "origin"), PRIMARY_KEY, "full")
        .filter(is_distinct_from("copy", "origin"))
    )
    drift = (
        when(col("copy").isNull(), "added")
        .when(col("origin").isNull(), "purged")
        .otherwise("changed")
    )
    changed_columns = matching_condition_names(
        {
            name: is_distinct_from(f"copy.{name}", f"origin.{name}")
            for name in value_columns
        }
    )
    return drifted.select(
        *PRIMARY_KEY,
        drift.alias("drift"),
        when(drift == "changed", changed_columns)
        .otherwise(array())
        .alias("changed_columns"),
        col("copy.op_id").alias("copy_op_id"),
        col("origin.op_id").alias("origin_op_id"),
    )
