"""Backfills: updates that label only pending events, using the smallest id among the matching rules.

A *candidate pair* is a pending event and a catalog row that matches it. Batch size is measured in pairs
before deduplication, so one hot key can fill a whole batch.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_repeat,
    coalesce,
    col,
    explode,
    lit,
    when,
)

from routemark.functions.columns import is_labelled, is_pending
from routemark.operators.keys import (
    min_labels,
    lookup_events,
    pending_keys,
    prune_to_keys,
)
from routemark.operators.labelling import apply_labels
from routemark.operators.matching import Catalog, count_catalog_rows
from routemark.schemas import KEY, LABEL_COLUMNS, PRIMARY_KEY
from routemark.session import materialize, materialize_split

DEFAULT_BATCH_SIZE = 500
REQUEST_KEY = ["audit_id"]


def event_candidates(events: DataFrame, catalog: Catalog) -> DataFrame:
    """Return all candidate pairs, with the rule id as ``op_id``. Duplicate rules produce duplicate rows."""
    pending = events.filter(is_pending()).select(*PRIMARY_KEY, *KEY)
    matches = catalog.with_candidates(pending).select(
        *pending.columns, explode("candidates").alias("rule")
    )
    repeated_ids = array_repeat("rule.op_id", col("rule.n_copies").cast("int"))
    return matches.select(*pending.columns, explode(repeated_ids).alias("op_id"))


def request_batch(
    events: DataFrame, catalog: Catalog, size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Take the first ``size`` candidate pairs as sorted ``(audit_id, op_id)`` rows, then deduplicate them."""
    pairs = event_candidates(events, catalog).select("audit_id", "op_id")
    return pairs.orderBy("audit_id", "op_id").limit(size).distinct()


def key_batch(
    events: DataFrame, catalog: Catalog, size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Return the keys of the first ``size`` candidate pairs in key order, each with its smallest rule id as ``op_id``.

    Pairs are counted per key without being generated. The running total covers at most ``size`` keys.
    """
    keys = catalog.with_candidates(pending_keys(events)).filter(
        F.size("candidates") > 0
    )
    n_pairs = col("n_pending") * count_catalog_rows(col("candidates"))
    pair_counts = keys.select(
        *KEY, array_min("candidates.op_id").alias("op_id"), n_pairs.alias("n_pairs")
    )
    pairs_before = F.sum("n_pairs").over(Window.orderBy(*KEY)) - col("n_pairs")
    first_keys = (
        pair_counts.orderBy(*KEY).limit(size).withColumn("pairs_before", pairs_before)
    )
    return first_keys.filter(col("pairs_before") < size).select(*KEY, "op_id")


def backfill_by_key(
    events: DataFrame, catalog: Catalog, size: int | None = None
) -> DataFrame:
    """Backfill the pending events for one batch of keys. If ``size`` is None, backfill all keys without a shuffle."""
    if size is not None:
        return apply_labels(
            events, materialize(key_batch(events, catalog, size), "key-batch")
        )
    matched = catalog.with_smallest_id(events, only=is_pending())
    return matched.withColumn("op_id", coalesce("op_id", "smallest_id")).drop(
        "smallest_id"
    )


def backfill_by_request(
    events: DataFrame, catalog: Catalog, size: int | None = None
) -> DataFrame:
    """Label all pending stages of a request with the smallest rule id that matches any of them.

    Processes one batch if ``size`` is given, otherwise all requests.
    """
    return apply_labels(events, _get_request_labels(events, catalog, size), REQUEST_KEY)


def backfill_then_propagate(events: DataFrame, catalog: Catalog) -> DataFrame:
    """Backfill by request, then propagate stored and new labels to pending events with the same key.

    Adds ``label_source``: ``stored``, ``request``, ``donor`` or ``none``.
    """
    projected = events.select(*LABEL_COLUMNS)
    request_labels = _tag_label_source(
        _get_request_labels(projected, catalog), "request"
    )
    # Overwriting is safe because all of these events are pending, and it avoids an extra scan for labelled rows.
    backfilled = apply_labels(
        projected.filter(is_pending()), request_labels, REQUEST_KEY, overwrite=True
    )
    rule_labelled, unmatched = materialize_split(
        backfilled, "by-request", is_labelled()
    )
    donor_labels = _tag_label_source(
        min_labels(projected.unionByName(rule_labelled.drop("label_source"))), "donor"
    )
    # Labels are computed on a narrow projection, so the payload columns are shuffled at most once.
    return _with_default_label_source(
        apply_labels(
            events,
            _combine_rule_and_fallback_labels(rule_labelled, unmatched, donor_labels),
            PRIMARY_KEY,
        )
    )


def label_requested_events(
    events: DataFrame, catalog: Catalog, requests: DataFrame
) -> DataFrame:
    """Label the requests listed by ``audit_id``, using a stored label with the same key or falling back to the rules.

    Returns one row per event, with ``op_id`` and ``label_source``: ``stored``, ``donor``, ``rule`` or ``none``.
    """
    targets = materialize(
        lookup_events(events.select(*LABEL_COLUMNS), requests.select("audit_id")),
        "requested",
    )
    donor_labels = _tag_label_source(
        min_labels(prune_to_keys(events, targets)), "donor"
    )
    matched = catalog.with_smallest_id(
        apply_labels(targets, donor_labels), only=is_pending()
    )
    # A request has only a few stages, so the window partitions stay small.
    rule_label = when(
        is_pending(), F.min("smallest_id").over(Window.partitionBy(*REQUEST_KEY))
    )
    source = (
        when(rule_label.isNotNull(), "rule")
        .otherwise(col("label_source"))
        .alias("label_source")
    )
    return _with_default_label_source(
        matched.select(
            *PRIMARY_KEY, coalesce("op_id", rule_label).alias("op_id"), source
        )
    )


def _get_request_labels(
    events: DataFrame, catalog: Catalog, size: int | None = None
) -> DataFrame:
    if size is not None:
        return min_labels(request_batch(events, catalog, size), REQUEST_KEY)
    return min_labels(
        backfill_by_key(events.filter(is_pending()), catalog), REQUEST_KEY
    )


def _tag_label_source(mapping: DataFrame, source: str) -> DataFrame:
    return mapping.withColumn("label_source", lit(source))


def _combine_rule_and_fallback_labels(
    rule_labelled: DataFrame, unmatched: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Union ``rule_labelled`` with the ``unmatched`` events that get a label from ``mapping``.

    Returns ``(audit_id, stage, op_id, label_source)``.
    """
    columns = [*PRIMARY_KEY, "op_id", "label_source"]
    filled = apply_labels(
        unmatched.drop("label_source"), mapping, overwrite=True
    ).filter(is_labelled())
    return rule_labelled.select(columns).unionByName(
        materialize(filled.select(columns), "by-donor")
    )


def _with_default_label_source(events: DataFrame) -> DataFrame:
    default_source = when(is_labelled(), "stored").otherwise("none")
    return events.withColumn("label_source", coalesce("label_source", default_source))
