"""Label updates for the event log. Each one preserves all rows and modifies only ``op_id``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from routemark.functions.columns import is_labelled, is_pending
from routemark.operators.bloom import split_by_keys
from routemark.operators.keys import max_labels, key_summary, min_labels
from routemark.operators.matching import Catalog
from routemark.operators.skew import even_join, skew_join
from routemark.schemas import KEY, PRIMARY_KEY
from routemark.session import fits_broadcast, materialize


def apply_labels(
    events: DataFrame,
    mapping: DataFrame,
    on: Sequence[str] = KEY,
    overwrite: bool = False,
) -> DataFrame:
    """Set each event's ``op_id`` from ``mapping``, which must be unique on the join keys ``on``.

    Unless ``overwrite`` is set, only pending events are updated, and labelled events are not shuffled.
    Extra columns in ``mapping`` are added to the output and are null for events that were not updated.
    """
    extra_columns = [name for name in mapping.columns if name not in (*on, "op_id")]
    new_labels = mapping.filter(is_labelled()).select(
        *on, struct("op_id", *extra_columns).alias("_offer")
    )
    new_values = when(lit(overwrite) | is_pending(), col("_offer"))
    updates = {
        "op_id": coalesce(new_values["op_id"], "op_id"),
        **{name: new_values[name] for name in extra_columns},
    }

    def apply_updates(df: DataFrame) -> DataFrame:
        join = even_join if on == PRIMARY_KEY else skew_join
        return (
            join(df, new_labels, on)
            .withColumns(updates)
            .select(*events.columns, *extra_columns)
        )

    if overwrite or fits_broadcast(new_labels):
        return apply_updates(events)
    return apply_updates(events.filter(is_pending())).unionByName(
        events.filter(is_labelled()), allowMissingColumns=True
    )


def apply_sparse_labels(
    events: DataFrame, mapping: DataFrame, on: Sequence[str] = KEY
) -> DataFrame:
    """Overwrite labels from a ``mapping`` that matches a small fraction of the events, without shuffling the rest."""
    if fits_broadcast(mapping):
        return apply_labels(events, mapping, on, overwrite=True)
    candidates, unmatched = split_by_keys(events, mapping, on)
    return apply_labels(candidates, mapping, on, overwrite=True).unionByName(
        unmatched, allowMissingColumns=True
    )


def label_pending(events: DataFrame, catalog: Catalog) -> DataFrame:
    """Assign each pending event its key's winning label.

    Rows are labelled independently, so streaming results do not depend on micro-batch boundaries.
    """
    matched = catalog.with_winner(events, only=is_pending())
    return matched.withColumn("op_id", coalesce("op_id", "winner")).drop("winner")


def classify(
    events: DataFrame, catalog: Catalog, keys: DataFrame | None = None
) -> DataFrame:
    """For each key with pending events, assign the winning label to all its events, overwriting existing labels.

    Pending events are matched map-side. Only labelled events whose key has a label other than the winner depend
    on other rows, so at most those are shuffled. ``keys`` is an optional precomputed ``key_summary`` of
    ``events``.
    """
    keys = key_summary(events) if keys is None else keys
    corrections = materialize(_get_label_corrections(keys, catalog), "corrections")
    if fits_broadcast(corrections):
        return label_pending(apply_labels(events, corrections, overwrite=True), catalog)
    corrected = apply_sparse_labels(events.filter(is_labelled()), corrections)
    return label_pending(events.filter(is_pending()), catalog).unionByName(corrected)


def propagate_labels(events: DataFrame) -> DataFrame:
    """Assign each pending event the smallest label stored for its key. Does not require a catalog."""
    return apply_labels(events, min_labels(events))


def replay_labels(target: DataFrame, source: DataFrame) -> DataFrame:
    """Overwrite labels in ``target`` by key. Equivalent to running the script exported from ``source``."""
    return apply_labels(target, max_labels(source), overwrite=True)


def reset_labels(events: DataFrame) -> DataFrame:
    """Set ``op_id`` to null, making every event pending."""
    return events.withColumn("op_id", lit(None).cast("string"))


def _get_label_corrections(keys: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the winning label for each key that has both pending events and a different stored label."""
    partially_labelled = catalog.by_winner(
        keys.filter((col("n_pending") > 0) & (col("n_labelled") > 0))
    )
    has_other_label = (col("least_label") != col("op_id")) | (
        col("greatest_label") != col("op_id")
    )
    return partially_labelled.filter(has_other_label).select(*KEY, "op_id")
