"""Reports on stored labels and how labelling jobs would change them."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    least,
    lit,
    max_by,
    row_number,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from routemark.functions.columns import is_labelled, is_pending
from routemark.operators.keys import key_counts, key_summary, label_mapping, with_method
from routemark.operators.matching import Catalog, get_rule_label
from routemark.operators.skew import add_row_numbers, skew_join
from routemark.schemas import KEY, PRIMARY_KEY


def work_queue(events: DataFrame) -> DataFrame:
    """Return each pending key with its method and its pending and labelled event counts."""
    pending = key_counts(events).filter(col("n_pending") > 0)
    return with_method(pending).select(*KEY, "method", "n_pending", "n_labelled")


def label_progress(events: DataFrame) -> DataFrame:
    """Count the distinct calls with a labelled event (``found``) and with a pending event (``not_found``).

    A call is identified by its URI and verb concatenated with no separator, which keeps the counts
    comparable with ``count(distinct request_uri || verb)`` in a database.
    """
    calls = events.groupBy(concat(*KEY)).agg(
        bool_or(is_labelled()).alias("found"), bool_or(is_pending()).alias("not_found")
    )
    return calls.agg(
        count_if("found").alias("found"), count_if("not_found").alias("not_found")
    )


def run_summary(events: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the totals for a classification dry run, without modifying the log."""
    label_counts = events.groupBy(*KEY, "op_id").agg(count("*").alias("n_events"))
    keys = (
        catalog.with_winner(label_counts)
        .groupBy(*KEY)
        .agg(
            _count_events_where(is_pending()).alias("n_pending"),
            _count_events_where(col("winner").isNotNull()).alias("n_updated"),
            _count_events_where(is_pending() & col("winner").isNotNull()).alias(
                "n_filled"
            ),
            _count_events_where(col("op_id") != col("winner")).alias("n_overwritten"),
        )
    )
    pending = keys.filter(col("n_pending") > 0).withColumn(
        "n_left", col("n_pending") - col("n_filled")
    )
    return pending.agg(
        count_distinct("request_uri").alias("n_uris"),
        lit(catalog.count_patterns()).cast("long").alias("n_patterns"),
        *[
            zeroifnull(F.sum(name)).alias(name)
            for name in ("n_updated", "n_filled", "n_overwritten", "n_left")
        ],
    )


def rows_with_donor(events: DataFrame) -> DataFrame:
    """Return the pending events whose key has labelled events, with counts of those events and their labels."""
    by_key = label_mapping(events).groupBy(*KEY)
    labelled_keys = by_key.agg(
        F.sum("n_events").alias("n_donors"), count("*").alias("n_labels")
    )
    pending = events.filter(is_pending()).select(*PRIMARY_KEY, *KEY)
    return skew_join(pending, labelled_keys, KEY, "inner").select(
        *pending.columns, "n_donors", "n_labels"
    )


def used_operations(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the stored labels ranked in ascending order, with event and key counts and an ``in_catalog`` flag."""
    labels = _count_events_and_keys(label_mapping(events).groupBy("op_id"))
    ranked = _with_in_catalog(add_row_numbers(labels, [], ["op_id"], "place"), rules)
    return ranked.select("op_id", "place", "n_events", "n_keys", "in_catalog")


def label_conflicts(events: DataFrame) -> DataFrame:
    """Return the keys with multiple stored labels, and the number of events that a replay would relabel."""
    keys = (
        label_mapping(events)
        .groupBy(*KEY)
        .agg(
            sort_array(collect_list("op_id")).alias("op_ids"),
            F.sum("n_events").alias("n_labelled"),
            F.max("op_id").alias("replay_op_id"),
            (F.sum("n_events") - max_by("n_events", "op_id")).alias("n_losing"),
        )
    )
    return keys.filter(F.size("op_ids") > 1)


def stored_label_audit(events: DataFrame, catalog: Catalog) -> DataFrame:
    """Validate stored labels against the catalog, counting events and keys per label and ``verdict``.

    The verdict is ``confirmed``, ``outranked``, ``misfit`` (none of the label's rules match the key)
    or ``unknown`` (the label is not in the catalog).
    """
    match_verdict = when(
        col("op_id") == get_rule_label(get("candidates", 0)), "confirmed"
    ).when(array_contains("candidates.op_id", col("op_id")), "outranked")
    by_verdict = catalog.with_candidates(label_mapping(events)).groupBy(
        "op_id", match_verdict.alias("verdict")
    )
    totals = _with_in_catalog(_count_events_and_keys(by_verdict), catalog.rules)
    verdict = coalesce(
        "verdict", when(col("in_catalog"), "misfit").otherwise("unknown")
    )
    return totals.select("op_id", verdict.alias("verdict"), "n_events", "n_keys")


def stage_mismatches(events: DataFrame) -> DataFrame:
    """Return the requests whose stages have inconsistent keys or labels, making request-level labelling unsafe."""
    requests = events.groupBy("audit_id").agg(
        count("*").alias("n_stages"),
        count_distinct(*KEY).alias("n_keys"),
        count_distinct("op_id").alias("n_labels"),
        count_if(is_pending()).alias("n_pending"),
    )
    is_partly_labelled = (col("n_labels") > 0) & (col("n_pending") > 0)
    return requests.filter(
        (col("n_keys") > 1) | (col("n_labels") > 1) | is_partly_labelled
    )


def strategy_disagreements(events: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the pending keys that classification, backfill and propagation would label differently."""
    labels = catalog.with_candidates(
        key_summary(events).filter(col("n_pending") > 0)
    ).select(
        *KEY,
        get_rule_label(get("candidates", 0)).alias("longest_id"),
        array_min("candidates.op_id").alias("backfill_id"),
        col("least_label").alias("donor_id"),
        "n_pending",
    )
    strategy_columns = ["longest_id", "backfill_id", "donor_id"]
    return labels.filter(least(*strategy_columns) != greatest(*strategy_columns))


def review_sample(events: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Return a uniform, deterministic sample of up to ``size`` keys per stored label, taking the smallest hashes.

    Spark applies the rank limit in each task before the shuffle, so the window never moves all of a hot
    label's keys into one partition.
    """
    keys = events.filter(is_labelled()).select("op_id", *KEY).distinct()
    sample_window = Window.partitionBy("op_id").orderBy(
        xxhash64(lit(seed), "op_id", *KEY), *KEY
    )
    sampled = keys.withColumn("slot", row_number().over(sample_window)).filter(
        col("slot") <= size
    )
    keys_per_label = keys.groupBy("op_id").agg(count("*").alias("n_keys"))
    return sampled.join(keys_per_label, "op_id").select(
        "op_id", col("slot").cast("long"), "n_keys", *KEY
    )


def _count_events_and_keys(grouped_mapping: GroupedData) -> DataFrame:
    return grouped_mapping.agg(
        F.sum("n_events").alias("n_events"), count("*").alias("n_keys")
    )


def _count_events_where(condition: Column) -> Column:
    return F.sum(when(condition, col("n_events")).otherwise(0))


def _with_in_catalog(labels: DataFrame, rules: DataFrame) -> DataFrame:
    catalog_ids = rules.select(
        col("id").alias("op_id"), lit(True).alias("in_catalog")
    ).distinct()
    return labels.join(catalog_ids, "op_id", "left").fillna({"in_catalog": False})
