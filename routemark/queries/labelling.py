"""Queries that run a labelling job and return its per-event results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from routemark.functions.columns import is_distinct_from, is_labelled
from routemark.operators import backfill, labelling
from routemark.operators.spreading import spread_labels
from routemark.plans import backfill as batched
from routemark.plans.classify import classify_log, classify_requests
from routemark.plans.relabel import migrate_to_catalog, relabel
from routemark.queries.definitions import (
    MATCHING_CTES,
    STORED_LABELS_CTE,
    build_matching_ctes,
)
from routemark.queries.inputs import read_log_and_catalog, read_log, relabel_with_trace
from routemark.schemas import KEY, PRIMARY_KEY
from routemark.session import new_scratch_folder
from routemark.sources.snapshots import Snapshots
from routemark.sources.tables import Tables

CLASSIFY_EVENTS_SQL = f"WITH {MATCHING_CTES} SELECT * FROM classified"


def classify_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: label each pending key by its longest matching pattern, and return the full log."""
    return classify_log(
        *read_log_and_catalog(spark, data_dir), new_scratch_folder(spark, "log")
    ).events


CLASSIFY_WITH_FINDINGS_SQL = f"""WITH {MATCHING_CTES},
judged AS (
    SELECT request_uri, verb, count(id) AS n_rows, count(DISTINCT regexp) AS n_patterns,
        count(DISTINCT n_bytes) AS n_lengths,
        CASE WHEN regexps IS NULL THEN 'no_pattern' WHEN keys.method IS NULL THEN 'unknown_verb'
             ELSE 'method_miss' END AS miss
    FROM keys LEFT JOIN match_lists USING (request_uri) LEFT JOIN fits USING (request_uri, verb)
    WHERE keys.n_pending > 0 GROUP BY ALL)
SELECT request_uri, verb, finding, severity, winner AS op_id
FROM judged LEFT JOIN winners USING (request_uri, verb)
JOIN (VALUES ('no_pattern', 'INFO'), ('unknown_verb', 'WARNING'), ('method_miss', 'INFO'), ('ambiguous', 'WARNING'),
    ('duplicate_rule', 'ERROR'), ('outranked', 'DEBUG')) AS kinds (finding, severity)
ON CASE finding WHEN 'ambiguous' THEN n_rows > 1 WHEN 'duplicate_rule' THEN n_rows > n_patterns
    WHEN 'outranked' THEN n_lengths > 1 ELSE n_rows = 0 AND finding = miss END"""


def classify_with_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job in verbose mode, and return findings with severities for unmatched or ambiguous keys."""
    output = Snapshots(spark, new_scratch_folder(spark, "log"))
    classify_log(*read_log_and_catalog(spark, data_dir), output.folder, verbose=True)
    return (output / "findings").read().select(*KEY, "finding", "severity", "op_id")


CLASSIFY_PENDING_ONLY_SQL = f"""WITH {MATCHING_CTES}
SELECT audit_id, stage, coalesce(e.op_id, winner) AS op_id,
    CASE WHEN e.op_id IS NOT NULL THEN 'kept' WHEN winner IS NOT NULL THEN 'filled' ELSE 'pending' END AS outcome
FROM audit_events e LEFT JOIN winners USING (request_uri, verb)"""


def classify_pending_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label only pending events, so that manually assigned labels are preserved."""
    events, catalog = read_log_and_catalog(spark, data_dir)
    snapshot = relabel_with_trace(events, labelling.label_pending, catalog)
    outcome = (
        when(col("old_op_id").isNotNull(), "kept")
        .when(is_labelled(), "filled")
        .otherwise("pending")
    )
    return snapshot.select(*PRIMARY_KEY, "op_id", outcome.alias("outcome"))


RELABEL_FOR_NEW_CATALOG_SQL = f"""WITH {build_matching_ctes(rules="api_operations_next")}
SELECT audit_id, stage, e.op_id AS old_op_id, winner AS op_id, e.op_id IS DISTINCT FROM winner AS changed
FROM audit_events e LEFT JOIN winners USING (request_uri, verb)"""


def relabel_for_new_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute all labels using the next catalog release."""
    events, catalog = read_log_and_catalog(spark, data_dir, "api_operations_next")
    snapshot = migrate_to_catalog(
        events, catalog, new_scratch_folder(spark, "log"), trace=True
    ).snapshot
    return snapshot.select(
        *PRIMARY_KEY,
        "old_op_id",
        "op_id",
        is_distinct_from("old_op_id", "op_id").alias("changed"),
    )


RESET_LABELS_SQL = "SELECT audit_id, stage, NULL::VARCHAR AS op_id, e.op_id AS cleared_op_id FROM audit_events e"


def reset_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset all labels to null, and return each event with its previous label."""
    snapshot = relabel_with_trace(read_log(spark, data_dir), labelling.reset_labels)
    return snapshot.select(
        *PRIMARY_KEY, "op_id", col("old_op_id").alias("cleared_op_id")
    )


PROPAGATE_LABELS_SQL = f"""WITH {STORED_LABELS_CTE}
SELECT audit_id, stage, coalesce(e.op_id, least_label) AS op_id, e.op_id IS NULL AND least_label IS NOT NULL AS filled
FROM audit_events e LEFT JOIN stored USING (request_uri, verb)"""


def propagate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy stored labels to pending events with the same key."""
    snapshot = relabel_with_trace(read_log(spark, data_dir), labelling.propagate_labels)
    return snapshot.select(
        *PRIMARY_KEY, "op_id", is_distinct_from("old_op_id", "op_id").alias("filled")
    )


BACKFILL_UNTIL_DONE_SQL = f"""WITH {MATCHING_CTES}
SELECT audit_id, stage, coalesce(e.op_id, min(id)) AS op_id
FROM audit_events e LEFT JOIN fits USING (request_uri, verb) GROUP BY audit_id, stage, e.op_id"""


def backfill_until_done(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill labels, committing after each batch, until no pending event matches a rule."""
    result = batched.backfill_until_done(
        *read_log_and_catalog(spark, data_dir), new_scratch_folder(spark, "log")
    )
    return result.events.select(*PRIMARY_KEY, "op_id")


BACKFILL_KEY_BATCH_SQL = f"""WITH {MATCHING_CTES},
pending AS (SELECT * FROM audit_events WHERE op_id IS NULL),
batch AS (SELECT request_uri, verb, id FROM pending JOIN fits USING (request_uri, verb) ORDER BY ALL LIMIT 500)
SELECT audit_id, stage, request_uri, verb, min(id) AS op_id
FROM pending JOIN batch USING (request_uri, verb) GROUP BY ALL"""


def backfill_key_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one backfill batch by key, and return the newly labelled events."""
    events, catalog = read_log_and_catalog(spark, data_dir)
    batch_size = backfill.DEFAULT_BATCH_SIZE
    snapshot = relabel_with_trace(events, backfill.backfill_by_key, catalog, batch_size)
    return snapshot.filter(is_distinct_from("old_op_id", "op_id")).select(
        *PRIMARY_KEY, *KEY, "op_id"
    )


_BY_REQUEST = """
request_labels AS (
    SELECT audit_id, min(id) AS by_rule
    FROM audit_events JOIN fits USING (request_uri, verb) WHERE op_id IS NULL GROUP BY audit_id),
by_request AS (
    SELECT *, coalesce(op_id, by_rule) AS label FROM audit_events LEFT JOIN request_labels USING (audit_id))"""

BACKFILL_BY_AUDIT_ID_SQL = f"WITH {MATCHING_CTES}, {_BY_REQUEST} SELECT audit_id, stage, label AS op_id FROM by_request"


def backfill_by_audit_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label all pending stages of a request when any of them matches a rule."""
    events, catalog = read_log_and_catalog(spark, data_dir)
    result = relabel(
        events,
        backfill.backfill_by_request,
        catalog,
        destination=new_scratch_folder(spark, "log"),
    )
    return result.events.select(*PRIMARY_KEY, "op_id")


BACKFILL_IDS_THEN_PROPAGATE_SQL = f"""WITH {MATCHING_CTES}, {_BY_REQUEST}
SELECT audit_id, stage, coalesce(label, donor) AS op_id,
    CASE WHEN e.op_id IS NOT NULL THEN 'stored' WHEN label IS NOT NULL THEN 'request'
         WHEN donor IS NOT NULL THEN 'donor' ELSE 'none' END AS label_source
FROM (SELECT *, min(label) OVER (PARTITION BY request_uri, verb) AS donor FROM by_request) e"""


def backfill_ids_then_propagate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill labels by request from matching rules, then propagate them by key."""
    events, catalog = read_log_and_catalog(spark, data_dir)
    snapshot = relabel_with_trace(events, backfill.backfill_then_propagate, catalog)
    return snapshot.select(*PRIMARY_KEY, "op_id", "label_source")


CLASSIFY_REQUESTED_IDS_SQL = f"""WITH {MATCHING_CTES}, {STORED_LABELS_CTE},
chosen AS (
    SELECT *, coalesce(op_id, least_label) AS label FROM audit_events LEFT JOIN stored USING (request_uri, verb)
    WHERE lower(audit_id) IN (SELECT lower(audit_id) FROM label_requests)),
ruled AS (
    SELECT audit_id, min(id) AS by_rule FROM chosen JOIN fits USING (request_uri, verb)
    WHERE label IS NULL GROUP BY audit_id)
SELECT audit_id, stage, coalesce(label, by_rule) AS op_id,
    CASE WHEN chosen.op_id IS NOT NULL THEN 'stored' WHEN label IS NOT NULL THEN 'donor'
         WHEN by_rule IS NOT NULL THEN 'rule' ELSE 'none' END AS label_source
FROM chosen LEFT JOIN ruled USING (audit_id)"""


def classify_requested_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and return the events whose audit IDs are listed in ``label_requests``."""
    requests = Tables(spark, data_dir)["label_requests"]
    output = Snapshots(spark, new_scratch_folder(spark, "log"))
    classify_requests(*read_log_and_catalog(spark, data_dir), requests, output.folder)
    return (output / "requests").read()


SPREAD_LABELS_TO_FIXPOINT_SQL = """WITH RECURSIVE spread AS (
    SELECT audit_id, stage, request_uri, verb, op_id, if(op_id IS NULL, NULL, 0) AS hops, 0 AS step FROM audit_events
    UNION ALL
    SELECT audit_id, stage, request_uri, verb, coalesce(op_id, offer),
        coalesce(hops, if(offer IS NULL, NULL, step + 1)), step + 1
    FROM (
        SELECT *, max(hops) OVER () AS farthest,
            least(min(op_id) OVER (PARTITION BY audit_id), min(op_id) OVER (PARTITION BY request_uri, verb)) AS offer
        FROM spread)
    WHERE farthest = step)
SELECT audit_id, stage, op_id, hops FROM spread QUALIFY step = max(step) OVER ()"""


def spread_labels_to_fixpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate stored labels across events that share an audit ID or key until convergence."""
    snapshot = relabel_with_trace(read_log(spark, data_dir), spread_labels)
    return snapshot.select(*PRIMARY_KEY, "op_id", "hops")


EVENT_CANDIDATES_SQL = f"""WITH {MATCHING_CTES}
SELECT audit_id, stage, request_uri, verb, id AS op_id
FROM audit_events e JOIN fits USING (request_uri, verb) WHERE e.op_id IS NULL"""


def event_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each pending event to all of its matching catalog rules."""
    return backfill.event_candidates(*read_log_and_catalog(spark, data_dir))


PREVIEW_BATCH_SQL = f"""
SELECT DISTINCT * FROM (SELECT audit_id, op_id FROM ({EVENT_CANDIDATES_SQL}) ORDER BY ALL LIMIT 500)"""


def preview_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates for the next request-level backfill batch without applying them (dry run)."""
    return backfill.request_batch(*read_log_and_catalog(spark, data_dir))


BACKFILL_REQUEST_BATCH_SQL = f"""
SELECT audit_id, stage, min(batch.op_id) AS op_id
FROM audit_events e JOIN ({PREVIEW_BATCH_SQL}) batch USING (audit_id) WHERE e.op_id IS NULL GROUP BY audit_id, stage"""


def backfill_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the batch shown by ``preview_batch``, and return the newly labelled events."""
    events, catalog = read_log_and_catalog(spark, data_dir)
    batch_size = backfill.DEFAULT_BATCH_SIZE
    snapshot = relabel_with_trace(
        events, backfill.backfill_by_request, catalog, batch_size
    )
    return snapshot.filter(is_distinct_from("old_op_id", "op_id")).select(
        *PRIMARY_KEY, "op_id"
    )
