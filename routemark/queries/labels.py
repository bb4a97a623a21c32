"""Queries that report on stored labels and pending (unlabelled) events."""

from pyspark.sql import DataFrame, SparkSession

from routemark.operators import keys
from routemark.queries.definitions import MATCHING_CTES, METHOD, STORED_LABELS_CTE
from routemark.queries.inputs import read_log_and_catalog, read_log
from routemark.reports import labels
from routemark.sources.tables import Tables

PENDING_KEYS_SQL = f"""
SELECT request_uri, verb, {METHOD} AS method, count(*) - count(op_id) AS n_pending, count(op_id) AS n_labelled
FROM audit_events GROUP BY request_uri, verb HAVING n_pending > 0"""


def pending_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key that has pending events, with its pending and labelled event counts."""
    return labels.work_queue(read_log(spark, data_dir))


PENDING_EVENTS_SQL = (
    f"SELECT *, {METHOD} AS method FROM audit_events WHERE op_id IS NULL"
)


def pending_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending events, each with the HTTP method derived from its verb."""
    return keys.with_method(
        keys.filter_by_label_state(read_log(spark, data_dir), pending=True)
    )


PENDING_URIS_SQL = "SELECT request_uri, count(*) AS n_pending FROM audit_events WHERE op_id IS NULL GROUP BY ALL"


def pending_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct URIs that have pending events."""
    return keys.pending_uris(read_log(spark, data_dir))


LABEL_MAPPING_SQL = """
SELECT request_uri, verb, op_id, count(*) AS n_events FROM audit_events WHERE op_id IS NOT NULL GROUP BY ALL"""


def label_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored labels as a mapping from key to operation."""
    return keys.label_mapping(read_log(spark, data_dir))


LABEL_PROGRESS_SQL = """
SELECT count(DISTINCT if(op_id IS NULL, NULL, call)) AS found,
    count(DISTINCT if(op_id IS NULL, call, NULL)) AS not_found
FROM (SELECT concat(request_uri, verb) AS call, op_id FROM audit_events)"""


def label_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct labelled and pending API calls."""
    return labels.label_progress(read_log(spark, data_dir))


RUN_SUMMARY_SQL = f"""WITH {MATCHING_CTES}
SELECT count(DISTINCT request_uri) AS n_uris, (SELECT count(DISTINCT regexp) FROM api_operations) AS n_patterns,
    count(winner) AS n_updated, count(winner) FILTER (op_id IS NULL) AS n_filled,
    count(*) FILTER (op_id <> winner) AS n_overwritten, count(*) FILTER (op_id IS NULL AND winner IS NULL) AS n_left
FROM audit_events JOIN keys USING (request_uri, verb) LEFT JOIN winners USING (request_uri, verb)
WHERE keys.n_pending > 0"""


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary counts for a classification run, including the stored labels it would overwrite."""
    return labels.run_summary(*read_log_and_catalog(spark, data_dir))


LOOKUP_REQUESTED_EVENTS_SQL = """
SELECT * FROM audit_events WHERE lower(audit_id) IN (SELECT lower(audit_id) FROM label_requests)"""


def lookup_requested_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events whose audit IDs are listed in ``label_requests``."""
    tables = Tables(spark, data_dir)
    return keys.lookup_events(
        tables["audit_events"], tables["label_requests"].select("audit_id")
    )


ROWS_WITH_DONOR_SQL = """
SELECT audit_id, stage, request_uri, verb, n_donors, n_labels
FROM audit_events JOIN (
    SELECT request_uri, verb, count(op_id) AS n_donors, count(DISTINCT op_id) AS n_labels FROM audit_events GROUP BY ALL
) USING (request_uri, verb)
WHERE op_id IS NULL AND n_donors > 0"""


def rows_with_donor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending events that could inherit a label from another event with the same key."""
    return labels.rows_with_donor(read_log(spark, data_dir))


USED_OPERATIONS_SQL = """
SELECT op_id, row_number() OVER (ORDER BY op_id) AS place, count(*) AS n_events,
    count(DISTINCT (request_uri, verb)) AS n_keys, op_id IN (SELECT id FROM api_operations) AS in_catalog
FROM audit_events WHERE op_id IS NOT NULL GROUP BY op_id"""


def used_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in use and whether each exists in the catalog."""
    tables = Tables(spark, data_dir)
    return labels.used_operations(tables["audit_events"], tables["api_operations"])


LABEL_CONFLICTS_SQL = f"""WITH {STORED_LABELS_CTE}
SELECT request_uri, verb, list(DISTINCT op_id ORDER BY op_id) AS op_ids, count(*) AS n_labelled,
    greatest_label AS replay_op_id, count(*) FILTER (op_id <> greatest_label) AS n_losing
FROM audit_events JOIN stored USING (request_uri, verb)
WHERE op_id IS NOT NULL AND least_label <> greatest_label GROUP BY ALL"""


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys with conflicting labels, which a replay would overwrite with a single label."""
    return labels.label_conflicts(read_log(spark, data_dir))


STORED_LABEL_AUDIT_SQL = f"""WITH {MATCHING_CTES}
SELECT op_id, verdict, count(*) AS n_events, count(DISTINCT (request_uri, verb)) AS n_keys
FROM (
    SELECT op_id, request_uri, verb,
        CASE WHEN op_id = winner THEN 'confirmed' WHEN list_contains(ids, op_id) THEN 'outranked'
             WHEN op_id IN (SELECT id FROM api_operations) THEN 'misfit' ELSE 'unknown' END AS verdict
    FROM audit_events LEFT JOIN winners USING (request_uri, verb)
    LEFT JOIN (SELECT request_uri, verb, list(id) AS ids FROM fits GROUP BY ALL) USING (request_uri, verb))
WHERE op_id IS NOT NULL GROUP BY ALL"""


def stored_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored labels against the current catalog."""
    return labels.stored_label_audit(*read_log_and_catalog(spark, data_dir))


STAGE_MISMATCHES_SQL = """
SELECT audit_id, count(*) AS n_stages, count(DISTINCT (request_uri, verb)) AS n_keys,
    count(DISTINCT op_id) AS n_labels, count(*) - count(op_id) AS n_pending
FROM audit_events GROUP BY audit_id HAVING n_keys > 1 OR n_labels > 1 OR n_pending BETWEEN 1 AND n_stages - 1"""


def stage_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests whose stages have inconsistent keys or labels."""
    return labels.stage_mismatches(read_log(spark, data_dir))


STRATEGY_DISAGREEMENTS_SQL = f"""WITH {MATCHING_CTES}, {STORED_LABELS_CTE}
SELECT request_uri, verb, winner AS longest_id, backfill_id, least_label AS donor_id, keys.n_pending
FROM keys LEFT JOIN winners USING (request_uri, verb) LEFT JOIN stored USING (request_uri, verb)
LEFT JOIN (SELECT request_uri, verb, min(id) AS backfill_id FROM fits GROUP BY ALL) USING (request_uri, verb)
WHERE keys.n_pending > 0 AND (winner <> backfill_id OR winner <> least_label OR backfill_id <> least_label)"""


def strategy_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending keys whose label depends on which labelling job runs first."""
    return labels.strategy_disagreements(*read_log_and_catalog(spark, data_dir))


def label_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased, deterministic sample of up to 20 keys per stored label for manual review."""
    return labels.review_sample(read_log(spark, data_dir))
