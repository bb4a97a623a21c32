"""Queries that sync labels and events between the working copy, the original log and the feed."""

from pyspark.sql import DataFrame, SparkSession

from routemark.functions.columns import is_distinct_from
from routemark.operators import constraints, export, labelling, merging
from routemark.plans import loading, restore
from routemark.plans.relabel import replay_script
from routemark.queries.definitions import (
    COLUMNS,
    IS_COMPLETE,
    MATCHING_CTES,
    STORED_LABELS_CTE,
)
from routemark.queries.inputs import read_log, relabel_with_trace
from routemark.schemas import EVENT_COLUMNS, EVENTS, PRIMARY_KEY, required_columns
from routemark.session import new_scratch_folder
from routemark.sources.tables import Tables

_STATEMENTS_OF = """
WITH chunked AS (
    SELECT *, (row_number() OVER (PARTITION BY op_id ORDER BY request_uri, verb) - 1) // 1000 AS chunk,
        format($$(request_uri = '{}' and verb = '{}')$$,
            replace(request_uri, $$'$$, $$''$$), replace(verb, $$'$$, $$''$$)) AS test
    FROM (SELECT DISTINCT op_id, request_uri, verb FROM %s WHERE op_id IS NOT NULL))
SELECT op_id, chunk, count(*) AS n_keys,
    format($$update audit_events set op_id = '{}' where ({});$$,
        replace(op_id, $$'$$, $$''$$), string_agg(test, ' or ' ORDER BY request_uri, verb)) AS statement
FROM chunked GROUP BY op_id, chunk"""

EXPORT_UPDATE_SCRIPT_SQL = _STATEMENTS_OF % "audit_events"


def export_update_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all stored labels as a script of batched UPDATE statements, and return the statements."""
    return restore.export_labels(
        read_log(spark, data_dir), new_scratch_folder(spark, "script")
    ).content


EXPORT_LABEL_DELTA_SQL = f"""WITH {STORED_LABELS_CTE}
SELECT request_uri, verb, greatest_label AS op_id, count(*) - count(o.op_id) AS n_filled,
    count(*) FILTER (o.op_id <> greatest_label) AS n_overwritten, count(*) FILTER (o.op_id = greatest_label) AS n_same
FROM origin_events o JOIN stored USING (request_uri, verb)
GROUP BY request_uri, verb, greatest_label HAVING n_same < count(*)"""


def export_label_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a script of only the labels that would change the original log, and return change counts per key."""
    tables = Tables(spark, data_dir)
    events = tables["audit_events"]
    origin_events = tables["origin_events"]
    return restore.export_label_delta(
        events, origin_events, new_scratch_folder(spark, "script")
    ).content


REPLAY_LABELS_SQL = f"""WITH {STORED_LABELS_CTE}
SELECT audit_id, stage, coalesce(greatest_label, o.op_id) AS op_id,
    coalesce(greatest_label, o.op_id) IS DISTINCT FROM o.op_id AS changed
FROM origin_events o LEFT JOIN stored USING (request_uri, verb)"""


def replay_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the working copy's labels directly to the original log."""
    tables = Tables(spark, data_dir)
    events = tables["audit_events"]
    origin_events = tables["origin_events"]
    snapshot = relabel_with_trace(origin_events, labelling.replay_labels, events)
    return snapshot.select(
        *PRIMARY_KEY, "op_id", is_distinct_from("old_op_id", "op_id").alias("changed")
    )


_ASSIGNMENTS = """
lines AS (
    SELECT line_id, regexp_replace(line, $$'([^']|'')*'$$, $$''$$, 'g') AS outline,
        [replace(quoted[2:-2], $$''$$, $$'$$) FOR quoted IN regexp_extract_all(line, $$'([^']|'')*'$$)] AS texts
    FROM update_script),
tests AS (
    SELECT line_id, texts, unnest(range(2, len(texts), 2)) AS i FROM lines
    WHERE outline = $$update audit_events set op_id = '' where ((request_uri = '' and verb = '')$$
        || repeat($$ or (request_uri = '' and verb = '')$$, len(texts) // 2 - 1) || ');'),
last_words AS (
    SELECT texts[i] AS request_uri, texts[i + 1] AS verb, count(DISTINCT texts[1]) AS n_labels,
        arg_max(texts[1], line_id) AS label, max(line_id) AS line_id
    FROM tests GROUP BY 1, 2)"""

REPLAY_UPDATE_SCRIPT_SQL = f"""WITH {_ASSIGNMENTS}
SELECT audit_id, stage, coalesce(label, op_id) AS op_id, line_id
FROM origin_events LEFT JOIN last_words USING (request_uri, verb)"""


def replay_update_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay exported scripts against the original log, and report which script line labelled each event."""
    tables = Tables(spark, data_dir)
    result = replay_script(
        tables["origin_events"],
        tables["update_script"],
        new_scratch_folder(spark, "log"),
        trace=True,
    )
    return result.snapshot.select(*PRIMARY_KEY, "op_id", "line_id")


MERGE_UPDATE_SCRIPTS_SQL = (
    _STATEMENTS_OF % f"(WITH {_ASSIGNMENTS} SELECT *, label AS op_id FROM last_words)"
)


def merge_update_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge scripts from multiple working copies, keeping the last update per key, and return the statements."""
    return restore.merge_scripts(
        Tables(spark, data_dir)["update_script"], new_scratch_folder(spark, "script")
    ).content


SCRIPT_CONFLICTS_SQL = f"""WITH {_ASSIGNMENTS}
SELECT request_uri, verb, n_labels, label AS op_id, line_id FROM last_words WHERE n_labels > 1"""


def script_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys with conflicting labels across the working copies' scripts, for review before a replay."""
    return export.script_conflicts(Tables(spark, data_dir)["update_script"])


CLONE_CLASSIFY_RESTORE_SQL = f"""WITH {MATCHING_CTES}
SELECT audit_id, stage, o.op_id AS old_op_id, coalesce(label, o.op_id) AS op_id
FROM origin_events o
LEFT JOIN (SELECT request_uri, verb, max(op_id) AS label FROM classified GROUP BY ALL) USING (request_uri, verb)"""


def clone_classify_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the clone, classify and restore pipeline, and return each original event's old and new label."""
    tables = Tables(spark, data_dir)
    inputs = tables["audit_events"], tables["api_operations"], tables["origin_events"]
    result = restore.clone_classify_restore(
        *inputs, new_scratch_folder(spark, "runbook"), trace=True
    )
    return result.snapshot.select(*PRIMARY_KEY, "old_op_id", "op_id")


_CHANGED = ", ".join(
    f"if(c.{name} IS DISTINCT FROM o.{name}, '{name}', NULL)" for name in EVENT_COLUMNS
)

SNAPSHOT_DIFF_SQL = f"""
SELECT audit_id, stage, drift, if(drift = 'changed', names, []) AS changed_columns, copy_op_id, origin_op_id
FROM (
    SELECT audit_id, stage, c.op_id AS copy_op_id, o.op_id AS origin_op_id,
        CASE WHEN c.verb IS NULL THEN 'added' WHEN o.verb IS NULL THEN 'purged' ELSE 'changed' END AS drift,
        [name FOR name IN [{_CHANGED}] IF name IS NOT NULL] AS names
    FROM audit_events c FULL JOIN origin_events o USING (audit_id, stage))
WHERE len(names) > 0"""


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events added, purged or changed in the original log relative to the working copy."""
    tables = Tables(spark, data_dir)
    return merging.snapshot_diff(tables["audit_events"], tables["origin_events"])


MERGE_FEED_INTO_LOG_SQL = f"""
WITH accepted AS (
    SELECT {COLUMNS} FROM audit_feed WHERE {IS_COMPLETE}
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY audit_id, stage))
SELECT *, 'kept' AS outcome FROM audit_events ANTI JOIN accepted USING (audit_id, stage)
UNION ALL
SELECT a.* REPLACE (coalesce(a.op_id, if(a.request_uri = e.request_uri AND a.verb = e.verb, e.op_id, NULL)) AS op_id),
    if(e.verb IS NULL, 'inserted', 'replaced')
FROM accepted a LEFT JOIN audit_events e USING (audit_id, stage)"""


def merge_feed_into_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert feed events into the working log, preserving labels that still apply."""
    tables = Tables(spark, data_dir)
    events = tables["audit_events"]
    feed = tables["audit_feed"]
    return loading.merge_feed_into_log(
        events, feed, new_scratch_folder(spark, "log"), trace=True
    ).table


NULL_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) AS n_rows, min(delivery_id) AS first_delivery_id "
    f"FROM audit_feed WHERE {name} IS NULL"
    for name in required_columns(EVENTS)
)


def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count NOT NULL violations in the feed for each required column."""
    return constraints.null_violations(Tables(spark, data_dir)["audit_feed"])


KEY_VIOLATIONS_SQL = f"""
SELECT audit_id, stage, count(*) AS n_rows, count(DISTINCT ({COLUMNS})) AS n_versions,
    max(delivery_id) AS last_delivery_id
FROM audit_feed WHERE audit_id IS NOT NULL AND stage IS NOT NULL GROUP BY audit_id, stage HAVING n_rows > 1"""


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate primary keys in the feed, whether or not their rows are identical."""
    return constraints.key_violations(Tables(spark, data_dir)["audit_feed"])
