"""Queries that run a streaming job over all available feed data and return the sink contents."""

from pyspark.sql import DataFrame, SparkSession

from routemark.queries.definitions import IS_COMPLETE, build_matching_ctes
from routemark.queries.inputs import read_catalog, read_log
from routemark.schemas import PRIMARY_KEY
from routemark.session import new_scratch_folder, scratch_space
from routemark.sources.tables import Tables
from routemark.streaming import export, ingest, monitors
from routemark.streaming.sinks import Target

_DELIVERIES = f"""{build_matching_ctes("audit_feed")},
deliveries AS (
    SELECT f.*, coalesce(op_id, winner) AS label FROM audit_feed f LEFT JOIN winners USING (request_uri, verb))"""


def create_scratch_target(spark: SparkSession) -> Target:
    """Create a target with new output and checkpoint paths, for a stream that processes available data and stops."""
    scratch_dir = new_scratch_folder(spark, "stream")
    return Target(f"{scratch_dir}/output", f"{scratch_dir}/checkpoint")


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).stream("audit_feed")


CLASSIFY_STREAM_SQL = f"WITH {_DELIVERIES} SELECT delivery_id, audit_id, stage, label AS op_id FROM deliveries"


def classify_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label feed events as they arrive."""
    target = create_scratch_target(spark)
    ingest.start_labelling(
        _read_feed_stream(spark, data_dir), read_catalog(spark, data_dir), target
    ).awaitTermination()
    return ingest.read_labelled(spark, target.destination).select(
        "delivery_id", *PRIMARY_KEY, "op_id"
    )


STREAM_UPSERT_LOG_SQL = f"""WITH {_DELIVERIES}
SELECT audit_id, stage, delivery_id, verb, request_uri, label AS op_id FROM deliveries WHERE {IS_COMPLETE}
QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY audit_id, stage)"""


def stream_upsert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into a labelled log from a feed that contains duplicate and corrected events."""
    target = create_scratch_target(spark)
    ingest.start_log_upserts(
        _read_feed_stream(spark, data_dir), read_catalog(spark, data_dir), target
    ).awaitTermination()
    events = ingest.read_log(spark, target.destination)
    return events.select(*PRIMARY_KEY, "delivery_id", "verb", "request_uri", "op_id")


STREAM_LABEL_PROGRESS_SQL = f"""WITH {_DELIVERIES}
SELECT testrun_id, count(DISTINCT (request_uri, verb)) FILTER (label IS NOT NULL) AS found,
    count(DISTINCT (request_uri, verb)) FILTER (label IS NULL) AS not_found
FROM deliveries WHERE request_uri IS NOT NULL AND verb IS NOT NULL GROUP BY testrun_id"""


def stream_label_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct labelled and unlabelled keys per test run."""
    target = create_scratch_target(spark)
    monitors.start_label_progress(
        _read_feed_stream(spark, data_dir), read_catalog(spark, data_dir), target
    ).awaitTermination()
    return monitors.read_label_progress(spark, target.destination)


STREAM_HOURLY_OPERATION_HITS_SQL = f"""WITH {_DELIVERIES}
SELECT date_trunc('hour', request_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, label AS op_id,
    count(DISTINCT audit_id) AS n_requests
FROM deliveries WHERE label IS NOT NULL AND audit_id IS NOT NULL AND request_ts IS NOT NULL GROUP BY 1, 2"""


def stream_hourly_operation_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per operation in hourly event-time windows."""
    target = create_scratch_target(spark)
    monitors.start_hourly_hits(
        _read_feed_stream(spark, data_dir), read_catalog(spark, data_dir), target
    ).awaitTermination()
    return monitors.read_hourly_hits(spark, target.destination)


STREAM_UNMATCHED_ALERTS_SQL = f"""WITH {_DELIVERIES}
SELECT request_uri, verb,
    CASE WHEN regexps IS NULL THEN 'no_pattern' WHEN method IS NULL THEN 'unknown_verb'
         ELSE 'method_miss' END AS reason,
    count(*) AS n_deliveries, min(received_ts) AS first_seen, max(received_ts) AS last_seen
FROM deliveries JOIN keys USING (request_uri, verb) LEFT JOIN match_lists USING (request_uri)
WHERE label IS NULL GROUP BY ALL"""


def stream_unmatched_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per pending key that matches no catalog rule, and keep a running count of its deliveries."""
    target = create_scratch_target(spark)
    monitors.start_unmatched_alerts(
        _read_feed_stream(spark, data_dir), read_catalog(spark, data_dir), target
    ).awaitTermination()
    return monitors.read_unmatched(spark, target.destination)


STREAM_REQUEST_COMPLETION_SQL = """
WITH stages AS (
    SELECT audit_id, stage, epoch_us(stage_ts) - epoch_us(request_ts) AS duration FROM audit_feed
    WHERE audit_id IS NOT NULL AND stage IS NOT NULL
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY audit_id, stage))
SELECT audit_id, count(*) AS n_stages,
    CASE WHEN bool_or(stage = 'Panic') THEN 'panicked' WHEN bool_or(stage = 'ResponseComplete') THEN 'complete'
         ELSE 'open' END AS status,
    if(status = 'panicked', min(duration) FILTER (stage = 'Panic'), min(duration) FILTER (stage = 'ResponseComplete'))
        AS duration_us
FROM stages GROUP BY audit_id"""


def stream_request_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incoming stages by request, and report each request as complete, panicked or open."""
    target = create_scratch_target(spark)
    monitors.start_request_completion(
        _read_feed_stream(spark, data_dir), target
    ).awaitTermination()
    return monitors.read_requests(spark, target.destination)


STREAM_EXPORT_NEW_LABELS_SQL = f"""WITH {_DELIVERIES}
SELECT request_uri, verb, winner AS op_id FROM winners WHERE n_pending > 0
EXCEPT SELECT request_uri, verb, op_id FROM audit_events"""


def stream_export_new_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each new key-to-label mapping once, as feed events arrive."""
    target = create_scratch_target(spark)
    feed = _read_feed_stream(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    with scratch_space(spark):
        export.start_label_export(
            feed, catalog, read_log(spark, data_dir), target
        ).awaitTermination()
    return export.read_exported(spark, target.destination)
