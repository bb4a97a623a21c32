"""Streaming queries that maintain running metrics for the feed.

Aggregates are held in Spark's state store, and each micro-batch writes only the metrics it changed. The state
stores calls rather than their matched labels: each batch matches only the calls it updated, so catalog size is not
limited. Each ``start_`` function resumes from its checkpoint and has a ``read_`` function for the stored result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    every,
    greatest,
    inline,
    least,
    pmod,
    size,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from routemark.functions.columns import (
    all_not_null,
    is_labelled,
    is_pending,
    latency_us,
)
from routemark.operators.labelling import label_pending
from routemark.operators.matching import Catalog
from routemark.reports.diagnostics import outcome
from routemark.schemas import KEY, PRIMARY_KEY
from routemark.session import materialize
from routemark.sources.snapshots import Snapshots
from routemark.streaming.sinks import KeyedTable, RunningTotals, Target, append_batch

_PROGRESS_TABLE_SPEC = (
    RunningTotals,
    "testrun_id string, found long, not_found long",
    ["testrun_id"],
)
_HOURLY_HITS_TABLE_SPEC = (
    RunningTotals,
    "hour_start timestamp, op_id string, n_requests long",
    ["hour_start", "op_id"],
)
_REQUESTS_TABLE_SPEC = (
    KeyedTable,
    "audit_id string, n_stages long, status string, duration_us long",
    ["audit_id"],
)
_ALERT_SCHEMA = "request_uri string, verb string, reason string, n_deliveries long, first_seen timestamp, last_seen timestamp"
_UNMATCHED_TABLE_SPEC = (KeyedTable, f"{_ALERT_SCHEMA}, is_new boolean", KEY)


def start_label_progress(
    feed_df: DataFrame, catalog: Catalog, target: Target
) -> StreamingQuery:
    """Count keys per test run that are already labelled or match a rule (``found``), and unmatched pending keys."""
    table = _table(feed_df.sparkSession, target.destination, *_PROGRESS_TABLE_SPEC)
    key_state_df = (
        _with_batch_time(feed_df.filter(all_not_null(*KEY)))
        .groupBy("testrun_id", *KEY)
        .agg(
            F.min(when(is_labelled(), col("batch_time"))).alias("first_labelled"),
            F.min(when(is_pending(), col("batch_time"))).alias("first_pending"),
            F.max("batch_time").alias("now"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_keys_df = materialize(
            batch_df.filter(greatest("first_labelled", "first_pending") == col("now")),
            "new-keys",
        )
        matched_df = catalog.with_winner(
            new_keys_df, only=all_not_null("first_pending")
        )
        has_match = all_not_null("winner")
        first_seen_times = {
            "found": least("first_labelled", when(has_match, col("first_pending"))),
            "not_found": when(~has_match, col("first_pending")),
        }
        increments = [
            count_if(ts == col("now")).alias(name)
            for name, ts in first_seen_times.items()
        ]
        table.upsert(matched_df.groupBy("testrun_id").agg(*increments), batch_id)

    return target.start(key_state_df, write_batch, "update")


def read_label_progress(spark: SparkSession, destination: str) -> DataFrame:
    return _table(spark, destination, *_PROGRESS_TABLE_SPEC).read()


def start_hourly_hits(
    feed_df: DataFrame, catalog: Catalog, target: Target
) -> StreamingQuery:
    """Count distinct requests per label and UTC request hour, handling late and duplicate deliveries."""
    seconds = unix_seconds("request_ts")
    hour_start = timestamp_seconds(seconds - pmod(seconds, 3600)).alias("hour_start")
    table = _table(feed_df.sparkSession, target.destination, *_HOURLY_HITS_TABLE_SPEC)
    # Per-request state holds only the few distinct calls in each batch, regardless of duplicate events.
    call = struct(
        "batch_time",
        "op_id",
        *[when(is_pending(), col(name)).alias(name) for name in KEY],
    )
    by_request = _with_batch_time(
        feed_df.filter(all_not_null("audit_id", "request_ts"))
    ).groupBy(hour_start, "audit_id")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        calls_df = materialize(
            batch_df.select("hour_start", "audit_id", "now", inline("calls")), "calls"
        )
        grouped_hits = (
            label_pending(calls_df, catalog)
            .filter(is_labelled())
            .groupBy("hour_start", "op_id", "audit_id")
        )
        new_hits_df = grouped_hits.agg(
            every(col("batch_time") == col("now")).alias("is_new")
        ).filter("is_new")
        table.upsert(
            new_hits_df.groupBy("hour_start", "op_id").agg(
                count("*").alias("n_requests")
            ),
            batch_id,
        )

    request_state_df = by_request.agg(
        collect_set(call).alias("calls"), F.max("batch_time").alias("now")
    )
    return target.start(request_state_df, write_batch, "update")


def read_hourly_hits(spark: SparkSession, destination: str) -> DataFrame:
    return _table(spark, destination, *_HOURLY_HITS_TABLE_SPEC).read()


def start_request_completion(feed_df: DataFrame, target: Target) -> StreamingQuery:
    """Track each request as ``open``, ``complete`` or ``panicked``. Stage events may arrive out of order."""

    def get_latest_delivery(stage: str) -> Column:
        return F.max(
            when(
                col("stage") == stage,
                struct("delivery_id", latency_us().alias("duration_us")),
            )
        )

    # Per-request state holds only a few stage names and two deliveries, regardless of duplicate events.
    stages_df = (
        feed_df.filter(all_not_null(*PRIMARY_KEY))
        .groupBy("audit_id")
        .agg(
            size(collect_set("stage")).cast("long").alias("n_stages"),
            get_latest_delivery("Panic").alias("panic"),
            get_latest_delivery("ResponseComplete").alias("completion"),
        )
    )
    status = (
        when(col("panic").isNotNull(), "panicked")
        .when(col("completion").isNotNull(), "complete")
        .otherwise("open")
    )
    requests_df = stages_df.withColumns(
        {
            "status": status,
            "duration_us": coalesce("panic", "completion")["duration_us"],
        }
    )
    return target.start(
        requests_df,
        _table(feed_df.sparkSession, target.destination, *_REQUESTS_TABLE_SPEC).upsert,
        "update",
    )


def read_requests(spark: SparkSession, destination: str) -> DataFrame:
    return _table(spark, destination, *_REQUESTS_TABLE_SPEC).read()


def start_unmatched_alerts(
    feed_df: DataFrame, catalog: Catalog, target: Target
) -> StreamingQuery:
    """Count pending calls that match no rule, and append an alert to ``destination/alerts`` for each new key."""
    table = _table(feed_df.sparkSession, target.destination, *_UNMATCHED_TABLE_SPEC)
    counts_df = (
        _with_batch_time(feed_df.filter(is_pending() & all_not_null(*KEY)))
        .groupBy(*KEY)
        .agg(
            count("*").alias("n_deliveries"),
            F.min("received_ts").alias("first_seen"),
            F.max("received_ts").alias("last_seen"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        unmatched_df = catalog.with_candidates(materialize(batch_df, "keys")).filter(
            size("candidates") == 0
        )
        table.upsert(unmatched_df.withColumn("reason", outcome()), batch_id)
        append_batch(
            table.snapshots / "alerts",
            table.read_batch(batch_id).filter("is_new").drop("is_new"),
            batch_id,
        )

    return target.start(counts_df, write_batch, "update")


def read_unmatched(spark: SparkSession, destination: str) -> DataFrame:
    """Return each unmatched key with its cumulative metrics."""
    return _table(spark, destination, *_UNMATCHED_TABLE_SPEC).read().drop("is_new")


def read_alerts(spark: SparkSession, destination: str) -> DataFrame:
    """Return each unmatched key with its metrics from the batch in which it first appeared."""
    return (Snapshots(spark, destination) / "alerts").read_all(
        StructType.fromDDL(_ALERT_SCHEMA)
    )


def _with_batch_time(feed_df: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp, which is checkpointed and therefore stable across retries."""
    return feed_df.withColumn("batch_time", current_timestamp())


def _table(
    spark: SparkSession,
    destination: str,
    table_cls: type[KeyedTable],
    ddl: str,
    key: list[str],
) -> KeyedTable:
    return table_cls(Snapshots(spark, destination), StructType.fromDDL(ddl), key)
