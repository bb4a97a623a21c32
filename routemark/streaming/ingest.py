"""Streaming jobs that maintain event tables: labelled deliveries, an upserted log and ingested dump files.

Each ``start_`` function resumes from its checkpoint and has a matching ``read_`` function for its output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from routemark.functions.columns import all_not_null, is_pending
from routemark.operators.labelling import label_pending
from routemark.operators.matching import Catalog
from routemark.operators.merging import accepted_deliveries, rejected_deliveries
from routemark.schemas import DUMP_LINES, EVENTS, FEED, PRIMARY_KEY
from routemark.session import run_concurrently
from routemark.sources.dumps import decode_lines
from routemark.sources.snapshots import Snapshots
from routemark.streaming.sinks import KeyedTable, Target, append_batch

_REASON_FIELD = StructField("reason", StringType())
REJECTED_DELIVERIES = StructType([*FEED, _REASON_FIELD])
INGESTED_EVENTS = StructType([*EVENTS, DUMP_LINES["dump_file"]])
REJECTED_LINES = StructType(
    [DUMP_LINES["dump_file"], DUMP_LINES["line"], _REASON_FIELD]
)


def start_labelling(
    feed: DataFrame, catalog: Catalog, target: Target
) -> StreamingQuery:
    """Append every delivery, labelling pending ones with their best match. Batch boundaries don't affect the result."""
    table = Snapshots(feed.sparkSession, target.destination)
    return target.start(
        feed,
        lambda batch, batch_id: append_batch(
            table, label_pending(batch, catalog), batch_id
        ),
    )


def read_labelled(spark: SparkSession, destination: str) -> DataFrame:
    return Snapshots(spark, destination).read_all(FEED)


def start_log_upserts(
    feed: DataFrame, catalog: Catalog, target: Target
) -> StreamingQuery:
    """Upsert each event's latest complete delivery into a labelled log. Incomplete ones go to ``destination/quarantine``."""
    table = _log_table(feed.sparkSession, target.destination)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch.sparkSession,
            lambda: append_batch(
                table.snapshots / "quarantine", rejected_deliveries(batch), batch_id
            ),
            lambda: table.upsert(
                label_pending(accepted_deliveries(batch), catalog), batch_id
            ),
        )

    return target.start(feed, write_batch)


def read_log(spark: SparkSession, destination: str) -> DataFrame:
    return _log_table(spark, destination).read()


def start_dump_ingest(lines: DataFrame, target: Target) -> StreamingQuery:
    """Append valid dump ``lines`` as typed events, and write invalid lines to ``destination/quarantine``."""
    table = Snapshots(lines.sparkSession, target.destination)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_lines(batch, EVENTS).persist()
        try:
            append_batch(
                table,
                decoded.filter(col("reason").isNull()).select(*INGESTED_EVENTS.names),
                batch_id,
            )
            append_batch(
                table / "quarantine",
                decoded.filter(all_not_null("reason")).select(*REJECTED_LINES.names),
                batch_id,
            )
        finally:
            decoded.unpersist()

    return target.start(lines, write_batch)


def read_ingest_totals(spark: SparkSession, destination: str) -> DataFrame:
    """Return the loaded, rejected and pending row counts and the latest ``stage_ts`` for each dump file."""
    table = Snapshots(spark, destination)
    rejected = (table / "quarantine").read_all(REJECTED_LINES)
    lines = table.read_all(INGESTED_EVENTS).unionByName(
        rejected, allowMissingColumns=True
    )
    is_loaded = col("reason").isNull()
    return lines.groupBy("dump_file").agg(
        count_if(is_loaded).alias("n_loaded"),
        count("reason").alias("n_rejected"),
        count_if(is_loaded & is_pending()).alias("n_pending"),
        F.max("stage_ts").alias("last_stage_ts"),
    )


def _log_table(spark: SparkSession, destination: str) -> KeyedTable:
    return KeyedTable(
        Snapshots(spark, destination), FEED, PRIMARY_KEY, order="delivery_id"
    )
