"""Jobs that update labels and publish the log as a new snapshot."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from routemark.functions.columns import is_labelled, is_pending
from routemark.operators.export import malformed_lines, effective_script_labels
from routemark.operators.labelling import apply_labels, label_pending, reset_labels
from routemark.operators.matching import Catalog
from routemark.schemas import EVENT_COLUMNS
from routemark.session import (
    ObservedMetrics,
    materialize,
    run_concurrently,
    scratch_space,
)
from routemark.sources.snapshots import Snapshots


@dataclass(frozen=True)
class RelabelResult:
    """Result of a labelling job. ``snapshot`` reads the published output."""

    path: str
    counts: dict[str, int]
    snapshot: DataFrame

    @property
    def events(self) -> DataFrame:
        """The published log, without trace columns."""
        return self.snapshot.select(*EVENT_COLUMNS)


def relabel(
    events: DataFrame,
    update: Callable[..., DataFrame],
    *args,
    destination: str,
    trace: bool = False,
    **extra_metrics: Column,
) -> RelabelResult:
    """Atomically publish ``update(events, *args)`` as the next snapshot under ``destination``.

    ``update`` is any labelling operator, as in ``relabel(log, backfill_by_key, catalog, destination=folder)``.
    With ``trace``, ``old_op_id`` and any label provenance columns are appended to the log's columns; downstream
    jobs ignore them. ``extra_metrics`` are summed along with the standard counts.
    """
    old_label = col("old_op_id")
    metrics = ObservedMetrics(
        n_events=lit(1),
        n_filled=old_label.isNull() & is_labelled(),
        n_overwritten=old_label != col("op_id"),
        n_cleared=old_label.isNotNull() & is_pending(),
        n_left=is_pending(),
        **extra_metrics,
    )
    spark = events.sparkSession
    output = Snapshots(spark, destination)
    with scratch_space(spark):
        updated = update(events.withColumn("old_op_id", col("op_id")), *args)
        trace_columns = [
            name for name in updated.columns if trace and name not in EVENT_COLUMNS
        ]
        snapshot = metrics.watch(updated).select(*EVENT_COLUMNS, *trace_columns)
        path = output.publish(snapshot)
    output.report(path, metrics.totals())
    return RelabelResult(
        path, metrics.totals(), spark.read.schema(snapshot.schema).parquet(path)
    )


def migrate_to_catalog(
    events: DataFrame, catalog: Catalog, destination: str, trace: bool = False
) -> RelabelResult:
    """Relabel all events from another catalog in one pass. Unmatched events become pending."""
    return relabel(
        events,
        lambda df: label_pending(reset_labels(df), catalog),
        destination=destination,
        trace=trace,
    )


def replay_script(
    events: DataFrame, script: DataFrame, destination: str, trace: bool = False
) -> RelabelResult:
    """Apply a script's ``(line_id, line)`` rows to the log. Malformed lines go to ``destination/quarantine``."""
    with scratch_space(events.sparkSession):
        labels, counts = load_valid_script_labels(script, destination)
        result = relabel(
            events,
            lambda df: apply_labels(df, labels, overwrite=True),
            destination=destination,
            trace=trace,
            n_updated=col("line_id").isNotNull(),
        )
    return replace(result, counts=result.counts | counts)


def load_valid_script_labels(
    script: DataFrame, destination: str
) -> tuple[DataFrame, dict[str, int]]:
    """Return ``effective_script_labels`` and the count of malformed lines, which go to ``destination/quarantine``."""
    quarantine = Snapshots(script.sparkSession, destination) / "quarantine"
    quarantine_metrics = ObservedMetrics(n_malformed=lit(1))
    labels, path = run_concurrently(
        script.sparkSession,
        lambda: materialize(effective_script_labels(script), "script-labels"),
        lambda: quarantine.publish(quarantine_metrics.watch(malformed_lines(script))),
    )
    quarantine.report(path, quarantine_metrics.totals())
    return labels, quarantine_metrics.totals()
