"""Jobs that restore labels from a working copy to the original log."""

import hashlib
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from routemark.operators.digests import table_digest
from routemark.operators.export import (
    KEYS_PER_STATEMENT,
    label_delta,
    update_statements,
)
from routemark.operators.labelling import classify
from routemark.operators.matching import Catalog
from routemark.plans.cloning import CLONED_TABLES, clone_tables
from routemark.plans.relabel import (
    RelabelResult,
    relabel,
    replay_script,
    load_valid_script_labels,
)
from routemark.schemas import EVENTS, LABEL_COLUMNS
from routemark.session import materialize, release, scratch_space, session_settings
from routemark.sources.scripts import read_exported_script, write_script
from routemark.sources.snapshots import Snapshots

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportResult:
    """Result of an export job: the script's directory and, if requested, a DataFrame describing its content."""

    path: str
    content: DataFrame | None


def export_labels(
    events: DataFrame,
    destination: str,
    size: int = KEYS_PER_STATEMENT,
    with_content: bool = True,
) -> ExportResult:
    """Publish all stored labels as a script, replacing any earlier one. ``content`` holds the statements."""
    output = Snapshots(events.sparkSession, destination)
    with scratch_space(output.spark) as retain:
        statements = update_statements(events, size)
        if not with_content:
            # Statements are far larger than their shuffled keys, so AQE coalescing would create oversized partitions.
            with session_settings(
                output.spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
            ):
                return ExportResult(write_script(statements, output), None)
        # Unlike a materialized table, the cache preserves the script's statement order.
        statements.persist()
        try:
            return ExportResult(
                write_script(statements, output), retain(statements, "statements")
            )
        finally:
            statements.unpersist()


def merge_scripts(
    script: DataFrame, destination: str, size: int = KEYS_PER_STATEMENT
) -> ExportResult:
    """Compact ``(line_id, line)`` rows and publish one script that sets each key once, to its last assigned label.

    Its statements are equivalent to the input and can run in any order. Malformed lines go to ``destination/quarantine``.
    """
    labels, _ = load_valid_script_labels(script, destination)
    try:
        return export_labels(labels, destination, size)
    finally:
        release(labels)


def export_label_delta(
    events: DataFrame,
    origin: DataFrame,
    destination: str,
    size: int = KEYS_PER_STATEMENT,
) -> ExportResult:
    """Publish a script of only the labels that would change ``origin``. ``content`` holds their ``label_delta``."""
    delta = materialize(label_delta(events, origin), "delta")
    return ExportResult(export_labels(delta, destination, size).path, delta)


def clone_classify_restore(
    events: DataFrame,
    rules: DataFrame,
    origin: DataFrame,
    destination: str,
    trace: bool = False,
) -> RelabelResult:
    """Copy the log, classify the copy, export its labels and replay that script on ``origin``.

    The restored log becomes the next snapshot under ``destination``. Intermediate stages publish under
    ``destination/stages``, and a restart skips completed stages unless the log's labels or the rules have changed.
    """
    spark = events.sparkSession
    output = Snapshots(spark, destination)
    catalog = Catalog(rules)
    input_digest = hashlib.sha256(
        (catalog.digest() + table_digest(events.select(*LABEL_COLUMNS))).encode()
    ).hexdigest()
    stages = output / "stages" / f"run-{output.next_version()}-{input_digest[:32]}"

    def should_run(*stage_names: str) -> bool:
        is_finished = all((stages / name).versions() for name in stage_names)
        log.info(
            "%s %s", "keeping" if is_finished else "writing", " and ".join(stage_names)
        )
        return not is_finished

    if should_run(*CLONED_TABLES):
        clone_tables(events, rules, stages.folder)
    if should_run("classified"):
        relabel(
            (stages / "audit_events").read(EVENTS),
            classify,
            catalog,
            destination=(stages / "classified").folder,
        )
    with scratch_space(spark):
        if should_run("script"):
            # The replay reads the exported files, so the content DataFrame isn't needed.
            export_labels(
                (stages / "classified").read(EVENTS),
                (stages / "script").folder,
                KEYS_PER_STATEMENT,
                False,
            )
        return replay_script(
            origin,
            read_exported_script(spark, (stages / "script").current()),
            destination,
            trace,
        )
