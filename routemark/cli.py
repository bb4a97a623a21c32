"""Command-line interface: run ``python -m routemark COMMAND ...``, or pass the same arguments via ``spark-submit``.

Each command is a function below. Its positional parameters are loaded by the readers in ``INPUTS``, and its
keyword-only parameters map to the ``OPTIONS`` of the same name.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from routemark.errors import (
    ConstraintError,
    ForeignCheckpointError,
    InvalidPatternError,
)
from routemark.operators import backfill as backfills
from routemark.operators import labelling
from routemark.operators.matching import Catalog
from routemark.operators.spreading import spread_labels
from routemark.plans import cloning, loading, relabel, restore
from routemark.plans.backfill import backfill_until_done
from routemark.plans.classify import (
    classify_database,
    classify_dump,
    classify_log,
    classify_requests,
)
from routemark.queries.listing import all_queries
from routemark.schemas import EVENTS, FEED, LABEL_REQUESTS, RULES
from routemark.session import scratch_space, session_builder
from routemark.sources import scripts, text
from routemark.sources.database import Database
from routemark.sources.snapshots import Snapshots
from routemark.sources.tables import Tables, file_stream
from routemark.streaming import export, ingest, monitors
from routemark.streaming.sinks import Target


def _read_table(schema: StructType, spark: SparkSession, path: str) -> DataFrame:
    snapshots = Snapshots(spark, path)
    if not snapshots.versions() and cloning.has_cloned_dumps(snapshots):
        return cloning.read_cloned_dumps(snapshots, schema).drop("dump_file")
    return spark.read.schema(schema).parquet(
        snapshots.current() if snapshots.versions() else path
    )


_PARQUET_HELP = "a Parquet table, or the destination of an earlier job"

INPUTS = {
    "log": (partial(_read_table, EVENTS), f"the audit log: {_PARQUET_HELP}"),
    "origin": (partial(_read_table, EVENTS), f"the original log: {_PARQUET_HELP}"),
    "rules": (partial(_read_table, RULES), f"the rule catalog: {_PARQUET_HELP}"),
    "catalog": (
        lambda spark, path: Catalog(_read_table(RULES, spark, path)),
        f"the rule catalog: {_PARQUET_HELP}",
    ),
    "requests": (
        partial(_read_table, LABEL_REQUESTS),
        "a Parquet table with the audit_id of each chosen request",
    ),
    "deliveries": (partial(_read_table, FEED), "a Parquet table of delivered events"),
    "feed": (
        lambda spark, path: file_stream(spark).schema(FEED).parquet(path),
        "a folder where deliveries land",
    ),
    "dump": (text.read_lines, "a dump file, or a folder of them"),
    "log_dumps": (text.read_numbered_lines, "a folder of log dumps"),
    "catalog_dumps": (text.read_numbered_lines, "a folder of catalog dumps"),
    "landing": (text.stream_lines, "a folder where log dumps land"),
    "url": (Database, "a JDBC URL"),
    "data_dir": (Tables, "a folder with the standard tables"),
    "output": (Snapshots, "the destination of an earlier job"),
    "script_files": (
        scripts.read_script,
        "a folder of update scripts, in the order of their names",
    ),
    "script": (None, "an update script, or a folder of them"),
    "audit_id": (None, "the id of one request"),
    "table": (None, "the log's table in the database"),
    "name": (None, "the name of the query or stream"),
    "destination": (None, "the folder that gets a new snapshot"),
    "checkpoint": (None, "the folder that records the stream's progress"),
}

OPTIONS = {
    "pending_only": {"action": "store_true", "help": "never change a stored label"},
    "histogram": {
        "action": "store_true",
        "help": "report how many URIs match how many patterns",
    },
    "verbose": {
        "action": "store_true",
        "help": "also list unmatched calls, method misses and outranked rules",
    },
    "report_to": {
        "help": "the folder that gets the findings and the histogram; else they are only counted"
    },
    "by_key": {
        "action": "store_true",
        "help": "show a batch of keys, and not one of requests",
    },
    "batch_size": {"type": int, "help": "the size of a batch"},
    "no_progress": {
        "action": "store_true",
        "help": "don't report key counts before each batch",
    },
    "exported": {
        "action": "store_true",
        "help": "the script is an undamaged export, whose values may span lines",
    },
    "log_source": {"help": "the log's table, or '(select ...) name'"},
    "rules_source": {"help": "the catalog's table, or '(select ...) name'"},
    "interval": {
        "help": "keep running, with a batch per interval such as '1 minute'; else stop when caught up"
    },
    "write_to": {
        "help": "write the result as a snapshot in this folder, and don't print its first rows"
    },
}

STREAM_RESULT_READERS = {
    "stream-labels": ingest.read_labelled,
    "stream-log": ingest.read_log,
    "stream-dumps": ingest.read_ingest_totals,
    "stream-progress": monitors.read_label_progress,
    "stream-hits": monitors.read_hourly_hits,
    "stream-alerts": monitors.read_unmatched,
    "stream-requests": monitors.read_requests,
    "stream-export": export.read_exported,
}

_USER_ERRORS = (
    AnalysisException,
    ConstraintError,
    ForeignCheckpointError,
    InvalidPatternError,
    FileNotFoundError,
)

COMMANDS: dict[str, Callable] = {}


def _command(function: Callable) -> Callable:
    COMMANDS[function.__name__.strip("_").replace("_", "-")] = function
    return function


@_command
def _classify(
    log, catalog, destination, *, pending_only=False, histogram=False, verbose=False
):
    """Label the log using the longest matching pattern."""
    return classify_log(
        log, catalog, destination, not pending_only, histogram, verbose
    ).path


@_command
def _classify_dump(dump, catalog, destination, *, histogram=False, verbose=False):
    """Label the events in dump files and write the result as a new dump."""
    return classify_dump(dump, catalog, destination, histogram, verbose)


@_command
def _classify_database(
    url,
    table,
    *,
    rules_source="api_operations",
    report_to=None,
    histogram=False,
    verbose=False,
):
    """Label a database log table in place."""
    return classify_database(
        url, table, Catalog(url.read_rules(rules_source)), report_to, histogram, verbose
    )


@_command
def _classify_request(log, catalog, audit_id, destination):
    """Label one request from stored labels, falling back to the rules."""
    request_df = log.sparkSession.createDataFrame([(audit_id,)], "audit_id string")
    return classify_requests(log, catalog, request_df, destination).path


@_command
def _classify_requests(log, catalog, requests, destination):
    """Label selected requests from stored labels, falling back to the rules."""
    return classify_requests(log, catalog, requests, destination).path


@_command
def _backfill(log, catalog, destination, *, batch_size=None, no_progress=False):
    """Backfill pending labels in batches of keys, resuming any interrupted run."""
    return backfill_until_done(
        log, catalog, destination, batch_size, not no_progress
    ).path


@_command
def _backfill_batch(
    log, catalog, destination, *, batch_size=backfills.DEFAULT_BATCH_SIZE
):
    """Backfill pending labels for one batch of keys."""
    return relabel.relabel(
        log, backfills.backfill_by_key, catalog, batch_size, destination=destination
    ).path


@_command
def _preview(log, catalog, *, batch_size=backfills.DEFAULT_BATCH_SIZE, by_key=False):
    """Print the labels of the next backfill batch without applying them (dry run)."""
    batch_df = (backfills.key_batch if by_key else backfills.request_batch)(
        log, catalog, batch_size
    )
    batch_df.orderBy(*batch_df.columns).show(batch_size, truncate=False)


@_command
def _backfill_requests(log, catalog, destination, *, batch_size=None):
    """Backfill labels by request, for all requests or a single batch."""
    return relabel.relabel(
        log, backfills.backfill_by_request, catalog, batch_size, destination=destination
    ).path


@_command
def _propagate(log, destination):
    """Copy stored labels to pending events with the same URI and verb."""
    return relabel.relabel(
        log, labelling.propagate_labels, destination=destination
    ).path


@_command
def _spread(log, destination):
    """Propagate stored labels transitively through shared requests and keys."""
    return relabel.relabel(log, spread_labels, destination=destination).path


@_command
def _reset(log, destination):
    """Clear all labels."""
    return relabel.relabel(log, labelling.reset_labels, destination=destination).path


@_command
def _change_catalog(log, catalog, destination):
    """Relabel the entire log using another catalog."""
    return relabel.migrate_to_catalog(log, catalog, destination).path


@_command
def _export(log, destination):
    """Export all labels as a SQL update script."""
    return restore.export_labels(log, destination).path


@_command
def _export_delta(log, origin, destination):
    """Export a script with only the labels that would change the original log."""
    return restore.export_label_delta(log, origin, destination).path


@_command
def _merge_scripts(script_files, destination):
    """Merge update scripts into one that updates each URI and verb once."""
    return restore.merge_scripts(script_files, destination).path


@_command
def _replay_script(origin, script, destination, *, exported=False):
    """Apply update scripts to a log."""
    reader = scripts.read_exported_script if exported else scripts.read_script
    return relabel.replay_script(
        origin, reader(origin.sparkSession, script), destination
    ).path


@_command
def _replay_labels(origin, log, destination):
    """Apply a working copy's labels to the original log, without a script."""
    return relabel.relabel(
        origin, labelling.replay_labels, log, destination=destination
    ).path


@_command
def _runbook(log, rules, origin, destination):
    """Clone, classify, export and restore. Completed stages are skipped on restart."""
    return restore.clone_classify_restore(log, rules, origin, destination).path


@_command
def _dump(log, rules, destination):
    """Dump the log and rule tables as tab-separated text."""
    return "\n".join(loading.dump_tables(log, rules, destination).values())


@_command
def _load_events(dump, destination):
    """Load valid events from log dumps and quarantine the remaining lines."""
    return loading.load_event_dump(dump, destination).path


@_command
def _load_catalog(dump, destination):
    """Load valid rules from catalog dumps and quarantine the remaining lines."""
    return loading.load_catalog_dump(dump, destination).path


@_command
def _clone_dumps(log_dumps, catalog_dumps, destination):
    """Create a working copy from dumps, all or nothing per file, and print the path of the validation results."""
    validation_df = cloning.clone_dumps(log_dumps, catalog_dumps, destination)
    logging.getLogger(__name__).info(
        "refused %d of %d files",
        validation_df.filter("n_bad > 0").count(),
        validation_df.count(),
    )
    return (Snapshots(validation_df.sparkSession, destination) / "verdicts").current()


@_command
def _clone_database(
    url, destination, *, log_source="audit_events", rules_source="api_operations"
):
    """Create a working copy from a database."""
    return cloning.clone_database(url, log_source, rules_source, destination)


@_command
def _merge_feed(log, deliveries, destination):
    """Upsert delivered events into the log."""
    return loading.merge_feed_into_log(log, deliveries, destination).path


@_command
def _stream_labels(feed, catalog, destination, checkpoint, *, interval=None):
    """Label feed events as they arrive."""
    ingest.start_labelling(
        feed, catalog, Target(destination, checkpoint, interval)
    ).awaitTermination()


@_command
def _stream_log(feed, catalog, destination, checkpoint, *, interval=None):
    """Upsert feed events into a labelled log as they arrive."""
    ingest.start_log_upserts(
        feed, catalog, Target(destination, checkpoint, interval)
    ).awaitTermination()


@_command
def _stream_dumps(landing, destination, checkpoint, *, interval=None):
    """Ingest log dumps as they arrive."""
    ingest.start_dump_ingest(
        landing, Target(destination, checkpoint, interval)
    ).awaitTermination()


@_command
def _stream_progress(feed, catalog, destination, checkpoint, *, interval=None):
    """Maintain counts of labelled and unlabelled keys per test run."""
    monitors.start_label_progress(
        feed, catalog, Target(destination, checkpoint, interval)
    ).awaitTermination()


@_command
def _stream_hits(feed, catalog, destination, checkpoint, *, interval=None):
    """Maintain hourly request counts per operation."""
    monitors.start_hourly_hits(
        feed, catalog, Target(destination, checkpoint, interval)
    ).awaitTermination()


@_command
def _stream_alerts(feed, catalog, destination, checkpoint, *, interval=None):
    """Raise an alert for each new call that matches no rule."""
    monitors.start_unmatched_alerts(
        feed, catalog, Target(destination, checkpoint, interval)
    ).awaitTermination()


@_command
def _stream_requests(feed, destination, checkpoint, *, interval=None):
    """Track the status of each request."""
    monitors.start_request_completion(
        feed, Target(destination, checkpoint, interval)
    ).awaitTermination()


@_command
def _stream_export(feed, catalog, log, destination, checkpoint, *, interval=None):
    """Export each newly learned label once."""
    export.start_label_export(
        feed, catalog, log, Target(destination, checkpoint, interval)
    ).awaitTermination()


@_command
def _stream_result(name, output, *, write_to=None):
    """Show the current output of a stream command."""
    if name not in STREAM_RESULT_READERS:
        sys.exit(f"routemark: the streams are {', '.join(STREAM_RESULT_READERS)}")
    return _publish_or_show(
        STREAM_RESULT_READERS[name](output.spark, output.folder), write_to
    )


@_command
def _query(name, data_dir, *, write_to=None):
    """Run a built-in report or job on a directory of the standard tables."""
    queries = all_queries()
    if name not in queries:
        sys.exit(
            f"routemark: no query is called {name}; the command 'queries' lists them"
        )
    return _publish_or_show(queries[name](data_dir.spark, data_dir.folder), write_to)


@_command
def _queries():
    """List the built-in queries."""
    return "\n".join(
        f"{name}: {query.__doc__}" for name, query in all_queries().items()
    )


@_command
def _current(output):
    """Print the path of a destination's current snapshot."""
    return output.current()


def _publish_or_show(df: DataFrame, output_dir: str | None) -> str | None:
    return (
        Snapshots(df.sparkSession, output_dir).publish(df)
        if output_dir
        else df.show(truncate=80)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "routemark", description="Label API audit logs with the operations they called."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for command, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            command, help=function.__doc__, description=function.__doc__
        )
        for name, parameter in inspect.signature(function).parameters.items():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    default=parameter.default,
                    **OPTIONS[name],
                )
            else:
                subparser.add_argument(name, help=INPUTS[name][1])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, logging reports to stderr and printing the result (usually a path) to stdout."""
    args = vars(_build_parser().parse_args(argv))
    command = COMMANDS[args.pop("command")]
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("routemark").setLevel(logging.INFO)
    readers = {
        name: reader for name, (reader, _) in INPUTS.items() if reader and name in args
    }
    spark = session_builder().getOrCreate() if readers else None
    try:
        with scratch_space(spark):
            result = command(
                **args
                | {name: reader(spark, args[name]) for name, reader in readers.items()}
            )
    except _USER_ERRORS as error:
        sys.exit(f"routemark: {error}")
    if result is not None:
        print(result)
