import json
import logging
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from routemark.errors import InvalidPatternError
from routemark.operators.labelling import reset_labels
from routemark.operators.matching import Catalog
from routemark.plans import restore
from routemark.plans.backfill import backfill_until_done
from routemark.plans.loading import merge_feed_into_log
from routemark.plans.relabel import relabel
from routemark.schemas import EVENT_COLUMNS, FEED
from routemark.session import materialize, new_scratch_folder, scratch_space
from routemark.sources.snapshots import Snapshots
from tests import awkward, samples
from tests.helpers import (
    row_multiset,
    make_events_df,
    make_df,
    labels,
    make_rule,
    make_rules_df,
    session_setting,
)


class SimulatedCrash(Exception):
    """Raised to simulate a crash partway through a job."""


def stop(*_):
    raise SimulatedCrash


def test_failed_write_keeps_previous_snapshot_current(spark, log, destination):
    snapshots = Snapshots(spark, destination)
    snapshots.publish(log)
    with pytest.raises(Exception, match="disk on fire"):
        failing_label = when(
            col("verb") == "patch", raise_error("disk on fire")
        ).otherwise("x")
        snapshots.publish(snapshots.read().withColumn("op_id", failing_label))
    Path(destination, "v0000000002-unfinished").mkdir()
    assert row_multiset(snapshots.read()) == row_multiset(log)

    assert (
        relabel(snapshots.read(), reset_labels, destination=destination).counts[
            "n_cleared"
        ]
        == 2
    )
    assert (
        relabel(snapshots.read(), reset_labels, destination=destination).counts[
            "n_cleared"
        ]
        == 0
    )
    assert list(snapshots.versions()) == [1, 2, 3]
    assert row_multiset(snapshots.read(version=1)) == row_multiset(log)


def test_empty_destination_has_no_current_snapshot(spark, destination):
    with pytest.raises(FileNotFoundError):
        Snapshots(spark, destination).current()


def test_intermediate_tables_are_written_to_checkpoint_dir(spark, log):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_folder(spark, "x").startswith(checkpoint_dir)
    assert all(checkpoint_dir in path for path in materialize(log, "x").inputFiles())


def test_retained_table_exists_until_outer_scratch_space_exits(spark, log):
    with scratch_space(spark):
        with scratch_space(spark) as retain:
            retained = retain(materialize(log, "step"), "result")
        assert retained.count() == 19
        folder = Path(retained.inputFiles()[0].removeprefix("file://")).parent
        assert folder.exists()
    assert not folder.exists()


@pytest.mark.parametrize(
    ("batch_size", "n_updated"), [(5, [6, 5, 1, 0]), (100, [12, 0])]
)
def test_backfill_result_is_independent_of_batch_size(
    log, catalog, destination, batch_size, n_updated
):
    reports = []
    with session_setting(
        log.sparkSession, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        result = backfill_until_done(
            log, catalog, destination, batch_size, progress=False, report=reports.append
        )
    assert [report["n_updated"] for report in reports] == n_updated
    assert labels(result.events) == samples.expected_labels("by_key")


def test_interrupted_backfill_resumes_after_last_completed_batch(
    spark, log, catalog, destination
):
    def crash_after_first_batch(report):
        if "n_updated" in report:
            raise SimulatedCrash
        assert report == {"batch": 1, "found": 2, "not_found": 16}

    with pytest.raises(SimulatedCrash):
        backfill_until_done(
            log, catalog, destination, 5, report=crash_after_first_batch
        )
    assert not Snapshots(spark, destination).versions()

    reports = []
    result = backfill_until_done(log, catalog, destination, 6, report=reports.append)
    assert reports == [
        {"batch": 2, "found": 7, "not_found": 11},
        {"batch": 2, "n_updated": 6},
        {"batch": 3, "found": 12, "not_found": 5},
        {"batch": 3, "n_updated": 0},
    ]
    assert labels(result.events) == samples.expected_labels("by_key")


def test_backfill_restarts_from_scratch_when_catalog_changes(
    spark, log, catalog, destination
):
    with pytest.raises(SimulatedCrash):
        backfill_until_done(
            log,
            Catalog(make_rules_df(spark, [make_rule("wrong", "get", "/")])),
            destination,
            5,
            False,
            stop,
        )
    reports = []
    result = backfill_until_done(
        log, catalog, destination, 100, progress=False, report=reports.append
    )
    assert reports == [{"batch": 1, "n_updated": 12}, {"batch": 2, "n_updated": 0}]
    assert labels(result.events) == samples.expected_labels("by_key")


@pytest.mark.parametrize("changed", ["nothing", "log", "rules"])
def test_restarted_runbook_reuses_stages_only_for_unchanged_inputs(
    log, catalog, destination, monkeypatch, changed
):
    first_run_inputs = {"log": log, "rules": catalog.rules}
    first_run_inputs = [
        table.limit(3) if name == changed else table
        for name, table in first_run_inputs.items()
    ]
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(restore, "export_labels", stop)
        restore.clone_classify_restore(*first_run_inputs, log, destination)
    result = restore.clone_classify_restore(log, catalog.rules, log, destination)
    assert labels(result.events) == samples.expected_labels("classify")
    for stage in ("audit_events", "classified"):
        assert len(list(Path(destination).glob(f"stages/*/{stage}/v*"))) == (
            1 if changed == "nothing" else 2
        )


def test_runbook_rejects_invalid_pattern_before_writing(spark, log, destination):
    with pytest.raises(InvalidPatternError):
        restore.clone_classify_restore(
            log, make_rules_df(spark, [make_rule("bad", "get", "(a")]), log, destination
        )
    assert not Path(destination).exists()


def test_feed_merge_is_idempotent(spark, destination):
    feed = make_df(spark, awkward.FEED, FEED)
    snapshots = Snapshots(spark, destination)
    first_merge = merge_feed_into_log(
        make_events_df(spark, awkward.EVENTS), feed, destination
    )
    merge_feed_into_log(snapshots.read(), feed, destination)
    assert snapshots.read().columns == EVENT_COLUMNS
    assert row_multiset(snapshots.read(version=2)) == row_multiset(
        snapshots.read(version=1)
    )
    assert first_merge.counts["n_rejected"] == 15
    assert (
        first_merge.quarantine.filter(col("verb").isNull()).first().reason
        == "null in verb"
    )
