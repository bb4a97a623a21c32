"""Streaming tests that deliver shuffled input in batches, restart the query for each, and force a batch replay.

The final stored output must match the reference SQL query over the full input.
"""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, inline
from pyspark.sql.types import StructType

from routemark.errors import ForeignCheckpointError
from routemark.functions.statements import extract_statement_keys
from routemark.operators.matching import MAX_BROADCAST_RULES, Catalog
from routemark.queries import streams
from routemark.schemas import FEED, KEY
from routemark.session import materialize, release
from routemark.sources.scripts import read_exported_script
from routemark.sources.snapshots import Snapshots
from routemark.sources.text import stream_lines
from routemark.streaming import export, ingest, monitors
from routemark.streaming.sinks import KeyedTable, RunningTotals, Target
from tests import awkward
from tests.awkward import dump_line
from tests.helpers import (
    make_arrow_table,
    assert_same_table,
    row_multiset,
    event,
    make_events_df,
    make_rule,
    make_rules_df,
    run_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.TABLES)


@pytest.fixture(scope="module")
def rules(spark):
    return Catalog(make_rules_df(spark, awkward.RULES))


@pytest.fixture(
    scope="module", params=["long and repeated rules", "too many rules to ship"]
)
def large_rules(request, spark):
    """Return a catalog with 20 copies of each base rule, padded with rules that match no events."""
    n_padding_rules = (
        MAX_BROADCAST_RULES if request.param == "too many rules to ship" else 0
    )
    padding_rules = [
        make_rule("idle", "get", f"^/idle/{suffix}")
        for suffix in ["x" * 5000, *range(n_padding_rules)]
    ]
    return Catalog(
        materialize(make_rules_df(spark, awkward.RULES * 20 + padding_rules), "rules")
    )


@pytest.fixture
def target(tmp_path, destination):
    return Target(destination, str(tmp_path / "checkpoint"))


def delete_last_commit(target):
    """Delete the latest checkpoint commit to simulate a crash between a batch's writes and its commit."""
    commits_dir = Path(target.checkpoint, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}*"),
    ]:
        path.unlink()


@pytest.fixture
def deliver(spark, tmp_path, target):
    def deliver_in_batches(start_query):
        deliveries = random.Random(0).sample(awkward.FEED, len(awkward.FEED))
        feed_dir = tmp_path / "feed"
        feed_dir.mkdir()
        for batch_index in range(3):
            pq.write_table(
                make_arrow_table(deliveries[batch_index::3], FEED),
                feed_dir / f"{batch_index}.parquet",
            )
            start_query(
                spark.readStream.schema(FEED).parquet(str(feed_dir))
            ).awaitTermination()
            if batch_index == 1:
                delete_last_commit(target)

    return deliver_in_batches


def test_labelling(spark, deliver, rules, target, data_dir):
    deliver(lambda feed_df: ingest.start_labelling(feed_df, rules, target))
    stored_df = ingest.read_labelled(spark, target.destination)
    expected = run_sql(streams.CLASSIFY_STREAM_SQL, data_dir)
    assert_same_table(stored_df.select(*expected.column_names), expected)
    assert row_multiset(stored_df.drop("op_id")) == row_multiset(
        make_arrow_table(awkward.FEED, FEED).drop_columns("op_id")
    )


def test_log_upserts(spark, deliver, rules, target, data_dir):
    deliver(lambda feed_df: ingest.start_log_upserts(feed_df, rules, target))
    expected = run_sql(streams.STREAM_UPSERT_LOG_SQL, data_dir)
    assert_same_table(
        ingest.read_log(spark, target.destination).select(*expected.column_names),
        expected,
    )
    quarantine_df = (Snapshots(spark, target.destination) / "quarantine").read_all(
        ingest.REJECTED_DELIVERIES
    )
    assert sorted(row_multiset(quarantine_df.select("reason")).values()) == [1] * 15


def test_label_progress(spark, deliver, large_rules, target, data_dir):
    deliver(lambda feed_df: monitors.start_label_progress(feed_df, large_rules, target))
    expected = run_sql(streams.STREAM_LABEL_PROGRESS_SQL, data_dir)
    assert_same_table(monitors.read_label_progress(spark, target.destination), expected)
    assert "RocksDB" in Path(target.checkpoint, "offsets", "0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_hourly_hits(spark, deliver, large_rules, target, data_dir):
    deliver(lambda feed_df: monitors.start_hourly_hits(feed_df, large_rules, target))
    expected = run_sql(streams.STREAM_HOURLY_OPERATION_HITS_SQL, data_dir)
    assert_same_table(monitors.read_hourly_hits(spark, target.destination), expected)


def test_request_completion(spark, deliver, target, data_dir):
    deliver(lambda feed_df: monitors.start_request_completion(feed_df, target))
    expected = run_sql(streams.STREAM_REQUEST_COMPLETION_SQL, data_dir)
    assert_same_table(monitors.read_requests(spark, target.destination), expected)


def test_each_unmatched_key_raises_one_alert(
    spark, deliver, large_rules, target, data_dir
):
    deliver(
        lambda feed_df: monitors.start_unmatched_alerts(feed_df, large_rules, target)
    )
    expected = run_sql(streams.STREAM_UNMATCHED_ALERTS_SQL, data_dir)
    assert_same_table(monitors.read_unmatched(spark, target.destination), expected)
    assert row_multiset(
        monitors.read_alerts(spark, target.destination).select(*KEY)
    ) == row_multiset(expected.select(KEY))


def test_each_new_label_is_exported_once(spark, deliver, rules, target, data_dir):
    stored_df = make_events_df(spark, awkward.EVENTS)
    deliver(
        lambda feed_df: export.start_label_export(feed_df, rules, stored_df, target)
    )
    expected = run_sql(streams.STREAM_EXPORT_NEW_LABELS_SQL, data_dir)
    assert_same_table(export.read_exported(spark, target.destination), expected)
    script_df = read_exported_script(spark, f"{target.destination}/script/*")
    assert row_multiset(
        script_df.select(inline(extract_statement_keys(col("line"))))
    ) == row_multiset(expected.select(KEY))


def test_export_reads_stored_log_only_at_startup(
    spark, tmp_path, rules, target, data_dir
):
    stored_df = materialize(make_events_df(spark, awkward.EVENTS), "log")
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    long_running_target = Target(target.destination, target.checkpoint, "0 seconds")
    query = export.start_label_export(
        spark.readStream.schema(FEED).parquet(str(feed_dir)),
        rules,
        stored_df,
        long_running_target,
    )
    release(stored_df)
    try:
        for batch_index in range(2):
            pq.write_table(
                make_arrow_table(awkward.FEED[batch_index::2], FEED),
                feed_dir / ".landing",
            )
            (feed_dir / ".landing").rename(feed_dir / f"{batch_index}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    expected = run_sql(streams.STREAM_EXPORT_NEW_LABELS_SQL, data_dir)
    assert_same_table(export.read_exported(spark, target.destination), expected)


def test_destination_rejects_mismatched_checkpoint(
    spark, tmp_path, rules, target, data_dir
):
    feed_df = spark.readStream.schema(FEED).parquet(
        f"{data_dir}/{{audit_feed.parquet}}"
    )
    other_target = Target(str(tmp_path / "other"), str(tmp_path / "other-checkpoint"))
    for stream_target in (target, other_target):
        ingest.start_labelling(feed_df, rules, stream_target).awaitTermination()
    for checkpoint in (other_target.checkpoint, str(tmp_path / "new-checkpoint")):
        with pytest.raises(ForeignCheckpointError):
            ingest.start_labelling(
                feed_df, rules, Target(target.destination, checkpoint)
            )


def test_dump_files_are_ingested_incrementally(spark, tmp_path, target):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    pending_line = dump_line(event(1, "get", "/a", stage_ts=awkward.START))
    labelled_line = dump_line(event(2, "get", "/a", ""))
    for filename, lines in {
        "a.tsv": [pending_line, pending_line, labelled_line, "cut"],
        "b.tsv": ["", "cut"],
    }.items():
        (landing_dir / filename).write_text("\n".join(lines) + "\n")
        ingest.start_dump_ingest(
            stream_lines(spark, str(landing_dir)), target
        ).awaitTermination()
        delete_last_commit(target)
    totals_df = ingest.read_ingest_totals(spark, target.destination)
    assert set(row_multiset(totals_df)) == {
        ("a.tsv", 3, 1, 2, awkward.START),
        ("b.tsv", 0, 2, 0, None),
    }


def test_keyed_table_reads_only_latest_compaction_and_later_batches(spark, destination):
    schema = StructType.fromDDL("name string, size long")
    table = KeyedTable(Snapshots(spark, destination), schema, ["name"], compact_every=2)
    assert table.read().collect() == []
    for batch_id, rows in enumerate(
        [[("a", 9), (None, 9), ("b", 9)], [("a", 1)], [(None, 2), ("c", 2)]]
    ):
        table.upsert(spark.createDataFrame(rows, schema), batch_id)
    assert dict(table.read().collect()) == {"a": 1, "b": 9, "c": 2, None: 2}
    assert all(
        "merged/v0000000001" in path or "changes/v0000000002" in path
        for path in table.read().inputFiles()
    )


def test_small_batches_do_not_rewrite_a_large_table(spark, destination):
    schema = StructType.fromDDL("name string, size long")
    table = RunningTotals(
        Snapshots(spark, destination), schema, ["name"], compact_every=3
    )
    table.upsert(
        spark.range(30_000).select(
            col("id").cast("string").alias("name"), col("id").alias("size")
        ),
        0,
    )
    for batch_id in [*range(1, 6), *range(5, 13)]:
        table.upsert(
            spark.sql("VALUES ('7', 1L), (NULL, 2L) AS batch (name, size)"), batch_id
        )
    assert list((table.snapshots / "merged").versions()) == [2]
    totals = dict(table.read().collect())
    assert (len(totals), totals["7"], totals["8"], totals[None]) == (30_001, 19, 8, 24)
    assert len({Path(path).parent for path in table.read().inputFiles()}) <= 4
