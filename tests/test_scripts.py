"""Tests for exporting and replaying update scripts. The adversarial values and malformed lines are synthetic."""

from pathlib import Path

import duckdb
import pytest

from routemark.operators.export import update_statements
from routemark.operators.labelling import replay_labels
from routemark.plans.relabel import replay_script, load_valid_script_labels
from routemark.plans.restore import (
    clone_classify_restore,
    export_label_delta,
    export_labels,
    merge_scripts,
)
from routemark.schemas import EVENTS, SCRIPT_LINES
from routemark.sources.scripts import read_exported_script, read_script
from tests import awkward
from tests.awkward import statement
from tests.helpers import (
    make_arrow_table,
    event,
    make_events_df,
    make_df,
    labels,
    session_setting,
    read_folder_text,
    work_done,
)


def run_in_duckdb(script, rows):
    with duckdb.connect() as connection:
        connection.from_arrow(make_arrow_table(rows, EVENTS)).create("audit_events")
        connection.execute(script)
        updated_rows = connection.sql(
            "SELECT audit_id, stage, op_id FROM audit_events"
        ).fetchall()
        return {(audit_id, stage): op_id for audit_id, stage, op_id in updated_rows}


@pytest.fixture(scope="module")
def copies(spark):
    return make_events_df(spark, awkward.EVENTS), make_events_df(spark, awkward.ORIGIN)


def test_update_statements_batch_at_most_1000_keys(spark):
    key_counts = {"a": 999, "b": 1000, "c": 1001, "d": 2000}
    rows = [
        event(i, "get", f"/{i}", label)
        for label, n_keys in key_counts.items()
        for i in range(n_keys)
    ]
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        actual = update_statements(make_events_df(spark, rows)).collect()
    expected = []
    for label, n_keys in key_counts.items():
        keys = sorted((f"/{i}", "get") for i in range(n_keys))
        chunks = [keys[start : start + 1000] for start in range(0, n_keys, 1000)]
        expected += [
            (label, chunk_id, len(chunk), statement(label, chunk))
            for chunk_id, chunk in enumerate(chunks)
        ]
    assert [row.n_keys for row in actual] == [999, 1000, 1000, 1, 1000, 1000]
    assert actual == expected


def test_exported_script_in_duckdb_matches_spark_replay(spark, copies, destination):
    events_df, origin_df = copies
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        exported = export_labels(events_df, f"{destination}/script", size=3)
    script = read_folder_text(exported.path)
    expected = labels(replay_labels(origin_df, events_df))
    assert script == "".join(
        f"{row.statement}\n" for row in sorted(exported.content.collect())
    )
    assert run_in_duckdb(script, awkward.ORIGIN) == expected
    replayed = replay_script(
        origin_df, read_exported_script(spark, exported.path), destination
    )
    assert labels(replayed.events) == expected
    assert replayed.counts["n_malformed"] == 0


def test_delta_script_is_equivalent_to_full_replay(copies, destination):
    events_df, origin_df = copies
    script = read_folder_text(
        export_label_delta(events_df, origin_df, destination).path
    )
    assert run_in_duckdb(script, awkward.ORIGIN) == labels(
        replay_labels(origin_df, events_df)
    )


def test_replays_files_in_order_and_quarantines_malformed_lines(
    spark, tmp_path, destination
):
    long_uri = "/o'brien" * 20_000
    script_dir = tmp_path / "scripts"
    unmatched_keys = [(f"/other/{i}", "get") for i in range(5000)]
    truncated_statement = statement("cut", [("/a", "get")])[:-5]
    script_dir.mkdir()
    first_statement = statement(
        "z", [("/a", "get"), *unmatched_keys, (long_uri, "get")]
    )
    (script_dir / "1.sql").write_text(
        "\n".join([first_statement, "", "-- note", truncated_statement])
    )
    (script_dir / "2.sql").write_text(statement("later", [("/a", "get")]))
    events_df = make_events_df(
        spark,
        [
            event(1, "get", "/a", "old"),
            event(2, "get", long_uri),
            event(3, "list", "/a"),
        ],
    )
    result = replay_script(
        events_df, read_script(spark, str(script_dir)), destination, trace=True
    )
    lineage_df = result.snapshot.orderBy("audit_id").select("op_id", "line_id")
    assert lineage_df.collect() == [("later", 5), ("z", 1), (None, None)]
    assert (result.counts["n_updated"], result.counts["n_malformed"]) == (2, 1)
    assert spark.read.parquet(f"{destination}/quarantine/*").collect() == [
        (4, truncated_statement)
    ]


def test_reassembles_multiline_statements_across_file_splits(spark, tmp_path):
    statements = [
        statement("a", [(f"/{i}" + "\nit's\n" * (i % 7) ** 3, "get")])
        for i in range(60)
    ]
    for filename in ("1.sql", "2.sql"):
        (tmp_path / filename).write_text("\n".join(statements) + "\n")
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "1200"):
        lines_df = read_exported_script(spark, str(tmp_path))
    assert [row.line for row in sorted(lines_df.collect())] == statements * 2


@pytest.mark.parametrize("split_bytes", ["4", "1200"])
def test_reader_ends_unclosed_quote_at_eof_and_preserves_blank_and_duplicate_lines(
    spark, tmp_path, split_bytes
):
    (tmp_path / "0.sql").write_text("")
    assert read_exported_script(spark, str(tmp_path)).collect() == []
    (tmp_path / "1.sql").write_text("same\nsame\n\n'a\n\nb''\nc'\n'open\nrest")
    (tmp_path / "2.sql").write_text("next\n")
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", split_bytes):
        actual = sorted(read_exported_script(spark, str(tmp_path)).collect())
    assert actual == [
        (1, "same"),
        (2, "same"),
        (3, ""),
        (4, "'a\n\nb''\nc'"),
        (8, "'open\nrest"),
        (10, "next"),
    ]


def test_exported_script_is_reassembled_once_for_labels_and_quarantine(
    spark, tmp_path, destination
):
    (tmp_path / "1.sql").write_text(
        "\n".join(statement("a", [(f"/{i}\n", "get")]) for i in range(20))
    )
    with work_done(spark) as metrics:
        labels_df, counts = load_valid_script_labels(
            read_exported_script(spark, str(tmp_path / "1.sql")), destination
        )
    assert (labels_df.count(), counts["n_malformed"]) == (20, 0)
    assert 3 <= metrics["scans"] <= 6


def test_clone_classify_restore_writes_full_script_in_order_without_caching(
    copies, catalog, destination, monkeypatch
):
    events_df, origin_df = copies
    with monkeypatch.context() as patch:
        patch.setattr(
            type(events_df), "persist", lambda *_: pytest.fail("a table was cached")
        )
        restored = clone_classify_restore(
            events_df, catalog.rules, origin_df, destination
        )
    classified_df = events_df.sparkSession.read.parquet(
        f"{destination}/stages/*/classified/v*"
    )
    [script_dir] = Path(destination).glob("stages/*/script/v*")
    assert (
        read_folder_text(script_dir)
        == read_folder_text(
            export_labels(classified_df, f"{destination}/exported").path
        )
        != ""
    )
    assert labels(restored.events) == labels(replay_labels(origin_df, classified_df))


def test_merged_script_is_equivalent_to_sources_regardless_of_statement_order(
    spark, copies, destination
):
    script_df = make_df(spark, awkward.TABLES["update_script"], SCRIPT_LINES)
    replayed = replay_script(copies[1], script_df, f"{destination}/replayed")
    merged = merge_scripts(script_df, destination, size=2)
    statements = [f"{row.statement}\n" for row in sorted(merged.content.collect())]
    assert read_folder_text(merged.path) == "".join(statements)
    assert run_in_duckdb("".join(statements[::-1]), awkward.ORIGIN) == labels(
        replayed.events
    )
    assert (
        spark.read.parquet(f"{destination}/quarantine/*").count()
        == replayed.counts["n_malformed"]
        > 0
    )
