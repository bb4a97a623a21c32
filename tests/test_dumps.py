"""Tests for writing and loading dump files. The malformed lines are synthetic."""

import json
import random
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from routemark.functions.json_text import field_paths, is_json, status_code
from routemark.plans import loading
from routemark.schemas import DUMP_LINES, EVENTS, RULES
from routemark.sources import dumps, text
from routemark.sources.snapshots import Snapshots
from tests import awkward, samples
from tests.awkward import dump_line, make_dump_rows
from tests.helpers import (
    make_arrow_table,
    row_multiset,
    event,
    make_events_df,
    make_df,
    make_rule,
    make_rules_df,
    session_setting,
    read_folder_text,
)


def write_files(folder, files):
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(folder)


def create_dump_lines_df(spark, lines):
    return make_df(spark, make_dump_rows({"test.tsv": lines}), DUMP_LINES)


def test_dump_round_trip_is_lossless_across_time_zones(spark, destination):
    rng = random.Random(3)
    alphabet = "\\\\\\Nntb\t\n\r\b\f\v\"', é\U0001f600\x00\x85"
    random_strings = [
        "".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(400)
    ]
    events = make_events_df(spark, awkward.EVENTS)
    rules = make_rules_df(
        spark,
        [make_rule(value, value, "", description=value) for value in random_strings],
    )
    with session_setting(spark, "spark.sql.session.timeZone", "America/New_York"):
        folders = loading.dump_tables(events, rules, destination)
    assert row_multiset(
        dumps.decode_or_fail(text.read_lines(spark, folders["audit_events"]), EVENTS)
    ) == row_multiset(events)
    assert row_multiset(
        dumps.decode_or_fail(text.read_lines(spark, folders["api_operations"]), RULES)
    ) == row_multiset(rules)


def test_new_dump_replaces_previous_dump(spark, log, destination):
    snapshots = Snapshots(spark, destination)
    dumps.write_dump(log, EVENTS, snapshots)
    dumps.write_dump(log.filter("op_id = 'manual'"), EVENTS, snapshots)
    assert read_folder_text(snapshots.current()) == dump_line(samples.EVENTS[13]) + "\n"


VALIDATION_CASES = [
    ("stage_ts", "2019-07-01 12:00:00.123456+00", None),
    ("stage_ts", "2024-02-29 23:59:59-03:30", None),
    ("stage_ts", "0001-01-01 00:00:00+00", None),
    ("stage_ts", "2023-02-29 10:00:00+00", "bad_timestamp"),
    ("stage_ts", "2024-01-01 24:00:00+00", "bad_timestamp"),
    ("stage_ts", "2024-01-01 10:00:60+00", "bad_timestamp"),
    ("stage_ts", "2024-01-01 10:00:00+05:60", "bad_timestamp"),
    ("stage_ts", "2024-01-01 10:00:00", "bad_timestamp"),
    ("stage_ts", "2024-01-01T10:00:00+00", "bad_timestamp"),
    ("stage_ts", "2024-01-01 10:00:00.1234567+00", "bad_timestamp"),
    ("stage_ts", "2024-01-01 10:00:00+00\n", "bad_timestamp"),
    ("stage_ts", "", "bad_timestamp"),
    ("audit_id", "ABCDEF00-0000-4000-8000-00000000000f", None),
    ("audit_id", "abcdef0000004000800000000000000f", "bad_uuid"),
    ("audit_id", "abcdef00-0000-4000-8000-00000000000f\n", "bad_uuid"),
    ("audit_id", None, "null_value"),
    ("requestmeta", '{"a":\t1,\n"a": 2}', None),
    ("requestmeta", '"raw\ttab"', "bad_json"),
    ("requestmeta", None, "null_value"),
    ("verb", "\\N", None),
]


def test_line_errors_reports_each_invalid_value(spark):
    lines = [
        dump_line(event(1, "get", "/x") | {column: value})
        for column, value, _ in VALIDATION_CASES
    ]
    errors = dumps.line_errors(create_dump_lines_df(spark, lines), EVENTS).select(
        "line_id", "column_name", "fault"
    )
    expected = [
        (line_id, column, error)
        for line_id, (column, _, error) in enumerate(VALIDATION_CASES, 1)
        if error
    ]
    assert sorted(errors.collect()) == expected


def test_only_known_escapes_are_accepted(spark):
    fields = {
        r"\\": True,
        r"\\\n": True,
        r"\\x": True,
        "\\": False,
        r"\\\x": False,
        r"a\N": False,
        r"\101": False,
    }
    decoded = dumps.decode_lines(
        create_dump_lines_df(spark, [field + "\t" * 8 for field in fields]), RULES
    )
    assert {row.line.rstrip("\t"): row.reason for row in decoded.collect()} == {
        field: None if is_valid else "id: bad_escape"
        for field, is_valid in fields.items()
    }


def test_timestamp_with_offset_decodes_to_same_utc_instant(spark):
    line = dump_line(event(1, "get", "/x", request_ts="2019-07-01 12:00:00.5+05:30"))
    loaded = dumps.decode_or_fail(create_dump_lines_df(spark, [line]), EVENTS).select(
        "request_ts"
    )
    assert list(row_multiset(loaded)) == [
        (datetime(2019, 7, 1, 6, 30, 0, 500_000, UTC),)
    ]


def test_strict_decode_raises_on_malformed_line(spark):
    with pytest.raises(Exception, match="invalid line in test.tsv"):
        dumps.decode_or_fail(
            create_dump_lines_df(spark, ["too\tshort"]), EVENTS
        ).collect()


def test_json_validation_matches_standard_library(spark):
    def is_valid_json(candidate):
        try:
            json.loads(candidate, parse_constant=int)
        except ValueError:
            return False
        return True

    rng = random.Random(7)
    tokens = [
        *"{}[],: \n\f\N{BYTE ORDER MARK}",
        '"a"',
        '"\\""',
        '"\\u00e9"',
        '"\\x"',
        "'a'",
        '"\'"',
    ]
    tokens += ["1", "01", "-", "1.", "2e3", "null", "NaN", "/**/"]
    documents = [
        '{"a": [1, -2.50e+3, {"b": null}], "a": "x\\n"}',
        '{"code": 200, "ok": true}',
        "[[], {}]",
    ]
    documents += ['{"code": 404, "reason": "gone"}', '"' + "long " * 20_000 + '"']
    candidates = {
        "".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(6000)
    } | set(documents)
    for document in rng.choices(documents[:-1], k=6000):
        pos = rng.randrange(len(document) + 1)
        candidates.add(
            document[:pos]
            + rng.choice(["", *tokens])
            + document[pos + rng.randrange(3) :]
        )
    # Exceed the nesting limit of Spark's parser to exercise the fallback scanner.
    nested = {
        "[" * 1001 + candidate + "]" * 1001: f"{'[' * 9}{candidate}{']' * 9}"
        for candidate in sorted(candidates)[::6]
    }
    candidates |= set(nested)
    validated = create_dump_lines_df(spark, list(candidates)).select(
        "line", is_json(col("line"))
    )
    assert dict(row_multiset(validated).keys()) == {
        doc: is_valid_json(nested.get(doc, doc)) for doc in candidates
    }


@pytest.mark.parametrize(
    ("value", "paths"),
    [
        ("[" * 1000 + "]" * 1000, []),
        ("[" * 20_000 + '{"deep": 1}' + "]" * 20_000, ["a.deep"]),
        (
            '{"b":' * 1000 + "1" + "}" * 1000,
            ["a" + ".b" * depth for depth in range(1, 1001)],
        ),
        ("[-" + "9" * 2000 + "]", []),
        (f'{{"{"n" * 55_000}": null}}', ["a." + "n" * 55_000]),
    ],
    ids=["1,000 arrays", "20,000 arrays", "1,000 objects", "long number", "long name"],
)
def test_json_parsing_has_no_depth_or_length_limits(spark, value, paths):
    valid = f'{{"a": {value}, "code": 500}}'
    invalid = f'{{"a": {value[:-1]}, "code": 500}}'
    lines = create_dump_lines_df(
        spark,
        [
            dump_line(event(1, "get", "/x", requestspec=payload))
            for payload in (valid, invalid)
        ],
    )
    decoded = dumps.decode_lines(lines, EVENTS).orderBy("line_id")
    actual = decoded.select(
        "requestspec",
        "reason",
        status_code(col("requestspec")),
        field_paths(col("requestspec")),
    )
    assert actual.collect() == [
        (valid, None, 500, ["a", *paths, "code"]),
        (invalid, "requestspec: bad_json", None, []),
    ]


def test_status_code_requires_top_level_integer_in_valid_json(spark):
    codes = {'{"code": 100}': 100, ' {"a": {"code": 200}, "code":599} ': 599}
    codes |= dict.fromkeys(
        [
            '{"code": 500} x',
            "{'code': 500}",
            '{"code": 099}',
            '{"code": 2e2}',
            '{"Code": 200}',
            "",
        ]
    )
    assert (
        dict(
            create_dump_lines_df(spark, list(codes))
            .select("line", status_code(col("line")))
            .collect()
        )
        == codes
    )


def test_field_paths_include_all_nested_fields(spark):
    cases = {
        '{"a": {"x": 1}, "a": {"y": null}}': ("a", "a.x", "a.y"),
        '[[{"a": [{"b": 1}, {"c": []}]}]]': ("a", "a.b", "a.c"),
        '{"": {"": 1}}': ("", "."),
        '{"b": 1, "\\u00e9": "x", "b": 2}': ("b", "é"),
        '{"a": NaN}': (),
        '{"a": 1} x': (),
        '"a"': (),
    }
    assert (
        dict(
            row_multiset(
                create_dump_lines_df(spark, list(cases)).select(
                    "line", field_paths(col("line"))
                )
            ).keys()
        )
        == cases
    )


@pytest.mark.parametrize("joins", ["broadcast", "shuffled"])
def test_every_event_line_is_loaded_deduplicated_or_quarantined(
    request, spark, tmp_path, destination, joins
):
    if joins == "shuffled":
        request.getfixturevalue("no_broadcast")
    noon = datetime(2024, 1, 1, 12, tzinfo=UTC)
    unique = event(1, "get", "/a\rb")
    duplicate = event(0xAB, "get", "/b", stage_ts=noon)
    conflict = event(3, "get", "/c")
    reformatted = duplicate | {
        "audit_id": duplicate["audit_id"].upper(),
        "stage_ts": "2024-01-01 13:00:00+01",
    }
    rejected = {
        "": "*: field_count",
        dump_line(unique | {"verb": None}): "verb: null_value",
    }
    rejected |= {
        dump_line(row): "*: conflicting_key"
        for row in (conflict, conflict | {"op_id": ""})
    }
    files = {
        "a.tsv": [dump_line(unique), dump_line(duplicate), *rejected],
        "b.tsv": [dump_line(duplicate), dump_line(reformatted)],
    }
    loaded = loading.load_event_dump(
        text.read_lines(spark, write_files(tmp_path / "in", files)), destination
    )
    assert loaded.counts == {"n_loaded": 2, "n_repeated": 2, "n_rejected": 4}
    assert row_multiset(loaded.table) == row_multiset(
        make_arrow_table([unique, duplicate], EVENTS)
    )
    assert sorted(loaded.quarantine.collect()) == sorted(
        ("a.tsv", line, reason) for line, reason in rejected.items()
    )


def test_catalog_load_keeps_duplicates_and_invalid_patterns(
    spark, tmp_path, destination
):
    rules = [
        make_rule("a", "get", r"^/x\.y\\n"),
        make_rule("a", "get", r"^/x\.y\\n"),
        make_rule("b", "", "("),
    ]
    folder = write_files(
        tmp_path / "in", {"my rules+1.tsv": [*map(dump_line, rules), "short"]}
    )
    loaded = loading.load_catalog_dump(text.read_lines(spark, folder), destination)
    assert sorted(loaded.table.collect()) == [
        ("my rules+1.tsv", *row.values()) for row in rules
    ]
    assert loaded.quarantine.collect() == [
        ("my rules+1.tsv", "short", "*: field_count")
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    folder = write_files(
        tmp_path / "in",
        {name: [str(number) for number in range(1, 2001)] for name in ("a", "b")},
    )
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        lines = text.read_numbered_lines(spark, folder).collect()
    assert len(lines) == 4000
    assert all(row.line == str(row.line_id) for row in lines)


def test_multipart_dump_is_named_after_partition_directory(spark, tmp_path):
    write_files(tmp_path / "dump_file=007", {"part-0": ["a", "b"], "part-1": ["c"]})
    lines = text.read_numbered_lines(spark, str(tmp_path))
    assert sorted(lines.collect()) == [
        ("007", "a", 1),
        ("007", "b", 2),
        ("007", "c", 3),
    ]
