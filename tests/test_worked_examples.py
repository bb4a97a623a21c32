"""Check query results on a small dataset against hand-computed rows, without using the reference SQL.

The dataset covers every kind of tie, the empty label, nulls, and a duplicate rule.
"""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pytest

from routemark.queries.listing import all_queries
from routemark.schemas import EVENTS, required_columns
from tests.awkward import statement
from tests.helpers import audit_id, row_multiset, event, make_rule, write_tables

FIRST = "RequestReceived"
LAST = "ResponseComplete"
DAY = {day: datetime(2024, 1, day, tzinfo=UTC) for day in range(1, 6)}
ID = {number: audit_id(number) for number in range(1, 13)}
QUERY_URI = "/a?x=1&y&x=2&=3"
LOST_URI = "/no/such/api/here?x"

# For /a/b, 'Left' and 'left' tie on pattern length, and byte order selects 'Left'.
# For /é, the two-byte pattern takes precedence over the smaller operation ID.
RULES = [
    make_rule("Any", "get", "^/a", category="core", version="v1"),
    make_rule("Any", "get", "^/a", category="core", version="v1"),
    make_rule("left", "get", "^/./b", category="core", version="v1"),
    make_rule("Left", "get", "^/a/b", category="core", version="v2"),
    make_rule("Left", "get", "^/a/.", category="apps", api_group="g", version="v1"),
    make_rule("make", "post", "^/a/b$", category="apps", api_group="g", version="v1"),
    make_rule("wide", "put", "é", category="apps", api_group="g", version="v1"),
    make_rule("slash", "put", "/", category="apps", api_group="g", version="v1"),
    make_rule("unused", "delete", "^/z", category="apps", api_group="h", version="v1"),
]
NEXT_RULES = [make_rule("Left", "get", "^/a/b"), make_rule("fallback", "get", "")]
DRAFT_RULES = [
    make_rule("same", "get", "^/a/b"),
    make_rule("broad", "get", "a|none"),
    make_rule("broad", "get", "a|none"),
    make_rule("bad", "get", "("),
]

TEST_ONE_FIELDS = {"testrun_id": "run2", "test_name": "one", "user_agent": "cli/1"}
TEST_TWO_FIELDS = {"testrun_id": "run1", "test_name": "two", "user_agent": "cli/2"}
AUDIT_EVENTS = [
    event(1, "get", "/a/b", None, FIRST, request_ts=DAY[1], **TEST_ONE_FIELDS),
    event(1, "get", "/a/b", "left", LAST, request_ts=DAY[1], **TEST_ONE_FIELDS),
    event(2, "get", "/a/b", "", request_ts=DAY[3], **TEST_TWO_FIELDS),
    event(3, "list", QUERY_URI, None, FIRST, request_ts=DAY[2], **TEST_ONE_FIELDS),
    event(3, "get", LOST_URI, None, LAST, **TEST_ONE_FIELDS),
    event(4, "get", LOST_URI),
    event(5, "update", "/é", request_ts=DAY[4], user_agent="bot"),
    event(6, "post", "/a/b"),
    event(7, "get", "none", testrun_id="run1"),
    event(8, "get", "/a", "Any", testrun_id="run0"),
    event(9, "get", "/a", "make"),
]
ORIGIN_EVENTS = [
    AUDIT_EVENTS[0] | {"op_id": ""},
    AUDIT_EVENTS[1] | {"user_agent": None, "level": "Request"},
    *AUDIT_EVENTS[2:6],
    *AUDIT_EVENTS[8:],
    event(10, "get", "/"),
]
DELIVERED_EVENTS = [
    AUDIT_EVENTS[0],
    AUDIT_EVENTS[0],
    AUDIT_EVENTS[0] | {"op_id": ""},
    AUDIT_EVENTS[1] | {"verb": None},
    *[AUDIT_EVENTS[1] | {"stage": None, "verb": None}] * 2,
]
SCRIPT_STATEMENTS = [
    statement("z", [("/a", "get"), ("/b", "get")]),
    statement("", [("/a", "get"), ("/it's", "get")]),
    statement("cut", [("/a", "get")])[:-1],
    statement("z", [("/b", "get"), ("/B", "get")]),
]
TABLES = {
    "audit_events": AUDIT_EVENTS,
    "origin_events": ORIGIN_EVENTS,
    "api_operations": RULES,
    "api_operations_next": NEXT_RULES,
    "api_operations_draft": DRAFT_RULES,
    "audit_feed": [
        row | {"delivery_id": i, "received_ts": DAY[5]}
        for i, row in enumerate(DELIVERED_EVENTS, 1)
    ],
    "update_script": [
        {"line_id": i, "line": line} for i, line in enumerate(SCRIPT_STATEMENTS, 1)
    ],
}

PATTERNS_MATCHING_A_B = ["/", "^/./b", "^/a", "^/a/.", "^/a/b", "^/a/b$"]
URI_COUNT_BY_PATTERN = dict.fromkeys(PATTERNS_MATCHING_A_B, 1) | {"/": 5, "^/a": 3}

EXPECTED = {
    "null_violations": [
        ("verb", 3, 4),
        ("stage", 2, 5),
        *[
            (name, 0, None)
            for name in required_columns(EVENTS)
            if name not in ("verb", "stage")
        ],
    ],
    "key_violations": [(ID[1], FIRST, 3, 2, 3)],
    "snapshot_diff": [
        (ID[1], FIRST, "changed", ["op_id"], None, ""),
        (ID[1], LAST, "changed", ["level", "user_agent"], "left", "left"),
        (ID[5], LAST, "purged", [], None, None),
        (ID[6], LAST, "purged", [], None, None),
        (ID[10], LAST, "added", [], None, None),
    ],
    "script_conflicts": [("/a", "get", 2, "", 2)],
    "merge_update_scripts": [
        ("", 0, 2, statement("", [("/a", "get"), ("/it's", "get")])),
        ("z", 0, 2, statement("z", [("/B", "get"), ("/b", "get")])),
    ],
    "pending_keys": [
        ("/a/b", "get", "get", 1, 2),
        ("/a/b", "post", None, 1, 0),
        (QUERY_URI, "list", "get", 1, 0),
        (LOST_URI, "get", "get", 2, 0),
        ("/é", "update", "put", 1, 0),
        ("none", "get", "get", 1, 0),
    ],
    "pending_uris": [
        ("/a/b", 2),
        (QUERY_URI, 1),
        (LOST_URI, 2),
        ("/é", 1),
        ("none", 1),
    ],
    "label_mapping": [
        ("/a/b", "get", "left", 1),
        ("/a/b", "get", "", 1),
        ("/a", "get", "Any", 1),
        ("/a", "get", "make", 1),
    ],
    "rows_with_donor": [(ID[1], FIRST, "/a/b", "get", 2, 2)],
    "used_operations": [
        ("", 1, 1, 1, False),
        ("Any", 2, 1, 1, True),
        ("left", 3, 1, 1, True),
        ("make", 4, 1, 1, True),
    ],
    "label_conflicts": [
        ("/a/b", "get", ["", "left"], 2, "left", 1),
        ("/a", "get", ["Any", "make"], 2, "make", 1),
    ],
    "stored_label_audit": [
        ("Any", "confirmed", 1, 1),
        ("left", "outranked", 1, 1),
        ("make", "misfit", 1, 1),
        ("", "unknown", 1, 1),
    ],
    "stage_mismatches": [(ID[1], 2, 1, 1, 1), (ID[3], 2, 2, 0, 2)],
    "strategy_disagreements": [
        ("/a/b", "get", "Left", "Any", "", 1),
        ("/é", "update", "wide", "slash", None, 1),
    ],
    "match_sets": [
        ("/a/b", PATTERNS_MATCHING_A_B, 6),
        (QUERY_URI, ["/", "^/a"], 2),
        (LOST_URI, ["/"], 1),
        ("/é", ["/", "é"], 2),
        ("none", [], 0),
    ],
    "stale_matches": [("/a/b", 6, True), ("/é", 2, False)],
    "key_candidates": [
        ("/a/b", "get", "get", "Left", "^/a/.", 1, 1),
        ("/a/b", "get", "get", "Left", "^/a/b", 1, 2),
        ("/a/b", "get", "get", "left", "^/./b", 1, 3),
        ("/a/b", "get", "get", "Any", "^/a", 2, 4),
        (QUERY_URI, "list", "get", "Any", "^/a", 2, 1),
        ("/é", "update", "put", "wide", "é", 1, 1),
        ("/é", "update", "put", "slash", "/", 1, 2),
    ],
    "winning_rules": [
        ("/a/b", "get", "get", "Left", "^/a/.", 5),
        (QUERY_URI, "list", "get", "Any", "^/a", 3),
        ("/é", "update", "put", "wide", "é", 2),
    ],
    "classify_with_findings": [
        ("/a/b", "get", "ambiguous", "WARNING", "Left"),
        ("/a/b", "get", "duplicate_rule", "ERROR", "Left"),
        ("/a/b", "get", "outranked", "DEBUG", "Left"),
        (QUERY_URI, "list", "ambiguous", "WARNING", "Any"),
        (QUERY_URI, "list", "duplicate_rule", "ERROR", "Any"),
        ("/é", "update", "ambiguous", "WARNING", "wide"),
        ("/é", "update", "outranked", "DEBUG", "wide"),
        ("/a/b", "post", "unknown_verb", "WARNING", None),
        (LOST_URI, "get", "method_miss", "INFO", None),
        ("none", "get", "no_pattern", "INFO", None),
    ],
    "pending_outcomes": [
        ("run2", "labelled", 2, 2),
        ("run2", "method_miss", 1, 1),
        ("run1", "no_pattern", 1, 1),
        (None, "method_miss", 1, 1),
        (None, "labelled", 1, 1),
        (None, "unknown_verb", 1, 1),
    ],
    "unmatched_path_prefixes": [
        ("/no/such/api", 2, 1, ["get"], LOST_URI),
        ("/a/b", 1, 1, ["post"], "/a/b"),
        ("none", 1, 1, ["get"], "none"),
    ],
    "event_candidates": [
        *[
            (ID[1], FIRST, "/a/b", "get", op_id)
            for op_id in ("Any", "Any", "left", "Left", "Left")
        ],
        *[(ID[3], FIRST, QUERY_URI, "list", "Any")] * 2,
        *[(ID[5], LAST, "/é", "update", op_id) for op_id in ("wide", "slash")],
    ],
    "backfill_ids_then_propagate": [
        (ID[1], FIRST, "Any", "request"),
        (ID[1], LAST, "left", "stored"),
        (ID[2], LAST, "", "stored"),
        (ID[3], FIRST, "Any", "request"),
        (ID[3], LAST, "Any", "request"),
        (ID[4], LAST, "Any", "donor"),
        (ID[5], LAST, "slash", "request"),
        (ID[6], LAST, None, "none"),
        (ID[7], LAST, None, "none"),
        (ID[8], LAST, "Any", "stored"),
        (ID[9], LAST, "make", "stored"),
    ],
    "relabel_for_new_catalog": [
        (ID[1], FIRST, None, "Left", True),
        (ID[1], LAST, "left", "Left", True),
        (ID[2], LAST, "", "Left", True),
        (ID[3], FIRST, None, "", True),
        (ID[3], LAST, None, "", True),
        (ID[4], LAST, None, "", True),
        (ID[5], LAST, None, None, False),
        (ID[6], LAST, None, None, False),
        (ID[7], LAST, None, "", True),
        (ID[8], LAST, "Any", "", True),
        (ID[9], LAST, "make", "", True),
    ],
    "rule_effectiveness": [
        ("Any", "get", "^/a", 2, 3, 2, 3, "live"),
        ("left", "get", "^/./b", 1, 1, 0, 0, "shadowed"),
        ("Left", "get", "^/a/b", 1, 1, 0, 0, "shadowed"),
        ("Left", "get", "^/a/.", 1, 1, 1, 3, "live"),
        ("make", "post", "^/a/b$", 1, 0, 0, 0, "dead"),
        ("wide", "put", "é", 1, 1, 1, 1, "live"),
        ("slash", "put", "/", 1, 1, 0, 0, "shadowed"),
        ("unused", "delete", "^/z", 1, 0, 0, 0, "dead"),
    ],
    "catalog_change_impact": [
        ("Any", "", "moved", 2, 3),
        (None, "", "gained", 2, 3),
        ("wide", None, "lost", 1, 1),
    ],
    "draft_rule_trial": [
        ("same", "get", "^/a/b", True, 1, 0, 0),
        ("broad", "get", "a|none", True, 5, 2, 3),
        ("bad", "get", "(", False, None, None, None),
    ],
    "pattern_overlap_pairs": [
        ("/", "é", 1, 5, 1),
        *[
            (
                a,
                b,
                min(URI_COUNT_BY_PATTERN[a], URI_COUNT_BY_PATTERN[b]),
                URI_COUNT_BY_PATTERN[a],
                URI_COUNT_BY_PATTERN[b],
            )
            for a in PATTERNS_MATCHING_A_B
            for b in PATTERNS_MATCHING_A_B
            if a < b
        ],
    ],
    "pattern_overlap_groups": [
        ("^/z", "^/z", 1, 0),
        *[(regexp, "/", 7, 5) for regexp in [*PATTERNS_MATCHING_A_B, "é"]],
    ],
    "operation_hit_counts": [
        ("Left", 3, 2, DAY[1], DAY[3]),
        ("Any", 2, 2, DAY[2], DAY[2]),
        ("wide", 1, 1, DAY[4], DAY[4]),
        ("make", 1, 1, None, None),
        (None, 4, 4, None, None),
    ],
    "client_top_operations": [
        ("cli", 1, "Left", 2),
        ("cli", 2, "Any", 1),
        ("bot", 1, "wide", 1),
        ("", 1, "Any", 2),
    ],
    "api_coverage_rollup": [
        (3, "core", "", "v1", 2, 1, 1, 1 / 2),
        (3, "core", "", "v2", 1, 1, 1, 1.0),
        (3, "apps", "g", "v1", 4, 2, 1, 1 / 4),
        (3, "apps", "h", "v1", 1, 0, 0, 0.0),
        (2, "core", "", None, 3, 2, 2, 2 / 3),
        (2, "apps", "g", None, 4, 2, 1, 1 / 4),
        (2, "apps", "h", None, 1, 0, 0, 0.0),
        (1, "core", None, None, 3, 2, 2, 2 / 3),
        (1, "apps", None, None, 5, 2, 1, 1 / 5),
        (0, None, None, None, 7, 3, 2, 2 / 7),
    ],
    "untested_operations": [
        ("wide", 1, 1, DAY[4]),
        *[(op_id, 0, 0, None) for op_id in ("left", "make", "slash", "unused")],
    ],
    "operations_by_test": [
        ("one", "Left", 1, 1, False),
        ("two", "Left", 1, 1, False),
        ("one", "Any", 1, 1, True),
    ],
    "coverage_changes": [
        ("run2", DAY[1], 2, 2, 0, 2),
        ("run1", DAY[3], 1, 0, 1, 0),
        ("run0", None, 1, 1, 1, 0),
    ],
    "query_parameter_coverage": [("Any", "x", 1, 1), ("Any", "y", 1, 1)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), TABLES)
    queries = all_queries()
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(
            lambda query: row_multiset(query(spark, data_dir)), queries[name]
        )
        for name in EXPECTED
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    expected_rows = [
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in EXPECTED[name]
    ]
    assert results[name].result() == Counter(expected_rows)


def test_client_top_operations_returns_top_ten_and_breaks_ties_by_smallest_id(
    spark, tmp_path
):
    op_ids = "abcdefghijKl"
    events = [event(i, "get", f"/{op_id}") for i, op_id in enumerate(op_ids + "l")]
    data_dir = write_tables(
        tmp_path,
        {
            "audit_events": events,
            "api_operations": [make_rule(op_id, "get", op_id) for op_id in op_ids],
        },
    )
    ranked_rows = sorted(
        all_queries()["client_top_operations"](spark, data_dir)
        .select("place", "op_id")
        .collect()
    )
    assert ranked_rows == list(enumerate("lKabcdefgh", 1))
