import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct, to_json

from routemark.errors import ConstraintError, InvalidPatternError
from routemark.functions import re2
from routemark.operators.matching import MAX_BROADCAST_RULES, Catalog, regex_join
from routemark.reports import diagnostics
from routemark.reports.labels import label_progress, run_summary
from tests import awkward
from tests.helpers import (
    row_multiset,
    event,
    make_events_df,
    physical_plan,
    make_rule,
    make_rules_df,
)

BOTH_MATCH_STRATEGIES = pytest.mark.parametrize(
    "max_shipped", [MAX_BROADCAST_RULES, 0], ids=["shipped", "joined"]
)

# (pattern, URI, expected RE2 match) for patterns that Java's regex engine interprets differently or hangs on.
DIALECT_CASES = [
    ("^/a$", "/a\n", False),
    ("^/.$", "/\r", True),
    ("^/.$", "/\n", False),
    ("^/.$", "/\U0001f600", True),
    ("^/[[:alpha:]]+$", "/x", True),
    ("^[a&&b]$", "&", True),
    ("^/(?P<n>a)$", "/a", True),
    ("^/{name}$", "/{name}", True),
    ("(?i)^/überblick$", "/ÜBERBLICK", True),
    ("^/abc?$", "/ab", True),
    ("^/ab|cd", "/x/cd", True),
    ("^/([a-z]+)+!$", "/" + "a" * 50_000, False),
    ("^/(a|b)*$", "/" + "a" * 50_000, True),
    ("", "", True),
    # These patterns are valid, but their compiled Unicode classes exceed RE2's memory limit.
    (
        r"^/\pL{1,500}$",
        "/" + "".join(map(chr, range(0x4E00, 0x4E00 + 498))) + "éx",
        True,
    ),
    (r"^/\pL{1,500}$", "/" + "é" * 501, False),
    (r"^/\pL{1,500}$", "/é²", False),
    (r"^/[\pL\pN-]{1,253}/[\pL\pN-]{1,253}$", "/é²-/中", True),
    (r"^/\Qü.\E(?i:\p{Lu}{1,900})\p{Lu}[^\pL]$", "/ü.éÉ!", True),
    (r"^/\Qü.\E(?i:\p{Lu}{1,900})\p{Lu}[^\pL]$", "/ü.Éé!", False),
    (r"^/\Qü.\E(?i:\p{Lu}{1,900})\p{Lu}[^\pL]$", "/é.éÉ!", False),
]


def test_pattern_matching_follows_re2_semantics(spark):
    rules_df = make_rules_df(
        spark, [make_rule("op", "get", regexp) for regexp, _, _ in DIALECT_CASES]
    )
    uris_df = spark.createDataFrame(
        [(uri,) for uri in {uri for _, uri, _ in DIALECT_CASES}], "request_uri string"
    )
    matches = row_multiset(
        diagnostics.uri_pattern_matches(Catalog(rules_df).with_patterns(uris_df))
    )
    assert [(uri, regexp) in matches for regexp, uri, _ in DIALECT_CASES] == [
        case[2] for case in DIALECT_CASES
    ]
    assert (
        row_multiset(
            regex_join(
                uris_df,
                rules_df.select("regexp").distinct(),
                uris_per_block=4,
                patterns_per_block=5,
            )
        )
        == matches
    )


_REGEX_FRAGMENTS = [
    *"ab/é?*+|()$",
    "ab",
    r"\.",
    "{0}",
    "{0,1}",
    "(?i)",
    "[a|]",
    r"\Q",
    r"\E",
]
_TEXTS = [
    first + second + third
    for first in ["", *"abA/.é"]
    for second in ["", *"abB/"]
    for third in ["", "a", "bab"]
]


@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(_REGEX_FRAGMENTS), max_size=6))
def test_every_match_starts_with_the_literal_prefix(fragments):
    regexp = "^a" + "".join(fragments)
    if not re2.syntax_error(regexp):
        query = "SELECT t FROM unnest(?) u(t) WHERE regexp_matches(t, ?)"
        matches = duckdb.execute(query, [_TEXTS, regexp]).fetchall()
        assert all(text.startswith(re2.literal_prefix(regexp)) for (text,) in matches)


def test_alternation_inside_group_preserves_literal_prefix():
    assert re2.literal_prefix(r"^/apis/x\.y/(v1|v2)/[^/]+") == "/apis/x.y"


def test_join_fallback_matches_broadcast_results(spark, no_broadcast):
    rules_df = make_rules_df(spark, [*awkward.RULES, make_rule("fallback", "get", "")])
    events_df = make_events_df(spark, awkward.FEED).select(
        "audit_id", "stage", "request_uri", "verb", "op_id"
    )
    broadcast_catalog = Catalog(rules_df)
    join_catalog = Catalog(rules_df, max_shipped_rules=5)
    is_pending = col("op_id").isNull()
    assert "Join" in physical_plan(join_catalog.with_winner(events_df))
    assert row_multiset(
        join_catalog.with_winner(events_df, is_pending)
    ) == row_multiset(broadcast_catalog.with_winner(events_df, is_pending))
    assert row_multiset(join_catalog.with_smallest_id(events_df)) == row_multiset(
        broadcast_catalog.with_smallest_id(events_df)
    )
    assert row_multiset(join_catalog.with_patterns(events_df.dropna())) == row_multiset(
        broadcast_catalog.with_patterns(events_df.dropna())
    )
    row_json = to_json(struct("*"))
    assert row_multiset(
        join_catalog.with_candidates(events_df.dropna()).select(row_json)
    ) == row_multiset(
        broadcast_catalog.with_candidates(events_df.dropna()).select(row_json)
    )


def test_long_or_duplicate_rules_do_not_trigger_join_fallback(spark):
    uri = "/" + "x" * 5000
    rules = [
        make_rule("long", "get", uri),
        *[make_rule("short", "get", "x")] * (MAX_BROADCAST_RULES + 1),
    ]
    matched_df = Catalog(make_rules_df(spark, rules)).with_candidates(
        make_events_df(spark, [event(1, "get", uri)])
    )
    assert "Join" not in physical_plan(matched_df)
    assert [
        (candidate.op_id, candidate.n_copies)
        for candidate in matched_df.first().candidates
    ] == [("long", 1), ("short", len(rules) - 1)]


@BOTH_MATCH_STRATEGIES
@pytest.mark.parametrize("regexp", ["(a", "a(?=b)", r"(a)\1", "a++", "a{1001}"])
def test_rejects_invalid_pattern_regardless_of_method(spark, regexp, max_shipped):
    with pytest.raises(InvalidPatternError):
        Catalog(
            make_rules_df(
                spark, [make_rule("ok", "get", "a"), make_rule("bad", "head", regexp)]
            ),
            max_shipped_rules=max_shipped,
        )


def test_rejects_rule_with_null_pattern(spark):
    with pytest.raises(ConstraintError):
        Catalog(make_rules_df(spark, [make_rule("op", "get", None)]))


def test_empty_pattern_yields_empty_label(spark):
    catalog = Catalog(make_rules_df(spark, [make_rule("fallback", "get", "")]))
    matched_row = catalog.with_smallest_id(
        catalog.with_winner(make_events_df(spark, [event(1, "get", "/x")]))
    ).first()
    assert (matched_row.winner, matched_row.smallest_id) == ("", "fallback")


def test_supports_custom_verb_to_method_mapping(spark):
    catalog = Catalog(
        make_rules_df(spark, [make_rule("upload", "put", "^/files/")]),
        verb_methods={"PUT": "put"},
    )
    events_df = make_events_df(
        spark, [event(1, "PUT", "/files/a"), event(2, "update", "/files/a")]
    )
    assert dict(catalog.with_winner(events_df).select("verb", "winner").collect()) == {
        "PUT": "upload",
        "update": None,
    }


def test_matching_evaluates_udf_once_without_shuffle(log, catalog):
    plan = physical_plan(catalog.by_winner(log).filter(col("op_id") != "x"))
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


def test_reports_on_sample_log(log, catalog):
    uris_df = diagnostics.matched_uris(log, catalog)
    keys_df = diagnostics.matched_keys(log, catalog)
    assert dict(diagnostics.match_histogram(uris_df).collect()) == {0: 2, 1: 6, 2: 3}
    assert {
        row.request_uri for row in diagnostics.unmatched_uris(uris_df).collect()
    } == {"/nope", "/other"}
    assert diagnostics.unknown_verbs(keys_df).collect() == [("/api/v1/pods", "post", 1)]
    assert [row.verb for row in diagnostics.method_misses(keys_df).collect()] == [
        "delete"
    ]
    assert [
        row.op_ids for row in diagnostics.duplicate_rule_hits(keys_df).collect()
    ] == [["healthA", "healthB"]]
    assert diagnostics.ambiguous_keys(keys_df).count() == 4
    assert {
        row.op_id for row in diagnostics.outranked_candidates(keys_df).collect()
    } == {"readPod", "moreChars"}
    assert label_progress(log).collect() == [(2, 16)]
    assert run_summary(log, catalog).collect() == [(11, 8, 13, 12, 1, 5)]
