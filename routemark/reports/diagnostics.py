"""Diagnostics that explain why pending calls receive a given label or remain unlabelled.

These reports share two inputs, so one matching pass can feed them all: ``matched_uris`` and ``matched_keys``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    flatten,
    get,
    inline,
    octet_length,
    posexplode,
    size,
    sort_array,
    transform,
    when,
)

from routemark.functions.columns import (
    collection_literal,
    is_pending,
    matching_condition_names,
)
from routemark.functions.uris import path_prefix
from routemark.operators.keys import pending_keys, pending_uris
from routemark.operators.matching import Catalog, count_catalog_rows, get_rule_label
from routemark.schemas import KEY

# Severity of each non-fatal classification finding.
FINDING_SEVERITIES = {
    "no_pattern": "INFO",
    "unknown_verb": "WARNING",
    "method_miss": "INFO",
    "ambiguous": "WARNING",
    "duplicate_rule": "ERROR",
    "outranked": "DEBUG",
}


def matched_uris(events: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each pending URI with ``n_pending`` and its matching ``regexps``."""
    return catalog.with_patterns(pending_uris(events))


def matched_keys(events: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each pending key with ``n_pending``, ``method``, its matching ``regexps`` and its ``candidates``."""
    return catalog.with_candidates(pending_keys(events))


def keys_without_candidates(events: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the pending keys that match no rule, with ``n_pending``."""
    return (
        catalog.with_winner(pending_keys(events))
        .filter(col("winner").isNull())
        .drop("winner")
    )


def uri_pattern_matches(uris: DataFrame) -> DataFrame:
    """Return one row per URI and matching pattern."""
    return uris.select("request_uri", explode("regexps").alias("regexp"))


def match_sets(uris: DataFrame) -> DataFrame:
    """Return each URI with its matching patterns and match count, which may be 0."""
    return uris.select(
        "request_uri", "regexps", size("regexps").cast("long").alias("n_matches")
    )


def match_histogram(uris: DataFrame) -> DataFrame:
    """Count URIs by number of matching patterns. Ideally, every URI matches exactly one."""
    return match_sets(uris).groupBy("n_matches").agg(count("*").alias("n_uris"))


def unmatched_uris(uris: DataFrame) -> DataFrame:
    """Return the URIs that match no pattern, regardless of method."""
    return uris.filter(size("regexps") == 0).select("request_uri", "n_pending")


def stale_matches(uris: DataFrame, later_events: DataFrame) -> DataFrame:
    """Return the matched URIs that have no pending events in ``later_events``, a later snapshot of the log."""
    uri_states = later_events.groupBy("request_uri").agg(
        bool_or(is_pending()).alias("still_pending")
    )
    joined = (
        match_sets(uris)
        .filter(col("n_matches") > 0)
        .join(uri_states, "request_uri", "left")
    )
    stale = joined.filter(~col("still_pending").eqNullSafe(True))
    return stale.select(
        "request_uri",
        "n_matches",
        col("still_pending").isNotNull().alias("still_present"),
    )


def key_candidates(keys: DataFrame) -> DataFrame:
    """Return one row per key and candidate rule, with the rule's 1-based rank as ``place``."""
    ranked = keys.select(
        *KEY, "method", posexplode("candidates").alias("index", "rule")
    )
    rank = (col("index") + 1).cast("long").alias("place")
    return ranked.select(
        *KEY, "method", "rule.op_id", "rule.regexp", "rule.n_copies", rank
    )


def winning_rules(keys: DataFrame) -> DataFrame:
    """Return the label and pattern of each key's winning rule."""
    return keys.filter(size("candidates") > 0).select(
        *KEY, "method", *_winner_columns()
    )


def unknown_verbs(keys: DataFrame) -> DataFrame:
    """Return the keys whose URI matches a pattern but whose verb is not mapped to a method."""
    return keys.filter(outcome() == "unknown_verb").select(*KEY, "n_pending")


def method_misses(keys: DataFrame) -> DataFrame:
    """Return the keys whose URI only matches rules for other methods."""
    return keys.filter(outcome() == "method_miss").select(
        *KEY, "method", "regexps", "n_pending"
    )


def duplicate_rule_hits(keys: DataFrame) -> DataFrame:
    """Return one row per key and matching pattern that appears in multiple catalog rows for the key's method."""
    matches = keys.filter(_is_ambiguous()).withColumn(
        "regexp", explode(array_distinct("candidates.regexp"))
    )
    pattern_rules = F.filter("candidates", lambda rule: rule["regexp"] == col("regexp"))
    return matches.filter(count_catalog_rows(pattern_rules) > 1).select(
        *KEY, "method", "regexp", _catalog_row_ids(pattern_rules).alias("op_ids")
    )


def ambiguous_keys(keys: DataFrame) -> DataFrame:
    """Return the keys that match multiple catalog rows, with the winning rule."""
    op_ids = _catalog_row_ids(col("candidates")).alias("op_ids")
    return keys.filter(_is_ambiguous()).select(
        *KEY, "method", "regexps", op_ids, *_winner_columns()
    )


def outranked_candidates(keys: DataFrame) -> DataFrame:
    """Return each key's candidate rules that are outranked by a strictly longer pattern."""
    winning_rule = get("candidates", 0)
    shorter_rules = F.filter(
        "candidates",
        lambda rule: octet_length(rule["regexp"])
        < octet_length(winning_rule["regexp"]),
    )
    winner_columns = [
        get_rule_label(winning_rule).alias("winner_id"),
        winning_rule["regexp"].alias("winner_regexp"),
    ]
    outranked = keys.select(*KEY, inline(shorter_rules), *winner_columns)
    return outranked.drop("method", "n_copies")


def with_findings(keys: DataFrame) -> DataFrame:
    """Add a ``findings`` column listing the findings from ``FINDING_SEVERITIES`` that apply to each key."""
    patterns = array_distinct("candidates.regexp")
    conditions = {
        name: outcome() == name
        for name in ("no_pattern", "unknown_verb", "method_miss")
    } | {
        "ambiguous": _is_ambiguous(),
        "duplicate_rule": count_catalog_rows(col("candidates")) > size(patterns),
        "outranked": size(
            array_distinct(transform(patterns, lambda regexp: octet_length(regexp)))
        )
        > 1,
    }
    return keys.withColumn("findings", matching_condition_names(conditions))


def findings(keys_with_findings: DataFrame, verbose: bool = True) -> DataFrame:
    """Explode the output of ``with_findings`` into one row per key and ``finding``.

    Each row includes the ``severity``, the winning rule and the candidate rules.
    Findings below ``WARNING`` are included only if ``verbose`` is true.
    """
    severity = collection_literal(FINDING_SEVERITIES, "map<string, string>")[
        col("finding")
    ].alias("severity")
    detail_columns = [
        *_winner_columns(),
        "n_pending",
        "regexps",
        _catalog_row_ids(col("candidates")).alias("op_ids"),
    ]
    exploded = keys_with_findings.withColumn("finding", explode("findings")).select(
        *KEY, "finding", severity, *detail_columns
    )
    return (
        exploded
        if verbose
        else exploded.filter(col("severity").isin("WARNING", "ERROR"))
    )


def outcome() -> Column:
    """Return a key's matching outcome: ``no_pattern``, ``unknown_verb``, ``method_miss`` or ``labelled``."""
    return (
        when(size("regexps") == 0, "no_pattern")
        .when(col("method").isNull(), "unknown_verb")
        .when(size("candidates") == 0, "method_miss")
        .otherwise("labelled")
    )


def pending_outcomes(events: DataFrame, catalog: Catalog) -> DataFrame:
    """Count pending events and keys by test run and ``outcome``."""
    keys = (
        events.filter(is_pending())
        .groupBy("testrun_id", *KEY)
        .agg(count("*").alias("n_events"))
    )
    by_outcome = catalog.with_candidates(keys).groupBy(
        "testrun_id", outcome().alias("outcome")
    )
    return by_outcome.agg(
        F.sum("n_events").alias("n_events"), count("*").alias("n_keys")
    )


def unmatched_path_prefixes(
    events: DataFrame, catalog: Catalog, depth: int = 3
) -> DataFrame:
    """Aggregate the pending calls that match no rule by the first ``depth`` segments of their path."""
    by_prefix = keys_without_candidates(events, catalog).groupBy(
        path_prefix(col("request_uri"), depth).alias("path_prefix")
    )
    return by_prefix.agg(
        F.sum("n_pending").alias("n_events"),
        count_distinct("request_uri").alias("n_uris"),
        sort_array(collect_set("verb")).alias("verbs"),
        F.min("request_uri").alias("example_uri"),
    )


def _winner_columns() -> list[Column]:
    winning_rule = get("candidates", 0)
    n_bytes = octet_length(winning_rule["regexp"]).cast("long")
    return [
        get_rule_label(winning_rule).alias("op_id"),
        winning_rule["regexp"].alias("regexp"),
        n_bytes.alias("n_bytes"),
    ]


def _is_ambiguous() -> Column:
    return count_catalog_rows(col("candidates")) > 1


def _catalog_row_ids(rules: Column) -> Column:
    """Expand an array of deduplicated rules into their catalog row ids, sorted ascending and including duplicates."""
    repeated_ids = transform(
        rules, lambda rule: array_repeat(rule["op_id"], rule["n_copies"].cast("int"))
    )
    return sort_array(flatten(repeated_ids))
