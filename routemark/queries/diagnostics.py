"""Diagnostic queries that show how pending calls match the catalog."""

from pyspark.sql import DataFrame, SparkSession

from routemark.operators import matching
from routemark.queries.definitions import MATCHING_CTES
from routemark.queries.inputs import read_log_and_catalog
from routemark.reports import diagnostics
from routemark.sources.tables import Tables

_PENDING = f"""{MATCHING_CTES},
uris AS (
    SELECT request_uri, coalesce(any_value(regexps), []) AS regexps, sum(n_pending)::BIGINT AS n_pending
    FROM keys LEFT JOIN match_lists USING (request_uri) WHERE keys.n_pending > 0 GROUP BY request_uri),
pending_fits AS (SELECT * FROM fits WHERE n_pending > 0),
unfitted AS (SELECT * FROM keys ANTI JOIN fits USING (request_uri, verb) WHERE n_pending > 0)"""


def _read_matched_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.matched_uris(*read_log_and_catalog(spark, data_dir))


def _read_matched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.matched_keys(*read_log_and_catalog(spark, data_dir))


URI_PATTERN_MATCHES_SQL = f"WITH {_PENDING} SELECT request_uri, regexp FROM uris JOIN matches USING (request_uri)"


def uri_pattern_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per pending URI and matching pattern."""
    return diagnostics.uri_pattern_matches(_read_matched_uris(spark, data_dir))


REGEX_JOIN_SQL = f"WITH {MATCHING_CTES} SELECT * FROM matches"


def regex_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per logged URI and matching pattern, using the join that scales to catalogs of any size."""
    events, catalog = read_log_and_catalog(spark, data_dir)
    return matching.regex_join(
        events.select("request_uri").distinct(), catalog.distinct_patterns()
    )


MATCH_SETS_SQL = (
    f"WITH {_PENDING} SELECT request_uri, regexps, len(regexps) AS n_matches FROM uris"
)


def match_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending URI with its set of matching patterns, which may be empty."""
    return diagnostics.match_sets(_read_matched_uris(spark, data_dir))


MATCH_HISTOGRAM_SQL = f"WITH {_PENDING} SELECT len(regexps) AS n_matches, count(*) AS n_uris FROM uris GROUP BY ALL"


def match_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending URIs by their number of matching patterns."""
    return diagnostics.match_histogram(_read_matched_uris(spark, data_dir))


UNMATCHED_URIS_SQL = (
    f"WITH {_PENDING} SELECT request_uri, n_pending FROM uris WHERE len(regexps) = 0"
)


def unmatched_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending URIs that match no catalog pattern."""
    return diagnostics.unmatched_uris(_read_matched_uris(spark, data_dir))


STALE_MATCHES_SQL = f"""WITH {_PENDING}
SELECT request_uri, len(regexps) AS n_matches, request_uri IN (SELECT request_uri FROM origin_events) AS still_present
FROM uris WHERE len(regexps) > 0 AND request_uri NOT IN (SELECT request_uri FROM origin_events WHERE op_id IS NULL)"""


def stale_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matched URIs that have no pending events in the more recent state of the original log."""
    return diagnostics.stale_matches(
        _read_matched_uris(spark, data_dir), Tables(spark, data_dir)["origin_events"]
    )


KEY_CANDIDATES_SQL = f"""WITH {_PENDING}
SELECT *, row_number() OVER (PARTITION BY request_uri, verb ORDER BY strlen(regexp) DESC, op_id, regexp) AS place
FROM (SELECT request_uri, verb, method, id AS op_id, regexp, count(*) AS n_copies FROM pending_fits GROUP BY ALL)"""


def key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidate rules for each pending key, best first."""
    return diagnostics.key_candidates(_read_matched_keys(spark, data_dir))


WINNING_RULES_SQL = f"""WITH {MATCHING_CTES}
SELECT request_uri, verb, method, winner AS op_id, regexp, n_bytes FROM winners WHERE n_pending > 0"""


def winning_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label that each pending key would get, with the winning pattern."""
    return diagnostics.winning_rules(_read_matched_keys(spark, data_dir))


UNKNOWN_VERBS_SQL = f"""WITH {_PENDING}
SELECT request_uri, verb, n_pending FROM unfitted JOIN match_lists USING (request_uri) WHERE method IS NULL"""


def unknown_verbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending calls whose URI matches a pattern but whose verb maps to no HTTP method."""
    return diagnostics.unknown_verbs(_read_matched_keys(spark, data_dir))


METHOD_MISSES_SQL = f"""WITH {_PENDING}
SELECT request_uri, verb, method, regexps, n_pending
FROM unfitted JOIN match_lists USING (request_uri) WHERE method IS NOT NULL"""


def method_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending calls whose URI matches only rules for other HTTP methods."""
    return diagnostics.method_misses(_read_matched_keys(spark, data_dir))


DUPLICATE_RULE_HITS_SQL = f"""WITH {_PENDING}
SELECT request_uri, verb, method, regexp, list(id ORDER BY id) AS op_ids
FROM pending_fits GROUP BY ALL HAVING count(*) > 1"""


def duplicate_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending calls that match a method and pattern duplicated in the catalog."""
    return diagnostics.duplicate_rule_hits(_read_matched_keys(spark, data_dir))


AMBIGUOUS_KEYS_SQL = f"""WITH {_PENDING}
SELECT request_uri, verb, method, regexps, op_ids, winner AS op_id, regexp, n_bytes
FROM (SELECT request_uri, verb, list(id ORDER BY id) AS op_ids FROM pending_fits GROUP BY ALL HAVING count(*) > 1)
JOIN winners USING (request_uri, verb) JOIN match_lists USING (request_uri)"""


def ambiguous_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending calls that match multiple catalog rows, with the winning rule."""
    return diagnostics.ambiguous_keys(_read_matched_keys(spark, data_dir))


OUTRANKED_CANDIDATES_SQL = f"""WITH {_PENDING}
SELECT DISTINCT request_uri, verb, f.id AS op_id, f.regexp, winner AS winner_id, w.regexp AS winner_regexp
FROM pending_fits f JOIN winners w USING (request_uri, verb) WHERE f.n_bytes < w.n_bytes"""


def outranked_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending call's candidate rules that were outranked by a longer pattern."""
    return diagnostics.outranked_candidates(_read_matched_keys(spark, data_dir))


PENDING_OUTCOMES_SQL = f"""WITH {MATCHING_CTES}
SELECT testrun_id,
    CASE WHEN regexps IS NULL THEN 'no_pattern' WHEN keys.method IS NULL THEN 'unknown_verb'
         WHEN winner IS NULL THEN 'method_miss' ELSE 'labelled' END AS outcome,
    count(*) AS n_events, count(DISTINCT (request_uri, verb)) AS n_keys
FROM audit_events JOIN keys USING (request_uri, verb)
LEFT JOIN match_lists USING (request_uri) LEFT JOIN winners USING (request_uri, verb)
WHERE op_id IS NULL GROUP BY ALL"""


def pending_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending events by test run and outcome: labelled by a rule, or the reason they stay pending."""
    return diagnostics.pending_outcomes(*read_log_and_catalog(spark, data_dir))


UNMATCHED_PATH_PREFIXES_SQL = f"""WITH {_PENDING}
SELECT regexp_extract(request_uri, '^[^/?]*(/[^/?]*){{0,3}}') AS path_prefix, sum(n_pending)::BIGINT AS n_events,
    count(DISTINCT request_uri) AS n_uris, list(DISTINCT verb ORDER BY verb) AS verbs, min(request_uri) AS example_uri
FROM unfitted GROUP BY path_prefix"""


def unmatched_path_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unmatched pending events by path prefix, to show where new rules would label the most events."""
    return diagnostics.unmatched_path_prefixes(*read_log_and_catalog(spark, data_dir))
