"""Queries for maintaining the rule catalog."""

from pyspark.sql import DataFrame, SparkSession

from routemark.learning import route_model, templates
from routemark.queries.definitions import MATCHING_CTES, build_matching_ctes
from routemark.queries.inputs import read_log_and_catalog, read_catalog, read_log
from routemark.reports import patterns, rules
from routemark.sources.tables import Tables


def _read_catalogs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    tables = Tables(spark, data_dir)
    return {
        name: tables[name]
        for name in ("api_operations", "api_operations_next", "api_operations_draft")
    }


def invalid_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patterns in the current, next and draft catalogs that would fail a job."""
    return patterns.invalid_patterns(_read_catalogs(spark, data_dir))


def pattern_dialect_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid patterns in any catalog that Java or PostgreSQL would misinterpret, reject or hang on."""
    return patterns.dialect_hazards(_read_catalogs(spark, data_dir))


RULE_EFFECTIVENESS_SQL = f"""WITH {MATCHING_CTES}
SELECT id, method, regexp, n_copies, coalesce(n_fit, 0) AS n_keys_fit, coalesce(n_won, 0) AS n_keys_won,
    coalesce(n_events, 0)::BIGINT AS n_events_won,
    CASE WHEN n_won > 0 THEN 'live' WHEN n_fit > 0 THEN 'shadowed' ELSE 'dead' END AS status
FROM (SELECT id, method, regexp, count(*) AS n_copies FROM api_operations GROUP BY ALL)
NATURAL LEFT JOIN (SELECT id, method, regexp, count(DISTINCT (request_uri, verb)) AS n_fit FROM fits GROUP BY ALL)
NATURAL LEFT JOIN (SELECT id, method, regexp, count(*) AS n_won, sum(n_events) AS n_events FROM winners GROUP BY ALL)"""


def rule_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each rule as live, shadowed (always outranked) or dead (matches no traffic)."""
    return rules.rule_effectiveness(*read_log_and_catalog(spark, data_dir))


CATALOG_CHANGE_IMPACT_SQL = f"""
SELECT old_op_id, new_op_id,
    CASE WHEN old_op_id IS NULL THEN 'gained' WHEN new_op_id IS NULL THEN 'lost' ELSE 'moved' END AS effect,
    count(*) AS n_keys, sum(n_events)::BIGINT AS n_events
FROM (WITH {MATCHING_CTES} SELECT request_uri, verb, n_events, winner AS old_op_id FROM winners)
NATURAL FULL JOIN (
    WITH {build_matching_ctes(rules="api_operations_next")} SELECT request_uri, verb, n_events, winner AS new_op_id FROM winners)
WHERE old_op_id IS DISTINCT FROM new_op_id GROUP BY ALL"""


def catalog_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the traffic whose operation would change with the next catalog release."""
    next_catalog = read_catalog(spark, data_dir, "api_operations_next")
    return rules.catalog_change_impact(
        *read_log_and_catalog(spark, data_dir), next_catalog
    )


DRAFT_RULE_TRIAL_SQL = f"""WITH {MATCHING_CTES},
draft AS (
    SELECT DISTINCT id, method, regexp, TRY(regexp_matches('', regexp)) IS NOT NULL AS is_valid
    FROM api_operations_draft)
SELECT d.*, if(is_valid, count(k.verb), NULL) AS n_fit,
    if(is_valid, count(k.verb) FILTER (n_bytes IS NULL), NULL) AS n_gained,
    if(is_valid, count(*) FILTER (n_bytes < strlen(d.regexp)), NULL) AS n_taken
FROM draft d LEFT JOIN keys k ON k.method = d.method AND regexp_matches(request_uri, if(is_valid, d.regexp, NULL))
LEFT JOIN winners USING (request_uri, verb) GROUP BY d.id, d.method, d.regexp, is_valid"""


def draft_rule_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys that each draft rule would newly label or take over from an existing rule."""
    return rules.draft_rule_trial(
        *read_log_and_catalog(spark, data_dir),
        Tables(spark, data_dir)["api_operations_draft"],
    )


PATTERN_OVERLAP_PAIRS_SQL = f"""WITH {MATCHING_CTES},
sized AS (SELECT *, count(*) OVER (PARTITION BY regexp) AS n_uris FROM matches)
SELECT a.regexp AS regexp_a, b.regexp AS regexp_b, count(*) AS n_both, a.n_uris AS n_a, b.n_uris AS n_b
FROM sized a JOIN sized b USING (request_uri) WHERE a.regexp < b.regexp GROUP BY ALL"""


def pattern_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of patterns that match at least one logged URI in common."""
    return rules.pattern_overlap_pairs(*read_log_and_catalog(spark, data_dir))


PATTERN_OVERLAP_GROUPS_SQL = f"""WITH RECURSIVE {MATCHING_CTES},
links AS (SELECT DISTINCT a.regexp AS near, b.regexp AS far FROM matches a JOIN matches b USING (request_uri)),
reachable AS (
    SELECT regexp, regexp AS near FROM api_operations UNION SELECT regexp, far FROM reachable JOIN links USING (near)),
grouped AS (SELECT regexp, min(near) AS group_regexp FROM reachable GROUP BY regexp)
SELECT regexp, group_regexp, group_size, group_uris
FROM grouped JOIN (
    SELECT group_regexp, count(DISTINCT regexp) AS group_size, count(DISTINCT request_uri) AS group_uris
    FROM grouped LEFT JOIN matches USING (regexp) GROUP BY group_regexp
) USING (group_regexp)"""


def pattern_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patterns that share URIs into connected components, each of which should be rewritten as a unit."""
    return rules.pattern_overlap_groups(*read_log_and_catalog(spark, data_dir))


def learn_labels_from_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict labels for held-out calls with a model trained on stored labels, without the catalog."""
    return route_model.predict_holdout(read_log(spark, data_dir))


def suggest_labels_for_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely known operation for each pending call that matches no rule."""
    return route_model.suggest_labels(*read_log_and_catalog(spark, data_dir))


def mine_rule_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose rules for the calls that the catalog doesn't match."""
    return templates.mine_rule_templates(*read_log_and_catalog(spark, data_dir))


def mined_rule_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the mined rules on the full log, to show which would also take over calls from existing rules."""
    events, catalog = read_log_and_catalog(spark, data_dir)
    return rules.draft_rule_trial(
        events, catalog, templates.mine_rule_templates(events, catalog)
    )
