"""Queries on API usage and test coverage."""

from pyspark.sql import DataFrame, SparkSession

from routemark.operators.labelling import classify
from routemark.queries.definitions import MATCHING_CTES
from routemark.queries.inputs import read_log_and_catalog, read_calls, read_log
from routemark.reports import coverage, estimates, suites, traffic
from routemark.schemas import LABEL_COLUMNS
from routemark.session import new_scratch_folder
from routemark.sources.snapshots import Snapshots
from routemark.sources.tables import Tables

OPERATION_HIT_COUNTS_SQL = f"""WITH {MATCHING_CTES}
SELECT op_id, count(*) AS n_events, count(DISTINCT audit_id) AS n_requests,
    min(request_ts) AS first_ts, max(request_ts) AS last_ts
FROM classified GROUP BY op_id"""


def operation_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the log and count events per operation. This is the primary usage query."""
    events, catalog = read_log_and_catalog(spark, data_dir)
    return traffic.operation_hit_counts(
        classify(events.select(*LABEL_COLUMNS, "request_ts"), catalog)
    )


CLIENT_TOP_OPERATIONS_SQL = f"""WITH {MATCHING_CTES}
SELECT client, row_number() OVER (PARTITION BY client ORDER BY n_requests DESC, op_id) AS place, op_id, n_requests
FROM (
    SELECT split_part(coalesce(user_agent, ''), '/', 1) AS client, op_id, count(DISTINCT audit_id) AS n_requests
    FROM calls GROUP BY ALL)
QUALIFY place <= 10"""


def client_top_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten operations by request count for each client."""
    return traffic.client_top_operations(read_calls(spark, data_dir))


OPERATION_ERROR_RATES_SQL = f"""WITH {MATCHING_CTES},
members AS (
    SELECT op_id, TRY(json_extract(responsestatus, '$.code'))::VARCHAR AS member
    FROM calls WHERE stage IN ('ResponseComplete', 'Panic'))
SELECT op_id, count(*) AS n_events, count(code) AS n_coded, count(*) FILTER (code >= 400) AS n_errors,
    n_errors / nullif(n_coded, 0) AS error_rate, list_sort(list_distinct(list(code))) AS codes
FROM (SELECT op_id, if(regexp_full_match(member, '[1-5][0-9][0-9]'), member, NULL)::INTEGER AS code FROM members)
GROUP BY op_id"""


def operation_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error rate and response status codes for each operation."""
    return traffic.operation_error_rates(read_calls(spark, data_dir))


API_COVERAGE_ROLLUP_SQL = f"""WITH {MATCHING_CTES}
SELECT (3 - grouping(category) - grouping(api_group) - grouping(version))::INTEGER AS depth,
    category, api_group, version,
    count(DISTINCT id) AS n_operations, count(DISTINCT op_id) AS n_called,
    count(DISTINCT op_id) FILTER (test_name IS NOT NULL) AS n_tested, n_tested / n_operations AS tested_share
FROM api_operations LEFT JOIN calls ON op_id = id
GROUP BY ROLLUP (category, api_group, version) HAVING n_operations > 0"""


def api_coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the API is called and tested, with subtotals."""
    return coverage.api_coverage_rollup(
        read_calls(spark, data_dir), Tables(spark, data_dir)["api_operations"]
    )


UNTESTED_OPERATIONS_SQL = f"""WITH {MATCHING_CTES}
SELECT id AS op_id, count(DISTINCT audit_id) AS n_requests, count(DISTINCT user_agent) AS n_agents,
    max(request_ts) AS last_ts
FROM api_operations LEFT JOIN calls ON calls.op_id = id GROUP BY id HAVING count(test_name) = 0"""


def untested_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operations that no test calls, with their non-test traffic."""
    return coverage.untested_operations(
        read_calls(spark, data_dir), Tables(spark, data_dir)["api_operations"]
    )


OPERATIONS_BY_TEST_SQL = f"""WITH {MATCHING_CTES}
SELECT test_name, op_id, count(DISTINCT audit_id) AS n_requests, count(DISTINCT testrun_id) AS n_runs,
    count(*) OVER (PARTITION BY op_id) = 1 AS sole_test
FROM calls WHERE test_name IS NOT NULL GROUP BY test_name, op_id"""


def operations_by_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coverage matrix of tests and the operations they call."""
    return coverage.operations_by_test(read_calls(spark, data_dir))


COVERAGE_CHANGES_SQL = f"""WITH {MATCHING_CTES},
runs AS (
    SELECT testrun_id, min(request_ts) AS started,
        row_number() OVER (ORDER BY min(request_ts) NULLS LAST, testrun_id) AS place
    FROM calls WHERE testrun_id IS NOT NULL GROUP BY testrun_id),
cells AS (
    SELECT *, lag(place) OVER (PARTITION BY op_id ORDER BY place) AS last_seen
    FROM runs JOIN (SELECT DISTINCT testrun_id, op_id FROM calls) USING (testrun_id))
SELECT testrun_id, started, count(*) AS n_operations,
    count(*) FILTER (last_seen IS DISTINCT FROM place - 1) AS n_gained,
    lag(count(*), 1, 0) OVER (ORDER BY place) - count(*) FILTER (last_seen = place - 1) AS n_lost,
    count(*) - count(last_seen) AS n_first
FROM cells GROUP BY testrun_id, started, place"""


def coverage_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the operations gained, lost and covered for the first time from one test run to the next."""
    return coverage.coverage_changes(read_calls(spark, data_dir))


QUERY_PARAMETER_COVERAGE_SQL = f"""WITH {MATCHING_CTES}
SELECT op_id, split_part(piece, '=', 1) AS param_name,
    count(DISTINCT audit_id) AS n_requests, count(DISTINCT test_name) AS n_tests
FROM (SELECT *, unnest(string_split(regexp_extract(request_uri, '(?s)[?](.*)', 1), '&')) AS piece FROM calls)
WHERE param_name <> '' GROUP BY ALL"""


def query_parameter_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests and tests that use each query parameter, per operation."""
    return coverage.query_parameter_coverage(read_calls(spark, data_dir))


PAYLOAD_FIELD_COVERAGE_SQL = f"""WITH RECURSIVE {MATCHING_CTES},
nodes AS (
    SELECT DISTINCT requestspec, NULL::VARCHAR AS field_path, TRY_CAST(requestspec AS JSON) AS node FROM audit_events
    UNION
    SELECT requestspec, if(json_type(node) = 'ARRAY', field_path, concat_ws('.', field_path, child.key)), child.value
    FROM nodes, json_each(node) child WHERE json_type(node) IN ('OBJECT', 'ARRAY'))
SELECT op_id, field_path, count(DISTINCT audit_id) AS n_requests, count(DISTINCT test_name) AS n_tests
FROM calls JOIN nodes USING (requestspec) WHERE field_path IS NOT NULL GROUP BY ALL"""


def payload_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests and tests that set each request body field, per operation."""
    return coverage.payload_field_coverage(read_calls(spark, data_dir))


_SUITES = """
suites AS MATERIALIZED (
    SELECT test_name, list(DISTINCT op_id) AS operations FROM calls WHERE test_name IS NOT NULL GROUP BY ALL)"""

MINIMAL_TEST_SUITE_SQL = f"""WITH RECURSIVE {MATCHING_CTES}, {_SUITES},
picks AS (
    SELECT 0::BIGINT AS place, '' AS picked, 0::BIGINT AS n_new, []::VARCHAR[] AS covered
    UNION ALL (
    SELECT place + 1, test_name, len(list_distinct(covered || operations)) - len(covered) AS gain,
        list_distinct(covered || operations)
    FROM picks JOIN suites ON NOT list_has_all(covered, operations) ORDER BY gain DESC, test_name LIMIT 1))
SELECT place, picked AS test_name, n_new, len(covered) AS n_covered FROM picks WHERE place > 0"""


def minimal_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a small subset of tests with the same operation coverage as the full suite."""
    return suites.minimal_suite(read_calls(spark, data_dir))


REDUNDANT_TEST_PAIRS_SQL = f"""WITH {MATCHING_CTES}, {_SUITES}
SELECT a.test_name AS test_a, b.test_name AS test_b, len(list_intersect(a.operations, b.operations)) AS n_shared,
    len(list_distinct(a.operations || b.operations)) AS n_either, n_shared / n_either AS similarity
FROM suites a JOIN suites b ON a.test_name < b.test_name WHERE 5 * n_shared >= 4 * n_either"""


def redundant_test_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of tests that call nearly the same operations, by Jaccard similarity."""
    return suites.redundant_pairs(read_calls(spark, data_dir))


def approx_label_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate labelling progress per test run and overall."""
    return estimates.label_progress(read_log(spark, data_dir))


def approx_operation_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches, then use them to estimate distinct URIs per label over a trailing 7-day window."""
    summaries = estimates.daily_uri_summaries(read_log(spark, data_dir))
    store = Snapshots(spark, new_scratch_folder(spark, "daily-summaries"))
    store.publish(summaries)
    return estimates.weekly_reach(store.read(summaries.schema))


APPROX_HOT_KEYS_SQL = """
SELECT request_uri, verb, count(*) AS n_events, (SELECT count(*) FROM audit_events) AS n_total
FROM audit_events GROUP BY request_uri, verb HAVING 500 * n_events >= (SELECT count(*) FROM audit_events)"""


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot keys (heavy hitters) in the log."""
    return estimates.hot_keys(read_log(spark, data_dir))


def approx_operation_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per operation."""
    return estimates.operation_latency(read_calls(spark, data_dir))
