"""DuckDB common table expressions (CTEs) shared by the reference SQL queries."""

from routemark.functions.verbs import VERB_METHODS
from routemark.schemas import EVENT_COLUMNS, EVENTS, required_columns

COLUMNS = ", ".join(EVENT_COLUMNS)
IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in required_columns(EVENTS))
METHOD = (
    "CASE verb "
    + " ".join(
        f"WHEN '{verb}' THEN '{method}'" for verb, method in VERB_METHODS.items()
    )
    + " END"
)


def build_matching_ctes(
    events: str = "audit_events", rules: str = "api_operations"
) -> str:
    """Build CTEs matching all URIs against all patterns: ``keys``, ``matches``, ``match_lists``, ``fits``, ``winners``.

    ``classified`` is the log after classification, and ``calls`` has each matched event labelled by its winning rule.
    """
    return f"""
keys AS (
    SELECT request_uri, verb, {METHOD} AS method, count(*) AS n_events, count(*) - count(op_id) AS n_pending
    FROM {events} GROUP BY request_uri, verb),
matches AS (
    SELECT request_uri, regexp
    FROM (SELECT DISTINCT request_uri FROM keys)
    JOIN (SELECT DISTINCT regexp FROM {rules}) ON regexp_matches(request_uri, regexp)),
match_lists AS (SELECT request_uri, list(regexp ORDER BY regexp) AS regexps FROM matches GROUP BY request_uri),
fits AS (
    SELECT keys.*, id, regexp, strlen(regexp) AS n_bytes
    FROM keys JOIN matches USING (request_uri) JOIN {rules} USING (method, regexp)),
winners AS (
    SELECT *, if(regexp = '', '', id) AS winner FROM fits
    QUALIFY row_number() OVER (PARTITION BY request_uri, verb ORDER BY n_bytes DESC, id, regexp) = 1),
classified AS (
    SELECT e.* REPLACE (if(n_pending > 0, winner, op_id) AS op_id)
    FROM {events} e LEFT JOIN winners USING (request_uri, verb)),
calls AS (SELECT e.* REPLACE (winner AS op_id) FROM {events} e JOIN winners USING (request_uri, verb))"""


MATCHING_CTES = build_matching_ctes()

STORED_LABELS_CTE = """
stored AS (
    SELECT request_uri, verb, min(op_id) AS least_label, max(op_id) AS greatest_label
    FROM audit_events WHERE op_id IS NOT NULL GROUP BY request_uri, verb)"""
