"""Queries that write text dumps and validate dump lines stored in a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType, TimestampType

from routemark.functions.dump_text import ESCAPES
from routemark.plans import cloning, loading
from routemark.schemas import EVENTS, JSON_COLUMNS, RULES, required_columns
from routemark.session import new_scratch_folder
from routemark.sources.dumps import line_errors
from routemark.sources.tables import Tables
from routemark.sources.text import read_lines

_TIME = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?[+-][01]\d(:[0-5]\d)?"
# DuckDB's json_valid accepts NaN and trailing commas; these two patterns are used to reject them.
_JSON_STRING = r'"([^"\\]|\\.)*"'
_LAX_JSON = r"(?i)nan|inf|,\s*[\]}]"


def decoded_dump_sql(dump: str, schema: StructType) -> str:
    """Build CTEs that parse dump lines into ``<dump>_faults`` (validation errors) and ``<dump>_rows`` (valid rows)."""
    unescape_cases = " ".join(
        f"WHEN '{escape}' THEN chr({ord(char)})" for char, escape in ESCAPES.items()
    )
    casts = {"audit_id": "lower({})"} | dict.fromkeys(
        ["request_ts", "stage_ts"], "TRY_CAST({} AS TIMESTAMPTZ)"
    )
    column_exprs = ", ".join(
        casts.get(name, "{}").format(f"min(text) FILTER (name = '{name}')")
        + f" AS {name}"
        for name in schema.names
    )
    return rf"""
{dump}_fields AS (
    SELECT *, if(field = '\N', NULL, coalesce(array_to_string(
        [CASE piece {unescape_cases} WHEN '\\' THEN '\' ELSE piece END FOR piece IN regexp_extract_all(field, '\\.|[^\\]+')],
        ''), '')) AS text
    FROM (
        SELECT line_id, dump_file, unnest({schema.names}) AS name, unnest(string_split(line, chr(9))) AS field
        FROM {dump} WHERE len(string_split(line, chr(9))) = {len(schema)})),
{dump}_faults AS (
    SELECT line_id, dump_file, name AS column_name, CASE
        WHEN NOT regexp_full_match(field, '\\N|([^\\]|\\[\\bfnrtv])*') THEN 'bad_escape'
        WHEN text IS NULL THEN if(name IN {required_columns(schema)}, 'null_value', NULL)
        WHEN name = 'audit_id' AND TRY_CAST(text AS UUID)::VARCHAR IS DISTINCT FROM lower(text) THEN 'bad_uuid'
        WHEN name IN {JSON_COLUMNS}
            AND (NOT json_valid(text)
                OR regexp_matches(regexp_replace(text, '{_JSON_STRING}', '0', 'g'), '{_LAX_JSON}'))
            THEN 'bad_json'
        WHEN name IN ('request_ts', 'stage_ts') AND (TRY_CAST(text AS TIMESTAMPTZ) IS NULL OR text LIKE '0000%'
            OR NOT regexp_full_match(text, '{_TIME}'))
            THEN 'bad_timestamp' END AS fault
    FROM {dump}_fields WHERE fault IS NOT NULL
    UNION ALL
    SELECT line_id, dump_file, '*', 'field_count' FROM {dump} ANTI JOIN {dump}_fields USING (line_id)),
{dump}_rows AS (
    SELECT line_id, dump_file, {column_exprs}
    FROM {dump}_fields ANTI JOIN {dump}_faults USING (line_id) GROUP BY line_id, dump_file)"""


DECODED_EVENT_DUMP = decoded_dump_sql("event_dump", EVENTS)
DECODED_CATALOG_DUMP = decoded_dump_sql("catalog_dump", RULES)

EVENT_DUMP_FAULTS_SQL = f"WITH {DECODED_EVENT_DUMP} SELECT * FROM event_dump_faults"


def event_dump_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation errors in the event dumps, by line and column."""
    return line_errors(Tables(spark, data_dir)["event_dump"], EVENTS)


CLONE_FROM_DUMPS_SQL = f"""WITH {DECODED_EVENT_DUMP}, {DECODED_CATALOG_DUMP},
judged AS (
    SELECT 'audit_events' AS table_name, dump_file, line_id,
        line_id NOT IN (SELECT min(line_id) FROM event_dump_rows GROUP BY dump_file, audit_id, stage) AS is_bad
    FROM event_dump
    UNION ALL
    SELECT 'api_operations', dump_file, line_id, line_id IN (SELECT line_id FROM catalog_dump_faults) FROM catalog_dump)
SELECT table_name, dump_file, count(*) AS n_lines, count(*) FILTER (is_bad) AS n_bad,
    min(line_id) FILTER (is_bad) AS first_bad_line, if(n_bad = 0, n_lines, 0) AS n_loaded
FROM judged GROUP BY table_name, dump_file"""


def clone_from_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dump files, rejecting any file with an invalid line, and return a load summary per file."""
    tables = Tables(spark, data_dir)
    return cloning.clone_dumps(
        tables["event_dump"], tables["catalog_dump"], new_scratch_folder(spark, "clone")
    )


def _dumped_lines_sql(table: str, schema: StructType) -> str:
    utc_template = "rtrim(rtrim(strftime(make_timestamp(epoch_us({})), '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') || '+00'"
    column_exprs = ", ".join(
        (
            utc_template.format(field.name)
            if field.dataType == TimestampType()
            else field.name
        )
        for field in schema
    )
    escape_expr = r"replace(text, '\', '\\')"
    for char, escape in ESCAPES.items():
        escape_expr = f"replace({escape_expr}, chr({ord(char)}), '{escape}')"
    return rf"""
SELECT '{table}' AS table_name, array_to_string([coalesce({escape_expr}, '\N') FOR text IN [{column_exprs}]], chr(9)) AS line
FROM {table}"""


DUMP_TABLES_SQL = f"{_dumped_lines_sql('audit_events', EVENTS)} UNION ALL {_dumped_lines_sql('api_operations', RULES)}"


def dump_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the log and the catalog as text, and read the lines back."""
    tables = Tables(spark, data_dir)
    dump_dirs = loading.dump_tables(
        tables["audit_events"],
        tables["api_operations"],
        new_scratch_folder(spark, "dumps"),
    )
    events, rules = (
        read_lines(spark, path).withColumn("table_name", lit(name))
        for name, path in dump_dirs.items()
    )
    return events.union(rules).select("table_name", "line")
