"""Helpers for building small test tables and comparing results."""

import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from routemark import schemas
from routemark.sources.tables import TABLE_SCHEMAS


def audit_id(number):
    return f"00000000-0000-4000-8000-{number:012x}"


def event(number, verb, uri, op_id=None, stage="ResponseComplete", **overrides):
    defaults = {
        name: "{}" if name in schemas.JSON_COLUMNS else ""
        for name in schemas.required_columns(schemas.EVENTS)
    }
    fields = {
        "audit_id": audit_id(number),
        "stage": stage,
        "verb": verb,
        "request_uri": uri,
        "op_id": op_id,
    }
    return dict.fromkeys(schemas.EVENT_COLUMNS) | defaults | fields | overrides


def make_rule(op_id, method, regexp, **overrides):
    return (
        dict.fromkeys(schemas.RULES.names, "")
        | {"id": op_id, "method": method, "regexp": regexp}
        | overrides
    )


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema.toNullable()))


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_events_df(spark, rows):
    return make_df(spark, rows, schemas.EVENTS)


def make_rules_df(spark, rows):
    return make_df(spark, rows, schemas.RULES)


def write_tables(folder, tables):
    """Write all standard tables to ``folder`` as Parquet. Those missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def row_multiset(table):
    """Return the rows of a Spark DataFrame or Arrow table as a multiset of tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = zip(*(column.to_pylist() for column in table.columns))
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def labels(events_df):
    """Map each event's primary key to its label, asserting that keys are unique."""
    rows = events_df.select("audit_id", "stage", "op_id").collect()
    labels_by_key = {(row.audit_id, row.stage): row.op_id for row in rows}
    assert len(labels_by_key) == len(rows)
    return labels_by_key


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual, expected):
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.column_names == expected.column_names
    assert row_multiset(actual) == row_multiset(expected)


def read_folder_text(folder):
    """Return the text of a folder's part files, concatenated in filename order."""
    return b"".join(
        part.read_bytes() for part in sorted(Path(folder).glob("part-*"))
    ).decode()


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_setting(spark, name, value):
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def work_done(spark):
    """Yield stage metrics, populated on exit: ``rows_read``, ``bytes_shuffled`` and ``scans`` (stages with input)."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage in map(
        jvm_sc.statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    ):
        rows_read = stage.inputRecords()
        metrics.update(
            rows_read=rows_read,
            scans=int(rows_read > 0),
            bytes_shuffled=stage.shuffleWriteBytes(),
        )
