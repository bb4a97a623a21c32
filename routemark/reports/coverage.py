"""API test coverage reports.

``calls`` are events with the operation they called as ``op_id``, usually ``Catalog.by_winner(events)``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bit_count,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    grouping_id,
    size,
    when,
    zeroifnull,
)

from routemark.functions.columns import all_not_null
from routemark.functions.json_text import field_paths
from routemark.functions.uris import parameter_names
from routemark.operators.skew import add_row_numbers, skew_join
from routemark.session import materialize

_API_AREA_COLUMNS = ["category", "api_group", "version"]


def api_coverage_rollup(calls: DataFrame, rules: DataFrame) -> DataFrame:
    """Count total, called and tested operations by category, API group and version, with subtotals."""
    called_ops = calls.groupBy(col("op_id").alias("id")).agg(
        bool_or(col("test_name").isNotNull()).alias("is_tested")
    )
    area_counts = (
        rules.join(called_ops, "id", "left")
        .rollup(*_API_AREA_COLUMNS)
        .agg(
            (len(_API_AREA_COLUMNS) - bit_count(grouping_id())).alias("depth"),
            count_distinct("id").alias("n_operations"),
            count_distinct(when(col("is_tested").isNotNull(), col("id"))).alias(
                "n_called"
            ),
            count_distinct(when(col("is_tested"), col("id"))).alias("n_tested"),
        )
    )
    tested_share = (col("n_tested") / col("n_operations")).alias("tested_share")
    return area_counts.select(
        "depth",
        *_API_AREA_COLUMNS,
        "n_operations",
        "n_called",
        "n_tested",
        tested_share
    )


def untested_operations(calls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the operations that no test calls, with their non-test traffic."""
    traffic = calls.groupBy("op_id").agg(
        count("test_name").alias("n_test_events"),
        count_distinct("audit_id").alias("n_requests"),
        count_distinct("user_agent").alias("n_agents"),
        F.max("request_ts").alias("last_ts"),
    )
    operations = (
        rules.select(col("id").alias("op_id"))
        .distinct()
        .join(traffic, "op_id", "left")
        .fillna(0)
    )
    return operations.filter(col("n_test_events") == 0).drop("n_test_events")


def operations_by_test(calls: DataFrame) -> DataFrame:
    """Return one row per test and operation it calls. ``sole_test`` flags operations covered by only one test."""
    by_test_and_op = calls.filter(all_not_null("test_name")).groupBy(
        "test_name", "op_id"
    )
    counts = by_test_and_op.agg(
        count_distinct("audit_id").alias("n_requests"),
        count_distinct("testrun_id").alias("n_runs"),
    )
    matrix = materialize(counts, "test-matrix")
    sole_test_flags = matrix.groupBy("op_id").agg((count("*") == 1).alias("sole_test"))
    return skew_join(matrix, sole_test_flags, ["op_id"]).select(
        *matrix.columns, "sole_test"
    )


def coverage_changes(calls: DataFrame) -> DataFrame:
    """Count each test run's operations gained and lost since the previous run, and covered for the first time.

    Runs are ordered by start time.
    """
    runs = calls.filter(all_not_null("testrun_id")).groupBy("testrun_id")
    runs = runs.agg(
        F.min("request_ts").alias("started"), collect_set("op_id").alias("operations")
    )
    runs = runs.withColumn("is_undated", col("started").isNull())
    runs = add_row_numbers(runs, [], ["is_undated", "started", "testrun_id"], "place")
    previous_runs = runs.select(
        (col("place") + 1).alias("place"), col("operations").alias("previous")
    )
    run_ops = runs.select("place", explode("operations").alias("op_id"))
    first_seen = run_ops.groupBy("op_id").agg(F.min("place").alias("place"))
    joined = runs.join(previous_runs, "place", "left").join(
        first_seen.groupBy("place").count(), "place", "left"
    )
    previous_ops = coalesce("previous", array())
    return joined.select(
        "testrun_id",
        "started",
        size("operations").cast("long").alias("n_operations"),
        size(array_except("operations", previous_ops)).cast("long").alias("n_gained"),
        size(array_except(previous_ops, "operations")).cast("long").alias("n_lost"),
        zeroifnull("count").alias("n_first"),
    )


def query_parameter_coverage(calls: DataFrame) -> DataFrame:
    """Count the requests and tests that use each query parameter, per operation."""
    uri = col("request_uri")
    return _feature_coverage(
        calls.filter(uri.contains("?")), parameter_names(uri), "param_name"
    )


def payload_field_coverage(calls: DataFrame) -> DataFrame:
    """Count the requests and tests that set each request body field, per operation."""
    body = col("requestspec")
    return _feature_coverage(
        calls.filter(body.contains(":")), field_paths(body), "field_path"
    )


def _feature_coverage(
    calls: DataFrame, features: Column, output_column: str
) -> DataFrame:
    by_feature = calls.select(
        "op_id", "audit_id", "test_name", explode(features).alias(output_column)
    ).groupBy("op_id", output_column)
    return by_feature.agg(
        count_distinct("audit_id").alias("n_requests"),
        count_distinct("test_name").alias("n_tests"),
    )
