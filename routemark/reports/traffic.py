"""Traffic reports: request counts, top operations per client and error rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    row_number,
    sort_array,
    substring_index,
    try_divide,
)

from routemark.functions.columns import evaluate_once
from routemark.functions.json_text import status_code

FINAL_STAGES = ["ResponseComplete", "Panic"]


def operation_hit_counts(calls: DataFrame) -> DataFrame:
    """Return the event count, request count and time range per ``op_id``. Pending events are grouped under null."""
    return calls.groupBy("op_id").agg(
        count("*").alias("n_events"),
        count_distinct("audit_id").alias("n_requests"),
        F.min("request_ts").alias("first_ts"),
        F.max("request_ts").alias("last_ts"),
    )


def client_top_operations(calls: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` operations by request count for each client program."""
    client = substring_index(coalesce("user_agent", lit("")), "/", 1).alias("client")
    counts = calls.groupBy(client, "op_id").agg(
        count_distinct("audit_id").alias("n_requests")
    )
    rank_window = Window.partitionBy("client").orderBy(desc("n_requests"), "op_id")
    ranked = counts.withColumn("place", row_number().over(rank_window))
    return ranked.filter(col("place") <= top_n).select(
        "client", col("place").cast("long"), "op_id", "n_requests"
    )


def operation_error_rates(calls: DataFrame) -> DataFrame:
    """Return the error rate (HTTP status >= 400) and distinct status codes of each operation's final responses."""
    final_events = calls.filter(col("stage").isin(FINAL_STAGES))
    final_events = final_events.withColumn(
        "code", evaluate_once(status_code(col("responsestatus")))
    )
    n_coded = count("code")
    n_errors = count_if(col("code") >= 400)
    return final_events.groupBy("op_id").agg(
        count("*").alias("n_events"),
        n_coded.alias("n_coded"),
        n_errors.alias("n_errors"),
        try_divide(n_errors, n_coded).alias("error_rate"),
        sort_array(collect_set("code")).alias("codes"),
    )
