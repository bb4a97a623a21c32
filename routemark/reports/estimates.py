"""Approximate reports that shuffle mergeable sketches instead of distinct values."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    date_from_unix_date,
    explode,
    floor,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    unix_seconds,
    when,
    xxhash64,
)

from routemark.functions.columns import (
    all_not_null,
    is_labelled,
    is_pending,
    latency_us,
)
from routemark.operators.keys import key_traffic
from routemark.schemas import KEY

# 2^14 buckets give a standard error under 1%, so a 5% error is about six standard deviations.
SKETCH_BITS = 14
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def label_progress(events: DataFrame) -> DataFrame:
    """Estimate the number of labelled (``found``) and pending (``not_found``) keys, per test run and overall."""
    key_hash = xxhash64(*KEY)
    run_sketches = events.groupBy("testrun_id").agg(
        count("*").alias("n_events"),
        _hll_sketch(when(is_labelled(), key_hash)).alias("found"),
        _hll_sketch(when(is_pending(), key_hash)).alias("not_found"),
    )
    totals = run_sketches.rollup("testrun_id").agg(
        when(grouping("testrun_id") == 1, "all").otherwise("run").alias("scope"),
        F.sum("n_events").alias("n_events"),
        _estimate_distinct_count("found").alias("found"),
        _estimate_distinct_count("not_found").alias("not_found"),
    )
    return totals.select("scope", *run_sketches.columns)


def daily_uri_summaries(events: DataFrame) -> DataFrame:
    """Compute ``n_events`` and an HLL sketch of ``uris`` per stored label and UTC day, to be saved for reuse."""
    utc_date = date_from_unix_date(
        floor(unix_seconds("request_ts") / 86_400).cast("int")
    )
    by_day = events.filter(all_not_null("op_id", "request_ts")).groupBy(
        "op_id", utc_date.alias("call_date")
    )
    # Hash the URIs first: HLL sketches ignore the empty string, which also counts as a URI.
    return by_day.agg(
        count("*").alias("n_events"), _hll_sketch(xxhash64("request_uri")).alias("uris")
    )


def weekly_reach(summaries: DataFrame) -> DataFrame:
    """Estimate distinct URIs per label over each day and the six before it, using only ``daily_uri_summaries``."""
    exploded = summaries.withColumn("days_later", explode(sequence(lit(0), lit(6))))
    rolling_counts = exploded.groupBy(
        "op_id", date_add("call_date", "days_later").alias("call_date")
    ).agg(
        F.sum(when(col("days_later") == 0, col("n_events"))).alias("n_events"),
        _estimate_distinct_count("uris").alias("uris_week"),
    )
    return rolling_counts.filter(all_not_null("n_events"))


def hot_keys(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return exact counts for keys with at least ``min_share`` of all events, without shuffling rare keys.

    Each Arrow batch emits only the keys that make up at least ``min_share / 2`` of its rows. This underestimates
    a key's overall share by less than ``min_share / 2``, so every hot key is among the at most ``2 / min_share``
    candidates. A second pass counts those candidates exactly.
    """

    def count_frequent_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.RecordBatch.from_struct_array(batch.column(0).value_counts())
            yield counts.filter(pc.field("counts") >= len(batch) * min_share / 2)

    key_hash = xxhash64(*KEY)
    n_total = events.count()
    batch_counts = events.select(key_hash.alias("key_hash")).mapInArrow(
        count_frequent_keys, "values long, counts long"
    )
    approx_counts = batch_counts.groupBy("values").agg(F.sum("counts").alias("n_seen"))
    candidates = broadcast(
        approx_counts.filter(col("n_seen") >= n_total * min_share / 2)
    )
    counts = key_traffic(
        events.join(candidates, key_hash == col("values"), "left_semi")
    )
    return counts.withColumn("n_total", lit(n_total).cast("long")).filter(
        col("n_events") / n_total >= min_share
    )


def operation_latency(calls: DataFrame) -> DataFrame:
    """Estimate median and tail latency of completed responses per ``op_id``, in microseconds."""
    completed_calls = calls.filter(
        (col("stage") == "ResponseComplete") & (latency_us() >= 0)
    )
    percentiles = percentile_approx(
        latency_us(), [0.5, 0.95, 0.99], PERCENTILE_ACCURACY
    )
    return completed_calls.groupBy("op_id").agg(
        count("*").alias("n_timed"),
        *[
            percentiles[i].alias(name)
            for i, name in enumerate(["p50_us", "p95_us", "p99_us"])
        ],
        F.max(latency_us()).alias("max_us"),
    )


def _hll_sketch(values: Column) -> Column:
    return hll_sketch_agg(values, SKETCH_BITS)


def _estimate_distinct_count(sketch_column: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_column))
