"""Compare approximate aggregations and samples with exact results."""

from collections import defaultdict

import pytest

from routemark.queries import labels, usage
from routemark.queries.definitions import MATCHING_CTES
from routemark.queries.inputs import read_log
from routemark.reports.labels import review_sample
from tests import awkward
from tests.helpers import (
    assert_same_table,
    row_multiset,
    physical_plan,
    run_sql,
    write_tables,
)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return f"{data_root}/sf0.01"
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.TABLES)


def assert_close(estimated, exact, n_exact_columns):
    """Assert that the first ``n_exact_columns`` match and the rest are within max(5%, 2). Zero counts must be exact."""
    estimates = {
        row[:n_exact_columns]: row[n_exact_columns:] for row in row_multiset(estimated)
    }
    exact_counts = {
        row[:n_exact_columns]: row[n_exact_columns:] for row in row_multiset(exact)
    }
    assert estimates.keys() == exact_counts.keys()
    for key, counts in exact_counts.items():
        for estimate, count in zip(estimates[key], counts, strict=True):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0)


def test_approx_label_progress_is_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT if(grouping(testrun_id), 'all', 'run'), testrun_id, count(*),
            count(DISTINCT (request_uri, verb)) FILTER (op_id IS NOT NULL),
            count(DISTINCT (request_uri, verb)) FILTER (op_id IS NULL)
        FROM audit_events GROUP BY ROLLUP (testrun_id)"""
    assert_close(
        usage.approx_label_progress(spark, data_dir), run_sql(exact_sql, data_dir), 3
    )


def test_approx_weekly_reach_is_within_tolerance(spark, data_dir):
    exact_sql = """
        WITH dated AS (
            SELECT op_id, (request_ts AT TIME ZONE 'UTC')::DATE AS day, request_uri FROM audit_events
            WHERE op_id IS NOT NULL AND request_ts IS NOT NULL)
        SELECT op_id, today, count(*) FILTER (day = today), count(DISTINCT request_uri)
        FROM (SELECT DISTINCT op_id, day AS today FROM dated) JOIN dated USING (op_id)
        WHERE day BETWEEN today - 6 AND today GROUP BY ALL"""
    assert_close(
        usage.approx_operation_reach(spark, data_dir), run_sql(exact_sql, data_dir), 3
    )


def test_approx_latency_percentiles_are_within_tolerance(spark, data_dir):
    exact_sql = f"""WITH {MATCHING_CTES}
        SELECT op_id, list_sort(list(epoch_us(stage_ts) - epoch_us(request_ts))) FROM calls
        WHERE stage = 'ResponseComplete' AND stage_ts >= request_ts GROUP BY op_id"""
    latencies = dict(row_multiset(run_sql(exact_sql, data_dir)).keys())
    rows = usage.approx_operation_latency(spark, data_dir).collect()
    exact_stats = {
        op_id: (len(durations), durations[-1]) for op_id, durations in latencies.items()
    }
    assert {row.op_id: (row.n_timed, row.max_us) for row in rows} == exact_stats
    for row in rows:
        for quantile, estimate in (
            (0.5, row.p50_us),
            (0.95, row.p95_us),
            (0.99, row.p99_us),
        ):
            ranks = [
                rank
                for rank, latency in enumerate(latencies[row.op_id], 1)
                if latency == estimate
            ]
            assert any(
                abs(rank - quantile * row.n_timed) <= 0.005 * row.n_timed + 1
                for rank in ranks
            )


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark, data_root):
    folder = f"{data_root}/sf0.1"
    assert_same_table(
        usage.approx_hot_keys(spark, folder), run_sql(usage.APPROX_HOT_KEYS_SQL, folder)
    )


def test_review_sample_is_stratified_unbiased_and_deterministic(spark, data_root):
    folder = f"{data_root}/sf0.1"
    keys_by_label = defaultdict(list)
    for uri, verb, label, _ in sorted(
        row_multiset(run_sql(labels.LABEL_MAPPING_SQL, folder))
    ):
        keys_by_label[label].append((uri, verb))
    sample = labels.label_review_sample(spark, folder)
    rows = sample.collect()
    assert sorted((row.op_id, row.slot, row.n_keys) for row in rows) == sorted(
        (label, slot + 1, len(keys))
        for label, keys in keys_by_label.items()
        for slot in range(min(20, len(keys)))
    )
    draws = {
        (
            row.op_id,
            keys_by_label[row.op_id].index((row.request_uri, row.verb)),
            row.n_keys,
        )
        for row in rows
    }
    assert len(draws) == len(rows)
    relative_ranks = [
        (position + 0.5) / n_keys for _, position, n_keys in draws if n_keys > 20
    ]
    assert (
        abs(sum(relative_ranks) / len(relative_ranks) - 0.5)
        <= 1.5 / len(relative_ranks) ** 0.5
    )
    assert row_multiset(
        review_sample(read_log(spark, folder).repartition(7))
    ) == row_multiset(sample)
    assert "row_number(), 20, Partial" in physical_plan(sample)
