from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from routemark.operators import backfill, keys, labelling
from routemark.operators.matching import Catalog
from routemark.schemas import EVENT_COLUMNS
from routemark.session import materialize, new_scratch_folder, scratch_space
from tests import samples
from tests.helpers import (
    audit_id,
    row_multiset,
    event,
    make_events_df,
    labels,
    physical_plan,
    make_rule,
    make_rules_df,
    work_done,
)

UPDATE_JOBS = {
    "classify": labelling.classify,
    "by_key": backfill.backfill_by_key,
    "by_request": backfill.backfill_by_request,
    "propagate": lambda events, _: labelling.propagate_labels(events),
}


@pytest.mark.parametrize("joins", ["broadcast", "shuffled"])
@pytest.mark.parametrize("job", UPDATE_JOBS)
def test_update_sets_expected_labels_and_preserves_other_columns(
    request, log, catalog, job, joins
):
    if joins == "shuffled":
        request.getfixturevalue("no_broadcast")
    updated = materialize(UPDATE_JOBS[job](log, catalog), "updated")
    assert updated.columns == EVENT_COLUMNS
    assert labels(updated) == samples.expected_labels(job)
    assert row_multiset(updated.drop("op_id")) == row_multiset(log.drop("op_id"))


@pytest.mark.parametrize("job", UPDATE_JOBS)
def test_update_is_idempotent(spark, catalog, job):
    expected = samples.expected_labels(job)
    labelled = make_events_df(
        spark,
        [
            row | {"op_id": expected[row["audit_id"], row["stage"]]}
            for row in samples.EVENTS
        ],
    )
    assert labels(UPDATE_JOBS[job](labelled, catalog)) == expected


def test_classify_ignores_rule_order_and_duplicates(spark, log):
    reordered_catalog = Catalog(make_rules_df(spark, samples.RULES[::-1] * 2))
    assert labels(
        labelling.classify(log.repartition(5), reordered_catalog)
    ) == samples.expected_labels("classify")


def test_empty_catalog_leaves_labels_unchanged(spark, log):
    assert labels(
        labelling.classify(log, Catalog(make_rules_df(spark, [])))
    ) == samples.expected_labels("stored")


def test_classify_does_not_shuffle_log(log, catalog):
    assert "Exchange hashpartitioning" not in physical_plan(
        labelling.classify(log, catalog)
    )


def test_batch_limit_is_applied_before_deduplication(log, catalog):
    events = log.filter(col("audit_id").isin(audit_id(1), audit_id(4)))
    assert backfill.key_batch(events, catalog, 2).collect() == [
        ("/api/v1/pods", "list", "listPods")
    ]
    assert backfill.key_batch(events, catalog, 3).count() == 2
    assert backfill.request_batch(events, catalog, 2).collect() == [
        (audit_id(1), "listPods")
    ]


def test_backfill_then_propagate_avoids_redundant_scans(spark, no_broadcast):
    catalog = Catalog(make_rules_df(spark, [make_rule("read", "get", "^/known")]))
    rows = [
        event(i, "get", f"/known/{i}" if i % 10 else "/other", None if i else "hand")
        for i in range(200)
    ]
    events = materialize(make_events_df(spark, rows).coalesce(1), "log")
    scratch_dir = Path(new_scratch_folder(spark, "x")).parent
    paths_before = set(scratch_dir.iterdir())
    with work_done(spark) as metrics, scratch_space(spark):
        source_counts = row_multiset(
            backfill.backfill_then_propagate(events, catalog).select(
                "op_id", "label_source"
            )
        )
    assert source_counts == {
        ("read", "request"): 180,
        ("hand", "donor"): 19,
        ("hand", "stored"): 1,
    }
    assert len(rows) <= metrics["rows_read"] < 8.5 * len(rows)
    assert set(scratch_dir.iterdir()) == paths_before


@pytest.mark.parametrize("joins", ["broadcast", "shuffled"])
def test_backfill_then_propagate_handles_null_keys_duplicates_and_no_pending_events(
    request, spark, joins
):
    if joins == "shuffled":
        request.getfixturevalue("no_broadcast")
    catalog = Catalog(make_rules_df(spark, [make_rule("read", "get", "^/known")]))
    cases = [
        (event(1, "get", "/blank", ""), [("", "stored")]),
        (event(2, "get", "/known"), [("read", "request")]),
        (event(2, "get", "/moved", stage="Panic"), [("read", "request")]),
        (event(2, None, None, stage="RequestReceived"), [("read", "request")]),
        (event(3, "get", "/moved"), [("read", "donor")]),
        (event(4, "get", "/blank"), [("", "donor")]),
        (event(5, None, None), [(None, "none")]),
        (event(6, "get", "/known", stage=None), [(None, "none")]),
        (event(7, "get", "/known", audit_id=None), [(None, "none")]),
        *[(event(8, "get", "/known"), [("read", "request")] * 2)] * 2,
    ]
    for subset in (cases, cases[:2], cases[:1], []):
        updated = backfill.backfill_then_propagate(
            make_events_df(spark, [row for row, _ in subset]), catalog
        )
        expected = Counter(
            (row["audit_id"], row["stage"], *outcome)
            for row, outcomes in subset
            for outcome in outcomes
        )
        assert (
            row_multiset(updated.select("audit_id", "stage", "op_id", "label_source"))
            == expected
        )


@pytest.mark.parametrize(
    ("wanted", "numbers"),
    [
        ({"audit_id": audit_id(1)}, [1, 1]),
        ({"request_uri": "/api/v1/pods/p2"}, [11, 12, 13]),
        ({"request_uri": "/api/v1/pods/p2", "verb": "get"}, [11, 12]),
        ({"op_id": "manual"}, [13]),
        ({"op_id": "MANUAL"}, []),
    ],
)
def test_lookups_by_value_and_by_table(spark, log, wanted, numbers):
    matched = keys.lookup_events(log, spark.createDataFrame([wanted, wanted]))
    assert sorted(row.audit_id for row in matched.collect()) == [
        audit_id(number) for number in numbers
    ]
    assert row_multiset(keys.find_events(log, **wanted)) == row_multiset(matched)


def test_filter_by_label_state_separates_pending_and_labelled_events(log):
    assert [
        keys.filter_by_label_state(log, pending).count() for pending in (True, False)
    ] == [17, 2]
