import logging
import re

from pyspark.sql.functions import col, concat, concat_ws, crc32, lit, when

from routemark.learning.route_model import RouteModel, predict_holdout, suggest_labels
from routemark.learning.templates import mine_rule_templates
from routemark.operators.matching import Catalog
from routemark.queries import catalog as queries
from routemark.queries.inputs import read_log_and_catalog
from routemark.reports.diagnostics import keys_without_candidates
from tests import awkward
from tests.helpers import (
    assert_same_table,
    row_multiset,
    event,
    make_events_df,
    make_rules_df,
    run_sql,
    write_tables,
)

NAMES = ["ash", "birch", "cedar", "elm", "fir", "hazel", "larch", "oak"]

HOLDOUT_WITH_BASELINE_SQL = """
    WITH examples AS (
        SELECT request_uri, verb, min(op_id) AS target, right(min(audit_id), 1) IN ('0', '1', '2') AS is_held_out
        FROM audit_events WHERE op_id IS NOT NULL GROUP BY request_uri, verb),
    commonest AS (
        SELECT verb, target AS guess FROM examples WHERE NOT is_held_out GROUP BY verb, target
        QUALIFY row_number() OVER (PARTITION BY verb ORDER BY count(*) DESC, target) = 1)
    SELECT request_uri, verb, target, guess FROM examples LEFT JOIN commonest USING (verb) WHERE is_held_out"""


def test_model_outperforms_per_verb_majority_class_baseline(spark, data_root, caplog):
    folder = f"{data_root}/sf0.01"
    with caplog.at_level(logging.INFO, "routemark"):
        rows = queries.learn_labels_from_uris(spark, folder).collect()
    holdout = list(row_multiset(run_sql(HOLDOUT_WITH_BASELINE_SQL, folder)))
    assert sorted(row[:3] for row in rows) == sorted(row[:3] for row in holdout)
    n_errors = sum(row.predicted_op_id != row.op_id for row in rows)
    assert n_errors <= 0.5 * sum(
        target != baseline_label for _, _, target, baseline_label in holdout
    )
    assert all(0 < row.confidence < 1 for row in rows)
    assert f"held-out accuracy: {len(rows) - n_errors} of {len(rows)}" in caplog.text


def test_holdout_labels_do_not_leak_into_training(spark):
    training = [
        event(16 * i + 5, "get", f"/pods/{name}", "readPod")
        for i, name in enumerate(NAMES)
    ]
    calls = zip(awkward.VERBS * 2, awkward.URIS)
    holdout = [
        event(16 * i, verb, uri, "withheld") for i, (verb, uri) in enumerate(calls)
    ]
    rows = predict_holdout(make_events_df(spark, training + holdout)).collect()
    assert [row.predicted_op_id for row in rows] == ["readPod"] * len(holdout)


def test_prediction_is_null_without_training_examples(spark):
    predictions = predict_holdout(make_events_df(spark, [event(0, "get", "/a", "x")]))
    assert predictions.collect() == [("/a", "get", "x", None, None)]


def test_model_learns_rarest_route_at_high_cardinality(spark):
    route = concat(lit("route"), col("id") % 12_000)
    columns = [
        concat_ws("/", route, "id").alias("request_uri"),
        lit("get").alias("verb"),
        route.alias("op_id"),
    ]
    model = RouteModel.fit(spark.range(35_999).select(*columns))
    assert (
        model.predict(spark.range(47_990, 48_010).select(*columns))
        .filter("predicted_op_id = op_id")
        .count()
        == 20
    )


def test_suggestions_recover_operations_of_held_out_rules(spark, data_root):
    events, catalog = read_log_and_catalog(spark, f"{data_root}/sf0.01")
    masked_regexp = when(crc32("id") % 3 == 0, "^held out").otherwise(col("regexp"))
    suggestions = suggest_labels(
        events, Catalog(catalog.rules.withColumn("regexp", masked_regexp))
    )
    rows = catalog.by_winner(suggestions).collect()
    assert len(rows) > 200
    assert sum(row.suggested_op_id == row.op_id for row in rows) >= 0.8 * len(rows)


def test_suggests_intended_operation_for_near_misses(spark, catalog):
    routes = [("get", ""), ("get", "/status"), ("update", "")]
    matched_calls = [
        (verb, f"/api/v1/pods/{name}{suffix}")
        for name in NAMES
        for verb, suffix in routes
    ]
    near_misses = {
        ("get", "/API/V1/pods/yew/status"): ("readStatus", "same_route"),
        ("get", "//api/v1/pods/yew"): ("readPod", "same_route"),
        ("put", "/api/v1/pods/yew"): ("replacePod", "same_route"),
        ("get", "/api/v2/pods/yew/status"): ("readStatus", "similar_route"),
        ("get", "/old/status"): ("readStatus", "same_resource"),
        ("connect", "/api/v1/pods/yew/status"): ("readStatus", "other_method"),
        ("get", "/api/v2/trees/yew/height"): ("readStatus", "same_layout"),
        ("update", ""): ("replacePod", "same_method"),
    }
    events = make_events_df(
        spark,
        [
            event(number, *call)
            for number, call in enumerate([*matched_calls, *near_misses])
        ],
    )
    rows = suggest_labels(events, catalog).collect()
    assert {
        (row.verb, row.request_uri): (row.suggested_op_id, row.basis) for row in rows
    } == near_misses
    assert all((row.confidence > 0.5) == (row.basis == "same_route") for row in rows)


def test_templates_keep_static_segments_and_parameterise_values(spark, catalog):
    uris = [
        f"/v2/trees/{name}/{suffix}"
        for name in NAMES
        for suffix in ("bark", "leaves?green=1")
    ]
    uris += ["/jobs/17", "/jobs/run-0a1b2c", "/c++/(x).txt", "", "/api/v1/pods"]
    calls = [
        *(event(number, "get", uri) for number, uri in enumerate(uris)),
        event(99, "connect", "/x"),
    ]
    events = make_events_df(spark, calls)
    rows = mine_rule_templates(events, catalog).collect()
    assert {row.path: row.n_keys for row in rows} == {
        "/v2/trees/{name}/bark": 8,
        "/v2/trees/{name}/leaves": 8,
        "/jobs/{name}": 2,
        "/c++/(x).txt": 1,
        "": 1,
    }
    assert all(
        sum(bool(re.search(row.regexp, uri)) for uri in uris) == row.n_keys
        for row in rows
    )


def test_mined_rules_match_all_source_calls_and_generalise_to_larger_log(
    spark, data_root
):
    def count_unmatched(folder, catalog):
        events = read_log_and_catalog(spark, f"{data_root}/{folder}")[0]
        return (
            keys_without_candidates(events, catalog)
            .filter(catalog.method.isNotNull())
            .count()
        )

    base_catalog = read_log_and_catalog(spark, f"{data_root}/sf0.01")[1]
    mined_rules = [
        row.asDict()
        for row in queries.mine_rule_templates(spark, f"{data_root}/sf0.01").collect()
    ]
    extended_catalog = Catalog(
        base_catalog.rules.union(make_rules_df(spark, mined_rules))
    )
    assert (
        len({row["id"] for row in mined_rules})
        == len(mined_rules)
        < count_unmatched("sf0.01", base_catalog) / 3
    )
    assert count_unmatched("sf0.01", extended_catalog) == 0
    assert count_unmatched("sf0.1", extended_catalog) < 0.2 * count_unmatched(
        "sf0.1", base_catalog
    )


def test_mined_rule_trial_matches_draft_rule_trial(spark, tmp_path):
    folder = write_tables(tmp_path, awkward.TABLES)
    mined_rules = [
        row.asDict() for row in queries.mine_rule_templates(spark, folder).collect()
    ]
    write_tables(tmp_path, awkward.TABLES | {"api_operations_draft": mined_rules})
    expected = run_sql(queries.DRAFT_RULE_TRIAL_SQL, folder)
    assert_same_table(queries.mined_rule_trial(spark, folder), expected)
    gains_by_rule = {row["id"]: row["n_gained"] for row in expected.to_pylist()}
    assert all(gains_by_rule[row["id"]] >= row["n_keys"] for row in mined_rules)
