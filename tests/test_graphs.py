import random
from collections import Counter

import pytest

from routemark.operators import spreading
from routemark.operators.components import connected_components
from routemark.operators.spreading import spread_labels
from tests.helpers import row_multiset, event, make_events_df, session_setting


def propagate_labels_reference(rows):
    def get_join_keys(row):
        return row["audit_id"], (row["request_uri"], row["verb"])

    state = {
        i: (row["op_id"], 0) for i, row in enumerate(rows) if row["op_id"] is not None
    }
    for hops in range(1, len(rows) + 1):
        min_labels = {}
        for i, (label, _) in state.items():
            for key in get_join_keys(rows[i]):
                min_labels[key] = min(label, min_labels.get(key, label))
        for i, row in enumerate(rows):
            if i not in state and (
                candidates := [
                    min_labels[key] for key in get_join_keys(row) if key in min_labels
                ]
            ):
                state[i] = (min(candidates), hops)
        if max(distance for _, distance in state.values()) < hops:
            break
    return {
        (row["audit_id"], row["stage"]): state.get(i, (None, None))
        for i, row in enumerate(rows)
    }


def propagate_labels_on_spark(spark, rows):
    propagated = spread_labels(make_events_df(spark, rows)).collect()
    return {(row.audit_id, row.stage): (row.op_id, row.hops) for row in propagated}


def make_redirect_chain(first_number, uris):
    """Build one two-stage request per consecutive URI pair, starting at one URI and ending at the next."""
    edges = enumerate(zip(uris, uris[1:]), first_number)
    return [
        event(number, "get", uri, stage=stage)
        for number, uri_pair in edges
        for stage, uri in zip("ab", uri_pair)
    ]


def count_shuffled_rows_with_column(column, plan):
    """Count the rows written by shuffles whose schema includes ``column``. The plan must already have run."""
    children = plan.children()
    n_rows = sum(
        count_shuffled_rows_with_column(column, children.apply(i))
        for i in range(children.size())
    )
    if plan.nodeName() == "Exchange" and column in plan.schema().fieldNames():
        n_rows += plan.metrics().apply("shuffleRecordsWritten").value()
    return n_rows


def test_propagation_matches_reference_on_random_log(spark, no_broadcast):
    rng = random.Random(5)
    rows = [
        event(
            number,
            "get",
            f"/{rng.randrange(420)}",
            rng.choice([None] * 30 + ["", "a", "b", "c"]),
            stage,
        )
        for number in range(300)
        for stage in "abc"[: rng.randint(1, 3)]
    ]
    assert propagate_labels_on_spark(spark, rows) == propagate_labels_reference(rows)


def test_propagation_matches_reference_on_long_chains_and_cycles(spark):
    rows = [
        *make_redirect_chain(0, [f"/chain/{i}" for i in range(131)]),
        event(200, "get", "/chain/0", "z"),
        event(201, "get", "/chain/100", "a"),
        event(202, "get", "/chain/50"),
        *make_redirect_chain(300, [f"/closed/{i % 5}" for i in range(6)]),
        *make_redirect_chain(400, [f"/entered/{i % 8}" for i in range(9)]),
        event(400, "get", "/elsewhere", "ring", stage="c"),
    ]
    expected = propagate_labels_reference(rows)
    assert max(hops or 0 for _, hops in expected.values()) > 100
    assert propagate_labels_on_spark(spark, rows) == expected


def test_propagation_converges_in_few_passes_on_branching_chain(spark, monkeypatch):
    rows = [event(0, "get", "/trunk/0", "z"), event(1, "get", "/trunk/500", "a")]
    rows += make_redirect_chain(2, [f"/trunk/{i}" for i in range(501)])
    for i in range(1, 500):
        branch = [f"/trunk/{i}", *(f"/branch/{i}/{step}" for step in range(1 + i % 2))]
        rows += make_redirect_chain(
            1000 + 4 * i, branch + [f"/trunk/{i + 1}"] * (i % 5 == 0)
        )
    passes = []
    original_fn = spreading.materialize_counting
    monkeypatch.setattr(
        spreading,
        "materialize_counting",
        lambda *args: passes.append(args[1]) or original_fn(*args),
    )
    assert propagate_labels_on_spark(spark, rows) == propagate_labels_reference(rows)
    assert len(passes) < 30


def test_propagation_does_not_shuffle_payloads_of_unreachable_events(
    spark, no_broadcast
):
    rows = [
        event(0, "get", "/a", "z"),
        event(1, "get", "/a"),
        event(2, "get", "/b"),
        *make_redirect_chain(3, ["/a", "/b"]),
    ]
    rows += [event(number, "get", f"/unreached/{number}") for number in range(10, 510)]
    propagated = spread_labels(make_events_df(spark, rows))
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        actual = {
            (row.audit_id, row.stage): (row.op_id, row.hops)
            for row in propagated.collect()
        }
    assert actual == propagate_labels_reference(rows)
    assert (
        4
        <= count_shuffled_rows_with_column(
            "requestspec", propagated._jdf.queryExecution().executedPlan()
        )
        <= 8
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_propagation_preserves_duplicates_nulls_and_payloads(spark, broadcast_limit):
    cases = [
        (event(0, "get", "/a", ""), "", 0),
        *[(event(1, "get", "/a", requestspec='{"replicas": 2}'), "", 1)] * 2,
        *[
            (event(2, "get", "/a", stage="a"), "", 1),
            (event(2, None, "/b", stage="b"), "", 2),
        ]
        * 2,
        (event(3, None, "/b"), "", 3),
        (event(4, "/b", None), None, None),
        (event(5, "get", "/a", stage=None), None, None),
        (event(6, "get", "/a", audit_id=None), None, None),
        (event(7, "get", "/a", "z", audit_id=None), "z", 0),
    ]
    expected = [
        (*(row | {"op_id": label}).values(), hops) for row, label, hops in cases
    ]
    with session_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_limit
    ):
        assert row_multiset(
            spread_labels(make_events_df(spark, [row for row, _, _ in cases]))
        ) == Counter(expected)


def test_connected_components_of_chains_with_random_node_ids(spark):
    nodes = random.Random(1).sample(range(1000), 60)
    chains = [nodes[:45], nodes[45:58], nodes[58:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] + [
        (5000, 5000)
    ]
    components = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    assert dict(components.collect()) == {
        node: min(chain) for chain in chains for node in chain if node != min(chain)
    }


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([], {}),
        ([(1, 1), (None, 2), (None, None)], {}),
        ([(2, 1), (1, 2), (3, 1)], {2: 1, 3: 1}),
        (
            [(9, 1), (9, 2), (9, 3), (5, 6), (6, 7), (7, 5)],
            {2: 1, 3: 1, 9: 1, 6: 5, 7: 5},
        ),
    ],
)
def test_connected_components_with_self_loops_duplicates_hubs_and_cycles(
    spark, no_broadcast, pairs, expected
):
    components = connected_components(
        spark.createDataFrame(pairs, "one long, other long")
    )
    assert sorted(components.collect()) == sorted(expected.items())
