import random
from fractions import Fraction
from itertools import combinations

import pytest

from routemark.reports.suites import minimal_suite, redundant_pairs


@pytest.fixture(scope="module")
def suites():
    """Map test names to operation sets that vary slightly from a few base sets and share one common operation."""
    rng = random.Random(11)
    operations = [f"op{i}" for i in range(40)]
    base_sets = [set(rng.sample(operations, size)) for size in (0, 2, 4, 4, 9, 14, 20)]
    variations = [
        rng.choice(base_sets) ^ set(rng.sample(operations, rng.randrange(3)))
        for _ in range(120)
    ]
    return {
        f"test{i}": variation | {"common"} for i, variation in enumerate(variations)
    }


@pytest.fixture(scope="module")
def calls(spark, suites):
    rows = [
        (name, op_id) for name, operations in suites.items() for op_id in operations
    ]
    return spark.createDataFrame(
        [*rows, *rows[:50], (None, "untested")], "test_name string, op_id string"
    )


@pytest.mark.parametrize("shortlist_size", [1, 7, 500])
def test_minimal_suite_matches_greedy_set_cover_for_any_shortlist_size(
    calls, suites, shortlist_size
):
    expected, covered = [], set()
    while (
        suites[
            best_test := min(
                suites, key=lambda name: (-len(suites[name] - covered), name)
            )
        ]
        - covered
    ):
        expected.append(
            (
                len(expected) + 1,
                best_test,
                len(suites[best_test] - covered),
                len(covered | suites[best_test]),
            )
        )
        covered |= suites[best_test]
    assert minimal_suite(calls, shortlist_size).collect() == expected


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)], ids=str
)
def test_redundant_pairs_match_brute_force_jaccard_comparison(calls, suites, threshold):
    pair_counts = [
        (a, b, len(suites[a] & suites[b]), len(suites[a] | suites[b]))
        for a, b in combinations(sorted(suites), 2)
    ]
    expected = [
        (a, b, n_shared, n_union, n_shared / n_union)
        for a, b, n_shared, n_union in pair_counts
        if n_shared >= threshold * n_union
    ]
    assert sorted(redundant_pairs(calls, threshold).collect()) == expected
