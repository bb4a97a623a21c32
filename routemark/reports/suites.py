"""Test suite reduction based on the set of operations that each test calls.

``calls`` holds events with the called operation in ``op_id``. The catalog size bounds each test's operation set.
"""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    ceil,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
)

from routemark.functions.columns import collection_literal, all_not_null
from routemark.operators.skew import skew_join
from routemark.session import materialize, shuffle_partitions

SHORTLIST_SIZE = 256

_SELECTED_TESTS_SCHEMA = pa.schema(
    {
        "place": pa.int64(),
        "test_name": pa.string(),
        "n_new": pa.int64(),
        "n_covered": pa.int64(),
    }
)


def minimal_suite(calls: DataFrame, shortlist_size: int = SHORTLIST_SIZE) -> DataFrame:
    """Compute a greedy set cover: repeatedly select the test that adds the most operations, breaking ties by name.

    Each pass scores all tests on the cluster and shortlists the top ``shortlist_size`` on the driver. Marginal gains
    never increase, so selections from the shortlist are exact as long as they outrank the best excluded test.
    """
    test_sets = (
        calls.filter(all_not_null("test_name"))
        .groupBy("test_name")
        .agg(collect_set("op_id").alias("operations"))
    )
    test_sets = materialize(test_sets, "suites")
    selected, covered = [], set()
    while shortlist := _top_tests_by_gain(test_sets, covered, shortlist_size + 1):
        gains = {row.test_name: set(row.gain) for row in shortlist[:shortlist_size]}
        cutoff = (
            (-len(shortlist[-1].gain), shortlist[-1].test_name)
            if len(shortlist) > shortlist_size
            else (0, "")
        )
        while (
            best := min((-len(gain), name) for name, gain in gains.items())
        ) < cutoff:
            added = gains[best[1]]
            covered |= added
            selected.append(
                dict(
                    zip(
                        _SELECTED_TESTS_SCHEMA.names,
                        (len(selected) + 1, best[1], len(added), len(covered)),
                    )
                )
            )
            gains = {name: gain - added for name, gain in gains.items()}
    return calls.sparkSession.createDataFrame(
        pa.Table.from_pylist(selected, _SELECTED_TESTS_SCHEMA)
    )


def redundant_pairs(
    calls: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return the pairs of tests whose operation sets have a Jaccard similarity of at least ``threshold``.

    Identical sets are deduplicated before comparison. Each set is sorted by ascending operation frequency, and two
    sets become a candidate pair only if their prefixes overlap, which holds for every similar pair (prefix filtering,
    Xiao et al., WWW 2008). This keeps operations that most tests call from generating candidate pairs.
    """
    test_ops = materialize(
        calls.filter(all_not_null("test_name")).select("test_name", "op_id").distinct(),
        "test-cells",
    )
    with_frequency = skew_join(test_ops, test_ops.groupBy("op_id").count(), ["op_id"])
    ops_by_frequency = sort_array(collect_list(struct("count", "op_id")))["op_id"]
    test_sets = materialize(
        with_frequency.groupBy("test_name").agg(ops_by_frequency.alias("operations")),
        "suites",
    )

    similar_sets = _similar_sets(test_sets.select("operations").distinct(), threshold)
    with_first_test = skew_join(
        test_sets.toDF("one", "small"), similar_sets, ["small"], "inner"
    )
    pairs = _salted_join(with_first_test, test_sets.toDF("other", "large"), "large")
    unique_pairs = pairs.filter(
        (col("small") != col("large")) | (col("one") < col("other"))
    )
    return unique_pairs.select(
        least("one", "other").alias("test_a"),
        greatest("one", "other").alias("test_b"),
        "n_shared",
        "n_either",
        (col("n_shared") / col("n_either")).alias("similarity"),
    )


def _top_tests_by_gain(
    test_sets: DataFrame, covered: set[str], limit: int
) -> list[Row]:
    gains = test_sets.withColumn(
        "gain",
        array_except("operations", collection_literal(list(covered), "array<string>")),
    )
    return (
        gains.filter(F.size("gain") > 0)
        .orderBy(desc(F.size("gain")), "test_name")
        .take(limit)
    )


def _similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(small, large, n_shared, n_either)`` for each pair of similar sets, including self-pairs."""

    def explode_prefix(name: str, min_overlap: Fraction) -> DataFrame:
        size = F.size("operations")
        prefix_length = (
            size - ceil(size * min_overlap.numerator / min_overlap.denominator) + 1
        )
        prefix = F.slice("operations", 1, prefix_length.cast("int"))
        return sets.select(
            col("operations").alias(name), explode(prefix).alias("op_id")
        )

    def meets_threshold(numerator: Column, denominator: Column) -> Column:
        return numerator * threshold.denominator >= denominator * threshold.numerator

    # A similar pair overlaps in at least these fractions of its smaller and larger set, respectively.
    small = explode_prefix("small", 2 * threshold / (1 + threshold))
    large = explode_prefix("large", threshold)
    n_small = F.size("small")
    n_large = F.size("large")
    shared = array_intersect("small", "large")
    is_ordered = (n_small < n_large) | (
        (n_small == n_large) & (col("small") <= col("large"))
    )
    # A pair can match on several operations. Deduplicate by keeping only the match on its first shared operation.
    is_first_match = get(shared, 0) == col("op_id")
    candidates = _salted_join(small, large, "op_id").filter(
        is_ordered & meets_threshold(n_small, n_large) & is_first_match
    )
    n_shared = F.size(shared).cast("long")
    with_overlap = candidates.drop("op_id").withColumns(
        {"n_shared": n_shared, "n_either": n_small + n_large - n_shared}
    )
    return with_overlap.filter(meets_threshold(col("n_shared"), col("n_either")))


def _salted_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Run a many-to-many join, salting left rows to spread each key across tasks and replicating right rows per salt."""
    n_salts = max(2, int(shuffle_partitions(left.sparkSession) ** 0.5))
    salted = left.withColumn("_block", pmod(F.hash(*left.columns), n_salts))
    replicated = right.withColumn("_block", explode(sequence(lit(0), lit(n_salts - 1))))
    return salted.join(replicated, [on, "_block"]).drop("_block")
