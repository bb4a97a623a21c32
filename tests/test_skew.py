import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    nullif,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from routemark.operators.bloom import with_may_match
from routemark.operators.skew import add_row_numbers, skew_join
from tests.helpers import row_multiset, physical_plan, session_setting

N_ROWS = 9000


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where two thirds of the rows share a hot key and some keys are null."""
    key = when(col("id") % 3 > 0, "hot").when(
        col("id") % 30 > 0, (col("id") % 500).cast("string")
    )
    return spark.range(N_ROWS).select(key.alias("key"), "id")


@pytest.fixture
def table(rows):
    return (
        rows.filter(~col("key").endswith("1"))
        .groupBy("key")
        .agg(F.min("id").alias("first"))
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, table, how, no_broadcast):
    salted_df = skew_join(rows, table, ["key"], how, rows_per_salt=100)
    assert "_salt" in physical_plan(salted_df)
    assert row_multiset(salted_df) == row_multiset(rows.join(table, "key", how))


def test_hot_key_is_distributed_across_partitions(spark, rows, table, no_broadcast):
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = skew_join(rows, table, ["key"], rows_per_salt=100)
        partition_sizes = row_multiset(
            joined_df.select(spark_partition_id(), col("first") < 0)
        )
    assert max(partition_sizes.values()) < 0.45 * N_ROWS


def test_partitions_stay_balanced_when_hot_keys_exceed_salting_limit(
    spark, no_broadcast
):
    skewed_df = spark.range(60_000).select(
        when(col("id") % 3 > 0, col("id") % 200).otherwise(-1).alias("key"), "id"
    )
    lookup_df = spark.range(-1, 200).toDF("key")
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        partition_sizes = row_multiset(
            skew_join(skewed_df, lookup_df, ["key"], "inner", rows_per_salt=20).select(
                spark_partition_id()
            )
        )
    assert sum(partition_sizes.values()) == 60_000
    assert max(partition_sizes.values()) < 1.5 * 60_000 / len(partition_sizes)


def test_uniformly_distributed_keys_are_not_salted(spark, no_broadcast):
    assert "_salt" not in physical_plan(
        skew_join(spark.range(1000), spark.range(10), ["id"])
    )


@pytest.mark.parametrize("within", [["key"], []])
def test_add_row_numbers_matches_window_row_number(spark, rows, within):
    input_df = rows.dropna().withColumn("order", xxhash64("id"))
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        actual_df = add_row_numbers(input_df, within, ["order"], "place")
    expected_df = input_df.withColumn(
        "place", row_number().over(Window.partitionBy(*within).orderBy("order"))
    )
    assert row_multiset(actual_df) == row_multiset(expected_df)


@pytest.mark.parametrize(("n_words", "most_others"), [(1 << 22, 5), (64, 20_000)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, n_words, most_others
):
    input_df = spark.range(100_000).select(
        nullif("id", lit(0)).alias("key"), (col("id") % 100 == 0).alias("is_wanted")
    )
    filtered_df = with_may_match(
        input_df, input_df.filter("is_wanted"), ["key"], n_words
    ).filter("may_match")
    assert filtered_df.filter("is_wanted").count() == 1000
    assert filtered_df.filter("NOT is_wanted").count() <= most_others
