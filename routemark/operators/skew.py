"""Joins and row numbering that keep partitions balanced when keys are skewed."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from routemark.schemas import PRIMARY_KEY
from routemark.session import fits_broadcast, materialize, shuffle_partitions

ROWS_PER_SALT = 10_000
SAMPLED_ROWS_PER_SALT = 20
# A key needs at most this many salt buckets per task.
PARTS_PER_TASK = 8


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    deal_by: Sequence[str] | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join, using salting to handle skewed keys in ``rows``.

    Adaptive query execution (AQE) can't split a hot key when the other side ends in an aggregation, as
    label mappings do. Unless ``table`` is small enough to broadcast, each hot key's rows are therefore
    spread across salt buckets, and only that key's rows in ``table`` are replicated to each bucket.
    Hot keys are detected by sampling, which affects partitioning but never the result.

    The salt is a hash of the ``deal_by`` columns, so it is deterministic across task retries. These columns
    should distinguish rows within a key. They default to the event primary key if present, otherwise all columns.
    """
    on = list(on)
    hot_keys = (
        None
        if fits_broadcast(table)
        else _estimate_hot_key_salts(rows, on, rows_per_salt)
    )
    if hot_keys is None:
        return even_join(rows, table, on, how)
    deal_by = deal_by or (
        PRIMARY_KEY if set(PRIMARY_KEY) <= set(rows.columns) else rows.columns
    )
    n_salts = coalesce("_n_salts", lit(1))
    salted = _add_salt(rows, on, hot_keys, pmod(xxhash64(*deal_by), n_salts))
    replicated = _add_salt(table, on, hot_keys, explode(sequence(lit(0), n_salts - 1)))
    if _suits_hash_join(table):
        replicated = replicated.hint("shuffle_hash")
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def even_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like ``skew_join``, but without sampling or salting, for keys that cannot be skewed."""
    return rows.join(
        table.hint("shuffle_hash") if _suits_hash_join(table) else table, list(on), how
    )


def _suits_hash_join(table: DataFrame) -> bool:
    """Check whether ``table`` is too large to broadcast but small enough for a shuffled hash join.

    A hash join avoids sorting wide rows, but each task must hold its partition of ``table`` in memory.
    """
    return not fits_broadcast(table) and fits_broadcast(
        table, n_parts=shuffle_partitions(table.sparkSession)
    )


def _add_salt(
    df: DataFrame, on: list[str], hot_keys: DataFrame, salt: Column
) -> DataFrame:
    joined = df.withColumn("_key_hash", xxhash64(*on)).join(
        broadcast(hot_keys), "_key_hash", "left"
    )
    return joined.select(*df.columns, salt.alias("_salt"))


def _estimate_hot_key_salts(
    rows: DataFrame, on: list[str], rows_per_salt: int
) -> DataFrame | None:
    """Return each hot key's hash and estimated number of salt buckets, or None if there are no hot keys.

    At most ``n_parts`` keys can each hold ``1 / n_parts`` or more of the rows. The result size is therefore bounded
    by the number of tasks, regardless of row count, and any omitted key is only a fraction of one task's input.
    """
    n_parts = PARTS_PER_TASK * shuffle_partitions(rows.sparkSession)
    fraction = min(1.0, SAMPLED_ROWS_PER_SALT / rows_per_salt)
    sampled_per_salt = fraction * rows_per_salt
    counts = (
        rows.select(*on)
        .sample(fraction, seed=0)
        .groupBy(xxhash64(*on).alias("_key_hash"))
        .count()
    )
    hot_keys = (
        counts.filter(col("count") > sampled_per_salt)
        .orderBy(desc("count"))
        .take(n_parts)
    )
    if not hot_keys:
        return None
    salt_counts = [
        {
            "_key_hash": key_hash,
            "_n_salts": min(math.ceil(count / sampled_per_salt), n_parts),
        }
        for key_hash, count in hot_keys
    ]
    return rows.sparkSession.createDataFrame(pa.Table.from_pylist(salt_counts))


def add_row_numbers(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Add a 1-based ``row_number``, per group or globally, without moving a whole group to one task.

    Rows are range-partitioned and sorted, so a group may span partitions. They are materialized once because
    range boundaries are sampled and would differ if recomputed. The ``group_by`` columns must not
    contain nulls.
    """
    sort_columns = [*group_by, *order_by]
    partitioned = rows.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    indexed = partitioned.withColumns(
        {"_block": spark_partition_id(), "_serial": monotonically_increasing_id()}
    )
    return add_row_numbers_from_blocks(
        materialize(indexed, "ranges"), group_by, output_column
    )


def add_row_numbers_from_blocks(
    rows: DataFrame, group_by: Sequence[str], output_column: str
) -> DataFrame:
    """Number each group's rows, given an ordered ``_block`` id and a ``_serial`` that is consecutive within a block.

    The window function processes only one summary row per group and block.
    """
    block_key = [*group_by, "_block"]
    block_sizes = rows.groupBy(*block_key).agg(
        F.count("*").alias("_size"), F.max("_serial").alias("_last")
    )
    running_count = F.sum("_size").over(Window.partitionBy(*group_by).orderBy("_block"))
    offsets = block_sizes.select(
        *block_key, (running_count - col("_last")).alias("_shift")
    )
    data_columns = [
        column for column in rows.columns if column not in ("_block", "_serial")
    ]
    return rows.join(offsets, block_key).select(
        *data_columns, (col("_serial") + col("_shift")).alias(output_column)
    )
