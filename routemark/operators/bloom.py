"""Bloom filter pruning for joins, to avoid shuffling rows that cannot match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from routemark.functions.columns import all_not_null
from routemark.operators.skew import skew_join
from routemark.session import fits_broadcast

# Maximum number of 64-bit words in the Bloom filter table, regardless of the number of keys.
N_WORDS = 1 << 22


def with_may_match(
    df: DataFrame, keys: DataFrame, on: Sequence[str], n_words: int = N_WORDS
) -> DataFrame:
    """Add ``may_match``, which is true for every row that matches ``keys`` on the ``on`` columns.

    Uses a Bloom filter. False positives are rare up to about ten million keys and become more frequent beyond
    that, which affects performance but not correctness.
    """
    word_index = pmod(shiftright(xxhash64(*on), 18), lit(n_words)).alias("_word")
    key_hash = f"xxhash64({', '.join(on)})"
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = keys.groupBy(word_index).agg(bit_or(bitmask).alias("_bits"))
    probed = df.select("*", word_index).join(broadcast(bloom_filter), "_word", "left")
    return probed.select(
        *df.columns,
        col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask).alias("may_match"),
    )


def split_by_keys(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys`` on the ``on`` columns and rows that definitely do not."""
    flagged = with_may_match(df, keys, on)
    return flagged.filter("may_match").drop("may_match"), flagged.filter(
        "NOT may_match"
    ).drop("may_match")


def sparse_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a left or inner ``skew_join``, shuffling only the rows that may match. Reads ``table`` twice."""
    if fits_broadcast(table):
        return df.join(table, list(on), how)
    flagged = with_may_match(df, table, on)
    may_match = col("may_match") & all_not_null(*on)
    joined = skew_join(flagged.filter(may_match).drop("may_match"), table, on, how)
    if how == "inner":
        return joined
    return joined.unionByName(
        flagged.filter(~may_match).drop("may_match"), allowMissingColumns=True
    )
