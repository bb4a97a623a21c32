"""DataFrame helpers shared by several operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, octet_length, struct, xxhash64

from routemark.session import materialize, scratch_space, session_settings

_SPARK_CONF = {
    # Each step materializes its result, so its shuffle files can be deleted before the next step writes more.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A row can be several megabytes, so limit batches and row groups by size rather than by row count.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8000000",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "spark.sql.parquet.compression.codec": "zstd",
}


@contextmanager
def corpus_steps(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Open a ``scratch_space`` with Spark settings that limit the memory and disk usage of text-heavy steps."""
    with session_settings(spark, _SPARK_CONF), scratch_space(spark) as save_result:
        yield save_result


def document_key() -> Column:
    """Return a join key shared only by rows with the same ``doc_id`` and ``text``, even when the id is null."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into one struct so that their names can't collide with an operator's own columns."""
    return struct(*[df[f"`{name.replace('`', '``')}`"] for name in df.columns])


def sample_training_data(examples: DataFrame, max_bytes: int) -> DataFrame:
    """Sample distinct, non-null ``(label, text)`` rows totalling at most ``max_bytes`` plus one text per label.

    Each label gets an equal byte budget and at least one text. Texts are sampled by hash, so the sample is
    independent of ids and partitioning. Only about twice each label's budget is shuffled.
    """
    hash_fraction = xxhash64("text") / 2.0**64 + 0.5
    rows = (
        examples.select("label", "text")
        .dropna()
        .withColumns({"draw": hash_fraction, "size": octet_length("text") + 1})
    )
    label_stats = rows.groupBy("label").agg(
        F.sum("size").alias("total"), F.min("draw").alias("first")
    )
    label_stats = materialize(label_stats, "labels")
    bytes_per_label = max_bytes / max(label_stats.count(), 1)
    candidates = rows.join(label_stats, "label").filter(
        col("draw") <= greatest(2 * bytes_per_label / col("total"), "first")
    )
    preceding_bytes = F.sum("size").over(
        Window.partitionBy("label").orderBy("draw", "text")
    ) - col("size")
    return (
        candidates.distinct()
        .withColumn("fits", preceding_bytes < bytes_per_label)
        .filter("fits")
        .select("label", "text")
    )
