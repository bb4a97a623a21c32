"""Table content digests, used by jobs to detect previously processed input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, md5, xxhash64


def content_digest(*columns: str) -> Column:
    """Return an aggregate hash of the column values and row count, independent of row order."""
    hash_inputs = [expr for name in columns for expr in (col(name), col(name).isNull())]
    hash_sums = [
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(20)")) for seed in (1, 2)
    ]
    return md5(concat_ws(" ", count("*"), *hash_sums))


def table_digest(df: DataFrame) -> str:
    return df.agg(content_digest(*df.columns)).first()[0]
