"""Read text files as DataFrames of lines. Only a line feed ends a line; carriage returns are preserved as data."""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from routemark.operators.skew import add_row_numbers_from_blocks
from routemark.session import materialize
from routemark.sources.tables import file_stream

LINE_END = "\n"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or a folder of files as ``(dump_file, line)`` rows.

    ``dump_file`` is the file name. A multi-part dump can be stored in a ``dump_file=NAME`` partition folder.
    """
    return _with_file_name(_open(spark.read, path))


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the files that arrive in ``folder``, with the same columns as ``read_lines``."""
    return _with_file_name(_open(file_stream(spark), folder))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_lines``, but add ``line_id``, the line number within each dump. Large files are still read in parallel."""
    return add_row_numbers_from_blocks(
        read_lines_with_position(spark, path), ["dump_file"], "line_id"
    )


def read_lines_with_position(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_lines``, but add the file split as ``_block`` and a ``_serial`` that increases within each split."""
    text_df = _open(spark.read, path)
    split = struct("_metadata.file_path", "_metadata.file_block_start")
    return materialize(
        _with_file_name(
            text_df,
            split.alias("_block"),
            monotonically_increasing_id().alias("_serial"),
        ),
        "lines",
    )


def _open(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    text_df = reader.text(path, lineSep=LINE_END)
    if dict(text_df.dtypes).get("dump_file", "string") == "string":
        return text_df
    # Spark inferred a numeric or date partition type, which would reformat the names, so force a string type.
    return reader.schema("value string, dump_file string").text(path, lineSep=LINE_END)


def _with_file_name(text_df: DataFrame, *extra_columns: Column) -> DataFrame:
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    dump_file = (
        coalesce("dump_file", lit("")) if "dump_file" in text_df.columns else file_name
    )
    return text_df.select(
        dump_file.alias("dump_file"), col("value").alias("line"), *extra_columns
    )
