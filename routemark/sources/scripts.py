"""Read and write update scripts as folders of text files, which are replayed in file name order."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    last,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from routemark.functions.statements import count_quotes
from routemark.operators.skew import add_row_numbers_from_blocks
from routemark.session import materialize
from routemark.sources.snapshots import Snapshots
from routemark.sources.text import read_lines_with_position


def write_script(
    statements: DataFrame, destination: Snapshots, version: int | None = None
) -> str:
    """Publish the result of ``update_statements`` and return the output folder."""
    return destination.publish(statements.select("statement"), version, "text")


def read_script(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(line_id, line)``, numbered across all files. Lines are independent, so a corrupt one can't affect the next."""
    return add_row_numbers_from_blocks(
        read_lines_with_position(spark, path), [], "line_id"
    ).select("line_id", "line")


def read_exported_script(spark: SparkSession, path: str) -> DataFrame:
    """Read a well-formed export like ``read_script``, reassembling statements whose values contain line breaks.

    A line starts a statement if an even number of quotes precedes it in its file. The statements are materialized
    because a replay reads them twice: once for the labels and once for the quarantine.
    """
    lines = _with_running_quote_state(read_lines_with_position(spark, path)).withColumn(
        "split", col("_block")
    )
    numbered = add_row_numbers_from_blocks(lines, [], "line_id").join(
        _preceding_split_state(lines), "split"
    )
    by_statement = numbered.groupBy(coalesce(_last_statement_start(), "start_before"))
    statement_text = array_join(
        sort_array(collect_list(struct("line_id", "line")))["line"], "\n"
    )
    statements = by_statement.agg(
        F.min("line_id").alias("line_id"), statement_text.alias("line")
    )
    return materialize(statements.select("line_id", "line"), "script")


def _with_running_quote_state(lines: DataFrame) -> DataFrame:
    """Add ``n_quotes`` and the ``_serial`` of the latest lines preceded by an even and an odd quote count in the split.

    The window is partitioned by file split, so a large file is never processed by a single task.
    """
    running_window = Window.partitionBy("_block").orderBy("_serial")
    with_counts = lines.withColumn("n_quotes", count_quotes(col("line")))
    with_parity = with_counts.withColumn(
        "is_even", (F.sum("n_quotes").over(running_window) - col("n_quotes")) % 2 == 0
    )
    conditions = {"last_even": col("is_even"), "last_odd": ~col("is_even")}
    last_serials = {
        name: F.max(when(cond, col("_serial"))).over(running_window)
        for name, cond in conditions.items()
    }
    return with_parity.withColumns(last_serials)


def _preceding_split_state(lines: DataFrame) -> DataFrame:
    """Return each ``split`` with the quote count and last statement start from the preceding splits of its file."""
    preceding_window = (
        Window.partitionBy("dump_file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_serials = [F.max(name).alias(name) for name in ("last_even", "last_odd")]
    splits = lines.groupBy("dump_file", "split").agg(
        F.sum("n_quotes").alias("n_quotes"), *last_serials
    )
    splits = splits.withColumn(
        "quotes_before", zeroifnull(F.sum("n_quotes").over(preceding_window))
    )
    start_before = last(_last_statement_start(), ignorenulls=True).over(
        preceding_window
    )
    return splits.select("split", "quotes_before", start_before.alias("start_before"))


def _last_statement_start() -> Column:
    """Return the ``_serial`` of the latest line in the split that starts a statement, or null if there is none."""
    return when(col("quotes_before") % 2 == 0, col("last_even")).otherwise(
        col("last_odd")
    )
