"""Export labels as batched SQL UPDATE statements, and parse those statements back into labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    inline,
    max_by,
    sort_array,
    struct,
    when,
)

from routemark.functions import statements
from routemark.functions.columns import is_labelled, evaluate_once
from routemark.operators.keys import max_labels
from routemark.operators.merging import latest_rows
from routemark.operators.skew import add_row_numbers
from routemark.schemas import KEY

KEYS_PER_STATEMENT = 1000


def chunk_keys(labels: DataFrame, chunk_size: int = KEYS_PER_STATEMENT) -> DataFrame:
    """Split the distinct ``(op_id, request_uri, verb)`` rows of a log or mapping into sorted chunks.

    Chunks are numbered from 0 within each label.
    """
    if chunk_size < 1:
        raise ValueError("a chunk must hold at least one key")
    mapping = labels.filter(is_labelled()).select("op_id", *KEY).distinct()
    numbered = add_row_numbers(mapping, ["op_id"], KEY, "position")
    return numbered.select(
        "op_id", *KEY, expr(f"(position - 1) div {chunk_size}").alias("chunk")
    )


def update_statements(
    labels: DataFrame, chunk_size: int = KEYS_PER_STATEMENT
) -> DataFrame:
    """Return ``(op_id, chunk, n_keys, statement)`` for a log or mapping, in script order across partitions."""
    # A single range shuffle both co-locates each chunk's rows and orders the chunks.
    chunks = (
        chunk_keys(labels, chunk_size)
        .repartitionByRange("op_id", "chunk")
        .groupBy("op_id", "chunk")
    )
    aggregated = chunks.agg(
        count("*").alias("n_keys"), sort_array(collect_list(struct(*KEY))).alias("keys")
    )
    rendered = aggregated.withColumn(
        "statement", statements.render_statement(col("op_id"), col("keys"))
    )
    return rendered.drop("keys").sortWithinPartitions("op_id", "chunk")


def script_assignments(script: DataFrame) -> DataFrame:
    """Parse ``(line_id, line)`` rows into one ``(request_uri, verb, op_id, line_id)`` per valid statement and key."""
    line = col("line")
    valid_lines = script.filter(statements.is_statement(line)).withColumn(
        "op_id", evaluate_once(statements.extract_statement_label(line))
    )
    return valid_lines.select(
        inline(statements.extract_statement_keys(line)), "op_id", "line_id"
    )


def effective_script_labels(script: DataFrame) -> DataFrame:
    """Return the script's last assignment for each key, which overwrites any earlier ones."""
    return latest_rows(script_assignments(script), KEY, "line_id")


def script_conflicts(script: DataFrame) -> DataFrame:
    """Return the keys that a script assigns multiple labels, with the final label as determined by line order."""
    by_label = (
        script_assignments(script)
        .groupBy(*KEY, "op_id")
        .agg(F.max("line_id").alias("line_id"))
    )
    by_key = by_label.groupBy(*KEY).agg(
        count("*").alias("n_labels"),
        max_by("op_id", "line_id").alias("op_id"),
        F.max("line_id").alias("line_id"),
    )
    return by_key.filter(col("n_labels") > 1)


def malformed_lines(script: DataFrame) -> DataFrame:
    """Return the script lines that are not valid statements, comments or blank."""
    return script.filter(
        ~statements.is_blank_or_comment(col("line"))
        & ~statements.is_statement(col("line"))
    )


def label_delta(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the ``source`` labels that would change ``target``, with filled, overwritten and unchanged row counts."""
    stored = target.groupBy(*KEY, col("op_id").alias("stored")).agg(
        count("*").alias("n_events")
    )
    conditions = {
        "n_filled": col("stored").isNull(),
        "n_overwritten": col("stored") != col("op_id"),
        "n_same": col("stored") == col("op_id"),
    }
    counts = [
        F.sum(when(cond, col("n_events")).otherwise(0)).alias(name)
        for name, cond in conditions.items()
    ]
    delta = stored.join(max_labels(source), KEY).groupBy(*KEY, "op_id").agg(*counts)
    return delta.filter(col("n_filled") + col("n_overwritten") > 0)
