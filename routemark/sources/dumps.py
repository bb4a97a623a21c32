"""Read and write tables as headerless, tab-separated dumps.

Spark's CSV source is unsuitable because it reads empty fields as null and does not decode escape sequences.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    assert_true,
    col,
    concat,
    explode,
    get,
    lit,
    nullif,
    size,
    split,
    str_to_map,
    substring_index,
    transform,
    translate,
    try_element_at,
    when,
    zip_with,
)
from pyspark.sql.types import StructField, StructType, TimestampType

from routemark.functions import dump_text
from routemark.functions.columns import collection_literal, evaluate_once
from routemark.functions.json_text import passes_spark_parser, revalidate_rejected
from routemark.schemas import JSON_COLUMNS, UUID_COLUMNS, required_columns
from routemark.sources.snapshots import Snapshots


def encode_lines(df: DataFrame, schema: StructType) -> DataFrame:
    """Encode each row as a ``line``, with the columns in ``schema`` order."""
    timestamps = {
        name: dump_text.format_timestamp(col(name))
        for name in _timestamp_columns(schema)
    }
    return df.withColumns(timestamps).select(
        dump_text.encode_line(*map(col, schema.names)).alias("line")
    )


def write_dump(df: DataFrame, schema: StructType, destination: Snapshots) -> str:
    """Publish ``df`` as a dump and return the output folder."""
    return destination.publish(encode_lines(df, schema), file_format="text")


def decode_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``line`` in a batch or streaming DataFrame, adding the ``schema`` columns and a ``reason`` if it is invalid.

    An example reason is ``audit_id: bad_uuid, verb: null_value``. The decoded values of an invalid line are undefined.
    """
    with_fields = lines.withColumn("_fields", split("line", "\t"))
    validated = with_fields.withColumn(
        "_faults", evaluate_once(_validation_errors(col("_fields"), schema))
    )
    if json_columns := [name for name in schema.names if name in JSON_COLUMNS]:
        validated = validated.withColumn(
            "_faults", evaluate_once(_drop_parser_limit_errors(json_columns, schema))
        )
    decoded = validated.withColumn(
        "_texts", transform("_fields", dump_text.decode_field)
    )
    values = [
        _cast_field(column, get("_texts", i)).alias(column.name)
        for i, column in enumerate(schema)
    ]
    return decoded.select(
        *lines.columns,
        *values,
        nullif(array_join("_faults", ", "), lit("")).alias("reason"),
    )


def decode_column(schema: StructType, name: str) -> Column:
    """Decode one string column of a valid ``line`` as ``decode_lines`` would, without parsing the other fields."""
    field = substring_index(
        substring_index("line", "\t", schema.names.index(name) + 1), "\t", -1
    )
    return _cast_field(schema[name], dump_text.decode_field(field))


def line_errors(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per validation error: the input columns except ``line``, plus ``column_name`` and ``fault``."""
    errors = explode(str_to_map("reason", lit(", "), lit(": "))).alias(
        "column_name", "fault"
    )
    return decode_lines(lines, schema).select(*lines.drop("line").columns, errors)


def decode_or_fail(lines: DataFrame, schema: StructType) -> DataFrame:
    """Decode a dump that is expected to be valid. An invalid line fails the action that reads it."""
    error_message = concat(
        lit("invalid line in "), col("dump_file"), lit(": "), col("reason")
    )
    is_valid = assert_true(col("reason").isNull(), error_message).isNull()
    return decode_lines(lines, schema).filter(is_valid).select(*schema.fieldNames())


def _timestamp_columns(schema: StructType) -> list[str]:
    return [column.name for column in schema if column.dataType == TimestampType()]


def _cast_field(column: StructField, text: Column) -> Column:
    if column.name in UUID_COLUMNS:
        return translate(text, "ABCDEF", "abcdef")
    return text.try_cast("timestamp") if column.dataType == TimestampType() else text


def _validation_errors(fields: Column, schema: StructType) -> Column:
    """Return the first error for each invalid field, or a single line-level error if the field count is wrong."""

    def validate_field(field: Column, position: Column) -> Column:
        def is_one_of(columns: list[str]) -> Column:
            return position.isin(
                [i for i, name in enumerate(schema.names) if name in columns]
            )

        # No escape sequence decodes to a character allowed in a UUID or timestamp, so only JSON needs decoding first.
        error = (
            when(
                field == dump_text.NULL_FIELD,
                when(is_one_of(required_columns(schema)), "null_value"),
            )
            .when(dump_text.has_bad_escape(field), "bad_escape")
            .when(is_one_of(UUID_COLUMNS) & ~dump_text.is_uuid(field), "bad_uuid")
            .when(
                is_one_of(JSON_COLUMNS)
                & ~passes_spark_parser(dump_text.decode_field(field)),
                "bad_json",
            )
            .when(
                is_one_of(_timestamp_columns(schema)) & ~dump_text.is_timestamp(field),
                "bad_timestamp",
            )
        )
        return concat(
            collection_literal(schema.names, "array<string>")[position],
            lit(": "),
            error,
        )

    field_errors = array_compact(transform(fields, validate_field))
    return when(size(fields) == len(schema), field_errors).otherwise(
        array(lit("*: field_count"))
    )


def _drop_parser_limit_errors(json_columns: list[str], schema: StructType) -> Column:
    """Return ``_faults`` without the errors caused by valid JSON that exceeds Spark's parser limits."""
    positions = collection_literal(
        {f"{name}: bad_json": schema.names.index(name) for name in json_columns},
        "map<string, int>",
    )
    rejected = transform(
        "_faults", lambda error: get("_fields", try_element_at(positions, error))
    )
    is_valid = revalidate_rejected(transform(rejected, dump_text.decode_field))
    return array_compact(
        zip_with("_faults", is_valid, lambda error, valid: when(~valid, error))
    )
