"""Encode, decode and validate values in PostgreSQL's tab-separated ``COPY`` text format."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    expr,
    lit,
    replace,
    split,
    timestamp_add,
    transform,
    unix_micros,
    when,
)

NULL_FIELD = r"\N"

# Control characters and their escape sequences. A backslash is escaped by doubling it.
ESCAPES = {"\b": r"\b", "\f": r"\f", "\n": r"\n", "\r": r"\r", "\t": r"\t", "\v": r"\v"}

_BACKSLASH = "\\"
_NEEDS_ESCAPE = r"[\x08\f\n\r\t\x0b\\]"
_UUID = r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"
_TIMESTAMP = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?[+-]\d\d(:\d\d)?\z"


def encode_line(*cols: Column) -> Column:
    """Encode string columns as one dump line. Most rows need no escaping, so a single check per row skips it."""
    plain = concat_ws("\t", *[coalesce(text, lit(NULL_FIELD)) for text in cols])
    escaped = concat_ws("\t", transform(array(*cols), encode_field))
    return when(concat_ws("", *cols).rlike(_NEEDS_ESCAPE), escaped).otherwise(plain)


def encode_field(text: Column) -> Column:
    """Encode text as a dump field, keeping null, the empty string and the literal ``\\N`` distinct."""
    escaped = replace(text, lit(_BACKSLASH), lit(_BACKSLASH * 2))
    for char, escape in ESCAPES.items():
        escaped = replace(escaped, lit(char), lit(escape))
    return coalesce(escaped, lit(NULL_FIELD))


def decode_field(field: Column) -> Column:
    """Decode a dump field to text.

    The field is split on doubled backslashes first, so that ``\\\\n`` is never decoded as a newline.
    """

    def unescape(segment: Column) -> Column:
        for char, escape in ESCAPES.items():
            segment = replace(segment, lit(escape), lit(char))
        return segment

    unescaped = array_join(transform(split(field, r"\\\\"), unescape), _BACKSLASH)
    return when(~field.contains(_BACKSLASH), field).when(field != NULL_FIELD, unescaped)


def has_bad_escape(field: Column) -> Column:
    """Check whether a non-null dump field contains an invalid escape sequence."""
    without_escaped_backslashes = replace(field, lit(_BACKSLASH * 2))
    return field.contains(_BACKSLASH) & without_escaped_backslashes.rlike(
        r"\\(?![bfnrtv])"
    )


def is_uuid(text: Column) -> Column:
    return text.rlike(_UUID)


def is_timestamp(text: Column) -> Column:
    """Check whether ``text`` is a valid timestamp in the format ``YYYY-MM-DD HH:MM:SS[.ffffff](+|-)HH[:MM]``."""
    return text.rlike(_TIMESTAMP) & text.try_cast("timestamp").isNotNull()


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp in UTC without trailing fractional zeros, regardless of the session time zone."""
    utc_timestamp = timestamp_add(
        "MICROSECOND",
        unix_micros(timestamp),
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )
    return concat(utc_timestamp.cast("string"), lit("+00"))
