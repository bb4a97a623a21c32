"""Column expressions that render and parse the only SQL statement form used in update scripts::

    update audit_events set op_id = 'X' where ((request_uri = 'U1' and verb = 'V1') or (...));

As in standard SQL, single quotes in values are doubled and nothing else is escaped.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    format_string,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    substr,
    transform,
    zip_with,
)

# Templates for the statement and its per-key predicate.
_STATEMENT_TEMPLATE = "update audit_events set op_id = '%s' where (%s);"
_KEY_PREDICATE_TEMPLATE = "(request_uri = '%s' and verb = '%s')"

# Possessive quantifiers keep matching linear and stack depth constant, regardless of statement length.
_VALUE_PATTERN = "'([^']*+(?:''[^']*+)*+)'"
_HEAD_PATTERN = rf"\Aupdate audit_events set op_id = {_VALUE_PATTERN} where \("
_KEY_PATTERN = rf"\(request_uri = {_VALUE_PATTERN} and verb = {_VALUE_PATTERN}\)"
_STATEMENT_PATTERN = rf"{_HEAD_PATTERN}{_KEY_PATTERN}(?: or {_KEY_PATTERN})*+\);\z"


def render_statement(label: Column, keys: Column) -> Column:
    """Render the statement that sets ``label`` for an array of ``(request_uri, verb)`` structs."""
    predicates = transform(
        keys,
        lambda key: format_string(
            _KEY_PREDICATE_TEMPLATE,
            _escape_quotes(key["request_uri"]),
            _escape_quotes(key["verb"]),
        ),
    )
    return format_string(
        _STATEMENT_TEMPLATE, _escape_quotes(label), array_join(predicates, " or ")
    )


def is_statement(line: Column) -> Column:
    """Check whether the entire line is one well-formed statement."""
    return line.rlike(_STATEMENT_PATTERN)


def is_blank_or_comment(line: Column) -> Column:
    return line.rlike(r"\A\s*+(--|\z)")


def extract_statement_label(statement: Column) -> Column:
    """Extract the label that a well-formed statement sets."""
    return _unescape_quotes(regexp_extract(statement, _HEAD_PATTERN, 1))


def extract_statement_keys(statement: Column) -> Column:
    """Extract the keys of a well-formed statement as ``(request_uri, verb)`` structs."""
    predicates = substr(
        statement, length(regexp_extract(statement, _HEAD_PATTERN, 0)) + 1
    )
    uris, verbs = (
        regexp_extract_all(predicates, lit(_KEY_PATTERN), group) for group in (1, 2)
    )
    return zip_with(
        uris,
        verbs,
        lambda uri, verb: struct(
            _unescape_quotes(uri).alias("request_uri"),
            _unescape_quotes(verb).alias("verb"),
        ),
    )


def count_quotes(line: Column) -> Column:
    return octet_length(line) - octet_length(replace(line, lit("'")))


def _escape_quotes(value: Column) -> Column:
    return replace(value, lit("'"), lit("''"))


def _unescape_quotes(value: Column) -> Column:
    return replace(value, lit("''"), lit("'"))
