"""Validate and inspect JSON payloads, which are stored as text to preserve their exact bytes.

Spark's parser handles nearly all payloads, but fails on deep nesting and on long numbers and keys. Long payloads
that it rejects are revalidated by a fallback scanner that has no such limits.
"""

import json
import re
import sys
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    concat,
    from_json,
    json_array_length,
    json_object_keys,
    lit,
    octet_length,
    regexp_extract,
    sort_array,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BooleanType, DataType, StringType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Payloads shorter than this cannot hit any of Spark's parser limits.
_PARSER_LIMIT_MIN_BYTES = 1000

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_ONLY_STRICT_STRINGS = rf"""\A(?:[^"']++|{_STRING})*+\z"""
_FLAT_MEMBER = rf"{_STRING}: ?(?:{_STRING}|[1-9]\d*+)"
_FLAT_OBJECT = rf"\A\{{{_FLAT_MEMBER}(?:, ?{_FLAT_MEMBER})*+\}}\z"

_SPACE = r"[ \t\n\r]*+"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_NAME = re.compile(rf"({_STRING}){_SPACE}:")
_VALUE_START = re.compile(
    rf"{_SPACE}({_STRING}|{_NUMBER}|true|false|null|\[{_SPACE}\]|\{{{_SPACE}\}}|[\[{{]){_SPACE}"
)
_AFTER_VALUE = re.compile(rf"([,\]}}]){_SPACE}")


def passes_spark_parser(text: Column) -> Column:
    """Check whether Spark's parser finds exactly one strict JSON value. Scalars and duplicate keys are allowed.

    The parser accepts single quotes and raw control characters, so string literals are validated
    first. It also ignores trailing content, so the text is parsed inside an array twice: alone, and
    followed by a sentinel element that is lost if the text closes the array early. Most payloads
    are empty or flat objects, which skip the parser.
    """

    def wrapped_array_length(suffix: str) -> Column:
        return json_array_length(concat(lit("["), text, lit(suffix)))

    is_single_value = wrapped_array_length("]").eqNullSafe(1) & wrapped_array_length(
        ",0]"
    ).eqNullSafe(2)
    return (
        (text == "{}")
        | text.rlike(_FLAT_OBJECT)
        | (text.rlike(_ONLY_STRICT_STRINGS) & is_single_value)
    )


def revalidate_rejected(rejected: Column) -> Column:
    """Recheck an array of texts that fail ``passes_spark_parser``, flagging strict JSON that only hit its limits."""

    @arrow_udf(ArrayType(BooleanType()))
    def json_revalidate(text_arrays: pa.Array) -> pa.Array:
        is_valid = _map_distinct(
            lambda text: _parse_members(text) is not None,
            text_arrays.values,
            BooleanType(),
        )
        return pa.ListArray.from_arrays(text_arrays.offsets, is_valid.fill_null(False))

    return json_revalidate(transform(rejected, _null_if_short))


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one strict JSON value, of any depth and size."""
    return (
        passes_spark_parser(text)
        | revalidate_rejected(array(when(~passes_spark_parser(text), text)))[0]
    )


def status_code(status: Column) -> Column:
    """Extract the top-level ``code`` member if it is a JSON integer from 100 to 599, otherwise return null."""
    parsed = when(
        passes_spark_parser(status),
        from_json(status, "code int")["code"].cast("string"),
    )
    # Fast path: most statuses contain only the code and need no parsing.
    digits = when(
        status.rlike(r'\A\{"code": \d{3}\}\z'), substring(status, -4, 3)
    ).otherwise(parsed)
    fallback_code = _apply_scan_udf(
        _extract_code_token,
        when(~passes_spark_parser(_null_if_short(status)), _null_if_short(status)),
        StringType(),
    )
    return regexp_extract(
        coalesce(digits, fallback_code), r"\A[1-5]\d\d\z", 0
    ).try_cast("int")


def field_paths(payload: Column) -> Column:
    """Return the distinct dotted paths of all object members at any depth. Paths omit array indices.

    Spark's JSON functions are not recursive, so they are used only for flat objects.
    """
    is_flat = _null_if_short(payload).isNull() & payload.rlike(_FLAT_OBJECT)
    fallback_paths = _apply_scan_udf(
        _extract_member_paths, when(~is_flat, payload), ArrayType(StringType())
    )
    return when(
        is_flat, sort_array(array_distinct(json_object_keys(payload)))
    ).otherwise(fallback_paths)


def _null_if_short(text: Column) -> Column:
    return when(octet_length(text) >= _PARSER_LIMIT_MIN_BYTES, text)


def _apply_scan_udf(
    func: Callable[[str], Any], text: Column, return_type: DataType
) -> Column:
    @arrow_udf(return_type)
    def json_scan(texts: pa.Array) -> pa.Array:
        return _map_distinct(func, texts, return_type)

    return json_scan(text)


def _map_distinct(
    func: Callable[[str], Any], texts: pa.Array, return_type: DataType
) -> pa.Array:
    encoded = texts.dictionary_encode()
    return pa.array(
        map(func, encoded.dictionary.to_pylist()), to_arrow_type(return_type)
    ).take(encoded.indices)


def _parse_members(text: str) -> list[tuple[int, str, str]] | None:
    """Return the object nesting depth, key and first value token of each object member.

    Return None if ``text`` is not strict JSON.
    """
    members = []
    bracket_stack = []
    object_depth = 0
    position = 0
    while True:
        in_object = bracket_stack[-1:] == ["}"]
        if in_object and not (name := _NAME.match(text, position)):
            return None
        if not (
            value := _VALUE_START.match(text, name.end() if in_object else position)
        ):
            return None
        if in_object:
            members.append(
                (
                    object_depth,
                    json.loads(name[1]) if "\\" in name[1] else name[1][1:-1],
                    value[1],
                )
            )
        position = value.end()
        if value[1] in ("[", "{"):
            bracket_stack.append("]" if value[1] == "[" else "}")
            object_depth += value[1] == "{"
            continue
        while bracket_stack:
            delimiter = _AFTER_VALUE.match(text, position)
            if not delimiter or delimiter[1] not in (",", bracket_stack[-1]):
                return None
            position = delimiter.end()
            if delimiter[1] == ",":
                break
            object_depth -= bracket_stack.pop() == "}"
        else:
            return members if position == len(text) else None


def _extract_code_token(text: str) -> str | None:
    is_object = text.lstrip().startswith("{")
    codes = [
        token
        for depth, name, token in _parse_members(text) or []
        if is_object and (depth, name) == (1, "code")
    ]
    return codes[-1] if codes else None


def _extract_member_paths(text: str) -> list[bytes]:
    paths, prefixes = set(), [b""]
    for depth, name, _ in _parse_members(text) or []:
        path = prefixes[depth - 1] + name.encode(errors="replace")
        paths.add(path)
        prefixes[depth:] = [path + b"."]
    return sorted(paths)
