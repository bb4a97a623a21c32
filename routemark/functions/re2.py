"""Vectorised regular-expression search using the RE2 engine bundled with Arrow.

Spark's ``rlike`` is not a substitute. Java's engine interprets ``$``, ``.``, POSIX classes, braces and
``(?i)`` differently, often silently, and it can hang or overflow its stack on a long URI.
RE2 runs in linear time for any pattern.
"""

import re
import sys
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COUNTED_REPETITION = r"\{\d+(?:,\d*)?\}"
POSIX_CLASS = r"\[:\^?[a-z]+:\]"
# Tokenizes a pattern into quoted text, character classes, escapes, group openers, counts and single characters.
TOKEN = (
    rf"(?s)\\Q.*?(?:\\E|(?!.))|\[\^?+\]?+(?:{POSIX_CLASS}|\\.|[^\]])*+\]|\\[pPx]\{{[^}}]*\}}|\\[pP]."
    rf"|\\x..|\\[0-7]{{1,3}}|\\.|\(\?P?<\w+>|\(\?[a-zA-Z-]*[:)]|{COUNTED_REPETITION}|."
)

_ANCHORED_LITERAL = re.compile(r"\^((?:[^\\.^$|?*+()\[{]|\\[^0-9A-Za-z])*+)")
_NON_CHARACTER_TOKEN = re.compile(rf"[()|^$?*+]|{COUNTED_REPETITION}|\\[ABCQbz]")
_PATTERN_TOO_LARGE_ERROR = "pattern too large - compile failed"


def syntax_error(regexp: str) -> str | None:
    """Return the RE2 syntax error for ``regexp``, or None if it is valid. Memory limit errors are ignored."""
    try:
        pc.match_substring_regex(pa.scalar(""), regexp)
    except pa.ArrowInvalid as error:
        reason = str(error).removeprefix("Invalid regular expression: ")
        return None if reason == _PATTERN_TOO_LARGE_ERROR else reason
    return None


def search(texts: pa.Array, regexp: str) -> np.ndarray:
    """Return a boolean mask of the texts that contain a match. The pattern must be valid."""
    try:
        return np.array(pc.match_substring_regex(texts, regexp))
    except pa.ArrowInvalid:
        return np.array(pc.match_substring_regex(*_compress_alphabet(texts, regexp)))


def literal_prefix(regexp: str) -> str:
    """Return a literal prefix shared by all matches of a valid pattern, or an empty string if none is guaranteed."""
    literal = _ANCHORED_LITERAL.match(regexp)
    # A "|" preceded by a valid pattern is a top-level alternation, whose next branch may match anywhere.
    if not literal or any(
        char == "|" and not syntax_error(regexp[:i]) for i, char in enumerate(regexp)
    ):
        return ""
    # Drop the last character, since a following quantifier may make it optional.
    return re.sub(r"\\(.)", r"\1", literal.group(1), flags=re.DOTALL)[:-1]


def longest_repeat_chain(regexp: str) -> int:
    """Return the length of the longest chain of unbounded quantifiers that overlap on ASCII: 3 for ``.*a.*a.*b``.

    A backtracking engine tries every way of splitting the input among them.
    """
    ascii_chars = pa.array(map(chr, range(128)))
    tokens = [token for token, _ in _tokenize_pattern(regexp)]
    active_chains, max_length = [], 0
    for token, next_token in zip(tokens, [*tokens[1:], ""]):
        if token == "|":
            active_chains = []
        elif not _NON_CHARACTER_TOKEN.match(token) and not syntax_error(token):
            token_mask = search(ascii_chars, token)
            overlapping = [
                (mask, length)
                for mask, length in active_chains
                if (mask & token_mask).any()
            ]
            if not re.match(r"[*?]|\{0[,}]", next_token):
                active_chains = overlapping
            if re.match(r"[*+]|\{\d+,\}", next_token):
                active_chains = [
                    *active_chains,
                    (
                        token_mask,
                        1 + max((length for _, length in overlapping), default=0),
                    ),
                ]
                max_length = max(max_length, active_chains[-1][1])
    return max_length


def map_patterns(
    func: Callable[[str], Any], regexp: Column, return_type: DataType = StringType()
) -> Column:
    """Apply a scalar function, such as ``syntax_error``, to a column of patterns."""

    @arrow_udf(return_type)
    def re2_describe(regexps: pa.Array) -> pa.Array:
        return pa.array(
            map(func, regexps.fill_null("").to_pylist()), to_arrow_type(return_type)
        )

    return re2_describe(regexp)


def block_matches(uris: pa.Table, patterns: pa.Table) -> pa.Table:
    """Return every matching ``(request_uri, regexp)`` pair from the two tables."""
    index = _PatternIndex(
        [(regexp, None, None) for regexp in patterns["regexp"].to_pylist()],
        StringType(),
    )
    texts = uris["request_uri"].combine_chunks()
    matches = index.matching_patterns(texts)
    return pa.table(
        {
            "request_uri": texts.take(matches.value_parent_indices()),
            "regexp": index.regexps.take(matches.values),
        }
    )


def first_match(
    text: Column, scope: Column, entries: Sequence[tuple[str, str, str]]
) -> Column:
    """Return the value of the first ``(regexp, scope, value)`` entry that matches ``text`` in the row's scope."""
    index = _PatternIndex(entries, StringType())

    @arrow_udf(StringType())
    def re2_first_match(texts: pa.Array, scopes: pa.Array) -> pa.Array:
        row_indices, positions = index.entries_in_scope(
            index.matching_patterns(texts), scopes
        )
        first_positions = np.full(len(texts), len(index.values))
        np.minimum.at(first_positions, row_indices, positions)
        return index.values.take(
            pa.array(first_positions, mask=first_positions == len(index.values))
        )

    return re2_first_match(text, scope)


def all_matches(
    text: Column, scope: Column, entries: Sequence[tuple], value_type: DataType
) -> Column:
    """Return a struct of two arrays describing the ``(regexp, scope, value)`` entries that match ``text``.

    ``regexps`` contains their distinct patterns in ascending order. ``values`` contains the values of those
    in the row's scope, in entry order.
    """
    index = _PatternIndex(entries, value_type)

    @arrow_udf(
        StructType()
        .add("regexps", ArrayType(StringType()))
        .add("values", ArrayType(value_type))
    )
    def re2_all_matches(texts: pa.Array, scopes: pa.Array) -> pa.Array:
        patterns = index.matching_patterns(texts)
        positions = _group_into_sorted_lists(
            *index.entries_in_scope(patterns, scopes), len(texts)
        )
        regexps = pa.ListArray.from_arrays(
            patterns.offsets, index.regexps.take(patterns.values)
        )
        values = pa.ListArray.from_arrays(
            positions.offsets, index.values.take(positions.values)
        )
        return pa.StructArray.from_arrays([regexps, values], ["regexps", "values"])

    return re2_all_matches(text, scope)


class _PatternIndex:
    """Index of ``(regexp, scope, value)`` entries for searching one Arrow batch at a time."""

    def __init__(self, entries: Sequence[tuple], value_type: DataType):
        positions = {
            regexp: [] for regexp in sorted(regexp for regexp, _, _ in entries)
        }
        for position, (regexp, _, _) in enumerate(entries):
            positions[regexp].append(position)
        self.regexps = pa.array(positions.keys(), pa.string())
        self.prefixes = [literal_prefix(regexp).encode() for regexp in positions]
        self.positions = pa.array(positions.values(), pa.list_(pa.int64()))
        self.scopes = pa.array([scope for _, scope, _ in entries], pa.string())
        self.values = pa.array(
            [value for _, _, value in entries], to_arrow_type(value_type)
        )

    def matching_patterns(self, texts: pa.Array) -> pa.ListArray:
        """Return the indices of the patterns that match each text. Null texts match nothing.

        The distinct texts are sorted so that each pattern only scans the slice that starts with its prefix.
        """
        encoded = texts.dictionary_encode()
        order = pc.sort_indices(encoded.dictionary).to_numpy().astype(int)
        sorted_texts = encoded.dictionary.take(order)
        sorted_bytes = sorted_texts.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        text_indices = [order[:0]]
        pattern_indices = [order[:0]]
        for pattern_index, (regexp, prefix) in enumerate(
            zip(self.regexps.to_pylist(), self.prefixes)
        ):
            start = bisect_left(sorted_bytes, prefix)
            stop = bisect_left(sorted_bytes, prefix + b"\xff")
            if start < stop:
                hits = order[start:stop][search(sorted_texts[start:stop], regexp)]
                text_indices.append(hits)
                pattern_indices.append(np.full(len(hits), pattern_index))
        matches = _group_into_sorted_lists(
            np.concatenate(text_indices),
            np.concatenate(pattern_indices),
            len(order) + 1,
        )
        return matches.take(encoded.indices.fill_null(len(order)))

    def entries_in_scope(
        self, patterns: pa.ListArray, scopes: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and entry positions for the matched entries in each row's scope."""
        position_lists = self.positions.take(patterns.values)
        row_indices = patterns.value_parent_indices().take(
            position_lists.value_parent_indices()
        )
        positions = position_lists.values
        in_scope = pc.equal(self.scopes.take(positions), scopes.take(row_indices))
        return (
            row_indices.filter(in_scope).to_numpy(),
            positions.filter(in_scope).to_numpy(),
        )


def _group_into_sorted_lists(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> pa.ListArray:
    """Collect values into one ascending list per zero-based group id."""
    order = np.lexsort((values, group_ids))
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids[order], np.arange(n_groups + 1)), values[order]
    )


def _tokenize_pattern(regexp: str) -> Iterator[tuple[str, bool]]:
    """Yield ``(token, ignore_case)`` pairs for a pattern, expanding quoted text into hex escapes."""
    ignore_case_stack = [False]
    for token in re.findall(TOKEN, regexp, re.ASCII):
        if token.startswith("(") and not token.endswith(")"):
            ignore_case_stack.append(ignore_case_stack[-1])
        elif token == ")" and len(ignore_case_stack) > 1:
            ignore_case_stack.pop()
        if flags := re.fullmatch(r"\(\?(\w*)-?(\w*)[:)]", token):
            ignore_case_stack[-1] = "i" not in flags[2] and (
                ignore_case_stack[-1] or "i" in flags[1]
            )
        if token.startswith(r"\Q"):
            yield from (
                (_hex_escape(char), ignore_case_stack[-1])
                for char in token[2:].removesuffix(r"\E")
            )
        else:
            yield token, ignore_case_stack[-1]


def _compress_alphabet(texts: pa.Array, regexp: str) -> tuple[pa.Array, str]:
    """Rewrite the texts and pattern to produce the same matches without Unicode character classes.

    A Unicode class compiles to over a thousand instructions per repetition, which can exceed RE2's memory limit.
    Characters that the pattern cannot distinguish are mapped to one representative, and each class lists only those.
    """
    original_texts = texts.to_pylist()
    tokens = list(_tokenize_pattern(regexp))
    alphabet = sorted(set().union(" ", *original_texts))
    token_masks = {
        (token, ignore_case): search(pa.array(alphabet), "(?i)" * ignore_case + token)
        for token, ignore_case in set(tokens)
        if not _NON_CHARACTER_TOKEN.match(token)
    }
    # Keep ASCII characters distinct for anchors and word boundaries, and preserve byte lengths for \C.
    signatures = zip(
        [char if char.isascii() else len(char.encode()) for char in alphabet],
        *token_masks.values(),
    )
    representatives = {}
    char_map = {
        ord(char): representatives.setdefault(signature, char)
        for char, signature in zip(alphabet, signatures)
    }

    def rewrite_token(token: str, ignore_case: bool) -> str:
        if not re.search(r"\\[pP]", token):
            return token
        class_chars = {
            char_map[ord(char)]
            for char, is_member in zip(alphabet, token_masks[token, ignore_case])
            if is_member
        }
        return (
            f"(?-i:[{''.join(map(_hex_escape, sorted(class_chars)))}])"
            if class_chars
            else r"[^\x00-\x{10ffff}]"
        )

    translated_texts = pa.array(
        [text.translate(char_map) for text in original_texts], pa.string()
    )
    return translated_texts, "".join(rewrite_token(*token) for token in tokens)


def _hex_escape(char: str) -> str:
    return rf"\x{{{ord(char):x}}}"
