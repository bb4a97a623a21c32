"""Static checks on catalog patterns, to run before a catalog is deployed."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    collect_set,
    concat,
    count,
    exists,
    inline,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import IntegerType

from routemark.functions.columns import all_not_null
from routemark.functions.re2 import (
    COUNTED_REPETITION,
    POSIX_CLASS,
    TOKEN,
    map_patterns,
    longest_repeat_chain,
)
from routemark.operators.matching import with_syntax_error

# With at least this many overlapping quantifiers, a backtracking engine takes cubic time or worse.
_BACKTRACKING_CHAIN_THRESHOLD = 3

# Hazards detectable from a single token, as name -> (token regex, behaviour in other engines).
TOKEN_HAZARDS = {
    "posix_class": (
        rf"\A\[.*{POSIX_CLASS}",
        "Java reads [:name:] as a set of the letters of the name",
    ),
    "class_intersection": (
        r"\A\[.*(?<!\\)&&",
        "Java reads && in a class as an intersection",
    ),
    "nested_class": (
        rf"\A\[(?:{POSIX_CLASS}|\\.|[^\[])*+\[",
        "Java opens a nested class at a [ in a class",
    ),
    "named_group": (r"\A\(\?P<", "Java and PostgreSQL reject (?P<name>...)"),
    "literal_brace": (r"\A\{\z", "Java rejects a { that starts no count"),
    "unicode_class": (
        r"\A(?!\\Q)(?:[^\\]|\\[^pP])*+\\[pP]",
        r"PostgreSQL has no \p, and Java names scripts differently",
    ),
    "quoted_text": (r"\A\\Q", r"PostgreSQL rejects \Q...\E"),
    "end_of_text": (r"\A\\z\z", r"PostgreSQL spells \z as \Z"),
    "word_boundary": (
        r"\A\\[bB]\z",
        r"PostgreSQL reads \b as a backspace, and Java's word letters vary by version",
    ),
    "space_class": (
        r"\A(?!\\Q)(?:[^\\]|\\[^sSv])*+\\[sSv]",
        r"Java's \s and \v include more characters",
    ),
    "octal_escape": (r"\A\\[1-7]", "Java reads this octal escape as a back-reference"),
    "inline_flag": (r"\A\(\?[a-z-]*[mU]", "(?m) and (?U) mean other things in Java"),
    "large_count": (
        r"\A\{(?:\d+,)?(?:25[6-9]|2[6-9]\d|[3-9]\d\d|\d{4})",
        "PostgreSQL rejects counts over 255",
    ),
}

# These apply to nearly every pattern, but only matter if a URI contains a raw line break.
LINE_BREAK_HAZARDS = {
    "end_anchor": (r"\A\$\z", "Java's $ also matches before a final line break"),
    "dot": (
        r"\A\.\z",
        "Java's dot refuses a carriage return, and PostgreSQL's accepts a line feed",
    ),
}


def invalid_patterns(catalogs: Mapping[str, DataFrame]) -> DataFrame:
    """Return each named catalog's invalid RE2 patterns, which would fail a job, with the ``reason``."""
    return _validate_patterns(catalogs).filter(all_not_null("reason"))


def dialect_hazards(catalogs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per valid pattern and regex incompatibility with Java (Spark's ``rlike``) or PostgreSQL.

    This library's jobs are not affected. The report is for users who apply the same catalog in plain SQL.
    ``severity`` is ``INFO`` if the difference only affects URIs with a raw line break, and ``WARNING`` otherwise.
    """
    tokens = col("tokens")
    token_hazards = TOKEN_HAZARDS | LINE_BREAK_HAZARDS
    hazards = {
        name: (_has_token(tokens, token_regex), detail)
        for name, (token_regex, detail) in token_hazards.items()
    }
    hazards["case_folding"] = (
        _has_token(tokens, r"\A\(\?[a-zA-Z]*i") & col("regexp").rlike(r"[^\x00-\x7f]"),
        "Java's (?i) folds ASCII letters only",
    )
    hazards["nested_repeat"] = (
        _has_nested_repeat(tokens),
        "a backtracking engine can stall or overflow its stack",
    )
    hazards["chained_repeats"] = (
        map_patterns(longest_repeat_chain, col("regexp"), IntegerType())
        >= _BACKTRACKING_CHAIN_THRESHOLD,
        "a backtracking engine can stall while it shares a URI among these repeats",
    )

    def build_hazard_struct(name: str, detail: str) -> Column:
        severity = "INFO" if name in LINE_BREAK_HAZARDS else "WARNING"
        return struct(
            lit(name).alias("hazard"),
            lit(severity).alias("severity"),
            lit(detail).alias("detail"),
        )

    hazard_structs = [
        when(condition, build_hazard_struct(name, detail))
        for name, (condition, detail) in hazards.items()
    ]
    valid_patterns = _validate_patterns(catalogs).filter(col("reason").isNull())
    tokenized = valid_patterns.withColumn(
        "tokens", regexp_extract_all("regexp", lit(TOKEN), 0)
    )
    return tokenized.select(
        "table_name",
        "regexp",
        inline(array_compact(array(*hazard_structs))),
        "n_rules",
        "op_ids",
    )


def _validate_patterns(catalogs: Mapping[str, DataFrame]) -> DataFrame:
    tagged_rules = [
        rules.select(lit(name).alias("table_name"), "regexp", "id")
        for name, rules in catalogs.items()
    ]
    by_pattern = reduce(DataFrame.union, tagged_rules).groupBy("table_name", "regexp")
    op_ids = sort_array(collect_set("id"))
    return with_syntax_error(
        by_pattern.agg(count("*").alias("n_rules"), op_ids.alias("op_ids"))
    )


def _has_token(tokens: Column, token_regex: str) -> Column:
    return exists(tokens, lambda token: token.rlike(f"(?s){token_regex}"))


def _has_nested_repeat(tokens: Column) -> Column:
    """Check whether a repeated group contains another repetition or an alternation.

    The tokens are reduced to a state string. A closed group collapses to ``G`` if it contains either construct
    and to ``x`` otherwise. Repeating a ``G`` sets the whole state to ``!``, which marks a detection.
    """

    def update_state(state: Column, token: Column) -> Column:
        is_repeat = token.rlike(
            rf"\A(?:[*+]|(?!\{{(?:0,)?[01]\}}){COUNTED_REPETITION})\z"
        )
        collapsed_state = regexp_replace(
            state, r"\([^(]*\z", when(state.rlike(r"[*|G][^(]*\z"), "G").otherwise("x")
        )
        return (
            when((state == "!") | (is_repeat & state.endswith("G")), "!")
            .when(token == ")", collapsed_state)
            .when(token.rlike(r"\A\([^)]*\z"), concat(state, lit("(")))
            .otherwise(
                concat(
                    state, when(is_repeat, "*").when(token == "|", "|").otherwise("x")
                )
            )
        )

    return aggregate(tokens, lit(""), update_state) == "!"
