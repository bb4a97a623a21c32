"""Regex join between logged API calls and the rule catalog.

A rule *matches* a key if its pattern is found anywhere in the raw URI and its method equals the verb's method.
Matching rules are ranked by longest pattern in bytes, then smallest id, then smallest pattern. The top-ranked
rule's id is the key's *winner* (winning label), except that an empty pattern produces an empty label.
"""

import hashlib
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    get,
    left,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from routemark.errors import ConstraintError, InvalidPatternError
from routemark.functions import re2
from routemark.functions.columns import evaluate_once
from routemark.functions.verbs import VERB_METHODS, verb_to_method
from routemark.operators.digests import table_digest
from routemark.operators.skew import add_row_numbers, skew_join
from routemark.session import materialize, scratch_space, stores_only_its_result

# A catalog is broadcast only if its distinct rules are within these limits.
MAX_BROADCAST_RULES = 10_000
MAX_BROADCAST_BYTES = 40_000_000

# For larger catalogs, the approximate number of URIs and patterns that a task matches at a time.
URIS_PER_BLOCK = 100_000
PATTERNS_PER_BLOCK = 2_000

# Literal prefixes are truncated to these lengths so that they can be used as join keys.
_PREFIX_LENGTHS = [0, 4, 8, 12, 16, 24, 32, 48]
_RULE_COLUMNS = ["id", "method", "regexp"]


class Rule(NamedTuple):
    """A deduplicated rule and its number of occurrences in the catalog."""

    op_id: str
    method: str
    regexp: str
    n_copies: int


_RULE_TYPE = StructType(
    [
        StructField("op_id", StringType()),
        StructField("method", StringType()),
        StructField("regexp", StringType()),
        StructField("n_copies", LongType()),
    ]
)


def get_rule_label(rule: Column) -> Column:
    """Return the label for a winning rule: its id, or an empty string if its pattern is empty."""
    return when(rule["regexp"] == "", "").otherwise(rule["op_id"])


def count_catalog_rows(rules: Column) -> Column:
    """Count the catalog rows represented by an array of ``Rule`` structs, including duplicates."""
    return aggregate(
        rules["n_copies"], lit(0).cast("long"), lambda total, n_copies: total + n_copies
    )


class Catalog:
    """A validated rule catalog that can be matched against any DataFrame with a ``request_uri`` column.

    All patterns are validated on construction, so an invalid catalog fails a job before it writes any output.

    A catalog within the size limits is broadcast to the tasks. Matching is then map-only, so it needs
    no shuffle and is unaffected by skew. A larger catalog stays distributed, and the same methods return
    the same results using ``regex_join``. Streaming jobs match per micro-batch, so they support both modes.
    """

    def __init__(
        self,
        rules: DataFrame,
        verb_methods: Mapping[str, str] = VERB_METHODS,
        max_shipped_rules: int = MAX_BROADCAST_RULES,
    ):
        self.rules = rules
        self.verb_methods = verb_methods
        self._shipped = _collect_ranked_rules_if_small(rules, max_shipped_rules)
        self._require_valid_patterns()

    @property
    def method(self) -> Column:
        """The HTTP method for a row's ``verb``."""
        return verb_to_method(col("verb"), self.verb_methods)

    def distinct_rules(self) -> DataFrame:
        """Return the deduplicated rules as ``(id, method, regexp, n_copies)``."""
        return self.rules.groupBy(*_RULE_COLUMNS).agg(count("*").alias("n_copies"))

    def distinct_patterns(self) -> DataFrame:
        """Return the distinct ``regexp`` values across all methods."""
        return self.rules.select("regexp").distinct()

    def count_patterns(self) -> int:
        if self._shipped is None:
            return self.distinct_patterns().count()
        return len({rule.regexp for rule in self._shipped})

    def digest(self) -> str:
        """Return a hash of the rule ids, methods and patterns, and the verb-to-method mapping."""
        rules = (
            table_digest(self.rules.select(*_RULE_COLUMNS))
            if self._shipped is None
            else self._shipped
        )
        return hashlib.sha256(
            repr((rules, sorted(self.verb_methods.items()))).encode()
        ).hexdigest()[:32]

    def with_patterns(self, df: DataFrame) -> DataFrame:
        """Add ``regexps``: the distinct patterns that match the URI, regardless of method, in ascending order."""
        return self._with_matches(df, lit(None).cast("string")).select(
            *df.columns, "_matches.regexps"
        )

    def with_candidates(self, df: DataFrame) -> DataFrame:
        """Add ``method``, ``regexps`` and ``candidates``: the matching rules as ``Rule`` structs, in rank order."""
        columns = {
            "method": self.method,
            "regexps": col("_matches.regexps"),
            "candidates": col("_matches.values"),
        }
        return self._with_matches(df, self.method).withColumns(columns).drop("_matches")

    def with_winner(self, df: DataFrame, only: Column | None = None) -> DataFrame:
        """Add ``winner``, which is null if no rule matches. Rows that fail ``only`` skip matching and also get null."""
        if self._shipped is None:
            return self._pick_by_join(
                df, "winner", get_rule_label(get("_matches.values", 0)), only
            )
        entries = [
            (rule.regexp, rule.method, rule.op_id if rule.regexp else "")
            for rule in self._shipped
        ]
        return df.withColumn(
            "winner",
            evaluate_once(re2.first_match(_masked_uri(only), self.method, entries)),
        )

    def with_smallest_id(self, df: DataFrame, only: Column | None = None) -> DataFrame:
        """Add ``smallest_id``: the minimum id among the matching rules, which backfills use as the label."""
        if self._shipped is None:
            return self._pick_by_join(
                df, "smallest_id", array_min("_matches.values.op_id"), only
            )
        entries = [
            (rule.regexp, rule.method, rule.op_id) for rule in sorted(self._shipped)
        ]
        return df.withColumn(
            "smallest_id",
            evaluate_once(re2.first_match(_masked_uri(only), self.method, entries)),
        )

    def by_winner(self, events: DataFrame) -> DataFrame:
        """Return the rows that match a rule, with the winning label as ``op_id``, replacing any stored label."""
        matched = self.with_winner(events.drop("op_id")).filter(
            col("winner").isNotNull()
        )
        return matched.withColumnRenamed("winner", "op_id")

    def _pick_by_join(
        self, df: DataFrame, output_column: str, label_expr: Column, only: Column | None
    ) -> DataFrame:
        return (
            self._with_matches(df, self.method, only)
            .withColumn(output_column, label_expr)
            .drop("_matches")
        )

    def _with_matches(
        self, df: DataFrame, method: Column, only: Column | None = None
    ) -> DataFrame:
        """Add a ``_matches`` struct: the ``regexps`` found in the URI, and their rules for ``method`` as ``values``."""
        if self._shipped is not None:
            entries = [
                (rule.regexp, rule.method, tuple(rule)) for rule in self._shipped
            ]
            return df.withColumn(
                "_matches",
                evaluate_once(
                    re2.all_matches(_masked_uri(only), method, entries, _RULE_TYPE)
                ),
            )
        uris = df.select(_masked_uri(only).alias("request_uri")).dropna().distinct()
        joined = skew_join(df, self._rules_by_join(uris), ["request_uri"])
        rules = coalesce(when(_masked_uri(only).isNotNull(), col("_rules")), array())
        matches = struct(
            sort_array(array_distinct(rules["regexp"])).alias("regexps"),
            F.filter(rules, lambda rule: rule["method"] == method).alias("values"),
        )
        return joined.select(*df.columns, matches.alias("_matches"))

    def _rules_by_join(self, uris: DataFrame) -> DataFrame:
        """Return each URI that matches any pattern, with those patterns' rules as ``_rules``, in rank order."""
        with scratch_space(uris.sparkSession) as materialize_result:
            pairs = regex_join(uris, self.distinct_patterns())
            matches = skew_join(
                pairs,
                self.distinct_rules().withColumnRenamed("id", "op_id"),
                ["regexp"],
                "inner",
            )
            sortable_rule = struct(
                -octet_length("regexp"), struct(*Rule._fields).alias("rule")
            )
            ranked = sort_array(collect_list(sortable_rule))
            return materialize_result(
                matches.groupBy("request_uri").agg(ranked["rule"].alias("_rules")),
                "uri-rules",
            )

    def _require_valid_patterns(self) -> None:
        if self._shipped is None:
            invalid = (
                with_syntax_error(self.distinct_patterns())
                .dropna()
                .orderBy("regexp")
                .take(5)
            )
        else:
            patterns = sorted({rule.regexp for rule in self._shipped})
            invalid = [
                (regexp, reason)
                for regexp in patterns
                if (reason := re2.syntax_error(regexp))
            ]
        if invalid:
            examples = "; ".join(
                f"{regexp!r} ({reason})" for regexp, reason in invalid[:5]
            )
            raise InvalidPatternError(
                f"the catalog has patterns that are not valid RE2, such as {examples}"
            )


def with_syntax_error(rules: DataFrame) -> DataFrame:
    """Add ``reason``: the RE2 syntax error for the row's ``regexp``, or null if it is valid."""
    return rules.withColumn(
        "reason", evaluate_once(re2.map_patterns(re2.syntax_error, col("regexp")))
    )


@stores_only_its_result
def regex_join(
    uris: DataFrame,
    patterns: DataFrame,
    uris_per_block: int = URIS_PER_BLOCK,
    patterns_per_block: int = PATTERNS_PER_BLOCK,
) -> DataFrame:
    """Join each distinct ``request_uri`` to every distinct, valid ``regexp`` found in it. Both sides may be large.

    Patterns are sorted by literal prefix and split into blocks. Each URI is routed once to every block containing
    one of its prefixes and matched against all patterns in that block, so only matches produce rows.
    Blocks that receive many URIs are salted and replicated across tasks.
    """
    prefix = col("prefix")
    usable_length = array_max(
        F.filter(lit(_PREFIX_LENGTHS), lambda length: length <= F.length(prefix))
    )
    prefixed = patterns.select(
        "regexp",
        evaluate_once(re2.map_patterns(re2.literal_prefix, col("regexp"))).alias(
            "prefix"
        ),
    )
    numbered = add_row_numbers(
        prefixed.withColumn("prefix", left(prefix, usable_length)),
        [],
        ["prefix", "regexp"],
        "place",
    )
    blocks = numbered.select(
        "regexp", "prefix", expr(f"(place - 1) div {patterns_per_block}").alias("block")
    )
    prefix_index = materialize(blocks.select("prefix", "block").distinct(), "routes")

    uri_prefixes = array_distinct(
        array(*[substring("request_uri", 1, length) for length in _PREFIX_LENGTHS])
    )
    routed = skew_join(
        uris.select("request_uri", explode(uri_prefixes).alias("prefix")),
        prefix_index,
        ["prefix"],
        "inner",
    )
    uri_blocks = materialize(routed.select("request_uri", "block").distinct(), "visits")
    salt_counts = materialize(
        uri_blocks.groupBy("block").agg(
            ceil(count("*") / uris_per_block).alias("n_parts")
        ),
        "shares",
    )
    salt = pmod(xxhash64("request_uri"), "n_parts")
    salted = skew_join(uri_blocks, salt_counts, ["block"], "inner").withColumn(
        "part", salt
    )
    replicated = blocks.join(salt_counts, "block").withColumn(
        "part", explode(sequence(lit(0), col("n_parts") - 1))
    )
    cogrouped = salted.groupBy("block", "part").cogroup(
        replicated.drop("n_parts").groupBy("block", "part")
    )
    return cogrouped.applyInArrow(
        re2.block_matches, "request_uri string, regexp string"
    )


def _masked_uri(only: Column | None) -> Column:
    return col("request_uri") if only is None else when(only, col("request_uri"))


def _collect_ranked_rules_if_small(
    rules: DataFrame, max_rules: int
) -> list[Rule] | None:
    """Collect the distinct rules in rank order, or return None if they exceed the broadcast limits.

    Every fetch to the driver is bounded in size. A typical catalog is collected in one scan. A catalog with
    many rows or a long rule is deduplicated and measured first.
    """
    n_bytes = octet_length(concat(*_RULE_COLUMNS))
    rule_if_short = when(
        n_bytes <= MAX_BROADCAST_BYTES // (max_rules + 1), array(*_RULE_COLUMNS)
    )
    fetched = [row[0] for row in rules.select(rule_if_short).take(max_rules + 1)]
    if len(fetched) <= max_rules and None not in fetched:
        distinct_rules = [
            Rule(*rule, n_copies)
            for rule, n_copies in Counter(map(tuple, fetched)).items()
        ]
    else:
        rule_counts = rules.groupBy(*_RULE_COLUMNS).count()
        n_rules, n_non_null, total_bytes = rule_counts.agg(
            count("*"), count(n_bytes), F.sum(n_bytes)
        ).first()
        if n_non_null < n_rules:
            raise ConstraintError(
                "the catalog has a rule with a null id, method or regexp"
            )
        if n_rules > max_rules or total_bytes > MAX_BROADCAST_BYTES:
            return None
        distinct_rules = [Rule(*row) for row in rule_counts.collect()]
    return sorted(distinct_rules, key=lambda rule: (-len(rule.regexp.encode()), rule))
