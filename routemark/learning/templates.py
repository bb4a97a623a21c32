"""Propose catalog rules for pending requests that match no existing rule."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    initcap,
    left,
    lit,
    max_by,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from routemark.functions.columns import is_distinct_from, all_not_null
from routemark.functions.uris import path_of
from routemark.operators.matching import Catalog
from routemark.operators.skew import skew_join
from routemark.reports.diagnostics import keys_without_candidates
from routemark.session import materialize, stores_only_its_result

MIN_DISTINCT_VALUES = 6

# Matches numbers, hexadecimal ids, and names that end in either. API versions such as v1beta1 don't match.
_GENERATED_SEGMENT_PATTERN = r"(?:\A|-)(?:\d++|(?=[a-f]*+\d)[0-9a-f]{4,}+)(?:\.|\z)"
# A slash is a safe sentinel because it can never be a real segment.
_VARIABLE_MARKER = "/"
_SLOT_COLUMNS = ["root", "depth", "position", "previous"]


@stores_only_its_result
def mine_rule_templates(
    events: DataFrame, catalog: Catalog, min_values: int = MIN_DISTINCT_VALUES
) -> DataFrame:
    """Propose one rule per method and path template, with request counts, in a form ``draft_rule_trial`` accepts.

    A segment becomes a variable if it looks generated, or if its slot in otherwise similar paths has at least
    ``min_values`` distinct values and it isn't the majority value. Every unmatched request is covered by one
    proposal, unless its verb maps to no method, which a new rule can't fix.
    """
    unmatched = keys_without_candidates(events, catalog).select(
        catalog.method.alias("method"),
        _mask_generated_segments(path_of(col("request_uri"))).alias("path"),
        lit(1).alias("n_keys"),
        col("n_pending").alias("n_events"),
        col("request_uri").alias("example_uri"),
    )
    paths = materialize(
        _aggregate_calls(
            unmatched.filter(all_not_null("method")).groupBy("method", "path")
        ),
        "paths",
    )
    templates = _infer_templates(paths.select("path").distinct(), min_values)
    proposals = _aggregate_calls(
        paths.join(templates, "path").groupBy("method", "template")
    )
    return proposals.select(
        *_rule_columns(col("template")), "n_keys", "n_events", "example_uri"
    )


def _mask_generated_segments(path: Column) -> Column:
    """Split a path into segments and replace the generated ones with the variable marker."""
    return transform(
        split(path, "/"),
        lambda segment: when(
            segment.rlike(_GENERATED_SEGMENT_PATTERN), _VARIABLE_MARKER
        ).otherwise(segment),
    )


def _aggregate_calls(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        F.sum("n_keys").alias("n_keys"),
        F.sum("n_events").alias("n_events"),
        F.min("example_uri").alias("example_uri"),
    )


def _infer_templates(paths: DataFrame, min_values: int) -> DataFrame:
    """Map each masked ``path`` to a ``template`` in which values in high-cardinality slots are also variables."""
    path, text = col("path"), col("text")
    segments = paths.select(
        path, posexplode(path).alias("position", "text")
    ).withColumns(
        {
            "root": coalesce(get(path, 1), lit("")),
            "depth": size(path),
            "previous": coalesce(get(path, col("position") - 1), lit("")),
        }
    )
    value_counts = segments.groupBy(*_SLOT_COLUMNS, "text").count()
    # Generated values are strong evidence of a variable: two literals in the same slot then reach the threshold.
    weight = F.sum(when(text == _VARIABLE_MARKER, min_values - 2).otherwise(1))
    majority = when(2 * F.max("count") > F.sum("count"), max_by("text", "count"))
    slots = value_counts.groupBy(*_SLOT_COLUMNS).agg(
        weight.alias("weight"), majority.alias("majority")
    )
    with_slot_stats = skew_join(
        segments,
        materialize(slots.filter(col("weight") >= min_values), "open-slots"),
        _SLOT_COLUMNS,
    )
    is_variable = (
        col("weight").isNotNull() & (text != "") & is_distinct_from("text", "majority")
    )
    template_segment = struct(
        "position", when(is_variable, _VARIABLE_MARKER).otherwise(text).alias("text")
    )
    return with_slot_stats.groupBy(path).agg(
        sort_array(collect_list(template_segment))["text"].alias("template")
    )


def _rule_columns(template: Column) -> list[Column]:
    """Build the ``id``, ``method``, ``path`` and ``regexp`` columns for a template."""
    literals = transform(
        template, lambda segment: when(segment != _VARIABLE_MARKER, segment)
    )
    path = array_join(literals, "/", "{name}")
    escaped = transform(
        literals,
        lambda segment: regexp_replace(segment, r"[\\.+*?()|\[\]{}^$]", r"\\$0"),
    )
    regexp = concat(lit("^"), array_join(escaped, "/", "[^/?]+"), lit("([?]|$)"))
    words = initcap(regexp_replace(array_join(literals, " "), "[^A-Za-z0-9]+", " "))
    rule_id = concat(
        "method", replace(words, lit(" ")), lit("_"), left(sha2(regexp, 256), lit(8))
    )
    return [
        rule_id.alias("id"),
        col("method"),
        path.alias("path"),
        regexp.alias("regexp"),
    ]
