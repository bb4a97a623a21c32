"""Reports on rule effectiveness against logged traffic and the impact of catalog changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    octet_length,
    posexplode,
    size,
    when,
    zeroifnull,
)

from routemark.functions.columns import is_distinct_from
from routemark.operators.components import connected_components
from routemark.operators.keys import key_traffic
from routemark.operators.matching import Catalog, with_syntax_error
from routemark.schemas import KEY
from routemark.session import materialize

_RULE_COLUMNS = ["id", "method", "regexp"]


def rule_effectiveness(events: DataFrame, catalog: Catalog) -> DataFrame:
    """Count each rule's matches and wins, and mark it ``dead`` (no matches), ``shadowed`` (no wins) or ``live``."""
    keys = catalog.with_candidates(key_traffic(events))
    matches = keys.select("n_events", posexplode("candidates").alias("index", "rule"))
    is_winner = col("index") == 0
    rule_stats = matches.groupBy(
        col("rule.op_id").alias("id"), "rule.method", "rule.regexp"
    ).agg(
        count("*").alias("n_keys_fit"),
        count_if(is_winner).alias("n_keys_won"),
        F.sum(when(is_winner, col("n_events"))).alias("n_events_won"),
    )
    status = (
        when(col("n_keys_fit") == 0, "dead")
        .when(col("n_keys_won") == 0, "shadowed")
        .otherwise("live")
    )
    return (
        catalog.distinct_rules()
        .join(rule_stats, _RULE_COLUMNS, "left")
        .fillna(0)
        .withColumn("status", status)
    )


def catalog_change_impact(
    events: DataFrame, old_catalog: Catalog, new_catalog: Catalog
) -> DataFrame:
    """Count the keys and events that would be ``gained``, ``lost`` or ``moved`` between operations by a new catalog."""
    before = old_catalog.with_winner(key_traffic(events)).withColumnRenamed(
        "winner", "old_op_id"
    )
    after = new_catalog.with_winner(before).withColumnRenamed("winner", "new_op_id")
    effect = (
        when(col("old_op_id").isNull(), "gained")
        .when(col("new_op_id").isNull(), "lost")
        .otherwise("moved")
    )
    changes = after.filter(is_distinct_from("old_op_id", "new_op_id")).groupBy(
        "old_op_id", "new_op_id", effect.alias("effect")
    )
    return changes.agg(count("*").alias("n_keys"), F.sum("n_events").alias("n_events"))


def draft_rule_trial(
    events: DataFrame, catalog: Catalog, draft_rules: DataFrame
) -> DataFrame:
    """Evaluate each draft rule independently, counting the keys it would match, newly label and take over.

    A draft rule with an invalid pattern is reported with null counts.
    """
    validated = with_syntax_error(draft_rules.select(*_RULE_COLUMNS).distinct())
    drafts = materialize(
        validated.select(*_RULE_COLUMNS, col("reason").isNull().alias("is_valid")),
        "draft",
    )
    draft_catalog = Catalog(drafts.filter("is_valid"), catalog.verb_methods)
    matched_keys = draft_catalog.with_candidates(events.select(*KEY).distinct()).filter(
        size("candidates") > 0
    )
    key_candidates = catalog.with_candidates(
        matched_keys.select(*KEY, col("candidates").alias("drafts"))
    )
    matches = key_candidates.select(
        inline("drafts"),
        octet_length(get("candidates", 0)["regexp"]).alias("bytes_to_beat"),
    )
    rule_stats = matches.groupBy(col("op_id").alias("id"), "method", "regexp").agg(
        count("*").alias("n_fit"),
        count_if(col("bytes_to_beat").isNull()).alias("n_gained"),
        count_if(octet_length("regexp") > col("bytes_to_beat")).alias("n_taken"),
    )
    count_columns = {
        name: when(col("is_valid"), zeroifnull(name))
        for name in ("n_fit", "n_gained", "n_taken")
    }
    return drafts.join(rule_stats, _RULE_COLUMNS, "left").withColumns(count_columns)


def pattern_overlap_pairs(events: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the pairs of patterns that match the same logged URI.

    If ``n_both`` equals ``n_a``, the URIs matched by ``regexp_a`` are a subset of those matched by ``regexp_b``.
    """
    exploded = _distinct_match_sets(events, catalog).select(
        "*", posexplode("regexps").alias("index", "regexp_a")
    )
    subsequent_patterns = F.slice("regexps", col("index") + 2, size("regexps"))
    by_pair = exploded.withColumn("regexp_b", explode(subsequent_patterns)).groupBy(
        "regexp_a", "regexp_b"
    )
    pairs = by_pair.agg(F.sum("n_uris").alias("n_both"))
    uri_counts = exploded.groupBy("regexp_a").agg(F.sum("n_uris").alias("n_a"))
    pairs_with_counts = pairs.join(uri_counts, "regexp_a").join(
        uri_counts.toDF("regexp_b", "n_b"), "regexp_b"
    )
    return pairs_with_counts.select("regexp_a", "regexp_b", "n_both", "n_a", "n_b")


def pattern_overlap_groups(events: DataFrame, catalog: Catalog) -> DataFrame:
    """Group patterns into connected components by shared URIs. Each group is identified by its smallest pattern."""
    match_sets = _distinct_match_sets(events, catalog).withColumn(
        "regexp", get("regexps", 0)
    )
    # Edges from each set's first pattern to the rest (a star graph) give the same components as all pairwise edges.
    components = connected_components(
        match_sets.select("regexp", explode("regexps"))
    ).toDF("regexp", "group_regexp")
    uri_counts = match_sets.groupBy("regexp").agg(F.sum("n_uris").alias("n_uris"))
    patterns = catalog.distinct_patterns().join(components, "regexp", "left")
    patterns = patterns.withColumn("group_regexp", coalesce("group_regexp", "regexp"))
    groups = patterns.join(uri_counts, "regexp", "left").groupBy("group_regexp")
    group_sizes = groups.agg(
        count("*").alias("group_size"), zeroifnull(F.sum("n_uris")).alias("group_uris")
    )
    return patterns.join(group_sizes, "group_regexp").select(
        "regexp", "group_regexp", "group_size", "group_uris"
    )


def _distinct_match_sets(events: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each distinct, non-empty set of patterns matched by a URI, with ``n_uris``.

    The result size scales with the catalog, not the log.
    """
    matched_uris = catalog.with_patterns(
        events.select("request_uri").distinct()
    ).filter(size("regexps") > 0)
    return materialize(
        matched_uris.groupBy("regexps").agg(count("*").alias("n_uris")), "match-sets"
    )
