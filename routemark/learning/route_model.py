"""Predict a request's operation from its URI and verb, using a model trained on labelled requests.

The model first learns which path segments are route literals (``pods``, ``status``) and which are parameters
(a namespace, an object's name). Masking the parameters turns a URI into a route *shape*. It then counts labels
for several *features* per shape, from the full shape down to the verb alone, and predicts from the most
specific feature seen in training. Training and prediction use only aggregations and equi-joins.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    get,
    inline,
    lit,
    lower,
    right,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from routemark.functions.columns import is_labelled
from routemark.functions.uris import path_of
from routemark.functions.verbs import verb_to_method
from routemark.operators.keys import key_summary
from routemark.operators.matching import Catalog
from routemark.operators.skew import skew_join
from routemark.schemas import KEY
from routemark.session import (
    ObservedMetrics,
    materialize,
    scratch_space,
    stores_only_its_result,
)

log = logging.getLogger(__name__)

# Feature tiers, most specific first. Each fallback to the next tier halves the confidence.
PREDICTION_TIERS = [
    "same_route",
    "similar_route",
    "same_resource",
    "other_method",
    "same_layout",
    "same_method",
    "most_common",
]


@dataclass(frozen=True)
class RouteModel:
    """``vocabulary`` holds each route ``segment`` hash. ``votes`` holds each feature's top label and its score."""

    vocabulary: DataFrame
    votes: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> "RouteModel":
        """Train a model on ``(request_uri, verb, op_id)`` rows."""
        vocabulary = materialize(_build_route_vocabulary(examples), "vocabulary")
        shapes = (
            _with_route_shape(examples, vocabulary)
            .groupBy("verb", "shape", "op_id")
            .agg(count("*").alias("n"), F.min("request_uri").alias("uri"))
        )
        label_counts = (
            _explode_features(shapes)
            .groupBy("cue", "op_id")
            .agg(F.sum("n").alias("n"), F.min("uri").alias("uri"))
        )
        top_label = F.min(struct(-col("n"), "op_id", "uri"))
        votes = label_counts.groupBy("cue").agg(
            top_label["op_id"].alias("op_id"),
            top_label["uri"].alias("example_uri"),
            (F.max("n") / (F.sum("n") + 1)).alias("score"),
        )
        return cls(vocabulary, materialize(votes, "votes"))

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add ``predicted_op_id``, its ``confidence`` and ``basis``, and an ``example_uri`` from the training data.

        These columns are null only if the training set was empty.
        """
        with_shapes = _with_route_shape(requests, self.vocabulary)
        candidates = skew_join(
            _explode_features(with_shapes.select("verb", "shape").distinct()),
            self.votes,
            ["cue"],
            "inner",
        )
        prediction = struct(
            col("op_id").alias("predicted_op_id"),
            (col("score") / F.pow(2.0, "tier")).alias("confidence"),
            lit(PREDICTION_TIERS)[col("tier")].alias("basis"),
            "example_uri",
        )
        sort_key = struct("tier", -col("score"), prediction.alias("prediction"))
        top_predictions = candidates.groupBy("verb", "shape").agg(
            F.min(sort_key)["prediction"].alias("prediction")
        )
        predicted = skew_join(
            with_shapes, materialize(top_predictions, "predictions"), ["verb", "shape"]
        )
        return predicted.select(*requests.columns, "prediction.*")


def predict_holdout(events: DataFrame) -> DataFrame:
    """Train on the stored labels, predict the held-out keys, and log the accuracy.

    A key's target is its minimum label. A key is held out if its minimum audit id ends in 0, 1 or 2, which
    gives a deterministic holdout split of 3 keys in 16.
    """
    keys = events.filter(is_labelled()).groupBy(*KEY)
    is_held_out = right(F.min("audit_id"), lit(1)).isin("0", "1", "2")
    metrics = ObservedMetrics(
        n_held_out=lit(1), n_right=col("op_id") == col("predicted_op_id")
    )
    with scratch_space(events.sparkSession) as save_result:
        examples = materialize(
            keys.agg(F.min("op_id").alias("op_id"), is_held_out.alias("is_held_out")),
            "examples",
        )
        predictions = RouteModel.fit(examples.filter("not is_held_out")).predict(
            examples.filter("is_held_out")
        )
        scored = save_result(
            metrics.watch(
                predictions.select(*KEY, "op_id", "predicted_op_id", "confidence")
            ),
            "held-out",
        )
    n_held_out, n_correct = metrics.totals().values()
    log.info(
        "held-out accuracy: %d of %d (%.1f%%)",
        n_correct,
        n_held_out,
        100 * n_correct / max(n_held_out, 1),
    )
    return scored


@stores_only_its_result
def suggest_labels(events: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the most likely catalog operation and its confidence for each pending key that matches no rule.

    The model trains on the keys that match a rule, plus the other keys whose stored label is a catalog operation
    for their method. A ``basis`` of ``same_method`` or ``most_common`` means no training example resembles the URI.
    Such a request more likely needs a new operation, as proposed by ``mine_rule_templates``, than an existing one.
    """
    keys = materialize(catalog.with_winner(key_summary(events)), "keys")
    operations = catalog.rules.select(col("id").alias("op_id"), "method").distinct()
    method = coalesce(catalog.method, "verb").alias("method")
    labelled = keys.select(
        *KEY, coalesce("winner", "least_label").alias("op_id"), method
    )
    model = RouteModel.fit(
        skew_join(labelled, operations, ["op_id", "method"], "left_semi")
    )
    unmatched = keys.filter(col("winner").isNull() & (col("n_pending") > 0)).select(
        *KEY, "n_pending"
    )
    return model.predict(unmatched).withColumnRenamed(
        "predicted_op_id", "suggested_op_id"
    )


def _hash_path_segments() -> Column:
    """Hash a URI's path segments, ignoring case, surrounding spaces and repeated slashes."""
    segments = split(lower(trim(path_of(col("request_uri")))), "/")
    return transform(array_remove(segments, ""), lambda segment: xxhash64(segment))


def _build_route_vocabulary(examples: DataFrame) -> DataFrame:
    """Return the segments that, when present in an example, also occur in most other examples with its label."""
    # Append a null segment to every example to count the examples per label in the same pass.
    segments = array_append(
        array_distinct(_hash_path_segments()), lit(None).cast("long")
    )
    occurrences = examples.select("op_id", explode(segments).alias("segment"))
    counts = materialize(occurrences.groupBy("op_id", "segment").count(), "segments")
    label_sizes = counts.filter(col("segment").isNull() & (col("count") > 1)).select(
        "op_id", col("count").alias("size")
    )
    by_segment = skew_join(counts.dropna(), label_sizes, ["op_id"], "inner").groupBy(
        "segment"
    )
    n_shared = F.sum(col("count") * (col("count") - 1.0) / (col("size") - 1))
    scores = by_segment.agg(
        F.sum("count").alias("n_examples"), n_shared.alias("n_shared")
    )
    return scores.filter(2 * col("n_shared") > col("n_examples")).select("segment")


def _with_route_shape(requests: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``shape``: the URI's segment hashes, with out-of-vocabulary segments masked as 0."""
    paths = requests.withColumn("shape", _hash_path_segments()).withColumn(
        "path", xxhash64("shape")
    )
    segments = (
        paths.select("path", "shape")
        .distinct()
        .select("path", explode("shape").alias("segment"))
    )
    known_by_path = skew_join(segments, vocabulary, ["segment"], "left_semi").groupBy(
        "path"
    )
    joined = skew_join(
        paths,
        materialize(known_by_path.agg(collect_set("segment").alias("known")), "known"),
        ["path"],
    )
    masked = transform(
        "shape",
        lambda segment: when(array_contains("known", segment), segment).otherwise(0),
    )
    return joined.select(*requests.columns, masked.alias("shape"))


def _explode_features(shapes: DataFrame) -> DataFrame:
    """Explode each ``(verb, shape)`` row into one row per feature.

    ``cue`` is the feature hash, and ``tier`` is the feature's index in ``PREDICTION_TIERS``.
    """

    def make_feature(basis: str, *parts: Column | str) -> Column:
        return struct(
            lit(PREDICTION_TIERS.index(basis)).alias("tier"),
            xxhash64(lit(basis), *parts).alias("cue"),
        )

    def leave_one_out(segment: Column, index: Column) -> Column:
        has_other_literal = size("names") > (segment != 0).cast("int")
        return when(
            has_other_literal,
            make_feature(
                "similar_route",
                "method",
                col("route").bitwiseXOR(xxhash64(index, segment)),
            ),
        )

    # The route hash XORs the (index, segment) hashes, so any one segment can be removed with a single XOR.
    positional_hashes = transform(
        "shape", lambda segment, index: xxhash64(index, segment)
    )
    derived_columns = {
        "method": coalesce(verb_to_method(lower(trim("verb"))), lower("verb")),
        "route": aggregate(
            positional_hashes,
            size("shape").cast("long"),
            lambda acc, x: acc.bitwiseXOR(x),
        ),
        "names": F.filter("shape", lambda segment: segment != 0),
    }
    base_features = array(
        make_feature("same_route", "verb", "method", "route"),
        make_feature("same_route", "method", "route"),
        when(
            size("names") > 0,
            make_feature("same_resource", "method", element_at("names", -1)),
        ),
        when(size("names") > 0, make_feature("other_method", "route")),
        when(
            get("shape", 0) != 0,
            make_feature("same_layout", "method", get("shape", 0), size("shape")),
        ),
        make_feature("same_method", "method"),
        make_feature("most_common"),
    )
    features = array_compact(concat(base_features, transform("shape", leave_one_out)))
    return shapes.withColumns(derived_columns).select(*shapes.columns, inline(features))
