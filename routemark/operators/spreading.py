"""Propagate stored labels transitively through shared requests and shared keys.

Requests and keys are the nodes of a graph whose edges are the pending events. Each event gets the nearest
stored label, with ties broken by the smallest label, so this is a shortest-path problem. A node's
*label distance* (the ``reach`` column) is the struct ``(hops, op_id)``, minimized over all candidate labels.

Three optimizations limit the number and cost of iterations:

* The first hops are plain aggregations, which produce the *source* keys. Beyond them a label propagates only
  through *bridges*, the unlabelled requests with several keys, so only those are added to the graph.
* Leaves are pruned, and unbranched chains, such as redirects, are contracted to single edges by pointer jumping.
  That creates new leaves and chains, so a tree of any depth takes polylogarithmically many iterations.
* Every iteration aggregates and joins by node, so the events of a hot key are never joined to each other.

Little of the log itself is shuffled. Labels are computed per key, and per event only where the event's request links
it to a label or to another key. Events that no label can reach bypass the joins.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_or,
    coalesce,
    col,
    count,
    get,
    lit,
    size,
    struct,
    when,
)

from routemark.functions.columns import (
    is_distinct_from,
    all_not_null,
    is_labelled,
    is_pending,
)
from routemark.operators.bloom import sparse_join, split_by_keys
from routemark.operators.skew import even_join, skew_join
from routemark.schemas import KEY, PRIMARY_KEY
from routemark.session import (
    ObservedMetrics,
    fits_broadcast,
    materialize,
    materialize_counting,
    release,
    scratch_space,
)

# Keep contracting the graph while doing so removes more than this fraction of its nodes.
_WORTHWHILE_SHARE = 0.05


def spread_labels(events: DataFrame) -> DataFrame:
    """Label every pending event that is reachable from a stored label.

    Adds ``hops``: 0 for a stored label, the distance for a propagated one, and null for unreachable events.
    """
    pending = events.filter(is_pending()).select(*PRIMARY_KEY, *KEY)
    requests = materialize(_linking_requests(events), "requests")
    linked = materialize(
        sparse_join(pending, requests, ["audit_id"], "inner"), "linked"
    )
    sibling_labels = linked.filter(is_labelled())
    bridge_events = linked.filter(is_pending())

    sources = materialize(_seed_key_distances(events, sibling_labels), "sources")
    propagated = _propagate_across_bridges(bridge_events, sources)
    key_distances = sources.union(propagated.filter(size("node") == len(KEY)))

    def get_candidates(df: DataFrame, node: Column, distances: DataFrame) -> DataFrame:
        joined = skew_join(df.select(*PRIMARY_KEY, node), distances, ["node"], "inner")
        return joined.select(*PRIMARY_KEY, _add_hops(lit(1)))

    by_request = get_candidates(bridge_events, _request_node(), propagated).union(
        sibling_labels.select(*PRIMARY_KEY, _label_distance(1))
    )
    by_event = _min_label_distance(
        get_candidates(linked, _key_node(), key_distances).union(by_request),
        *PRIMARY_KEY
    )
    by_key = key_distances.select("node", _add_hops(lit(1)))
    return _apply_nearest_labels(
        events, materialize(by_event, "event-labels"), materialize(by_key, "key-labels")
    )


def _apply_nearest_labels(
    events: DataFrame, by_event: DataFrame, by_key: DataFrame
) -> DataFrame:
    """Label pending events from ``by_event``, falling back to ``by_key``. Events without a primary key stay pending."""
    by_event = by_event.toDF(*PRIMARY_KEY, "_by_event")
    by_key = by_key.toDF("_node", "_by_key")
    keyed = events.withColumn(
        "_node", when(is_pending() & all_not_null(*PRIMARY_KEY), _key_node())
    )
    if fits_broadcast(by_event):
        joined = even_join(sparse_join(keyed, by_key, ["_node"]), by_event, PRIMARY_KEY)
    else:
        linked, unlinked = split_by_keys(keyed, by_event, PRIMARY_KEY)
        joined = even_join(skew_join(linked, by_key, ["_node"]), by_event, PRIMARY_KEY)
        joined = joined.unionByName(
            sparse_join(unlinked, by_key, ["_node"]), allowMissingColumns=True
        )
    nearest = when(is_labelled(), _label_distance(0)).otherwise(
        coalesce("_by_event", "_by_key")
    )
    updated = joined.withColumns(
        {"op_id": nearest["op_id"], "hops": nearest["hops"].cast("int")}
    )
    return updated.select(*events.columns, "hops")


def _key_node() -> Column:
    return array(*KEY).alias("node")


def _request_node() -> Column:
    return array("audit_id").alias("node")


def _label_distance(hops: int) -> Column:
    return struct(lit(hops).cast("long").alias("hops"), "op_id").alias("reach")


def _add_hops(hops: Column) -> Column:
    return col("reach").withField("hops", col("reach.hops") + hops).alias("reach")


def _min_label_distance(candidates: DataFrame, *group_cols: str) -> DataFrame:
    return candidates.groupBy(*group_cols).agg(F.min("reach").alias("reach"))


def _linking_requests(events: DataFrame) -> DataFrame:
    """Return the requests with pending events that are bridges or have a stored label (the smallest, as ``op_id``)."""
    pending_key = when(is_pending(), array(*KEY))
    requests = events.groupBy("audit_id").agg(
        F.min("op_id").alias("op_id"),
        F.min(pending_key).alias("first_key"),
        F.max(pending_key).alias("last_key"),
    )
    is_linking = all_not_null("first_key") & (
        is_labelled() | is_distinct_from("first_key", "last_key")
    )
    return requests.filter(is_linking).select("audit_id", "op_id")


def _seed_key_distances(events: DataFrame, sibling_labels: DataFrame) -> DataFrame:
    """Return the label distance of each pending key that has a stored label, or an event whose request has one."""
    direct = events.select(
        _key_node(),
        when(is_labelled(), _label_distance(0)).alias("reach"),
        is_pending().alias("is_pending"),
    )
    candidates = direct.union(
        sibling_labels.select(_key_node(), _label_distance(1), lit(True))
    )
    keys = candidates.groupBy("node").agg(
        F.min("reach").alias("reach"), bool_or("is_pending").alias("is_pending")
    )
    return keys.filter(col("is_pending") & all_not_null("reach")).select(
        "node", "reach"
    )


def _propagate_across_bridges(
    bridge_events: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return label distances for the bridges and their non-source keys that are reachable from a source."""
    directed_edges = bridge_events.select(
        _request_node(), array(*KEY).alias("neighbour")
    ).distinct()
    symmetric_edges = directed_edges.union(directed_edges.select("neighbour", "node"))
    edges = materialize(
        symmetric_edges.withColumn("hops", lit(1).cast("long")), "links"
    )
    graph_sources = materialize(
        sources.join(edges.select("node").distinct(), "node", "left_semi"), "entries"
    )
    return _compute_label_distances(edges, graph_sources)


def _compute_label_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return label distances for the non-source nodes reachable from a source over ``(node, neighbour, hops)`` edges.

    Sources and nodes of degree above two form the *core*. It is solved first, as a smaller graph with each chain
    contracted to one edge. The remaining nodes then get their distances from the endpoints of their chain.
    """
    endpoints = array(F.min("neighbour"), F.max("neighbour")).alias("ends")
    degrees = (
        edges.groupBy("node")
        .agg(count("*").alias("degree"), endpoints)
        .join(sources, "node", "left")
    )
    nodes = degrees.select(
        "node",
        "degree",
        "ends",
        (all_not_null("reach") | (col("degree") > 2)).alias("is_core"),
    )
    metrics = ObservedMetrics(n_nodes=lit(1), n_outer=~col("is_core"))
    with scratch_space(edges.sparkSession) as retain:
        nodes = materialize(metrics.watch(nodes), "nodes")
        n_nodes, n_non_core = metrics.totals().values()
        if n_non_core <= _WORTHWHILE_SHARE * n_nodes:
            return retain(
                _relax_distances(edges, sources) if n_nodes else sources.limit(0),
                "reaches",
            )
        core = nodes.filter("is_core").select("node")
        paths = _compress_chains(
            edges, nodes.filter("degree = 2 AND NOT is_core").select("node", "ends")
        )
        flagged_paths = skew_join(
            paths,
            nodes.select(col("node").alias("neighbour"), "is_core"),
            ["neighbour"],
            "inner",
        )
        paths = materialize(
            skew_join(flagged_paths, core, ["node"], "left_semi"), "paths"
        )
        core_paths = paths.filter("is_core AND node != neighbour")
        core_edges = core_paths.groupBy("node", "neighbour").agg(
            F.min("hops").alias("hops")
        )
        core_distances = _compute_label_distances(
            materialize(core_edges, "links"), sources
        )
        return retain(
            core_distances.union(
                _propagate_to_neighbours(
                    paths.filter("NOT is_core"), core_distances.union(sources)
                )
            ),
            "reaches",
        )


def _compress_chains(edges: DataFrame, chain_nodes: DataFrame) -> DataFrame:
    """Return ``(node, neighbour, hops)`` paths from the start of each edge's chain to that edge's ``neighbour``.

    A path is keyed by its ``last`` edge. ``before`` is the edge preceding the path, or null at the start of the chain.
    """
    predecessor = get(array_remove("ends", col("neighbour")), 0)
    paths = skew_join(edges, chain_nodes, ["node"]).select(
        array("node", "neighbour").alias("last"),
        when(all_not_null("ends"), array(predecessor, "node")).alias("before"),
        "node",
        "hops",
    )
    materialized, prev_n_incomplete = [], None
    while True:
        paths, n_incomplete = materialize_counting(
            paths, "paths", all_not_null("before")
        )
        release(*materialized)
        materialized = [paths]
        # If an iteration completes no path, only isolated cycles remain, and no label can reach those.
        if n_incomplete in (0, prev_n_incomplete):
            return paths.select("node", col("last")[1].alias("neighbour"), "hops")
        prefixes = paths.select(
            col("last").alias("before"),
            struct("before", "node", "hops").alias("earlier"),
        )
        extended = paths.join(prefixes, "before").select(
            "last",
            "earlier.before",
            "earlier.node",
            (col("hops") + col("earlier.hops")).alias("hops"),
        )
        paths = paths.filter(~all_not_null("before")).unionByName(extended)
        prev_n_incomplete = n_incomplete


def _propagate_to_neighbours(edges: DataFrame, distances: DataFrame) -> DataFrame:
    """Extend ``distances`` by one edge and return the minimum label distance for each neighbour."""
    extended = skew_join(edges, distances, ["node"], "inner")
    return _min_label_distance(
        extended.select(col("neighbour").alias("node"), _add_hops(col("hops"))), "node"
    )


def _relax_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute the result of ``_compute_label_distances`` by edge relaxation. Each iteration expands the nodes that
    the previous one improved, and writes only its own improvements."""
    frontiers, n_improved = [sources], None
    while n_improved != 0:
        known = reduce(DataFrame.union, frontiers).toDF("known_node", "known")
        is_dominated = (col("node") == col("known_node")) & (
            col("known") <= col("reach")
        )
        improved = _propagate_to_neighbours(edges, frontiers[-1]).join(
            known, is_dominated, "left_anti"
        )
        improved, n_improved = materialize_counting(improved, "improved", lit(True))
        frontiers.append(improved)
    return _min_label_distance(reduce(DataFrame.union, frontiers[1:]), "node")
