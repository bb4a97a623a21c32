"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, greatest, inline, struct, when

from routemark.operators.skew import skew_join
from routemark.session import materialize, materialize_counting, release


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for a two-column edge list. The component id is its smallest node.

    The output omits that smallest node and any node whose only edge is a self-loop. The number of iterations
    is polylogarithmic in the component size, and the edge count never increases.
    """
    src, dst = edge_list.columns
    normalized = edge_list.select(
        greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = materialize(
        normalized.filter(col("high") != col("low")).distinct(), "edges"
    )
    for step in cycle([_large_star, _small_star]):
        # Materialize this side so that it is broadcast if small. Otherwise, AQE can split a high-degree node's edges.
        nodes, n_inner = materialize_counting(
            _min_neighbours(edges), "least-neighbours", col("is_inner")
        )
        if not n_inner:
            release(edges)
            return nodes.select("node", col("least").alias("component"))
        previous_edges = edges
        edges = materialize(step(edges, nodes.select("node", "least")), "edges")
        release(previous_edges, nodes)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour of each node that has a smaller neighbour.

    Once each of these nodes has only one neighbour, the components have converged to stars.
    """
    high_to_low = struct(col("high").alias("node"), col("low").alias("neighbour"))
    low_to_high = struct(col("low").alias("node"), col("high").alias("neighbour"))
    adjacency = edges.select(inline(array(high_to_low, low_to_high)))
    nodes = adjacency.groupBy("node").agg(
        F.min("neighbour").alias("least"), F.max("neighbour").alias("greatest")
    )
    return nodes.filter("least < node").select(
        "node", "least", (col("least") != col("greatest")).alias("is_inner")
    )


def _large_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_join(edges, least.toDF("low", "least"), ["low"])
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_join(edges, least.toDF("high", "least"), ["high"])
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()
