"""Group documents into connected components using edges between their fingerprints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from routemark.operators.components import connected_components
from routemark.operators.skew import skew_join
from routemark.session import materialize


def with_roots(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add ``root``: the node's component in a ``connected_components`` result, or the node itself if absent."""
    roots = components.toDF(node_col, "root")
    return skew_join(df, roots, [node_col]).select(
        *df.columns, coalesce("root", node_col).alias("root")
    )


def with_component_ids(docs: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component_id``: the minimum ``doc_id`` among rows whose ``node_col`` is in the same connected component."""
    docs_with_roots = materialize(
        with_roots(docs, node_col, connected_components(edges)), "rooted"
    )
    components = docs_with_roots.groupBy("root").agg(
        F.min("doc_id").alias("least"), count("*").alias("n_docs")
    )
    joined = skew_join(
        docs_with_roots,
        materialize(components.filter("n_docs > 1"), "components"),
        ["root"],
    )
    return joined.select(
        *docs.columns, coalesce("least", "doc_id").alias("component_id")
    )
