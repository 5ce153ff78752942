"""Connected components, using the alternating large-star and small-star steps of Kiveris et al. (2014).

Every step is an aggregation and a join, so adjacency lists are never collected. A path of n edges
converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from shelfwatch.operators.skew import prepare_for_skew_join
from shelfwatch.runtime import materialize_to_parquet


def with_component(
    nodes: DataFrame, node_keys: DataFrame, node: str, tie: str
) -> DataFrame:
    """Add `component`, the smallest node in each node's connected component.

    `node` and `tie` name the node and match key columns of `node_keys`; nodes that share a key are connected.
    Each is linked only to its key's smallest node, which gives the same components as linking all pairs.
    """
    shared_keys = (
        node_keys.groupBy(tie)
        .agg(F.min(node).alias("parent"), count("*").alias("tied"))
        .filter("tied > 1")
    )
    edges = node_keys.join(prepare_for_skew_join(shared_keys), tie).select(
        col(node).alias("child"), "parent"
    )
    roots = find_component_roots(edges).select(
        col("child").alias(node), col("parent").alias("component")
    )
    return nodes.join(roots, node, "left").withColumn(
        "component", coalesce("component", node)
    )


def find_component_roots(initial_edges: DataFrame) -> DataFrame:
    """Link each non-root node to the smallest node in its component. Input edges must have `parent <= child`."""
    edges = materialize_to_parquet(initial_edges.filter("child <> parent").distinct())
    while not _is_star_forest(edges):
        edges = materialize_to_parquet(_small_star(_large_star(edges)))
    return edges


def _smallest_parents(edges: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy("child").agg(F.min("parent").alias("smallest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    grandparents = _smallest_parents(edges).withColumnRenamed("child", "parent")
    return edges.join(grandparents, "parent", "left").select(
        "child", coalesce("smallest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that one."""
    new_child = when(col("parent") == col("smallest"), col("child")).otherwise(
        col("parent")
    )
    joined = edges.join(_smallest_parents(edges), "child")
    return joined.select(
        new_child.alias("child"), col("smallest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints = edges.unpivot([], ["child", "parent"], "role", "node")
    is_unconverged = bool_or(col("role") == "child") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
