"""Group IDs that are transitively linked by shared attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.operators.skew import join_group_summary
from rowferry.session import materialize


def link_ids(df: DataFrame, id_column: str, match_on: Sequence[str]) -> DataFrame:
    """Return `id_column, group_id, group_size` for each ID that is linked to another.

    Two IDs are linked if they have rows that match on all `match_on` columns; nulls never match.
    Each group is a connected component, and `group_id` is its smallest ID.
    """
    node_attributes = (
        df.select(F.col(id_column).alias("node"), *match_on).dropna().distinct()
    )
    # Linking each ID to its smallest match yields the same components as linking all pairs.
    edges = join_group_summary(
        materialize(node_attributes),
        match_on,
        [F.min("node").alias("parent"), F.count("*").alias("_ids")],
        spread_by="node",
        having=F.col("_ids") > 1,
    )
    components = connected_components(edges.select("node", "parent"))
    group_size = (F.count("*") + 1).alias("group_size")
    children = join_group_summary(
        components, ["parent"], [group_size], spread_by="node"
    )
    roots = (
        components.groupBy("parent").agg(group_size).withColumn("node", F.col("parent"))
    )
    return children.unionByName(roots).select(
        F.col("node").alias(id_column), F.col("parent").alias("group_id"), "group_size"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite the `node, parent` edges so each node points to its component's smallest node.

    That root node has no row of its own. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). They never increase the
    edge count, and converge in a polylogarithmic number of iterations regardless of path length.
    """
    endpoints = ("node", "parent")
    oriented_edges = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
    )
    edges = materialize(
        oriented_edges.filter(F.col("node") != F.col("parent")).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's children to its smallest parent, if it has one."""
    children = edges.select(
        F.col("parent").alias("hub"), F.col("node").alias("neighbour")
    )
    parents = edges.select(
        F.col("node").alias("hub"), F.col("parent").alias("neighbour")
    )
    min_node = F.least(F.min("neighbour"), F.col("hub")).alias("parent")
    edges_with_min = join_group_summary(
        children.union(parents), ["hub"], [min_node], spread_by="neighbour"
    )
    reparented = edges_with_min.filter(F.col("neighbour") > F.col("hub"))
    return reparented.select(F.col("neighbour").alias("node"), "parent").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    min_parent = F.min("parent").alias("lowest")
    edges_with_min = join_group_summary(
        edges, ["node"], [min_parent], spread_by="parent"
    )
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return edges_with_min.select(
        child.alias("node"), F.col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    node_roles = edges.select("node", F.lit(True).alias("is_child")).union(
        edges.select("parent", F.lit(False))
    )
    is_violation = (F.bool_or("is_child") & (F.count("*") > 1)).alias("tangled")
    return node_roles.groupBy("node").agg(is_violation).filter("tangled").isEmpty()
