"""Connected components of graphs with integer node ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from fitloom.llm.frames import settled


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given undirected ``(node, root)`` edges.

    The smallest node itself has no output row. Alternates large-star and small-star steps (Kiveris et al., 2014).
    The number of iterations is polylogarithmic in the component size, and the edge count never increases.
    """
    oriented_edges = edges.select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    edges = settled(oriented_edges.filter("node > root").distinct())
    while not _is_star_forest(edges):
        edges = settled(_small_star(_large_star(edges)))
    return edges


def with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each ``node``, given the result of :func:`connected_components`."""
    return (
        nodes.join(components, "node", "left")
        .withColumn("component", coalesce("root", "node"))
        .drop("root")
    )


def assign_class_ids(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each ``node``, and its ``class_id``: the smallest ``first_id`` in that component."""
    members = with_component(nodes, components)
    classes = members.groupBy("component").agg(
        F.min("first_id").alias("class_id"), count("*").alias("n_members")
    )
    multi_member_classes = settled(classes.filter("n_members > 1").drop("n_members"))
    return members.join(multi_member_classes, "component", "left").withColumn(
        "class_id", coalesce("class_id", "first_id")
    )


def find_local_roots(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run union-find within a task and return each node's smallest reachable node. Edges are given as row indices."""
    order = np.argsort(nodes)
    ranks = np.argsort(order)
    roots = np.arange(len(nodes))
    left, right = ranks[left], ranks[right]
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return nodes[order[roots[ranks]]]


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Find each node's smallest neighbour.

    The result is materialised because Spark optimises a skewed join only if neither side comes directly from an aggregation.
    """
    return settled(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    joined_df = edges.join(
        _find_min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        edges.join(_find_min_neighbours(edges), "node")
        .select(source_node.alias("node"), col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("n_links")
    )
    return degrees.filter("side = 0 AND n_links > 1").count() == 0
