"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and no
step increases the number of edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.runtime import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` and its ``component``, identified by its smallest node.

    ``edges`` has two columns, the endpoints of an undirected edge. Self-loops are ignored.
    """
    src, dst = edges.columns
    directed_edges = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("to")
    )
    current_edges = materialise(
        directed_edges.filter(F.col("node") != F.col("to")).distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = materialise(_small_star(_large_star(current_edges)))
    roots = current_edges.select(F.col("to").alias("node"), "to").distinct()
    return current_edges.unionByName(roots).withColumnRenamed("to", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest neighbour of its target."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "to")
    return lookup(edges, min_neighbours, "to").select(
        "node", F.coalesce("smallest", "to").alias("to")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node = F.when(F.col("to") == F.col("smallest"), F.col("node")).otherwise(
        F.col("to")
    )
    edges_with_min = lookup(edges, _find_min_neighbours(edges), "node")
    return edges_with_min.select(
        node.alias("node"), F.col("smallest").alias("to")
    ).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("to").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1, making its target a root."""
    endpoints = edges.unpivot([], ["node", "to"], "end", "id")
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("degree"),
        F.bool_or(F.col("end") == "node").alias("links_down"),
    )
    return degrees.filter(F.col("links_down") & (F.col("degree") > 1)).isEmpty()
