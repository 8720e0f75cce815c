"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in the graph diameter, and no step increases the edge count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmill.operators.joins import skew_join
from oddsmill.session import write_out


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its component's minimum node, given distinct ``(low, high)`` edges."""
    edges = input_edges.select("low", "high")
    while not _is_star_forest(edges):
        edges = write_out(_small_star(_large_star(edges)))
    leaves = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = edges.select(
        F.col("low").alias("node"), F.col("low").alias("component")
    ).distinct()
    return leaves.unionByName(roots)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined_df = skew_join(edges, min_neighbours, ["low"], "left")
    return joined_df.select(F.coalesce("least", "low").alias("low"), "high").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = skew_join(edges, _min_neighbours(edges), ["high"], "inner")
    leaf = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return joined_df.select(F.col("least").alias("low"), leaf.alias("high")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees.filter("is_high = 1 AND edges > 1").isEmpty()
