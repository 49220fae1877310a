"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration
halves long paths, and no step collects all of a node's neighbours in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.operators.joins import salted_join
from barmill.runtime import checkpoint


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by its smallest node.

    ``input_edges`` must have two columns of the same sortable type.
    """
    node_cols = input_edges.columns
    edges = _deduplicate_edges(
        input_edges.select(
            F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
        )
    )
    while not _is_forest_of_stars(edges):
        edges = _deduplicate_edges(_small_star(_deduplicate_edges(_large_star(edges))))
    roots = edges.select("low", "low").distinct()
    return edges.union(roots).toDF("node", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return checkpoint(edges.filter(F.col("high") != F.col("low")).distinct())


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = salted_join(edges, min_neighbours, ["low"], spread_by=["high"], how="left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges)
    joined = salted_join(edges, min_neighbours, ["high"], spread_by=["low"])
    return joined.select("low", "least").union(min_neighbours).toDF("high", "low")


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("high", "low")).alias("end", "node"))
    is_unconverged = (F.min("end") == 0) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("is_tangled"))
        .filter("is_tangled")
        .isEmpty()
    )
