"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is logarithmic
in path length, the edge count never grows, and no node's adjacency list is collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.joins import skew_join
from playlake.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the maximum node ID in its `component`, given a two-column edge list.

    The maximum nodes themselves and isolated nodes are omitted, since each is its own label.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        F.least(*endpoint_cols).alias("low"), F.greatest(*endpoint_cols).alias("high")
    )
    edges = materialize(edges.filter(F.col("low") != F.col("high")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's high endpoint with that endpoint's maximum higher neighbour, if it has one."""
    joined = skew_join(
        edges, _max_neighbours(edges).withColumnRenamed("low", "high"), ["high"], "left"
    )
    return joined.select("low", F.coalesce("greatest", "high").alias("high")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its maximum neighbour, and reconnect its other higher neighbours to that neighbour."""
    low = F.when(F.col("high") == F.col("greatest"), F.col("low")).otherwise(
        F.col("high")
    )
    joined = skew_join(edges, _max_neighbours(edges), ["low"])
    return joined.select(low.alias("low"), F.col("greatest").alias("high")).distinct()


def _max_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("low").agg(F.max("high").alias("greatest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether the low endpoint of every edge has degree one."""
    endpoints = edges.select(F.posexplode(F.array("low", "high")).alias("side", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), F.count("*").alias("degree")
    )
    return nodes.filter((F.col("side") == 0) & (F.col("degree") > 1)).isEmpty()
