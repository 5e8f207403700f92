"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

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

from gradeloom.operators.joins import lookup_join
from gradeloom.sources.folders import Stage


def connected_components(edge_list: DataFrame, stage: Stage) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest id in its component, given an edge list of two id columns.

    Roots themselves get no row. The edge count never grows, and the iteration count is logarithmic in the
    longest path length. Neighbours are aggregated to their minimum rather than collected into a list, so
    high-degree nodes are safe.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    ).filter("node != root")
    edges = stage(edges)
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)).distinct())
    return edges


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root")).toDF(join_key, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup_join(edges, _min_neighbours(edges, "root"), ["root"])
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined_df = lookup_join(edges, _min_neighbours(edges, "node"), ["node"])
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined_df.select(source_node.alias("node"), col("lowest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges.select(
        posexplode(array("root", "node")).alias("is_larger", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_larger").alias("has_smaller"), count("*").alias("degree")
    )
    return degrees_df.filter("has_smaller = 1 AND degree > 1").isEmpty()
