"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from matchflow.storage.workspace import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), return each non-root ``node`` with the smallest node of its component as ``root``.

    Each iteration makes every node's smallest neighbour its parent, halves the depth of the resulting trees, and moves
    non-tree edges up them (Liu and Tarjan, "Simple concurrent labeling algorithms for connected components").
    The edge count never grows. Both sides of each join are plain shuffles, so Spark can split skewed partitions.
    """
    edges = materialize(_orient_edges(input_edges, col("a"), col("b"), lit(True)))
    while not edges.filter("moved").isEmpty():
        parents = materialize(edges.groupBy("node").agg(F.min("root").alias("parent")))
        joined = edges.join(parents, "node").join(
            parents.toDF("root", "above_root"), "root", "left"
        )
        is_tree_edge = col("root") == col("parent")
        new_src = when(is_tree_edge, col("node")).otherwise(col("parent"))
        moved = ~is_tree_edge | col("above_root").isNotNull()
        edges = materialize(
            _orient_edges(joined, new_src, coalesce("above_root", "root"), moved)
        )
    return edges.select("node", "root")


def _orient_edges(df: DataFrame, src: Column, dst: Column, moved: Column) -> DataFrame:
    """Orient edges from the larger endpoint to the smaller, dropping self-loops and duplicates."""
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("root")
    return df.filter(src != dst).groupBy(*endpoints).agg(F.max(moved).alias("moved"))
