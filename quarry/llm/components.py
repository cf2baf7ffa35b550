"""Connected components of a graph given as an edge table, found by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quarry.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it can reach) for all nodes of ``links`` (a, b).

    Every round hangs each node's larger neighbours below its smallest one, and then its smaller
    neighbours too, until every node hangs directly below the root of its component.  Rounds grow
    with the logarithm of the longest path.  Edges stay spread over the cluster; a hub's
    edges are never gathered, only the minimum over them is.
    """
    edges = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    while not _hung(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        hung = (both.where("b > a").join(lowest, "a")
                .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        edges = staged(hung.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .union(lowest.select("a", "low")).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _hung(edges: DataFrame) -> bool:
    """Whether every node has one edge down at most, and none has edges both up and down."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")).where("down > 1 or (down = 1 and up = 1)").isEmpty()
