"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.stores import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return (
        both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        .filter("a <> b").distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; edges point from larger to smaller."""
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select("a", F.col("low").alias("b"))).filter("a <> b").distinct()


def contracted(edges: DataFrame) -> DataFrame:
    """One pass: edges (a, b) from each node to a smaller one, mostly its component's smallest."""
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    return stored(_small_star(_large_star(edges)), "stars")


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one edge, to a node that has none of its own."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(edges.select("b", F.lit(0)))
    ends = ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n"))
    return ends.filter("up > 1 OR (up = 1 AND n > 1)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` has long columns ``a`` and ``b``, in either direction and with
    repeats. Returns ``node`` and ``root``; roots have no row of their own.
    Each pass is stored, and their number grows with the logarithm of the
    longest chain. A node's neighbours are never gathered in one task: they
    meet in joins and minima.
    """
    edges = contracted(edges)
    while not _settled(edges):
        edges = contracted(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
