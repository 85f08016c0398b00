"""Connected components of an edge table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowlink.llm.common import keep


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*").alias("n"),
                    F.bit_xor(F.xxhash64("a", "b")).alias("h")).first()
    return row["n"], row["h"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns a, b: long) with the smallest node it can reach.

    Returns (node, component), nodes without edges left out. Each round links every node's larger
    neighbours to its smallest neighbour, then its smaller ones, until all nodes hang on the
    smallest of their component. The minima are aggregates with partial results on the map side,
    so no task holds the neighbours of a hub; each round is checkpointed.
    """
    edges = keep(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                              F.least("a", "b").alias("b")).distinct())
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b > m").select(F.col("b").alias("a"),
                                                                F.col("m").alias("b")))
        edges = keep(small.union(least.select("a", F.col("m").alias("b"))).distinct())
        after = _state(edges)
        if after == before:
            break
        before = after
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
                       ).distinct()
