"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: node, root.  ``edges`` has two long columns, a and b.

    Alternates large-star and small-star steps: each node hands its smallest neighbour to its larger, then to
    its smaller ones, until all edges lead straight to a root.  No neighbour list is ever gathered.
    Nodes without an edge to another node are left out.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.distinct().checkpoint()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        after = small.select("e.a", "e.b").where("a <> b").distinct().checkpoint()
        mark = (F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
        if edges.agg(*mark).first() == after.agg(*mark).first():
            return after.select(F.col("a").alias("node"), F.col("b").alias("root")).union(after.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        edges = after
