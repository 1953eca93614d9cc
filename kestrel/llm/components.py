"""Connected components of a graph kept as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.columns import stored


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (``a``, ``b``) its component's smallest node, as ``label``.

    Each step links all larger neighbours of a node to its smallest one, then all smaller ones;
    the graph shrinks to stars in about log(n) steps.  A node with very many links is only
    ever reduced by a partial minimum and joined through splittable shuffles.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = stored(large, "large-star")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        small = small.select("a", F.col("m").alias("b")).union(small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
        new = stored(small.distinct(), "small-star")
        # a forest of stars: every node has one parent, and no parent has one itself
        n, parents = new.agg(F.count("*"), F.count_distinct("a")).first()
        if n == parents and new.join(new.select(F.col("b").alias("a")), "a", "left_semi").isEmpty():
            return new.select(F.col("a").alias("node"), F.col("b").alias("label")).union(new.select("b", "b").distinct())
        edges = new
