"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; a component is named after its smallest node.

    Alternating star contraction: each node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows, until every component is one
    star around its smallest node. The number of rows never exceeds the number
    of links, and the rounds grow with the logarithm of the longest chain. Every
    round is a written table, so a lost executor costs one round at most. Null
    ends and links of a node to itself are ignored.
    """
    edges = links.where("a is not null and b is not null and a <> b")
    edges = cut_lineage(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = edges.select(F.col("v").alias("u"), F.col("u").alias("w")).join(least, "u")
        larger = larger.select(F.col("w").alias("u"), F.col("m").alias("v"))
        large = larger.unionByName(least.where("u <> m").select("u", F.col("m").alias("v"))).distinct()
        small = large.join(large.groupBy("u").agg(F.min("v").alias("m")), "u")
        moved = F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v"))
        edges = cut_lineage(small.select(moved.alias("u"), F.col("m").alias("v")).distinct())
    leaves = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return leaves.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node hangs on one other, or is itself the middle of a star."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("leaf"), F.lit(0).alias("middle"))
    ends = ends.unionByName(edges.select(F.col("v").alias("node"), F.lit(0).alias("leaf"), F.lit(1).alias("middle")))
    ends = ends.groupBy("node").agg(F.sum("leaf").alias("leaf"), F.max("middle").alias("middle"))
    return ends.where("leaf > 1 or leaf = 1 and middle = 1").isEmpty()
