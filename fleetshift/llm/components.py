"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """`node` and `component`, the smallest node it is connected to, for every node that has a link.

    Each round hangs the neighbours of every node on the smallest of them, first among the larger ones and
    then among the smaller ones, until every component is a star. Only sums by node and joins are used, and
    each round is stored in the shared checkpoint folder. Links from a node to itself say nothing.
    """
    a, b = F.least(left, right).alias("low"), F.greatest(left, right).alias("high")
    edges = links.select(a, b).where("low < high").distinct().checkpoint()
    mark = None
    while True:
        both = edges.select(F.col("low").alias("node"), F.col("high").alias("near")).union(edges.select("high", "low"))
        least = both.groupBy("node").agg(F.min("near").alias("root")).withColumn("root", F.least("node", "root"))
        hung = both.where("near > node").join(least, "node").select(F.col("root").alias("low"), F.col("near").alias("high")).distinct()
        root = hung.groupBy("high").agg(F.min("low").alias("root"))
        rest = hung.join(root, "high").where("low > root").select(F.col("root").alias("low"), F.col("low").alias("high"))
        edges = rest.union(root.select("root", "high")).distinct().checkpoint()
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
    centres = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(centres)
