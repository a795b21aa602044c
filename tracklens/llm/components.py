"""Connected components of an edge table, by joins and aggregates alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklens.llm.frames import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges (a, b)``; root is the component's smallest node.

    Alternates two steps until nothing changes: each node links its larger neighbours,
    then its smaller ones, to the smallest node next to it. Paths shorten by about half
    each time, and partial aggregation keeps a node with many neighbours light.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a != b").distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("low"))
        links = larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = links.unionByName(smallest.select("a", F.col("low").alias("b"))).where("a != b").distinct()
        links = stored(links, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
