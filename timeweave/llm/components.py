"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeweave.llm.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``) but the roots.

    The root of a component is its smallest node.  Two steps alternate until nothing changes:
    every node tells its larger neighbours, then its smaller ones, of the smallest that it
    knows.  That keeps the number of edges and needs few rounds even for long chains.
    """
    links = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node > root")
    links = scratch.save(links.distinct())
    state = None
    while True:
        both = links.union(links.select("root", "node"))
        least = both.groupBy(F.col("node").alias("_node")).agg(F.min("root").alias("_least"))
        larger = both.join(least, F.col("node") == F.col("_node")).where("root > node")
        large = larger.select(F.col("root").alias("node"), F.least("_least", "node").alias("root")).distinct()
        least = large.groupBy(F.col("node").alias("_node")).agg(F.min("root").alias("_least"))
        small = large.join(least, F.col("node") == F.col("_node"))
        small = small.select(F.when(F.col("root") == F.col("_least"), F.col("node")).otherwise(F.col("root")).alias("node"), F.col("_least").alias("root"))
        new = scratch.save(small.distinct())
        scratch.drop(links)
        links = new
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return links
        state = now
