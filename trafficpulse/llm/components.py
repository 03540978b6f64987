"""Connected components of a link table, on DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficpulse.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable over ``links`` (a, b).

    Every round first ties the larger neighbours of each node to its smallest
    neighbour, then the smaller ones, until only stars round the smallest nodes
    are left; that takes a few rounds even for long chains. Rounds are stored,
    so a lost executor doesn't repeat earlier ones, and the smallest neighbours
    too, so that joins can split a node with very many links. Nodes without a link to
    another node don't appear."""
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")), "smallest")
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = stored(large.groupBy("a").agg(F.min("b").alias("m")), "smallest")
        small = large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        edges = stored(small, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state
