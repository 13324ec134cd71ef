"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm.work import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Labels every node of ``edges`` (a, b) with the smallest node it reaches.

    Alternates two rewrites until nothing changes: each node's larger
    neighbours are linked to its smallest neighbour, then each node and its
    smaller neighbours are.  Both keep the components and end in stars.
    Minima are aggregated before their shuffle, so a node with very many
    neighbours is never gathered in one task.  Returns (node, component);
    self links and repeated edges are allowed, an empty table gives no rows.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a")
        moved = smaller.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = saved(moved.union(lowest).distinct(), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
