"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.staging import stored


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Each edge (node, other) with ``low``, the least of the node and all its neighbours."""
    low = edges.groupBy("node").agg(F.min("other").alias("least"))
    return edges.join(low, "node").withColumn("low", F.least("node", "least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a and b, long); root is the component's smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Edges never
    outnumber the start by more than a constant factor, long chains shrink
    quickly, and each round is stored, so a lost executor costs one round.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), "links")
    seen = None
    while True:
        both = links.union(links.select("other", "node"))
        large = _smallest_neighbour(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()
        small = _smallest_neighbour(large)
        links = stored(small.select(F.col("other").alias("node"), F.col("low").alias("other"))
                       .union(small.select("node", F.col("low").alias("other"))).where("node <> other").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == seen:
            return links.select("node", F.col("other").alias("root")).union(links.select("other", "other").distinct())
        seen = now
