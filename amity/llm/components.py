"""Connected components of a large edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for each node of ``edges`` (``a, b``); the root is the smallest node it can reach.

    Every round links all neighbours of a node to the smallest of them and
    replaces each root by its own root, until nothing changes.
    """
    links = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "least-neighbours")
        # Each larger neighbour moves to the least one; then each node keeps one parent and links the others to it.
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        parents = stored(up, "parents")
        first = stored(parents.groupBy("a").agg(F.min("b").alias("m")), "first-parents")
        links = stored(parents.join(first, "a").select(F.col("b").alias("x"), "m")
                       .unionByName(first.select(F.col("a").alias("x"), "m")).where("x != m")
                       .select(F.greatest("x", "m").alias("a"), F.least("x", "m").alias("b")).distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    # All that is left are stars around the roots.
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
