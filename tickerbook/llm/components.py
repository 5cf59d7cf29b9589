"""Connected components of a table of links, without collecting any of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerbook.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node in ``links(a, b)``; component is its smallest node.

    Alternates two steps until nothing changes: every node links its larger neighbours,
    then its smaller ones, to the smallest node it knows. The number of rounds grows with
    the logarithm of the longest chain, and no round holds more rows than there are links.
    An empty table gives an empty result.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.greatest("b", "least").alias("x"), "least", "a")
        edges = stored(
            small.select(F.explode(F.array("x", "a")).alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        )
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
