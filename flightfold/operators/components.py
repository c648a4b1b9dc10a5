"""Connected components of an edge table, by alternating star contractions.

Each round hangs neighbours on smaller nodes from both sides (large-star, then small-star), so the
number of rounds grows with the logarithm of the graph, not with its diameter. It ends when a round
changes nothing; no edge or node is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _sum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (columns a and b of one type, not null).

    Returns node and component, the smallest node that it can reach.
    """
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (now := _sum(pairs)) != before:
        before = now
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b >= a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        pairs = small.distinct().checkpoint()
    return pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
