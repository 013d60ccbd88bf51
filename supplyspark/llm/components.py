"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyspark.llm.storage import saved


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Every linked node with the smallest node it can reach.

    Alternating star contraction: each round hangs a node's larger neighbours
    under its smallest one, then flattens what hangs below, until nothing
    moves. The number of rounds follows the logarithm of the longest path.
    Nothing but a count and a checksum reaches the driver.

    Returns ``node``, ``component``. Self-links and links with a null end are
    ignored, so a node with no other link is not in the result.
    """
    a, b = F.col(left), F.col(right)
    below = saved(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("up")).distinct())
    before = None
    while (now := _checksum(below)) != before:
        before = now
        both = below.union(below.select("up", "node"))
        lowest = both.groupBy("node").agg(F.min("up").alias("low")).select("node", F.least("node", "low").alias("low"))
        hung = both.join(lowest, "node").where("up > node").select(F.col("up").alias("node"), F.col("low").alias("up"))
        hung = hung.distinct()
        lowest = hung.groupBy("node").agg(F.min("up").alias("low"))
        moved = hung.join(lowest, "node").where("up != low").select(F.col("up").alias("node"), F.col("low").alias("up"))
        below = saved(moved.union(lowest).distinct())
    tops = below.select(F.col("up").alias("node"), F.col("up").alias("component")).distinct()
    return below.select("node", F.col("up").alias("component")).union(tops)


def _checksum(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "up"))).first())
