"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.llm.common import stage


def _least_neighbour(links: DataFrame) -> DataFrame:
    """Each node ``a`` with ``least``: the smallest of itself and its neighbours ``b``."""
    return links.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), F.least("a", "least").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it is connected with, for the nodes of links (a, b).

    Two steps alternate until nothing changes.  Each node ties its larger
    neighbours to its least neighbour, then itself and its smaller ones.  Both
    keep what is connected and leave a star around each component's least node
    after a number of rounds that grows with the logarithm of the graph.
    """
    links = stage(links.select("a", "b").filter("a != b").distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        larger = (both.join(_least_neighbour(both), F.col("a") == F.col("node")).filter("b > a")
                  .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b")
        least = _least_neighbour(down)
        tied = down.join(least, F.col("a") == F.col("node"))
        smaller = (tied.select(F.col("b").alias("a"), F.col("least").alias("b"))
                   .union(least.select(F.col("node"), F.col("least"))).filter("a != b").distinct())
        links = stage(smaller, "links")
        now = links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
