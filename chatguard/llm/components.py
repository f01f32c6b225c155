"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every vertex in ``links`` (``a``, ``b``): ``vertex`` and
    ``component``, the smallest vertex that can be reached.

    Alternates two steps until nothing changes: every vertex ties its larger
    neighbours to its smallest one, then its smaller neighbours likewise.
    Components shrink to stars in a number of rounds that grows with the
    logarithm of their size, also for long chains.  Each round is
    checkpointed, and minima are combined before the shuffle.
    """
    edges = links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).where("u < v").distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        smallest = both.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("m"))
        larger = (edges.select(F.col("u").alias("v"), F.col("v").alias("far")).join(smallest, "v")
                  .select(F.col("far").alias("v"), F.col("m").alias("u")).distinct())
        smallest = larger.groupBy("v").agg(F.min("u").alias("m"))
        smaller = larger.join(smallest, "v")
        edges = (smaller.select(F.col("u").alias("v"), F.col("m").alias("u"))
                 .unionByName(smallest.select("v", F.col("m").alias("u")))
                 .where("u < v").distinct().checkpoint())
        # Both are exact, whatever the order of rows.
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
        before = state
    return (edges.select(F.col("v").alias("vertex"), F.col("u").alias("component"))
            .unionByName(edges.select(F.col("u").alias("vertex"), F.col("u").alias("component")).distinct()))
