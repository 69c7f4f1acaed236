"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Tie neighbours of each node (its larger ones, or its smaller ones and itself) to the smallest."""
    ends = F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    both = links.select(F.explode(F.array(*ends)).alias("e")).select("e.*") if larger else links
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    tied = both.join(smallest, "a")
    if larger:
        return tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
    own = smallest.select("a", F.col("least").alias("b"))
    return tied.select(F.col("b").alias("a"), F.col("least").alias("b")).union(own).where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for every node that has a link.

    links: a, b. Rounds tie larger and then smaller neighbours to the smallest one until only stars are
    left; their number grows with the logarithm of a component's size. Each round is written to the
    checkpoint folder, so a lost executor repeats one round at most.
    """
    now = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    seen = None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen, now = state, _to_smallest(_to_smallest(now, True), False).checkpoint()
