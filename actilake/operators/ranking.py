"""Seeded, partition-independent ranking and top-k per group.

A unit's rank key is md5('<seed>:<purpose>:<id>'), with the id breaking ties, so the same
seed picks the same members whatever the partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_key(id_col: str, seed: int, purpose: str) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), F.col(id_col).cast("string")))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_name: str = "rank", fanout: int = 64) -> DataFrame:
    """Rows ranked 1..k within each group by `order`, exactly, without ordering a whole group
    in one task: each group is first cut into `fanout` hash sub-groups, the top k of every
    sub-group are kept, and only those candidates (at most fanout * k per group) are ranked
    per group."""
    sub = F.pmod(F.xxhash64(*order), F.lit(fanout))
    first = (df.withColumn("_sub", sub)
             .withColumn("_r1", F.row_number().over(Window.partitionBy(*group, "_sub").orderBy(*order)))
             .where(F.col("_r1") <= k).drop("_sub", "_r1"))
    ranked = first.withColumn(rank_name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col(rank_name) <= k)


def cap_session_segments(segments: DataFrame, cap: int = 36, seed: int = 1337) -> DataFrame:
    """At most `cap` seeded-random whole segments per session (all of them when fewer)."""
    key = rank_key("segment_id", seed, "cap")
    return top_k_per_group(segments.withColumn("_key", key), ["session_id"],
                           [F.col("_key"), F.col("segment_id")], cap, "_cap_rank").drop("_key", "_cap_rank")
