"""Dense positions of rows in a total order, per group, without single-task windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actilake.session import checkpoint_root


def position_in_order(df: DataFrame, group: list[str], order: list, name: str) -> DataFrame:
    """0-based position of each row within its group, ordered by `order`.

    The rows are sorted by (group, order) with range partitioning; a row's place inside its
    partition comes from the monotonically increasing id (partition index in the upper bits,
    position in the lower). A table of one row per (partition, group) gives how many rows of
    the group sit in earlier partitions and where the group starts in this partition. Only
    that small table is ordered with a window.

    The sorted rows are used twice and are checkpointed with their ids: computed twice, they could
    fall into different partitions (adaptive execution merges partitions of one use and not of the
    other, and range bounds come from samples).
    """
    checkpoint_root(df.sparkSession)
    g = [F.col(c) for c in group]
    placed = df.sort(*g, *order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    placed = (placed.withColumn("_pid", F.shiftright("_mid", 33))
              .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))))
    blocks = placed.groupBy("_pid", *group).agg(F.count("*").alias("_n"), F.min("_pos").alias("_start"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = placed.join(F.broadcast(blocks.select("_pid", *group, "_off", "_start")), ["_pid", *group])
    return (joined.withColumn(name, (F.col("_off") + F.col("_pos") - F.col("_start")).cast("long"))
            .drop("_mid", "_pid", "_pos", "_off", "_start"))
