"""Timelines: consecutive segments with one prediction, as runs with a start and an end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actilake.functions.joins import stored

CHUNK = 4096  # segments that one window orders at a time


def activity_timeline(scored: DataFrame) -> DataFrame:
    """Runs of equal predictions per session: session_id, run (from 0), activity, start_ns, end_ns and segments.

    `scored` has session_id, segment_index, prediction, and the first and last time of each segment (first_ns, last_ns). Null equals
    null, and a missing index ends a run. A run ends where the next segment starts or, without one, with its own last sample.
    A long session is numbered in chunks, so no task orders all of it.
    """
    scored = stored(scored.select("session_id", F.col("segment_index").cast("long").alias("segment_index"), "prediction", "first_ns", "last_ns"))
    at = ["session_id", "segment_index"]
    before = scored.select("session_id", (F.col("segment_index") + 1).alias("segment_index"), F.struct("prediction").alias("before"))
    after = scored.select("session_id", (F.col("segment_index") - 1).alias("segment_index"), F.col("first_ns").alias("next_ns"))
    goes_on = F.col("before").isNotNull() & F.col("before.prediction").eqNullSafe(F.col("prediction"))
    rows = (scored.join(before, at, "left").join(after, at, "left")
            .withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("chunk", F.expr(f"segment_index div {CHUNK}")))
    per_chunk = rows.groupBy("session_id", "chunk").agg(F.sum("starts").alias("n"))
    earlier = Window.partitionBy("session_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offset = per_chunk.select("session_id", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    so_far = F.sum("starts").over(Window.partitionBy("session_id", "chunk").orderBy("segment_index"))
    runs = rows.withColumn("so_far", so_far).join(offset, ["session_id", "chunk"])
    last = F.max_by(F.coalesce("next_ns", "last_ns"), "segment_index")
    return (runs.groupBy("session_id", (F.col("offset") + F.col("so_far") - 1).cast("int").alias("run"))
            .agg(F.first("prediction").alias("activity"), F.min("first_ns").alias("start_ns"), last.alias("end_ns"), F.count("*").cast("int").alias("segments")))
