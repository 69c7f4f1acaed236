"""Recordings that hold the same minutes of the same phone.

Overlaps are found by an interval join: the later recording of a pair starts within the span of the earlier one. Every
span is cut into time buckets, and each recording looks only into the bucket of its own start, so a device's recordings
are not all compared with each other and each pair is met once. Copies are common: recordings of one device with the same times
form a class, and the sample times are compared between classes only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actilake.config import NS_PER_S
from actilake.functions.joins import stored

COLUMNS = ("recording", "file_hash", "device_id", "label", "time_ns")


def recording_spans(samples: DataFrame) -> DataFrame:
    """Per recording: the tags of its earliest sample, and its first and last time."""
    return samples.groupBy("recording").agg(
        F.min_by(F.struct("device_id", "label", "file_hash"), "time_ns").alias("_t"),
        F.min("time_ns").alias("start_ns"), F.max("time_ns").alias("end_ns")).select("recording", "_t.*", "start_ns", "end_ns")


def overlapping_pairs(spans: DataFrame, bucket_s: int = 3600) -> DataFrame:
    """Every two recordings of one device whose spans share an instant, once: the earlier as `a`, the later as `b`."""
    width = bucket_s * NS_PER_S
    bucket = lambda t: ((F.col(t) - F.pmod(F.col(t), F.lit(width))) / width).cast("long")
    known = spans.where("device_id <> ''")
    a = known.withColumn("bucket", F.explode(F.sequence(bucket("start_ns"), bucket("end_ns")))).alias("a")
    b = known.withColumn("bucket", bucket("start_ns")).alias("b")
    starts_within = F.col("b.start_ns").between(F.col("a.start_ns"), F.col("a.end_ns"))
    later = F.struct("b.start_ns", "b.recording") > F.struct("a.start_ns", "a.recording")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("device_id", "bucket")]
    return a.join(b, reduce(lambda x, y: x & y, [*same, starts_within, later])).select(
        *[F.struct(*[f"{side}.{c}" for c in spans.columns]).alias(side) for side in ("a", "b")])


def shared_times(samples: DataFrame, pairs: DataFrame) -> DataFrame:
    """a, b and how many distinct times both recordings have, for these pairs (a, b, device_id)."""
    involved = pairs.select(F.explode(F.array("a", "b")).alias("recording"), "device_id").distinct()
    times = samples.select("recording", "time_ns").join(stored(involved), "recording").distinct()
    digest = [F.count("*").alias("n"), *[F.bit_xor(F.xxhash64("time_ns", F.lit(salt))).alias(f"d{salt}") for salt in (1, 2)]]
    by_recording = stored(times.groupBy("recording", "device_id").agg(*digest))
    classes = by_recording.groupBy("device_id", "n", "d1", "d2").agg(F.min("recording").alias("class"))
    member = stored(by_recording.join(classes, ["device_id", "n", "d1", "d2"]).select("recording", "class", "n"))
    of_class = times.join(member.where("recording = class").select("recording"), "recording", "left_semi")
    x, y = of_class.alias("x"), of_class.alias("y")
    both = x.join(y, (F.col("x.device_id") == F.col("y.device_id")) & (F.col("x.time_ns") == F.col("y.time_ns"))
                  & (F.col("x.recording") < F.col("y.recording")))
    common = both.groupBy(F.col("x.recording").alias("low"), F.col("y.recording").alias("high")).agg(F.count("*").alias("common"))
    named = (pairs.select("a", "b").join(member.select(F.col("recording").alias("a"), F.col("class").alias("ca"), "n"), "a")
             .join(member.select(F.col("recording").alias("b"), F.col("class").alias("cb")), "b")
             .withColumns({"low": F.least("ca", "cb"), "high": F.greatest("ca", "cb")}))
    return named.join(common, ["low", "high"], "left").select(
        "a", "b", F.when(F.col("ca") == F.col("cb"), F.col("n")).otherwise(F.coalesce("common", F.lit(0))).alias("shared_times"))


def overlapping_recordings(samples: DataFrame) -> DataFrame:
    """Pairs of overlapping recordings with their labels, the length of the overlap and the times both have.

    `samples` has a row per sample of any recording: recording (its id), file_hash, device_id, label and time_ns; repeated rows
    change nothing. A recording without a device id matches none. Without overlaps there are no rows.
    """
    spans = stored(recording_spans(samples))
    pairs = stored(overlapping_pairs(spans))
    shared = shared_times(samples, pairs.select(F.col("a.recording").alias("a"), F.col("b.recording").alias("b"), "a.device_id"))
    seconds = (F.least("a.end_ns", "b.end_ns") - F.col("b.start_ns")) / F.lit(float(NS_PER_S))
    swapped = F.col("a.recording") > F.col("b.recording")
    first, second = F.when(swapped, F.col("b")).otherwise(F.col("a")), F.when(swapped, F.col("a")).otherwise(F.col("b"))
    shared = shared.withColumnsRenamed({"a": "earlier", "b": "later"})
    return (pairs.join(shared, (F.col("a.recording") == F.col("earlier")) & (F.col("b.recording") == F.col("later")))
            .select(first.alias("p"), second.alias("q"), seconds.alias("overlap_seconds"), "shared_times")
            .select(F.col("p.recording").alias("recording_a"), F.col("q.recording").alias("recording_b"), "p.device_id",
                    F.col("p.label").alias("label_a"), F.col("q.label").alias("label_b"), "overlap_seconds", "shared_times",
                    F.col("p.file_hash").eqNullSafe(F.col("q.file_hash")).alias("same_fingerprint")))
