"""The measurement store: wide samples keyed by recording fingerprint and time.

The store is a Parquet dataset with one row per stored sample (`file_hash`, `time_ns`, the
seven tags and the 16 channels). Imports append; a recording appended twice leaves repeated
rows, which every reader here collapses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actilake.config import DEFAULT_STOP
from actilake.functions.timeutil import instant_ns
from actilake.schema import CHANNELS
from actilake.sources import fs


def scan_measurements(samples: DataFrame, start=0, stop=DEFAULT_STOP) -> DataFrame:
    """Distinct stored samples with start <= time < stop.

    The range predicate reaches the Parquet scan as pushed filters; repeated rows (equal in
    `file_hash`, `time_ns`, hence equal throughout) are collapsed with a map-side partial
    de-duplication before the shuffle.
    """
    lo, hi = instant_ns(start), instant_ns(stop)
    in_range = samples.where((F.col("time_ns") >= F.lit(lo)) & (F.col("time_ns") < F.lit(hi)))
    return in_range.dropDuplicates(["file_hash", "time_ns"])


def in_range(samples: DataFrame, start=0, stop=DEFAULT_STOP) -> DataFrame:
    """Samples in the time range, repeats kept (for aggregates that ignore repeats)."""
    lo, hi = instant_ns(start), instant_ns(stop)
    return samples.where((F.col("time_ns") >= F.lit(lo)) & (F.col("time_ns") < F.lit(hi)))


def refresh_snapshot(spark: SparkSession, samples: DataFrame, snapshot_dir: str,
                     refresh: bool = False, start=0, stop=DEFAULT_STOP) -> DataFrame:
    """Return the store read through a Parquet snapshot.

    With `refresh` off and a snapshot present, the snapshot is returned as it is, even if the
    store has changed since. Otherwise the store is read and written to a new version folder.
    The current snapshot is the newest version whose write committed (its `_SUCCESS` marker
    exists), so switching versions is atomic for readers and no older version is deleted.
    """
    current = current_snapshot(spark, snapshot_dir)
    if current is not None and not refresh:
        return spark.read.parquet(current)
    versions = [int(n.split("-")[1]) for n in fs.child_dirs(spark, snapshot_dir) if n.startswith("version-")]
    target = f"{snapshot_dir.rstrip('/')}/version-{(max(versions) + 1 if versions else 0):06d}"
    scan_measurements(samples, start, stop).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def current_snapshot(spark: SparkSession, snapshot_dir: str) -> str | None:
    """The newest committed snapshot version folder, or None."""
    for name in reversed(fs.child_dirs(spark, snapshot_dir)):
        folder = f"{snapshot_dir.rstrip('/')}/{name}"
        if name.startswith("version-") and fs.exists(spark, f"{folder}/_SUCCESS"):
            return folder
    return None


def unpivot_fields(samples: DataFrame, channels=CHANNELS) -> DataFrame:
    """Wide samples to the long point form: one row per sample and channel, nulls kept."""
    distinct = samples.select("file_hash", "time_ns", *channels).dropDuplicates(["file_hash", "time_ns"])
    points = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in channels])
    return distinct.select("file_hash", "time_ns", F.inline(points))  # unlike unpivot(), this keeps the partitioning by sample


def pivot_fields(points: DataFrame, channels=CHANNELS) -> DataFrame:
    """Long points back to wide samples: the largest non-null value per field and time.

    Each field is an aggregate of its own, so the points of a sample become one row before any shuffle
    (pivot() shuffles every point). Points that are already partitioned by sample are not shuffled at all.
    """
    return points.groupBy("file_hash", "time_ns").agg(
        *[F.max(F.when(F.col("field") == c, F.col("value"))).alias(c) for c in channels])
