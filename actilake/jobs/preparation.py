"""Jobs over the measurement store: scans, cleaning, cropping, rate gate, resampling, grid
completion, windows, smoothing and the prepared segment table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actilake.config import PrepConfig
from actilake.functions.joins import stored
from actilake.jobs import sql_common as S
from actilake.operators import smoothing as sm
from actilake.operators import timeseries as ts
from actilake.operators.ordering import position_in_order
from actilake.operators.ranking import cap_session_segments as cap_segments
from actilake.plans.prepare import dropped_data, prepare, preparation_report as report, session_quality
from actilake.schema import CHANNELS
from actilake.session import checkpoint_root, work_dir
from actilake.sources import store
from actilake.tables import read_table, table_path

# ---- SQL statements of what the jobs return (DuckDB dialect, views named as the tables) ----

DISTINCT_STORE_RANGE_SQL = S.SCAN_SQL

COMPLETE_SESSION_SAMPLES_SQL = (
    f"SELECT file_hash, time_ns, label, {S.CHANNEL_LIST} FROM ({S.COMPLETE_SQL}) q")

CROPPED_SAMPLES_SQL = f"""
WITH s AS ({S.SCAN_SQL}),
b AS (SELECT file_hash, min(time_ns) t0, max(time_ns) t1 FROM s GROUP BY file_hash)
SELECT s.file_hash, time_ns, label, {S.CHANNEL_LIST} FROM s JOIN b USING (file_hash)
WHERE t1 - t0 >= 10000000000 AND time_ns BETWEEN t0 + 5000000000 AND t1 - 5000000000
"""

RATE_DECISIONS_SQL = f"SELECT session_id, period_ns, decision FROM ({S.GATE_SQL}) q"

BUCKET_MEANS_SQL = (
    f"SELECT session_id, first_ns + 20000000 * b AS time_ns, {S.CHANNEL_LIST} FROM ({S.BUCKETS_SQL}) q")

COMPLETED_GRID_SQL = S.BACKFILL_SQL

WINDOW_ROWS_SQL = S.WINDOWS_SQL

FIRST_TEN_SECONDS_SQL = f"""
WITH s AS ({S.SCAN_SQL}), b AS (SELECT file_hash, min(time_ns) t0 FROM s GROUP BY file_hash)
SELECT s.file_hash, time_ns, {S.CHANNEL_LIST} FROM s JOIN b USING (file_hash)
WHERE time_ns <= t0 + 10000000000
"""

LONG_POINTS_SQL = f"""
WITH q AS (SELECT DISTINCT ON (file_hash, time_ns) file_hash, time_ns, {S.CHANNEL_LIST} FROM sensor_samples)
SELECT file_hash, time_ns, field, value FROM q UNPIVOT INCLUDE NULLS (value FOR field IN ({S.CHANNEL_LIST}))
"""

SESSION_QUALITY_SQL = f"""
WITH c AS (SELECT DISTINCT ON (file_hash, time_ns) file_hash, time_ns FROM ({S.CROPPED_COMPLETE_SQL}) q),
gaps AS (
  SELECT file_hash, count(*) AS n, max(gap) AS largest
  FROM (SELECT file_hash, time_ns - lag(time_ns) OVER (PARTITION BY file_hash ORDER BY time_ns) AS gap FROM c) x
  GROUP BY file_hash),
gate AS ({S.GATE_SQL}),
bf AS (SELECT session_id, count(*) AS gb, count(*) FILTER (WHERE filled) AS fb FROM ({S.BACKFILL_SQL}) y
       GROUP BY session_id),
lab AS (SELECT file_hash, arg_min(label, time_ns) AS label FROM ({S.SCAN_SQL}) z GROUP BY file_hash),
q AS (
  SELECT gate.session_id, lab.label, gate.decision, gate.period_ns, gaps.n AS cropped_samples,
    gaps.largest AS largest_gap_ns,
    CASE gate.decision WHEN 'resample' THEN bf.gb WHEN 'pass' THEN gaps.n ELSE 0 END AS grid_buckets,
    CASE gate.decision WHEN 'resample' THEN bf.fb ELSE 0 END AS filled_buckets
  FROM gate JOIN gaps ON gate.session_id = gaps.file_hash
  LEFT JOIN bf ON bf.session_id = gate.session_id
  LEFT JOIN lab ON lab.file_hash = gate.session_id)
SELECT *, CASE WHEN grid_buckets > 0 THEN filled_buckets / grid_buckets END AS filled_share FROM q
"""

SEGMENT_BOUNDS_SQL = f"""
WITH w AS ({S.WINDOWS_SQL}),
l AS (SELECT file_hash, min(label) AS label FROM sensor_samples GROUP BY file_hash)
SELECT segment_id, session_id, min(time_ns) AS start_ns, max(time_ns) AS end_ns,
  (max(time_ns) - min(time_ns)) / 1e9 AS duration_s, CAST(count(*) AS INTEGER) AS samples, min(l.label) AS label
FROM w JOIN l ON w.session_id = l.file_hash
GROUP BY segment_id, session_id
"""

SEGMENTS_PER_SESSION_SQL = f"""
SELECT session_id, count(DISTINCT segment_id) AS segments FROM ({S.WINDOWS_SQL}) w GROUP BY session_id
"""

CAPPED_SEGMENT_IDS_SQL = f"""
WITH segs AS (SELECT DISTINCT session_id, segment_id FROM ({S.WINDOWS_SQL}) w),
r AS (SELECT *, row_number() OVER (PARTITION BY session_id
        ORDER BY md5(concat_ws(':', '1337', 'cap', segment_id)), segment_id) AS rn FROM segs)
SELECT session_id, segment_id FROM r WHERE rn <= 36
"""

EARLIEST_LABELS_SQL = """
SELECT file_hash AS session_id, arg_min(label, time_ns) AS label FROM sensor_samples GROUP BY file_hash
"""

SAMPLE_ORDER_SQL = f"""
SELECT segment_id, time_ns,
  row_number() OVER (ORDER BY CAST(segment_id AS BLOB), time_ns) - 1 AS sample_index
FROM ({S.WINDOWS_SQL}) w
"""


def _cfg() -> PrepConfig:
    return PrepConfig()


def _samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sensor_samples")


def _scan(spark: SparkSession, root: str) -> DataFrame:
    return store.scan_measurements(_samples(spark, root))


# ---- jobs ----

def scan_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stored samples before 2027-01-01, future-dated sessions left out."""
    return _scan(spark, root)


def drop_incomplete_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct samples of sessions with no missing channel value anywhere. The other sessions are
    written with their reason as the table `dropped` of the job's folder."""
    rows = store.in_range(_samples(spark, root)).select("file_hash", "time_ns", "label", *CHANNELS)
    bounds = stored(ts.session_bounds(rows, "file_hash", with_label=False))
    ts.incomplete_sessions(bounds).write.parquet(f"{work_dir(spark, 'complete-sessions')}/dropped")
    return ts.drop_incomplete_sessions(rows, "file_hash", bounds=bounds)


def crop_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct samples with 5 s cut from both ends of each session."""
    rows = _scan(spark, root).select("file_hash", "time_ns", "label", *CHANNELS)
    return ts.crop_sessions(rows, _cfg(), "file_hash")


def sampling_rate_gate(spark: SparkSession, root: str) -> DataFrame:
    """Pass, resample or reject per cropped complete session, by its first sampling period."""
    return prepare(_samples(spark, root), _cfg()).gate.select("session_id", "period_ns", "decision")


def resample_mean(spark: SparkSession, root: str) -> DataFrame:
    """20 ms bucket means of the sessions the gate sends to resampling."""
    p = prepare(_samples(spark, root), _cfg())
    return ts.resample_mean(p.cropped, p.gate, p.cfg)


def backfill_gaps(spark: SparkSession, root: str) -> DataFrame:
    """The complete 50 Hz grid of resampled sessions, empty buckets filled from the next one."""
    p = prepare(_samples(spark, root), _cfg())
    means = ts.resample_mean(p.cropped, p.gate, p.cfg, keep_chunk=True)
    return ts.backfill_gaps(means, p.cfg).select("session_id", "time_ns", "filled", *CHANNELS)


def sliding_segments(spark: SparkSession, root: str) -> DataFrame:
    """Unsmoothed window rows: one per window and grid sample."""
    p = prepare(_samples(spark, root), _cfg())
    return ts.sliding_segments(p.grid, p.cfg)


def prepare_segments(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed, labelled 5 s segments at 50 Hz, one row per segment. Dropped sessions and windows are
    written with their reasons as the table `dropped` of the job's folder."""
    prepared = prepare(_samples(spark, root), _cfg())
    dropped_data(prepared).write.parquet(f"{work_dir(spark, 'segments')}/dropped")
    return prepared.segments


def _windows(spark: SparkSession, root: str) -> DataFrame:
    return prepare(_samples(spark, root), _cfg()).windows


def moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Each unsmoothed segment channel smoothed by a trailing 5-sample mean."""
    return sm.moving_average(_windows(spark, root), 5).select("segment_id", *CHANNELS)


def smooth_segments(spark: SparkSession, root: str) -> DataFrame:
    """Each unsmoothed segment smoothed by the configured method (Butterworth by default)."""
    return sm.smooth_segments(_windows(spark, root), _cfg()).select("segment_id", *CHANNELS)


def butterworth_smooth(spark: SparkSession, root: str) -> DataFrame:
    """Zero-phase 4th-order 6 Hz Butterworth low-pass of every segment channel."""
    return sm.butterworth_smooth(_windows(spark, root)).select("segment_id", *CHANNELS)


def wavelet_denoise(spark: SparkSession, root: str) -> DataFrame:
    """One-level periodised db4 wavelet soft-threshold denoising of every segment channel."""
    return sm.wavelet_denoise(_windows(spark, root)).select("segment_id", *CHANNELS)


def head_seconds(spark: SparkSession, root: str) -> DataFrame:
    """The first 10 s of every session, for inspection."""
    rows = store.in_range(_samples(spark, root)).select("file_hash", "time_ns", *CHANNELS)
    return ts.head_seconds(rows, 10.0)


def cap_session_segments(spark: SparkSession, root: str) -> DataFrame:
    """At most 36 seeded-random segments per session."""
    segs = _windows(spark, root).select("session_id", "segment_id")
    return cap_segments(segs, _cfg().segment_cap, _cfg().seed)


def preparation_report(spark: SparkSession, root: str) -> DataFrame:
    """Sessions and segments per preparation status; fails if nothing was segmented."""
    return report(prepare(_samples(spark, root), _cfg()))


def session_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per cropped session of the store: rate decision, largest clock gap and the share of its
    50 Hz grid filled by backfilling, to find recordings whose grid is mostly invented."""
    return session_quality(prepare(_samples(spark, root), _cfg()))


def segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Start, end, duration, sample count and label of every segment."""
    w = _windows(spark, root)
    return w.select(
        "segment_id", "session_id",
        F.array_min("time_ns").alias("start_ns"), F.array_max("time_ns").alias("end_ns"),
        ((F.array_max("time_ns") - F.array_min("time_ns")) / F.lit(1e9)).alias("duration_s"),
        F.size("time_ns").alias("samples"), "label")


def distinct_segments(spark: SparkSession, root: str) -> DataFrame:
    """Distinct segments per session after preparation."""
    return (_windows(spark, root).groupBy("session_id")
            .agg(F.countDistinct("segment_id").alias("segments")))


def unit_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each stored session's label, from its earliest sample."""
    return (_samples(spark, root).groupBy("file_hash")
            .agg(F.min_by("label", "time_ns").alias("label"))
            .withColumnRenamed("file_hash", "session_id"))


def order_samples(spark: SparkSession, root: str) -> DataFrame:
    """Global position of every segment sample in training-file order (segment id as bytes,
    then time). A range-partitioned sort plus per-partition offsets; no single-task window."""
    rows = ts.explode_segments(_windows(spark, root), channels=())
    return position_in_order(rows.select("segment_id", "time_ns"), [],
                             [F.col("segment_id").cast("binary"), F.col("time_ns")], "sample_index")


def select_units(spark: SparkSession, root: str, session_ids=None) -> DataFrame:
    """Distinct samples of a list of sessions, compared exactly; by default those of every stored session."""
    scan = _scan(spark, root).select("file_hash", "time_ns", *CHANNELS)
    if session_ids is None:
        return scan
    ids = spark.createDataFrame([(s,) for s in set(session_ids)], "file_hash string")
    return scan.join(ids, "file_hash", "left_semi")


def unpivot_fields(spark: SparkSession, root: str) -> DataFrame:
    """Long point form of the store: one row per distinct sample and channel."""
    return store.unpivot_fields(_samples(spark, root))


def pivot_fields(spark: SparkSession, root: str) -> DataFrame:
    """Wide samples rebuilt from the long point form."""
    return store.pivot_fields(store.unpivot_fields(_samples(spark, root)))


def refresh_snapshot(spark: SparkSession, root: str, refresh: bool = False, folder: str | None = None) -> DataFrame:
    """The store read through a Parquet snapshot, written on first use and reused until `refresh`.
    Without a `folder` of its own, the snapshot of each store is shared by the jobs of one application."""
    if folder is None:
        store_name = hashlib.sha256(table_path(root, "sensor_samples").encode()).hexdigest()[:12]
        folder = f"{checkpoint_root(spark)}/snapshots/{store_name}"
    return store.refresh_snapshot(spark, _samples(spark, root), folder, refresh)
