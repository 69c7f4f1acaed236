"""SQL fragments shared by the DuckDB statements that state what several jobs return.
They are used only to test the Spark jobs."""

# The 16 channels, comma separated, in tensor order.
CHANNEL_LIST = ("accelerometer_z, accelerometer_y, accelerometer_x, gyroscope_z, gyroscope_y, gyroscope_x, "
                "gravity_z, gravity_y, gravity_x, orientation_yaw, orientation_qx, orientation_qz, "
                "orientation_roll, orientation_qw, orientation_qy, orientation_pitch")
CHANNEL_NAMES = [c.strip() for c in CHANNEL_LIST.split(",")]

# 2027-01-01T00:00:00Z in epoch nanoseconds: rows at or after it are future-dated.
STOP_NS = 1798761600000000000

# Distinct stored samples before the stop instant.
SCAN_SQL = f"""
SELECT DISTINCT ON (file_hash, time_ns) *
FROM sensor_samples
WHERE time_ns >= 0 AND time_ns < {STOP_NS}
"""

_MISSING = " OR ".join(f"{c} IS NULL OR isnan({c})" for c in CHANNEL_NAMES)

# Distinct samples of sessions without any missing channel value.
COMPLETE_SQL = f"""
SELECT * FROM ({SCAN_SQL}) s
WHERE file_hash NOT IN (
  SELECT file_hash FROM ({SCAN_SQL}) x GROUP BY file_hash HAVING bool_or({_MISSING}))
"""

# Cropped samples (5 s each end) of complete sessions.
CROPPED_COMPLETE_SQL = f"""
WITH c AS ({COMPLETE_SQL}),
b AS (SELECT file_hash, min(time_ns) t0, max(time_ns) t1 FROM c GROUP BY file_hash)
SELECT c.* FROM c JOIN b USING (file_hash)
WHERE t1 - t0 >= 10000000000 AND time_ns BETWEEN t0 + 5000000000 AND t1 - 5000000000
"""

# Per cropped session: first and second time and the gate decision at 50 Hz.
GATE_SQL = f"""
WITH c AS ({CROPPED_COMPLETE_SQL}),
f AS (SELECT file_hash, min(time_ns) f, max(time_ns) l FROM c GROUP BY file_hash),
g AS (SELECT c.file_hash, min(time_ns) g FROM c JOIN f USING (file_hash) WHERE time_ns > f GROUP BY c.file_hash)
SELECT f.file_hash AS session_id, g - f AS period_ns,
  CASE WHEN g IS NULL OR g - f > 20000000 THEN 'reject' WHEN g - f = 20000000 THEN 'pass' ELSE 'resample' END
    AS decision,
  f AS first_ns, l AS last_ns
FROM f LEFT JOIN g USING (file_hash)
"""

_AVGS = ", ".join(f"avg({c}) AS {c}" for c in CHANNEL_NAMES)

# Bucket means of resampled sessions, with the bucket number.
BUCKETS_SQL = f"""
WITH c AS ({CROPPED_COMPLETE_SQL}), gate AS ({GATE_SQL})
SELECT c.file_hash AS session_id, (time_ns - first_ns) // 20000000 AS b, min(first_ns) AS first_ns, {_AVGS}
FROM c JOIN gate ON c.file_hash = gate.session_id
WHERE decision = 'resample'
GROUP BY c.file_hash, (time_ns - first_ns) // 20000000
"""

_M_CHANNELS = ", ".join(f"m.{c}" for c in CHANNEL_NAMES)

# The completed 50 Hz grid: every bucket up to the last, empty ones from the next present one.
BACKFILL_SQL = f"""
WITH m AS ({BUCKETS_SQL}),
last AS (SELECT session_id, max(b) lb, min(first_ns) first_ns FROM m GROUP BY session_id),
grid AS (SELECT session_id, first_ns, unnest(generate_series(0, lb)) AS gb FROM last)
SELECT grid.session_id, grid.first_ns + 20000000 * grid.gb AS time_ns, (m.b <> grid.gb) AS filled, {_M_CHANNELS}
FROM grid ASOF JOIN m ON grid.session_id = m.session_id AND m.b >= grid.gb
"""

# The 50 Hz grid of each accepted session with its origin and span.
GRID_SQL = f"""
WITH bf AS ({BACKFILL_SQL}), gate AS ({GATE_SQL}), c AS ({CROPPED_COMPLETE_SQL}),
rs AS (
  SELECT bf.session_id, bf.time_ns, {", ".join("bf." + c for c in CHANNEL_NAMES)}, gate.first_ns,
    ((gate.last_ns - gate.first_ns) // 20000000) * 20000000 AS span_ns
  FROM bf JOIN gate USING (session_id)),
ps AS (
  SELECT DISTINCT ON (c.file_hash, c.time_ns) c.file_hash AS session_id, c.time_ns,
    {", ".join("c." + c for c in CHANNEL_NAMES)}, gate.first_ns, gate.last_ns - gate.first_ns AS span_ns
  FROM c JOIN gate ON c.file_hash = gate.session_id WHERE decision = 'pass')
SELECT * FROM rs UNION ALL SELECT * FROM ps
"""

# Unsmoothed windows (5 s, overlap 2 s, closed at both ends), one row per window and sample.
WINDOWS_SQL = f"""
WITH g AS ({GRID_SQL}),
m AS (
  SELECT *, time_ns - first_ns AS d,
    CASE WHEN span_ns >= 5000000000 THEN (span_ns - 5000000000) // 3000000000 + 1 ELSE 0 END AS n
  FROM g),
r AS (
  SELECT *, CASE WHEN d <= 5000000000 THEN 0 ELSE (d - 5000000000 + 2999999999) // 3000000000 END AS lo,
    least(n - 1, d // 3000000000) AS hi
  FROM m)
SELECT session_id, CAST(i AS INTEGER) AS segment_index, session_id || '_' || CAST(i AS VARCHAR) AS segment_id,
  time_ns, {CHANNEL_LIST}
FROM r, LATERAL (SELECT unnest(generate_series(lo, hi)) AS i)
WHERE lo <= hi
"""
