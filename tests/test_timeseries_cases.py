"""Preparation on generated sessions with known answers (100 Hz unless stated)."""

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from actilake.config import PrepConfig
from actilake.operators import timeseries as ts
from actilake.plans.prepare import prepare, preparation_report, session_quality
from tests.synth import session_rows, store_frame


def _status(p):
    return {r["session_id"]: (r["status"], r["windows"]) for r in p.sessions().collect()}


def test_sixty_seconds(spark):
    df = store_frame(spark, [session_rows("a", seconds=60)])
    p = prepare(df)
    assert p.cropped.count() == 5001
    assert p.grid.count() == 2501
    segs = p.windows.collect()
    assert len(segs) == 16 and all(len(r["time_ns"]) == 251 for r in segs)
    assert sorted(r["segment_index"] for r in segs) == list(range(16))


def test_long_session_is_capped(spark):
    p = prepare(store_frame(spark, [session_rows("b", seconds=300)]))
    assert p.windows.count() == 96
    assert p.capped_ids().count() == 36
    kept = {r["segment_id"] for r in p.capped_ids().collect()}
    assert kept != {f"{r['session_id']}_{i}" for r in p.capped_ids().limit(1).collect() for i in range(36)}


def test_short_sessions(spark):
    frames = [session_rows("s15", seconds=15), session_rows("s149", seconds=14.9),
              session_rows("s10", seconds=10), session_rows("s9", seconds=9)]
    p = prepare(store_frame(spark, frames))
    st_ = {k[:6]: v for k, v in _status(p).items()}
    import hashlib
    h = lambda s: hashlib.sha256(s.encode()).hexdigest()[:6]
    assert st_[h("s15")] == ("segmented", 1)
    assert st_[h("s149")][0] == "too_short_to_segment"
    assert st_[h("s10")][0] == "rate_too_low"
    assert st_[h("s9")][0] == "too_short_to_crop"


def test_rates(spark):
    frames = [session_rows("r25", seconds=30, rate_hz=25), session_rows("r50", seconds=30, rate_hz=50)]
    p = prepare(store_frame(spark, frames))
    gate = {r["session_id"][:6]: r["decision"] for r in p.gate.collect()}
    import hashlib
    h = lambda s: hashlib.sha256(s.encode()).hexdigest()[:6]
    assert gate[h("r25")] == "reject" and gate[h("r50")] == "pass"
    # pass-through keeps the cropped samples unchanged
    grid = p.grid.where(F.col("session_id").startswith(h("r50"))).count()
    assert grid == 1001


def test_null_in_first_second_drops_session(spark):
    a = session_rows("n", seconds=60)
    a.loc[10, "gyroscope_x"] = None
    b = session_rows("m", seconds=60)
    b.loc[20, "gravity_y"] = float("nan")
    p = prepare(store_frame(spark, [a, b, session_rows("ok", seconds=60)]))
    statuses = sorted(v[0] for v in _status(p).values())
    assert statuses == ["incomplete", "incomplete", "segmented"]
    report = {r["status"]: (r["sessions"], r["segments"]) for r in preparation_report(p).collect()}
    assert report == {"incomplete": (2, 0), "segmented": (1, 16)}


def test_backfill_takes_next_bucket(spark):
    rows = pd.DataFrame({"session_id": ["s", "s"], "chunk": [0, 0], "bucket": [0, 3],
                         "first_ns": [0, 0], "last_ns": [60_000_000, 60_000_000], "v": [1.0, 7.0]})
    means = spark.createDataFrame(rows)
    out = ts.backfill_gaps(means, PrepConfig(), channels=("v",)).orderBy("time_ns").collect()
    assert [r["v"] for r in out] == [1.0, 7.0, 7.0, 7.0]
    assert [r["filled"] for r in out] == [False, True, True, False]


def test_backfill_across_chunks(spark):
    """A gap spanning chunk boundaries is filled from the next present bucket."""
    rows = pd.DataFrame({"session_id": ["s"] * 3, "bucket": [0, 1, 10], "first_ns": [0] * 3,
                         "last_ns": [200_000_000] * 3, "v": [1.0, 2.0, 9.0]})
    rows["chunk"] = rows["bucket"] // 3
    out = ts.backfill_gaps(spark.createDataFrame(rows), PrepConfig(grid_chunk=3), channels=("v",))
    vals = [r["v"] for r in out.orderBy("time_ns").collect()]
    assert vals == [1.0, 2.0] + [9.0] * 9


def test_chunk_size_does_not_change_the_grid(spark):
    """Hot-session layout: the grid is the same whatever the chunk size."""
    df = store_frame(spark, [session_rows("j", seconds=40, jitter_ns=3_000_000, seed=3)])
    a = prepare(df, PrepConfig(grid_chunk=7)).grid.select("time_ns", "accelerometer_z").collect()
    b = prepare(df, PrepConfig(grid_chunk=100_000)).grid.select("time_ns", "accelerometer_z").collect()
    key = lambda r: r["time_ns"]
    a, b = sorted(a, key=key), sorted(b, key=key)
    assert [r["time_ns"] for r in a] == [r["time_ns"] for r in b]
    assert np.allclose([r["accelerometer_z"] for r in a], [r["accelerometer_z"] for r in b], rtol=0, atol=1e-12)


def test_repeated_rows_count_once(spark):
    a = session_rows("d", seconds=30)
    p1 = prepare(store_frame(spark, [a])).windows.select("segment_id", "accelerometer_z").collect()
    p2 = prepare(store_frame(spark, [a, a, a.iloc[:50]])).windows.select("segment_id", "accelerometer_z").collect()
    assert sorted(p1) == sorted(p2)


def _brute_windows(d, D, L, S):
    n = (D - L) // S + 1 if D >= L else 0
    return [i for i in range(n) if i * S <= d <= i * S + L]


@settings(max_examples=200, deadline=None)
@given(st.integers(0, 40), st.integers(0, 40), st.integers(2, 10), st.integers(1, 9))
def test_window_membership_matches_brute_force(d, D, L, S):
    if S >= L or d > D:
        return
    lo = 0 if d <= L else (d - L + S - 1) // S
    n = (D - L) // S + 1 if D >= L else 0
    hi = min(n - 1, d // S)
    got = list(range(lo, hi + 1)) if lo <= hi else []
    assert got == _brute_windows(d, D, L, S)


def test_windows_match_brute_force_on_spark(spark):
    df = store_frame(spark, [session_rows("w", seconds=37.3, rate_hz=50)])
    p = prepare(df)
    rows = ts.sliding_segments(p.grid, p.cfg).select("segment_index", "time_ns").collect()
    grid = sorted(r["time_ns"] for r in p.grid.select("time_ns").collect())
    t0, D = grid[0], grid[-1] - grid[0]
    expect = sorted((i, t) for t in grid for i in _brute_windows(t - t0, D, 5_000_000_000, 3_000_000_000))
    assert sorted((r["segment_index"], r["time_ns"]) for r in rows) == expect
    assert np.all(np.diff(grid) > 0)


def test_session_quality_finds_gaps_across_chunks(spark):
    gap = session_rows("gap", seconds=40)
    gap = gap[(gap["time_ns"] < gap["time_ns"].iloc[0] + 20 * 10**9)
              | (gap["time_ns"] >= gap["time_ns"].iloc[0] + 22 * 10**9)]
    tiny = session_rows("tiny", seconds=10)
    frames = [gap, gap.iloc[:50], session_rows("even", seconds=30, rate_hz=50), tiny]
    cfg = PrepConfig(grid_chunk=64)
    q = {r["session_id"]: r for r in session_quality(prepare(store_frame(spark, frames), cfg)).collect()}
    by_name = {n: session_rows(n, seconds=1)["file_hash"].iloc[0] for n in ("gap", "even", "tiny")}
    g = q[by_name["gap"]]
    # The gap is 2 s plus one 10 ms sample period; cropped samples are distinct (repeats count once).
    times = np.sort(gap["time_ns"].to_numpy())
    kept = times[(times >= times[0] + 5 * 10**9) & (times <= times[-1] - 5 * 10**9)]
    assert g["decision"] == "resample" and g["cropped_samples"] == len(kept)
    assert g["largest_gap_ns"] == int(np.diff(kept).max()) == 2_010_000_000
    assert g["filled_buckets"] == 100 and g["grid_buckets"] == 1501
    e = q[by_name["even"]]
    assert e["decision"] == "pass" and e["largest_gap_ns"] == 20_000_000 and e["filled_share"] == 0.0
    t = q[by_name["tiny"]]
    assert t["cropped_samples"] == 1 and t["largest_gap_ns"] is None and t["decision"] == "reject"
    assert t["grid_buckets"] == 0 and t["filled_share"] is None
