"""Overlapping recordings, activity timelines and the refresh job against plain versions (all rows are made up for the tests)."""

import random
from itertools import combinations, groupby

import pytest

from actilake.operators import timeline
from actilake.plans.overlaps import overlapping_recordings

HOUR = 3_600_000_000_000


def test_overlaps_match_all_pairs(spark):
    rng, recordings = random.Random(6), {}
    for i in range(70):
        start, step = rng.randrange(0, 6 * HOUR, HOUR // 8), rng.choice([HOUR // 8, HOUR // 4, HOUR // 40])
        times = {start + k * step for k in range(rng.choice([1, 3, 30]))}
        device = rng.choice(["p", "p", "P", "q", "", None])
        recordings[f"r{i:02d}" if i % 3 else f"/R{i}"] = (rng.choice(["h1", f"h{i}"]), device, rng.choice(["walking", None]), times)
    for i in range(6):  # copies of one recording, with two others that share some of its times
        recordings[f"copy{i}"] = ("same", "p", "sitting", {k * HOUR // 16 for k in range(40)})
    rows = [(name, h, d, l, t) for name, (h, d, l, times) in recordings.items() for t in times]
    samples = spark.createDataFrame(rows + rows[:200], "recording string, file_hash string, device_id string, label string, time_ns long")
    want = {}
    for a, b in combinations(sorted(recordings), 2):
        (ha, da, la, ta), (hb, db, lb, tb) = recordings[a], recordings[b]
        overlap = min(max(ta), max(tb)) - max(min(ta), min(tb))
        if da and da == db and overlap >= 0:
            want[a, b] = (da, la, lb, overlap / 1e9, len(ta & tb), ha == hb)
    got = overlapping_recordings(samples).collect()
    assert len(got) == len(want) > 100 and {tuple(r[:2]): tuple(r[2:]) for r in got} == want
    assert overlapping_recordings(samples.where("device_id = 'none'")).collect() == []


@pytest.mark.parametrize("chunk", [4, timeline.CHUNK])
def test_timelines_match_runs_found_in_order(spark, monkeypatch, chunk):
    monkeypatch.setattr(timeline, "CHUNK", chunk)
    rng, want, rows = random.Random(1), {}, []
    for s in range(12):
        activity, session = "walking", []
        for i in range(40):
            activity = rng.choice([activity] * 6 + ["walking", "sitting", None])
            if rng.random() < .93:
                session.append((f"s{s}", i, activity, 3 * i, 3 * i + 5))
        rows += session
        for run, (_, part) in enumerate(groupby(enumerate(session), key=lambda e: (e[1][1] - e[0], str(e[1][2])))):
            part = [r for _, r in part]
            following = [r[3] for r in session if r[1] == part[-1][1] + 1]
            want[f"s{s}", run] = (part[0][2], part[0][3], following[0] if following else part[-1][4], len(part))
    scored = spark.createDataFrame(rows, "session_id string, segment_index int, prediction string, first_ns long, last_ns long")
    got = timeline.activity_timeline(scored).collect()
    assert len(got) == len(want) and {tuple(r[:2]): tuple(r[2:]) for r in got} == want
