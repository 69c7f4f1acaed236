"""Scores on unseen devices, sessions and folds, on sessions made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from actilake.operators import discriminant as Q
from actilake.plans import evaluation as E
from actilake.schema import CHANNELS
from tests.synth import session_rows, store_frame

ACTIVITIES = ["walking", "running", "sitting"]


@pytest.fixture(scope="module")
def samples(spark):
    frames = []
    for i in range(18):
        k = i % 3
        f = session_rows(f"s{i}", ACTIVITIES[k] if i else "sitting", seconds=21, rate_hz=50, noise=.2, seed=i, freq_hz=1 + k, device=f"phone {i // 3}")
        for c in CHANNELS[:6]:
            f[c] = f[c] * (1 + k) + .3 * k
        frames.append(f)
    return store_frame(spark, frames).cache()


def test_leaving_out_is_fitting_on_the_rest(spark):
    rng = np.random.default_rng(2)
    rows = [(f"g{i % 7}" if i % 9 else None, ["a", "b", None, "c"][i % 4], (rng.normal(0, 1, 4) + i % 4).tolist()) for i in range(200)]
    rows += [("only", "d", [9.0] * 4)]
    frame = spark.createDataFrame(rows, "g string, label string, x array<double>")
    got = {tuple(r.x): r.prediction for r in Q.label_by_others(frame, "g").collect()}
    assert len(got) == 201
    for g in {r[0] for r in rows}:
        train, own = (frame.where(~F.col("g").eqNullSafe(F.lit(g))), frame.where(F.col("g").eqNullSafe(F.lit(g))))
        assert {tuple(r.x): r.prediction for r in Q.label_by(train, own).collect()}.items() <= got.items()
    alone = Q.label_by_others(frame.where("g = 'only'"), "g").collect()
    assert [r.prediction for r in alone] == [None] and Q.label_by(frame.limit(0), frame).where("prediction is not null").isEmpty()


def test_unseen_devices(samples):
    got = {r.device_id: r for r in E.unseen_devices(samples).collect()}
    assert {k: (r.sessions, r.segments) for k, r in got.items()} == {f"phone {i}": (3, 9) for i in range(6)}
    assert got["phone 0"].accuracy == pytest.approx(2 / 3) and all(got[f"phone {i}"].accuracy == 1 for i in range(1, 6))
    alone = E.unseen_devices(samples.where("device_id = 'phone 1'")).collect()
    assert [(r.segments, r.accuracy, r.weighted_f1) for r in alone] == [(9, None, None)]


def test_wrong_labels(samples):
    got = E.wrong_labels(samples).collect()
    assert [(r.label, r.segments, r.prediction, r.agreement) for r in got if r.suspect] == [("sitting", 3, "walking", 0.0)]
    assert len(got) == 18 and all(r.agreement == 1 for r in got if not r.suspect)


def test_preparations_are_compared_on_the_same_sessions(spark, samples):
    got = E.compare_preprocessing(spark, samples).collect()
    assert [(r.setting, r.sessions, r.segments) for r in got] == [
        ("default", 18, 54), ("no_overlap", 18, 36), ("long_windows", 18, 18), ("unsmoothed", 18, 54), ("features", 18, 54)]
    assert all(.7 < r.accuracy <= 1 for r in got)
    top = max(r.weighted_f1 for r in got)
    assert [r.setting for r in got if r.best] == [next(r.setting for r in got if r.weighted_f1 == top)]
    few = E.compare_preprocessing(spark, samples.where("device_id = 'none'"), {"default": E.SETTINGS["default"]}).collect()
    assert [tuple(r) for r in few] == [("default", 0, 0, None, None, False)]


def test_split_units(spark, samples):
    whole, single = E.compare_split_units(spark, samples).orderBy(F.desc("unit")).collect()
    assert (whole.unit, whole.train_units, whole.validate_units, whole.test_units, whole.shared_sessions) == ("session_id", 11, 3, 4, 0)
    assert (single.unit, single.train_units, single.validate_units, single.test_units) == ("segment_id", 34, 9, 11)
    assert single.shared_sessions > 0 and whole.accuracy > .7 and single.accuracy > .7
    assert [tuple(r)[1:] for r in E.compare_split_units(spark, samples.limit(0)).collect()] == [(0, 0, 0, 0, None, None)] * 2
