"""Splits, scalers and metrics on hand-derived cases."""

import math

import numpy as np
import pandas as pd

import pytest
from pyspark.sql import functions as F

from actilake.config import SplitConfig
from actilake.operators import scaling as sc
from actilake.operators import scoring as S
from actilake.operators import splits as sp
from actilake.plans import dataset as D
from actilake.schema import LABELS


def _units(spark, per_label=25):
    rows = [(f"{lab}-{i:03d}", lab) for lab in LABELS for i in range(per_label)]
    return spark.createDataFrame(rows, "session_id string, label string")


def test_stratified_holdout_sizes(spark):
    out = sp.holdout_split(_units(spark), SplitConfig())
    sizes = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert sizes == {"train": 80, "validate": 20, "test": 25}
    per = {(r["label"], r["split"]): r["count"] for r in out.groupBy("label", "split").count().collect()}
    assert all(per[(lab, "train")] == 16 and per[(lab, "validate")] == 4 and per[(lab, "test")] == 5 for lab in LABELS)


def test_split_is_seeded_and_partition_independent(spark):
    a = sp.holdout_split(_units(spark).repartition(7), SplitConfig()).collect()
    b = sp.holdout_split(_units(spark).coalesce(1), SplitConfig()).collect()
    c = sp.holdout_split(_units(spark), SplitConfig(seed=7)).collect()
    assert sorted(a) == sorted(b) and sorted(a) != sorted(c)


def test_random_split_sizes(spark):
    out = sp.holdout_split(_units(spark, 3), SplitConfig(stratify=False))
    sizes = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert sizes == {"test": 3, "validate": 3, "train": 9}


def test_stratified_kfold(spark):
    out = sp.kfold_split(_units(spark), 5, SplitConfig())
    assert out.where("test").count() == 25
    folds = {r["fold"]: r["count"] for r in out.where("not test").groupBy("fold").count().collect()}
    assert folds == {f: 20 for f in range(5)}
    per = out.where("not test").groupBy("label", "fold").count().collect()
    assert {r["count"] for r in per} == {4}
    holdout_test = sp.holdout_split(_units(spark), SplitConfig()).where("split = 'test'").select("session_id")
    assert sorted(holdout_test.collect()) == sorted(out.where("test").select("session_id").collect())


def test_kfold_near_equal(spark):
    out = sp.kfold_split(_units(spark, 7), 5, SplitConfig(stratify=False))
    counts = [r["count"] for r in out.where("not test").groupBy("fold").count().collect()]
    assert max(counts) - min(counts) <= 1 and sum(counts) == 35 - 7


def test_no_leakage_in_memberships(spark):
    cfg = SplitConfig(k_folds=5)
    member = D.memberships(sp.kfold_split(_units(spark), 5, cfg), cfg).withColumn("segment_id", F.col("session_id"))
    member = member.join(_units(spark), "session_id")
    assert D.leakage_check(member).count() == 0
    sizes = D.partition_sizes(member).collect()
    assert len(sizes) == 5 and all(r["train"] + r["validate"] == r["train_all"] for r in sizes)


def _column(spark, values, kind):
    df = spark.createDataFrame([(float(v),) for v in values], "accelerometer_z double")
    st = sc.fit_scaler(df, kind, channels=("accelerometer_z",)).first()
    return st["center"], st["scale"]


def test_scaler_fixtures(spark):
    assert _column(spark, [1, 2, 3, 10], "standard") == pytest.approx((4.0, math.sqrt(12.5)))
    assert _column(spark, [1, 2, 3, 10], "minmax") == pytest.approx((1.0, 9.0))
    assert _column(spark, [1, 2, 3, 10], "robust") == pytest.approx((2.5, 3.0))
    for kind in ("standard", "minmax", "robust"):
        assert _column(spark, [5, 5, 5], kind)[1] == 1.0


def test_constant_segment_scales_to_zero(spark):
    segs = spark.createDataFrame([("s", [5.0, 5.0, 5.0], [1, 2, 3])], "segment_id string, accelerometer_z array<double>, time_ns array<bigint>")
    stats = sc.fit_on_segments(segs, "standard", channels=("accelerometer_z",))
    assert sc.apply_scaler(segs, stats, channels=("accelerometer_z",)).first()["accelerometer_z"] == [0.0, 0.0, 0.0]


def test_accuracy_and_f1_fixture(spark):
    pairs = spark.createDataFrame([("a", "a"), ("a", "a"), ("a", "b"), ("b", "b")], "label string, prediction string")
    r = S.accuracy_and_f1(pairs).first()
    assert r["segments"] == 4 and r["accuracy"] == pytest.approx(0.75) and r["weighted_f1"] == pytest.approx(23 / 30)


def test_cross_entropy_of_equal_logits(spark):
    df = spark.createDataFrame([([0.3] * 5, "running")], "logits array<double>, label string")
    assert S.cross_entropy(df).first()["loss"] == pytest.approx(math.log(5))


def test_vote_tie_goes_to_smallest_label(spark):
    df = spark.createDataFrame([("s", p) for p in ("walking", "walking", "running", "running")],
                               "session_id string, prediction string")
    r = S.majority_vote(df).first()
    assert r["prediction"] == "running" and r["votes"] == 2


def test_label_codes(spark):
    df = spark.createDataFrame([(x,) for x in LABELS + ("dancing",)], "label string")
    out = {r["label"]: (r["i"], r["h"]) for r in df.select("label", S.label_id(F.col("label")).alias("i"),
                                                           S.one_hot(S.label_id(F.col("label")), dtype="int").alias("h")).collect()}
    assert out["walking"] == (0, [1, 0, 0, 0, 0]) and out["climbing"] == (4, [0, 0, 0, 0, 1])
    assert out["dancing"] == (None, None)


def test_exact_quantiles_match_numpy_with_ties_nulls_and_null_scope(spark):
    rng = np.random.default_rng(7)
    rows = []
    for fold, scope, n in ((None, "train_all", 301), (0, "train", 120), (1, "train", 1)):
        # Heavy ties: a third of the values repeat one number; a few are missing or NaN.
        vals = np.where(rng.random(n) < 0.34, 2.5, np.round(rng.normal(0, 3, n), 1))
        for i, v in enumerate(vals):
            a = None if i % 17 == 3 else (float("nan") if i % 23 == 5 else float(v))
            rows.append((fold, scope, a, float(-v), None))
    schema = "fold int, scope string, accelerometer_z double, accelerometer_y double, accelerometer_x double"
    df = spark.createDataFrame(rows, schema).repartition(5)
    chans = ("accelerometer_z", "accelerometer_y", "accelerometer_x")
    got = {(r["fold"], r["scope"], r["channel"]): r["quantiles"]
           for r in sc.exact_quantiles(df, ["fold", "scope"], chans, (0.25, 0.5, 0.75)).collect()}
    assert len(got) == 9
    for (fold, scope, ch), q in got.items():
        idx = chans.index(ch)
        xs = np.array([r[2 + idx] for r in rows if r[0] == fold and r[1] == scope and r[2 + idx] is not None],
                      dtype=float)
        xs = xs[~np.isnan(xs)]
        if len(xs) == 0:
            assert q is None
        else:
            assert q == pytest.approx(list(np.percentile(xs, [25, 50, 75])))


def test_exact_quantiles_of_many_values_match_numpy(spark):
    """Enough values that some lie between the bounds around each quartile; z repeats one value in a third of the rows."""
    df = spark.range(60_000).selectExpr("CAST(xxhash64(id) AS double) AS accelerometer_y", "IF(id % 3 = 0, 0, sin(id)) AS accelerometer_z")
    chans = ("accelerometer_y", "accelerometer_z")
    xs = df.toPandas()
    for row in sc.exact_quantiles(df, [], chans, (0.25, 0.5, 0.75)).collect():
        assert row["quantiles"] == pytest.approx(list(np.percentile(xs[row["channel"]], [25, 50, 75])), rel=1e-12)


def test_device_label_balance_matches_pandas(spark):
    rng = np.random.default_rng(3)
    sessions = [(f"s{i}", f"dev{i % 3}") for i in range(12)]
    rows = []
    for i, (sid, _) in enumerate(sessions + [("orphan", None)]):
        fold, split = (None, "test") if i % 4 == 0 else (i % 2, "train")
        label = LABELS[i % 2]
        rows += [(sid, f"{sid}_{j}", label, fold, split) for j in range(int(rng.integers(1, 6)))]
    idx = spark.createDataFrame(rows, "session_id string, segment_id string, label string, fold int, split string")
    devices = spark.createDataFrame(sessions, "session_id string, device_id string")
    got = {(r["fold"], r["split"], r["device_id"], r["label"]): (r["segments"], r["label_share"], r["device_share"])
           for r in D.device_label_balance(idx, devices).collect()}
    pdf = pd.DataFrame(rows, columns=["session_id", "segment_id", "label", "fold", "split"])
    pdf = pdf.merge(pd.DataFrame(sessions, columns=["session_id", "device_id"]), on="session_id", how="left")
    pdf["fold"] = pdf["fold"].fillna(-1).astype(int)
    pdf["device_id"] = pdf["device_id"].fillna("-")
    cells = pdf.groupby(["fold", "split", "device_id", "label"]).size()
    assert len(got) == len(cells)
    for (fold, split, dev, label), n in cells.items():
        key = (None if fold == -1 else int(fold), split, None if dev == "-" else dev, label)
        per_dev = cells.loc[(fold, split, dev)].sum()
        per_lab = cells.xs((fold, split, label), level=("fold", "split", "label")).sum()
        assert got[key] == pytest.approx((n, n / per_dev, n / per_lab))


def test_prediction_agreement_and_confusion(spark):
    from actilake.plans.predict import prediction_agreement, vote_confusion
    preds = spark.createDataFrame([
        ("raw/1/walking_a.zip", 3, "walking"), ("raw/1/Walking_b.zip", 2, "running"),
        ("raw/2/sitzen_c.zip", 0, None), ("raw/2/recording_d.zip", 4, "sitting"),
        ("raw/3/Jogging_e.zip", 1, "running")], "path string, segments int, prediction string")
    agree = {r["path"]: (r["label"], r["agrees"]) for r in prediction_agreement(preds).collect()}
    assert agree == {"raw/1/walking_a.zip": ("walking", True), "raw/1/Walking_b.zip": ("walking", False),
                     "raw/2/sitzen_c.zip": ("sitting", None), "raw/3/Jogging_e.zip": ("running", True)}
    cells = {(r["label"], r["prediction"]): r["recordings"] for r in vote_confusion(prediction_agreement(preds)).collect()}
    assert cells == {("walking", "walking"): 1, ("walking", "running"): 1, ("sitting", None): 1,
                     ("running", "running"): 1}
