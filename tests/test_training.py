"""Training on generated sessions whose channel offsets depend on the label (made up for the tests)."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from actilake.config import PrepConfig, SplitConfig
from actilake.operators.scoring import score_segments
from actilake.plans import dataset as D
from actilake.plans import training as T
from actilake.plans.predict import predict_recordings
from actilake.schema import CHANNELS, LABELS
from actilake.sources import registry as R
from tests.archives import archive, files_frame
from tests.synth import session_rows, store_frame


@pytest.fixture(scope="module")
def dataset(spark):
    frames = []
    for k, label in enumerate(LABELS):
        for i in range(6):
            f = session_rows(f"{label}-{i}", label=label, seconds=26, rate_hz=50, noise=0.3, seed=10 * k + i,
                             start_ns=1_770_000_000_000_000_000 + (10 * k + i) * 10**11)
            for c in CHANNELS[:6]:
                f[c] += 0.8 * k
            frames.append(f)
    return D.build(spark, store_frame(spark, frames), PrepConfig(), SplitConfig())


def test_dataset_has_no_leakage_and_exact_sizes(dataset):
    rows = dataset.rows.select("session_id", "segment_id", "label", "fold", "split")
    assert D.leakage_check(rows).count() == 0
    units = {r["split"]: r["n"] for r in rows.groupBy("split").agg(F.countDistinct("session_id").alias("n")).collect()}
    assert units == {"test": 6, "validate": 5, "train": 19, "train_all": 24}


def test_fixed_budget_without_validation(dataset):
    rows = T.with_features(dataset.rows)
    model = T.fit_logistic(rows.where(F.col("split") == "train_all"))
    assert T.evaluate(model, rows.where(F.col("split") == "test")).first()["accuracy"] >= 0.8


def test_features_decide_predictions_of_recordings(spark):
    """A model that looks at one correlation only: its sign turns the answer."""
    feature, n = "accelerometer_z_accelerometer_y_correlation", len(CHANNELS)
    files = files_frame(spark, [("upload.zip", archive(seconds=20), "2026-02-03T00:00:00")])  # the two correlate with 0.54
    for sign, expected in ((1.0, "running"), (-1.0, "walking")):
        weights = np.zeros((len(LABELS), 251 * n + 1))
        weights[LABELS.index("running"), -1], weights[LABELS.index("walking"), -1] = sign, -sign
        model = R.LinearModel("one feature", 1, list(CHANNELS), list(LABELS), [0.0] * (n + 1), [1.0] * (n + 1), weights,
                              np.zeros(len(LABELS)), preprocessing={"correlation_features": True}, features=[feature])
        assert [r.prediction for r in predict_recordings(spark, files, model).rows.collect()] == [expected]


def order_dependent(classes: int):
    """A model whose answer depends on the order of the samples, with more logits than there are labels."""
    def logits(batch):
        state = np.zeros((len(batch), classes))
        for t in range(batch.shape[1]):
            state = 0.5 * state + batch[:, t, :classes].astype(float) * (1 + t % 3)
        return state
    return logits


def test_training_shards_have_the_stated_size_and_every_example_once(spark, dataset, tmp_path):
    want = {(r.split, r.segment_id): r for r in dataset.rows.collect()}
    runs = [{(r.split, r.segment_id): r for r in D.export_shards(dataset, str(tmp_path), size=size).collect()} for size in (50, 16, 16)]
    assert runs[1] == runs[2]  # a later run replaces the files
    files = {}
    for path in (tmp_path / "shards").glob("split=*/shard=*/*.parquet"):
        split, shard = (part.split("=")[1] for part in path.parts[-3:-1])
        assert (split, int(shard)) not in files
        files[split, int(shard)] = pq.ParquetFile(path).read().to_pylist()  # as another program reads them
    for split in ("train", "validate", "test", "train_all"):
        sizes = [len(files[k]) for k in sorted(files) if k[0] == split]
        n = sum(s == split for s, _ in want)
        assert sizes == [16] * (n // 16) + [n % 16] * (n % 16 > 0)
    assert set(runs[1]) == set(want)
    for (split, segment), r in runs[1].items():
        example, source = files[split, r.shard][r.position], want[split, segment]
        tensor = np.array([source[c] for c in CHANNELS]).T.astype(np.float32)
        assert example["segment_id"] == segment and (np.array(example["tensor"], np.float32) == tensor).all()
        assert r.label_id == LABELS.index(source.label) and (np.array(r.tensor, np.float32) == tensor).all()
    order = [e["segment_id"] for k in sorted(files) if k[0] == "test" for e in files[k]]
    assert order == sorted(order)
    assert D.load_scaler(spark, str(tmp_path / "scaler")).count() == len(CHANNELS)
