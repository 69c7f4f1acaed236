"""What jobs write beside their result, and checks that must find something on hand-made rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from actilake.config import PrepConfig
from actilake.operators.ordering import position_in_order
from actilake.plans import dataset as D
from actilake.plans.predict import predict_recordings
from actilake.plans.prepare import dropped_data, prepare
from actilake.schema import CHANNELS, LABELS
from actilake.sources import store
from actilake.sources.registry import LinearModel
from actilake.streaming import drop_folder as DF
from tests.archives import archive, files_frame
from tests.synth import session_rows, store_frame

FILES = [("raw/1/walking_long.zip", archive(seconds=30), "2026-02-03T00:00:00"),
         ("upload.zip", archive(seconds=2), "2026-02-03T00:01:00"),
         ("raw/1/walking_bad.zip", b"not a zip", "2026-02-03T00:02:00")]


@pytest.fixture(scope="module")
def model():
    """A model that always answers `running`."""
    n = len(CHANNELS)
    bias = np.array([float(label == "running") for label in LABELS])
    return LinearModel("constant", 1, list(CHANNELS), list(LABELS), [0.0] * n, [1.0] * n,
                       np.zeros((len(LABELS), 251 * n)), bias)


def _check(rows, rejects):
    got = {r.path: (r.segments > 0, r.prediction) for r in rows.collect()}
    assert got == {"raw/1/walking_long.zip": (True, "running"), "upload.zip": (False, None)}
    assert [(r.path, r.reason) for r in rejects.collect()] == [("raw/1/walking_bad.zip", "not_zip")]


def test_invalid_archives_get_a_reason_instead_of_a_prediction(spark, model):
    found = predict_recordings(spark, files_frame(spark, FILES), model)
    _check(found.rows, found.rejects)


def test_prediction_stream_scores_each_path_once(spark, model, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    files_frame(spark, FILES).write.parquet(f"{landing}/first")

    def run():
        files = (spark.readStream.schema("path string, modification_time timestamp, length bigint, content binary")
                 .option("recursiveFileLookup", "true").parquet(landing))
        DF.start_predict(spark, files, model, out, str(tmp_path / "checkpoint")).awaitTermination()

    run()
    files_frame(spark, FILES[:1]).write.parquet(f"{landing}/again")
    run()
    _check(spark.read.parquet(f"{out}/predictions"), spark.read.parquet(f"{out}/rejects"))


def test_repeated_and_scored_paths_are_scored_once(spark):
    batch = files_frame(spark, [FILES[0], FILES[0], FILES[1], FILES[2]])
    done = spark.createDataFrame([("upload.zip",)], "path string")
    assert sorted(r.path for r in DF.unscored(batch, done).collect()) == ["raw/1/walking_bad.zip", "raw/1/walking_long.zip"]
    assert DF.unscored(batch, None).count() == 3


def test_dropped_sessions_have_reasons(spark):
    short = session_rows("short", label="walking", seconds=3, rate_hz=50, start_ns=1_770_000_000_000_000_000)
    holey = session_rows("holey", label="walking", seconds=30, rate_hz=50, start_ns=1_770_000_000_000_000_000)
    holey.loc[7, "gravity_x"] = np.nan
    good = session_rows("good", label="walking", seconds=30, rate_hz=50, start_ns=1_770_000_000_000_000_000)
    prepared = prepare(store_frame(spark, [short, holey, good]), PrepConfig())
    dropped = {r.session_id: r.reason for r in dropped_data(prepared).collect()}
    assert dropped == {short.file_hash[0]: "too_short_to_crop", holey.file_hash[0]: "incomplete"}


def test_snapshot_is_kept_until_a_refresh(spark, tmp_path):
    first = store_frame(spark, [session_rows("a", seconds=1, rate_hz=50, start_ns=1_770_000_000_000_000_000)])
    both = first.unionByName(first.withColumn("file_hash", F.lit("b")))
    folder, rows = str(tmp_path / "snapshot"), first.count()
    assert store.refresh_snapshot(spark, first, folder).count() == rows
    assert store.refresh_snapshot(spark, both, folder).count() == rows
    assert store.refresh_snapshot(spark, both, folder, refresh=True).count() == 2 * rows


def test_leaks_are_found(spark):
    rows = spark.createDataFrame(
        [(0, "train", "a"), (0, "validate", "a"), (1, "train", "a"), (0, "validate", "b"),
         (None, "test", "c"), (None, "train_all", "c"), (None, "train_all", "a")], "fold int, split string, session_id string")
    assert {tuple(r) for r in D.leakage_check(rows).collect()} == {(0, "a"), (None, "c")}


def test_device_shares(spark):
    rows = spark.createDataFrame(
        [("a", "walking")] * 3 + [("b", "walking")] + [("b", "sitting")], "session_id string, label string").select(
        "*", F.lit(None).cast("int").alias("fold"), F.lit("train").alias("split"))
    devices = spark.createDataFrame([("a", "x"), ("b", "y")], "session_id string, device_id string")
    got = {(r.device_id, r.label): (r.segments, r.label_share, r.device_share)
           for r in D.device_label_balance(rows, devices).collect()}
    assert got == {("x", "walking"): (3, 1.0, 0.75), ("y", "walking"): (1, 0.5, 0.25), ("y", "sitting"): (1, 0.5, 1.0)}


def test_positions_over_many_partitions(spark):
    """Positions stay whole when the result is cached, where Spark keeps all partitions of the last stage."""
    rows = spark.range(20_000).select(
        (F.col("id") % 3).alias("g"), F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), 50).alias("extra"))
    cached = position_in_order(rows.repartition(13), ["g"], [F.col("k")], "at").persist()
    got = cached.toPandas().sort_values(["g", "k"])
    cached.unpersist()
    assert len(got) == 20_000 and all((part["at"].to_numpy() == np.arange(len(part))).all() for _, part in got.groupby("g"))
