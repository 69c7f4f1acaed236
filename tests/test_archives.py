"""Archive import: labels, groups, validation reasons, sign fixes, fingerprints and re-runs."""

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from actilake.functions import paths as P
from actilake.plans import ingest as I
from tests.archives import archive, files_frame


def test_labels_and_groups(spark):
    paths = ["raw/2/Jogging_x.zip", "raw/misc/treppenlaufen.zip", "raw/1/treppen_laufen.zip",
             "raw/walking/running.zip", "raw/1/laufen.zip", "raw/7/walking.zip", "raw/0/Stehen.zip", "raw/3/SITZEN.zip"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    out = {r["path"]: (r["l"], r["g"]) for r in df.select(
        "path", P.label_from_path(F.col("path")).alias("l"), P.group_from_path(F.col("path")).alias("g")).collect()}
    assert out["raw/2/Jogging_x.zip"] == ("running", "GRUPPE2")
    assert out["raw/misc/treppenlaufen.zip"] == ("climbing", "NO_GROUP")
    assert out["raw/1/treppen_laufen.zip"][0] == "walking"
    assert out["raw/walking/running.zip"][0] == "walking"
    assert out["raw/1/laufen.zip"][0] is None
    assert out["raw/7/walking.zip"][1] == "NO_GROUP"
    assert out["raw/0/Stehen.zip"] == ("standing", "NO_GROUP") and out["raw/3/SITZEN.zip"] == ("sitting", "GRUPPE3")


@pytest.fixture(scope="module")
def drop(spark):
    entries = [
        ("raw/1/walking_ok.zip", archive(), "2026-02-03T00:00:00"),
        ("raw/1/walking_not.zip", b"not a zip at all", "2026-02-03T00:01:00"),
        ("raw/1/walking_nogyro.zip", archive(drop=("Gyroscope",)), "2026-02-03T00:02:00"),
        ("raw/1/walking_short.zip", archive(short="Gravity"), "2026-02-03T00:03:00"),
        ("raw/1/walking_noqw.zip", archive(no_qw=True), "2026-02-03T00:04:00"),
        ("raw/1/walking_empty.zip", archive(empty=True), "2026-02-03T00:05:00"),
        ("raw/1/walking_shift.zip", archive(shift=True), "2026-02-03T00:06:00"),
        ("raw/1/walking_nometa.zip", archive(no_meta=True), "2026-02-03T00:07:00"),
        ("raw/2/sitting_android.zip", archive(platform="Android", value=1.0, device="Phone B"), "2026-02-03T00:08:00"),
        ("raw/2/Sitting_android (1).zip", archive(platform="Android", value=1.0, device="Phone B"), "2026-02-04T00:08:00"),
        ("raw/1/recording_nolabel.zip", b"junk", "2026-02-03T00:09:00"),
    ]
    return files_frame(spark, entries)


def test_quarantine_reasons(spark, drop):
    out = {r["path"]: r["reason"] for r in I.quarantine_archives(drop).collect()}
    assert out == {
        "raw/1/walking_not.zip": "not_zip", "raw/1/walking_nogyro.zip": "missing_sensor",
        "raw/1/walking_short.zip": "row_count_mismatch", "raw/1/walking_noqw.zip": "missing_column",
        "raw/1/walking_empty.zip": "empty", "raw/1/walking_shift.zip": "time_mismatch",
        "raw/1/walking_nometa.zip": "missing_metadata"}


def test_validation_lists_every_labelled_archive(spark, drop):
    status = {r["path"]: r["reason"] for r in I.validate_recordings(drop).collect()}
    rejected = {r["path"]: r["reason"] for r in I.quarantine_archives(drop).collect()}
    assert "raw/1/recording_nolabel.zip" not in status
    assert {p: r for p, r in status.items() if r is not None} == rejected
    assert status["raw/1/walking_ok.zip"] is None and status["raw/2/sitting_android.zip"] is None


def test_member_profile_explains_each_reason(spark, drop):
    prof = I.archive_member_profile(drop).collect()
    by_path = {}
    for r in prof:
        by_path.setdefault(r["path"], {})[r["member"]] = r
    assert "raw/1/recording_nolabel.zip" not in by_path
    assert set(by_path["raw/1/walking_ok.zip"]) == {"Accelerometer", "Gyroscope", "Gravity", "Orientation", "Metadata"}
    assert all(r["reason"] is None for r in by_path["raw/1/walking_ok.zip"].values())
    assert by_path["raw/1/walking_not.zip"][None]["error"] == "not_zip"
    assert "Gyroscope" not in by_path["raw/1/walking_nogyro.zip"]
    short = by_path["raw/1/walking_short.zip"]
    assert short["Gravity"]["rows"] < short["Accelerometer"]["rows"]
    assert "qw" not in by_path["raw/1/walking_noqw.zip"]["Orientation"]["header"]
    assert by_path["raw/1/walking_empty.zip"]["Accelerometer"]["rows"] == 0
    assert "Metadata" not in by_path["raw/1/walking_nometa.zip"]
    reasons = {p: {r["reason"] for r in m.values()} for p, m in by_path.items()}
    expected = {r["path"]: r["reason"] for r in I.quarantine_archives(drop).collect()}
    assert all(reasons[p] == {expected.get(p)} for p in reasons)


def test_android_signs_and_fingerprint(spark, drop):
    rows = I.load_recordings(spark, drop)
    android = rows.where(F.col("path") == "raw/2/sitting_android.zip").first()
    flipped = ["accelerometer_z", "accelerometer_y", "accelerometer_x", "gravity_z", "gravity_y", "gravity_x",
               "orientation_yaw", "orientation_pitch"]
    kept = ["gyroscope_z", "gyroscope_y", "gyroscope_x", "orientation_roll", "orientation_qw", "orientation_qx",
            "orientation_qy", "orientation_qz"]
    assert all(android[c] == -1.0 for c in flipped) and all(android[c] == 1.0 for c in kept)
    expect = hashlib.sha256("sittingPhone BAndroid1.202026-02-02_00-00-00id-123MeasurementGroup.GRUPPE2".encode()).hexdigest()
    assert android["file_hash"] == expect and android["app_version"] == "1.20"
    copies = rows.where(F.col("file_hash") == expect).select("path").distinct().count()
    assert copies == 2


def test_normalize_is_self_inverse(spark, drop):
    rows = I.load_recordings(spark, drop).limit(20)
    twice = I.normalize_platform(I.normalize_platform(rows))
    assert sorted(twice.collect()) == sorted(rows.collect())


def test_ingest_keeps_one_copy_and_reruns_add_nothing(spark, drop, tmp_path):
    store = str(tmp_path / "store")
    first = I.ingest(spark, drop, store)
    got = first.samples.groupBy("file_hash").count().collect()
    assert len(got) == 2
    manifest = {r["source_path"] for r in first.manifest.collect()}
    assert manifest == {"raw/1/walking_ok.zip", "raw/2/sitting_android.zip"}
    again = I.ingest(spark, drop, store)
    assert again.samples.count() == 0
    assert I.read_store(spark, store).count() == first.samples.count()
    assert first.rejects.count() == 7


def test_skip_imported_uses_manifest(spark, drop, tmp_path):
    store = str(tmp_path / "store2")
    first = I.ingest(spark, drop, store)
    # every labelled archive with metadata shares a fingerprint with one of the two imported
    assert I.skip_imported(drop, first.manifest).count() == 0
    empty = first.manifest.limit(0)
    fresh = {r["path"] for r in I.skip_imported(drop, empty).collect()}
    assert fresh == {"raw/1/walking_ok.zip", "raw/2/sitting_android.zip"}


def test_repeated_times_are_imported_once(spark, tmp_path):
    """All sensors repeat the time of row 3 at row 4: the archive is valid and row 4 is kept."""
    files = files_frame(spark, [("raw/1/walking_twice.zip", archive(repeat=4), "2026-02-03T00:00:00")])
    assert I.quarantine_archives(files).count() == 0
    start = 1_770_000_000_000_000_000
    for rows in (I.align_sensors(spark, files), I.ingest(spark, files, str(tmp_path / "store")).samples):
        got = {r.time_ns: r for r in rows.collect()}
        assert len(got) == rows.count() == 200 and start + 4 * 10_000_000 not in got
        kept = got[start + 3 * 10_000_000]
        assert kept.gravity_z == math.sin(0.4) and kept.orientation_qz == math.cos(4 / 9)


def test_alignment_needs_the_same_times(spark, drop):
    paths = {r.path for r in I.align_sensors(spark, drop).select("path").distinct().collect()}
    assert paths == {"raw/1/walking_ok.zip", "raw/1/walking_nometa.zip", "raw/2/sitting_android.zip",
                     "raw/2/Sitting_android (1).zip"}
