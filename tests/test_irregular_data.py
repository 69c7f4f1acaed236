"""Irregular recordings: clock holes, constant channels, unreadable archive members, other time zones."""

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from actilake.config import PrepConfig, SplitConfig
from actilake.operators.smoothing import butterworth_smooth
from actilake.plans import dataset
from actilake.plans.prepare import preparation_report, prepare
from actilake.schema import CHANNELS
from actilake.sources import flat_export as FE
from actilake.sources.archives import decode_archive, scan_recordings
from actilake.sources.flat_export import convert_flat_export
from tests.synth import session_rows, store_frame

STEP = 20_000_000


def test_windows_with_a_clock_hole_are_listed_and_left_out(spark):
    start = 1_780_000_000_000_000_000
    times = [(start + i * STEP,) for i in range(2500) if not 1200 <= i < 1440]
    rows = spark.createDataFrame(times, "time_ns long").select(
        F.lit("hole").alias("file_hash"), "time_ns", F.lit("walking").alias("label"),
        *[F.sin(F.col("time_ns") % 977 + i).alias(c) for i, c in enumerate(CHANNELS)])
    done = prepare(rows, PrepConfig())
    segments = {r.segment_index: r.n for r in done.segments.select("segment_index", F.size("time_ns").alias("n")).collect()}
    assert segments and set(segments.values()) == {251}
    assert {r.segment_index for r in done.segment_ids().collect()} == set(segments)
    partial = {r.segment_index for r in done.partial_windows().collect()}
    assert partial and not partial & set(segments)
    assert sorted(partial | set(segments)) == list(range(max(partial | set(segments)) + 1))


def test_single_segments_can_be_the_units_of_a_split(spark):
    rows = store_frame(spark, [session_rows("a", seconds=60), session_rows("b", "running", seconds=40)])
    built = dataset.build(spark, rows, split=SplitConfig(unit="segment_id"))
    parts = {}
    for r in built.rows.select("segment_id", "split").collect():
        parts.setdefault(r.segment_id, set()).add(r.split)
    kept = built.prepared.capped_ids().count()
    assert len(parts) == kept and all(p in ({"test"}, {"train", "train_all"}, {"validate", "train_all"}) for p in parts.values())
    assert sum(p == {"test"} for p in parts.values()) == -(-kept // 5)


def test_smoothing_keeps_constants(spark):
    row = spark.range(1).select(F.array_repeat(F.lit(9.81), 251).alias("x"))
    assert set(butterworth_smooth(row, channels=["x"]).first().x) == {9.81}


def test_ratios_of_a_dataset_without_training_rows(spark):
    rows = spark.createDataFrame([(None, "test", "a")], "fold int, split string, session_id string")
    assert dataset.partition_sizes(rows).first().test_ratio is None


def test_unwritten_fold_is_an_error(spark, tmp_path):
    rows = spark.createDataFrame([(0, "train", "a", "a_0"), (1, "validate", "a", "a_0")],
                                 "fold int, split string, session_id string, segment_id string")
    dataset.write_partitions(rows, str(tmp_path / "data"))
    assert dataset.read_partitions(spark, str(tmp_path / "data"), "fit", 1).count() == 1
    with pytest.raises(IndexError):
        dataset.read_partitions(spark, str(tmp_path / "data"), "fit", 2)


def test_archive_numbers_are_exact_and_damage_is_reported():
    def archive(text: str) -> bytes:
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
            z.writestr("Gravity.csv", text)
        return out.getvalue()

    good = archive("time,seconds_elapsed,z,y,x\n1780000000000000001,0,0.1234567890123456789,1,2\n,0,1,1,1\n12.5,0,1,1,1\n")
    rows = decode_archive("a.zip", good)[1]
    assert rows["time_ns"].tolist()[0] == 1780000000000000001 and rows["time_ns"].isna().tolist() == [False, True, True]
    assert rows["z"][0] == float("0.1234567890123456789")
    # deliberately corrupted for the test: the compressed bytes of the member
    bad = bytearray(archive("time,seconds_elapsed,z,y,x\n" + "1,2,3,4,5\n" * 500))
    bad[45:60] = b"\xff" * 15
    assert [f["error"][0] for f in decode_archive("b.zip", bytes(bad))] == ["unreadable_member"]


def test_export_times_do_not_depend_on_the_session_zone(spark):
    flat = spark.createDataFrame([("f", "2026-03-01 12:00:00.250", "walking", "p"), ("f", "1970-01-01 00:00:00.000", "walking", "p")],
                                 "filename string, timestamp string, activity string, person string").withColumns({c: F.lit(1.0) for c in FE.FLAT_COLUMNS})
    before, got = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got.append([(r.time_ns, r.recording_time) for r in convert_flat_export(flat).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got[0] == got[1] == [(1772366400250000000, "2026-03-01_12-00-00")]


def test_exported_archives_are_files_that_read_back_as_written(spark, tmp_path):
    line = "{},2026-02-02 00:00:01.{},{},subject_001" + ",0.1{}" * len(FE.FLAT_COLUMNS)
    made = [(name, ms, activity) for name, activity in (("a", "Jogging"), ("b", " jogging"), ("c", "Gehen/1"), ("d", "")) for ms in ("000", "020", "040")]
    lines = [line.format(name, ms, activity, *[f"{ms}{k}" for k in range(12)]) for name, ms, activity in made]
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "all.csv").write_text("\n".join([",".join(["filename", "timestamp", "activity", "person", *FE.FLAT_COLUMNS]), *lines, lines[0]]))
    converted = convert_flat_export(FE.read_flat_csv(spark, str(tmp_path / "csv")))
    target = tmp_path / "archives"
    for _ in range(2):  # exporting again replaces the files
        listed = {r.archive_name: r for r in FE.export_recordings(converted, str(target)).collect()}
        assert sorted(listed) == sorted(f.name for f in target.iterdir())
        assert {r.filename: (r.rows, r.length) for r in listed.values()} == {
            r.filename: (3, (target / name).stat().st_size) for name, r in listed.items()} and len(listed) == 4
    names = {r.filename: name for name, r in listed.items()}
    assert names["c"] == "Gehen_1-2026-02-02_00-00-01.zip" and names["a"][:28] == names["b"][:28] == "Jogging-2026-02-02_00-00-01-"
    back = FE.read_exported(spark, scan_recordings(spark, str(target))).join(spark.createDataFrame(
        [(r.path, r.filename) for r in listed.values()], "path string, filename string"), "path")
    columns = ["filename", "time_ns", *FE.FLAT_COLUMNS.values()]
    assert sorted(back.select(columns).collect()) == sorted(converted.select(columns).collect())
