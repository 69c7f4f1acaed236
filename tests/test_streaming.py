"""Drop-folder streams: micro-batches and restarts give the batch result."""

import os

import pytest
from pyspark.sql import functions as F

from actilake.jobs import streams
from actilake.plans import ingest as I
from actilake.schema import MANIFEST_SCHEMA
from actilake.sources.archives import scan_recordings
from actilake.streaming import drop_folder as DF
from tests.archives import archive, files_frame


def _entries():
    return [
        ("raw/1/walking_a.zip", archive(device="A"), "2026-02-03T00:00:00"),
        ("raw/1/walking_bad.zip", b"nope", "2026-02-03T00:01:00"),
        ("raw/2/running_b.zip", archive(device="B", seconds=3), "2026-02-03T00:02:00"),
        ("raw/2/Running_b (1).zip", archive(device="B", seconds=3), "2026-02-05T00:02:00"),
        ("raw/3/sitzen_c.zip", archive(device="C", platform="android"), "2026-02-06T00:00:00"),
        ("raw/1/walking_a_again.zip", archive(device="A"), "2026-03-01T00:00:00"),
    ]


def _land(spark, folder, entries):
    """Write each file row as its own Parquet file, the way a landing table grows."""
    for i, e in enumerate(entries):
        files_frame(spark, [e]).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i:03d}"))


def test_stream_equals_batch_across_restart(spark, tmp_path):
    entries = _entries()
    landing = str(tmp_path / "landing")
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    _land(spark, landing, entries[:3])

    def run():
        stream = (spark.readStream.schema("path string, modification_time timestamp, length bigint, content binary")
                  .option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(landing))
        DF.start_ingest(spark, stream, store, ckpt, []).awaitTermination()

    run()
    _land(spark, landing, entries)  # later arrivals, including copies of stored recordings
    run()
    run()  # a restart with nothing new changes nothing
    streamed = I.read_store(spark, store).drop("ingest_batch")
    batch = I.ingest(spark, files_frame(spark, entries), str(tmp_path / "batch_store")).samples
    cols = sorted(batch.columns)
    assert sorted(streamed.select(cols).collect()) == sorted(batch.select(cols).collect())
    assert streamed.groupBy("file_hash", "time_ns").count().where("count > 1").count() == 0


def test_stream_deduplicate_keeps_first_arrival(spark, tmp_path):
    entries = _entries()
    landing, out, ckpt = str(tmp_path / "l2"), str(tmp_path / "first"), str(tmp_path / "c2")
    _land(spark, landing, entries)
    stream = (spark.readStream.schema("path string, modification_time timestamp, length bigint, content binary")
              .option("maxFilesPerTrigger", 2).option("recursiveFileLookup", "true").parquet(landing))
    DF.start_deduplicate(spark, stream, out, ckpt, []).awaitTermination()
    got = {r["path"] for r in DF.read_output(spark, out, "file_hash string, path string, modification_time timestamp").collect()}
    assert got == {"raw/1/walking_a.zip", "raw/2/running_b.zip", "raw/3/sitzen_c.zip"}


def test_import_from_a_folder_of_archives(spark, tmp_path):
    """Archives as files on disk: a stream and a batch over the folder import the same samples."""
    for path, content, _ in _entries():
        file = tmp_path / "drop" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
    (tmp_path / "drop" / "notes.txt").write_text("not an archive")
    folder = str(tmp_path / "drop")
    files = scan_recordings(spark, folder)
    assert files.count() == len(_entries())
    batch = I.ingest(spark, files, str(tmp_path / "batch")).samples.drop("ingest_batch")
    stream = scan_recordings(spark, folder, stream=True, max_files=2)
    DF.start_ingest(spark, stream, str(tmp_path / "stream"), str(tmp_path / "checkpoint"), []).awaitTermination()
    streamed = I.read_store(spark, str(tmp_path / "stream"))
    key = ["file_hash", "time_ns", "label"]
    assert streamed.count() and sorted(streamed.select(key).collect()) == sorted(batch.select(key).collect())


@pytest.mark.parametrize("folder", [False, True])
def test_stream_of_a_table_in_one_file_or_in_many(spark, tmp_path, folder):
    """A landing table is read whole, be it a single Parquet file or a folder with several."""
    landed, files = tmp_path / "landed", files_frame(spark, _entries())
    files.repartitionByRange(3 if folder else 1, "modification_time").write.parquet(str(landed))
    parts = sorted(landed.glob("part-*"))
    assert len(parts) == (3 if folder else 1)
    (landed if folder else parts[0]).rename(tmp_path / "recording_files.parquet")
    spark.createDataFrame([], MANIFEST_SCHEMA).write.parquet(str(tmp_path / "imported_recordings.parquet"))
    key = ["file_hash", "time_ns", "label"]
    batch = I.ingest(spark, files, str(tmp_path / "store")).samples
    streamed = streams.stream_ingest(spark, str(tmp_path))
    assert streamed.count() and sorted(streamed.select(key).collect()) == sorted(batch.select(key).collect())
    assert {r["path"] for r in streams.stream_deduplicate(spark, str(tmp_path)).collect()} == {
        "raw/1/walking_a.zip", "raw/2/running_b.zip", "raw/3/sitzen_c.zip"}
