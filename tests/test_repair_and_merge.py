"""Repairing the store, and merging flat exports into it (all rows are made up for the tests)."""

from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from actilake.plans import ingest as I
from actilake.plans.merge import merge_flat_exports
from actilake.plans.repair import audit, read_repaired, repair_store
from actilake.schema import MANIFEST_SCHEMA
from actilake.sources.flat_export import FLAT_COLUMNS, FLAT_CSV_SCHEMA
from tests.archives import archive, files_frame
from tests.synth import T0, session_rows, store_frame


def listed(spark, rows):
    """Manifest rows of (file_hash, batch)."""
    entries = [(h, f"old/{h}.zip", *["-"] * 7, batch, datetime(2026, 3, 1)) for h, batch in rows]
    return spark.createDataFrame(entries, MANIFEST_SCHEMA)


def test_repair_restores_lists_and_removes_what_it_should(spark, tmp_path):
    whole, twice, unlisted = (session_rows(n, seconds=1) for n in ("whole", "twice", "unlisted"))
    samples = store_frame(spark, [whole, twice, twice, unlisted])
    files = files_frame(spark, [("raw/1/Walking_a.zip", archive(1, rec_time="a"), "2026-03-01"), ("raw/1/copy/Walking_b.zip", archive(1, rec_time="b"), "2026-03-02"),
                                ("raw/1/Walking_bad.zip", archive(1, rec_time="c", short="Gyroscope"), "2026-03-01")])
    prints = {r.path: r.file_hash for r in I.recording_fingerprints(I.filter_labelled(files).drop("label", "measurement_group")).collect()}
    a, bad = prints["raw/1/Walking_a.zip"], prints["raw/1/Walking_bad.zip"]
    names = {n: f.file_hash.iloc[0] for n, f in (("whole", whole), ("twice", twice), ("unlisted", unlisted))}
    manifest = listed(spark, [(names["whole"], 1), (names["twice"], 1), (names["twice"], 4), (a, 2), (a, 3), (bad, 2), ("gone", 2)])
    target = str(tmp_path / "repaired")
    got = {r.file_hash: tuple(r)[1:] for r in repair_store(spark, samples, manifest, files, target).collect()}
    assert got == {names["whole"]: ("ok", "store", 101, 0, 0), names["twice"]: ("repeated", "store", 101, 101, 1), names["unlisted"]: ("unlisted", "store", 101, 0, 0),
                   a: ("missing_samples", "archive", 101, 0, 1), bad: ("missing_samples", None, 0, 0, 1), "gone": ("missing_samples", None, 0, 0, 1)}
    store, imports = read_repaired(spark, target)
    assert {r.status for r in audit(store, imports).collect()} == {"ok"} and store.count() == 404
    batches = {r.file_hash: (r.source_path, r.ingest_batch) for r in imports.collect()}
    assert batches[names["twice"]] == (f"old/{names['twice']}.zip", 1) and batches[a] == ("raw/1/Walking_a.zip", 5)
    again = repair_store(spark, store, imports, files, target).collect()
    assert len(again) == 4 and {tuple(r)[1:] for r in again} == {("ok", "store", 101, 0, 0)}
    new_store, new_imports = read_repaired(spark, target)
    assert new_store.exceptAll(store).isEmpty() and new_imports.exceptAll(imports).isEmpty()


def test_an_unfinished_repair_does_not_count(spark, tmp_path):
    target = str(tmp_path)
    samples = store_frame(spark, [session_rows("one", seconds=1)])
    files = files_frame(spark, [("1/Walking.zip", archive(1), "2026-03-01")])
    repair_store(spark, samples, listed(spark, []), files, target)
    samples.limit(3).write.parquet(f"{target}/repair-000002/samples")
    assert read_repaired(spark, target)[0].count() == 101
    repair_store(spark, samples, listed(spark, []), files, target)
    assert (tmp_path / "repair-000003" / "manifest" / "_SUCCESS").exists()


def exported(name: str, activity: str, seconds: float, start_s: int = 0) -> pd.DataFrame:
    n = int(seconds * 50) + 1
    times = pd.to_datetime(T0 + start_s * 10**9 + np.arange(n) * 20_000_000)
    rows = {"filename": name, "timestamp": times.strftime("%Y-%m-%d %H:%M:%S.%f").str[:-3], "activity": activity, "person": "subject_001"}
    return pd.DataFrame(rows | {c: np.sin(np.arange(n) / 9 + k) for k, c in enumerate(FLAT_COLUMNS)})


def test_exports_and_store_make_one_dataset(spark, tmp_path):
    flat = [exported(f"e{i}", " Jogging " if i % 2 else "walking", 21) for i in range(4)]
    flat += [exported("short", "sitzen", 9), exported("unknown", "dancing", 21), exported("repeat", "sitzen", 21), exported("future", "sitzen", 21, 10**9)]
    hole = flat[6].iloc[[5]].assign(Gravity_x=None)  # the row is there without a hole too
    export = spark.createDataFrame(pd.concat([*flat, flat[0], hole])[FLAT_CSV_SCHEMA.names].astype({"Gravity_x": float}), FLAT_CSV_SCHEMA)
    held = [session_rows(f"s{i}", ["walking", "running"][i % 2], seconds=21).assign(orientation_pitch=np.nan) for i in range(4)]
    out = merge_flat_exports(spark, export, store_frame(spark, held), str(tmp_path / "zips"), str(tmp_path / "dataset")).collect()
    got = {(r.origin, r.session_id): (r.label, r.status, r.segments) for r in out}
    want = {("export", f"e{i}"): (["walking", "running"][i % 2], "segmented", 3) for i in range(4)}
    want |= {("store", f.file_hash.iloc[0]): (f.label.iloc[0], "segmented", 3) for f in held}
    want |= {("export", "short"): ("sitting", "too_short_to_crop", 0), ("export", "unknown"): (None, "unlabelled", 0), ("export", "repeat"): ("sitting", "incomplete", 0)}
    assert len(out) == len(want) and got == want
    assert all((r.split is None) == (r.status != "segmented") for r in out) and {r.split for r in out} == {"train", "validate", "test", None}
    assert len(list((tmp_path / "zips").glob("*.zip"))) == 8
    written = spark.read.parquet(str(tmp_path / "dataset" / "partitions"))
    assert written.where("split in ('train', 'validate', 'test')").count() == 24
    assert spark.read.parquet(str(tmp_path / "dataset" / "scaler")).select(F.count_distinct("channel")).first()[0] == 12
