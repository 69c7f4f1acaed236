"""Bringing the measurement store and its import manifest back into agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actilake.functions.joins import stored
from actilake.plans import ingest as I
from actilake.schema import CHANNELS, MANIFEST_SCHEMA, STORE_SCHEMA, TAGS
from actilake.sources import fs

SAMPLE = ("file_hash", "time_ns", *TAGS, *CHANNELS)
LISTED = tuple(f.name for f in MANIFEST_SCHEMA)


def audit(samples: DataFrame, manifest: DataFrame) -> DataFrame:
    """Store against manifest: for every recording in either, its imports, batches, rows, samples, repeated_rows and status.

    The status is missing_samples without rows in the store, unlisted without one in the manifest, repeated if either
    has it more than once, and ok otherwise.
    """
    listed = manifest.groupBy("file_hash").agg(F.count("*").alias("imports"), F.count_distinct("ingest_batch").alias("batches"))
    held = samples.groupBy("file_hash", "time_ns").agg(F.count("*").alias("n")).groupBy("file_hash").agg(F.sum("n").alias("rows"), F.count("time_ns").alias("samples"))
    both = listed.withColumnRenamed("file_hash", "_key").join(held, F.col("_key").eqNullSafe(F.col("file_hash")), "full")
    imports, batches, rows, distinct = (F.coalesce(c, F.lit(0)).cast("long") for c in ("imports", "batches", "rows", "samples"))
    status = (F.when(F.col("rows").isNull(), "missing_samples").when(F.col("imports").isNull(), "unlisted")
              .when((imports > 1) | (rows > distinct), "repeated").otherwise("ok"))
    return both.select(F.coalesce("file_hash", "_key").alias("file_hash"), imports.alias("imports"), batches.alias("batches"), rows.alias("rows"),
                       distinct.alias("samples"), (rows - distinct).alias("repeated_rows"), status.alias("status"))


def _current(spark: SparkSession, target: str) -> str | None:
    """Folder of the newest repair whose tables were both written."""
    done = [name for name in fs.child_dirs(spark, target) if name.startswith("repair-") and fs.exists(spark, f"{target}/{name}/manifest/_SUCCESS")]
    return f"{target}/{max(done)}" if done else None


def read_repaired(spark: SparkSession, target: str) -> tuple[DataFrame, DataFrame] | None:
    """Samples and manifest of the last complete repair, if there is one."""
    folder = _current(spark, target)
    return folder and (spark.read.schema(STORE_SCHEMA).parquet(f"{folder}/samples"), spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest"))


def _restore(spark: SparkSession, files: DataFrame, missing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Samples and tags of the missing recordings that a valid archive still holds, one archive for each.

    Fingerprints come from the metadata alone, so only the archives of missing recordings are unpacked.
    """
    known = I.recording_fingerprints(I.filter_labelled(files).drop("label", "measurement_group"))
    wanted = stored(known.join(missing, "file_hash", "left_semi").select("path"))
    decoded = I.decode(spark, files.join(wanted, "path", "left_semi"))
    valid = stored(decoded.fingerprints().join(decoded.valid_paths(), "path", "left_semi").select("path", "modification_time", "file_hash", *TAGS))
    chosen = stored(I.pick_new(valid, []).select("path"))
    return decoded.samples(chosen).select(*SAMPLE), valid.join(chosen, "path", "left_semi")


def repair_store(spark: SparkSession, samples: DataFrame, manifest: DataFrame, files: DataFrame, target: str) -> DataFrame:
    """Write a store with every sample once and a manifest with every recording once, and say what was done for each recording.

    Recordings that are listed without samples are imported again from their archive in `files`; those without one are lost and
    leave the manifest, so that a later delivery is imported. Recordings with samples that are not listed are added to it.

    Returned are file_hash, finding (the status before the repair), source ('store', 'archive' or null if lost), samples,
    removed_rows and removed_imports. Each repair writes a new folder `repair-<n>` below `target` and counts only when both of its tables
    are complete; the inputs and earlier repairs stay as they are. So an interrupted repair loses nothing. `read_repaired` gives the result.
    """
    before = stored(audit(samples, manifest))
    missing = before.where("status = 'missing_samples' and file_hash is not null").select("file_hash")
    restored, tags = _restore(spark, files, missing)
    number = 1 + max((int(n.split("-")[1]) for n in fs.child_dirs(spark, target) if n.startswith("repair-")), default=0)
    folder = f"{target}/repair-{number:06d}"
    store = samples.select(*SAMPLE).dropDuplicates(["file_hash", "time_ns"])
    store.unionByName(restored).write.parquet(f"{folder}/samples")
    now = spark.read.schema(STORE_SCHEMA).parquet(f"{folder}/samples")
    held = stored(now.groupBy("file_hash").agg(F.count("time_ns").alias("held"), F.min_by(F.struct(*TAGS), "time_ns").alias("tags")))

    # The first import of a recording stays listed; a restored one gets its archive and a new import.
    batch = I.next_batch_id([manifest])
    first = manifest.groupBy("file_hash").agg(F.min_by(F.struct(*LISTED), F.struct(F.coalesce("ingest_batch", F.lit(2**62)), "imported_at", "source_path")).alias("old"))
    sources = tags.select(F.col("file_hash").alias("_restored"), F.col("path"))
    old = first.withColumnRenamed("file_hash", "_listed")
    rows = held.join(old, F.col("file_hash").eqNullSafe(F.col("_listed")), "left").join(sources, F.col("file_hash") == F.col("_restored"), "left")
    again = F.col("path").isNotNull() | F.col("old").isNull()
    values = {"file_hash": F.col("file_hash"), "source_path": F.when(again, F.col("path")).otherwise(F.col("old.source_path")),
              **{t: F.when(again, F.col("tags")[t]).otherwise(F.col("old")[t]) for t in TAGS},
              "ingest_batch": F.when(again, F.lit(batch).cast("long")).otherwise(F.col("old.ingest_batch")),
              "imported_at": F.when(again, F.current_timestamp()).otherwise(F.col("old.imported_at"))}
    rows.select(*(values[name].alias(name) for name in LISTED)).write.parquet(f"{folder}/manifest")

    after = held.select(F.col("file_hash").alias("_key"), "held")
    out = before.join(after, F.col("file_hash").eqNullSafe(F.col("_key")), "left")
    kept = F.when(F.col("held").isNull(), 0).otherwise(1)
    return out.select("file_hash", F.col("status").alias("finding"),
                      F.when(F.col("held").isNotNull(), F.when(F.col("status") == "missing_samples", "archive").otherwise("store")).alias("source"),
                      F.coalesce("held", F.lit(0)).cast("long").alias("samples"), F.col("repeated_rows").alias("removed_rows"),
                      F.greatest(F.col("imports") - kept, F.lit(0)).cast("long").alias("removed_imports"))
