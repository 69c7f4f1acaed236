"""Drop folder of recording archives to the de-duplicated measurement store.

Plan: label and group from the path (unlabelled files are skipped before any decoding);
decode each archive into long member rows in the task holding it; validate every archive
from its member summaries, the first failing check giving its quarantine reason; align the
four sensors by one group-by on (path, time); fingerprint from metadata; skip fingerprints
already in the manifest and keep one archive per new fingerprint; correct Android signs;
append the samples as the batch's own store partition, then the manifest rows.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actilake.functions import paths as P
from actilake.functions.joins import stored
from pyspark.sql import types as T

from actilake.schema import ANDROID_FLIPPED, CHANNELS, MANIFEST_SCHEMA, SENSOR_AXES, SENSORS, STORE_SCHEMA, TAGS
from actilake.sources import archives as A

REASONS = ("not_zip", "missing_metadata", "missing_sensor", "row_count_mismatch",
           "missing_column", "empty", "time_mismatch")


def with_path_tags(files: DataFrame) -> DataFrame:
    """Add label and measurement_group derived from the path."""
    return files.withColumns({"label": P.label_from_path(F.col("path")),
                              "measurement_group": P.group_from_path(F.col("path"))})


def filter_labelled(files: DataFrame) -> DataFrame:
    """Files whose path yields a label; content is never read."""
    return with_path_tags(files).where(F.col("label").isNotNull())


def member_checks(decoded: DataFrame) -> DataFrame:
    """Per archive, from the member summary rows: readable, metadata present, sensors present,
    equal row counts, required columns present, any data rows, equal times at every row."""
    summary = decoded.where((F.col("row_index") == -1) | F.col("error").isNotNull())
    required_ok = None
    for sensor, axes in SENSOR_AXES.items():
        need = F.array(*[F.lit(c) for c in ("time",) + axes])
        cond = F.when(F.col("member") == sensor, F.size(F.array_except(need, F.coalesce(
            F.col("header"), F.array().cast("array<string>")))) == 0)
        required_ok = cond if required_ok is None else required_ok.when(F.col("member") == sensor, F.size(
            F.array_except(need, F.coalesce(F.col("header"), F.array().cast("array<string>")))) == 0)
    is_sensor = F.col("member").isin(*SENSORS)
    return summary.groupBy("path").agg(
        F.bool_or(F.col("error") == "not_zip").alias("not_zip"),
        F.bool_or((F.col("member") == A.METADATA_MEMBER) & F.col("meta").isNotNull()).alias("has_metadata"),
        F.count_distinct(F.when(is_sensor, F.col("member"))).alias("sensors"),
        F.min(F.when(is_sensor, F.col("rows"))).alias("min_rows"),
        F.max(F.when(is_sensor, F.col("rows"))).alias("max_rows"),
        F.bool_and(F.when(is_sensor, required_ok)).alias("columns_ok"),
        ((F.count(F.when(is_sensor, F.col("times_digest"))) == len(SENSORS))
         & (F.count_distinct(F.when(is_sensor, F.col("times_digest"))) == 1)).alias("times_ok"),
    )


def aligned_rows(decoded: DataFrame) -> DataFrame:
    """One row per (path, time) with the 16 channels; `_complete` tells whether every sensor has
    that time. Where a sensor repeats a time, its last row counts, as a later write to the store
    replaces an earlier one."""
    data = decoded.where(F.col("member").isin(*SENSORS) & F.col("time_ns").isNotNull())
    aggs, complete = [], F.lit(True)
    for sensor, axes in SENSOR_AXES.items():
        position = F.when(F.col("member") == sensor, F.col("row_index"))
        complete = complete & (F.count(position) > 0)
        aggs += [F.max_by(axis, position).alias(f"{sensor.lower()}_{axis}") for axis in axes]
    return data.groupBy("path", "time_ns").agg(*aggs, complete.alias("_complete"))


def archive_status(files: DataFrame, decoded: DataFrame) -> DataFrame:
    """First failing check per archive (null reason when it can be imported)."""
    reason = (F.when(F.col("not_zip"), "not_zip")
              .when(~F.coalesce(F.col("has_metadata"), F.lit(False)), "missing_metadata")
              .when(F.col("sensors") < len(SENSORS), "missing_sensor")
              .when(F.col("min_rows") != F.col("max_rows"), "row_count_mismatch")
              .when(~F.coalesce(F.col("columns_ok"), F.lit(False)), "missing_column")
              .when(F.col("max_rows") == 0, "empty")
              .when(~F.col("times_ok"), "time_mismatch"))
    return files.select("path", "label").join(
        member_checks(decoded).select("path", reason.alias("reason")), "path", "left")


def align_sensors(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Raw wide samples (path, time_ns, channels) of the archives whose four sensors have equally
    many rows and the same set of times, labelled or not."""
    d = decode(spark, files)
    readable = member_checks(d.decoded).where(
        ~F.coalesce("not_zip", F.lit(False)) & (F.col("sensors") == len(SENSORS))
        & F.coalesce("columns_ok", F.lit(False)) & (F.col("min_rows") == F.col("max_rows")))
    same_times = d.aligned.groupBy("path").agg(F.bool_and("_complete").alias("same")).where("same")
    ok = readable.join(same_times, "path", "left_semi").select("path")
    return d.aligned.join(stored(ok), "path", "left_semi").select("path", "time_ns", *CHANNELS)


def nan_to_null(col: str):
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(F.col(col)).alias(col)


def fingerprints(tagged: DataFrame, metadata: DataFrame) -> DataFrame:
    """path, landing time, tags and file_hash of every archive with metadata."""
    m = tagged.select("path", "modification_time", "label", "measurement_group").join(metadata, "path")
    fp = P.fingerprint(F.col("label"), F.col("device_name"), F.col("platform"), F.col("app_version"),
                       F.col("recording_time"), F.col("device_id"), F.col("measurement_group"))
    return m.withColumn("file_hash", fp)


def recording_fingerprints(files: DataFrame) -> DataFrame:
    """Fingerprints from the metadata member alone; no sensor data is unpacked."""
    return fingerprints(with_path_tags(files), A.archive_metadata(files))


@dataclass
class Decoded:
    """An archive batch decoded once and reused by every check and output."""

    files: DataFrame       # path, modification_time, length, label, measurement_group
    decoded: DataFrame     # long member rows (checkpointed)
    aligned: DataFrame     # per (path, time) channels
    status: DataFrame      # path, label, reason
    metadata: DataFrame    # path and the five metadata attributes

    def valid_paths(self) -> DataFrame:
        return self.status.where(F.col("reason").isNull()).select("path")

    def rejects(self) -> DataFrame:
        return self.status.where(F.col("reason").isNotNull())

    def fingerprints(self) -> DataFrame:
        """path, tags and file_hash of every archive with metadata."""
        return fingerprints(self.files, self.metadata)

    def samples(self, paths: DataFrame | None = None, correct_signs: bool = True) -> DataFrame:
        """Wide samples (path, file_hash, time_ns, tags, channels) of valid archives."""
        keep = stored(self.valid_paths() if paths is None else paths)
        tags = stored(self.fingerprints().join(keep, "path", "left_semi")
                          .select("path", "file_hash", *TAGS))
        rows = self.aligned.join(tags, "path").select(
            "path", "file_hash", "time_ns", *TAGS, *[nan_to_null(c) for c in CHANNELS])
        if correct_signs:
            rows = normalize_platform(rows)
        return rows


def decode(spark: SparkSession, files: DataFrame) -> Decoded:
    """Decode the archives of `files` once (checkpointed, so the checks and the outputs do
    not unzip them again and a lost executor does not recompute the whole batch)."""
    from actilake.session import checkpoint_root
    checkpoint_root(spark)
    tagged = with_path_tags(files)
    decoded = A.archive_rows(tagged).checkpoint(eager=True)
    return Decoded(tagged.drop("content"), decoded, aligned_rows(decoded), archive_status(tagged, decoded),
                   A.metadata_rows(decoded))


def normalize_platform(rows: DataFrame, platform_col: str = "platform") -> DataFrame:
    """Negate accelerometer, gravity, yaw and pitch of Android recordings (self-inverse)."""
    android = P.is_android(F.col(platform_col))
    return rows.withColumns({c: F.when(android, -F.col(c)).otherwise(F.col(c)) for c in ANDROID_FLIPPED})


def validate_recordings(files: DataFrame) -> DataFrame:
    """Every labelled archive with the first check it fails, in the import's order of checks;
    reason is null for an archive that can be imported. Only member summaries leave the decoder."""
    labelled = filter_labelled(files)
    return archive_status(labelled, A.archive_rows(labelled, samples=False)).select("path", "label", "reason")


def quarantine_archives(files: DataFrame) -> DataFrame:
    """Labelled archives that cannot be imported, with the first failing check."""
    return validate_recordings(files).where(F.col("reason").isNotNull())


def archive_member_profile(files: DataFrame) -> DataFrame:
    """Per labelled archive and member: header columns and data row count, with the archive's
    quarantine reason (null when it can be imported); an unreadable file gives its error.
    These are the raw facts behind each reason."""
    members = A.archive_rows(filter_labelled(files), samples=False).select("path", "member", "header", "rows", "error")
    return members.join(validate_recordings(files), "path").select(
        "path", "label", "member", "header", "rows", "error", "reason")


def load_recordings(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Every labelled valid archive decoded to wide corrected samples, with its path."""
    d = decode(spark, filter_labelled(files).drop("label", "measurement_group"))
    return d.samples()


def pick_new(candidates: DataFrame, manifests: list[DataFrame]) -> DataFrame:
    """One archive per fingerprint not in any manifest: earliest landing, then smallest path."""
    fresh = candidates
    for manifest in manifests:
        fresh = fresh.join(manifest.select("file_hash").distinct(), "file_hash", "left_anti")
    best = fresh.groupBy("file_hash").agg(F.min(F.struct("modification_time", "path")).alias("_b"))
    return best.select("file_hash", F.col("_b.path").alias("path"), F.col("_b.modification_time").alias("modification_time"))


def skip_imported(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """New labelled archives with metadata whose fingerprint the manifest lacks, one each."""
    return pick_new(recording_fingerprints(filter_labelled(files)), [manifest]).select("file_hash", "path")


@dataclass
class IngestResult:
    samples: DataFrame        # the rows this batch appended to the store
    manifest: DataFrame       # the manifest rows this batch appended
    rejects: DataFrame        # quarantined archives with their reason
    batch: int


SAMPLES_SCHEMA = T.StructType(list(STORE_SCHEMA.fields) + [T.StructField("ingest_batch", T.LongType())])
QUARANTINE_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("label", T.StringType()),
                                  T.StructField("reason", T.StringType()), T.StructField("ingest_batch", T.LongType())])


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a store folder with its known schema (a batch that wrote no rows is just empty)."""
    return spark.read.schema(schema).parquet(path)


def store_paths(store_dir: str) -> dict[str, str]:
    return {name: os.path.join(store_dir, name) for name in ("samples", "manifest", "quarantine")}


def read_manifest(spark: SparkSession, store_dir: str) -> DataFrame | None:
    from actilake.sources.fs import exists
    path = store_paths(store_dir)["manifest"]
    return _read(spark, path, MANIFEST_SCHEMA) if exists(spark, path) else None


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Store samples of the batches the manifest lists (a batch whose manifest write did not
    commit is invisible)."""
    paths = store_paths(store_dir)
    manifest = read_manifest(spark, store_dir)
    samples = _read(spark, paths["samples"], SAMPLES_SCHEMA)
    if manifest is None:
        return samples.limit(0)
    listed = manifest.select("ingest_batch").distinct()
    return samples.join(stored(listed), "ingest_batch", "left_semi")


def ingest(spark: SparkSession, files: DataFrame, store_dir: str,
           prior_manifests: list[DataFrame] | None = None, batch: int | None = None) -> IngestResult:
    """Import labelled, valid, not yet stored archives of `files` into the store at `store_dir`.

    The batch's samples are written as partition ingest_batch=<batch>, replacing only that
    partition, so a retried batch rewrites its own rows; the manifest rows are written last.
    Re-running over the same files adds nothing, since their fingerprints are then listed.
    """
    paths = store_paths(store_dir)
    own = read_manifest(spark, store_dir)
    manifests = list(prior_manifests or [])
    if own is not None:
        manifests.append(own if batch is None else own.where(F.col("ingest_batch") != batch))
    if batch is None:
        batch = next_batch_id(manifests)
    d = decode(spark, filter_labelled(files).drop("label", "measurement_group"))
    valid = d.fingerprints().join(d.valid_paths(), "path", "left_semi")
    chosen = stored(pick_new(valid, manifests))
    samples = d.samples(chosen.select("path"))
    rows = samples.drop("path").withColumn("ingest_batch", F.lit(batch).cast("long"))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("ingest_batch").parquet(paths["samples"]))
    rejects = d.rejects().withColumn("ingest_batch", F.lit(batch).cast("long"))
    (rejects.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("ingest_batch").parquet(paths["quarantine"]))
    manifest = (d.fingerprints().join(chosen.select("path"), "path", "left_semi")
                .select("file_hash", F.col("path").alias("source_path"), *TAGS,
                        F.current_timestamp().alias("imported_at"),
                        F.lit(batch).cast("long").alias("ingest_batch")))
    (manifest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("ingest_batch").parquet(paths["manifest"]))
    written = _read(spark, paths["samples"], SAMPLES_SCHEMA).where(F.col("ingest_batch") == batch)
    out = written.select("file_hash", "time_ns", *TAGS, *CHANNELS)
    return IngestResult(out, _read(spark, paths["manifest"], MANIFEST_SCHEMA).where(F.col("ingest_batch") == batch),
                        _read(spark, paths["quarantine"], QUARANTINE_SCHEMA).where(F.col("ingest_batch") == batch),
                        batch)


def next_batch_id(manifests: list[DataFrame]) -> int:
    """One more than the largest batch id of the given manifests (1 when there is none)."""
    best = 0
    for m in manifests:
        v = m.agg(F.max("ingest_batch")).first()[0]
        if v is not None:
            best = max(best, int(v))
    return best + 1
