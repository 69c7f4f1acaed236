"""Jobs over the drop folder of recording archives and the store manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actilake.functions.timeutil import utc_timestamp
from actilake.functions import paths as P
from actilake.plans import ingest as I
from actilake.plans.overlaps import COLUMNS
from actilake.plans.overlaps import overlapping_recordings as overlaps_of
from actilake.plans.repair import repair_store as repair
from actilake.schema import CHANNELS, TAGS
from actilake.session import work_dir
from actilake.sources import archives as A
from actilake.tables import read_table

# Labels and groups from paths, stated in SQL (DuckDB) for testing.
_LABEL_CASE = "CASE " + " ".join(
    f"WHEN contains(lower(path), '{w}') THEN '{l}'" for w, l in P.PATH_KEYWORDS) + " ELSE NULL END"
PATH_LABELS_SQL = f"SELECT path, {_LABEL_CASE} AS label FROM recording_files"
PATH_GROUPS_SQL = """
SELECT path, CASE regexp_extract(path, '([^/]*)/[^/]*$', 1)
  WHEN '1' THEN 'GRUPPE1' WHEN '2' THEN 'GRUPPE2' WHEN '3' THEN 'GRUPPE3' ELSE 'NO_GROUP' END AS measurement_group
FROM recording_files
"""
LABELLED_FILES_SQL = f"""
SELECT path, label, modification_time, length FROM (
  SELECT *, {_LABEL_CASE} AS label FROM recording_files) q WHERE label IS NOT NULL
"""
ZIP_LISTING_SQL = "SELECT path, modification_time, length FROM recording_files WHERE suffix(path, '.zip')"


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "recording_files")


def scan_recordings(spark: SparkSession, root: str) -> DataFrame:
    """Every file of the drop folder named *.zip, with size and landing time."""
    return A.zip_listing(_files(spark, root))


def decode_recordings(spark: SparkSession, root: str) -> DataFrame:
    """Long sensor rows of every archive; unreadable files give one error row."""
    return A.sensor_rows(A.archive_rows(_files(spark, root)))


def recording_metadata(spark: SparkSession, root: str) -> DataFrame:
    """The five metadata attributes of every archive that has them, as written."""
    return A.archive_metadata(_files(spark, root))


def label_from_path(spark: SparkSession, root: str) -> DataFrame:
    """Activity label of every file from keywords in its path."""
    return _files(spark, root).select("path", P.label_from_path(F.col("path")).alias("label"))


def group_from_path(spark: SparkSession, root: str) -> DataFrame:
    """Measurement group of every file from its parent folder."""
    return _files(spark, root).select("path", P.group_from_path(F.col("path")).alias("measurement_group"))


def filter_labelled(spark: SparkSession, root: str) -> DataFrame:
    """Files whose path yields a label; content is not read."""
    return I.filter_labelled(_files(spark, root)).select("path", "label", "modification_time", "length")


def recording_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """Content-independent fingerprint of every readable archive with metadata."""
    return I.recording_fingerprints(_files(spark, root)).select("path", "file_hash")


def align_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Wide raw samples of archives whose four sensors share exactly the same times."""
    return I.align_sensors(spark, _files(spark, root))


def normalize_platform(spark: SparkSession, root: str) -> DataFrame:
    """Aligned samples of valid labelled archives with Android signs corrected."""
    d = I.decode(spark, I.filter_labelled(_files(spark, root)).drop("label", "measurement_group"))
    return d.samples(correct_signs=True).select("path", "time_ns", *CHANNELS)


def quarantine_archives(spark: SparkSession, root: str) -> DataFrame:
    """Labelled archives that cannot be imported, with the first reason."""
    return I.quarantine_archives(_files(spark, root))


def validate_recordings(spark: SparkSession, root: str) -> DataFrame:
    """Every labelled archive of the drop folder with its first failing check (null when valid)."""
    return I.validate_recordings(_files(spark, root))


def archive_member_profile(spark: SparkSession, root: str) -> DataFrame:
    """Members, header columns and data rows of every labelled archive, beside its
    quarantine reason."""
    return I.archive_member_profile(_files(spark, root))


def load_recordings(spark: SparkSession, root: str) -> DataFrame:
    """Every labelled valid archive as wide corrected samples, without the store."""
    out = I.load_recordings(spark, _files(spark, root))
    return out.select("path", "file_hash", "time_ns", *TAGS, *CHANNELS)


def skip_imported(spark: SparkSession, root: str) -> DataFrame:
    """New fingerprints not yet in the manifest, one archive each."""
    return I.skip_imported(_files(spark, root), read_table(spark, root, "imported_recordings"))


def ingest_archives(spark: SparkSession, root: str) -> DataFrame:
    """Import the drop folder into a fresh store beside the existing manifest; returns the
    samples appended."""
    store = work_dir(spark, "store")
    result = I.ingest(spark, _files(spark, root), store, [read_table(spark, root, "imported_recordings")])
    return result.samples


def late_arrivals(spark: SparkSession, root: str, threshold_hours: float = 24.0) -> DataFrame:
    """Archives that landed more than a day after their recording time."""
    files = _files(spark, root)
    meta = A.archive_metadata(files)
    rows = (files.select("path", "modification_time").join(meta, "path")
            .select("path", utc_timestamp(F.col("recording_time"), "yyyy-MM-dd_HH-mm-ss").alias("recorded"),
                    "modification_time"))
    lag = (F.unix_micros("modification_time") - F.unix_micros("recorded")) / F.lit(3.6e9)
    return (rows.where(F.col("recorded").isNotNull())
            .withColumn("lag_hours", lag)
            .where(F.col("lag_hours") > F.lit(threshold_hours)))


def overlapping_recordings(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of stored sessions and drop-folder archives that hold the same minutes of the same phone."""
    sessions = read_table(spark, root, "sensor_samples").withColumn("recording", F.col("file_hash"))
    archives = I.load_recordings(spark, _files(spark, root)).withColumn("recording", F.col("path"))
    return overlaps_of(sessions.select(*COLUMNS).unionByName(archives.select(*COLUMNS)))


def repair_store(spark: SparkSession, root: str) -> DataFrame:
    """What a repair does for each recording of the store and its manifest; the repaired tables go to a new folder."""
    samples, manifest = (read_table(spark, root, name) for name in ("sensor_samples", "imported_recordings"))
    return repair(spark, samples, manifest, _files(spark, root), work_dir(spark, "repaired"))
