"""Jobs over many-recording flat CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actilake.config import DEFAULT_STOP, PrepConfig
from actilake.functions.paths import label_from_text
from actilake.plans.merge import merge_flat_exports as merge
from actilake.plans.prepare import prepare
from actilake.schema import FLAT_CHANNELS
from actilake.sources import flat_export as FE
from actilake.session import work_dir
from actilake.tables import read_table


def _flat(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flat_exports")


def convert_flat_export(spark: SparkSession, root: str) -> DataFrame:
    """Per-recording sensor rows with standard names and derived metadata."""
    return FE.convert_flat_export(_flat(spark, root))


def export_recordings(spark: SparkSession, root: str) -> DataFrame:
    """One ZIP archive of five CSVs per recording of the export, written to a new folder; lists the files."""
    return FE.export_recordings(FE.convert_flat_export(_flat(spark, root)), f"{work_dir(spark, 'archives')}/recordings")


def flat_export_segments(spark: SparkSession, root: str, stop=DEFAULT_STOP) -> DataFrame:
    """Labelled, smoothed 5 s segments of the twelve exported channels, straight from the export, up to `stop`."""
    rows = FE.convert_flat_export(_flat(spark, root))
    labelled = rows.withColumn("label", label_from_text(F.trim(F.col("activity")))).where(F.col("label").isNotNull())
    p = prepare(labelled.select("filename", "time_ns", "label", *FLAT_CHANNELS), PrepConfig(),
                key="filename", channels=FLAT_CHANNELS, stop=stop)
    return p.segments


def merge_flat_exports(spark: SparkSession, root: str) -> DataFrame:
    """Recordings of the export and of the store, with their place in the dataset built from both on twelve channels."""
    out = work_dir(spark, "merged")
    return merge(spark, _flat(spark, root), read_table(spark, root, "sensor_samples"), f"{out}/archives", f"{out}/dataset")
