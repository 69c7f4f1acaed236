"""Many-recording flat CSV exports: one row per sample with a recording id column.

`convert_flat_export` turns such an export into per-recording sensor rows with the
standard channel names and derived metadata; `export_recordings` writes one ZIP archive of
five CSVs per recording.
"""

from __future__ import annotations

import io
import zipfile

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actilake.functions.joins import stored
from actilake.functions.timeutil import utc_text, utc_timestamp
from actilake.sources.archives import archive_rows, scan_recordings
from actilake.sources.binary_files import write_files

# Export column -> channel name (orientation z, y, x carry yaw, qx and qz).
FLAT_COLUMNS: dict[str, str] = {
    "Accelerometer_z": "accelerometer_z", "Accelerometer_y": "accelerometer_y", "Accelerometer_x": "accelerometer_x",
    "Gyroscope_z": "gyroscope_z", "Gyroscope_y": "gyroscope_y", "Gyroscope_x": "gyroscope_x",
    "Gravity_z": "gravity_z", "Gravity_y": "gravity_y", "Gravity_x": "gravity_x",
    "Orientation_z": "orientation_yaw", "Orientation_y": "orientation_qx", "Orientation_x": "orientation_qz",
}

FLAT_CSV_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("filename", "timestamp", "activity", "person")]
    + [T.StructField(c, T.DoubleType()) for c in FLAT_COLUMNS])

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def read_flat_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read exports with an explicit schema (no inference pass over the files)."""
    return spark.read.schema(FLAT_CSV_SCHEMA).option("header", "true").csv(path)


def convert_flat_export(flat: DataFrame) -> DataFrame:
    """Distinct (filename, time) rows with a parseable timestamp after the epoch, channels
    renamed, activity trimmed, and per file the first time as recording_time."""
    ts = utc_timestamp(F.col("timestamp"), TIMESTAMP_FORMAT)
    rows = (flat.withColumn("_ts", ts)
            .where(F.col("_ts").isNotNull() & (F.unix_micros("_ts") > 0))
            .withColumn("time_ns", F.unix_micros("_ts") * F.lit(1000))
            .dropDuplicates(["filename", "time_ns"]))
    firsts = stored(rows.groupBy("filename").agg(
        utc_text(F.min("_ts"), "yyyy-MM-dd_HH-mm-ss").alias("recording_time")))
    return rows.join(firsts, "filename").select(
        "filename", "time_ns", F.trim("activity").alias("activity"), "person", "recording_time",
        *[F.col(src).alias(dst) for src, dst in FLAT_COLUMNS.items()])


ARCHIVE_SCHEMA = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("rows", T.IntegerType()),
    T.StructField("content", T.BinaryType()),
])

# Sensor CSV members written per recording, with the channels each carries.
EXPORT_MEMBERS: dict[str, tuple[tuple[str, str], ...]] = {
    "Accelerometer": (("z", "accelerometer_z"), ("y", "accelerometer_y"), ("x", "accelerometer_x")),
    "Gyroscope": (("z", "gyroscope_z"), ("y", "gyroscope_y"), ("x", "gyroscope_x")),
    "Gravity": (("z", "gravity_z"), ("y", "gravity_y"), ("x", "gravity_x")),
    "Orientation": (("yaw", "orientation_yaw"), ("qx", "orientation_qx"), ("qz", "orientation_qz")),
}


def _archive(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("time_ns")
    t = pdf["time_ns"].to_numpy(dtype=np.int64)
    elapsed = (t - t[0]) / 1e9
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for member, cols in EXPORT_MEMBERS.items():
            table = pd.DataFrame({"time": t, "seconds_elapsed": elapsed})
            for name, src in cols:
                table[name] = pdf[src].to_numpy()
            zf.writestr(f"{member}.csv", table.to_csv(index=False))
        meta = pd.DataFrame([{"device name": pdf["person"].iloc[0], "recording time": pdf["recording_time"].iloc[0],
                              "platform": "", "appVersion": "", "device id": ""}])
        zf.writestr("Metadata.csv", meta.to_csv(index=False))
    data = buf.getvalue()
    return pd.DataFrame([{"filename": pdf["filename"].iloc[0], "rows": len(pdf), "content": data}])


def archive_names(converted: DataFrame) -> DataFrame:
    """filename and archive_name, `<Activity>-<recording time>.zip`, of every recording. Recordings of equal activity and
    second get a mark from their own id as well, so that none replaces another."""
    per = converted.groupBy("filename").agg(F.min_by("activity", "time_ns").alias("activity"), F.min("recording_time").alias("recording_time"))
    word = F.initcap(F.regexp_replace(F.trim("activity"), r"[^\p{L}\p{N}_-]+", "_"))
    named = per.select("filename", F.concat_ws("-", word, "recording_time").alias("_name"))
    shared = F.count("*").over(Window.partitionBy("_name")) > 1
    return named.select("filename", F.concat("_name", F.when(shared, F.concat(F.lit("-"), F.substring(F.sha2("filename", 256), 1, 16))).otherwise(""),
                                             F.lit(".zip")).alias("archive_name"))


def export_recordings(converted: DataFrame, folder: str) -> DataFrame:
    """Write one ZIP archive per recording into the folder: four sensor CSVs (orientation carries yaw, qx, qz only) and
    Metadata.csv. Returns filename, archive_name and rows of every recording, with the path and length of its file.

    A recording is packed by one task, as a ZIP file is one stream. Exporting again replaces the files.
    """
    names = stored(archive_names(converted))
    archives = converted.groupBy("filename").applyInPandas(_archive, ARCHIVE_SCHEMA).join(names, "filename")
    archives = stored(archives)
    write_files(archives.select(F.col("archive_name").alias("name"), "content"), folder)
    files = (scan_recordings(converted.sparkSession, folder).drop("content")
             .withColumn("archive_name", F.url_decode(F.regexp_replace(F.element_at(F.split("path", "/"), -1), r"\+", "%2B"))))
    return archives.join(files, "archive_name").select("filename", "archive_name", "rows", "path", "length")


def read_exported(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Samples (path, time_ns and the twelve channels) of exported archives, exactly as they were written."""
    rows = archive_rows(files, members=tuple(EXPORT_MEMBERS)).where("row_index >= 0")
    values = [F.max(F.when(F.col("member") == member, F.col(axis))).alias(channel) for member, axes in EXPORT_MEMBERS.items() for axis, channel in axes]
    return rows.groupBy("path", "time_ns").agg(*values)
