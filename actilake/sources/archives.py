"""Recording archives as a binary file source returns them: (path, modification_time,
length, content).

The only Python step is `archive_rows`, which opens each ZIP in the task that holds it and
emits its members as long rows. Validation, alignment, fingerprints and de-duplication are
Spark aggregations over those rows (see `actilake.plans.ingest`).
"""

from __future__ import annotations

import hashlib
import io
import zipfile
import zlib
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actilake.schema import AXIS_COLUMNS, SENSORS
from actilake.session import small_batches

METADATA_MEMBER = "Metadata"
MEMBERS = SENSORS + (METADATA_MEMBER,)

ARCHIVE_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("row_index", T.IntegerType()),
        T.StructField("time_ns", T.LongType()),
    ]
    + [T.StructField(a, T.DoubleType()) for a in AXIS_COLUMNS]
    + [
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("rows", T.IntegerType()),
        T.StructField("times_digest", T.StringType()),
        T.StructField("meta", T.MapType(T.StringType(), T.StringType())),
        T.StructField("error", T.StringType()),
    ]
)


def scan_recordings(spark: SparkSession, folder: str, stream: bool = False, max_files: int | None = None) -> DataFrame:
    """Every `*.zip` at any depth of a drop folder: path, modification_time, length, content. As a stream, the
    files that land later follow, at most `max_files` in one micro-batch."""
    reader = (spark.readStream if stream else spark.read).format("binaryFile")
    reader = (reader.schema("path string, modificationTime timestamp, length bigint, content binary")
              .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.zip"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(folder).withColumnRenamed("modificationTime", "modification_time")


def zip_listing(files: DataFrame) -> DataFrame:
    """Files whose path ends in `.zip` (case-sensitive); content is not inspected."""
    return files.where(F.col("path").endswith(".zip")).select("path", "modification_time", "length")


def _empty_row(path: str) -> dict:
    row = {c.name: None for c in ARCHIVE_ROWS_SCHEMA}
    row["path"] = path
    return row


def _parse_csv(raw: bytes) -> pd.DataFrame:
    text = raw.decode("utf-8", errors="replace")
    if not text.strip():
        return pd.DataFrame()
    return pd.read_csv(io.StringIO(text), dtype=str, keep_default_na=False)


def _parsed(kind: type, text: str) -> float | int | None:
    """The number exactly as written; null for anything else, such as a blank or a fractional time."""
    try:
        number = kind(text)
    except ValueError:
        return None
    return number if kind is float or abs(number) < 2**63 else None


def _times_digest(times: pd.Series) -> str | None:
    """SHA-256 of a sensor's times in row order; null when any of them is missing."""
    if times.isna().any():
        return None
    return hashlib.sha256(times.to_numpy("int64").tobytes()).hexdigest()


def decode_archive(path: str, content: bytes, members: tuple = MEMBERS, samples: bool = True) -> list[pd.DataFrame]:
    """Long rows of one archive: a summary row per member (row_index -1: header, data row count, for
    a sensor the digest of its times and for Metadata.csv its first value row) and, with `samples`,
    one row per sensor data row. Only the named members are unpacked."""
    frames = []
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        names = {n.rsplit("/", 1)[-1]: n for n in archive.namelist()}
    except (zipfile.BadZipFile, OSError, ValueError):
        row = _empty_row(path)
        row["error"] = "not_zip"
        return [pd.DataFrame([row])]
    for member in members:
        name = names.get(f"{member}.csv")
        if name is None:
            continue
        summary = _empty_row(path)
        summary.update(member=member, row_index=-1)
        try:
            table = _parse_csv(archive.read(name))
        except (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError, ValueError, pd.errors.ParserError):
            summary["error"] = "unreadable_member"
            frames.append(pd.DataFrame([summary]))
            continue
        summary.update(header=[str(c) for c in table.columns], rows=int(len(table)))
        if member == METADATA_MEMBER:
            if len(table):
                summary["meta"] = {str(k): str(v) for k, v in table.iloc[0].items()}
            frames.append(pd.DataFrame([summary]))
            continue
        times = [_parsed(int, v) for v in table["time"]] if "time" in table.columns else [None] * len(table)
        times = pd.Series(times, dtype="Int64")
        summary["times_digest"] = _times_digest(times)
        frames.append(pd.DataFrame([summary]))
        if not samples or not len(table):
            continue
        body = pd.DataFrame({"path": path, "member": member,
                             "row_index": np.arange(len(table), dtype=np.int32), "time_ns": times})
        for axis in AXIS_COLUMNS:
            body[axis] = [_parsed(float, v) for v in table[axis]] if axis in table.columns else np.nan
        frames.append(body)
    return frames


def archive_rows(files: DataFrame, members: tuple = MEMBERS, samples: bool = True) -> DataFrame:
    """Decode every archive of a (path, content) table into long member rows.

    A ZIP cannot be split, so each archive is decoded whole by the task that holds its row;
    Arrow batches hand archives to Python a batch at a time, and axis values absent from a
    member stay null. A file that is not a readable ZIP gives one row with error 'not_zip'.
    Jobs that need only some members, or no sensor data rows, say so and skip that parsing.
    """
    columns = [c.name for c in ARCHIVE_ROWS_SCHEMA]
    small_batches(files.sparkSession)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for frame in decode_archive(path, bytes(content) if content is not None else b"", members, samples):
                    out = frame.reindex(columns=columns)
                    for axis in AXIS_COLUMNS:
                        out[axis] = out[axis].astype("float64")
                    for col in ("member", "header", "times_digest", "meta", "error"):
                        values = out[col].astype(object)
                        out[col] = values.where(values.notna(), None)
                    yield out

    return files.select("path", "content").mapInPandas(decode, ARCHIVE_ROWS_SCHEMA)


def archive_metadata(files: DataFrame) -> DataFrame:
    """The five metadata attributes of every archive that has them; sensor members stay packed."""
    return metadata_rows(archive_rows(files, members=(METADATA_MEMBER,)))


def sensor_rows(decoded: DataFrame) -> DataFrame:
    """Data rows of the sensor members, plus one error row per unreadable file."""
    data = decoded.where(F.col("member").isin(*SENSORS) & (F.col("row_index") >= 0))
    errors = decoded.where(F.col("error") == "not_zip")
    return data.unionByName(errors).select(
        "path", F.col("member").alias("sensor"), "row_index", "time_ns", *AXIS_COLUMNS, "error")


def metadata_rows(decoded: DataFrame) -> DataFrame:
    """One row per archive with a Metadata.csv value row: path and the five attributes as text."""
    meta = decoded.where((F.col("member") == METADATA_MEMBER) & F.col("meta").isNotNull())
    fields = {"device_name": "device name", "platform": "platform", "app_version": "appVersion",
              "recording_time": "recording time", "device_id": "device id"}
    return meta.select("path", *[F.col("meta").getItem(src).alias(dst) for dst, src in fields.items()])
