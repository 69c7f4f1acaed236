"""One training set from the recordings of a flat export and those of the store, on the channels that both have."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actilake.config import DEFAULT_STOP, PrepConfig, SplitConfig
from actilake.functions.joins import stored
from actilake.functions.paths import label_from_text
from actilake.functions.timeutil import instant_ns, utc_timestamp
from actilake.plans import dataset as D
from actilake.schema import FLAT_CHANNELS
from actilake.sources import flat_export as FE
from actilake.sources.archives import scan_recordings
from actilake.sources.store import in_range


def _missing(columns) -> F.Column:
    """Whether any of the values is null or NaN."""
    return F.exists(F.array(*columns), lambda v: v.isNull() | F.isnan(v))


def _facts(rows: DataFrame, origin: str, recording: str, label: F.Column, channels) -> DataFrame:
    """Per recording its label, from the earliest sample, and whether a value is missing in any row."""
    per = rows.groupBy(F.col(recording).alias("recording")).agg(F.min_by(label, "time_ns").alias("label"), F.bool_or(_missing(channels)).alias("spoilt"))
    return per.select(F.lit(origin).alias("origin"), "recording", F.concat(F.lit(f"{origin}:"), "recording").alias("file_hash"), "label", "spoilt")


def merge_flat_exports(spark: SparkSession, flat: DataFrame, samples: DataFrame, archives: str, target: str, prep: PrepConfig = PrepConfig(),
                       split: SplitConfig = SplitConfig(), stop=DEFAULT_STOP) -> DataFrame:
    """Write the export's recordings as ZIP archives into `archives`, read them back, and build a dataset from them and the store.

    Below `target`, the scaled partitions and the scaler replace those of the last run. Their session ids begin with `export:` or `store:`.
    Returned is every recording with samples before `stop`: origin, session_id, label, status, segments and split. A recording without a label
    is `unlabelled`, and one with a missing value in any row, repeated rows included, `incomplete`; both stay out of the dataset.
    """
    times = flat.withColumn("time_ns", F.unix_micros(utc_timestamp(F.col("timestamp"), FE.TIMESTAMP_FORMAT)) * 1000).where("time_ns > 0")
    exported = times.where(F.col("time_ns") < instant_ns(stop)).where("filename is not null")
    facts = stored(_facts(exported, "export", "filename", label_from_text(F.trim("activity")), FE.FLAT_COLUMNS)
                   .unionByName(_facts(in_range(samples, stop=stop), "store", "file_hash", F.col("label"), FLAT_CHANNELS)))
    usable = facts.where("label is not null and not spoilt")

    names = FE.export_recordings(FE.convert_flat_export(flat), archives).select("path", F.concat(F.lit("export:"), "filename").alias("file_hash"))
    written = scan_recordings(spark, archives).join(stored(names), "path")
    back = FE.read_exported(spark, written.drop("file_hash")).join(stored(names), "path").select("file_hash", "time_ns", *FLAT_CHANNELS)
    held = samples.select(F.concat(F.lit("store:"), "file_hash").alias("file_hash"), "time_ns", *FLAT_CHANNELS)
    rows = back.unionByName(held).join(stored(usable.select("file_hash", "label")), "file_hash")

    built = D.build(spark, rows, prep, split, FLAT_CHANNELS)
    D.write_partitions(built.rows, os.path.join(target, "partitions"))
    D.save_scaler(built.stats, os.path.join(target, "scaler"))
    prepared = built.prepared.sessions().select(F.col("session_id").alias("file_hash"), "status", "windows")
    splits = built.assigned.select(F.col("session_id").alias("file_hash"), "split")
    status = F.when(F.col("label").isNull(), "unlabelled").when(F.col("spoilt"), "incomplete").otherwise(F.col("status"))
    return (facts.join(prepared, "file_hash", "left").join(splits, "file_hash", "left")
            .select("origin", F.col("recording").alias("session_id"), "label", status.alias("status"),
                    F.least(F.coalesce("windows", F.lit(0)), F.lit(prep.segment_cap)).cast("int").alias("segments"), "split"))
