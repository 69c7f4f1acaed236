"""Streaming jobs over the drop folder, run to completion on what has landed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actilake.plans import ingest as I
from actilake.schema import CHANNELS, TAGS
from actilake.session import work_dir
from actilake.sources.registry import pick_model
from actilake.streaming import drop_folder as DF
from actilake.tables import read_table, table_path


def _files_stream(spark: SparkSession, root: str) -> DataFrame:
    return DF.table_stream(spark, table_path(root, "recording_files"))


def _manifest(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "imported_recordings")


def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Import the drop folder as a stream into a fresh store; returns the store rows."""
    base = work_dir(spark, "stream-ingest")
    store = os.path.join(base, "store")
    manifest = _manifest(spark, root)
    start = I.next_batch_id([manifest])
    query = DF.start_ingest(spark, _files_stream(spark, root), store, os.path.join(base, "checkpoint"),
                            [manifest], batch_base=start)
    query.awaitTermination()
    return I.read_store(spark, store).select("file_hash", "time_ns", *TAGS, *CHANNELS)


def stream_deduplicate(spark: SparkSession, root: str) -> DataFrame:
    """First arrival of every new fingerprint across the stream's micro-batches."""
    base = work_dir(spark, "stream-dedupe")
    out = os.path.join(base, "first_arrivals")
    query = DF.start_deduplicate(spark, _files_stream(spark, root), out, os.path.join(base, "checkpoint"),
                                 [_manifest(spark, root)])
    query.awaitTermination()
    return DF.read_output(spark, out, "file_hash string, path string, modification_time timestamp")


def stream_predict(spark: SparkSession, root: str) -> DataFrame:
    """One prediction per archive landing in the drop folder (newest log_reg model)."""
    base = work_dir(spark, "stream-predict")
    out = os.path.join(base, "scored")
    model = pick_model(read_table(spark, root, "model_registry"), "log_reg", None)
    query = DF.start_predict(spark, _files_stream(spark, root), model, out, os.path.join(base, "checkpoint"))
    query.awaitTermination()
    return DF.read_output(spark, os.path.join(out, "predictions"), "path string, segments int, prediction string").select(
        "path", F.col("segments").cast("int"), "prediction")
