"""Structured Streaming over a drop folder of recording archives.

Every job reads the folder as a file stream (oldest files first) and handles each
micro-batch with the batch plan in `foreachBatch`. Progress lives in the query's checkpoint;
each micro-batch writes its results as its own partition (`epoch=<id>`), replacing only that
partition, so a batch replayed after a restart rewrites the same rows instead of adding
them. State across batches (fingerprints imported or seen, paths scored) is the output
written by earlier batches, read back without the replayed batch itself. No watermark is
used: a recording that lands weeks late is still handled, and duplicates never expire.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from actilake.config import DEFAULT_STOP
from actilake.functions.joins import stored
from actilake.plans import ingest as I
from actilake.plans.predict import predict_recordings
from actilake.schema import BINARY_FILE_SCHEMA
from actilake.sources.fs import exists
from actilake.sources.registry import LinearModel


def table_stream(spark: SparkSession, table: str, max_files: int | None = None) -> DataFrame:
    """Stream a Parquet table of binary file rows (path, modification_time, length, content), e.g. a
    landing table exported by another system. The table is one file or a folder of files."""
    reader = spark.readStream.schema(BINARY_FILE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    folder, name = os.path.split(table)
    return reader.parquet(f"{folder}/{{{name}}}")  # a stream takes a single file only from a pattern


def _trigger(writer, interval: str | None):
    return writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)


def _epoch_output(path: str, epoch: int, spark: SparkSession) -> DataFrame | None:
    """Rows written by batches before `epoch` (None when nothing was written yet)."""
    if not exists(spark, path):
        return None
    return spark.read.parquet(path).where(F.col("epoch") != epoch)


def _write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    (df.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(path))


def start_ingest(spark: SparkSession, files: DataFrame, store_dir: str, checkpoint: str,
                 prior_manifests: list[DataFrame] | None = None, interval: str | None = None,
                 batch_base: int = 1) -> StreamingQuery:
    """Import each micro-batch into the store (batch id = batch_base + epoch)."""
    prior = list(prior_manifests or [])

    def handle(batch: DataFrame, epoch: int) -> None:
        I.ingest(batch.sparkSession, batch, store_dir, prior, batch=batch_base + int(epoch))

    writer = files.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(writer, interval).start()


def start_deduplicate(spark: SparkSession, files: DataFrame, out_dir: str, checkpoint: str,
                      prior_manifests: list[DataFrame] | None = None, interval: str | None = None) -> StreamingQuery:
    """Keep the first arrival (earliest landing, then smallest path) of every fingerprint of
    labelled valid archives not in the prior manifests; later copies are dropped forever."""
    prior = list(prior_manifests or [])

    def handle(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        d = I.decode(session, I.filter_labelled(batch).drop("label", "measurement_group"))
        valid = d.fingerprints().join(d.valid_paths(), "path", "left_semi")
        seen = _epoch_output(out_dir, int(epoch), session)
        manifests = prior + ([seen] if seen is not None else [])
        fresh = I.pick_new(valid, manifests)
        _write_epoch(fresh.select("file_hash", "path", "modification_time"), out_dir, int(epoch))

    writer = files.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(writer, interval).start()


def unscored(batch: DataFrame, done: DataFrame | None) -> DataFrame:
    """One row for each path of the batch that `done` does not list. Paths are compared without the archives'
    contents; only archives that came more than once under one path are shuffled."""
    paths = batch.groupBy("path").count()
    if done is not None:
        paths = paths.join(done.select("path"), "path", "left_anti")
    paths = stored(paths)
    once = batch.join(paths.where("count = 1"), "path", "left_semi")
    repeated = paths.where("count > 1")
    if repeated.isEmpty():
        return once
    return once.unionByName(batch.join(repeated, "path", "left_semi").dropDuplicates(["path"]))


def start_predict(spark: SparkSession, files: DataFrame, model: LinearModel, out_dir: str, checkpoint: str,
                  interval: str | None = None, stop=DEFAULT_STOP) -> StreamingQuery:
    """Score each new archive path once and append its prediction to `<out_dir>/predictions`; archives
    that cannot be read go to `<out_dir>/rejects` with a reason."""
    scored, rejected = f"{out_dir}/predictions", f"{out_dir}/rejects"

    def handle(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        done = _epoch_output(scored, int(epoch), session)
        found = predict_recordings(session, unscored(batch, done), model, stop)
        _write_epoch(found.rejects, rejected, int(epoch))
        _write_epoch(found.rows, scored, int(epoch))

    writer = files.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(writer, interval).start()


def read_output(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """The rows all finished batches wrote (without the epoch column)."""
    if not exists(spark, out_dir):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(out_dir).drop("epoch")
