"""Readers for the named tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "sensor_samples", "imported_recordings", "recording_files",
    "flat_exports", "run_metrics", "model_registry",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named table from a folder holding `<name>.parquet` datasets."""
    return spark.read.parquet(table_path(root, name))
