"""Jobs that measure classifiers on sessions, devices and settings they were not fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from actilake.plans import evaluation as E
from actilake.sources.store import in_range
from actilake.tables import read_table


def _samples(spark: SparkSession, root: str) -> DataFrame:
    return in_range(read_table(spark, root, "sensor_samples"))


def unseen_devices(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy on every phone by a classifier that has seen only the others."""
    return E.unseen_devices(_samples(spark, root))


def find_wrong_labels(spark: SparkSession, root: str) -> DataFrame:
    """Sessions whose label disagrees with what all other sessions say about them."""
    return E.wrong_labels(_samples(spark, root))


def compare_preprocessing(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated scores of several preparations, the best one marked."""
    return E.compare_preprocessing(spark, _samples(spark, root))


def compare_split_units(spark: SparkSession, root: str) -> DataFrame:
    """Test scores when whole sessions are split, and when single segments are."""
    return E.compare_split_units(spark, _samples(spark, root))
