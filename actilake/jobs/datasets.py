"""Jobs that split sessions, scale segments and build, write and read training partitions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actilake.config import PrepConfig, SplitConfig
from actilake.operators import scaling as sc
from actilake.operators import splits as sp
from actilake.plans import dataset as D
from actilake.plans.prepare import prepare
from actilake.schema import CHANNELS
from actilake.session import work_dir
from actilake.sources.store import in_range
from actilake.tables import read_table

K_FOLDS = 5


def _prepared(spark: SparkSession, root: str):
    return prepare(read_table(spark, root, "sensor_samples"), PrepConfig())


def _units(spark: SparkSession, root: str) -> DataFrame:
    return D.units(_prepared(spark, root))


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Whole sessions to train / validate / test with exact sizes and label shares."""
    return sp.holdout_split(_units(spark, root), SplitConfig())


def random_split(spark: SparkSession, root: str) -> DataFrame:
    """Whole sessions to train / validate / test with exact sizes, ignoring labels."""
    return sp.holdout_split(_units(spark, root), SplitConfig(stratify=False))


def stratified_kfold(spark: SparkSession, root: str) -> DataFrame:
    """Test held out, then five label-balanced validation folds."""
    return sp.kfold_split(_units(spark, root), K_FOLDS, SplitConfig())


def kfold(spark: SparkSession, root: str) -> DataFrame:
    """Test held out, then five shuffled folds of near-equal size."""
    return sp.kfold_split(_units(spark, root), K_FOLDS, SplitConfig(stratify=False))


def dataset_index(spark: SparkSession, root: str, split: SplitConfig = SplitConfig()) -> DataFrame:
    """(session_id, segment_id, label, fold, split) of the built dataset, from segment ids and
    the session assignment alone (no sample arrays are read)."""
    p = _prepared(spark, root)
    assigned = D.assignment(D.units(p), split)
    member = D.memberships(assigned, split)
    ids = p.capped_ids().select("session_id", "segment_id")
    labels = D.units(p)
    return (ids.join(member, "session_id").join(labels, "session_id")
            .select("session_id", "segment_id", "label", "fold", "split"))


def build_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Capped, split, scaled partitions written with the train_all scaler; returns the rows."""
    target = work_dir(spark, "dataset")
    return D.build_dataset(spark, read_table(spark, root, "sensor_samples"), target)


def device_label_balance(spark: SparkSession, root: str) -> DataFrame:
    """Label shares per device, and device shares per label, in each split of the holdout
    dataset: whether one dominant device decides a label."""
    devices = D.session_devices(in_range(read_table(spark, root, "sensor_samples")))
    return D.device_label_balance(dataset_index(spark, root), devices)


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Share of segments per label in each split and fold of the holdout dataset."""
    return D.label_distribution(dataset_index(spark, root))


def partition_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Segments per split of the five-fold dataset, with ratios to train_all."""
    return D.partition_sizes(dataset_index(spark, root, SplitConfig(k_folds=K_FOLDS)))


def leakage_check(spark: SparkSession, root: str) -> DataFrame:
    """Sessions on both sides of any fold of the five-fold dataset (none when correct)."""
    return D.leakage_check(dataset_index(spark, root, SplitConfig(k_folds=K_FOLDS)))


def union_train_all(spark: SparkSession, root: str) -> DataFrame:
    """The refit training set: train plus validate segments of the holdout dataset."""
    idx = dataset_index(spark, root)
    return idx.where(F.col("split").isin("train", "validate")).select("segment_id", "session_id", "label", "split")


def assign_batches(spark: SparkSession, root: str, batch_size: int = D.SHARD_SIZE, seed: int = 1337) -> DataFrame:
    """Fixed-size batches per split: train and train_all shuffled by a seeded key, validate
    and test in segment-id text order."""
    return D.place_in_batches(dataset_index(spark, root), batch_size, seed)


def export_training_shards(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The holdout dataset as files of 128 examples with ready float32 tensors, for training in other programs."""
    ds = D.build(spark, read_table(spark, root, "sensor_samples"))
    return D.export_shards(ds, target or work_dir(spark, "shards"))


def write_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Write the holdout dataset partitioned by fold and split; report what was written."""
    ds = D.build(spark, read_table(spark, root, "sensor_samples"))
    return D.write_partitions(ds.rows, os.path.join(work_dir(spark, "partitions"), "data"))


def read_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Write the holdout dataset, then read back the rows of the fit stage (train and validate)."""
    ds = D.build(spark, read_table(spark, root, "sensor_samples"))
    target = os.path.join(work_dir(spark, "partitions"), "data")
    D.write_partitions(ds.rows, target)
    return D.read_partitions(spark, target, "fit", schema=ds.rows.schema).select("segment_id", "split")


def scale_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Write the scaled partitions of the five-fold dataset; returns the (standard) scaler statistics
    of every scope."""
    ds = D.build(spark, read_table(spark, root, "sensor_samples"), split=SplitConfig(k_folds=K_FOLDS))
    D.write_partitions(ds.rows, os.path.join(work_dir(spark, "scaled"), "partitions"))
    return ds.stats.select("fold", "scope", "channel", "kind", "center", "scale")


def scaler_store(spark: SparkSession, root: str) -> DataFrame:
    """The train_all statistics saved as a table and loaded back."""
    ds = D.build(spark, read_table(spark, root, "sensor_samples"))
    location = os.path.join(work_dir(spark, "scaler"), "stats")
    D.save_scaler(ds.stats, location)
    return D.load_scaler(spark, location)


def _all_segments(spark: SparkSession, root: str) -> DataFrame:
    return _prepared(spark, root).segments


def _scaled(spark: SparkSession, root: str, kind: str) -> DataFrame:
    segs = _all_segments(spark, root)
    stats = sc.fit_on_segments(segs, kind)
    return sc.apply_scaler(segs, stats).select("segment_id", *CHANNELS)


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Segments scaled by per-channel mean and population standard deviation."""
    return _scaled(spark, root, "standard")


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """Segments mapped by per-channel minimum and range."""
    return _scaled(spark, root, "minmax")


def robust_scale(spark: SparkSession, root: str) -> DataFrame:
    """Segments scaled by per-channel median and interquartile range (exact quantiles)."""
    return _scaled(spark, root, "robust")


def approx_robust_scale(spark: SparkSession, root: str) -> DataFrame:
    """Per-channel median and interquartile range from approximate quantiles."""
    return sc.fit_on_segments(_all_segments(spark, root), "approx_robust").select("channel", "center", "scale")
