"""Store to capped, split and scaled segment partitions plus the saved train_all scaler.

Plan: preparation with the per-session cap applied to segment ids before windows are
assembled; a whole-session split (holdout, or k folds after a held-out test set); one
membership row per (session, fold, split) joined to the segments; the unscaled rows are
checkpointed to the shared folder, statistics are fitted per scope in one aggregation and
applied by a broadcast join on the scope. Written partitioned by fold and split.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actilake.config import PrepConfig, SplitConfig
from actilake.functions.joins import stored
from actilake.operators import scaling as sc
from actilake.operators import splits as sp
from actilake.operators.correlation import channel_correlations
from actilake.operators.ordering import position_in_order
from actilake.operators.ranking import rank_key
from actilake.operators.spectral import spectral_features
from actilake.plans.prepare import Prepared, prepare
from actilake.schema import CHANNELS

log = logging.getLogger(__name__)

SPLITS = ("train", "validate", "test", "train_all")


def units(prepared: Prepared, unit: str = "session_id") -> DataFrame:
    """What a split deals out, with its label: every session that has a segment or, with `unit` segment_id,
    every segment kept by the cap."""
    if unit == "segment_id":
        return prepared.capped_ids().select("segment_id", "label")
    return prepared.sessions().where(F.col("windows") > 0).select("session_id", "label")


def assignment(unit_table: DataFrame, cfg: SplitConfig) -> DataFrame:
    """Per session: split (holdout) or fold and test flag (k folds)."""
    if cfg.k_folds and cfg.k_folds > 1:
        return sp.kfold_split(unit_table, cfg.k_folds, cfg)
    return sp.holdout_split(unit_table, cfg)


def memberships(assigned: DataFrame, cfg: SplitConfig) -> DataFrame:
    """(unit, fold, split) for every partition that a session's or a single segment's rows belong to."""
    k = cfg.k_folds if cfg.k_folds and cfg.k_folds > 1 else None
    null_fold = F.lit(None).cast("int")
    if k is None:
        parts = F.when(F.col("split") == "test", F.array(F.struct(null_fold.alias("fold"), F.lit("test").alias("split")))) \
            .otherwise(F.array(F.struct(null_fold.alias("fold"), F.col("split").alias("split")),
                               F.struct(null_fold.alias("fold"), F.lit("train_all").alias("split"))))
    else:
        per_fold = [F.struct(F.lit(f).cast("int").alias("fold"),
                             F.when(F.col("fold") == f, "validate").otherwise("train").alias("split"))
                    for f in range(k)]
        parts = F.when(F.col("test"), F.array(F.struct(null_fold.alias("fold"), F.lit("test").alias("split")))) \
            .otherwise(F.array(*per_fold, F.struct(null_fold.alias("fold"), F.lit("train_all").alias("split"))))
    return assigned.select(cfg.unit, F.inline(parts))


def scope_of(split: str = "split") -> F.Column:
    return F.when(F.col(split).isin("train", "validate"), "train").otherwise("train_all")


@dataclass
class Dataset:
    rows: DataFrame        # scaled rows: session_id, segment_id, label, fold, split, time_ns, channels
    unscaled: DataFrame    # the same rows before scaling
    stats: DataFrame       # fold, scope, channel, kind, center, scale
    assigned: DataFrame    # per session (or segment) split or fold
    features: tuple        # names of the scalar feature columns after the channel arrays
    prepared: Prepared


def with_features(segments: DataFrame, prep: PrepConfig, channels=CHANNELS) -> tuple[DataFrame, list[str]]:
    """Add spectral and correlation features when switched on; returns the feature names."""
    names: list[str] = []
    if prep.spectral_features:
        before = set(segments.columns)
        segments = spectral_features(segments, float(prep.rate_hz), channels)
        names += [c for c in segments.columns if c not in before]
    if prep.correlation_features:
        before = set(segments.columns)
        segments = channel_correlations(segments, channels)
        names += [c for c in segments.columns if c not in before]
    return segments, names


def build(spark: SparkSession, samples: DataFrame, prep: PrepConfig = PrepConfig(),
          split: SplitConfig = SplitConfig(), channels=CHANNELS) -> Dataset:
    """Lazy scaled rows of every partition; the unscaled rows are checkpointed once."""
    from actilake.session import checkpoint_root
    checkpoint_root(spark)
    p = prepare(samples, prep, channels=channels)
    assigned = stored(assignment(units(p, split.unit), split))
    member = stored(memberships(assigned, split))
    segments, feats = with_features(p.capped_segments(), prep, channels)
    rows = segments.join(member, split.unit).select(
        "session_id", "segment_id", "label", "fold", "split", "time_ns", *channels, *feats)
    unscaled = rows.checkpoint(eager=True)
    fit_rows = unscaled.where(F.col("split").isin("train", "train_all")).withColumn("scope", scope_of())
    stats = stored(fit_dataset_scaler(fit_rows, split.scaler, channels, feats))
    scaled = apply_dataset_scaler(unscaled, stats, channels, feats)
    return Dataset(scaled, unscaled, stats, assigned, tuple(feats), p)


def fit_dataset_scaler(fit_rows: DataFrame, kind: str, channels, feats) -> DataFrame:
    """Statistics per (fold, scope) over exploded samples of arrays plus scalar features. Each feature stands beside every
    sample of its segment, which changes quartiles only; the other statistics come from one value per segment."""
    from actilake.operators.timeseries import explode_segments
    scope = ["fold", "scope"]
    beside = list(feats) if "robust" in kind else []
    stats = sc.fit_scaler(explode_segments(fit_rows, channels, keep=(*scope, *beside)), kind, scope, [*channels, *beside])
    if beside or not feats:
        return stats
    return stats.unionByName(sc.fit_columns(fit_rows, kind, scope, feats))


def apply_dataset_scaler(rows: DataFrame, stats: DataFrame, channels, feats) -> DataFrame:
    """Scale each row with its scope's statistics (null-safe on fold). A scope without training rows
    has none; its values stay as they are (center 0, scale 1)."""
    key = F.concat_ws(":", F.coalesce(F.col("fold").cast("string"), F.lit("-")), F.col("scope"))
    names = [*channels, *feats]
    place = F.array_position(F.array(*map(F.lit, names)), F.col("channel"))
    per_scope = stats.groupBy(key.alias("_scope")).agg(F.array_sort(F.collect_list(F.struct(place.alias("at"), "center", "scale"))).alias("_s"))
    df = rows.withColumn("scope", scope_of()).withColumn("_scope", key)
    df = df.join(F.broadcast(per_scope), "_scope", "left")  # a row for each fold and scope
    factors = lambda i: (F.coalesce(F.col("_s")[i]["center"], F.lit(0.0)), F.coalesce(F.col("_s")[i]["scale"], F.lit(1.0)))
    cols = {}
    for i, c in enumerate(names):
        scale = sc.affine(*factors(i))
        cols[c] = F.transform(F.col(c), scale) if i < len(channels) else scale(F.col(c))
    return df.withColumns(cols).drop("_scope", "scope", "_s")


def label_distribution(rows: DataFrame) -> DataFrame:
    """Segments and share per label within each fold and split."""
    counts = rows.groupBy("fold", "split", "label").agg(F.count("*").alias("segments"))
    totals = rows.groupBy("fold", "split").agg(F.count("*").alias("_all"))
    key = ["fold", "split"]
    joined = counts.join(totals, (counts.split == totals.split) & counts.fold.eqNullSafe(totals.fold))
    return joined.select(counts.fold, counts.split, "label", "segments",
                         (F.col("segments") / F.col("_all")).alias("share"))


def session_devices(samples: DataFrame, key: str = "file_hash") -> DataFrame:
    """(session_id, device_id): the device of each stored session, from its earliest sample."""
    return samples.groupBy(key).agg(F.min_by("device_id", "time_ns").alias("device_id")).withColumnRenamed(
        key, "session_id")


def device_label_balance(rows: DataFrame, devices: DataFrame) -> DataFrame:
    """Per fold, split, device and label: segments, the label's share of that device's
    segments, and the device's share of that label's segments (near 1 when one device
    supplies almost all examples of a label). A device has few labels, so its total is a window;
    a label may have very many devices, so its total is an aggregate, one row per label and split."""
    from pyspark.sql import Window
    cells = (rows.join(stored(devices), "session_id", "left")
             .groupBy("fold", "split", "device_id", "label").agg(F.count("*").alias("segments")))
    per_device = Window.partitionBy("fold", "split", "device_id")
    per_label = cells.groupBy("fold", "split", "label").agg(F.sum("segments").alias("of_label")).alias("l")
    same = (F.col("c.fold").eqNullSafe(F.col("l.fold")) & (F.col("c.split") == F.col("l.split"))
            & F.col("c.label").eqNullSafe(F.col("l.label")))
    shares = cells.withColumn("label_share", F.col("segments") / F.sum("segments").over(per_device)).alias("c")
    return shares.join(F.broadcast(per_label), same).select(
        "c.fold", "c.split", "device_id", "c.label", "segments", "label_share",
        (F.col("segments") / F.col("of_label")).alias("device_share"))


def partition_sizes(rows: DataFrame) -> DataFrame:
    """Segments per split for every fold, with ratios to train_all. With folds, test and
    train_all are shared by all folds (stored under fold null) and train_all of a fold is its
    train plus validate. The per-fold table has k + 1 rows, so its window is tiny."""
    from pyspark.sql import Window
    per = rows.groupBy("fold").agg(*[F.count(F.when(F.col("split") == s, 1)).alias(s) for s in SPLITS])
    every = Window.partitionBy()
    per = (per.withColumn("_test", F.max(F.when(F.col("fold").isNull(), F.col("test"))).over(every))
           .withColumn("_folds", F.count("fold").over(every)))
    holdout = per.where(F.col("_folds") == 0).select("fold", "train", "validate", "test", "train_all")
    folds = per.where(F.col("fold").isNotNull()).select(
        "fold", "train", "validate", F.coalesce(F.col("_test"), F.lit(0)).alias("test"),
        (F.col("train") + F.col("validate")).alias("train_all"))
    out = holdout.unionByName(folds)
    return out.select("fold", "train", "validate", "test", "train_all",
                      F.try_divide("train", "train_all").alias("train_ratio"),
                      F.try_divide("validate", "train_all").alias("validate_ratio"),
                      F.try_divide("test", "train_all").alias("test_ratio"))


def leakage_check(rows: DataFrame) -> DataFrame:
    """(fold, session) present on both sides of a fold, or in both test and train_all."""
    sides = rows.select("fold", "split", "session_id").distinct()
    train = sides.where(F.col("split") == "train").select("fold", "session_id")
    val = sides.where(F.col("split") == "validate").select("fold", "session_id")
    test = sides.where(F.col("split") == "test").select("session_id")
    train_all = sides.where(F.col("split") == "train_all").select("session_id")
    folds = train.join(val, [train.session_id == val.session_id, train.fold.eqNullSafe(val.fold)], "left_semi")
    holdout = test.intersect(train_all).select(F.lit(None).cast("int").alias("fold"), "session_id")
    return folds.select("fold", "session_id").unionByName(holdout).distinct()


def write_partitions(rows: DataFrame, target: str) -> DataFrame:
    """Replace the target's content with `rows`, partitioned by fold and split; returns what
    was written, read back: segments and sessions per (fold, split)."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("fold", "split").parquet(target))
    spark = rows.sparkSession
    # Read back with the known schema: no inference pass over the files, and an empty
    # input (no data files) still reads as an empty table.
    written = spark.read.schema(rows.schema).parquet(target)
    return written.groupBy("fold", "split").agg(F.count("*").alias("segments"),
                                                 F.countDistinct("session_id").alias("sessions"))


PARTITION_SCHEMA_HINT = T.StructType([T.StructField("segment_id", T.StringType()),
                                      T.StructField("split", T.StringType())])


def read_partitions(spark: SparkSession, target: str, stage: str, fold: int | None = None, schema: T.StructType | None = None) -> DataFrame:
    """The rows a training stage needs, by partition pruning: ('fit', fold) gives that fold's
    train and validate (fold None for holdout), 'refit' gives train_all, 'test' gives test.
    A fold that was not written raises; a dataset that is missing gives no rows. One that was written
    without rows has no files to take the columns from, so it needs the `schema`."""
    if stage not in ("fit", "refit", "test"):
        raise ValueError(f"unknown stage {stage!r}")
    if not _exists(spark, target):
        return spark.createDataFrame([], PARTITION_SCHEMA_HINT)
    df = (spark.read.schema(schema) if schema else spark.read).parquet(target)
    if stage == "fit" and fold is not None:
        last = df.agg(F.max(F.col("fold").cast("int"))).first()[0]
        if last is None or not 0 <= fold <= last:
            raise IndexError(f"fold {fold} is outside the {0 if last is None else last + 1} written folds")
    if stage == "fit":
        fold_match = F.col("fold").isNull() if fold is None else (F.col("fold") == fold)
        return df.where(F.col("split").isin("train", "validate") & fold_match)
    return df.where(F.col("split") == ("train_all" if stage == "refit" else "test"))


SHARD_SIZE = 128


def place_in_batches(index: DataFrame, size: int = SHARD_SIZE, seed: int = 1337) -> DataFrame:
    """segment_id, split, batch and position: every split cut into batches of `size`, the last one maybe smaller. The
    segments of train and train_all are shuffled by the seed, the others are in the order of their ids."""
    shuffled = F.col("split").isin("train", "train_all")
    key = F.when(shuffled, rank_key("segment_id", seed, "batch")).otherwise(F.col("segment_id"))
    ranked = position_in_order(index.select("segment_id", "split").withColumn("_k", key), ["split"], [F.col("_k"), F.col("segment_id")], "_r")
    return ranked.select("segment_id", "split", F.floor(F.col("_r") / size).cast("int").alias("batch"),
                         F.pmod(F.col("_r"), F.lit(size)).cast("int").alias("position"))


def export_shards(ds: Dataset, target: str, size: int = SHARD_SIZE, channels=CHANNELS) -> DataFrame:
    """Write a holdout dataset as files of `size` examples and the scaler beside them, and return the examples as read back.

    `<target>/shards/split=<split>/shard=<n>/` holds one Parquet file each, in the order of `position`, with the
    segment's id, its class id and the float32 tensor of its scaled samples (time x channels). All files are written at once, one task
    each, and replace those of an earlier run when every one is complete.
    """
    from actilake.operators.scoring import assemble_tensors
    placed = place_in_batches(ds.rows, size).withColumnRenamed("batch", "shard")
    examples = ds.rows.join(placed, ["segment_id", "split"])
    tensors = assemble_tensors(examples, channels, keep=("split", "shard", "position", "segment_id")).drop("flat", "one_hot")
    folder = os.path.join(target, "shards")
    (tensors.repartition("split", "shard").sortWithinPartitions("split", "shard", "position")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("split", "shard").parquet(folder))
    save_scaler(ds.stats, os.path.join(target, "scaler"))
    columns = ["split", "shard", "position", "segment_id", "label_id", "tensor"]
    return ds.rows.sparkSession.read.schema(tensors.schema).parquet(folder).select(columns)


def save_scaler(stats: DataFrame, location: str) -> DataFrame:
    """Write the train_all statistics as a Parquet table (channel, kind, center, scale)."""
    table = stats.where(F.col("scope") == "train_all").select("channel", "kind", "center", "scale")
    table.write.mode("overwrite").parquet(location)
    return stats.sparkSession.read.parquet(location)


def load_scaler(spark: SparkSession, location: str) -> DataFrame:
    """Saved statistics, or an empty table with a warning (scoring then runs unscaled)."""
    schema = "channel string, kind string, center double, scale double"
    if not _exists(spark, location):
        log.warning("no scaler statistics at %s; scoring will use center 0 and scale 1", location)
        return spark.createDataFrame([], schema)
    return spark.read.parquet(location)


def _exists(spark: SparkSession, location: str) -> bool:
    from actilake.sources.fs import exists
    return exists(spark, location)


def publish(ds: Dataset, target: str) -> DataFrame:
    """Write the partitions and the train_all scaler under `target`, replacing earlier ones, log the label shares, and
    return the written rows. Raises when there is no segment."""
    if ds.unscaled.isEmpty():
        raise ValueError("building the dataset produced no segment")
    parts = os.path.join(target, "partitions")
    write_partitions(ds.rows, parts)
    save_scaler(ds.stats, os.path.join(target, "scaler"))
    written = ds.rows.sparkSession.read.schema(ds.rows.schema).parquet(parts)
    for r in label_distribution(written).collect():
        log.info("fold=%s split=%s label=%s share=%.4f", r["fold"], r["split"], r["label"], r["share"])
    return written.select(ds.rows.columns)


def build_dataset(spark: SparkSession, samples: DataFrame, target: str, prep: PrepConfig = PrepConfig(),
                  split: SplitConfig = SplitConfig(), channels=CHANNELS) -> DataFrame:
    """Build the dataset, write it under `target` and return the written rows."""
    return publish(build(spark, samples, prep, split, channels), target)
