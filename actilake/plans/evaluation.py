"""What a classifier is worth on data it has not seen: other phones, other sessions, other preparation.

All of these label segments by a model of the other devices, sessions or folds (see `actilake.operators.discriminant`), so
their cost does not grow with the number of models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actilake.config import PrepConfig, SplitConfig
from actilake.functions.joins import stored
from actilake.operators.discriminant import description, label_by, label_by_others
from actilake.operators.scoring import accuracy_and_f1
from actilake.plans import dataset as D
from actilake.plans.prepare import Prepared, prepare, prepare_each

#: Preparations that are compared by default, each a change of the usual settings.
SETTINGS = {
    "default": PrepConfig(),
    "no_overlap": PrepConfig(overlap_s=0.0),
    "long_windows": PrepConfig(segment_s=10.0),
    "unsmoothed": PrepConfig(smoothing="none"),
    "features": PrepConfig(spectral_features=True, correlation_features=True),
}


def described_segments(p: Prepared) -> DataFrame:
    """The segments kept by the cap as session_id, segment_id, label and x, what the classifier sees of them."""
    segments, features = D.with_features(p.capped_segments(), p.cfg, p.channels)
    return stored(segments.select("session_id", "segment_id", "label", description(p.channels, features).alias("x")))


def unseen_devices(samples: DataFrame, cfg: PrepConfig = PrepConfig()) -> DataFrame:
    """Per device with segments: sessions, segments, and accuracy and weighted F1 of a classifier fitted on all others.

    A session belongs to the device of its earliest sample. Both measures are null if no other device has segments.
    """
    rows = described_segments(prepare(samples, cfg)).join(stored(D.session_devices(samples)), "session_id")
    labelled = stored(label_by_others(rows, "device_id"))
    sizes = labelled.groupBy("device_id").agg(F.count_distinct("session_id").alias("sessions"), F.count("*").alias("segments"))
    measures = accuracy_and_f1(labelled.where("prediction is not null"), by=("device_id",)).drop("segments")
    return sizes.join(measures, "device_id", "left")


def wrong_labels(samples: DataFrame, cfg: PrepConfig = PrepConfig()) -> DataFrame:
    """Per session with segments: its label, what all other sessions say it is, the share of its segments that agree with the
    label, and whether it is suspect, as the most frequent prediction differs."""
    labelled = label_by_others(described_segments(prepare(samples, cfg)), "session_id")
    per = labelled.groupBy("session_id", "label", "prediction").agg(F.count("*").alias("n"))  # a row for each activity at most
    agree = F.sum(F.when(F.col("prediction") == F.col("label"), F.col("n")).otherwise(0)) / F.sum("n")
    first = F.min(F.when(F.col("prediction").isNotNull(), F.struct(-F.col("n"), "prediction")))["prediction"]
    voted = per.groupBy("session_id", "label").agg(F.sum("n").cast("int").alias("segments"), first.alias("prediction"), agree.alias("agreement"))
    return voted.select("session_id", "label", "segments", "prediction", F.when(F.col("prediction").isNotNull(), F.col("agreement")).alias("agreement"),
                        F.coalesce(~F.col("prediction").eqNullSafe(F.col("label")) & F.col("prediction").isNotNull(), F.lit(False)).alias("suspect"))


def compare_preprocessing(spark: SparkSession, samples: DataFrame, settings: dict[str, PrepConfig] = SETTINGS,
                          split: SplitConfig = SplitConfig(k_folds=5)) -> DataFrame:
    """Per setting: sessions and segments, mean accuracy and weighted F1 over the folds, and whether it is the best.

    Every fold is labelled by the others; the test sessions are neither learned from nor labelled. Of equal ones, the earlier
    setting is the best; without any measure none is.
    """
    rows = []
    for name, p in prepare_each(samples, settings).items():
        segments = described_segments(p)
        sizes = segments.agg(F.count_distinct("session_id"), F.count("*")).first()
        folds = stored(D.assignment(D.units(p), split)).where("not test").select("session_id", "fold")
        labelled = label_by_others(segments.join(folds, "session_id"), "fold").where("prediction is not null")
        means = accuracy_and_f1(labelled, by=("fold",)).agg(F.avg("accuracy"), F.avg("weighted_f1")).first()
        rows.append((name, *sizes, *means))
    best = max((r for r in rows if r[4] is not None), key=lambda r: r[4], default=(None,))[0]
    return spark.createDataFrame([(*r, r[0] == best) for r in rows],
                                 "setting string, sessions long, segments long, accuracy double, weighted_f1 double, best boolean")


def compare_split_units(spark: SparkSession, samples: DataFrame, cfg: PrepConfig = PrepConfig(), split: SplitConfig = SplitConfig()) -> DataFrame:
    """How a test score differs when single segments are split instead of whole sessions.

    One row per kind of unit: the units in each part, how many sessions have segments in both train and test, and accuracy
    and weighted F1 over the test segments of a classifier fitted on train (null if either is empty).
    """
    p = prepare(samples, cfg)
    segments, out = described_segments(p), []
    part = lambda s: F.count_if(F.col("split") == s)
    for unit in ("session_id", "segment_id"):
        parts = stored(D.assignment(D.units(p, unit), split.with_(unit=unit, k_folds=None))).select(unit, "split")
        rows = stored(segments.join(parts, unit))
        labelled = label_by(rows.where("split = 'train'"), rows.where("split = 'test'")).where("prediction is not null")
        sizes = parts.agg(*map(part, ("train", "validate", "test"))).first()
        both = rows.groupBy("session_id").agg(((part("train") > 0) & (part("test") > 0)).alias("both")).where("both").count()
        out.append((unit, *sizes, both, *accuracy_and_f1(labelled).select("accuracy", "weighted_f1").first()))
    return spark.createDataFrame(out, "unit string, train_units long, validate_units long, test_units long, shared_sessions long, "
                                      "accuracy double, weighted_f1 double")
