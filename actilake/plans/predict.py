"""Label submitted recordings with a saved model, many archives at once.

Each archive that passes the import checks (labelled or not) is decoded and sign-corrected,
prepared with the model's rate and window, capped, scaled with the model's statistics by
channel name, scored, and reduced to one label by majority vote. The archive path is the
session key, so renamed copies are scored separately.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actilake.config import DEFAULT_STOP, PrepConfig
from actilake.functions import paths as P
from actilake.operators.scoring import majority_vote, score_segments
from actilake.plans import ingest as I
from actilake.plans.dataset import with_features
from actilake.plans.prepare import prepare
from actilake.sources.registry import LinearModel


def model_config(model: LinearModel, base: PrepConfig = PrepConfig()) -> PrepConfig:
    """Preparation settings saved with the model, with its rate and window."""
    known = {k: v for k, v in model.preprocessing.items() if k in base.__dataclass_fields__}
    cfg = base.with_(**known)
    return cfg.with_(rate_hz=model.rate_hz, segment_s=(model.window_samples - 1) / model.rate_hz)


@dataclass
class Predictions:
    rows: DataFrame       # per valid archive: path, segments scored, prediction (null with none)
    rejects: DataFrame    # per other archive: path, label, reason


def predict_recordings(spark: SparkSession, files: DataFrame, model: LinearModel, stop=DEFAULT_STOP) -> Predictions:
    """Label every valid archive from its samples before `stop`; the others are listed with a reason."""
    d = I.decode(spark, files)
    valid = d.valid_paths()
    samples = d.samples(valid, correct_signs=True)
    cfg = model_config(model)
    p = prepare(samples, cfg, key="path", channels=tuple(model.channels), with_label=False, stop=stop)
    segments, _ = with_features(p.capped_segments(), cfg, tuple(model.channels))
    scored = score_segments(segments, model, keep=("session_id",))
    counts = scored.groupBy("session_id").agg(F.count("*").cast("int").alias("segments"))
    votes = majority_vote(scored, "session_id")
    per = counts.join(votes, "session_id", "left").withColumnRenamed("session_id", "path")
    rows = valid.join(per, "path", "left").select(
        "path", F.coalesce("segments", F.lit(0)).cast("int").alias("segments"), "prediction")
    return Predictions(rows, d.rejects())


def prediction_agreement(predictions: DataFrame) -> DataFrame:
    """Recording-level predictions of labelled submissions beside the label their path
    gives: path, label, prediction, segments, agrees (null when the archive yielded no
    segment). Archives whose path names no activity are left out."""
    labelled = predictions.withColumn("label", P.label_from_path(F.col("path"))).where(F.col("label").isNotNull())
    return labelled.select("path", "label", "prediction", "segments",
                           F.when(F.col("prediction").isNotNull(), F.col("prediction") == F.col("label")).alias("agrees"))


def vote_confusion(agreement: DataFrame) -> DataFrame:
    """Recordings per (path label, predicted label); prediction null counts recordings that
    yielded no segment. One row per cell of a small label-by-label table."""
    return agreement.groupBy("label", "prediction").agg(F.count("*").alias("recordings"))
