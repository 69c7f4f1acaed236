"""Jobs that score, evaluate, train, store and apply activity classifiers."""

from __future__ import annotations

import os
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actilake.config import DEFAULT_STOP, PrepConfig, SplitConfig
from actilake.functions.joins import stored
from actilake.operators import scoring as S
from actilake.operators.scaling import apply_constants
from actilake.operators.timeline import activity_timeline as timeline_of
from actilake.plans import dataset as D
from actilake.plans import releases
from actilake.plans import training as T
from actilake.plans.predict import prediction_agreement as agreement_of
from actilake.plans.predict import predict_recordings as predict_files
from actilake.plans.predict import vote_confusion as confusion_of
from actilake.plans.prepare import prepare
from actilake.schema import CHANNELS
from actilake.session import work_dir
from actilake.sources import registry as R
from actilake.tables import read_table

DEFAULT_MODEL = ("log_reg", 1)


def _registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_registry")


def _model(spark: SparkSession, root: str, name: str = DEFAULT_MODEL[0], version: int | None = DEFAULT_MODEL[1]):
    return R.pick_model(_registry(spark, root), name, version)


def _segments(spark: SparkSession, root: str) -> DataFrame:
    return prepare(read_table(spark, root, "sensor_samples"), PrepConfig()).segments


def apply_scaler(spark: SparkSession, root: str) -> DataFrame:
    """Segments scaled by the saved model's per-channel statistics, matched by name."""
    model = _model(spark, root)
    return apply_constants(_segments(spark, root), model.scaler_values(), model.channels).select("segment_id", *CHANNELS)


def score_segments(spark: SparkSession, root: str) -> DataFrame:
    """Logits, class id and predicted label of every segment under the saved linear model."""
    return S.score_segments(_segments(spark, root), _model(spark, root))


def _scored_with_truth(spark: SparkSession, root: str) -> DataFrame:
    segs = _segments(spark, root)
    return S.score_segments(segs, _model(spark, root), keep=("segment_id", "session_id", "label"))


def majority_vote(spark: SparkSession, root: str) -> DataFrame:
    """One predicted activity per recording by majority of its segments."""
    return S.majority_vote(_scored_with_truth(spark, root), "session_id")


def activity_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each stored session as runs of one activity, under the newest log_reg model."""
    segments = _segments(spark, root).withColumns({"first_ns": F.array_min("time_ns"), "last_ns": F.array_max("time_ns")})
    keep = ("session_id", "segment_index", "first_ns", "last_ns")
    return timeline_of(S.score_segments(segments, _model(spark, root, "log_reg", None), keep=keep))


def accuracy_and_f1(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and weighted F1 of the saved model's segment predictions."""
    return S.accuracy_and_f1(_scored_with_truth(spark, root))


def cross_entropy(spark: SparkSession, root: str) -> DataFrame:
    """Mean softmax cross-entropy of the saved model's logits."""
    return S.cross_entropy(_scored_with_truth(spark, root))


def assemble_tensors(spark: SparkSession, root: str) -> DataFrame:
    """Float32 segment matrices, their flattening, label ids and one-hot vectors."""
    return S.assemble_tensors(_segments(spark, root))


def encode_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each stored session's label with its fixed class id and one-hot vector."""
    sessions = (read_table(spark, root, "sensor_samples").groupBy("file_hash")
                .agg(F.min_by("label", "time_ns").alias("label")))
    lid = S.label_id(F.col("label"))
    return sessions.select(F.col("file_hash").alias("session_id"), "label", lid.alias("label_id"),
                           S.one_hot(lid, dtype="int").alias("one_hot"))


def model_store(spark: SparkSession, root: str) -> DataFrame:
    """Every registry model saved, loaded back by name and version, and used to score."""
    store = work_dir(spark, "models")
    registry = _registry(spark, root)
    keys = [(r["model_name"], int(r["version"])) for r in registry.select("model_name", "version").distinct().collect()]
    segs = stored(_segments(spark, root))
    out = None
    for name, version in sorted(keys):
        R.save_model(spark, R.pick_model(registry, name, version), store)
        loaded = R.load_model(spark, store, name, version)
        scored = S.score_segments(segs, loaded).select(
            F.lit(name).alias("model_name"), F.lit(version).alias("version"), "segment_id", "class_id")
        out = scored if out is None else out.unionByName(scored)
    return out


def _holdout(spark: SparkSession, root: str, split: SplitConfig = SplitConfig(), prep: PrepConfig = PrepConfig()):
    return D.build(spark, read_table(spark, root, "sensor_samples"), prep, split)


def train_logistic(spark: SparkSession, root: str, prep: PrepConfig = PrepConfig()) -> DataFrame:
    """Multinomial logistic regression on train, saved with its scaler and preparation; labels test segments."""
    ds = _holdout(spark, root, prep=prep)
    rows = T.with_features(ds.rows, features=ds.features)
    train = rows.where(F.col("split") == "train")
    model = T.fit_logistic(train, rows.where(F.col("split") == "validate"))
    linear = T.to_linear_model(model, "log_reg_trained", 1, T.scaler_of(ds.stats), **T.settings_of(prep, ds.features))
    R.save_model(spark, linear, work_dir(spark, "models"))
    test = rows.where(F.col("split") == "test")
    return T.predict(model, test).select("segment_id", "label", "prediction")


def train_neural(spark: SparkSession, root: str, prep: PrepConfig = PrepConfig()) -> DataFrame:
    """Multilayer perceptron on train, checkpoint by validation F1, saved with its scaler; labels test
    segments."""
    ds = _holdout(spark, root, prep=prep)
    rows = T.with_features(ds.rows, features=ds.features)
    model = T.fit_mlp(rows.where(F.col("split") == "train"), rows.where(F.col("split") == "validate"),
                      n_features=prep.window_samples * len(CHANNELS) + len(ds.features))
    network = T.to_network_model(model, "perceptron_trained", 1, T.scaler_of(ds.stats), **T.settings_of(prep, ds.features))
    R.save_model(spark, network, work_dir(spark, "models"))
    return T.predict(model, rows.where(F.col("split") == "test")).select("segment_id", "label", "prediction")


def cross_validate(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """A fresh logistic model per fold, fitted on the fold's train split with the fold's
    scaler and evaluated on its validation split."""
    ds = _holdout(spark, root, SplitConfig(k_folds=k))
    rows = T.with_features(ds.rows)
    results = []
    for fold in range(k):
        part = rows.where(F.col("fold") == fold)
        model = T.fit_logistic(part.where(F.col("split") == "train"))
        metrics = T.evaluate(model, part.where(F.col("split") == "validate")).first()
        results.append((fold, int(metrics["segments"] or 0), metrics["accuracy"], metrics["weighted_f1"]))
    return spark.createDataFrame(results, "fold int, segments bigint, accuracy double, weighted_f1 double")


def refit_and_test(spark: SparkSession, root: str, prep: PrepConfig = PrepConfig()) -> DataFrame:
    """Fit on train_all with the train_all scaler, save it, evaluate once on test."""
    ds = _holdout(spark, root, prep=prep)
    rows = T.with_features(ds.rows, features=ds.features)
    model = T.fit_logistic(rows.where(F.col("split") == "train_all"))
    linear = T.to_linear_model(model, "log_reg_refit", 1, T.scaler_of(ds.stats, scope="train_all"), **T.settings_of(prep, ds.features))
    R.save_model(spark, linear, work_dir(spark, "models"))
    return T.evaluate(model, rows.where(F.col("split") == "test"))


def train_and_predict(spark: SparkSession, root: str) -> DataFrame:
    """A perceptron with spectral and correlation features, fitted on the store, saved, loaded by name, and applied to every
    valid archive of the drop folder. The other archives are written with their reasons as the table `rejects` of the job's folder."""
    out = work_dir(spark, "train-and-predict")
    found = releases.train_and_predict(spark, read_table(spark, root, "sensor_samples"), read_table(spark, root, "recording_files"), f"{out}/models")
    found.rejects.write.parquet(f"{out}/rejects")
    return found.rows


def release_model(spark: SparkSession, root: str) -> DataFrame:
    """A new linear classifier against the newest stored log_reg on held-out sessions; the better one becomes current."""
    return releases.release_model(spark, read_table(spark, root, "sensor_samples"), _registry(spark, root), f"{work_dir(spark, 'release')}/models")


def predict_recordings(spark: SparkSession, root: str, stop=DEFAULT_STOP) -> DataFrame:
    """One activity per valid archive of the drop folder under the newest log_reg model, from its samples
    before `stop`. The other archives are written with their reasons as the table `rejects` of the job's folder."""
    model = R.pick_model(_registry(spark, root), "log_reg", None)
    found = predict_files(spark, read_table(spark, root, "recording_files"), model, stop)
    found.rejects.write.parquet(os.path.join(work_dir(spark, "predictions"), "rejects"))
    return found.rows


def prediction_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Predicted activity against the path label for every labelled archive of the drop
    folder, under the newest log_reg model."""
    return agreement_of(predict_recordings(spark, root))


def vote_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Labelled archives per (path label, recording-level prediction)."""
    return confusion_of(prediction_agreement(spark, root))
