"""From the store to a classifier in use: trained, saved, loaded by name, and applied or compared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actilake.config import PrepConfig, SplitConfig
from actilake.operators.scoring import accuracy_and_f1, score_segments
from actilake.plans import dataset as D
from actilake.plans import training as T
from actilake.plans.predict import Predictions, predict_recordings
from actilake.schema import CHANNELS
from actilake.sources import registry as R

WITH_FEATURES = PrepConfig(spectral_features=True, correlation_features=True)
NO_LIMIT = 2**63 - 1


def train_and_predict(spark: SparkSession, samples: DataFrame, files: DataFrame, store_dir: str, name: str = "perceptron",
                      prep: PrepConfig = WITH_FEATURES) -> Predictions:
    """Fit a perceptron on all sessions but the test ones, save it as a new version, load it by name, and label every valid archive.

    Archives are prepared, given features and scaled as the saved model says, whatever their date. Their paths' labels are not
    looked at. Without training segments every prediction is null.
    """
    built = D.build(spark, samples, prep)
    rows = T.with_features(built.rows.where("split = 'train_all'"), features=built.features)
    model = T.fit_mlp(rows, None, n_features=prep.window_samples * len(CHANNELS) + len(built.features))
    saved = T.to_network_model(model, name, R.next_version(spark, store_dir, name), T.scaler_of(built.stats, scope="train_all"),
                               **T.settings_of(prep, built.features))
    R.save_model(spark, saved, store_dir)
    found = predict_recordings(spark, files, R.load_model(spark, store_dir, name), NO_LIMIT)
    if model is None:
        found.rows = found.rows.withColumn("prediction", F.lit(None).cast("string"))
    return found


def release_model(spark: SparkSession, samples: DataFrame, registry: DataFrame, store_dir: str, name: str = "log_reg",
                  prep: PrepConfig = PrepConfig(), split: SplitConfig = SplitConfig()) -> DataFrame:
    """Compare a newly fitted linear classifier with the newest stored one on the test sessions, and keep it if it is better.

    `store_dir` gets the registry's versions of the model where it lacks them, and the new one only if its weighted F1 is higher. Versions
    that are there never change. One row per contender, `current` for the one to be used from now on.
    """
    for r in registry.where(F.col("model_name") == name).select("version").distinct().collect():
        if not R.has_version(spark, store_dir, name, r["version"]):
            R.save_model(spark, R.pick_model(registry, name, r["version"]), store_dir)
    old = R.load_model(spark, store_dir, name)
    built = D.build(spark, samples, prep, split.with_(k_folds=None))
    fitted = T.fit_logistic(T.with_features(built.rows.where("split = 'train_all'"), features=built.features))
    new = T.to_linear_model(fitted, name, old.version + 1, T.scaler_of(built.stats, scope="train_all"), **T.settings_of(prep, built.features))
    test = built.unscaled.where("split = 'test'")
    n, scores = test.count(), {}
    for contender, model in (("stored", old), ("new", new if fitted is not None else None)):
        measured = accuracy_and_f1(score_segments(test, model, keep=("segment_id", "label"))).first() if n and model else None
        scores[contender] = (measured["accuracy"], measured["weighted_f1"]) if measured else (None, None)
    wins = scores["new"][1] is not None and scores["new"][1] > scores["stored"][1]
    if wins:
        R.save_model(spark, new, store_dir)
    rows = [(c, m.version, n, *scores[c], (c == "new") == wins) for c, m in (("stored", old), ("new", new))]
    return spark.createDataFrame(rows, "contender string, version int, segments long, accuracy double, weighted_f1 double, current boolean")
