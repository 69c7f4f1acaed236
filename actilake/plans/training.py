"""Training and evaluating segment classifiers with Spark MLlib.

Features are the time-major flattening of the scaled segment (t * C + c), the layout the
saved linear models use. Multinomial logistic regression is fitted without a penalty by
full-batch gradient descent (an MLlib perceptron with no hidden layer); the non-linear classifier
is a multilayer perceptron whose checkpoint (iteration budget) is chosen by weighted F1 on the
validation split only.
"""

from __future__ import annotations

from dataclasses import asdict

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actilake.config import PrepConfig
from actilake.operators.scoring import accuracy_and_f1, decode_label, label_id, segment_vector
from actilake.schema import CHANNELS, LABELS
from actilake.sources.registry import LinearModel


def with_features(rows: DataFrame, channels=CHANNELS, features=()) -> DataFrame:
    """Add `features` (flattened segment and its feature columns as a vector) and `label_idx` (class id as double)."""
    return rows.withColumn("features", segment_vector(channels, features)).withColumn(
        "label_idx", label_id(F.col("label")).cast("double"))


def _classes(train: DataFrame) -> list[int]:
    return sorted(int(r[0]) for r in train.select("label_idx").distinct().collect() if r[0] is not None)


def _constant(df: DataFrame, class_id: int | None) -> DataFrame:
    return df.withColumn("prediction_idx", F.lit(class_id).cast("double"))


# Softmax regression is trained by full-batch gradient descent: every iteration is one
# distributed pass that sums the gradient over all training segments. Plain gradient steps
# from small weights keep the model near the class-mean directions; a quasi-Newton solver on thousands of raw features and few
# segments without a penalty fits noise instead. The stopping point is chosen on the
# validation split when there is one.
LOGISTIC_STEP = 0.1
LOGISTIC_BUDGETS = (10, 30, 100)
DEFAULT_LOGISTIC_ITER = 100


def _softmax_regression(n_features: int, max_iter: int, step: float, seed: int):
    """An affine layer straight into softmax: multinomial logistic regression, unpenalised."""
    return MultilayerPerceptronClassifier(featuresCol="features", labelCol="label_idx",
                                          layers=[n_features, len(LABELS)], solver="gd", stepSize=step,
                                          maxIter=max_iter, seed=seed, predictionCol="prediction_idx",
                                          probabilityCol="_prob", rawPredictionCol="_raw")


def fit_logistic(train: DataFrame, validate: DataFrame | None = None, budgets=LOGISTIC_BUDGETS,
                 max_iter: int = DEFAULT_LOGISTIC_ITER, step: float = LOGISTIC_STEP, seed: int = 1337):
    """Unpenalised multinomial logistic regression; None when the training set is empty and
    a constant class id when it holds one class. With validation rows, the iteration budget
    (the stopping point) with the best validation weighted F1 is kept; without, `max_iter`."""
    classes = _classes(train)
    if not classes:
        return None
    if len(classes) == 1:
        return classes[0]
    fit_rows = train.where(F.col("label_idx").isNotNull())
    n_features = len(fit_rows.select("features").first()[0])
    if validate is None or validate.isEmpty():
        return _softmax_regression(n_features, max_iter, step, seed).fit(fit_rows)
    best, best_f1 = None, None
    for budget in budgets:
        model = _softmax_regression(n_features, budget, step, seed).fit(fit_rows)
        f1 = evaluate(model, validate).first()["weighted_f1"]
        if best_f1 is None or (f1 is not None and f1 > best_f1):
            best, best_f1 = model, f1
    return best


def linear_weights(model) -> tuple[np.ndarray, np.ndarray]:
    """(weights classes x features, bias) of a fitted softmax regression. The affine layer
    stores its matrix column by column (outputs vary fastest), then the bias."""
    n_in, n_out = model.getLayers()
    flat = model.weights.toArray()
    weights = flat[: n_in * n_out].reshape(n_in, n_out).T
    return weights, flat[n_in * n_out: n_in * n_out + n_out]


def fit_mlp(train: DataFrame, validate: DataFrame | None, n_features: int, hidden: int = 32,
            budgets=(25, 50, 100), seed: int = 1337):
    """Multilayer perceptron (features -> hidden -> classes), fitted by cross-entropy; of the
    iteration budgets, the one with the best validation weighted F1 is kept (the largest when
    there is no validation data)."""
    classes = _classes(train)
    if not classes:
        return None
    if len(classes) == 1:
        return classes[0]
    best, best_f1 = None, None
    has_val = validate is not None and not validate.isEmpty()
    for budget in budgets if has_val else budgets[-1:]:
        mlp = MultilayerPerceptronClassifier(featuresCol="features", labelCol="label_idx",
                                             layers=[n_features, hidden, len(LABELS)], maxIter=budget, seed=seed,
                                             predictionCol="prediction_idx", probabilityCol="_prob",
                                             rawPredictionCol="_raw")
        model = mlp.fit(train.where(F.col("label_idx").isNotNull()))
        if not has_val:
            best = model
            continue
        f1 = evaluate(model, validate).first()["weighted_f1"]
        if best_f1 is None or (f1 is not None and f1 > best_f1):
            best, best_f1 = model, f1
    return best


def predict(model, rows: DataFrame) -> DataFrame:
    """Add `prediction` (label) from a fitted model, a constant class id or None."""
    if model is None or isinstance(model, int):
        out = _constant(rows, model)
    else:
        out = model.transform(rows).drop("_prob", "_raw")
    return out.withColumn("prediction", decode_label(F.col("prediction_idx").cast("int")))


def evaluate(model, rows: DataFrame) -> DataFrame:
    return accuracy_and_f1(predict(model, rows), "label", "prediction")


def settings_of(prep: PrepConfig, features: tuple) -> dict:
    """What a saved model keeps, so that prediction prepares recordings in the same way."""
    return {"preprocessing": asdict(prep), "rate_hz": prep.rate_hz, "window": prep.window_samples, "features": features}


def scaler_of(stats: DataFrame, fold=None, scope: str = "train") -> dict:
    """center and scale per column of one scope."""
    rows = stats.where((F.col("scope") == scope) & (F.col("fold").isNull() if fold is None else F.col("fold") == fold))
    return {r["channel"]: (r["center"], r["scale"]) for r in rows.collect()}


def to_linear_model(model, name: str, version: int, scaler: dict[str, tuple[float, float]],
                    channels=CHANNELS, rate_hz: int = 50, window: int = 251, preprocessing=None, features=()) -> LinearModel:
    """A fitted logistic regression as a saved linear model: weights padded to all classes
    (absent classes get a bias that never wins), with its scaler and the order of channels and features."""
    n_in = window * len(channels) + len(features)
    weights = np.zeros((len(LABELS), n_in))
    bias = np.full(len(LABELS), -1e9)
    if isinstance(model, int):
        bias[model] = 0.0
    elif model is not None:
        coef, icpt = linear_weights(model)
        weights[: coef.shape[0]] = coef
        bias[: icpt.shape[0]] = icpt
    center = [scaler.get(c, (0.0, 1.0))[0] or 0.0 for c in (*channels, *features)]  # none for a column without values
    scale = [scaler.get(c, (0.0, 1.0))[1] for c in (*channels, *features)]
    return LinearModel(name, version, list(channels), list(LABELS), center, scale, weights, bias,
                       rate_hz, window, "linear", dict(preprocessing or {}), list(features))


def to_network_model(model, name: str, version: int, scaler: dict[str, tuple[float, float]], **settings) -> LinearModel:
    """A fitted perceptron as a saved model with its scaler and channel order. A training set without
    two classes gives no network but a constant answer, which a linear model states as well."""
    saved = to_linear_model(model if isinstance(model, int) else None, name, version, scaler, **settings)
    if model is not None and not isinstance(model, int):
        saved.kind, saved.network, saved.weights, saved.bias = "perceptron", model, np.zeros((0, 0)), np.zeros(0)
    return saved
