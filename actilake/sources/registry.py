"""Saved activity classifiers: the registry table and a model store on Parquet.

A model row carries everything scoring needs: channel order, class labels, scaler center and
scale per channel, the time-major weight matrix, bias, and the rate and window it was
trained on. A model is a fixed-size parameter set, so it is read to the driver and shipped
to tasks as a broadcast value. A multilayer perceptron has no such weights: its row refers to
the network that MLlib saved beside it. A model made elsewhere is any Python function from segments to
logits; its row holds the function itself, so load such models only from stores you trust.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark import cloudpickle
from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class LinearModel:
    model_name: str
    version: int
    channels: list
    labels: list
    center: list
    scale: list
    weights: np.ndarray          # (classes, window * channels), index t * C + c
    bias: np.ndarray
    rate_hz: int = 50
    window_samples: int = 251
    kind: str = "linear"
    preprocessing: dict = field(default_factory=dict)
    features: list = field(default_factory=list)     # scalar columns after the samples; scaled like channels
    network: MultilayerPerceptronClassificationModel | None = None    # takes the place of weights and bias
    function: Callable[[np.ndarray], np.ndarray] | None = None    # so does this: float32 (segments, window, channels) to logits

    def scaler_values(self) -> dict[str, tuple[float, float]]:
        out = {}
        for c, a, b in zip([*self.channels, *self.features], self.center, self.scale):
            out[c] = (float(a), 1.0 if b in (None, 0, 0.0) else float(b))
        return out


def model_from_row(row) -> LinearModel:
    d = row.asDict()
    prep = d.get("preprocessing")
    return LinearModel(
        model_name=d["model_name"], version=int(d["version"]), channels=list(d["channels"]),
        labels=list(d["labels"]), center=list(d["center"]), scale=list(d["scale"]),
        weights=np.asarray(d["weights"], dtype=float), bias=np.asarray(d["bias"], dtype=float),
        rate_hz=int(d["rate_hz"]), window_samples=int(d["window_samples"]), kind=d.get("kind", "linear"),
        preprocessing=json.loads(prep) if prep else {}, features=list(d.get("features") or []),
        function=cloudpickle.loads(d["function"]) if d.get("function") else None)


def own_model(name: str, version: int, function: Callable[[np.ndarray], np.ndarray], like: LinearModel) -> LinearModel:
    """A model that the user brings, with the scaler, preparation, channels and labels of another one."""
    return replace(like, model_name=name, version=version, kind="function", function=function, network=None, features=[],
                   center=like.center[:len(like.channels)], scale=like.scale[:len(like.channels)], weights=np.zeros((0, 0)), bias=np.zeros(0))


def pick_model(registry: DataFrame, model_name: str, version: int | None = None) -> LinearModel:
    """The registry row (model_name, version); the highest version when none is given.
    An unknown name or version is an error."""
    rows = registry.where(F.col("model_name") == model_name)
    if version is not None:
        rows = rows.where(F.col("version") == version)
    row = rows.orderBy(F.col("version").desc()).limit(1).collect()
    if not row:
        raise KeyError(f"no saved model {model_name!r}" + (f" version {version}" if version is not None else ""))
    return model_from_row(row[0])


def save_model(spark: SparkSession, model: LinearModel, store_dir: str) -> str:
    """Save a model with its scaler, preprocessing, rate, window and channel order as one row
    in `<store_dir>/<name>/version=<v>`. A network must have a version of its own: none is replaced."""
    target = os.path.join(store_dir, model.model_name, f"version={model.version}")
    if model.network is not None:
        model.network.save(_network_path(store_dir, model))
    row = {
        "model_name": model.model_name, "kind": model.kind, "rate_hz": model.rate_hz,
        "window_samples": model.window_samples, "channels": list(model.channels),
        "features": list(model.features), "labels": list(model.labels), "center": [float(x) for x in model.center],
        "scale": [float(x) for x in model.scale],
        "weights": [[float(x) for x in r] for r in np.asarray(model.weights)],
        "bias": [float(x) for x in np.asarray(model.bias)],
        "preprocessing": json.dumps(model.preprocessing, sort_keys=True),
        "function": cloudpickle.dumps(model.function) if model.function else None,
    }
    schema = ("model_name string, kind string, rate_hz int, window_samples int, channels array<string>, "
              "features array<string>, labels array<string>, center array<double>, scale array<double>, weights array<array<double>>, "
              "bias array<double>, preprocessing string, function binary")
    spark.createDataFrame([row], schema).coalesce(1).write.mode("overwrite").parquet(target)
    return target


def _network_path(store_dir: str, model: LinearModel) -> str:
    return os.path.join(store_dir, "networks", model.model_name, str(model.version))
