"""A classifier that can leave out any part of its training data without being fitted again.

Segments are described by a few numbers per channel. A linear discriminant needs only the count, sum and sum of squares of
these numbers for each label, and such sums can be subtracted. So one pass over the segments gives the model for
every device, session or fold that is to be labelled by the others, however many there are. Its means and scales come from the same
sums, so nothing of what is left out reaches the model.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actilake.functions.joins import stored
from actilake.schema import CHANNELS

SMOOTHING = 0.05  # share of the overall variance in that within the labels, for labels with few examples


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _shape(*channels: pd.Series) -> pd.Series:
    """Per channel its mean, and the logarithms of its deviation and of its mean change from sample to sample."""
    out = []
    for row in zip(*channels):
        x = np.stack(row)
        out.append(np.concatenate([x.mean(axis=1), np.log(x.std(axis=1) + 1e-3), np.log(np.abs(np.diff(x)).mean(axis=1) + 1e-4)]))
    return pd.Series(out)


def description(channels=CHANNELS, features=()) -> Column:
    """What the classifier sees of a segment: its channels' shape and any scalar feature columns. A missing one counts as 0."""
    shape = _shape.asNondeterministic()(*channels)
    if not features:
        return shape
    return F.concat(shape, F.array(*[F.coalesce(F.nanvl(F.col(f).cast("double"), F.lit(0.0)), F.lit(0.0)) for f in features]))


def _sums(rows: DataFrame, *by: str) -> DataFrame:
    found = rows.groupBy(*by).agg(Summarizer.metrics("count", "sum", "normL2").summary(array_to_vector("x")).alias("s"))
    squares = F.transform(vector_to_array("s.normL2"), lambda v: v * v)
    return found.select(*by, F.concat(F.array(F.col("s.count").cast("double")), vector_to_array("s.sum"), squares).alias("sums"))


def linear_discriminant(sums: np.ndarray) -> np.ndarray | None:
    """Weights of each label, the constant last, from its [count, sums, sums of squares]; null without examples."""
    n, (total, squares) = sums[:, :1], np.split(sums[:, 1:], 2, axis=1)
    known = n[:, 0] > 0.5
    if not known.any():
        return None
    mean = total / np.maximum(n, 1)
    within = (squares - n * mean**2).sum(axis=0) / n.sum()
    overall = squares.sum(axis=0) / n.sum() - (total.sum(axis=0) / n.sum()) ** 2
    scale = np.maximum(within + SMOOTHING * overall, 1e-9)
    constant = np.log(np.maximum(n, 1e-300) / n.sum()) - (mean**2 / scale).sum(axis=1, keepdims=True) / 2
    return np.where(known[:, None], np.hstack([mean / scale, constant]), np.append(np.zeros(mean.shape[1]), -1e300))


def _best(weights: Column, labels: list[str]) -> Column:
    """The label with the greatest value; of equal ones the first."""
    value = lambda w: F.aggregate(F.zip_with(F.col("x"), w, lambda a, b: F.coalesce(a, F.lit(1.0)) * b), F.lit(0.0), lambda s, v: s + v)
    values = F.transform(weights, value)
    return F.get(F.array(*map(F.lit, labels)), F.array_position(values, F.array_max(values)) - 1)


def _by_label(rows: DataFrame) -> dict[str, np.ndarray]:
    """The sums of each label; there are as many rows as activities."""
    return {r["label"]: np.array(r["sums"]) for r in _sums(rows.where("label is not null"), "label").orderBy("label").collect()}


def label_by_others(rows: DataFrame, group: str) -> DataFrame:
    """Add `prediction`: every row is labelled by a classifier fitted on the rows of all other groups.

    rows has the group, label and x (see `description`). Without rows in other groups the prediction is null.
    """
    rows = stored(rows)
    totals = _by_label(rows)
    labels = list(totals)
    if not labels:
        return rows.withColumn("prediction", F.lit(None).cast("string"))

    @F.pandas_udf(T.ArrayType(T.ArrayType(T.DoubleType())))
    def without(own: pd.Series) -> pd.Series:
        fitted = []
        for parts in own:
            left = np.array([totals[name] for name in labels])
            for part in (p for p in parts if p["label"] is not None):
                left[labels.index(part["label"])] -= np.array(part["sums"])
            weights = linear_discriminant(left)
            fitted.append(None if weights is None else list(weights))
        return pd.Series(fitted)

    own = _sums(rows, group, "label").groupBy(F.col(group).alias("_group")).agg(F.collect_list(F.struct("label", "sums")).alias("own"))
    models = stored(own.select("_group", without("own").alias("_weights")))
    return rows.join(models, F.col(group).eqNullSafe(F.col("_group"))).withColumn("prediction", _best(F.col("_weights"), labels)).drop("_group", "_weights")


def label_by(train: DataFrame, rows: DataFrame) -> DataFrame:
    """Add `prediction` from one classifier fitted on `train` (label and x); null if that has no labelled row."""
    totals = _by_label(train)
    if not totals:
        return rows.withColumn("prediction", F.lit(None).cast("string"))
    weights = linear_discriminant(np.array(list(totals.values())))
    return rows.withColumn("prediction", _best(F.lit(weights.tolist()), list(totals)))
