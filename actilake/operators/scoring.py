"""Scoring segments with saved classifiers, majority votes and evaluation metrics."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, predict_batch_udf, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actilake.operators.scaling import affine, apply_constants
from actilake.schema import CHANNELS, LABELS
from actilake.sources.registry import LinearModel


def label_id(label: Column) -> Column:
    """Fixed class id of an activity label (walking 0 ... climbing 4), null otherwise."""
    mapping = F.create_map(*[x for i, name in enumerate(LABELS) for x in (F.lit(name), F.lit(i))])
    return F.try_element_at(mapping, label)


def decode_label(class_id: Column, labels=LABELS) -> Column:
    return F.try_element_at(F.array(*[F.lit(x) for x in labels]), class_id + 1)


def one_hot(idx: Column, width: int = len(LABELS), dtype: str = "float") -> Column:
    return F.when(idx.isNotNull(), F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)), lambda j: F.when(j == idx, 1).otherwise(0).cast(dtype)))


def linear_logits_udf(spark, model: LinearModel):
    """Arrow-batched logits of a linear model over the segment channel arrays, in the model's
    channel order: bias + W @ x, x the time-major flattening (t * C + c) of the segment, followed by the
    model's features if it has any (an array column after those of the channels)."""
    n_channels = len(model.channels)
    params = spark.sparkContext.broadcast((np.asarray(model.weights, dtype=float),
                                           np.asarray(model.bias, dtype=float), int(model.window_samples)))

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def logits(*cols: pd.Series) -> pd.Series:
        w, b, window = params.value
        extra, cols = cols[n_channels:], cols[:n_channels]
        size = len(cols[0])
        out = np.empty(size, dtype=object)
        ok = [i for i in range(size)
              if all(col.iat[i] is not None and len(col.iat[i]) == window for col in cols)]
        if ok:
            x = np.stack([np.vstack([np.asarray(col.iat[i], dtype=float) for i in ok]) for col in cols], axis=2)
            flat = np.hstack([x.reshape(len(ok), -1), *(np.vstack([f.iat[i] for i in ok]) for f in extra)])
            res = flat @ w.T + b
            for j, i in enumerate(ok):
                out[i] = res[j].tolist()
        for i in set(range(size)) - set(ok):
            out[i] = None
        return pd.Series(out)
    # Non-deterministic only so the optimizer does not copy the call into the argmax and
    # label expressions that read the logits.
    return logits.asNondeterministic()


def feature_array(features) -> Column:
    """Scaled features of a segment as an array. One without a value, such as the correlation of a constant
    channel, counts as 0."""
    return F.array(*[F.coalesce(F.nanvl(F.col(f).cast("double"), F.lit(0.0)), F.lit(0.0)) for f in features])


def time_major(channels=CHANNELS, kind: str = "double") -> Column:
    """A segment's channel arrays as one array, index t * C + c."""
    zipped = F.arrays_zip(*[F.col(c) for c in channels])
    return F.flatten(F.transform(zipped, lambda s: F.array(*[s[c].cast(kind) for c in channels])))


def segment_vector(channels=CHANNELS, features=()) -> Column:
    """A segment's channel arrays as one vector, time-major, followed by its features."""
    samples = time_major(channels)
    return array_to_vector(F.concat(samples, feature_array(features)) if features else samples)


def function_logits(model: LinearModel, batch_size: int = 256) -> Column:
    """Logits from the model's own function, which gets float32 batches of (segments, window, channels)."""
    function = model.function
    apply = predict_batch_udf(lambda: function, return_type=T.ArrayType(T.DoubleType()), batch_size=batch_size,
                              input_tensor_shapes=[[model.window_samples, len(model.channels)]])
    return apply.asNondeterministic()(time_major(model.channels, "float"))


def score_segments(segments: DataFrame, model: LinearModel, keep=("segment_id",)) -> DataFrame:
    """Scale by the model's statistics (matched by name), then logits, class id (argmax, lowest id on ties)
    and the decoded prediction. The segments must have the columns of the model's features."""
    values = model.scaler_values()
    scaled = apply_constants(segments, values, model.channels).withColumns(
        {f: affine(*map(F.lit, values[f]))(F.col(f)) for f in model.features})
    if model.network is not None:
        inputs = scaled.select(*keep, segment_vector(model.channels, model.features).alias(model.network.getFeaturesCol()))
        scored = model.network.transform(inputs).select(
            *keep, vector_to_array(model.network.getRawPredictionCol()).alias("logits"))
    elif model.function is not None:
        scored = scaled.select(*keep, function_logits(model).alias("logits"))
    else:
        fn = linear_logits_udf(segments.sparkSession, model)
        inputs = [*map(F.col, model.channels), *([feature_array(model.features)] if model.features else [])]
        scored = scaled.select(*keep, fn(*inputs).alias("logits"))
    cls = (F.array_position(F.col("logits"), F.array_max("logits")) - 1).cast("int")
    return scored.select(*keep, "logits", cls.alias("class_id"),
                         decode_label(cls, model.labels).alias("prediction"))


def majority_vote(scored: DataFrame, key: str = "session_id") -> DataFrame:
    """Most frequent prediction per key, ties to the alphabetically smallest label.
    A key's candidates are its distinct predictions (at most the number of classes)."""
    counts = scored.where(F.col("prediction").isNotNull()).groupBy(key, "prediction").agg(F.count("*").alias("votes"))
    best = counts.groupBy(key).agg(F.min(F.struct((-F.col("votes")).alias("neg"), F.col("prediction"))).alias("_b"))
    return best.select(key, F.col("_b.prediction").alias("prediction"), (-F.col("_b.neg")).alias("votes"))


def accuracy_and_f1(pairs: DataFrame, truth: str = "label", predicted: str = "prediction", by=()) -> DataFrame:
    """Accuracy and support-weighted F1 over the whole set (rows with a true label), or for each value of the `by` columns,
    which must not be null. They come from a confusion table of at most classes x classes cells for each set."""
    known = pairs.where(F.col(truth).isNotNull())
    conf = known.groupBy(*by, F.col(truth).alias("t"), F.col(predicted).alias("p")).agg(F.count("*").alias("n"))
    hit = F.when(F.col("t") == F.col("p"), F.col("n")).otherwise(0)
    true_n = conf.groupBy(*by, "t").agg(F.sum("n").alias("support"), F.sum(hit).alias("tp"))
    pred_n = conf.where(F.col("p").isNotNull()).groupBy(*by, F.col("p").alias("t")).agg(F.sum("n").alias("predicted"))
    per = true_n.join(pred_n, [*by, "t"], "left")
    prec = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    rec = F.col("tp") / F.col("support")
    f1 = F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(0.0)
    return per.groupBy(*by).agg(F.sum("support").cast("long").alias("segments"),
                                (F.sum("tp") / F.sum("support")).alias("accuracy"),
                                (F.sum(f1 * F.col("support")) / F.sum("support")).alias("weighted_f1"))


def cross_entropy(scored: DataFrame, label_col: str = "label") -> DataFrame:
    """Mean of logsumexp(logits) - logits[label id] (numerically stable)."""
    top = F.array_max("logits")
    lse = top + F.log(F.aggregate(F.col("logits"), F.lit(0.0), lambda a, v: a + F.exp(v - top)))
    per = lse - F.element_at(F.col("logits"), label_id(F.col(label_col)) + 1)
    return scored.where(label_id(F.col(label_col)).isNotNull()).agg(
        F.count("*").alias("segments"), F.avg(per).alias("loss"))


def assemble_tensors(segments: DataFrame, channels=CHANNELS, keep=("segment_id",)) -> DataFrame:
    """Per segment: float32 time x channel matrix, its time-major flattening, label id, one-hot."""
    zipped = F.arrays_zip(*[F.col(c) for c in channels])
    tensor = F.transform(zipped, lambda s: F.array(*[s[c] for c in channels]).cast("array<float>"))
    lid = label_id(F.col("label"))
    return (segments.select(*keep, tensor.alias("tensor"), lid.alias("label_id"))
            .select(*keep, "tensor", F.flatten("tensor").alias("flat"), "label_id",
                    one_hot(F.col("label_id"), dtype="float").alias("one_hot")))
