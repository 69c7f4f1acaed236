"""Pearson correlations between the channels of each segment.

One Arrow-batched kernel computes the full 16 x 16 matrix of a batch of segments with
population moments; a channel whose smallest and largest values are equal is constant and
gives null correlations (also on the diagonal).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actilake.schema import CHANNELS


def _corr_batch(arrays: list[np.ndarray]) -> np.ndarray:
    """arrays: per channel a (batch, N) block. Returns (batch, C*C) correlations, NaN where null."""
    x = np.stack(arrays, axis=1)  # batch, C, N
    centred = x - x.mean(axis=2, keepdims=True)
    cov = np.einsum("bcn,bdn->bcd", centred, centred) / x.shape[2]
    var = np.einsum("bcc->bc", cov)
    constant = x.max(axis=2) == x.min(axis=2)
    std = np.sqrt(np.where(constant, np.nan, var))
    r = cov / (std[:, :, None] * std[:, None, :])
    return np.clip(r, -1.0, 1.0).reshape(x.shape[0], -1)


def correlation_udf(n_channels: int):
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def corr(*cols: pd.Series) -> pd.Series:
        size = len(cols[0])
        out = np.empty(size, dtype=object)
        lengths = np.array([len(v) for v in cols[0].to_numpy()])
        for n in np.unique(lengths):
            idx = np.nonzero(lengths == n)[0]
            blocks = [np.vstack([np.asarray(col.iat[i], dtype=float) for i in idx]) for col in cols]
            res = _corr_batch(blocks)
            for j, i in enumerate(idx):
                out[i] = [None if np.isnan(v) else float(v) for v in res[j]]
        return pd.Series(out)
    return corr.asNondeterministic()


def correlation_array(channels=CHANNELS):
    """Column expression: the row-major C x C matrix of a segment's channels."""
    return correlation_udf(len(channels))(*[F.col(c) for c in channels])


def correlation_matrix(segments: DataFrame, channels=CHANNELS) -> DataFrame:
    """Long form: one row per segment and ordered channel pair, diagonal included."""
    names = F.array(*[F.lit(c) for c in channels])
    k = len(channels)
    exploded = segments.select("segment_id", F.posexplode(correlation_array(channels)).alias("pos", "r"))
    return exploded.select(
        "segment_id",
        F.element_at(names, F.floor(F.col("pos") / k).cast("int") + 1).alias("channel_a"),
        F.element_at(names, (F.col("pos") % k).cast("int") + 1).alias("channel_b"),
        "r")


def channel_correlations(segments: DataFrame, channels=CHANNELS) -> DataFrame:
    """Wide form: `<a>_<b>_correlation` for every ordered pair a != b (240 for 16 channels)."""
    df = segments.withColumn("_corr", correlation_array(channels))
    k = len(channels)
    cols = {}
    for i, a in enumerate(channels):
        for j, b in enumerate(channels):
            if i != j:
                cols[f"{a}_{b}_correlation"] = F.col("_corr")[i * k + j]
    return df.withColumns(cols).drop("_corr")
