"""Per-segment smoothing of every channel array: Butterworth, wavelet, moving average or none.

Each segment is smoothed on its own, so a sample shared by two overlapping segments can take
two values. The kernels are vectorised over an Arrow batch of segments (one matrix product
per batch and channel).
"""

from __future__ import annotations

from typing import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actilake.config import PrepConfig
from actilake.functions import signal_kernels as K
from actilake.schema import CHANNELS

METHODS = ("butterworth", "wavelet", "moving_avg", "none")


def batch_rows(series: pd.Series, kernel: Callable[[np.ndarray], np.ndarray]) -> pd.Series:
    """Apply a row-batch kernel to a Series of equal-length arrays, grouping by length."""
    values = series.to_numpy()
    out = np.empty(len(values), dtype=object)
    lengths = np.array([-1 if v is None else len(v) for v in values])
    for n in np.unique(lengths):
        idx = np.nonzero(lengths == n)[0]
        if n < 0:
            out[idx] = None
            continue
        block = np.vstack([np.asarray(values[i], dtype=float) for i in idx]) if n else np.zeros((len(idx), 0))
        result = kernel(block)
        for j, i in enumerate(idx):
            out[i] = result[j]
    return pd.Series(out)


def _array_udf(kernel: Callable[[np.ndarray], np.ndarray]):
    """An array-to-array pandas UDF. It is marked non-deterministic only so that the optimizer
    never copies the call into every expression that reads its result (the kernels themselves
    are deterministic)."""
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def apply(col: pd.Series) -> pd.Series:
        return batch_rows(col, kernel)
    return apply.asNondeterministic()


def keep_constant(x: np.ndarray, smooth: np.ndarray) -> np.ndarray:
    """Smoothed rows, but constant ones as they were: rounding must not make them vary."""
    return np.where((x == x[:, :1]).all(axis=1, keepdims=True), x, smooth)


def butterworth_udf(order: int = 4, cutoff_hz: float = 6.0, rate_hz: float = 50.0):
    """Zero-phase Butterworth low-pass of an array column; arrays of 3*(order+1) or fewer
    samples are rejected with an error."""
    def kernel(x: np.ndarray) -> np.ndarray:
        pad = 3 * (order + 1)
        if x.shape[1] <= pad:
            raise ValueError(f"Butterworth smoothing needs more than {pad} samples, got {x.shape[1]}")
        smooth = x @ K.butterworth_matrix(x.shape[1], order, float(cutoff_hz), float(rate_hz)).T
        return keep_constant(x, smooth)
    return _array_udf(kernel)


def wavelet_udf(wavelet: str = "db4", level: int = 1, threshold: float | None = None):
    if wavelet not in K.WAVELET_DEC_LO:
        raise ValueError(f"unknown wavelet {wavelet!r}; use one of {sorted(K.WAVELET_DEC_LO)}")
    return _array_udf(lambda x: K.wavelet_denoise_rows(x, wavelet, level, threshold))


def moving_average_udf(window: int = 5):
    return _array_udf(lambda x: K.moving_average_rows(x, window))


def smoother(cfg: PrepConfig) -> Callable[[Column], Column] | None:
    """The column function of the configured method; None for 'none'. Unknown names raise."""
    method = cfg.smoothing
    if method == "butterworth":
        return butterworth_udf(cfg.butter_order, cfg.butter_cutoff_hz, float(cfg.rate_hz))
    if method == "wavelet":
        return wavelet_udf(cfg.wavelet, cfg.wavelet_level)
    if method == "moving_avg":
        return moving_average_udf(cfg.moving_avg_window)
    if method == "none":
        return None
    raise ValueError(f"unknown smoothing method {method!r}; use one of {METHODS}")


def smooth_segments(segments: DataFrame, cfg: PrepConfig = PrepConfig(), channels=CHANNELS) -> DataFrame:
    """Replace each channel array by its smoothed version; other columns unchanged."""
    fn = smoother(cfg)
    if fn is None:
        return segments
    return segments.withColumns({c: fn(F.col(c)) for c in channels})


def butterworth_smooth(segments: DataFrame, order: int = 4, cutoff_hz: float = 6.0,
                       rate_hz: float = 50.0, channels=CHANNELS) -> DataFrame:
    fn = butterworth_udf(order, cutoff_hz, rate_hz)
    return segments.withColumns({c: fn(F.col(c)) for c in channels})


def wavelet_denoise(segments: DataFrame, wavelet: str = "db4", level: int = 1,
                    threshold: float | None = None, channels=CHANNELS) -> DataFrame:
    fn = wavelet_udf(wavelet, level, threshold)
    return segments.withColumns({c: fn(F.col(c)) for c in channels})


def moving_average(segments: DataFrame, window: int = 5, channels=CHANNELS) -> DataFrame:
    fn = moving_average_udf(window)
    return segments.withColumns({c: fn(F.col(c)) for c in channels})
