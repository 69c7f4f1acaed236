"""Spectral features of every segment channel from one shared magnitude spectrum.

The DFT magnitudes (bins 0..N div 2, no mean removal or taper) are computed once per channel
in an Arrow-batched UDF; every feature is then a native array expression over that column,
so the eight features of a channel share one transform. Welch band power needs its own
tapered blocks and comes from a second batched UDF.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actilake.functions import signal_kernels as K
from actilake.operators.smoothing import batch_rows
from actilake.schema import CHANNELS

SPECTRUM_TYPE = T.StructType([
    T.StructField("m", T.ArrayType(T.DoubleType())),
    T.StructField("key", T.ArrayType(T.DoubleType())),
])


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _magnitude(col: pd.Series) -> pd.Series:
    """|rfft| of each array."""
    return batch_rows(col, K.rfft_magnitude_rows)


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _rank_key(col: pd.Series) -> pd.Series:
    """Magnitudes rounded to 9 significant digits, for ranking bins without rounding noise."""
    return batch_rows(col, K.round_significant)


# Marked non-deterministic only to keep the optimizer from copying the calls into every
# feature expression that reads the spectrum; the kernels are deterministic.
magnitude_udf = _magnitude.asNondeterministic()
rank_key_udf = _rank_key.asNondeterministic()


def band_power_udf(rate_hz: float = 50.0, low_hz: float = 0.5, high_hz: float = 5.0, block: int = 251):
    @F.pandas_udf(T.DoubleType())
    def band(col: pd.Series) -> pd.Series:
        def kernel(x: np.ndarray) -> np.ndarray:
            freqs, dens = K.welch_density_rows(x, rate_hz, block)
            sel = (freqs >= low_hz) & (freqs <= high_hz)
            return dens[:, sel].sum(axis=1)
        res = batch_rows(col, lambda x: kernel(x)[:, None])
        return res.map(lambda v: None if v is None else float(v[0]))
    return band.asNondeterministic()


def long_channels(segments: DataFrame, channels=CHANNELS, keep=("segment_id",)) -> DataFrame:
    """One row per segment and channel: the channel name and its array as `x`."""
    stacked = F.array(*[F.struct(F.lit(c).alias("channel"), F.col(c).alias("x")) for c in channels])
    return segments.select(*keep, F.inline(stacked))


def with_spectrum(long_df: DataFrame) -> DataFrame:
    """Add `m` (magnitudes) and `n` (array length) to a long channel table."""
    return long_df.withColumn("m", magnitude_udf("x")).withColumn("n", F.size("x"))


def _freq(k: Column, n: Column, rate_hz: float) -> Column:
    return k.cast("double") * F.lit(float(rate_hz)) / n.cast("double")


def magnitude_spectrum(segments: DataFrame, rate_hz: float = 50.0, channels=CHANNELS) -> DataFrame:
    """One row per segment, channel and bin: bin, frequency_hz, magnitude."""
    spec = with_spectrum(long_channels(segments, channels))
    out = spec.select("segment_id", "channel", "n", F.posexplode("m").alias("bin", "magnitude"))
    return out.select("segment_id", "channel", F.col("bin").cast("int").alias("bin"),
                      _freq(F.col("bin"), F.col("n"), rate_hz).alias("frequency_hz"), "magnitude")


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v)


def _once(value: Column, then) -> Column:
    """then(value), with value computed once and not again in every bin."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def feature_columns(rate_hz: float = 50.0, m: str = "m", n: str = "n",
                    mkey: str = "mkey") -> dict[str, Column]:
    """Spectral features from a magnitude array column `m`, its rounded copy `mkey` and the
    signal length `n`."""
    mkey_col = F.col(mkey)
    m, n = F.col(m), F.col(n)
    total = _sum(m)
    fk = lambda k: k.cast("double") * F.lit(float(rate_hz)) / n.cast("double")
    centroid = F.try_divide(
        F.aggregate(F.zip_with(m, F.sequence(F.lit(0), F.size(m) - 1), lambda v, k: v * fk(k)),
                    F.lit(0.0), lambda a, v: a + v), total)
    centroid = F.when(total != 0, centroid)
    spread_num = _once(centroid, lambda mid: F.aggregate(
        F.zip_with(m, F.sequence(F.lit(0), F.size(m) - 1), lambda v, k: (fk(k) - mid) * (fk(k) - mid) * v),
        F.lit(0.0), lambda a, v: a + v))
    spread = F.when(total != 0, F.sqrt(spread_num / total))
    entropy = _once(total, lambda t: F.when(t != 0, -F.aggregate(
        F.transform(m, lambda v: (v / t) * F.log2(v / t + F.lit(1e-10))), F.lit(0.0), lambda a, v: a + v)))
    energy = F.aggregate(m, F.lit(0.0), lambda a, v: a + v * v)
    flux = F.sqrt(F.aggregate(
        F.zip_with(F.slice(m, 2, F.size(m) - 1), F.slice(m, 1, F.size(m) - 1), lambda a, b: (a - b) * (a - b)),
        F.lit(0.0), lambda acc, v: acc + v))
    # Bins ranked by rounded magnitude, ties to the lower bin; the top three ascending.
    ranked = F.array_sort(
        F.zip_with(mkey_col, F.sequence(F.lit(0), F.size(m) - 1),
                   lambda v, k: F.struct((-v).alias("neg"), k.alias("k"))))
    top = F.slice(ranked, 1, 3)
    peak = lambda i: top[2 - i]["k"]
    cols = {
        "dominant_hz": fk(ranked[0]["k"]),
        "energy": energy,
        "entropy": entropy,
        "centroid_hz": centroid,
        "spread_hz": spread,
        "flux": flux,
    }
    for i in range(3):
        cols[f"peak_{i}_magnitude"] = F.element_at(m, peak(i) + 1)
        cols[f"peak_{i}_frequency"] = fk(peak(i))
    return cols


def spectral_table(segments: DataFrame, rate_hz: float = 50.0, channels=CHANNELS,
                   with_band_power: bool = True) -> DataFrame:
    """One row per segment and channel with every spectral feature."""
    spec = with_spectrum(long_channels(segments, channels)).withColumn("mkey", rank_key_udf("m"))
    cols = feature_columns(rate_hz)
    if with_band_power:
        cols["band_power"] = band_power_udf(rate_hz)(F.col("x"))
    return spec.select("segment_id", "channel", *[v.alias(k) for k, v in cols.items()])


def spectral_feature(segments: DataFrame, names: list[str], rate_hz: float = 50.0,
                     channels=CHANNELS) -> DataFrame:
    """Selected spectral features per segment and channel."""
    spec = with_spectrum(long_channels(segments, channels))
    needs_key = any(n.startswith("peak") or n == "dominant_hz" for n in names)
    if needs_key:
        spec = spec.withColumn("mkey", rank_key_udf("m"))
    cols = feature_columns(rate_hz) if names != ["band_power"] else {}
    if "band_power" in names:
        cols["band_power"] = band_power_udf(rate_hz)(F.col("x"))
    return spec.select("segment_id", "channel", *[cols[k].alias(k) for k in names])


# Wide feature names per channel, in the order the training tables carry them.
WIDE_FEATURES = ("dominant_frequency", "spectral_energy", "spectral_entropy", "spectral_centroid",
                 "spectral_spread", "band_power", "peak_0_magnitude", "peak_0_frequency",
                 "peak_1_magnitude", "peak_1_frequency", "peak_2_magnitude", "peak_2_frequency",
                 "spectral_flux")


def summary_udf(rate_hz: float = 50.0):
    """All features of all channels of a segment in one array, channel by channel."""
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def summary(*channels: pd.Series) -> pd.Series:
        rows = [K.spectral_summary_rows(np.stack(row).astype(float), rate_hz).ravel() for row in zip(*channels)]
        return pd.Series([[None if np.isnan(v) else float(v) for v in row] for row in rows], dtype=object)
    return summary.asNondeterministic()


def spectral_features(segments: DataFrame, rate_hz: float = 50.0, channels=CHANNELS) -> DataFrame:
    """Wide form: the segment row plus 13 columns `<channel>_<feature>` per channel, from one call per segment."""
    names = [f"{c}_{f}" for c in channels for f in WIDE_FEATURES]
    found = segments.withColumn("_spectral", summary_udf(rate_hz)(*[F.col(c) for c in channels]))
    return found.withColumns({name: F.col("_spectral")[i] for i, name in enumerate(names)}).drop("_spectral")
