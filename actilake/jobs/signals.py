"""Spectral and correlation jobs over the prepared (smoothed) segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actilake.config import PrepConfig
from actilake.operators import correlation as C
from actilake.operators import spectral as SP
from actilake.plans.prepare import prepare
from actilake.schema import CHANNELS
from actilake.tables import read_table


def _segments(spark: SparkSession, root: str) -> DataFrame:
    return prepare(read_table(spark, root, "sensor_samples"), PrepConfig()).segments


def _feature(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    return SP.spectral_feature(_segments(spark, root), names, float(PrepConfig().rate_hz))


def magnitude_spectrum(spark: SparkSession, root: str) -> DataFrame:
    """One-sided DFT magnitude per segment, channel and bin."""
    return SP.magnitude_spectrum(_segments(spark, root), float(PrepConfig().rate_hz))


def dominant_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of the strongest bin per segment channel (lowest bin on ties)."""
    return _feature(spark, root, ["dominant_hz"])


def spectral_energy(spark: SparkSession, root: str) -> DataFrame:
    """Sum of squared magnitudes per segment channel."""
    return _feature(spark, root, ["energy"])


def spectral_entropy(spark: SparkSession, root: str) -> DataFrame:
    """Entropy in bits of the normalised magnitude spectrum per segment channel."""
    return _feature(spark, root, ["entropy"])


def spectral_centroid(spark: SparkSession, root: str) -> DataFrame:
    """Magnitude-weighted mean frequency per segment channel."""
    return _feature(spark, root, ["centroid_hz"])


def spectral_spread(spark: SparkSession, root: str) -> DataFrame:
    """Magnitude-weighted frequency spread around the centroid per segment channel."""
    return _feature(spark, root, ["spread_hz"])


def band_power(spark: SparkSession, root: str) -> DataFrame:
    """Sum of Welch density bins in 0.5-5 Hz per segment channel."""
    return _feature(spark, root, ["band_power"])


def spectral_peaks(spark: SparkSession, root: str) -> DataFrame:
    """The three largest bins per segment channel, ascending by magnitude."""
    return _feature(spark, root, [f"peak_{i}_{k}" for i in range(3) for k in ("magnitude", "frequency")])


def spectral_flux(spark: SparkSession, root: str) -> DataFrame:
    """Euclidean length of successive bin differences per segment channel."""
    return _feature(spark, root, ["flux"])


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every ordered channel pair per segment, diagonal included."""
    return C.correlation_matrix(_segments(spark, root))


def spectral_features(spark: SparkSession, root: str) -> DataFrame:
    """The segment feature table: per segment, 13 spectral features of each channel as columns
    `<channel>_<feature>` (208 for 16 channels), from one spectrum per channel."""
    wide = SP.spectral_features(_segments(spark, root), float(PrepConfig().rate_hz))
    return wide.drop("time_ns", *CHANNELS)


def channel_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Per segment, the Pearson correlation of every ordered pair of different channels as
    columns `<a>_<b>_correlation` (240 for 16 channels)."""
    return C.channel_correlations(_segments(spark, root)).drop("time_ns", *CHANNELS)
