"""Spectral features, correlations and smoothers on arrays with known answers (N = 251, 50 Hz)."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from actilake.functions import signal_kernels as K
from actilake.operators import correlation as C
from actilake.operators import smoothing as SM
from actilake.operators import spectral as SP

N = 251
n = np.arange(N)
SINE = 2 * np.sin(2 * np.pi * 10 * n / N)


def _segments(spark, arrays: dict):
    rows = [(k, [float(x) for x in v]) for k, v in arrays.items()]
    return spark.createDataFrame(rows, "segment_id string, x array<double>")


def _features(spark, arrays):
    df = _segments(spark, arrays)
    out = SP.spectral_table(df, 50.0, channels=("x",))
    return {r["segment_id"]: r.asDict() for r in out.collect()}


def test_sine_features(spark):
    f = _features(spark, {"sine": SINE, "offset": SINE + 5, "zeros": np.zeros(N)})
    s = f["sine"]
    assert s["dominant_hz"] == pytest.approx(500 / 251)
    assert s["centroid_hz"] == pytest.approx(500 / 251)
    assert s["peak_2_magnitude"] == pytest.approx(251)
    assert s["energy"] == pytest.approx(63001)
    assert s["flux"] == pytest.approx(251 * math.sqrt(2))
    assert round(s["band_power"], 2) == 10.04
    assert abs(s["entropy"]) < 1e-4 and abs(s["spread_hz"]) < 1e-4
    o = f["offset"]
    assert o["dominant_hz"] == 0.0
    assert o["peak_2_magnitude"] == pytest.approx(1255) and o["peak_1_magnitude"] == pytest.approx(251)
    assert round(o["band_power"], 2) == 10.04
    z = f["zeros"]
    assert z["energy"] == 0.0 and z["entropy"] is None and z["centroid_hz"] is None and z["spread_hz"] is None


def test_spectrum_matches_direct_dft(spark):
    rng = np.random.default_rng(7)
    x = rng.standard_normal(N)
    df = _segments(spark, {"r": x})
    spec = SP.magnitude_spectrum(df, 50.0, channels=("x",)).orderBy("bin").collect()
    k = np.arange(N // 2 + 1)[:, None]
    direct = np.abs((x[None, :] * np.exp(-2j * np.pi * k * n[None, :] / N)).sum(axis=1))
    assert len(spec) == 126
    assert np.allclose([r["magnitude"] for r in spec], direct, atol=1e-9)
    assert spec[10]["frequency_hz"] == pytest.approx(10 * 50 / 251)


def test_correlations(spark):
    x = np.sin(n / 7.0)
    rows = [("s", [float(v) for v in x], [float(v) for v in 2 * x + 1], [float(v) for v in -x], [3.0] * N)]
    df = spark.createDataFrame(rows, "segment_id string, a array<double>, b array<double>, c array<double>, d array<double>")
    r = {(q["channel_a"], q["channel_b"]): q["r"] for q in C.correlation_matrix(df, ("a", "b", "c", "d")).collect()}
    assert len(r) == 16
    assert r[("a", "b")] == pytest.approx(1.0) and r[("a", "c")] == pytest.approx(-1.0)
    assert r[("a", "d")] is None and r[("d", "d")] is None and r[("a", "a")] == pytest.approx(1.0)
    wide = C.channel_correlations(df, ("a", "b", "c", "d")).first()
    assert wide["a_b_correlation"] == pytest.approx(1.0) and wide["b_a_correlation"] == pytest.approx(1.0)


def test_butterworth_laws(spark):
    df = _segments(spark, {"c": np.full(N, 3.25), "s": np.sin(2 * np.pi * 6 * n / 50)})
    out = {r["segment_id"]: np.array(r["x"]) for r in SM.butterworth_smooth(df, channels=("x",)).collect()}
    assert np.allclose(out["c"], 3.25)
    mid = slice(60, 190)
    gain = np.std(out["s"][mid]) / np.std(np.sin(2 * np.pi * 6 * n / 50)[mid])
    assert gain == pytest.approx(0.5, abs=0.01)
    with pytest.raises(Exception):
        SM.butterworth_smooth(_segments(spark, {"short": np.ones(15)}), channels=("x",)).collect()


def test_butterworth_matches_recursive_filter():
    b, a = K.butter_lowpass(4, 6.0, 50.0)
    x = np.random.default_rng(1).standard_normal((3, N))
    assert np.allclose(x @ K.butterworth_matrix(N, 4, 6.0, 50.0).T, K.filtfilt_rows(b, a, x))


def test_wavelet_laws(spark):
    df = _segments(spark, {"c": np.full(N, 10.0)})
    out = np.array(SM.wavelet_denoise(df, channels=("x",)).first()["x"])
    assert len(out) == N and np.allclose(out, 10 - math.sqrt(math.log(251)))
    x = np.random.default_rng(2).standard_normal((2, N))
    for w in ("haar", "db2", "db4"):
        assert np.allclose(K.wavelet_denoise_rows(x, w, threshold=0.0), x)


def test_moving_average_fixture(spark):
    df = spark.createDataFrame([("m", [1.0, 2.0, 3.0, 4.0, 5.0, 6.0])], "segment_id string, x array<double>")
    assert SM.moving_average(df, 3, channels=("x",)).first()["x"] == [3.0, 3.0, 3.0, 3.0, 4.0, 5.0]


def test_unknown_smoother_raises():
    from actilake.config import PrepConfig
    with pytest.raises(ValueError):
        SM.smoother(PrepConfig(smoothing="median"))


def test_wide_features_and_correlations_agree_with_long_forms(spark):
    rng = np.random.default_rng(11)
    chans = ("a", "b", "c")
    rows = [(f"s{i}", *[[float(x) for x in rng.normal(0, 1, N) + (SINE if j == 0 else 0)] for j in range(3)])
            for i in range(3)]
    rows.append(("flat", *[[1.0] * N for _ in range(3)]))
    df = spark.createDataFrame(rows, "segment_id string, a array<double>, b array<double>, c array<double>")
    wide = {r["segment_id"]: r.asDict() for r in SP.spectral_features(df, 50.0, channels=chans).collect()}
    long_rows = SP.spectral_table(df, 50.0, channels=chans).collect()
    for r in long_rows:
        w = wide[r["segment_id"]]
        names = {"spectral_energy": "energy", "band_power": "band_power", "spectral_flux": "flux",
                 "peak_2_magnitude": "peak_2_magnitude", "spectral_entropy": "entropy",
                 "dominant_frequency": "dominant_hz", "spectral_spread": "spread_hz"}
        for wide_name, long_name in names.items():
            assert w[f"{r['channel']}_{wide_name}"] == pytest.approx(r[long_name], nan_ok=True)
    corr = {r["segment_id"]: r.asDict() for r in C.channel_correlations(df, channels=chans).collect()}
    pairs = C.correlation_matrix(df, channels=chans).collect()
    for p in pairs:
        if p["channel_a"] != p["channel_b"]:
            assert corr[p["segment_id"]][f"{p['channel_a']}_{p['channel_b']}_correlation"] == pytest.approx(
                p["r"], nan_ok=True)
    assert len(corr["s0"]) == 1 + 3 + 6
