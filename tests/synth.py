"""Generated store rows for tests (all values are made up for the tests)."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd

from actilake.schema import CHANNELS, STORE_SCHEMA

T0 = 1_770_000_000_000_000_000  # 2026-02-02, inside the store's valid range


def session_rows(name: str, label: str = "walking", seconds: float = 60.0, rate_hz: float = 100.0,
                 start_ns: int = T0, freq_hz: float = 2.0, device: str = "dev-1", noise: float = 0.0,
                 seed: int = 0, jitter_ns: int = 0, phase: float = 0.0) -> pd.DataFrame:
    """Samples from t0 to t0 + seconds inclusive at `rate_hz`; channel k carries a sine of
    `freq_hz` with phase k (plus optional noise)."""
    step = round(1e9 / rate_hz)
    n = int(round(seconds * 1e9 / step)) + 1
    t = start_ns + np.arange(n, dtype=np.int64) * step
    if jitter_ns:
        rng = np.random.default_rng(seed)
        t[1:-1] += rng.integers(-jitter_ns, jitter_ns + 1, n - 2)
    secs = (t - t[0]) / 1e9
    rng = np.random.default_rng(seed + 1)
    data = {"file_hash": hashlib.sha256(name.encode()).hexdigest(), "time_ns": t, "label": label,
            "measurement_group": "GRUPPE1", "device_name": "Phone", "platform": "ios", "app_version": "1.0",
            "recording_time": "2026-02-02_00-00-00", "device_id": device}
    for k, c in enumerate(CHANNELS):
        data[c] = np.sin(2 * np.pi * freq_hz * secs + k + phase) + noise * rng.standard_normal(n)
    return pd.DataFrame(data)


def store_frame(spark, frames: list[pd.DataFrame]):
    pdf = pd.concat(frames, ignore_index=True)
    return spark.createDataFrame(pdf[[f.name for f in STORE_SCHEMA]], STORE_SCHEMA)
