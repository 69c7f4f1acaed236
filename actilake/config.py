"""Default parameters of preparation and partitioning, as frozen dataclasses."""

from __future__ import annotations

from dataclasses import dataclass, replace

NS_PER_S = 1_000_000_000

# Recordings stamped on or after this instant come from a wrong phone clock and are left out.
DEFAULT_STOP = "2027-01-01T00:00:00Z"


@dataclass(frozen=True)
class PrepConfig:
    """How stored samples become segments."""

    crop_start_s: float = 5.0
    crop_end_s: float = 5.0
    rate_hz: int = 50
    segment_s: float = 5.0
    overlap_s: float = 2.0
    max_session_s: float = 180.0
    smoothing: str = "butterworth"
    butter_order: int = 4
    butter_cutoff_hz: float = 6.0
    wavelet: str = "db4"
    wavelet_level: int = 1
    moving_avg_window: int = 5
    rate_gate: bool = True
    spectral_features: bool = False
    correlation_features: bool = False
    seed: int = 1337
    # Buckets per chunk when completing the grid; bounds the rows one window task sees.
    grid_chunk: int = 4096

    def with_(self, **kw) -> "PrepConfig":
        return replace(self, **kw)

    @property
    def step_ns(self) -> int:
        return NS_PER_S // self.rate_hz

    @property
    def segment_ns(self) -> int:
        return round(self.segment_s * NS_PER_S)

    @property
    def stride_ns(self) -> int:
        return round((self.segment_s - self.overlap_s) * NS_PER_S)

    @property
    def crop_start_ns(self) -> int:
        return round(self.crop_start_s * NS_PER_S)

    @property
    def crop_end_ns(self) -> int:
        return round(self.crop_end_s * NS_PER_S)

    @property
    def window_samples(self) -> int:
        return self.segment_ns // self.step_ns + 1

    @property
    def segment_cap(self) -> int:
        return int(self.max_session_s // self.segment_s)

    def validate(self) -> None:
        if self.overlap_s >= self.segment_s:
            raise ValueError("overlap must be shorter than the segment")
        if self.smoothing not in ("butterworth", "wavelet", "moving_avg", "none"):
            raise ValueError(f"unknown smoothing method {self.smoothing!r}")


@dataclass(frozen=True)
class SplitConfig:
    """How sessions are assigned to train, validate and test."""

    test_size: float = 0.2
    validation_size: float = 0.2
    k_folds: int | None = None
    stratify: bool = True
    unit: str = "session_id"
    seed: int = 1337
    scaler: str = "standard"

    def with_(self, **kw) -> "SplitConfig":
        return replace(self, **kw)
