"""Array kernels for segment smoothing and spectra, written in NumPy from their definitions.

Every kernel here is linear, or needs the FFT, so it is applied to a whole Arrow batch of
segments at once: a smoothing filter of length-N arrays is one N x N matrix, built once per
(N, parameters) and cached, and a batch is smoothed by one matrix product.

References: Butterworth low-pass by the bilinear transform with pre-warping; zero-phase
forward-backward filtering with odd extension and steady-state initial conditions (Gustafsson
1996); periodised orthogonal wavelet transform (Daubechies 1988) with soft thresholding at
sqrt(2 ln N) (Donoho and Johnstone 1994); Welch's averaged periodogram (Welch 1967).
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# Decomposition low-pass filters of the orthogonal wavelets offered (Daubechies 1988,
# coefficients as in the PyWavelets tables): Haar, db2 (4 taps), db4 (8 taps).
WAVELET_DEC_LO: dict[str, tuple[float, ...]] = {
    "haar": (0.7071067811865476, 0.7071067811865476),
    "db2": (-0.12940952255126037, 0.22414386804201339, 0.8365163037378079, 0.48296291314453416),
    "db4": (-0.010597401785069032, 0.0328830116668852, 0.030841381835560764, -0.18703481171909309,
            -0.027983769416859854, 0.6308807679298589, 0.7148465705529157, 0.2303778133088965),
}


def butter_lowpass(order: int, cutoff_hz: float, rate_hz: float) -> tuple[np.ndarray, np.ndarray]:
    """Digital Butterworth low-pass (b, a) by the bilinear transform with pre-warped cutoff."""
    k = np.arange(-order + 1, order, 2)
    analog_poles = -np.exp(1j * np.pi * k / (2 * order))
    fs2 = 2.0 * rate_hz
    warped = fs2 * np.tan(np.pi * cutoff_hz / rate_hz)
    poles = warped * analog_poles
    gain = warped ** order
    digital_poles = (fs2 + poles) / (fs2 - poles)
    digital_gain = gain * np.real(1.0 / np.prod(fs2 - poles))
    b = digital_gain * np.real(np.poly(-np.ones(order)))
    a = np.real(np.poly(digital_poles))
    return b, a


def _steady_state(b: np.ndarray, a: np.ndarray) -> np.ndarray:
    """Initial filter state for a unit step input (transposed direct form II)."""
    n = len(a)
    companion = np.zeros((n - 1, n - 1))
    companion[0, :] = -a[1:] / a[0]
    companion[1:, :-1] += np.eye(n - 2)
    i_minus_a = np.eye(n - 1) - companion.T
    rhs = b[1:] - a[1:] * b[0]
    return np.linalg.solve(i_minus_a, rhs)


def _lfilter_rows(b: np.ndarray, a: np.ndarray, x: np.ndarray, zi: np.ndarray) -> np.ndarray:
    """IIR filter along axis 1 of a 2-D batch, transposed direct form II, state per row."""
    m = len(a) - 1
    z = zi.copy()
    y = np.empty_like(x)
    for t in range(x.shape[1]):
        xt = x[:, t]
        yt = b[0] * xt + z[:, 0]
        for i in range(m - 1):
            z[:, i] = b[i + 1] * xt + z[:, i + 1] - a[i + 1] * yt
        z[:, m - 1] = b[m] * xt - a[m] * yt
        y[:, t] = yt
    return y


def filtfilt_rows(b: np.ndarray, a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Zero-phase filtering of each row: odd extension of 3*max(len(a), len(b)) samples,
    forward and backward passes from steady state scaled by the first value."""
    pad = 3 * max(len(a), len(b))
    n = x.shape[1]
    if n <= pad:
        raise ValueError(f"arrays of {n} samples are too short for a padding of {pad}")
    left = 2 * x[:, :1] - x[:, pad:0:-1]
    right = 2 * x[:, -1:] - x[:, -2:-pad - 2:-1]
    ext = np.concatenate([left, x, right], axis=1)
    zi = _steady_state(b, a)
    y = _lfilter_rows(b, a, ext, zi[None, :] * ext[:, :1])
    y = y[:, ::-1]
    y = _lfilter_rows(b, a, y, zi[None, :] * y[:, :1])[:, ::-1]
    return y[:, pad:pad + n]


@lru_cache(maxsize=32)
def butterworth_matrix(n: int, order: int, cutoff_hz: float, rate_hz: float) -> np.ndarray:
    """The N x N matrix M with filtfilt(x) = M @ x, for length-N arrays."""
    b, a = butter_lowpass(order, cutoff_hz, rate_hz)
    return filtfilt_rows(b, a, np.eye(n)).T.copy()


@lru_cache(maxsize=32)
def dwt_matrix(n_even: int, wavelet: str) -> np.ndarray:
    """Orthogonal one-level periodised DWT of even length: rows are approximation then detail.

    Coefficient o of a band is sum_j h[j] * x[(F/2 + 2o - j) mod N] with F the filter length.
    """
    lo = np.asarray(WAVELET_DEC_LO[wavelet])
    taps = len(lo)
    rec_lo = lo[::-1]
    hi = np.array([(-1) ** (k + 1) * rec_lo[k] for k in range(taps)])
    half = n_even // 2
    w = np.zeros((n_even, n_even))
    for o in range(half):
        for j in range(taps):
            idx = (taps // 2 + 2 * o - j) % n_even
            w[o, idx] += lo[j]
            w[half + o, idx] += hi[j]
    return w


def wavelet_denoise_rows(x: np.ndarray, wavelet: str = "db4", level: int = 1,
                         threshold: float | None = None) -> np.ndarray:
    """Soft-threshold every band of a periodised DWT, invert, trim to the input length.

    Odd lengths are extended by repeating the last sample. The default threshold is
    sqrt(2 ln N) with no noise estimate.
    """
    n = x.shape[1]
    t = np.sqrt(2.0 * np.log(n)) if threshold is None else threshold
    signal = x
    if n % 2:
        signal = np.concatenate([x, x[:, -1:]], axis=1)
    coeffs = signal
    transforms = []
    length = signal.shape[1]
    approx = coeffs
    details = []
    for _ in range(level):
        if approx.shape[1] % 2:
            approx = np.concatenate([approx, approx[:, -1:]], axis=1)
        w = dwt_matrix(approx.shape[1], wavelet)
        c = approx @ w.T
        half = approx.shape[1] // 2
        transforms.append((w, approx.shape[1]))
        details.append(c[:, half:])
        approx = c[:, :half]
    soft = lambda c: np.sign(c) * np.maximum(np.abs(c) - t, 0.0)
    approx = soft(approx)
    for (w, size), det in zip(reversed(transforms), reversed(details)):
        approx = approx[:, : size // 2]
        approx = np.concatenate([approx, soft(det)], axis=1) @ w
    del length
    return approx[:, :n]


def moving_average_rows(x: np.ndarray, w: int) -> np.ndarray:
    """Trailing mean of w samples; positions 0..w-1 take the value at position w."""
    n = x.shape[1]
    if not 1 <= w < n:
        raise ValueError(f"window {w} must satisfy 1 <= w < {n}")
    csum = np.cumsum(np.concatenate([np.zeros((x.shape[0], 1)), x], axis=1), axis=1)
    out = (csum[:, w:] - csum[:, :-w]) / w
    full = np.empty_like(x)
    full[:, w - 1:] = out
    full[:, :w] = full[:, w:w + 1]
    return full


def rfft_magnitude_rows(x: np.ndarray) -> np.ndarray:
    """One-sided unnormalised DFT magnitudes, bins 0..N div 2."""
    return np.abs(np.fft.rfft(x, axis=1))


def welch_density_rows(x: np.ndarray, rate_hz: float, block: int = 251) -> tuple[np.ndarray, np.ndarray]:
    """Welch power density: blocks of min(block, N), half overlap, mean removed, periodic Hann,
    |FFT|^2 / (rate * sum w^2), doubled except at 0 Hz and Nyquist, averaged over blocks."""
    n = x.shape[1]
    m = min(block, n)
    step = m - m // 2
    window = 0.5 - 0.5 * np.cos(2.0 * np.pi * np.arange(m) / m)
    scale = 1.0 / (rate_hz * np.sum(window ** 2))
    starts = range(0, n - m + 1, step)
    acc = None
    count = 0
    for s in starts:
        seg = x[:, s:s + m]
        seg = seg - seg.mean(axis=1, keepdims=True)
        p = np.abs(np.fft.rfft(seg * window, axis=1)) ** 2 * scale
        if m % 2 == 0:
            p[:, 1:-1] *= 2.0
        else:
            p[:, 1:] *= 2.0
        acc = p if acc is None else acc + p
        count += 1
    freqs = np.arange(m // 2 + 1) * rate_hz / m
    return freqs, acc / count


def round_significant(x: np.ndarray, digits: int = 9) -> np.ndarray:
    """Round to `digits` significant digits (used to compare near-equal magnitudes)."""
    out = np.zeros_like(x)
    nz = np.isfinite(x) & (x != 0)
    mag = np.floor(np.log10(np.abs(x[nz])))
    factor = 10.0 ** (digits - 1 - mag)
    out[nz] = np.round(x[nz] * factor) / factor
    out[~nz] = x[~nz]
    return out


def spectral_summary_rows(x: np.ndarray, rate_hz: float, low_hz: float = 0.5, high_hz: float = 5.0) -> np.ndarray:
    """13 features of each row's spectrum: dominant frequency, energy, entropy, centroid, spread, band power, the
    magnitude and frequency of the three largest bins in ascending order, and flux. Those that a spectrum of
    zeros does not have are NaN."""
    m = rfft_magnitude_rows(x)
    freq = np.arange(m.shape[1]) * rate_hz / x.shape[1]
    total = np.where(m.sum(axis=1) == 0, np.nan, m.sum(axis=1))[:, None]
    share = m / total
    centroid = (share * freq).sum(axis=1)
    spread = np.sqrt((share * (freq - centroid[:, None]) ** 2).sum(axis=1))
    entropy = -(share * np.log2(share + 1e-10)).sum(axis=1)
    bins, density = welch_density_rows(x, rate_hz)
    band = density[:, (bins >= low_hz) & (bins <= high_hz)].sum(axis=1)
    top = np.argsort(-round_significant(m), axis=1, kind="stable")[:, :3]  # of equal bins the lower one
    peaks = [v for k in (2, 1, 0) for v in (m[np.arange(len(m)), top[:, k]], freq[top[:, k]])]
    flux = np.sqrt((np.diff(m, axis=1) ** 2).sum(axis=1))
    return np.column_stack([freq[top[:, 0]], (m**2).sum(axis=1), entropy, centroid, spread, band, *peaks, flux])
