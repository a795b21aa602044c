"""Per-frame audio features with NumPy: MFCC, spectral centroid, zero-crossing rate.

Frames are 2048 samples with hop 512, T = 1 + N // 512. The spectrum pads the signal
with 1024 zeros on each side and uses a periodic Hann window; the zero-crossing
rate pads with the edge samples instead. MFCCs are the orthonormal DCT-II of the
log power in 128 Slaney mel bands, floored at the whole track's maximum minus 80 dB,
which is why one track is the unit of work. The spectrum is computed in blocks of
frames so memory stays bounded for long tracks; centroid and MFCC share it.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

N_FFT = 2048
HOP = 512
N_MELS = 128
N_MFCC = 20
TOP_DB = 80.0
AMIN = 1e-10
ZC_THRESHOLD = 1e-10
BLOCK_FRAMES = 1024


def n_frames(n_samples: int) -> int:
    return 1 + n_samples // HOP


def hz_to_mel(f):
    """Slaney mel scale: linear below 1 kHz, logarithmic above."""
    f = np.asarray(f, dtype=np.float64)
    f_sp = 200.0 / 3
    mel = f / f_sp
    min_log_hz, min_log_mel, logstep = 1000.0, 1000.0 / f_sp, np.log(6.4) / 27.0
    return np.where(f >= min_log_hz, min_log_mel + np.log(np.maximum(f, 1e-12) / min_log_hz) / logstep, mel)


def mel_to_hz(m):
    m = np.asarray(m, dtype=np.float64)
    f_sp = 200.0 / 3
    min_log_hz, min_log_mel, logstep = 1000.0, 1000.0 / f_sp, np.log(6.4) / 27.0
    return np.where(m >= min_log_mel, min_log_hz * np.exp(logstep * (m - min_log_mel)), f_sp * m)


@lru_cache(maxsize=16)
def mel_filters(sr: int) -> np.ndarray:
    """(128, 1025) triangular filters with Slaney area normalisation."""
    fft_freqs = np.arange(N_FFT // 2 + 1) * sr / N_FFT
    edges = mel_to_hz(np.linspace(hz_to_mel(0.0), hz_to_mel(sr / 2.0), N_MELS + 2))
    widths = np.diff(edges)
    ramps = edges[:, None] - fft_freqs[None, :]
    weights = np.zeros((N_MELS, len(fft_freqs)))
    for i in range(N_MELS):
        lower = -ramps[i] / widths[i]
        upper = ramps[i + 2] / widths[i + 1]
        weights[i] = np.maximum(0.0, np.minimum(lower, upper))
    weights *= (2.0 / (edges[2 : N_MELS + 2] - edges[:N_MELS]))[:, None]
    return weights


@lru_cache(maxsize=1)
def dct_matrix() -> np.ndarray:
    """(20, 128) orthonormal DCT-II rows 0..19."""
    n = np.arange(N_MELS)
    k = np.arange(N_MFCC)[:, None]
    m = np.cos(np.pi * k * (2 * n + 1) / (2 * N_MELS)) * np.sqrt(2.0 / N_MELS)
    m[0] *= 1.0 / np.sqrt(2.0)
    return m


@lru_cache(maxsize=1)
def hann() -> np.ndarray:
    return 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(N_FFT) / N_FFT)


def _frames(padded: np.ndarray, start: int, stop: int) -> np.ndarray:
    idx = np.arange(start, stop)[:, None] * HOP + np.arange(N_FFT)[None, :]
    return padded[idx]


def spectral_features(y: np.ndarray, sr: int) -> tuple[np.ndarray, np.ndarray]:
    """(T x 20 MFCCs, T centroids in Hz) of mono samples ``y`` at rate ``sr``."""
    y = np.asarray(y, dtype=np.float64)
    t = n_frames(len(y))
    padded = np.concatenate([np.zeros(N_FFT // 2), y, np.zeros(N_FFT // 2)])
    window = hann()
    filters = mel_filters(int(sr))
    freqs = np.arange(N_FFT // 2 + 1) * sr / N_FFT
    log_mel = np.empty((t, N_MELS))
    centroid = np.empty(t)
    for start in range(0, t, BLOCK_FRAMES):
        stop = min(t, start + BLOCK_FRAMES)
        spec = np.abs(np.fft.rfft(_frames(padded, start, stop) * window, axis=1))
        total = spec.sum(axis=1)
        weighted = spec @ freqs
        centroid[start:stop] = np.where(total > 0, weighted / np.where(total > 0, total, 1.0), 0.0)
        log_mel[start:stop] = 10.0 * np.log10(np.maximum(AMIN, (spec**2) @ filters.T))
    log_mel = np.maximum(log_mel, log_mel.max() - TOP_DB)
    return log_mel @ dct_matrix().T, centroid


def zero_crossing_rate(y: np.ndarray) -> np.ndarray:
    """Share of sign changes among each frame's 2047 adjacent pairs, over 2048."""
    y = np.asarray(y, dtype=np.float64)
    t = n_frames(len(y))
    if len(y) == 0:
        return np.zeros(t)
    padded = np.pad(y, (N_FFT // 2, N_FFT // 2), mode="edge")
    negative = padded < -ZC_THRESHOLD
    change = (negative[1:] != negative[:-1]).astype(np.int64)
    csum = np.concatenate([[0], np.cumsum(change)])
    starts = np.arange(t) * HOP
    return (csum[starts + N_FFT - 1] - csum[starts]) / float(N_FFT)


def frame_features(y: np.ndarray, sr: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(T x 20 MFCCs, T centroids, T zero-crossing rates)."""
    mfcc, centroid = spectral_features(y, sr)
    return mfcc, centroid, zero_crossing_rate(y)
