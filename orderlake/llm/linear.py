"""Logistic regression over hashed byte n-grams, trained on a bounded sample and applied to whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from orderlake.llm.text import text_bytes

#: Hash buckets of the n-grams.
BUCKETS = 4096

#: Letters in lower case; every other ASCII byte becomes a space.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[:128] = 32
_FOLDED[97:123] = np.arange(97, 123)
_FOLDED[65:91] = np.arange(97, 123)

#: Digits all count as one digit.
_SHAPES = np.arange(256, dtype=np.uint8)
_SHAPES[49:58] = 48


def letter_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket of every run of three bytes with A-Z and accented Latin capitals lowered, and where each text begins.

    Each text is followed by a space, so it has at least one run.
    """
    data, bounds = text_bytes(texts)
    data = np.insert(_FOLDED[data], bounds[1:], 32) if len(texts) else data
    starts = bounds[:-1] + np.arange(len(bounds) - 1)
    capital = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    data[capital] += 32
    return _buckets(data), starts


def raw_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket of every run of three bytes with all digits alike, and where each text begins; each is followed by a space."""
    data, bounds = text_bytes(texts)
    data = np.insert(_SHAPES[data], bounds[1:], 32) if len(texts) else data
    return _buckets(data), bounds[:-1] + np.arange(len(bounds) - 1)


def _buckets(data: np.ndarray) -> np.ndarray:
    wide = np.concatenate([data, np.full(2, 32, np.uint8)]).astype(np.uint32)
    runs = (wide[:-2] << np.uint32(16)) | (wide[1:-1] << np.uint32(8)) | wide[2:]
    return (runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def gram_counts(grams: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """Share of each bucket in every text."""
    for a, b in zip(starts, [*starts[1:], len(grams)], strict=True):
        yield (np.bincount(grams[a:b], minlength=BUCKETS) / (b - a)).astype(np.float32)


def mean_scores(grams: np.ndarray, starts: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Score of every text (rows) for every classifier (columns): bias and mean weight of its runs."""
    ends = np.append(starts[1:], len(grams))
    sums = np.add.reduceat(weights[grams], starts, axis=0, dtype=np.float64) if len(starts) else np.zeros((0, len(bias)))
    return sums / (ends - starts)[:, None] + bias


def fit_logistic(shares: np.ndarray, targets: np.ndarray, passes: int = 300, penalty: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights and biases of one classifier per column of ``targets`` (-1 or 1), by accelerated gradient descent."""
    mean, spread = shares.mean(axis=0), shares.std(axis=0) + 1e-4
    x = (shares - mean) / spread / np.sqrt(shares.shape[1])
    weights = ahead = np.zeros((x.shape[1], targets.shape[1]), np.float32)
    bias = np.zeros(targets.shape[1])
    step = 4 / max(float(np.square(x).sum(axis=1).mean()), 1e-6)
    for i in range(passes):
        pull = targets / (1 + np.exp(np.clip(targets * (x @ ahead + bias), -30, 30)))
        new = (ahead + step * (x.T @ pull / len(x) - penalty * ahead)).astype(np.float32)
        bias = bias + pull.mean(axis=0)
        ahead, weights = new + np.float32(i / (i + 3)) * (new - weights), new
    scaled = weights / spread[:, None] / np.sqrt(shares.shape[1])
    return scaled.astype(np.float32), bias - mean @ scaled
