"""SetSketch (Ertl, 2021): a mergeable sketch in which similar sets share most register values.

Each element generates an exponentially distributed value per register. Each register stores its
minimum on a truncated log scale. The sketch of a union is the element-wise maximum of the sketches.
"""

from __future__ import annotations

import numpy as np

from larder.llm.arrays import random_draws, parent_indices

REGISTER_DTYPE = np.dtype("<u2")
# The paper's base and rate for two-byte registers.
BASE, RATE = 1.001, 20.0

# Fixed-point scale. Integer sums keep a sketch independent of the other sets in its batch.
_TICKS = 2.0**40
_POINTS_PER_BATCH = 1 << 17
_SETS_PER_BATCH = 128
_BISECTIONS = 16


def build_sketches(
    elements: np.ndarray, offsets: np.ndarray, n_registers: int
) -> np.ndarray:
    """Build a row of registers for each list of 64-bit element hashes. Empty sets get all zeros."""
    sketches = np.empty((len(offsets) - 1, n_registers), REGISTER_DTYPE)
    for start in range(0, len(sketches), _SETS_PER_BATCH):
        set_offsets = offsets[start : start + _SETS_PER_BATCH + 1]
        minima = _register_minima(
            elements[set_offsets[0] : set_offsets[-1]], set_offsets, n_registers
        )
        levels = 1 - np.log(minima / (_TICKS * RATE * n_registers)) / np.log(BASE)
        sketches[start : start + _SETS_PER_BATCH] = np.clip(
            levels, 0, np.iinfo(REGISTER_DTYPE).max
        )
    return sketches


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


def estimate_similarity(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> np.ndarray:
    """Estimate the row-wise Jaccard similarity of non-empty sets with known cardinalities.

    This is the maximum likelihood estimate given the counts of greater, smaller and equal
    registers. The log-likelihood is concave, so bisection on its derivative finds the maximum.
    """
    n_unequal = np.stack([(left > right).sum(axis=1), (left < right).sum(axis=1)])
    n_equal = left.shape[1] - n_unequal.sum(axis=0)
    relative_sizes = np.stack([left_size, right_size]) / (left_size + right_size)
    low = np.zeros(len(n_equal))
    high = relative_sizes.min(axis=0) / relative_sizes.max(axis=0)
    for _ in range(_BISECTIONS):
        mid = (low + high) / 2
        scaled_diff = (relative_sizes - relative_sizes[::-1] * mid) * (1 - 1 / BASE)
        probs = -np.log1p(-scaled_diff) / np.log(BASE)
        neg_grad = relative_sizes[::-1] / (1 - scaled_diff)
        is_increasing = (
            neg_grad * (n_equal / (1 - probs.sum(axis=0)) - n_unequal / probs)
        ).sum(axis=0) > 0
        low = np.where(is_increasing, mid, low)
        high = np.where(is_increasing, high, mid)
    return (low + high) / 2


def _register_minima(
    elements: np.ndarray, offsets: np.ndarray, n_registers: int
) -> np.ndarray:
    """Compute the minimum value of each register for each set.

    Each element assigns increasing, exponentially spaced points to random registers. It stops once
    a point reaches its set's largest minimum, so large sets need about one draw per element.
    """
    minima = np.full((len(offsets) - 1, n_registers), np.iinfo(np.int64).max)
    set_ids = parent_indices(offsets)
    last_points = np.zeros(len(elements), np.int64)
    n_drawn = 0
    while len(elements):
        n_points = max(1, min(n_drawn // 2, _POINTS_PER_BATCH // len(elements)))
        bits = random_draws(elements, n_drawn, n_points)
        uniform = ((bits >> 24).view(np.int64) + 0.5) / 2.0**40
        spacings = (np.log(uniform) * -_TICKS).astype(np.int64) + 1
        points = last_points[:, None] + (
            spacings.cumsum(axis=1) if n_points > 1 else spacings
        )
        register_ids = (bits & 0xFFFFFF).view(np.int64) * n_registers >> 24
        np.minimum.at(
            minima.ravel(),
            (set_ids[:, None] * n_registers + register_ids).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(points[:, -1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[active, -1]
        n_drawn += n_points
    return minima
