"""Hilbert curve sort keys for random projections of unit vectors."""

from __future__ import annotations

import numpy as np

_NUM_AXES = 20
_BITS_PER_AXIS = 3
# Grid half-width in standard deviations. Projected coordinates have unit variance.
_GRID_HALF_WIDTH = 3.0
_MAX_SHIFT = 0.25


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates, with ``bits`` bits per coordinate.

    Uses the algorithm from Skilling, "Programming the Hilbert Curve" (2004). The key width is the
    total number of coordinate bits, which must not exceed 63.
    """
    axes = np.array(cells.T, np.int32, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level) & 1
            swap_bits = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= swap_bits | low_mask * is_set
            axis ^= swap_bits
    keys, parity = np.zeros((2, len(cells)), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            parity ^= (axis >> level) & 1
            keys = keys << 1 | parity
    return keys


class ShiftedCurves:
    """A set of Hilbert curves, each giving a locality-preserving ordering of unit vectors.

    Each curve uses its own random projection and grid shift, so neighbours that are far apart on
    one curve are likely to be close on another.
    """

    def __init__(self, dimensions: int, num_curves: int, seed: int):
        rng = np.random.default_rng(seed)
        num_axes = min(_NUM_AXES, dimensions)
        bases = np.linalg.qr(rng.normal(size=(num_curves, dimensions, num_axes))).Q
        self._projections = bases * np.sqrt(dimensions)
        self._shifts = rng.uniform(-_MAX_SHIFT, _MAX_SHIFT, (num_curves, num_axes))
        self._bits = min(_NUM_AXES * _BITS_PER_AXIS // num_axes, 30)
        self.count = num_curves

    def locate(
        self, vectors: np.ndarray, curve_idx: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's Hilbert key on the given curve and a tie-breaking coordinate."""
        projected = vectors @ self._projections[curve_idx] + self._shifts[curve_idx]
        grid_size = 1 << self._bits
        cells = np.clip(
            (projected + _GRID_HALF_WIDTH) / (2 * _GRID_HALF_WIDTH) * grid_size,
            0,
            grid_size - 1,
        )
        return hilbert_keys(cells, self._bits), projected[:, 0].astype(np.float32)
