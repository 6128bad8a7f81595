"""NumPy helpers shared by several operators."""

from __future__ import annotations

import numpy as np


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index at which any column changes value."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def expand_runs(values: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Repeat each value for the length of its run, producing ``size`` elements."""
    return np.repeat(values, np.diff(starts, append=size))


def expand_ranges(
    starts: np.ndarray | int, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate every ``range(start, start + count)`` and return (range indices, values)."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices)) + (starts - offsets(counts))[range_indices],
    )


def offsets(counts: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sum of ``counts``."""
    return np.cumsum(counts) - counts


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any half-open interval."""
    deltas = (
        np.bincount(starts, minlength=size)[:size]
        - np.bincount(ends, minlength=size)[:size]
    )
    return np.cumsum(deltas) > 0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))
