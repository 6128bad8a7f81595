"""A hierarchical index for Hamming-distance search over 64-bit fingerprints.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries
Over MapReduce" (2015). Fingerprints that are close in Gray order share most of their high bits.
Each node stores the bits common to its subtree that no ancestor already stores, so a search counts
each differing bit once and prunes a subtree as soon as the distance exceeds the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import expand_ranges

_BRANCHING_FACTOR = 8
_VISIT_BATCH_SIZE = 1 << 15


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class _Level(NamedTuple):
    masks: np.ndarray
    patterns: np.ndarray


class GrayIndex:
    """An index over a non-empty array of fingerprints, which must be sorted by Gray rank."""

    def __init__(self, fingerprints: np.ndarray):
        self._levels: list[_Level] = []
        ones, zeros = fingerprints, ~fingerprints
        while len(ones) > 1:
            group_starts = np.arange(0, len(ones), _BRANCHING_FACTOR)
            shared_ones = np.bitwise_and.reduceat(ones, group_starts)
            shared_zeros = np.bitwise_and.reduceat(zeros, group_starts)
            parent_masks = np.repeat(shared_ones | shared_zeros, _BRANCHING_FACTOR)[
                : len(ones)
            ]
            self._levels.append(_Level((ones | zeros) & ~parent_masks, ones))
            ones, zeros = shared_ones, shared_zeros
        self._levels.append(_Level(ones | zeros, ones))

    def search(
        self, queries: np.ndarray, max_distance: int, exact_match_mask: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield matches as bounded batches of (query indices, fingerprint indices).

        A match differs in at most ``max_distance`` bits, none of them in ``exact_match_mask``.
        """
        root_visits = np.zeros((3, len(queries)), np.int64)
        root_visits[0] = np.arange(len(queries))
        stack = [(len(self._levels) - 1, root_visits)]
        while stack:
            height, visits = stack.pop()
            if visits.shape[1] > _VISIT_BATCH_SIZE:
                stack.append((height, visits[:, _VISIT_BATCH_SIZE:]))
            query_idx, node_idx, distance = visits[:, :_VISIT_BATCH_SIZE]
            level = self._levels[height]
            diff_bits = (queries[query_idx] ^ level.patterns[node_idx]) & level.masks[
                node_idx
            ]
            distance = distance + np.bitwise_count(diff_bits)
            is_candidate = (distance <= max_distance) & (
                diff_bits & np.uint64(exact_match_mask) == 0
            )
            query_idx = query_idx[is_candidate]
            node_idx = node_idx[is_candidate]
            distance = distance[is_candidate]
            if height == 0:
                yield query_idx, node_idx
            elif len(query_idx):
                remaining = (
                    len(self._levels[height - 1].masks) - node_idx * _BRANCHING_FACTOR
                )
                parent_idx, child_idx = expand_ranges(
                    node_idx * _BRANCHING_FACTOR,
                    np.minimum(remaining, _BRANCHING_FACTOR),
                )
                stack.append(
                    (
                        height - 1,
                        np.stack(
                            [query_idx[parent_idx], child_idx, distance[parent_idx]]
                        ),
                    )
                )
