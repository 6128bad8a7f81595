"""Suffix arrays over token streams, used to find token sequences shared across pages."""

from __future__ import annotations

import numpy as np

from tillhouse.llm.arrays import expand_runs, find_run_starts


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order, using prefix doubling.

    As in the Larsson-Sadakane algorithm, each round sorts only the suffixes that are still tied.
    """
    num_tokens = len(tokens)
    suffix_array = np.arange(num_tokens)
    ranks = np.full(num_tokens + 1, -1)
    tied = np.arange(num_tokens)
    sort_keys = tokens
    prefix_length = 1
    while len(tied):
        order = np.argsort(sort_keys)
        suffix_array[tied] = suffix_array[tied[order]]
        run_starts = find_run_starts(sort_keys[order])
        ranks[suffix_array[tied]] = expand_runs(tied[run_starts], run_starts, len(tied))
        tied = tied[
            expand_runs(
                np.diff(run_starts, append=len(tied)) > 1, run_starts, len(tied)
            )
        ]
        suffixes = suffix_array[tied]
        sort_keys = (
            ranks[suffixes] * (num_tokens + 1)
            + ranks[np.minimum(suffixes + prefix_length, num_tokens)]
        )
        prefix_length *= 2
    return suffix_array


def pages_sharing(tokens: np.ndarray, page_ids: np.ndarray, length: int) -> np.ndarray:
    """Count the distinct pages containing the ``length``-token n-gram at each position.

    ``page_ids`` gives the page of each token. Each page must end with a unique sentinel token.
    """
    suffix_array = build_suffix_array(tokens)
    matches = np.arange(1, len(suffix_array))
    for offset in range(length):
        matches = matches[
            tokens[suffix_array[matches] + offset]
            == tokens[suffix_array[matches - 1] + offset]
        ]
    # Suffixes with a common prefix of this length form a contiguous interval of the suffix array.
    is_interval_start = np.ones(len(suffix_array), bool)
    is_interval_start[matches] = False
    interval_ids = np.cumsum(is_interval_start) - 1
    page_count = page_ids.max() + 1
    pairs = np.sort(interval_ids * page_count + page_ids[suffix_array])
    counts = np.empty(len(suffix_array), np.int64)
    counts[suffix_array] = np.bincount(pairs[find_run_starts(pairs)] // page_count)[
        interval_ids
    ]
    return counts
