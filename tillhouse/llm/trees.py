"""Histogram-based decision trees for gradient boosting and random forests.

Features are quantile-binned once. Each tree level then takes a single pass that sums gradients
per node, feature and bin. Trained trees are concatenated into flat arrays, and prediction is
vectorized over all rows and trees, one level at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import offsets, sigmoid

_NUM_BINS = 128


class TreeEnsemble(NamedTuple):
    """Decision trees stored as flat arrays with one entry per node.

    ``children`` holds the left child's index, and the right child is the next node. A row goes left
    if its feature value is at most the threshold. Leaves point to themselves and have an infinite
    threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    values: np.ndarray
    roots: np.ndarray
    depth: int

    def total(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's leaf values summed over all trees. Feature values must be finite."""
        nodes = np.tile(self.roots, (len(rows), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(rows, self.features[nodes], axis=1)
            nodes = self.children[nodes] + (feature_values > self.thresholds[nodes])
        return self.values[nodes].sum(axis=1)


def boost(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 100,
    depth: int = 3,
    learning_rate: float = 0.3,
    feature_share: float = 0.3,
    seed: int = 0,
) -> TreeEnsemble:
    """Train gradient-boosted trees that predict the log-odds of label 1.

    Boosting starts from the smoothed label mean, which is 0.5 for empty input.
    """
    prior = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    estimators = [_make_leaf(prior)]
    log_odds = np.full(len(labels), prior)
    if len(labels):
        builder = _TreeBuilder(
            rows, depth, feature_share, np.random.default_rng(seed), penalty=1.0
        )
        for _ in range(trees):
            probs = sigmoid(log_odds)
            estimators.append(
                builder.grow(labels - probs, probs * (1 - probs), learning_rate)
            )
            log_odds += estimators[-1].total(rows)
    return _concat_trees(estimators)


def random_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 32,
    depth: int = 20,
    feature_share: float = 0.2,
    seed: int = 0,
) -> TreeEnsemble:
    """Train a random forest on bootstrap samples. It predicts the mean vote for label 1.

    Each split minimizes Gini impurity over a random subset of the features.
    With no training rows, the prediction is 0.5.
    """
    if not len(labels):
        return _make_leaf(0.5)
    rng = np.random.default_rng(seed)
    builder = _TreeBuilder(rows, depth, feature_share, rng, penalty=1e-9)
    bootstrap_samples = (
        rng.integers(len(labels), size=len(labels)) for _ in range(trees)
    )
    weights = (
        np.bincount(sample, minlength=len(labels)) for sample in bootstrap_samples
    )
    return _concat_trees(
        [builder.grow(weight * labels, weight, 1 / trees) for weight in weights]
    )


class _TreeBuilder:
    """Builds trees level by level from binned features."""

    def __init__(
        self,
        rows: np.ndarray,
        depth: int,
        feature_share: float,
        rng: np.random.Generator,
        penalty: float,
    ):
        self._edges = np.stack([_compute_bin_edges(column) for column in rows.T])
        self._bins = np.stack(
            list(map(np.searchsorted, self._edges, rows.T)), 1
        ).astype(np.uint8)
        self._tried = max(round(feature_share * rows.shape[1]), 1)
        self._depth = depth
        self._random = rng
        self._penalty = penalty

    def grow(
        self, targets: np.ndarray, weights: np.ndarray, scale: float
    ) -> TreeEnsemble:
        """Build one tree with leaf values ``scale * sum(targets) / (sum(weights) + penalty)``."""
        levels, first_node, num_nodes = [], 0, 1
        rows = np.flatnonzero(weights)
        nodes = np.zeros(len(rows), np.int64)
        while num_nodes:
            row_stats = (targets[rows], weights[rows])
            target_sum, weight_sum = (
                np.bincount(nodes, values, num_nodes) for values in row_stats
            )
            features, bins, gains = self._best_splits(rows, nodes, num_nodes, row_stats)
            should_split = (gains > 1e-6) & (len(levels) < self._depth)
            left = 2 * offsets(should_split)
            levels.append(
                (
                    features,
                    np.where(should_split, self._edges[features, bins], np.inf),
                    first_node
                    + np.where(should_split, num_nodes + left, np.arange(num_nodes)),
                    scale * target_sum / (weight_sum + self._penalty),
                )
            )
            rows, nodes = rows[should_split[nodes]], nodes[should_split[nodes]]
            nodes = left[nodes] + (self._bins[rows, features[nodes]] > bins[nodes])
            first_node, num_nodes = first_node + num_nodes, 2 * int(should_split.sum())
        return TreeEnsemble(
            *map(np.concatenate, zip(*levels)), np.zeros(1, np.int64), len(levels) - 1
        )

    def _best_splits(
        self,
        rows: np.ndarray,
        nodes: np.ndarray,
        num_nodes: int,
        row_stats: Sequence[np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's best (feature, last left bin, gain) over a random feature subset."""
        sampled = self._random.random((num_nodes, self._bins.shape[1])).argsort(axis=1)[
            :, : self._tried
        ]
        hist_idx = (nodes[:, None] * self._tried + np.arange(self._tried)) * _NUM_BINS
        hist_idx = (hist_idx + self._bins[rows[:, None], sampled[nodes]]).ravel()

        def build_cumulative_histogram(values: np.ndarray) -> np.ndarray:
            histogram = np.bincount(
                hist_idx, np.repeat(values, self._tried), sampled.size * _NUM_BINS
            )
            return histogram.reshape(num_nodes, self._tried, _NUM_BINS).cumsum(axis=2)

        target, weight = map(build_cumulative_histogram, row_stats)
        left = target**2 / (weight + self._penalty)
        right = (target[..., -1:] - target) ** 2 / (
            weight[..., -1:] - weight + self._penalty
        )
        gains = left + right - left[..., -1:]
        node = np.arange(num_nodes)
        feature = gains.max(axis=2).argmax(axis=1)
        gains = gains[node, feature]
        # Empty bins tie on gain, so split at the middle one to maximize the margin.
        bins = (
            gains.argmax(axis=1) + _NUM_BINS - 1 - gains[:, ::-1].argmax(axis=1)
        ) // 2
        bins = np.where(
            gains[node, bins] == gains.max(axis=1), bins, gains.argmax(axis=1)
        )
        return sampled[node, feature], bins, gains[node, bins]


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges: midpoints between distinct values, at evenly spaced quantiles."""
    distinct = np.unique(values)
    edges = np.append((distinct[:-1] + distinct[1:]) / 2, np.inf)
    if len(edges) > _NUM_BINS:
        quantiles = np.quantile(
            values, np.arange(1, _NUM_BINS) / _NUM_BINS, method="lower"
        )
        edges = np.unique(edges[np.searchsorted(distinct, quantiles)])
    return np.pad(edges, (0, _NUM_BINS - len(edges)), constant_values=np.inf)


def _make_leaf(value: float) -> TreeEnsemble:
    zero = np.zeros(1, np.int64)
    return TreeEnsemble(zero, np.full(1, np.inf), zero, np.full(1, value), zero, 0)


def _concat_trees(trees: Sequence[TreeEnsemble]) -> TreeEnsemble:
    features, thresholds, children, values, _, depths = zip(*trees)
    roots = offsets(np.array([len(nodes) for nodes in values]))
    children = [child + root for child, root in zip(children, roots)]
    return TreeEnsemble(
        *map(np.concatenate, (features, thresholds, children, values)),
        roots,
        max(depths),
    )
