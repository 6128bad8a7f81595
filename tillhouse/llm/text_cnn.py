"""A convolutional text classifier in NumPy, based on Kim, "Convolutional Neural Networks for
Sentence Classification" (2014).

A word vector is the sum of the embeddings of the word's hash and its stem hashes, so inflected
forms share parameters. Filters of several widths are convolved over the full text, followed by
global max pooling and a logistic output layer.

The hash space is far too large to store, which keeps benign words from colliding with harmful
ones. Only hashes seen during training have an embedding; all others map to the zero vector.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import offsets, expand_ranges, sigmoid
from tillhouse.llm.words import LETTER_OR_DIGIT, Words

_STEM_LENGTHS = (4, 5, 7)
_WINDOWS_AT_ONCE = 1 << 15
_NOISY_OR_ITERATIONS = 8
_NOISY_OR_SMOOTHING = 2.0


@dataclass(frozen=True)
class CnnSettings:
    """Network architecture and training hyperparameters."""

    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    least_documents: int = 2
    steps: int = 400
    batch_size: int = 24
    learning_rate: float = 0.01
    embedding_rate: float = 0.2
    seed: int = 0


@dataclass
class TextCnn:
    """A trained network. Row 0 of ``embeddings`` is zero; row ``i + 1`` embeds ``hashes[i]``.

    All filters are zero-padded to the maximum filter width.
    """

    hashes: pd.Index
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @property
    def width(self) -> int:
        """The maximum filter width, in words."""
        return self.filters.shape[1] // self.embeddings.shape[1]

    def score(self, texts: Sequence[bytes]) -> np.ndarray:
        """Score each full text from 0 to 1, where a higher score means label 1 is more likely."""
        hashes, word_counts = _hash_words(texts)
        token_ids, starts = self.lay_out(self.rows_of(hashes), word_counts)
        pooled = np.zeros((len(self.filters), len(texts)), np.float32)
        for offset in range(0, len(token_ids) - self.width + 1, _WINDOWS_AT_ONCE):
            chunk = token_ids[offset : offset + _WINDOWS_AT_ONCE + self.width - 1]
            feature_maps = self.respond(self.windows(chunk))
            first_text = np.searchsorted(starts, offset, side="right") - 1
            text_slice = slice(
                first_text, np.searchsorted(starts, offset + feature_maps.shape[1])
            )
            chunk_max = np.maximum.reduceat(
                feature_maps, np.maximum(starts[text_slice] - offset, 0), axis=1
            )
            pooled[:, text_slice] = np.maximum(pooled[:, text_slice], chunk_max)
        return sigmoid(self.weights.astype(float) @ pooled + self.bias)

    def rows_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's row index in ``embeddings``, or 0 if it is out of vocabulary."""
        return (
            (self.hashes.get_indexer(hashes.ravel()) + 1)
            .astype(np.int32)
            .reshape(hashes.shape)
        )

    def lay_out(
        self, token_ids: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad texts so no window spans two. Return the padded ids and each text's start offset."""
        starts = offsets(word_counts + self.width)
        padded = np.zeros(
            (
                len(token_ids) + (len(word_counts) + 1) * self.width - 1,
                token_ids.shape[1],
            ),
            np.int32,
        )
        padded[expand_ranges(starts + self.width, word_counts)[1]] = token_ids
        return padded, starts

    def windows(self, token_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated word vectors for each sliding window of ``width`` words."""
        vectors = sum(self.embeddings.take(column, axis=0) for column in token_ids.T)
        sliding = sliding_window_view(vectors.ravel(), self.filters.shape[1])
        return np.ascontiguousarray(sliding[:: vectors.shape[1]])

    def respond(self, windows: np.ndarray) -> np.ndarray:
        """Apply each filter to each window and return the feature maps."""
        return self.filters @ windows.T + self.filter_biases[:, None]


def train_cnn(
    texts: Sequence[bytes], labels: np.ndarray, settings: CnnSettings = CnnSettings()
) -> TextCnn:
    """Fit the embeddings, filters and output layer by backpropagating the logistic loss.

    Training is skipped unless both classes are present. In that case every text scores the mean
    label, or 0 if there are no labels.
    """
    rng = np.random.default_rng(settings.seed)
    hashes, doc_freqs = np.unique(
        np.concatenate(
            [np.empty(0, np.uint64), *(np.unique(_hash_words([t])[0]) for t in texts)]
        ),
        return_counts=True,
    )
    network, filter_mask = _init_network(
        hashes[doc_freqs >= settings.least_documents], settings, rng
    )
    if len(np.unique(labels)) < 2:
        network.weights[:] = 0
        network.bias[:] = np.inf if labels.any() else -np.inf
        return network

    encoded_texts = [network.rows_of(_hash_words([text])[0]) for text in texts]
    network.embeddings[:, 0] = _fit_noisy_or(
        encoded_texts, labels, len(network.embeddings)
    )
    optimiser = _Adam(
        [network.filters, network.filter_biases, network.weights, network.bias]
    )
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    for step in range(settings.steps):
        batch_indices = np.concatenate(
            [rng.choice(c, settings.batch_size // 2) for c in class_indices]
        )
        batch = [encoded_texts[i] for i in batch_indices]
        gradients, pooled_ids, embedding_gradients = _backpropagate(
            network, batch, labels[batch_indices]
        )
        gradients[0] *= filter_mask
        lr_scale = 1 - step / settings.steps
        optimiser.step(gradients, lr_scale * settings.learning_rate)
        for column in pooled_ids.T:
            np.subtract.at(
                network.embeddings,
                column,
                lr_scale * settings.embedding_rate * embedding_gradients,
            )
        network.embeddings[0] = 0
    return network


def _hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each lower-cased word and its stems, and each text's word count."""
    lowered = [text.decode(errors="replace").lower().encode() for text in texts]
    words = Words(lowered, LETTER_OR_DIGIT)
    return (
        np.stack([words.hashes(), *map(words.stem_hashes, _STEM_LENGTHS)], axis=1),
        words.counts,
    )


def _init_network(
    hashes: np.ndarray, settings: CnnSettings, rng: np.random.Generator
) -> tuple[TextCnn, np.ndarray]:
    """Return a randomly initialised network and a mask of its non-padding filter weights."""
    dimensions = settings.dimensions
    widths = np.repeat(settings.widths, settings.filters_per_width)
    filter_mask = np.arange(widths.max() * dimensions) < widths[:, None] * dimensions
    embeddings = rng.normal(0, 0.01, (len(hashes) + 1, dimensions))
    embeddings[0] = 0
    filters = rng.normal(0, 0.2, filter_mask.shape)
    filters[:, ::dimensions] += 1 / widths[:, None]
    layers = (
        embeddings,
        filters * filter_mask,
        np.zeros(len(widths)),
        rng.normal(0.2, 0.2, len(widths)),
        np.full(1, -2.0),
    )
    return (
        TextCnn(pd.Index(hashes), *(layer.astype(np.float32) for layer in layers)),
        filter_mask,
    )


def _fit_noisy_or(
    encoded_texts: Sequence[np.ndarray], labels: np.ndarray, size: int
) -> np.ndarray:
    """Fit a noisy-OR model to get an initial estimate of how likely each hash is to cause label 1.

    Max pooling propagates gradients to only one window per filter, so random initialisation would
    need a very large labelled set to find the few informative words in long texts.
    """
    unique_ids = [np.unique(ids[ids > 0]) for ids in encoded_texts]
    positive_ids = [ids for ids, label in zip(unique_ids, labels) if label]
    text_indices, _ = expand_ranges(0, np.array([len(ids) for ids in positive_ids]))
    ids = np.concatenate(positive_ids)
    probs = np.full(size, 1e-3)
    doc_freqs = (
        np.bincount(np.concatenate(unique_ids), minlength=size) + _NOISY_OR_SMOOTHING
    )
    for _ in range(_NOISY_OR_ITERATIONS):
        text_probs = -np.expm1(np.bincount(text_indices, np.log1p(-probs[ids]))) + 1e-9
        probs = (
            np.bincount(ids, probs[ids] / text_probs[text_indices], size) / doc_freqs
        )
    return np.sqrt(probs)


def _backpropagate(
    network: TextCnn, texts: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the dense-layer gradients, and the token ids and gradients of the max-pooled words."""
    token_ids, starts = network.lay_out(
        np.concatenate(texts), np.array([len(text) for text in texts])
    )
    windows = network.windows(token_ids)
    feature_maps = network.respond(windows)
    spans = pairwise([*starts, len(windows)])
    max_indices = np.stack(
        [feature_maps[:, start:end].argmax(axis=1) + start for start, end in spans], 1
    )
    pooled = np.maximum(np.take_along_axis(feature_maps, max_indices, axis=1), 0)

    logit_gradients = (sigmoid(network.weights @ pooled + network.bias) - labels) / len(
        labels
    )
    conv_gradients = np.outer(network.weights, logit_gradients) * (pooled > 0)
    gradients = [
        np.einsum("ft,ftw->fw", conv_gradients, windows[max_indices]),
        conv_gradients.sum(axis=1),
        pooled @ logit_gradients,
        logit_gradients.sum(keepdims=True),
    ]
    word_gradients = conv_gradients[:, :, None] * network.filters[:, None, :]
    pooled_ids = token_ids[(max_indices[:, :, None] + np.arange(network.width)).ravel()]
    return (
        gradients,
        pooled_ids,
        word_gradients.reshape(len(pooled_ids), -1).astype(np.float32),
    )


class _Adam:
    """Adam optimiser (Kingma and Ba). Updates parameters in place."""

    def __init__(self, parameters: list[np.ndarray]):
        self._parameters, self._steps = parameters, 0
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        for param, gradient, first_moment, second_moment in zip(
            self._parameters, gradients, self._means, self._squares
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
