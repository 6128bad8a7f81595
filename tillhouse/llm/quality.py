"""Score document quality with gradient-boosted trees trained on text statistics."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import offsets, find_run_starts, sigmoid
from tillhouse.llm.batches import (
    Batches,
    Columns,
    split_by_bytes,
    map_batches,
    to_matrix,
    numbers,
)
from tillhouse.llm.documents import doc_id, text_bytes
from tillhouse.llm.training import draw_sample, resolve_labels
from tillhouse.llm.trees import TreeEnsemble, boost
from tillhouse.llm.words import Words, mix64
from tillhouse.runtime import materialise

TRAINING_ROWS = 40_000

# Byte classes whose relative frequencies in a text are used as features.
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.ascii_lowercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"#$%&*+<=>@\\^_`{|}~",
    bytes(range(128, 256)),
)
_BYTE_CLASS_MATRIX = np.array(
    [[value in byte_class for byte_class in _BYTE_CLASSES] for value in range(256)],
    float,
)
_NOT_LINE_END = bytes(value not in b"\r\n" for value in range(256))


def score_quality(
    docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """Train on a sample of at most ``training_rows`` labelled documents, then score all documents.

    Scores range from 0 to 1 and depend only on the full text, with null treated as empty. All rows
    are returned, including those with null or duplicate ids. Null and conflicting labels are
    ignored; with no labels, every score is 0.5. Extra columns are ignored, and empty input produces
    empty output.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``.
        labels: DataFrame with ``doc_id`` and ``label`` (1 for high quality).
        training_rows: Maximum training sample size. The model is fitted in a single process.

    Returns:
        ``doc_id`` and ``score``.
    """
    features = materialise(extract_document_features(docs))
    return apply_quality_model(
        features, train_quality_model(features, labels, training_rows)
    )


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the :func:`compute_text_statistics` features for every row."""

    def extract_features(batches: Batches) -> Iterator[Columns]:
        for batch in split_by_bytes(batches, "text"):
            yield batch["doc_id"], list(
                compute_text_statistics(batch["text"].to_pylist())
            )

    texts = docs.select(doc_id(), text_bytes())
    return map_batches(texts, extract_features, "doc_id long, statistics array<float>")


def train_quality_model(
    features: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS
) -> TreeEnsemble:
    """Fit boosted trees on a deterministic labelled sample from :func:`extract_document_features`."""
    labelled = materialise(features.join(resolve_labels(labels), "doc_id"))
    sample = draw_sample(labelled, training_rows).toArrow()
    return boost(
        to_matrix(sample["statistics"]).astype(float), numbers(sample["label"])
    )


def apply_quality_model(features: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row from :func:`extract_document_features`."""

    def score(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield batch["doc_id"], sigmoid(model.total(to_matrix(batch["statistics"])))

    return map_batches(features, score, "doc_id long, score double")


def compute_text_statistics(texts: Sequence[bytes]) -> np.ndarray:
    """Compute features per text: size, byte class ratios, word and line lengths, and repetition."""
    sizes = np.array([len(text) for text in texts])
    class_counts = [
        np.bincount(np.frombuffer(t, np.uint8), minlength=256) @ _BYTE_CLASS_MATRIX
        for t in texts
    ]
    words = _TextSpans(Words(texts))
    lines = _TextSpans(Words(texts, _NOT_LINE_END))
    previous_hashes = np.where(words.is_first, np.uint64(0), np.roll(words.hashes, 1))
    mean_length = words.mean(words.lengths)
    statistics = (
        np.log1p(sizes),
        np.log1p(words.counts),
        *(np.array(class_counts).T / np.maximum(sizes, 1)),
        mean_length,
        np.sqrt(np.maximum(words.mean(words.lengths**2) - mean_length**2, 0)),
        words.mean(words.lengths == 1),
        words.mean(words.lengths <= 3),
        words.mean(words.lengths > 15),
        words.mean(words.hashes == previous_hashes),
        *words.variety(words.hashes),
        *words.variety(mix64(previous_hashes) + words.hashes),
        words.counts / np.maximum(lines.counts, 1),
        lines.mean(lines.lengths < 30),
        *lines.variety(lines.hashes),
    )
    return np.stack(statistics, axis=1).astype(np.float32)


class _TextSpans:
    """Word or line spans for a batch of texts, with per-text aggregations."""

    def __init__(self, spans: Words):
        self.counts = spans.counts
        self.lengths = spans.lengths
        self.hashes = spans.hashes()
        self._texts = np.repeat(np.arange(len(self.counts)), self.counts)
        self.is_first = np.diff(self._texts, prepend=-1) > 0

    def mean(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._texts, values, len(self.counts)) / np.maximum(
            self.counts, 1
        )

    def variety(self, keys: np.ndarray) -> np.ndarray:
        """Return each text's duplicate key ratio and its most common key's relative frequency."""
        sorted_keys = np.concatenate(
            [np.sort(group) for group in np.split(keys, offsets(self.counts)[1:])]
        )
        starts = find_run_starts(self._texts, sorted_keys)
        text_idx = self._texts[starts]
        key_counts = np.diff(starts, append=len(keys))
        max_counts = np.zeros(len(self.counts), np.int64)
        np.maximum.at(max_counts, text_idx, key_counts)
        duplicate_counts = np.bincount(text_idx, key_counts - 1, len(max_counts))
        return np.stack([duplicate_counts, max_counts]) / np.maximum(self.counts, 1)
