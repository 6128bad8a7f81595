"""Vectorized word splitting and hashing for batches of UTF-8 text."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tillhouse.llm.arrays import offsets, expand_ranges

# Lookup tables marking which byte values are part of a word.
NOT_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
LETTER_OR_DIGIT = bytes(value > 127 or bytes([value]).isalnum() for value in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """Word boundaries for a batch of texts, in order. Text ``i`` has ``counts[i]`` words."""

    def __init__(self, texts: Sequence[bytes], word_bytes: bytes = NOT_SPACE):
        data = b" ".join([b"", *texts, b" " * 8])
        boundaries = (
            np.flatnonzero(np.diff(np.frombuffer(data.translate(word_bytes), bool))) + 1
        )
        self._starts = boundaries[::2]
        self.lengths = boundaries[1::2] - boundaries[::2]
        self._eight_bytes_at = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.counts = np.diff(np.searchsorted(self._starts, text_starts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        num_chunks = (self.lengths + 7) // 8
        word_idx, chunk_idx = expand_ranges(0, num_chunks)
        remaining = self.lengths[word_idx] - 8 * chunk_idx
        values = self._eight_bytes_at[self._starts[word_idx] + 8 * chunk_idx]
        values &= _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return np.add.reduceat(
            mix64(mix64(values) + remaining.view(np.uint64)), offsets(num_chunks)
        )

    def stem_hashes(self, size: int) -> np.ndarray:
        """Return a 64-bit hash of each word's first ``size`` bytes. ``size`` must be below 8."""
        stems = (
            self._eight_bytes_at[self._starts]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths, size)]
        )
        return mix64(stems | np.uint64(size << 56))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
