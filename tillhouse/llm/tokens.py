"""Tokenize text using a tokenizer definition from the ``tokenizers`` library."""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.batches import numbers

_REMEMBERED_WORDS = 1_500_000
_WORDS_PER_CALL = 512
_WHITE_SPACE_PROBE = " It's  one,\ttwo\r\n3 4\v\f. . "


class TextEncoder:
    """Batch encoder that matches the tokenizer's output, without adding special tokens.

    If the tokenizer discards whitespace, a word's token ids do not depend on its context. In that
    case each distinct word is tokenized once and stored in a bounded cache.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        full_text_ids, _ = self._encode_whole([_WHITE_SPACE_PROBE])
        per_word_ids = self._encode_words(_WHITE_SPACE_PROBE.split())
        self._drops_white_space = np.array_equal(
            full_text_ids, numbers(per_word_ids.flatten())
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the end offset of each text."""
        if not self._drops_white_space:
            return self._encode_whole(texts.to_pylist())
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return numbers(ids.flatten()), numbers(ids.offsets)[numbers(words.offsets)[1:]]

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.cumsum(
            list(map(len, ids))
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, tokenizing cache misses. Words must be distinct."""
        if len(self._words) > _REMEMBERED_WORDS:
            # Frequent words are cached early, so keep the older half and evict the rest.
            retained = slice(_REMEMBERED_WORDS // 2)
            self._words, self._ids = self._words[retained], self._ids[retained]
        input_idx = pc.index_in(self._words, value_set=words)
        cache_idx = np.full(len(words), -1)
        cache_idx[numbers(input_idx.drop_null())] = np.flatnonzero(
            numbers(input_idx.is_valid())
        )
        misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))
        self._words, self._ids = (
            pa.concat_arrays([self._words, misses.cast(pa.string())]),
            pa.concat_arrays([self._ids, self._encode_words(misses.to_pylist())]),
        )
        return self._ids.take(cache_idx)

    def _encode_words(self, words: list[str]) -> pa.Array:
        ids, counts = [], [[0]]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
            )
        offsets = np.cumsum(np.concatenate(counts), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.array(ids, np.uint32))


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """Return the encoder for a JSON tokenizer definition, cached across a worker's tasks."""
    return TextEncoder(definition)
