"""Tokenize batches of texts into a flat array of token ids and per-text offsets."""

import os
from functools import lru_cache
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from voucherflow.llm.arrays import lengths_to_offsets, from_list_array, concat_ranges
from voucherflow.llm.words import Words

# Approximate limit on the number of words cached per process. Each entry takes about 60 bytes.
MAX_KNOWN_WORDS = 1_500_000
_WORDS_PER_CALL = 256
# The separator can be any word that encodes to a single token and rarely ends another word.
_DIVIDER = "^"


class TextEncoder:
    """Encodes whole texts with any ``tokenizers`` tokenizer, given its JSON definition."""

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._encode_each(texts.fill_null("").to_pylist())

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return from_list_array(
            pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        )


class CachedWordEncoder(TextEncoder):
    """Caches token ids per word. Requires a tokenizer that splits on whitespace and discards it."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self._divider, _ = self._encode_each([_DIVIDER])
        self._known = pd.Index(np.empty(0, np.int64))
        self._ids = np.empty(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._known) > MAX_KNOWN_WORDS:
            self._forget_after(MAX_KNOWN_WORDS // 2)
        words = Words(texts, lower=False)
        cache_indices = self._known.get_indexer(words.hashes)
        misses = np.flatnonzero(cache_indices < 0)
        _, first_indices, inverse = np.unique(
            words.hashes[misses], return_index=True, return_inverse=True
        )
        cache_indices[misses] = len(self._known) + inverse
        if len(misses):
            self._learn(words, misses[first_indices])
        starts = self._bounds[cache_indices]
        lengths = self._bounds[cache_indices + 1] - starts
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[words.bounds],
        )

    def _learn(self, words: Words, new_indices: np.ndarray) -> None:
        spans = zip(
            words.starts[new_indices].tolist(), words.ends[new_indices].tolist()
        )
        new_words = (words.data[start:end].decode() for start, end in spans)
        ids, lengths = zip(
            *map(self._encode_words, batched(new_words, _WORDS_PER_CALL))
        )
        self._known = pd.Index(np.concatenate([self._known, words.hashes[new_indices]]))
        self._bounds = np.append(
            self._bounds, len(self._ids) + np.cumsum(np.concatenate(lengths))
        )
        self._ids = np.concatenate([self._ids, *ids])

    def _encode_words(self, words: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids of ``words`` and the number of tokens in each word.

        Encoding the words as one joined string is faster. If the separator tokens are ambiguous,
        fall back to encoding each word separately.
        """
        ids, _ = self._encode_each([f" {_DIVIDER} ".join([*words, ""])])
        is_separator = ids == self._divider[-1]
        if len(self._divider) == 1 and is_separator.sum() == len(words):
            return (
                ids[~is_separator],
                np.diff(np.flatnonzero(is_separator), prepend=-1) - 1,
            )
        ids, offsets = self._encode_each(list(words))
        return ids, np.diff(offsets)

    def _forget_after(self, n_words: int) -> None:
        """Evict all but the first ``n_words`` cached words, which are the most likely to recur."""
        self._known, self._bounds = self._known[:n_words], self._bounds[: n_words + 1]
        self._ids = self._ids[: self._bounds[-1]]


@lru_cache(maxsize=1)
def encoder_for(definition: str, ignores_spacing: bool) -> TextEncoder:
    """Return an encoder that is cached per process and reused across tasks."""
    return (CachedWordEncoder if ignores_spacing else TextEncoder)(definition)
