"""Represent words and n-grams as 64-bit hashes, so a model can hold any number of them without storing a vocabulary.

Words are split on ASCII whitespace, preserving case and punctuation. An n-gram's *key* is the XOR of its word hashes,
each rotated by its distance from the last word. This lets n-grams of all orders share one table.
"""

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from feedwharf.llm.arrays import mix64, lengths_to_offsets
from feedwharf.llm.words import split_words

MAX_ORDER = 4

# Bits to rotate per word position. Odd, so that every position gets a different rotation.
ROTATION = 13

# Bytes of text to tokenize at a time.
SPLITTING_BYTES = 1 << 19

# Sentinel hash that marks the start and end of a text.
BOUNDARY = mix64(np.array([1], np.int64)).view(np.int64).item()

# Number of slots in the word code lookup table. Must be a power of two.
CODE_SLOTS = 1 << 20


class WordCodec:
    """Lossless dictionary encoding for n-grams: frequent words are stored by rank, all others by their full hash."""

    def __init__(self, ranked_words: np.ndarray, width: int):
        self._words = np.append(0, ranked_words)
        self._width = width

    def encoded(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's code, and the hashes of the words not found in the lookup table (code 0)."""
        words = ngrams.ravel()
        codes = self._slots[words & CODE_SLOTS - 1].astype(np.int64)
        codes *= self._words[codes] == words
        return codes, words.compress(codes == 0)

    def decoded(self, codes: np.ndarray, fallback_hashes: np.ndarray) -> np.ndarray:
        words = self._words[codes]
        words[np.flatnonzero(codes == 0)] = fallback_hashes
        return words.reshape(self._width, -1)

    @cached_property
    def _slots(self) -> np.ndarray:
        """Lookup table from hash slot to word code. Collisions resolve to the most frequent word."""
        slots = np.zeros(CODE_SLOTS, np.int32)
        slots[self._words[::-1] & CODE_SLOTS - 1] = np.arange(
            len(self._words) - 1, -1, -1
        )
        return slots


def extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each word and at the end of each text that has words, with per-text offsets.

    Each n-gram is a column, with its last word in the first row.
    """
    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    offsets = lengths_to_offsets(word_counts + (word_counts > 0))
    rows = [
        np.insert(
            words.hashes.view(np.int64), words.offsets[1:][word_counts > 0], BOUNDARY
        )
    ]
    for _ in range(1, order):
        rows.append(np.roll(rows[-1], 1))
        rows[-1][offsets[:-1][word_counts > 0]] = BOUNDARY
    return np.stack(rows), offsets


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Compute the key of each n-gram in an ``extract_ngrams`` matrix, or in a contiguous slice of its rows."""
    keys, *context_rows = ngrams.view(np.uint64)
    for distance, hashes in enumerate(context_rows, 1):
        shift = distance * ROTATION
        keys = keys ^ (hashes << shift | hashes >> 64 - shift)
    return keys.view(np.int64)


def factorize_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in order of first occurrence, and each input n-gram's index among them."""
    inverse, keys = pd.factorize(hash_ngrams(ngrams))
    unique_idx = np.empty(len(keys), np.int64)
    unique_idx[inverse] = np.arange(len(inverse))
    return ngrams.take(unique_idx, axis=1), inverse
