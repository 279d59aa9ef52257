"""Vectorised word tokenization and hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from feedwharf.llm.arrays import (
    strings_to_buffers,
    unique_per_segment,
    mix64,
    lengths_to_offsets,
    spans_to_indices,
)

# Longer words are rare, so they are hashed individually.
MAX_VECTORISED_WORD_BYTES = 32

# ``BYTE_MASKS[n]`` keeps the first n bytes of a little-endian 64-bit value.
BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


class Words(NamedTuple):
    """The words of a batch of texts, in order. ``offsets`` marks text boundaries; the other arrays are per word."""

    offsets: np.ndarray
    hashes: np.ndarray
    lengths: np.ndarray
    first_bytes: np.ndarray
    last_bytes: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace (space, and tab through carriage return)."""
    data, text_offsets = strings_to_buffers(texts)
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    hashes = _hash_spans(data, starts, ends - starts)
    return Words(
        np.searchsorted(starts, text_offsets),
        hashes,
        ends - starts,
        data[starts],
        data[ends - 1],
    )


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, along with the per-text offsets.

    A text with fewer than ``shingle_size`` words produces one shingle, and a text with no words produces none.
    """
    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    starts = lengths_to_offsets(word_counts + shingle_size)
    # Zero padding stops shingles from crossing text boundaries and fills out the shingles of short texts.
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[spans_to_indices(starts[:-1], word_counts)] = words.hashes
    shingles = np.zeros(starts[-1], np.uint64)
    for position, multiplier in enumerate(mix64(np.arange(1, shingle_size + 1)) | 1):
        shingles += padded[position : position + len(shingles)] * multiplier
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    shingles = shingles[spans_to_indices(starts[:-1], shingle_counts)].view(np.int64)
    return unique_per_segment(shingles, lengths_to_offsets(shingle_counts))[:2]


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte spans eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = mix64(
        mix64(lengths) ^ (uint64_view[starts] & BYTE_MASKS[np.minimum(lengths, 8)])
    )
    pending_indices = np.flatnonzero(lengths > 8)
    for offset in range(8, MAX_VECTORISED_WORD_BYTES, 8):
        remaining_bytes = lengths[pending_indices] - offset
        chunks = (
            uint64_view[starts[pending_indices] + offset]
            & BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending_indices] = mix64(hashes[pending_indices] ^ chunks)
        pending_indices = pending_indices[remaining_bytes > 8]
    for index in pending_indices.tolist():
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes
