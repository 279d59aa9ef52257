"""Compute exact token counts from a public tokenizer file without storing the tokens.

Each task rebatches its rows by byte size, splits the texts at guaranteed token boundaries, and encodes the distinct
segments in batches, keeping only the counts. A long text therefore costs only as much as its segments, and a per-task
cache avoids re-encoding segments that have already been seen.
"""

import base64
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame

from feedwharf.errors import ConfigurationError
from feedwharf.llm.arrays import (
    rebatch_by_bytes,
    strings_to_buffers,
    lengths_to_offsets,
    run_length_encode,
    buffers_to_strings,
)
from feedwharf.llm.frames import get_document_texts

# Bytes of text to split per batch, and characters of uncached segments to encode per tokenizer call.
BATCH_BYTES = 1 << 20
ENCODING_CHARS = 1 << 15

# Per-task cache limits: approximate number of segments, and maximum segment length in characters.
REMEMBERED_PIECES = 500_000
MAX_CACHED_LENGTH = 64

# Pre-tokenization regex for byte-level BPE. Rank files do not include their pattern.
BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A separator is used only if splitting this text on it gives the same token count as encoding the text whole.
PROBE_TEXT = "It's one of the 1,024 ways.\nA  b \n c\n\nd.\n- x; (y) 'z'\tnaïve é 東京 の\nend of the line !"

TokenLengthsFn = Callable[[list[str]], list[int]]


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a ``.json`` (tokenizers), ``.model`` (sentencepiece) or ``.tiktoken`` file.

    The content is serialized with each task, so executors do not need a local copy of the file.
    """

    suffix: str
    content: bytes = field(repr=False)
    pattern: str = BYTE_BPE_PATTERN

    @classmethod
    def read(
        cls, name: str, folder: str | None = None, pattern: str = BYTE_BPE_PATTERN
    ) -> "TokenizerFile":
        """Read a tokenizer file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise ConfigurationError(
                "Pass the folder of the tokenizer files, or set TOKENIZER_DIR"
            )
        path = Path(folder, name)
        if path.suffix not in (".json", ".model", ".tiktoken"):
            raise ConfigurationError(
                f"A tokenizer file ends in .json, .model or .tiktoken, unlike {name!r}"
            )
        return cls(path.suffix, path.read_bytes(), pattern)

    def load(self) -> TokenLengthsFn:
        """Return a function that maps texts to token counts, without added special tokens, truncation or padding."""
        if self.suffix == ".json":
            tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return lambda texts: list(
                map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
            )
        if self.suffix == ".model":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: list(map(len, processor.encode(texts, num_threads=1)))
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.content.splitlines())
        }
        encoding = tiktoken.Encoding(
            "ranks", pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={}
        )
        return lambda texts: list(map(len, map(encoding.encode_ordinary, texts)))


def count_tokens(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each document (``doc_id``, ``text``).

    The count matches encoding the full text, regardless of length, without BOS or EOS tokens. Special token strings in
    a text get the tokenizer library's default handling. Null and empty texts count as 0. Null and duplicate ids, extra
    columns and empty input follow the package conventions. No text is shuffled.
    """
    return get_document_texts(docs).mapInArrow(
        partial(_count_batch_tokens, tokenizer),
        "doc_id bigint, n_bytes bigint, n_tokens bigint",
    )


class TokenCounter:
    """Counts tokens by splitting each text into segments and summing their cached token counts."""

    def __init__(self, tokenizer: TokenizerFile):
        self._encode = tokenizer.load()
        expected_counts = self._encode([PROBE_TEXT])
        # SentencePiece models usually prepend a space to each input, which replaces the space at the split point.
        for self.separators, self._implied in (
            (b" \n", ""),
            (b" ", ""),
            (b" ", " "),
            (b"", ""),
        ):
            self._known: dict[str, int] = {}
            if self.count(pa.array([PROBE_TEXT])).tolist() == expected_counts:
                break

    def count(self, texts: pa.Array) -> np.ndarray:
        data, text_offsets = strings_to_buffers(texts)
        is_boundary = self._safe_cuts(data, text_offsets)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = buffers_to_strings(data, boundaries)
        segment_offsets = np.searchsorted(boundaries, text_offsets)

        dict_encoded = segments.dictionary_encode()
        distinct_segments = dict_encoded.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        if self._implied:
            distinct_segments = [
                segment.removeprefix(self._implied) for segment in distinct_segments
            ]
        counts = self._lengths(distinct_segments)[dict_encoded.indices.to_numpy()]
        if self._implied:
            first_segment_indices = np.unique(segment_offsets)[:-1]
            counts[first_segment_indices] = self._lengths(
                segments.take(first_segment_indices).to_pylist()
            )
        return np.diff(lengths_to_offsets(counts)[segment_offsets])

    def _safe_cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points: single separators between two visible characters of the same text."""
        is_visible = np.concatenate([(data > 0x20) & (data != 0x7F), np.zeros(3, bool)])
        # All non-ASCII whitespace and invisible characters start with one of these UTF-8 lead bytes.
        for lead_byte, width in ((0xC2, 2), (0xE1, 3), (0xE2, 3), (0xE3, 3), (0xEF, 3)):
            starts = np.flatnonzero(data == lead_byte)
            is_visible[starts] = is_visible[starts + width - 1] = False
        is_boundary = np.zeros(len(data) + 1, bool)
        for separator in self.separators:
            is_boundary[:-1] |= data == separator
        is_boundary[1:] &= is_visible[: len(data)] & is_visible[2:-1]
        is_boundary[text_offsets - 1] = False
        return is_boundary

    def _lengths(self, segments: list[str]) -> np.ndarray:
        if len(self._known) > REMEMBERED_PIECES:
            self._known.clear()
        counts = np.array(
            [self._known.get(segment, -1) for segment in segments], np.int64
        )
        cache_misses = np.flatnonzero(counts < 0)
        texts = [segments[index] for index in cache_misses.tolist()]
        _, offsets = run_length_encode(
            np.cumsum([len(text) for text in texts]) // ENCODING_CHARS
        )
        for start, stop in zip(offsets[:-1], offsets[1:]):
            counts[cache_misses[start:stop]] = self._encode(texts[start:stop])
        self._known.update(
            pair
            for pair in zip(texts, counts[cache_misses].tolist())
            if len(pair[0]) <= MAX_CACHED_LENGTH
        )
        return counts


def _count_batch_tokens(
    tokenizer: TokenizerFile, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism because Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    counter = None
    for batch in rebatch_by_bytes(batches, BATCH_BYTES):
        counter = counter or TokenCounter(tokenizer)
        n_bytes = np.diff(strings_to_buffers(batch["text"])[1])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": n_bytes,
                "n_tokens": counter.count(batch["text"]),
            }
        )
