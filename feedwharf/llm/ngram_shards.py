"""Partition n-grams so that each shard holds nearly everything a language model needs for them.

The partition key is the n-gram's *anchor*, its second-to-last word. Its contexts and its suffixes of two or more words
also contain that word, so they are co-located. Skewed anchors are *salted* across several shards by the last word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwharf.llm.arrays import (
    rebatch_by_bytes,
    group_by_shard,
    lengths_to_offsets,
    assign_shards,
    stream_batches_by_bytes,
)
from feedwharf.llm.ngrams import BOUNDARY, SPLITTING_BYTES, WordCodec, extract_ngrams
from feedwharf.llm.parcels import Batches, Wave, compute_shard_count

# Number of frequent words to rank. Ranking only reduces message size: unranked words are counted like any other.
RANKED_WORDS = 1 << 18

# Bytes of text per n-gram counting batch.
COUNTING_BYTES = 8 << 20

# An anchor is salted until it fills at most this fraction of a shard.
ANCHOR_SHARE = 0.25


@dataclass(frozen=True)
class ShardingPlan:
    """Partitioning of n-grams of ``width`` words into ``shards`` sized for a training corpus of ``n_words``.

    ``ranked`` holds the frequent words in descending order of frequency. ``spread`` holds the salted anchors, which
    always include the text boundary marker, and ``ways`` holds the number of shards for each.
    """

    width: int
    n_words: int
    shards: int
    ranked: np.ndarray
    spread: pd.Index
    ways: np.ndarray

    @cached_property
    def codes(self) -> WordCodec:
        return WordCodec(self.ranked, self.width)

    def find_spread(self, words: np.ndarray) -> np.ndarray:
        """Return the indices of the words that are salted anchors."""
        return np.flatnonzero(self.spread.get_indexer(words) >= 0)

    def deal(
        self, batch: pa.RecordBatch, wave: Wave
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each shard in the wave, its n-grams from the batch's ``text``, and their ascending row indices."""
        return self.deal_stream(rebatch_by_bytes([batch], SPLITTING_BYTES), wave)

    def deal_stream(
        self, chunks: Batches, wave: Wave
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Like ``deal``, for a chunked batch. Consumes all chunks eagerly, but buffers only the wave's n-grams."""
        buffered, row_offset = [], 0
        for chunk in chunks:
            ngrams, shard_ids, ngram_counts = self._taken(chunk["text"], wave)
            rows = np.repeat(
                np.arange(row_offset, row_offset + len(chunk), dtype=np.int32),
                ngram_counts,
            )
            order, offsets = group_by_shard(shard_ids)[0], lengths_to_offsets(
                np.bincount(shard_ids, minlength=self.shards)
            )
            buffered.append((ngrams.take(order, axis=1), rows[order], offsets))
            row_offset += len(chunk)

        def gather_shard(shard: int) -> tuple[int, np.ndarray, np.ndarray]:
            spans = (
                (ngrams, rows, slice(offsets[shard], offsets[shard + 1]))
                for ngrams, rows, offsets in buffered
            )
            shard_chunks = [
                (ngrams[:, span], rows[span]) for ngrams, rows, span in spans
            ]
            return shard, *(
                np.concatenate(arrays, axis=-1) for arrays in zip(*shard_chunks)
            )

        return map(gather_shard, wave.own_shards)

    def _taken(
        self, texts: pa.Array, wave: Wave
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the n-grams that belong to the wave, their shard ids, and their count per text."""
        ngrams, offsets = extract_ngrams(texts, self.width)
        shard_ids = assign_shards(ngrams[1], self.shards)
        salted_idx = self.find_spread(ngrams[1])
        salts = assign_shards(
            ngrams[0, salted_idx],
            self.ways[self.spread.get_indexer(ngrams[1, salted_idx])],
        )
        shard_ids[salted_idx] = (shard_ids[salted_idx] + salts) % self.shards
        wave_idx = wave.takes(shard_ids)
        return (
            ngrams.take(wave_idx, axis=1),
            shard_ids[wave_idx],
            np.diff(np.searchsorted(wave_idx, offsets)),
        )


def plan_sharding(
    texts: DataFrame, order: int, max_salted_anchors: int
) -> ShardingPlan:
    """Count the words to predict in ``text``, rank the frequent ones and plan shards. Unigrams also get an anchor."""
    counts_df = (
        texts.mapInArrow(_count_repeated_words, "word bigint, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    top_words = counts_df.orderBy(F.desc("n"), "word").limit(RANKED_WORDS + 1).toArrow()
    ranked = top_words["word"].to_numpy()[1:]
    counts = top_words["n"].to_numpy()
    n_words = int(counts[:1].sum())
    n_shards = compute_shard_count(texts.sparkSession, n_words)

    n_salts = np.ceil(
        counts[1 : max_salted_anchors + 1] / max(n_words, 1) * n_shards / ANCHOR_SHARE
    ).astype(np.int64)
    fanout = {BOUNDARY: 1} | {
        int(word): min(int(count), n_shards)
        for word, count in zip(ranked, n_salts)
        if count > 1
    }
    return ShardingPlan(
        max(order, 2),
        n_words,
        n_shards,
        ranked,
        pd.Index(list(fanout)),
        np.array(list(fanout.values())),
    )


def _count_repeated_words(batches: Batches) -> Batches:
    """Count the words that occur more than once in a batch. Sentinel word 0 holds the total, so it ranks first."""
    for chunks in stream_batches_by_bytes(batches, COUNTING_BYTES, SPLITTING_BYTES):
        words = np.hstack([extract_ngrams(chunk["text"], 1)[0] for chunk in chunks])
        distinct, counts = np.unique(words, return_counts=True)
        repeated = counts > 1
        yield pa.record_batch(
            {
                "word": np.append(distinct[repeated], 0),
                "n": np.append(counts[repeated], words.size),
            }
        )
