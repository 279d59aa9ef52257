"""Train an interpolated modified Kneser-Ney word n-gram model (Chen and Goodman, 1998), stored as a table.

For a word w following the context h, where h' is h without its first word::

    p(w | h) = (count(hw) - discount(hw)) / total(h) + backoff(h) * p(w | h')

Below the highest order, ``count`` is the continuation count: the number of distinct words preceding an n-gram. The
model is applied as n-gram *weights*, so a text's log-probability is a sum over its n-grams. Each has up to two weights:

* the log ratio of its last word's probability to the probability from backoff alone;
* the log of its backoff, which applies to the next word when the n-gram is that word's context.

Both are 0 for an unseen n-gram. Scoring is therefore a join of n-grams with the table, in any order and across any
number of shards.

The vocabulary includes every training word. An out-of-vocabulary word is scored as a single word with a count of 0.

The table stores only the highest-order counts, shuffled once as described in ``ngram_shards``. Each shard derives its
lower-order n-grams and all weights from them on load. Only unigram counts, and the sums of contexts ending in a spread
anchor (a hot key split across shards), need cross-shard aggregation. A second, smaller shuffle computes those totals,
which are stored for the shards that need them.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwharf.errors import ConfigurationError
from feedwharf.llm.arrays import (
    group_by_shard,
    lengths_to_offsets,
    assign_shards,
    stream_batches_by_bytes,
    scatter_add,
)
from feedwharf.llm.frames import STEP_SETTINGS
from feedwharf.llm.ngram_shards import COUNTING_BYTES, ShardingPlan, plan_sharding
from feedwharf.llm.ngrams import (
    BOUNDARY,
    MAX_ORDER,
    SPLITTING_BYTES,
    factorize_ngrams,
    hash_ngrams,
)
from feedwharf.llm.parcels import (
    SHARD_MESSAGE_SCHEMA,
    SHARD_ENTRIES,
    Batches,
    ShardMessage,
    Wave,
    decode_messages,
    decode_messages_by_shard,
    plan_waves,
    wrapped,
)
from feedwharf.scratch import WorkFolder
from feedwharf.session import session_settings

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Weights are quantized to multiples of this, so sums do not depend on the order in which shard results arrive.
WEIGHT_UNIT = 2.0**-20

# Maximum number of frequent anchors whose n-grams are spread across shards. Only affects load balancing.
FREQUENT_GRAMS = 4096

# Message kinds, in the order a shard consumes them: n-gram counts, count histograms per n-gram length, cross-shard
# sums, and n-gram lookups for the texts being scored.
COUNTS, TALLIES, SHARED_SUMS, QUESTIONS = range(4)

# Row layout of an n-gram's sums: its unigram count, then, as a context, the total count of its continuations, the
# pruned part of that total, and the number of unpruned continuations with a count of 1, 2 and 3+.
WORD_COUNT, TOTAL, CUT, SUM_ROWS = 0, 1, 2, 6


class _Smoothing(NamedTuple):
    """Discounting parameters for one order. Counts below ``cutoff`` are pruned and go entirely to the backoff."""

    cutoff: float
    discounts: np.ndarray

    def kept(self, counts: np.ndarray) -> np.ndarray:
        return np.where(
            counts < self.cutoff, 0, counts - self.discounts[np.minimum(counts, 3) - 1]
        )

    def backoffs(self, sums: np.ndarray) -> np.ndarray:
        backoff_mass = sums[CUT] + sum(
            discount * row for discount, row in zip(self.discounts, sums[CUT + 1 :])
        )
        return np.divide(
            backoff_mass, sums[TOTAL], out=np.ones(sums.shape[1]), where=sums[TOTAL] > 0
        )


@dataclass(frozen=True)
class CountingConfig:
    """Configuration for n-gram counting tasks."""

    sharding: ShardingPlan
    order: int
    min_count: int

    def cutoff(self, length: int) -> float:
        """Return the pruning threshold. A unigram model uses bigrams only for their anchors, so it prunes them all."""
        return (
            math.inf
            if length > self.order
            else max(self.min_count, 1) if length == self.order else 1
        )


@dataclass(frozen=True)
class ModelSummary:
    """Global statistics that tasks need, in addition to their own shard, to compute n-gram weights.

    ``tallies`` holds the sums of the empty context, followed by one histogram per n-gram length with bins for counts of
    0 to 4 and 5+.
    """

    layout: CountingConfig
    tallies: np.ndarray

    @property
    def vocabulary_size(self) -> int:
        return int(self.tallies[1, 1:].sum()) + 1

    def smoothing(self, length: int) -> _Smoothing:
        return _Smoothing(
            self.layout.cutoff(length),
            np.array(estimate_discounts(*self.tallies[length, 1:5].tolist())),
        )


@dataclass(frozen=True)
class NgramModel:
    """A trained model. Each shard's ``ShardWeights`` is built from ``summary`` and its messages in ``table``."""

    summary: ModelSummary
    table: DataFrame

    @property
    def order(self) -> int:
        return self.summary.layout.order

    @property
    def n_words(self) -> int:
        """Number of words in the training corpus, including one end-of-text token per text."""
        return self.summary.layout.sharding.n_words

    @property
    def vocabulary_size(self) -> int:
        """Number of distinct training words, plus the end-of-text token and one out-of-vocabulary token."""
        return self.summary.vocabulary_size

    @property
    def log_uniform(self) -> float:
        """Uniform log-probability, used as the baseline score of every word."""
        return -math.log(self.vocabulary_size)


class ShardWeights:
    """Executor-side weight lookup for one model shard, built from its messages in the model table.

    Two weights are attributed to an adjacent word, whose shard holds them, so only the sum over a whole text is
    meaningful. A unigram's weight is applied where that word is the anchor. The backoff of a longer context ending in a
    spread anchor is applied where that anchor is the last word.
    """

    def __init__(self, summary: ModelSummary, messages: Sequence[ShardMessage]):
        self._summary, self._tables = summary, []
        self._first_backoff = summary.smoothing(1).backoffs(summary.tallies[:1].T)
        if not messages:
            return
        shard = _Shard(summary.layout, messages[0])
        totals = shard.received(messages[1:])
        probabilities, _ = self._single_words(next(totals)[WORD_COUNT])
        for length in range(2, summary.layout.sharding.width + 1):
            level = shard.levels.pop(0)
            smoothing = summary.smoothing(length)
            sums = level.sums
            sums[:, level.shared], leading_sums = next(totals), next(totals)
            backoffs = smoothing.backoffs(sums)
            discounted = smoothing.kept(level.counts) / sums[TOTAL][level.context_of]
            probabilities, weights = _interpolate(
                discounted, backoffs[level.context_of] * probabilities[level.suffix_of]
            )
            if leading_sums.size:
                weights[level.leading] += _quantize_weights(
                    np.log(summary.smoothing(length + 1).backoffs(leading_sums))
                )
            self._add_table(slice(0, length), level.grams, weights)

            weights = _quantize_weights(np.log(backoffs))
            if length == 2:
                weights += self._single_words(sums[WORD_COUNT])[1]
            else:
                # Keep the first entry: it is the start-of-text context, with no preceding word to carry its backoff.
                weights[level.shared[1:]] = 0
            self._add_table(slice(1, length), level.contexts, weights)

    def of(self, words: np.ndarray) -> np.ndarray:
        """Return each n-gram's contribution to its text's score in ``WEIGHT_UNIT``, for n-grams in this shard."""
        scores = np.repeat(
            _quantize_weights(np.log(self._first_backoff)), words.shape[1]
        )
        for rows, keys, weights in self._tables:
            scores += weights[keys.get_indexer(hash_ngrams(words[rows]))]
        return scores

    def _add_table(self, rows: slice, ngrams: np.ndarray, weights: np.ndarray) -> None:
        self._tables.append(
            (rows, pd.Index(hash_ngrams(ngrams)), np.append(weights, 0))
        )

    def _single_words(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        discounted = self._summary.smoothing(1).kept(counts) / max(
            self._summary.tallies[0, TOTAL], 1
        )
        return _interpolate(
            discounted, self._first_backoff * (1 / self._summary.vocabulary_size)
        )


def train_model(
    corpus: DataFrame,
    work: WorkFolder,
    order: int = 3,
    min_count: int = 1,
    wave_entries: int = 0,
) -> NgramModel:
    """Train a model on the ``text`` column of ``corpus``. The model table is stored in ``work``.

    All n-grams are kept by default. Highest-order n-grams that occur fewer than ``min_count`` times are pruned, and
    their entire count goes to the backoff. An empty corpus yields a uniform model. A caller that already has disk space
    for ``wave_entries`` n-grams can pass it to avoid reading the corpus in smaller waves.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ConfigurationError(
            f"The order of the model must be between 1 and {MAX_ORDER}"
        )
    texts = corpus.select("text").dropna()

    def count_wave(wave: Wave) -> DataFrame:
        partitioned = texts.mapInArrow(
            partial(_partition_ngrams, sharding, wave), SHARD_MESSAGE_SCHEMA
        )
        return wave.deliver(partitioned, partial(_count_ngrams, sharding))

    with session_settings(corpus.sparkSession, STEP_SETTINGS):
        sharding = plan_sharding(texts, order, FREQUENT_GRAMS)
        layout = CountingConfig(sharding, order, min_count)
        counts = work.store(
            *map(
                count_wave, plan_waves(sharding.shards, sharding.n_words, wave_entries)
            )
        )
        partial_sums = counts.mapInArrow(
            partial(_partition_partial_sums, layout), SHARD_MESSAGE_SCHEMA
        )
        totals = work.store(
            Wave(sharding.shards).deliver(
                partial_sums, partial(_merge_partial_sums, layout.cutoff(1))
            )
        )
        global_stats = np.zeros((sharding.width + 1, SUM_ROWS), np.int64)
        for message in decode_messages(
            totals.where(F.col("kind") == TALLIES).toArrow().to_batches()
        ):
            global_stats += message.arrays
    return NgramModel(
        ModelSummary(layout, global_stats),
        counts.union(totals.where(F.col("kind") == SHARED_SUMS)),
    )


def estimate_discounts(
    n1: int, n2: int, n3: int, n4: int
) -> tuple[float, float, float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if not (n1 and n2 and n3 and n4):
        return FALLBACK_DISCOUNTS
    scale = n1 / (n1 + 2 * n2)
    discounts = (
        1 - 2 * scale * n2 / n1,
        2 - 3 * scale * n3 / n2,
        3 - 4 * scale * n4 / n3,
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


class _NgramLevel(NamedTuple):
    """A shard's n-grams of one length, with the indices of their contexts and of their suffixes in the level below.

    ``sums`` holds the shard-local sums of ``contexts``. ``shared`` indexes the contexts that also need sums from other
    shards. ``leading`` indexes the n-grams that are themselves shared contexts in the level above, in any shard.
    """

    grams: np.ndarray
    counts: np.ndarray
    suffix_of: np.ndarray
    context_of: np.ndarray
    contexts: np.ndarray
    sums: np.ndarray
    shared: np.ndarray
    leading: np.ndarray


class _Shard:
    """The n-gram ``levels``, from bigrams up, derived in a deterministic order from one shard's stored counts."""

    def __init__(self, layout: CountingConfig, counts_message: ShardMessage):
        self._sharding, self.levels = layout.sharding, []
        ngrams, counts = _decode_counts(layout.sharding, counts_message)
        for length in range(layout.sharding.width, 1, -1):
            suffixes, suffix_idx = factorize_ngrams(ngrams[:-1])
            self.levels.insert(
                0, self._level(ngrams, counts, suffix_idx, layout.cutoff(length))
            )
            increments = counts if length > layout.order else np.ones_like(counts)
            ngrams = suffixes
            counts = scatter_add(suffix_idx, suffixes.shape[1], increments)[0]
        self._word_counts = counts

        keys = [ngrams[0]]
        for level in self.levels:
            keys += [
                hash_ngrams(level.contexts.take(level.shared, axis=1)),
                hash_ngrams(level.grams.take(level.leading, axis=1)),
            ]
        self.shared_keys = np.concatenate(keys)
        self._cuts = lengths_to_offsets([len(part) for part in keys])[1:-1]
        self.adders = assign_shards(self.shared_keys, layout.sharding.shards)

    def shares(self) -> np.ndarray:
        """Return this shard's partial sums for ``shared_keys``, with 0 for keys whose totals it only requests."""
        partial_sums = np.zeros((SUM_ROWS, len(self.shared_keys)), np.int64)
        unigram_sums, *level_sums = np.hsplit(partial_sums, self._cuts)
        unigram_sums[WORD_COUNT] = self._word_counts
        for level, context_sums in zip(self.levels, level_sums[::2]):
            context_sums[:] = level.sums.take(level.shared, axis=1)
        return partial_sums

    def received(self, responses: Iterable[ShardMessage]) -> Iterator[np.ndarray]:
        """Return the global sums of the last words, then of each level's shared contexts and leading n-grams."""
        sorted_payloads = sorted(
            (response.arrays for response in responses),
            key=lambda arrays: arrays[0].item(),
        )
        totals = np.hstack([sums.reshape(SUM_ROWS, -1) for _, sums in sorted_payloads])
        inverse_order = np.empty(len(self.adders), np.int64)
        inverse_order[group_by_shard(self.adders)[0]] = np.arange(totals.shape[1])
        return iter(np.hsplit(totals.take(inverse_order, axis=1), self._cuts))

    def _level(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        suffix_idx: np.ndarray,
        cutoff: float,
    ) -> _NgramLevel:
        """Build one level. Spread anchors and start-of-text are contexts in every shard, as any may be queried."""
        sharding, length = self._sharding, len(ngrams)
        replicated = (
            sharding.spread.to_numpy()[None]
            if length == 2
            else np.full((length - 1, 1), BOUNDARY)
        )
        contexts, context_idx = factorize_ngrams(np.hstack([replicated, ngrams[1:]]))
        context_idx = context_idx[replicated.shape[1] :]
        size = contexts.shape[1]
        shared = np.arange(size) if length == 2 else sharding.find_spread(contexts[0])
        leading = (
            sharding.find_spread(ngrams[0]) if length < sharding.width else np.arange(0)
        )
        sums = _compute_context_sums(context_idx, size, counts, cutoff)
        return _NgramLevel(
            ngrams, counts, suffix_idx, context_idx, contexts, sums, shared, leading
        )


def _partition_ngrams(sharding: ShardingPlan, wave: Wave, batches: Batches) -> Batches:
    def count_and_encode(words: np.ndarray) -> tuple[np.ndarray, ...]:
        ngrams, ngram_idx = factorize_ngrams(words)
        return np.bincount(ngram_idx), *sharding.codes.encoded(ngrams)

    for chunks in stream_batches_by_bytes(
        batches, COUNTING_BYTES * wave.waves, SPLITTING_BYTES
    ):
        for shard, words, _ in sharding.deal_stream(chunks, wave):
            yield wrapped([(shard, count_and_encode(words))], COUNTS)


def _count_ngrams(sharding: ShardingPlan, batches: Batches) -> Batches:
    """Merge partial counts into one message per shard. N-grams are sorted by suffix to improve compression."""

    def aggregate_counts(messages: Iterable[ShardMessage]) -> tuple[np.ndarray, ...]:
        buffer, remaining_capacity = [], 2 * SHARD_ENTRIES
        for message in messages:
            buffer.append(_decode_counts(sharding, message))
            remaining_capacity -= len(buffer[-1][1])
            if remaining_capacity < 0:
                buffer = [_merge_counts(buffer)]
                remaining_capacity = SHARD_ENTRIES
        ngrams, counts = _merge_counts(buffer)
        order = np.argsort(ngrams[1] << 32 | ngrams[0] & 0xFFFFFFFF)
        ngrams = ngrams.take(order, axis=1)
        return counts[order], *sharding.codes.encoded(ngrams)

    for shard, messages in decode_messages_by_shard(batches):
        yield wrapped([(shard, aggregate_counts(messages))], COUNTS)


def _partition_partial_sums(layout: CountingConfig, batches: Batches) -> Batches:
    """Emit each shard's count histograms, and partition its partial sums by key for cross-shard aggregation."""

    def emit_partial_sums(message: ShardMessage) -> Batches:
        shard = _Shard(layout, message)
        sender = np.array([message.shard])
        yield wrapped(
            [
                (
                    message.shard,
                    [_compute_count_histogram(level.counts) for level in shard.levels],
                )
            ],
            TALLIES,
        )
        keys = shard.shared_keys
        sums = shard.shares()
        routes = Wave(layout.sharding.shards).deal(shard.adders)
        outgoing = (
            (reducer, (sender, keys[idx], sums.take(idx, axis=1).ravel()))
            for reducer, idx in routes
            if len(idx)
        )
        yield wrapped(outgoing, SHARED_SUMS)

    # Each shard is released from memory before the next is built.
    for message in decode_messages(batches):
        yield from emit_partial_sums(message)


def _merge_partial_sums(word_cutoff: float, batches: Batches) -> Batches:
    """Return the global sums to each sender in its key order, and add unigram statistics to the count histograms."""
    for reducer, messages in decode_messages_by_shard(batches):
        histograms = next(messages).arrays
        senders, keys, partial_sums = zip(*(message.arrays for message in messages))
        key_idx, unique_keys = pd.factorize(np.concatenate(keys))
        sums = scatter_add(
            key_idx,
            len(unique_keys),
            *np.hstack([part.reshape(SUM_ROWS, -1) for part in partial_sums]),
        )
        requests = zip(
            np.concatenate(senders).tolist(),
            np.split(key_idx, lengths_to_offsets([len(part) for part in keys])[1:-1]),
        )
        yield wrapped(
            (
                (sender, (np.array([reducer]), sums.take(idx, axis=1).ravel()))
                for sender, idx in requests
            ),
            SHARED_SUMS,
        )

        counts = sums[WORD_COUNT]
        empty_context_sums = _compute_context_sums(
            np.zeros_like(counts), 1, counts, word_cutoff
        ).ravel()
        yield wrapped(
            [
                (
                    reducer,
                    (empty_context_sums, _compute_count_histogram(counts), *histograms),
                )
            ],
            TALLIES,
        )


def _decode_counts(
    sharding: ShardingPlan, message: ShardMessage
) -> tuple[np.ndarray, np.ndarray]:
    counts, *encoded = message.arrays
    return sharding.codes.decoded(*encoded), counts


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and their total counts. Clears ``partial_counts`` to avoid holding two copies."""
    words, counts = (np.concatenate(values, axis=-1) for values in zip(*partial_counts))
    partial_counts.clear()
    ngrams, ngram_idx = factorize_ngrams(words)
    return ngrams, scatter_add(ngram_idx, ngrams.shape[1], counts)[0]


def _compute_context_sums(
    context_idx: np.ndarray, size: int, counts: np.ndarray, cutoff: float
) -> np.ndarray:
    is_pruned = counts < cutoff
    rows = np.where(is_pruned, CUT, CUT + np.minimum(counts, 3))
    sums = scatter_add(
        rows * size + context_idx, SUM_ROWS * size, np.where(is_pruned, counts, 1)
    ).reshape(SUM_ROWS, size)
    np.add.at(sums[TOTAL], context_idx, counts)
    return sums


def _compute_count_histogram(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=SUM_ROWS)


def _interpolate(
    own: np.ndarray, backoff_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return interpolated probabilities and weights from the discounted (``own``) and backoff probabilities."""
    return (own + backoff_probs).astype(np.float32), _quantize_weights(
        np.log1p(own / backoff_probs)
    )


def _quantize_weights(weights: np.ndarray) -> np.ndarray:
    return np.rint(weights.astype(np.float32) / WEIGHT_UNIT).astype(np.int64)
