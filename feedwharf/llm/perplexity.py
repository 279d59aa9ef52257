"""Score documents by joining their n-grams with a model table that does not have to fit on one machine.

For each word, a document sends the n-gram ending there to the shard that can score it. The most frequent words form the
model's *head*, a bounded vocabulary shipped to every task so that those words can be shuffled as short codes. Each task
pre-aggregates results by document across its shards and emits packed messages, so Spark's row count does not multiply
with the shard count. A large join runs in waves, each of which scans the texts for its own subset of the shards.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwharf.llm.arrays import (
    lengths_to_offsets,
    run_length_encode,
    assign_shards,
    stream_batches_by_bytes,
    scatter_add,
)
from feedwharf.llm.frames import workspace
from feedwharf.llm.kneser_ney import (
    QUESTIONS,
    WEIGHT_UNIT,
    NgramModel,
    ShardWeights,
    ModelSummary,
)
from feedwharf.llm.ngrams import SPLITTING_BYTES, WordCodec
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
from feedwharf.scratch import materialize
from feedwharf.session import core_count

# Maximum number of the model's ranked words in the head vocabulary.
HEAD_GRAMS = 1 << 18

# Bytes of text whose n-grams are partitioned in one batch.
DEALING_BYTES = 8 << 20

# Approximate bytes per word in prose.
BYTES_PER_ENTRY = 6

SUM_COLUMNS = ["doc_id", "predicted", "weight"]


def compute_perplexity(
    texts: DataFrame, model: NgramModel, wave_entries: int = 0
) -> DataFrame:
    """Compute ``n_words`` and ``perplexity`` for each row. Expects a unique ``doc_id`` and a non-null ``text``.

    Perplexity is per predicted word, counting the end of the text as one word. It is null for texts without words.
    See ``train_model`` for ``wave_entries``.
    """
    spark, texts = texts.sparkSession, texts.select("doc_id", "text")
    with workspace(spark, "scoring") as scratch:
        n_texts, n_entries = estimate_scoring_size(texts)
        scorer = _Scorer(
            model.summary,
            Wave(max(core_count(spark), math.ceil(2 * n_texts / SHARD_ENTRIES))),
        )
        waves = plan_waves(
            model.summary.layout.sharding.shards,
            model.n_words + n_entries,
            wave_entries,
        )
        sums_df = scratch.store(
            *(scorer.sums_in(wave, texts, model.table) for wave in waves)
        )
        sums_df = materialize(
            sums_df.groupBy("doc_id").agg(
                *(F.sum(name).alias(name) for name in SUM_COLUMNS[1:])
            )
        )
    perplexity = F.exp(
        -F.try_divide(F.col("weight") * WEIGHT_UNIT, "predicted") - model.log_uniform
    )
    n_words = F.greatest(F.col("predicted") - 1, F.lit(0))
    return sums_df.select(
        "doc_id", n_words.alias("n_words"), perplexity.alias("perplexity")
    )


def estimate_scoring_size(texts: DataFrame) -> tuple[int, int]:
    """Return the row count and the estimated number of n-gram entries needed to score the ``text`` column."""
    n_texts, n_bytes = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    return n_texts, (n_bytes or 0) // BYTES_PER_ENTRY


class _Scorer:
    """Routes n-gram queries to the model's shards, then shuffles the responses by document using the ``back`` wave."""

    def __init__(self, summary: ModelSummary, back: Wave):
        self._summary = summary
        self._sharding = summary.layout.sharding
        self._back = back
        self._head = WordCodec(self._sharding.ranked[:HEAD_GRAMS], self._sharding.width)
        self._dealing_bytes = DEALING_BYTES

    def sums_in(self, wave: Wave, texts: DataFrame, table: DataFrame) -> DataFrame:
        """Return each document's predicted word count and total weight for one wave."""
        queries_df = texts.mapInArrow(partial(self._ask, wave), SHARD_MESSAGE_SCHEMA)
        responses_df = wave.deliver(queries_df.union(table), self._answer)
        return self._back.deliver(
            responses_df,
            _aggregate_scores,
            ", ".join(f"{name} bigint" for name in SUM_COLUMNS),
        )

    def _ask(self, wave: Wave, batches: Batches) -> Batches:
        for chunks in stream_batches_by_bytes(
            batches, self._dealing_bytes * wave.waves, SPLITTING_BYTES
        ):
            for query in self._questions(wave, chunks):
                yield wrapped([query], QUESTIONS)

    def _questions(
        self, wave: Wave, chunks: Batches
    ) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
        """Yield each shard's query: document ids, n-gram counts per document, and the encoded n-grams."""
        id_chunks = []

        def record_doc_ids(chunk: pa.RecordBatch) -> pa.RecordBatch:
            id_chunks.append(chunk["doc_id"].to_numpy().astype(np.int64))
            return chunk

        sharded_ngrams = self._sharding.deal_stream(map(record_doc_ids, chunks), wave)
        doc_ids = np.concatenate(id_chunks)
        if wave.number == 0:
            # Send a query with no n-grams so that documents without words still appear in the output.
            shard = (
                assign_shards(doc_ids[:1], wave.shards // wave.waves).item()
                * wave.waves
            )
            yield shard, (doc_ids, np.zeros_like(doc_ids), doc_ids[:0], doc_ids[:0])
        for shard, ngrams, rows in sharded_ngrams:
            if len(rows):
                distinct_rows, offsets = run_length_encode(rows)
                yield shard, (
                    doc_ids[distinct_rows],
                    np.diff(offsets),
                    *self._head.encoded(ngrams),
                )

    def _answer(self, batches: Batches) -> Batches:
        partial_sums = (
            sums
            for _, messages in decode_messages_by_shard(batches)
            for sums in self._weigh(messages)
        )
        for sums in _sum_by_document(partial_sums):
            shard_groups = self._back.deal(assign_shards(sums[0], self._back.shards))
            yield wrapped(
                (shard, sums.take(indices, axis=1))
                for shard, indices in shard_groups
                if len(indices)
            )

    def _weigh(self, messages: Iterable[ShardMessage]) -> Iterator[np.ndarray]:
        """Yield the ``SUM_COLUMNS`` for each query to one shard. The shard's model messages precede its queries."""
        model_messages, weights = [], None
        for message in messages:
            if message.kind != QUESTIONS:
                model_messages.append(message)
                continue
            if weights is None:
                weights = ShardWeights(self._summary, model_messages)
                model_messages = []
            doc_ids, counts, *encoded = message.arrays
            sums = np.diff(
                lengths_to_offsets(weights.of(self._head.decoded(*encoded)))[
                    lengths_to_offsets(counts)
                ]
            )
            yield np.stack([doc_ids, counts, sums])


def _aggregate_scores(batches: Batches) -> Batches:
    for _, messages in decode_messages_by_shard(batches):
        for sums in _sum_by_document(np.stack(message.arrays) for message in messages):
            yield pa.record_batch(list(sums), SUM_COLUMNS)


def _sum_by_document(partial_sums: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Sum ``SUM_COLUMNS`` arrays by document. Beyond ``SHARD_ENTRIES`` documents, some may be emitted repeatedly."""

    def aggregate(buffered: list[np.ndarray]) -> np.ndarray:
        doc_ids, *values = np.hstack(buffered)
        inverse, distinct_ids = pd.factorize(doc_ids)
        return np.vstack(
            [distinct_ids, scatter_add(inverse, len(distinct_ids), *values)]
        )

    buffered, remaining_capacity = [], SHARD_ENTRIES
    for chunk in partial_sums:
        buffered.append(chunk)
        remaining_capacity -= chunk.shape[1]
        if remaining_capacity < 0:
            buffered, remaining_capacity = [aggregate(buffered)], SHARD_ENTRIES
            if buffered[0].shape[1] > SHARD_ENTRIES:
                yield buffered.pop()
    if buffered:
        yield aggregate(buffered)
