"""Training and scoring never accumulate batch text or hold two shards in memory at once. All text is synthetic."""

import weakref
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from feedwharf.llm import kneser_ney, perplexity
from feedwharf.llm.ngram_shards import ShardingPlan
from feedwharf.llm.ngrams import BOUNDARY
from feedwharf.llm.parcels import Wave, decode_messages

SHARDING = ShardingPlan(
    3, 0, 8, np.zeros(0, np.int64), pd.Index([BOUNDARY]), np.array([1])
)
LAYOUT = kneser_ney.CountingConfig(SHARDING, 3, 1)
WORDS, ROWS = 1000, 10


def generate_text_batches(n_batches):
    """Lazily yield record batches with 300 kB of text each."""
    text = " ".join(f"{n:029}" for n in range(WORDS))
    for start_id in range(0, n_batches * ROWS, ROWS):
        yield pa.record_batch(
            {"doc_id": range(start_id, start_id + ROWS), "text": ROWS * [text]}
        )


@pytest.mark.parametrize("step", ["training", "scoring"])
def test_partitions_all_ngrams_without_buffering_text(step):
    scorer = perplexity._Scorer(
        kneser_ney.ModelSummary(LAYOUT, np.zeros((4, 6), np.int64)), Wave(1)
    )
    partition_fn, counts_index = (
        (partial(kneser_ney._partition_ngrams, SHARDING), 0)
        if step == "training"
        else (scorer._ask, 1)
    )
    baseline_bytes = pa.total_allocated_bytes()
    allocated_bytes = []

    def generate_tracked_batches():
        for batch in generate_text_batches(120):
            allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
            yield batch

    messages = (
        message
        for wave_index in range(4)
        for message in decode_messages(
            partition_fn(Wave(8, wave_index, 4), generate_tracked_batches())
        )
    )
    assert sum(
        message.arrays[counts_index].sum() for message in messages
    ) == 120 * ROWS * (WORDS + 1)
    assert max(allocated_bytes) < 4 << 20


def test_releases_each_shard_before_building_next(monkeypatch):
    live_shards, live_counts = weakref.WeakSet(), []

    class TrackedShard(kneser_ney._Shard):
        def __init__(self, *args):
            live_counts.append(len(live_shards))
            live_shards.add(self)
            super().__init__(*args)

    monkeypatch.setattr(kneser_ney, "_Shard", TrackedShard)
    list(
        kneser_ney._partition_partial_sums(
            LAYOUT,
            kneser_ney._partition_ngrams(SHARDING, Wave(8), generate_text_batches(1)),
        )
    )
    assert live_counts == 8 * [0]
