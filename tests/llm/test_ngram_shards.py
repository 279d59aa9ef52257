"""The language model stores all n-grams compactly in balanced shards. All text is synthetic."""

import random

import numpy as np
import pyarrow as pa

from feedwharf.llm.frames import workspace
from feedwharf.llm.kneser_ney import FREQUENT_GRAMS, train_model
from feedwharf.llm.ngram_shards import plan_sharding
from feedwharf.llm.ngrams import CODE_SLOTS, WordCodec
from feedwharf.llm.parcels import Wave
from tests.llm.support import make_documents, generate_words


def test_model_uses_less_disk_than_one_hash_per_training_word(spark):
    rng = random.Random(1)
    texts = {n: " ".join(generate_words(rng, 2000)) for n in range(200)}
    with workspace(spark, "test") as work:
        model = train_model(make_documents(spark, texts), work)
        assert model.n_words == 200 * 2001
        assert work.size_bytes() < 8 * model.n_words


def test_word_codec_round_trips_despite_slot_collisions():
    ngrams = np.array(
        [[5, 5 + CODE_SLOTS, 0, -7], [9, 5, 5 + 2 * CODE_SLOTS, CODE_SLOTS]]
    )
    for ranked_words in ([], [5, 5 + CODE_SLOTS, -7, CODE_SLOTS]):
        codec = WordCodec(np.array(ranked_words, np.int64), 2)
        assert codec.decoded(*codec.encoded(ngrams)).tolist() == ngrams.tolist()


def test_frequent_word_does_not_skew_shards(spark):
    text = " ".join(f"the w{n}" for n in range(50_000))
    sharding = plan_sharding(
        make_documents(spark, {1: text}).select("text"), 3, FREQUENT_GRAMS
    )
    shard_sizes = [
        len(rows)
        for _, _, rows in sharding.deal(
            pa.record_batch({"text": [text]}), Wave(sharding.shards)
        )
    ]
    assert sum(shard_sizes) == sharding.n_words == 100_001
    assert max(shard_sizes) < 2 * min(shard_sizes)
