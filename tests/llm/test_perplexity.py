"""The number of shard lookup results does not multiply with the shard count. All text is synthetic."""

import random

import numpy as np

from feedwharf.llm import parcels, perplexity
from feedwharf.llm.frames import workspace
from feedwharf.llm.kneser_ney import train_model
from tests.llm.support import make_documents, generate_words
from tests.support.compare import collect_sorted_values
from tests.support.executed import rows_made


def test_shard_lookup_rows_scale_at_most_linearly_with_corpus_size(spark, monkeypatch):
    monkeypatch.setattr(parcels, "SHARD_ENTRIES", 1000)
    monkeypatch.setattr(perplexity, "HEAD_GRAMS", 300)

    def count_lookup_rows(n_docs):
        rng = random.Random(n_docs)
        docs = make_documents(
            spark, {n: " ".join(generate_words(rng, 200)) for n in range(n_docs)}
        )
        with rows_made(spark, "_answer(") as row_counts, workspace(
            spark, "test"
        ) as work:
            assert (
                collect_sorted_values(
                    perplexity.compute_perplexity(docs, train_model(docs, work)),
                    "n_words",
                )
                == [200] * n_docs
            )
        return sum(row_counts)

    assert 0 < count_lookup_rows(200) <= 5 * count_lookup_rows(40)


def test_partial_sums_preserve_totals_when_documents_exceed_task_capacity(monkeypatch):
    monkeypatch.setattr(perplexity, "SHARD_ENTRIES", 10)
    chunks = [np.array([[n % 30, 7], [1, 1], [-n, 2**55]]) for n in range(90)]
    partial_sums = list(perplexity._sum_by_document(chunks))
    assert len(partial_sums) > 1
    for doc_id in range(30):
        actual, expected = (
            sums[1:, sums[0] == doc_id].sum(axis=1).tolist()
            for sums in map(np.hstack, (partial_sums, chunks))
        )
        assert actual == expected
