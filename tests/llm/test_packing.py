import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedwharf.errors import ConfigurationError
from feedwharf.llm.packing import find_optimal_bucket_limits, pack_batches
from tests.llm.support import with_conflicting_columns
from tests.support.builders import create_df
from tests.support.compare import assert_same_rows

SCHEMA = "doc_id bigint, n_tokens bigint"


def compute_padded_total(histogram, limits):
    return sum(
        count * min(limit for limit in limits if limit >= length)
        for length, count in histogram.items()
    )


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(
    histogram=st.dictionaries(
        st.integers(1, 40), st.integers(1, 9), min_size=1, max_size=11
    ),
    k=st.integers(1, 5),
)
def test_bucket_limits_minimize_padding(histogram, k):
    *shorter, longest = sorted(histogram)
    candidates = (
        [*chosen, longest] for chosen in combinations(shorter, min(k - 1, len(shorter)))
    )
    limits = find_optimal_bucket_limits(histogram, k)
    assert len(limits) <= k and limits == sorted(set(limits))
    assert compute_padded_total(histogram, limits) == min(
        compute_padded_total(histogram, candidate) for candidate in candidates
    )


def test_packs_every_token_exactly_once_into_full_batches(spark, all_partitions):
    rng = random.Random(3)
    lengths = {
        n: rng.choice([20, rng.randint(1, 64), rng.randint(1, 300)]) for n in range(900)
    }
    lengths_df = with_conflicting_columns(
        create_df(spark, [*lengths.items(), (0, lengths[0])], SCHEMA)
    )
    packed_df = pack_batches(lengths_df, max_length=64, buckets=5, token_budget=256)
    plan = packed_df.toPandas().sort_values(["doc_id", "token_offset"])

    tokens_by_doc = plan.groupby("doc_id").n_tokens
    assert tokens_by_doc.sum().to_dict() == lengths
    assert (tokens_by_doc.cumsum() - plan.n_tokens == plan.token_offset).all()
    limits = find_optimal_bucket_limits(plan.n_tokens.value_counts().to_dict(), 5)
    assert plan.padded_length.tolist() == [
        min(limit for limit in limits if limit >= n) for n in plan.n_tokens
    ]

    assert sorted(set(plan.batch_id)) == list(range(plan.batch_id.max() + 1))
    last_batch_ids = set(plan.groupby("bucket").batch_id.max())
    for batch_id, batch in plan.groupby("batch_id"):
        (length,) = set(batch.padded_length)
        assert sorted(batch.slot) == list(range(len(batch)))
        assert len(batch) == 256 // length or (
            batch_id in last_batch_ids and len(batch) * length <= 256
        )
    assert_same_rows(
        pack_batches(
            lengths_df.repartition(3), max_length=64, buckets=5, token_budget=256
        ),
        packed_df,
    )


def test_documents_without_tokens_are_retained_but_unassigned(spark):
    rows = [(1, None), (2, 0), (3, -4), (None, 9), (4, 4096)]
    unassigned_rows = [(doc_id, 0, 0, None, None, None, None) for doc_id in (1, 2, 3)]
    assert_same_rows(pack_batches(create_df(spark, rows[:4], SCHEMA)), unassigned_rows)
    assigned_df = pack_batches(create_df(spark, rows, SCHEMA)).dropna().drop("slot")
    assert_same_rows(
        assigned_df, [(4, 0, 2048, 0, 2048, 0), (4, 2048, 2048, 0, 2048, 0)]
    )


def test_handles_empty_input_and_rejects_insufficient_token_budget(spark):
    assert pack_batches(create_df(spark, [], SCHEMA)).count() == 0
    with pytest.raises(ConfigurationError):
        pack_batches(create_df(spark, [], SCHEMA), max_length=100, token_budget=99)
