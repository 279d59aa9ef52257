"""Bucket sequences by length to minimize padding, and batch them within a token budget."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwharf.errors import ConfigurationError
from feedwharf.functions.columns import typed_lit
from feedwharf.llm.arrays import lengths_to_offsets
from feedwharf.llm.frames import deduplicate_by_id, workspace
from feedwharf.operators.ordered import with_row_index


def pack_batches(
    lengths_df: DataFrame,
    max_length: int = 2048,
    buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Plan the training batches for documents with a ``doc_id`` and ``n_tokens``.

    Documents longer than ``max_length`` are split into multiple sequences, so no tokens are lost. At most ``buckets``
    padded lengths are chosen from the sequence length histogram. Each bucket is shuffled using ``seed`` and split into
    batches of as many padded sequences as fit in ``token_budget``; only its last batch can be partial.

    Returns one row per sequence: ``doc_id``, ``token_offset``, ``n_tokens``, ``bucket``, ``padded_length``,
    ``batch_id`` and ``slot`` within the batch. All indices are zero-based. Sequences of equal length share a bucket.
    A document with a null or non-positive token count gets one row with 0 tokens and a null bucket and batch. Null and
    duplicate ids, extra columns and empty input follow the package conventions.
    """
    if not 1 <= max_length <= token_budget or buckets < 1:
        raise ConfigurationError(
            "Packing needs a bucket, and a token budget that holds the longest sequence"
        )
    with workspace(lengths_df.sparkSession, "packing") as scratch:
        lengths_df = deduplicate_by_id(
            scratch.store(lengths_df.select("doc_id", "n_tokens")), "doc_id", "n_tokens"
        )
        sequences_df = _split_into_sequences(lengths_df, max_length)
        # Safe to collect: at most one row per length up to max_length.
        histogram = dict(
            sequences_df.filter(F.col("n_tokens") > 0)
            .groupBy("n_tokens")
            .count()
            .collect()
        )
        limits = find_optimal_bucket_limits(histogram, buckets)

        bucket_idx = F.size(
            F.filter(
                typed_lit(limits, "array<bigint>"),
                lambda limit: limit < F.col("n_tokens"),
            )
        )
        # Empty documents sort after the last bucket.
        bucket = F.when(F.col("n_tokens") > 0, bucket_idx).otherwise(len(limits))
        bucketed_df = sequences_df.withColumns(
            {
                "bucket": bucket,
                "draw": F.xxhash64(F.lit(seed), "doc_id", "token_offset"),
            }
        )
        indexed_df = with_row_index(
            bucketed_df, ["bucket", "draw", "doc_id", "token_offset"], "place"
        )

    layout_type = "array<struct<length: bigint, first_place: bigint, first_batch: bigint, capacity: bigint>>"
    layout = F.get(
        typed_lit(_plan_bucket_layouts(histogram, limits, token_budget), layout_type),
        "bucket",
    )
    return indexed_df.withColumn("layout", layout).selectExpr(
        "doc_id",
        "token_offset",
        "n_tokens",
        "if(n_tokens > 0, bucket, null) AS bucket",
        "layout.length AS padded_length",
        "layout.first_batch + (place - layout.first_place) div layout.capacity AS batch_id",
        "(place - layout.first_place) % layout.capacity AS slot",
    )


def find_optimal_bucket_limits(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to ``buckets`` padded lengths that minimize total padding for a sequence length histogram."""
    lengths = [0, *sorted(histogram)]
    cum_counts = lengths_to_offsets([histogram[length] for length in lengths[1:]])
    # costs[end]: minimum padded token count for all sequences up to lengths[end], using the buckets added so far.
    costs, backpointers = cum_counts * lengths, []
    for _ in range(min(buckets, len(histogram)) - 1):
        costs, splits = _add_bucket(costs, cum_counts, lengths)
        backpointers.append(splits)
    ends = [len(histogram)]
    for splits in reversed(backpointers):
        ends.append(splits[ends[-1]])
    return [lengths[end] for end in reversed(ends) if end > 0]


def _add_bucket(
    costs: np.ndarray, cum_counts: np.ndarray, lengths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Run one dynamic programming step, returning the new cost and the optimal split point for each end index.

    Uses divide and conquer: the optimal split is non-decreasing in the end index, so the midpoint halves the search.
    """
    new_costs = np.zeros_like(costs)
    splits = np.zeros_like(costs)
    stack = [(1, len(costs) - 1, 0, len(costs) - 1)]
    while stack:
        first, last, low, high = stack.pop()
        if first <= last:
            end = (first + last) // 2
            candidates = slice(low, min(high + 1, end))
            candidate_costs = (
                costs[candidates]
                + (cum_counts[end] - cum_counts[candidates]) * lengths[end]
            )
            new_costs[end], splits[end] = (
                candidate_costs.min(),
                low + candidate_costs.argmin(),
            )
            stack += [
                (first, end - 1, low, splits[end]),
                (end + 1, last, splits[end], high),
            ]
    return new_costs, splits


def _split_into_sequences(lengths_df: DataFrame, max_length: int) -> DataFrame:
    zero = F.lit(0).cast("bigint")
    total_tokens = F.greatest(F.col("n_tokens").cast("bigint"), zero)
    offsets = F.sequence(
        zero, F.greatest(total_tokens - 1, zero), F.lit(max_length).cast("bigint")
    )
    return lengths_df.withColumn("token_offset", F.explode(offsets)).select(
        "doc_id",
        "token_offset",
        F.least(total_tokens - F.col("token_offset"), F.lit(max_length)).alias(
            "n_tokens"
        ),
    )


def _plan_bucket_layouts(
    histogram: Mapping[int, int], limits: Sequence[int], token_budget: int
) -> list[dict[str, int]]:
    """Return each bucket's padded length, first row index, first batch id and batch size."""
    layouts, row_offset, batch_offset = [], 0, 0
    for prev_limit, limit in zip([0, *limits], limits):
        n_sequences = sum(
            count for length, count in histogram.items() if prev_limit < length <= limit
        )
        capacity = token_budget // limit
        layouts.append(
            {
                "length": limit,
                "first_place": row_offset,
                "first_batch": batch_offset,
                "capacity": capacity,
            }
        )
        row_offset = row_offset + n_sequences
        batch_offset = batch_offset + -(-n_sequences // capacity)
    return layouts
