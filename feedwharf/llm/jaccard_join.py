"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix (after Li, Yu and Koudas, 2021).

A *token* is the 64-bit hash of a shingle.

1. Deduplicate documents with identical token sets. Drop tokens that occur in only one document, since they cannot
   contribute to any overlap, then prune documents with too few remaining tokens to reach the threshold.
2. Partition the remaining documents by min-hash into bounded-size groups of similar documents. Each group is stored as
   the union of its members' tokens plus a bitmap with one bit per member and token.
3. Build the matrix, an inverted index from tokens to groups. Each document probes it with just enough of its rarest
   tokens that a group containing none of them cannot reach the required overlap (prefix filtering).
4. A document's overlap with a group's union is an upper bound on its overlap with any member. Only groups whose bound
   reaches the threshold are verified member by member.

A very large cluster of near-duplicates spans many groups, all of which are candidates for one another. Unless link
counts are requested, a pre-clustering pass over the skewed min-hashes therefore verifies only one group per probed
token. Each resulting connected component is a *precluster* (the ``family`` column), and the exhaustive pass over all
documents only pairs groups from different preclusters.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwharf.errors import ConfigurationError
from feedwharf.llm.arrays import (
    rebatch_by_bytes,
    group_by_shard,
    flatten_to_numpy,
    build_list_array,
    run_length_encode,
    assign_shards,
)
from feedwharf.llm.components import (
    SUMMARY_SCHEMA,
    connected_components,
    assign_duplicate_clusters,
    summarize_edges,
    build_summary_batch,
)
from feedwharf.llm.frames import get_document_texts, workspace
from feedwharf.llm.words import build_shingle_sets
from feedwharf.operators.joins import join_lookup, join_sort_merge, join_unique
from feedwharf.scratch import WorkFolder, materialize
from feedwharf.session import core_count

# Batch sizes, in bytes of text, for shingling and for partitioning tokens across shards.
SHINGLING_BYTES = 1 << 19
DEALING_BYTES = 2 << 20

# Number of tokens a task holds in memory at a time when finding repeated tokens.
SHARD_TOKENS = 2_000_000

# Approximate limits per group. Documents with the same min-hash are split at whichever limit is reached first.
GROUP_MEMBERS = 256
GROUP_TOKENS = 1 << 17

# If no min-hash spans more groups than this, comparing all pairs is cheaper than a pre-clustering pass.
MOST_PAIRED_GROUPS = 32

# Tokens per matrix multiplication. Counts this small are exact in float32.
PRODUCT_TOKENS = 1 << 14

POSTINGS_SCHEMA = "shard int, nodes array<bigint>, tokens array<bigint>"
GROUP_SCHEMA = """group_id bigint, family bigint, nodes array<bigint>, sizes array<bigint>, copies array<bigint>,
    tokens array<bigint>, bits binary"""


def cluster_by_jaccard(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    count_links: bool = False,
) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``) by linking pairs whose shingle Jaccard similarity reaches ``threshold``.

    Returns one row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected
    component. The threshold is inclusive. ``count_links`` adds ``n_links``, the number of other documents it links to
    directly, at a cost quadratic in the size of the largest cluster of distinct near-duplicates.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle yields one shingle.
    A null or blank text has no shingles and matches nothing, including other null or blank texts. Null and duplicate
    ids, extra columns and empty input follow the package conventions.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ConfigurationError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    ratio = Fraction(threshold).limit_denominator(10_000)
    texts = get_document_texts(docs)
    with workspace(docs.sparkSession, "jaccard") as work:
        fingerprint_fn = partial(_fingerprint_token_sets, shingle_words)
        fingerprints = work.store(
            texts.mapInArrow(
                fingerprint_fn, "id bigint, size bigint, fingerprint binary"
            )
        )
        representatives = work.store(
            fingerprints.where(F.col("size") > 0)
            .groupBy("fingerprint", "size")
            .agg(F.min("id").alias("node"), F.count("*").alias("copies"))
        )
        shared_tokens = _find_shared_tokens(
            texts, shingle_words, fingerprints.agg(F.sum("size")).first()[0] or 0
        )
        can_match = (
            F.size("tokens").cast("bigint") * ratio.denominator
            >= F.col("size") * ratio.numerator
        )
        candidates = join_sort_merge(
            shared_tokens, representatives.drop("fingerprint"), ["node"]
        ).where(can_match)
        candidates = work.store(
            candidates.withColumn("min_hash", F.array_min("tokens"))
        )

        preclusters = (
            None if count_links else _find_preclusters(candidates, ratio, work)
        )
        groups = _build_groups(candidates, preclusters, work)
        summaries = _compare(
            groups,
            _generate_candidate_pairs(
                groups, *_build_probes_and_index(groups, ratio, work)
            ),
            ratio,
        )
        if preclusters is not None:
            summaries = summaries.union(preclusters.select("node", "family", F.lit(1)))
        clusters = assign_duplicate_clusters(
            fingerprints, representatives, summaries, work
        )
        clusters = clusters.selectExpr(
            "id AS doc_id", "size AS n_shingles", "component_id", "n_links"
        )
        return materialize(clusters if count_links else clusters.drop("n_links"))


def _find_shared_tokens(
    texts: DataFrame, shingle_words: int, token_count: int
) -> DataFrame:
    """Return, for each document (``node``), the ``tokens`` that also occur in another document."""
    shards = max(core_count(texts.sparkSession), math.ceil(token_count / SHARD_TOKENS))

    def filter_and_reshard(postings: pa.Table) -> pa.Table:
        if postings["shard"][0].as_py() < shards:
            nodes, tokens = _filter_shared_postings(postings)
        else:
            nodes = flatten_to_numpy(postings["nodes"])
            tokens = flatten_to_numpy(postings["tokens"])
        return pa.table(
            _build_postings_batch(assign_shards(nodes, shards), nodes, tokens)
        )

    def group_by_document(postings: pa.Table) -> pa.Table:
        nodes = flatten_to_numpy(postings["nodes"])
        tokens = flatten_to_numpy(postings["tokens"])
        order = np.argsort(nodes, kind="stable")
        nodes, offsets = run_length_encode(nodes[order])
        return pa.table(
            {"node": nodes, "tokens": build_list_array(tokens[order], offsets)}
        )

    partitioned = texts.mapInArrow(
        partial(_partition_tokens, shingle_words, shards), POSTINGS_SCHEMA
    )
    shared_postings = partitioned.groupBy("shard").applyInArrow(
        filter_and_reshard, POSTINGS_SCHEMA
    )
    return shared_postings.groupBy("shard").applyInArrow(
        group_by_document, "node bigint, tokens array<bigint>"
    )


def _find_preclusters(
    candidates: DataFrame, ratio: Fraction, work: WorkFolder
) -> DataFrame | None:
    """Return ``node`` and ``family`` for documents verified as connected, or None if no min-hash is heavily skewed."""
    skewed_keys = _find_skewed_keys(candidates, "min_hash")
    if skewed_keys.where(F.col("parts") > MOST_PAIRED_GROUPS).count() == 0:
        return None
    groups = _build_groups(
        join_lookup(candidates, work.store(skewed_keys), ["min_hash"], "left_semi"),
        None,
        work,
    )
    probes, index = _build_probes_and_index(groups, ratio, work)
    largest = work.store(
        index.groupBy("row").agg(
            F.max(F.struct("members", "target"))["target"].alias("target")
        )
    )
    pairs = join_lookup(probes, largest, ["row"]).select("query", "target")
    summaries = _compare(
        groups, pairs.union(groups.select("group_id", "group_id")).distinct(), ratio
    )
    components = connected_components(summaries, work)
    return work.store(
        components.selectExpr(
            "explode(array(node, anchor)) AS node", "anchor AS family"
        ).distinct()
    )


def _build_groups(
    candidates: DataFrame, preclusters: DataFrame | None, work: WorkFolder
) -> DataFrame:
    """Bucket documents into ``GROUP_SCHEMA`` rows by min-hash, which similar documents are more likely to share."""
    if preclusters is None:
        candidates = candidates.withColumn("family", F.lit(None).cast("bigint"))
    else:
        candidates = join_unique(candidates, preclusters, ["node"], "left")
    candidates = candidates.withColumn("bucket", F.xxhash64("min_hash", "family"))
    return work.store(
        join_lookup(
            candidates,
            work.store(_find_skewed_keys(candidates, "bucket")),
            ["bucket"],
            "left",
        )
        .groupBy("family", "bucket", F.pmod(F.xxhash64("node"), "parts"))
        .agg(
            F.collect_list(F.struct("node", "size", "copies", "tokens")).alias(
                "members"
            )
        )
        .select("family", "members")
        .mapInArrow(_encode_groups, GROUP_SCHEMA)
    )


def _find_skewed_keys(candidates: DataFrame, key: str) -> DataFrame:
    """Return the keys that exceed the group size limits, with the number of ``parts`` to split each into."""
    load_factor = F.greatest(F.count("*") / GROUP_MEMBERS, F.sum("size") / GROUP_TOKENS)
    return (
        candidates.groupBy(key)
        .agg(F.ceil(load_factor).alias("parts"))
        .where(F.col("parts") > 1)
    )


def _build_probes_and_index(
    groups: DataFrame, ratio: Fraction, work: WorkFolder
) -> tuple[DataFrame, DataFrame]:
    """Return the matrix rows each ``query`` group probes, and an inverted index from ``row`` to ``target`` groups."""
    precluster = F.coalesce("family", "group_id").alias("family")
    cells = groups.select(
        "group_id",
        precluster,
        F.size("nodes").alias("members"),
        F.explode("tokens").alias("token"),
    )
    # Tokens that occur in exactly the same groups, such as those of a shared passage, collapse into one matrix row.
    token_rows = cells.groupBy("token").agg(
        F.count("*").alias("holders"),
        F.bit_xor(F.xxhash64("group_id")).alias("row"),
        (F.min("family") < F.max("family")).alias("joins_families"),
    )
    matrix = work.store(
        join_lookup(
            cells, work.store(token_rows.where(F.col("joins_families"))), ["token"]
        )
    )

    group_cells = matrix.groupBy("group_id").agg(
        F.collect_list(F.struct("token", "holders", "row")).alias("cells")
    )
    group = F.struct(*groups.columns).alias("group")
    queries = join_sort_merge(groups, group_cells, ["group_id"]).select(
        group, precluster, "cells"
    )
    probes = work.store(
        queries.mapInArrow(
            partial(_choose_probes, ratio), "query bigint, own bigint, row bigint"
        )
    )
    return probes, work.store(
        matrix.selectExpr("row", "group_id AS target", "family", "members").distinct()
    )


def _generate_candidate_pairs(
    groups: DataFrame, probes: DataFrame, index: DataFrame
) -> DataFrame:
    """Return distinct (``query``, ``target``) group pairs that may have a link not already implied by a precluster."""
    precluster_hits = join_lookup(
        probes, index.select("row", "family").distinct(), ["row"]
    )
    matches = join_lookup(
        precluster_hits.where(F.col("family") != F.col("own")), index, ["row", "family"]
    )
    pairs = matches.select(
        F.least("query", "target").alias("query"),
        F.greatest("query", "target").alias("target"),
    )
    return pairs.union(
        groups.where(F.col("family").isNull()).select("group_id", "group_id")
    ).distinct()


def _compare(groups: DataFrame, pairs: DataFrame, ratio: Fraction) -> DataFrame:
    for side in ("query", "target"):
        side_groups = groups.select(
            F.col("group_id").alias(side),
            F.struct(*groups.columns).alias(f"{side}_group"),
        )
        pairs = join_sort_merge(pairs, side_groups, [side])
    return pairs.select("query_group", "target_group").mapInArrow(
        partial(_compare_groups, ratio), SUMMARY_SCHEMA
    )


class _Group:
    """Executor-side view of a ``GROUP_SCHEMA`` row."""

    def __init__(self, row: pa.StructScalar):
        self.group_id = row["group_id"].as_py()
        self.nodes, self.sizes, self.copies, self.tokens = (
            row[name].values.to_numpy()
            for name in ("nodes", "sizes", "copies", "tokens")
        )
        self._bits = np.frombuffer(row["bits"].as_buffer(), np.uint8).reshape(
            len(self.tokens), -1
        )

    def holders(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the binary token-by-member incidence matrix for the given indices into ``tokens``."""
        return np.unpackbits(self._bits[token_indices], axis=1, count=len(self.nodes))


def _iter_token_sets(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in rebatch_by_bytes(batches, SHINGLING_BYTES):
        yield batch["doc_id"].to_numpy(), *build_shingle_sets(
            pc.ascii_lower(batch["text"]), shingle_words
        )


def _fingerprint_token_sets(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ids, tokens, offsets in _iter_token_sets(batches, shingle_words):
        digests = [
            xxhash.xxh3_128_digest(part) if len(part) else None
            for part in np.split(tokens, offsets[1:-1])
        ]
        yield pa.record_batch(
            {
                "id": ids,
                "size": np.diff(offsets),
                "fingerprint": pa.array(digests, pa.binary()),
            }
        )


def _partition_tokens(
    shingle_words: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-partition tokens, sending at most two occurrences per batch to a token's shard to avoid skew.

    Further occurrences are already known to be shared, so they are partitioned by document into higher-numbered shards.
    """
    for batch in rebatch_by_bytes(batches, DEALING_BYTES):
        token_sets = list(_iter_token_sets([batch], shingle_words))
        nodes = np.concatenate(
            [np.repeat(ids, np.diff(offsets)) for ids, _, offsets in token_sets]
        )
        tokens = np.concatenate([tokens for _, tokens, _ in token_sets])
        shard = assign_shards(tokens, shards)
        is_overflow = pd.Series(tokens).duplicated().to_numpy(copy=True)
        is_overflow[is_overflow.copy()] = (
            pd.Series(tokens[is_overflow]).duplicated().to_numpy()
        )
        shard[is_overflow] = shards + assign_shards(nodes[is_overflow], shards)
        yield _build_postings_batch(shard, nodes, tokens)


def _filter_shared_postings(postings: pa.Table) -> np.ndarray:
    """Return the nodes and tokens of postings whose token occurs more than once. Copies one batch at a time."""
    batches = postings.to_batches()
    tokens = np.concatenate([flatten_to_numpy(batch["tokens"]) for batch in batches])
    tokens.sort()
    duplicate_tokens = pd.Index(
        run_length_encode(tokens[1:][tokens[1:] == tokens[:-1]])[0]
    )
    filtered = []
    for batch in batches:
        entries = np.stack(
            [flatten_to_numpy(batch["nodes"]), flatten_to_numpy(batch["tokens"])]
        )
        filtered.append(entries[:, duplicate_tokens.get_indexer(entries[1]) >= 0])
    return np.ascontiguousarray(np.concatenate(filtered, axis=1))


def _build_postings_batch(
    shard: np.ndarray, nodes: np.ndarray, tokens: np.ndarray
) -> pa.RecordBatch:
    """Build one ``POSTINGS_SCHEMA`` row per shard, which shuffles much faster than one row per token."""
    order, shard_ids, offsets = group_by_shard(shard)
    columns = {
        "nodes": build_list_array(nodes[order], offsets),
        "tokens": build_list_array(tokens[order], offsets),
    }
    return pa.record_batch({"shard": shard_ids, **columns})


def _encode_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.RecordBatch.from_pylist(
            [_encode_group(members.values) for members in batch["members"]]
        )
        yield groups.add_column(1, "family", batch["family"])


def _encode_group(members: pa.StructArray) -> dict:
    nodes, sizes, copies, tokens = map(
        members.field, ("node", "size", "copies", "tokens")
    )
    token_union, token_indices = np.unique(
        flatten_to_numpy(tokens), return_inverse=True
    )
    incidence = np.zeros((len(token_union), len(members)), bool)
    incidence[
        token_indices, np.repeat(np.arange(len(members)), tokens.value_lengths())
    ] = True
    return {
        "group_id": int(nodes.to_numpy().min()),
        "nodes": nodes.to_numpy(),
        "sizes": sizes.to_numpy(),
        "copies": copies.to_numpy(),
        "tokens": token_union,
        "bits": np.packbits(incidence, axis=1).tobytes(),
    }


def _choose_probes(
    ratio: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = [_Group(row) for row in batch["group"]]
        rows = [
            _select_probe_rows(group, cells.values, ratio)
            for group, cells in zip(groups, batch["cells"])
        ]
        group_idx = np.repeat(
            np.arange(len(groups)), [len(group_rows) for group_rows in rows]
        )
        queries = {
            "query": batch["group"].field("group_id").take(group_idx),
            "own": batch["family"].take(group_idx),
        }
        yield pa.record_batch({**queries, "row": np.concatenate(rows)})


def _select_probe_rows(
    group: _Group, cells: pa.StructArray, ratio: Fraction
) -> np.ndarray:
    """Select the matrix rows that a group's members must probe for candidates, using prefix filtering.

    Only the smaller document of a pair needs to find the other, and at similarity t it shares at least 2t / (1 + t) of
    its tokens. It can therefore skip one token fewer than that minimum overlap, and skips the most frequent ones.
    """
    tokens, frequencies, rows = (
        cells.field(name).to_numpy() for name in ("token", "holders", "row")
    )
    frequency_order = np.lexsort((rows, -frequencies))
    incidence = group.holders(np.searchsorted(group.tokens, tokens[frequency_order]))
    min_overlaps = -(
        -2 * ratio.numerator * group.sizes // (ratio.numerator + ratio.denominator)
    )
    probe_idx = np.concatenate(
        [
            np.flatnonzero(mask)[count - 1 :]
            for mask, count in zip(incidence.T, min_overlaps)
        ]
    )
    return np.unique(rows[frequency_order[probe_idx]])


def _compare_groups(
    ratio: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        summaries = (
            _links(_Group(query), _Group(target), ratio)
            for query, target in zip(*batch.columns)
        )
        yield build_summary_batch(
            [summary for summary in summaries if summary is not None]
        )


def _links(query: _Group, target: _Group, ratio: Fraction) -> np.ndarray | None:
    """Summarize all links between two groups, or return None if the overlap bound prunes every query member."""
    _, query_idx, target_idx = np.intersect1d(
        query.tokens, target.tokens, assume_unique=True, return_indices=True
    )
    incidence = query.holders(query_idx)
    bounds = incidence.sum(axis=0, dtype=np.int64)
    eligible = np.flatnonzero(
        bounds * ratio.denominator
        >= np.maximum(query.sizes, target.sizes.min()) * ratio.numerator
    )
    if not len(eligible):
        return None

    overlaps = np.zeros((len(eligible), len(target.nodes)), np.int64)
    for start in range(0, len(target_idx), PRODUCT_TOKENS):
        chunk = slice(start, start + PRODUCT_TOKENS)
        product = incidence[chunk, eligible].T.astype(np.float32) @ target.holders(
            target_idx[chunk]
        ).astype(np.float32)
        overlaps += product.astype(np.int64)
    union_sizes = query.sizes[eligible, None] + target.sizes - overlaps
    adjacency = overlaps * ratio.denominator >= union_sizes * ratio.numerator
    if query.group_id == target.group_id:
        adjacency &= query.nodes[eligible, None] < target.nodes
    return summarize_edges(
        adjacency,
        (query.nodes[eligible], target.nodes),
        (query.copies[eligible], target.copies),
    )
