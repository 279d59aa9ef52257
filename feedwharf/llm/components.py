"""Build duplicate clusters from similarity edges without enumerating all pairs in a cluster.

The similarity operators compare bounded blocks of items. Each block's edges are immediately reduced to one row per
item; Spark then merges these rows into connected components.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwharf.operators.joins import join_lookup, join_sort_merge
from feedwharf.scratch import WorkFolder

# A node with at least one edge, the smallest node in its block-local component, and its degree in that block.
SUMMARY_SCHEMA = "node bigint, anchor bigint, n_links bigint"


def summarize_edges(
    adjacency: np.ndarray,
    ids: tuple[np.ndarray, np.ndarray],
    weights: tuple[np.ndarray, np.ndarray],
) -> np.ndarray:
    """Reduce an adjacency matrix that contains each edge once to rows of ``SUMMARY_SCHEMA``.

    ``ids`` holds the node ids of its rows and columns, and ``weights`` the number of identical items each node
    represents. An edge to a node counts once for each of those items.
    """
    rows, columns = np.nonzero(adjacency)
    nodes, node_indices = np.unique(np.concatenate(ids), return_inverse=True)
    left = node_indices[rows]
    right = node_indices[len(ids[0]) + columns]
    degrees = np.bincount(left, weights[1][columns], len(nodes)) + np.bincount(
        right, weights[0][rows], len(nodes)
    )
    parents = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        is_unmerged = parents[left] != parents[right]
        left = parents[left[is_unmerged]]
        right = parents[right[is_unmerged]]
    return np.column_stack([nodes, nodes[parents], degrees.astype(np.int64)])[
        degrees > 0
    ]


def build_summary_batch(summaries: Sequence[np.ndarray]) -> pa.RecordBatch:
    rows = np.concatenate([np.empty((0, 3), np.int64), *summaries])
    return pa.record_batch(list(rows.T.copy()), names=["node", "anchor", "n_links"])


def assign_duplicate_clusters(
    items: DataFrame, representatives: DataFrame, summaries: DataFrame, work: WorkFolder
) -> DataFrame:
    """Add ``component_id`` and ``n_links`` to ``items``, which must have ``id`` and ``fingerprint`` columns.

    ``representatives`` has one row per fingerprint, with its smallest id as ``node`` and its row count as ``copies``.
    ``summaries`` holds the edges between those nodes. An item with a null fingerprint forms a singleton component.
    """
    summaries = work.store(
        summaries.groupBy("node", "anchor").agg(F.sum("n_links").alias("n_links"))
    )
    node_stats = (
        connected_components(summaries, work)
        .unionByName(summaries.select("node", "n_links"), allowMissingColumns=True)
        .groupBy("node")
        .agg(F.min("anchor").alias("anchor"), F.sum("n_links").alias("n_links"))
    )
    cluster_lookup = join_sort_merge(
        representatives, node_stats, ["node"], "left"
    ).select(
        "fingerprint",
        F.coalesce("anchor", "node").alias("component_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    cluster_lookup = work.store(cluster_lookup.filter(F.col("n_links") > 0))
    return join_lookup(items, cluster_lookup, ["fingerprint"], "left").withColumns(
        {
            "component_id": F.coalesce("component_id", "id"),
            "n_links": F.coalesce("n_links", F.lit(0)),
        }
    )


def connected_components(edges: DataFrame, work: WorkFolder) -> DataFrame:
    """Given (``node``, ``anchor``) edges, return each non-root node with its component's smallest node as ``anchor``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which never increase the edge count
    and converge in few iterations even on long chains.
    """
    edges = work.store(_orient_edges(edges, "node", "anchor"))
    while not _is_star_forest(edges):
        edges = work.store(_small_star(work.store(_large_star(edges))))
    return edges


def _orient_edges(edges: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    """Direct each edge from the larger node to the smaller, dropping self-loops and duplicates."""
    edges = edges.select(
        F.greatest(src_column, dst_column).alias("node"),
        F.least(src_column, dst_column).alias("anchor"),
    )
    return edges.filter(F.col("node") != F.col("anchor")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest neighbour of its anchor."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("anchor").alias("lowest"))
        .withColumnRenamed("node", "anchor")
    )
    joined = join_lookup(edges, min_neighbours, ["anchor"], "left")
    return joined.select("node", F.coalesce("lowest", "anchor").alias("anchor"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other anchors to its smallest anchor."""
    edges = join_lookup(
        edges, edges.groupBy("node").agg(F.min("anchor").alias("lowest")), ["node"]
    )
    endpoint = F.when(F.col("anchor") == F.col("lowest"), F.col("node")).otherwise(
        F.col("anchor")
    )
    return _orient_edges(edges.withColumn("other", endpoint), "other", "lowest")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has an anchor appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "anchor")).alias("side", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("links") > 1)).count() == 0
