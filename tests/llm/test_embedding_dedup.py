"""Tiling and bound-based pruning preserve every edge found by an all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa

from feedwharf.llm import embedding_dedup
from feedwharf.llm.embedding_dedup import cluster_by_cosine
from tests.llm.support import brute_force_components, with_conflicting_columns
from tests.support.builders import create_df
from tests.support.compare import assert_same_rows

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def generate_clusters(seed):
    """Generate noisy duplicates with cosine similarities around the threshold, using two vector sizes and two labels."""
    rng, vectors = np.random.default_rng(seed), []
    for size, n_dims in [(80, 48), *[(6, 48)] * 30, *[(6, 3)] * 8]:
        centroid = rng.normal(size=n_dims) * np.linspace(0.1, 2, n_dims)
        noise = (
            rng.normal(size=(size, n_dims))
            * np.linalg.norm(centroid)
            * 0.15
            / math.sqrt(n_dims)
        )
        vectors += [
            *((centroid + noise) * rng.uniform(0.1, 9, (size, 1))),
            centroid + noise[0],
            centroid + noise[0],
        ]
    ids = rng.permutation(len(vectors)).tolist()
    return [
        (vec_id, vector.tolist(), int(rng.random() < 0.2))
        for vec_id, vector in zip(ids, vectors)
    ]


def brute_force_dedup(rows):
    normalized = {
        vec_id: (np.array(vector) / np.linalg.norm(vector), (label, len(vector)))
        for vec_id, vector, label in rows
    }
    components = brute_force_components(
        normalized,
        lambda left, right: left[1] == right[1] and left[0] @ right[0] >= 0.98,
    )
    return [
        (vec_id, n_links, component, vec_id == component)
        for vec_id, (component, n_links) in components.items()
    ]


def test_clusters_match_brute_force(spark):
    rows = generate_clusters(1)
    assert_same_rows(
        cluster_by_cosine(create_df(spark, rows, SCHEMA)), brute_force_dedup(rows)
    )


def test_small_tiles_without_broadcasts_match_brute_force(
    spark, monkeypatch, no_broadcasts, all_partitions
):
    for name, size in {
        "TILE_VECTORS": 9,
        "STRIP_VECTORS": 4,
        "LEADING_DIMENSIONS": 2,
    }.items():
        monkeypatch.setattr(embedding_dedup, name, size)
    rows = generate_clusters(2)
    assert_same_rows(
        cluster_by_cosine(create_df(spark, rows, SCHEMA)), brute_force_dedup(rows)
    )


def test_dissimilar_vectors_are_pruned_early():
    vectors = np.random.default_rng(3).normal(size=(200, 64))
    vectors[150] = 3 * vectors[7]
    members = pa.array(
        [
            {"node": n, "copies": 1, "embedding": vector}
            for n, vector in enumerate(vectors)
        ]
    )
    tile = embedding_dedup._Tile(members, np.eye(64))
    rows, columns = embedding_dedup._prune_candidates(
        tile, tile, np.arange(100), np.arange(100, 200), 0.98
    )
    assert (rows.tolist(), columns.tolist()) == ([7], [150])


def test_handles_invalid_vectors_and_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    singletons = [
        *((vector, 1) for vector in 2 * invalid_vectors),
        ([1.0, 2.0], None),
        ([1.0, 2.0], None),
        ([1.0, 2.0], 2),
    ]
    singletons += [([1.0, 2.0, 0.0], 1), ([-1.0, -2.0], 1)]
    duplicates = [
        (-1, [1.0, 2.0], 1),
        (-1, [1.0, 2.0], 1),
        (-2, [1e300, 2e300], 1),
        (-3, [1e-300, 2e-300], 1),
    ]
    rows = [
        *((n, *row) for n, row in enumerate(singletons)),
        *duplicates,
        (None, [1.0, 2.0], 1),
    ]
    expected = [
        *((n, 0, n, True) for n in range(len(singletons))),
        *((n, 2, -3, n == -3) for n in (-1, -2, -3)),
    ]
    assert_same_rows(
        cluster_by_cosine(with_conflicting_columns(create_df(spark, rows, SCHEMA))),
        expected,
    )


def test_handles_empty_input(spark):
    result_df = cluster_by_cosine(create_df(spark, [], SCHEMA))
    assert (result_df.count(), result_df.columns) == (
        0,
        ["vec_id", "n_links", "component_id", "kept"],
    )
