"""Exact near-duplicate search among embeddings, by tiles in the order of their principal components.

Rotating unit vectors changes no cosine, but moves most of what tells them apart into the leading dimensions.

1. Each label's distinct vectors are cut, along the first principal component, into tiles of bounded size. Two vectors
   at cosine t are at most ``sqrt(2 - 2t)`` apart, so a tile meets only the next ones within that distance.
2. Two tiles are multiplied a few dimensions at a time. What the remaining dimensions can add is at most the product of
   their norms. A vector leaves the comparison as soon as none of its pairs can reach the threshold any more.
3. What is left is decided by the plain cosine of the original vectors, in double precision.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwharf.errors import ConfigurationError
from feedwharf.llm.arrays import flatten_to_numpy
from feedwharf.llm.components import (
    SUMMARY_SCHEMA,
    assign_duplicate_clusters,
    summarize_edges,
    build_summary_batch,
)
from feedwharf.llm.frames import deduplicate_by_id, workspace
from feedwharf.operators.joins import join_lookup, join_sort_merge
from feedwharf.scratch import WorkFolder, materialize

# A tile holds about so many vectors or components, whichever is reached first, and is compared in strips of rows.
TILE_VECTORS = 2048
TILE_COMPONENTS = 1 << 20
STRIP_VECTORS = 256

# The first component, from -1 to 1, is counted in cells of this width.
CELL_WIDTH = 1 / 128

# The dimensions that are multiplied before the first bound. Every further step doubles them.
LEADING_DIMENSIONS = 16

# Far more than the rounding error of the rotation, so that no bound rules out a true link.
TOLERANCE = 1e-9

# Vectors are only compared within one of these.
BLOCKING_COLUMNS = ["label", "width"]


def cluster_by_cosine(embeddings: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link all rows (``vec_id``, ``embedding``, ``label``) with equal labels and a cosine of at least ``threshold``.

    Returns one row per vector: ``vec_id``, ``n_links``, the other vectors that it links to directly,
    ``component_id``, the smallest id that its links reach, and ``kept``, whether that is its own.

    A row links to nothing if its label is null, or its vector is null, empty, zero, or has a null or non-finite
    component. Vectors of different lengths never link, and identical ones always do. Null and repeated ids, other
    columns and an empty input follow the rules of the package.
    """
    if not 0 < threshold <= 1:
        raise ConfigurationError("The threshold must be above 0 and at most 1")
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_usable = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    halves = (
        F.xxhash64(F.lit(half), "label", "embedding").alias(half)
        for half in ("low", "high")
    )
    rows = deduplicate_by_id(
        embeddings, "vec_id", "embedding", "label"
    ).withColumnRenamed("vec_id", "id")
    rows = rows.withColumn("fingerprint", F.when(is_usable, F.struct(*halves)))

    with workspace(embeddings.sparkSession, "embeddings") as work:
        originals = work.store(
            rows.dropna(subset="fingerprint")
            .groupBy("fingerprint", "label", "embedding")
            .agg(F.min("id").alias("node"), F.count("*").alias("copies"))
            .withColumn("width", F.size("embedding"))
        )
        axes = _compute_principal_axes(originals)
        pairs = _generate_tile_pairs(
            _build_tiles(originals.drop("fingerprint"), axes, threshold, work)
        )
        summaries = pairs.mapInArrow(
            partial(_compare_tiles, axes, threshold), SUMMARY_SCHEMA
        )
        classes = assign_duplicate_clusters(
            rows.select("id", "fingerprint"), originals, summaries, work
        )
        return materialize(
            classes.selectExpr(
                "id AS vec_id", "n_links", "component_id", "id = component_id AS kept"
            )
        )


def _compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """The principal axes, as columns, of all unit vectors of the most common length. Other lengths are not rotated."""
    width = vectors.agg(F.mode("width", deterministic=True)).first()[0]
    if width is None:
        return np.empty((0, 0))

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # With a 1 before each vector, one product gives the count, the sums and the sums of products.
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            rows = np.insert(
                _l2_normalize(_to_scaled_matrix(batch["embedding"])), 0, 1, axis=1
            )
            total += rows.T @ rows
        yield pa.record_batch({"place": np.arange(total.size), "value": total.ravel()})

    partial_sums = vectors.filter(F.col("width") == width).select("embedding")
    sums = (
        partial_sums.mapInArrow(moments, "place bigint, value double")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    total = sums.sort_by("place").column(1).to_numpy().reshape(width + 1, width + 1)
    scatter = total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) / total[0, 0]
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1].copy()


def _build_tiles(
    vectors: DataFrame, axes: np.ndarray, threshold: float, work: WorkFolder
) -> DataFrame:
    """A row for each ``tile`` of each space, with its ``members`` and the ``last_tile`` within their reach."""

    @F.arrow_udf("int")
    def cell_of(embeddings: pa.Array) -> pa.Array:
        cells = np.zeros(len(embeddings), np.int32)
        widths = embeddings.value_lengths().to_numpy()
        for width in np.unique(widths):
            units = _l2_normalize(_to_scaled_matrix(embeddings.filter(widths == width)))
            cells[widths == width] = (
                units @ axes[:, 0] if width == len(axes) else units[:, 0]
            ) // CELL_WIDTH
        return pa.array(cells)

    vectors = vectors.withColumn("cell", cell_of("embedding"))
    # The windows see only counts, of a few hundred cells per space.
    along = Window.partitionBy(*BLOCKING_COLUMNS).orderBy("cell")
    reach = math.ceil(math.sqrt(2 - 2 * threshold + TOLERANCE) / CELL_WIDTH)
    cells = vectors.groupBy(*BLOCKING_COLUMNS, "cell").count()
    cells = cells.withColumns(
        {
            "before": F.sum("count").over(along) - F.col("count"),
            "reached": F.sum("count").over(
                along.rangeBetween(Window.unboundedPreceding, reach)
            ),
        }
    )
    # A vector takes a random place within its cell, so that a crowded cell fills several tiles.
    place = F.col("before") + F.pmod(F.xxhash64("node"), "count")
    size = F.least(F.lit(TILE_VECTORS), F.ceil(TILE_COMPONENTS / F.col("width")))
    return work.store(
        join_lookup(vectors, work.store(cells), [*BLOCKING_COLUMNS, "cell"])
        .groupBy(*BLOCKING_COLUMNS, F.floor(place / size).alias("tile"))
        .agg(
            F.max(F.floor((F.col("reached") - 1) / size)).alias("last_tile"),
            F.collect_list(F.struct("node", "copies", "embedding")).alias("members"),
        )
    )


def _generate_tile_pairs(tiles: DataFrame) -> DataFrame:
    """The members of each tile with its own, and with those of each later tile within reach."""
    queries = tiles.withColumn("other", F.explode(F.sequence("tile", "last_tile")))
    targets = tiles.select(
        *BLOCKING_COLUMNS,
        F.col("tile").alias("other"),
        F.col("members").alias("others")
    )
    pairs = join_sort_merge(queries, targets, [*BLOCKING_COLUMNS, "other"])
    return pairs.select(
        "members", "others", (F.col("tile") == F.col("other")).alias("is_same")
    )


class _Tile:
    """A tile's members inside a task."""

    def __init__(self, members: pa.StructArray, axes: np.ndarray):
        nodes, copies, embeddings = map(members.field, ("node", "copies", "embedding"))
        self.nodes = nodes.to_numpy()
        self.copies = copies.to_numpy()
        self.vectors = _to_scaled_matrix(embeddings)
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.rotated = (
            _l2_normalize(self.vectors) @ axes
            if self.vectors.shape[1] == len(axes)
            else _l2_normalize(self.vectors)
        )
        self.suffix_norms = np.sqrt(np.cumsum(self.rotated[:, ::-1] ** 2, axis=1))[
            :, ::-1
        ]


def _compare_tiles(
    axes: np.ndarray, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for members, others, is_same in zip(*batch.columns):
            query = _Tile(members.values, axes)
            target = _Tile(others.values, axes)
            summaries = []
            for strip in np.split(
                np.arange(len(query.nodes)),
                range(STRIP_VECTORS, len(query.nodes), STRIP_VECTORS),
            ):
                columns = np.arange(
                    strip[0] if is_same.as_py() else 0, len(target.nodes)
                )
                rows, columns = _prune_candidates(
                    query, target, strip, columns, threshold
                )
                products = query.vectors[rows] @ target.vectors[columns].T
                linked = (
                    products / np.outer(query.norms[rows], target.norms[columns])
                    >= threshold
                )
                if is_same.as_py():
                    linked &= rows[:, None] < columns
                ids = (query.nodes[rows], target.nodes[columns])
                copies = (query.copies[rows], target.copies[columns])
                summaries.append(summarize_edges(linked, ids, copies))
            yield build_summary_batch(summaries)


def _prune_candidates(
    query: _Tile, target: _Tile, rows: np.ndarray, columns: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Of some rows of one tile and columns of another, those with a pair that no bound rules out."""
    products, done, stop = 0.0, 0, LEADING_DIMENSIONS
    while len(rows) and stop < query.rotated.shape[1]:
        products = (
            products
            + query.rotated[rows, done:stop] @ target.rotated[columns, done:stop].T
        )
        rest = np.outer(
            query.suffix_norms[rows, stop], target.suffix_norms[columns, stop]
        )
        possible = products + rest >= threshold - TOLERANCE
        in_rows = possible.any(axis=1)
        in_columns = possible.any(axis=0)
        rows = rows[in_rows]
        columns = columns[in_columns]
        products = products[in_rows][:, in_columns]
        done, stop = stop, 2 * stop
    return rows, columns


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of doubles. Scaling each by a power of two is exact, and no square overflows."""
    vectors = (
        flatten_to_numpy(embeddings).astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
