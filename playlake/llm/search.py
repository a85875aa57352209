"""Exact top-k maximum inner product search, implemented as a Voronoi kNN join.

See Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012). Rows are projected onto a
sphere by adding a dimension, and queries are scaled onto it, so the nearest rows have the highest inner product.
Both sides are partitioned into Voronoi cells around sampled pivots. Per-cell statistics bound the distance from a pivot
to the results of its queries, and each row is replicated only to the query groups whose bounds include it.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm.arrays import (
    lengths_to_offsets,
    pack_lists,
    ranges,
    offsets_to_row_indices,
    unpack_lists,
)
from playlake.llm.frames import array_literal, map_batches, store, store_with_metrics
from playlake.operators.ranking import top_k_per_group

_SCORES_PER_BATCH = 2_000_000
# Tolerance added to every bound, as a fraction of the sphere's radius; well above any floating-point error.
_MARGIN = 1e-5


@dataclass(frozen=True)
class _VoronoiCells:
    """Voronoi cells around pivots on a sphere, ordered so that consecutive cells are close together."""

    pivots: np.ndarray
    radius: float

    def distances(self, vectors: pa.Array, are_queries: bool) -> np.ndarray:
        return _pairwise_distances(
            _project_to_sphere(
                vectors, self.pivots.shape[1] - 1, self.radius, are_queries
            ),
            self.pivots,
        )


def top_k(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    exclude_self: bool = True,
    max_pivots: int = 1024,
    query_group_size: int = 4096,
    row_group_size: int = 16_384,
) -> DataFrame:
    """Return the top `k` rows by inner product for each query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and an integer array `vector`; other columns are ignored. Ties go to the smaller ID, and
    a query gets fewer than `k` results if there are too few rows. With `exclude_self`, it skips the row with its own ID.
    Rows with a null ID, vector or component are dropped, and duplicate IDs keep the maximum vector. Shorter vectors
    are zero-padded. Scores are exact, but clamped to the 64-bit integer range.

    Each tile multiplies about `query_group_size` queries by `row_group_size` rows, regardless of cell skew.
    """
    queries, rows = route_to_tiles(
        queries, rows, k + exclude_self, max_pivots, query_group_size, row_group_size
    )
    tile_keys = ["query_group", "row_group"]

    def search_tile(tile_queries: pa.Table, tile_rows: pa.Table) -> pa.Table:
        return _top_k_in_tile(tile_queries, tile_rows, k + exclude_self)

    tiles = queries.groupBy(*tile_keys).cogroup(rows.groupBy(*tile_keys))
    candidates = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    if exclude_self:
        candidates = candidates.filter(F.col("query_id") != F.col("vec_id"))
    neighbors = top_k_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return neighbors.select(
        "query_id", F.col("position").alias("rank"), "vec_id", "score"
    )


def route_to_tiles(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    max_pivots: int,
    query_group_size: int,
    row_group_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Replicate queries and rows to each (`query_group`, `row_group`) tile that needs them."""
    (queries, query_metrics), (rows, row_metrics) = _prepare_vectors(
        queries
    ), _prepare_vectors(rows)
    dimensions = max(query_metrics["dimensions"] or 0, row_metrics["dimensions"] or 0)
    n_pivots = min(max_pivots, math.isqrt(row_metrics["count"]))
    cells = _build_cells(rows, n_pivots, dimensions, row_metrics["radius"] or 0.0)
    broadcast_cells = rows.sparkSession.sparkContext.broadcast(cells)
    queries, rows = _assign_cells(
        queries, broadcast_cells, are_queries=True
    ), _assign_cells(rows, broadcast_cells, are_queries=False)

    query_counts, query_cell_radii = _compute_cell_stats(queries, len(cells.pivots))
    row_counts, _ = _compute_cell_stats(rows, len(cells.pivots))
    # By the triangle inequality, a query has k rows within its cell radius plus the pivot's kNN distance. Adding the
    # cell radius once more bounds the distance from the pivot to the query's results.
    search_radii = (
        2 * query_cell_radii
        + _knn_distance_bounds(rows, cells, k)
        + _MARGIN * cells.radius
    )
    search_radii[query_counts == 0] = -1

    def find_target_cells(batch: pa.RecordBatch) -> dict:
        is_in_range = (
            broadcast_cells.value.distances(batch["vector"], are_queries=False)
            <= search_radii
        )
        target_cells = pack_lists(
            np.nonzero(is_in_range)[1].astype(np.int32),
            lengths_to_offsets(is_in_range.sum(axis=1)),
        )
        return {name: batch[name] for name in batch.schema.names} | {
            "needed_by": target_cells
        }

    rows = rows.select(
        "vec_id",
        "vector",
        _assign_groups(row_counts, row_group_size).alias("row_group"),
    )
    rows = map_batches(
        rows,
        find_target_cells,
        "vec_id long, vector array<long>, row_group long, needed_by array<int>",
    )
    cell_offsets = lengths_to_offsets(query_counts).tolist()
    group_ids = [
        list(range(start // query_group_size, -(-end // query_group_size)))
        for start, end in zip(cell_offsets, cell_offsets[1:])
    ]
    groups_by_cell = array_literal(group_ids, "array<long>")
    target_groups = F.array_distinct(
        F.flatten(F.transform("needed_by", lambda cell: groups_by_cell[cell]))
    )
    rows = store(rows.withColumn("needed_by", target_groups))

    def replicate_rows() -> DataFrame:
        """Replicate rows per query group, with new attribute IDs on each call since cogroup sides must not share any."""
        replicas = rows.select(F.explode("needed_by"), "row_group", "vec_id", "vector")
        return replicas.toDF("query_group", "row_group", "vec_id", "vector")

    queries = queries.select(
        _assign_groups(query_counts, query_group_size).alias("query_group"),
        "vec_id",
        "vector",
    )
    return (
        queries.join(
            replicate_rows().select("query_group", "row_group").distinct(),
            "query_group",
        ),
        replicate_rows(),
    )


def _prepare_vectors(vectors: DataFrame) -> tuple[DataFrame, dict]:
    vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda value: value.isNotNull())
    )
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, value: acc + F.pow(value, 2))
    )
    return store_with_metrics(
        valid_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector")),
        count=F.count("*"),
        dimensions=F.max(F.size("vector")),
        radius=F.max(norm),
    )


def _build_cells(
    rows: DataFrame, n_pivots: int, dimensions: int, radius: float
) -> _VoronoiCells:
    """Sample pivots by hash and order them with a greedy nearest-neighbor traversal."""
    if not n_pivots:
        return _VoronoiCells(np.zeros((1, dimensions + 1)), radius)
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(n_pivots).toArrow()["vector"]
    pivots = np.unique(
        _project_to_sphere(sample, dimensions, radius, are_queries=False), axis=0
    )
    distances = _pairwise_distances(pivots, pivots)
    order = [0]
    for _ in pivots[1:]:
        distances[:, order[-1]] = np.inf
        order.append(distances[order[-1]].argmin())
    return _VoronoiCells(pivots[order], radius)


def _assign_cells(
    vectors: DataFrame, broadcast_cells: Broadcast, are_queries: bool
) -> DataFrame:
    """Add the `cell` of the nearest pivot and the `distance` to it."""

    def find_nearest_pivot(batch: pa.RecordBatch) -> dict:
        distances = broadcast_cells.value.distances(batch["vector"], are_queries)
        nearest = {"cell": distances.argmin(axis=1), "distance": distances.min(axis=1)}
        return {"vec_id": batch["vec_id"], "vector": batch["vector"]} | nearest

    return store(
        map_batches(
            vectors,
            find_nearest_pivot,
            "vec_id long, vector array<long>, cell int, distance double",
        )
    )


def _compute_cell_stats(
    assignments: DataFrame, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's vector count and radius (the maximum distance from its pivot)."""
    counts = np.zeros(n_cells, np.int64)
    radii = np.zeros(n_cells)
    for cell, count, radius in (
        assignments.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        counts[cell], radii[cell] = count, radius
    return counts, radii


def _knn_distance_bounds(rows: DataFrame, cells: _VoronoiCells, k: int) -> np.ndarray:
    """Compute an upper bound on each pivot's kNN distance, using the `k` rows closest to the pivot in every cell."""
    nearest_rows = top_k_per_group(
        rows.select("cell", "distance"), ["cell"], ["distance"], k
    ).toArrow()
    if len(nearest_rows) < k:
        return np.full(len(cells.pivots), np.inf)
    cell_ids = nearest_rows["cell"].to_numpy()
    row_distances = nearest_rows["distance"].to_numpy()
    pivot_distances = _pairwise_distances(cells.pivots, cells.pivots)
    return np.array(
        [
            np.partition(distances[cell_ids] + row_distances, k - 1)[k - 1]
            for distances in pivot_distances
        ]
    )


def _assign_groups(cell_counts: np.ndarray, group_size: int) -> Column:
    """Bucket vectors in cell order into groups of about `group_size`, merging small cells and hash-splitting large ones."""
    offset, count = (
        array_literal(values.tolist(), "long")[F.col("cell")]
        for values in (lengths_to_offsets(cell_counts), cell_counts)
    )
    return F.floor((offset + F.pmod(F.xxhash64("vec_id"), count)) / group_size)


def _top_k_in_tile(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    rows = rows.sort_by("vec_id")
    vectors = _to_matrix(
        pa.chunked_array(queries["vector"].chunks + rows["vector"].chunks)
    )
    # Double multiplication is fast and exact up to 2 ** 53; fall back to Python integers for larger values.
    fits_float64 = np.square(vectors, dtype=float).sum(axis=1).max() < 2**52
    query_matrix, row_matrix = np.split(
        vectors.astype(float if fits_float64 else object), [len(queries)]
    )

    k = min(k, len(rows))
    batch_size = max(_SCORES_PER_BATCH // len(rows), 1)
    top_indices, top_scores = [], []
    for start in range(0, len(queries), batch_size):
        scores = np.clip(
            query_matrix[start : start + batch_size] @ row_matrix.T, -(2**63), 2**63 - 1
        ).astype(np.int64)
        kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
        is_above = scores > kth_score
        is_tied = scores == kth_score
        is_top_k = is_above | (
            is_tied
            & (
                is_tied.cumsum(axis=1, dtype=np.int32)
                <= k - is_above.sum(axis=1, keepdims=True)
            )
        )
        top_indices.append(np.nonzero(is_top_k)[1])
        top_scores.append(scores[is_top_k])
    query_ids = np.repeat(queries["vec_id"].to_numpy(), k)
    row_ids = rows["vec_id"].take(np.concatenate(top_indices))
    return pa.table(
        {"query_id": query_ids, "vec_id": row_ids, "score": np.concatenate(top_scores)}
    )


def _to_matrix(vectors: pa.Array, min_dimensions: int = 0) -> np.ndarray:
    values, offsets = unpack_lists(vectors)
    matrix = np.zeros(
        (len(vectors), np.diff(offsets).max(initial=min_dimensions)), np.int64
    )
    matrix[offsets_to_row_indices(offsets), ranges(0, np.diff(offsets))] = values
    return matrix


def _project_to_sphere(
    vectors: pa.Array, dimensions: int, radius: float, are_queries: bool
) -> np.ndarray:
    """Project vectors onto the sphere. An all-zero query stays at the origin, equidistant from every row."""
    points = _to_matrix(vectors, dimensions + 1).astype(float)
    norms = np.linalg.norm(points, axis=1)
    if are_queries:
        return points * (radius / np.maximum(norms, 1))[:, None]
    points[:, -1] = np.sqrt(np.maximum(radius**2 - norms**2, 0))
    return points


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = points @ (-2 * pivots.T)
    squared_distances += np.square(points).sum(axis=1)[:, None]
    squared_distances += np.square(pivots).sum(axis=1)
    return np.sqrt(
        np.maximum(squared_distances, 0, out=squared_distances), out=squared_distances
    )
