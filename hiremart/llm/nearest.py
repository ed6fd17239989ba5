"""Exact top-k by inner product, implemented as a Voronoi k-nearest-neighbour join (Lu et al., 2012).

Data vectors are augmented with one coordinate that gives them all the same norm, and queries are scaled to match.
The highest inner products then correspond to the shortest distances, which the triangle inequality can bound.

Vectors on both sides are assigned to the cell of their nearest pivot. Per-cell statistics bound the distance from
each cell's queries to their neighbours, and a data vector is replicated only to the groups of cells that may need
it. Each group is processed in tiles of bounded size. If the vectors are not clustered, the bounds prune little and
the cost approaches that of a cross join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.llm.arrays import ragged_indices, run_starts
from hiremart.llm.corpus import deduplicate_by_id
from hiremart.llm.scratch import ScratchDir, stored
from hiremart.llm.spreading import assign_tiles
from hiremart.llm.vectors import to_matrix, inner_products
from hiremart.operators.ranking import top

_SCORES_SCHEMA = "query_id long, vec_id long, score long"
_ROWS_PER_BATCH = 256
# Distances lie in [0, 2] with rounding error below 1e-7, so widening the bounds by this much leaves a safe margin.
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class PartitioningConfig:
    """Settings that affect only performance. Pivots are sampled, and the cell statistics hold `k + 1` rows per pivot."""

    most_pivots: int = 1024
    rows_per_tile: int = 4096


class _RoutingPlan(NamedTuple):
    """The group of each query cell and, per data cell and group, the range of pivot distances to replicate."""

    group_of: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    skip_own_id: bool = True,
    sizes: PartitioningConfig = PartitioningConfig(),
) -> DataFrame:
    """Return the top `k` data rows per query, or all if there are fewer, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs have `vec_id` and an integer `vector`. Ties are broken by the smaller id. Rows with a null id, vector
    or component are dropped, and the rest are deduplicated by id. Shorter vectors are zero-padded. Scores that
    overflow 64 bits are clamped. If either input is empty, the result is empty. Vectors are used in full, regardless
    of length. Other columns are ignored, regardless of name.
    """
    spark = data.sparkSession
    with ScratchDir(spark) as scratch:
        queries, data = _clean_vectors(queries), scratch.store(_clean_vectors(data))
        norm = F.sqrt(
            F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        )
        count, width, max_norm = data.agg(
            F.count("*"), F.max(F.size("vector")), F.max(norm)
        ).first()
        scores = spark.createDataFrame([], _SCORES_SCHEMA)
        if count and not queries.isEmpty():
            transform = _UnitBallTransform(width, max_norm or 1.0)
            sample = data.orderBy(F.xxhash64("vec_id")).limit(
                min(sizes.most_pivots, math.isqrt(count))
            )
            pivots = np.unique(
                transform.data_points(sample.toArrow()["vector"].combine_chunks()),
                axis=0,
            )
            queries = scratch.store(
                _assign_cells(queries, transform, pivots, as_queries=True)
            )
            data = scratch.store(
                _assign_cells(data, transform, pivots, as_queries=False)
            )
            routes = _plan_routes(
                queries, data, pivots, k + skip_own_id, sizes.rows_per_tile
            )
            tiled_queries, tiled_data = assign_tiles(
                *_routed(queries, data, routes), "group", sizes.rows_per_tile, scratch
            )
            tiles = tiled_queries.groupBy("group", "tile").cogroup(
                tiled_data.groupBy("group", "tile")
            )
            scores = tiles.applyInArrow(
                lambda left, right: _top_k_in_tile(left, right, width, k, skip_own_id),
                _SCORES_SCHEMA,
            )
        top_k = top(scores, k, ["query_id"], [F.desc("score"), F.col("vec_id")])
        return stored(
            top_k.select(
                "query_id", F.col("position").alias("rank"), "vec_id", "score"
            ),
            "neighbours",
        )


@dataclass(frozen=True)
class _UnitBallTransform:
    """Maps vectors into the unit ball so that a query's nearest neighbours have the highest inner products with it."""

    width: int
    longest: float

    def data_points(self, vectors: pa.Array) -> np.ndarray:
        points = to_matrix(vectors, self.width) / self.longest
        return np.column_stack(
            (points, np.sqrt(np.maximum(1 - np.square(points).sum(axis=1), 0)))
        )

    def query_points(self, vectors: pa.Array) -> np.ndarray:
        points = np.pad(to_matrix(vectors, self.width), ((0, 0), (0, 1))).astype(float)
        return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return deduplicate_by_id(typed.where(F.forall("vector", F.isnotnull)), "vec_id")


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        np.square(points).sum(axis=1)[:, None]
        + np.square(pivots).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _ROWS_PER_BATCH)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
    )


def _assign_cells(
    vectors: DataFrame,
    transform: _UnitBallTransform,
    pivots: np.ndarray,
    as_queries: bool,
) -> DataFrame:
    def assign_nearest_pivot(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            distances = _pairwise_distances(
                (transform.query_points if as_queries else transform.data_points)(
                    batch["vector"]
                ),
                pivots,
            )
            with_cell = batch.append_column("cell", pa.array(distances.argmin(axis=1)))
            yield with_cell.append_column("distance", pa.array(distances.min(axis=1)))

    return vectors.mapInArrow(
        assign_nearest_pivot,
        "vec_id long, vector array<long>, cell long, distance double",
    )


def _plan_routes(
    queries: DataFrame,
    data: DataFrame,
    pivots: np.ndarray,
    num_neighbours: int,
    group_size: int,
) -> _RoutingPlan:
    """Plan routing using only each query cell's size and radius and the data vectors closest to each cell's pivot."""
    query_cells = (
        queries.groupBy("cell")
        .agg(F.count("*"), F.max("distance"))
        .toArrow()
        .sort_by("cell")
    )
    cells, counts, radii = (column.to_numpy() for column in query_cells.columns)
    closest_to_pivot = top(
        data.select("cell", "distance"), num_neighbours, ["cell"], [F.col("distance")]
    ).toArrow()
    pivot_distances = _pairwise_distances(pivots[cells], pivots)

    # Every query in a cell has enough neighbours within `knn_radius`, so more distant vectors can be pruned.
    upper_bounds = np.sort(
        pivot_distances[:, closest_to_pivot["cell"].to_numpy()]
        + closest_to_pivot["distance"].to_numpy(),
        axis=1,
    )
    knn_radius = radii + (
        upper_bounds[:, num_neighbours - 1]
        if len(closest_to_pivot) >= num_neighbours
        else math.inf
    )
    margin = (radii + knn_radius + _TOLERANCE)[:, None]

    groups = _group_nearby_cells(pivot_distances[:, cells], counts, group_size)
    cell_to_group = np.zeros(len(pivots), np.int64)
    cell_to_group[cells] = groups
    group_masks = [groups == group for group in range(groups.max() + 1)]
    return _RoutingPlan(
        cell_to_group,
        np.column_stack(
            [(pivot_distances[mask] - margin[mask]).min(axis=0) for mask in group_masks]
        ),
        np.column_stack(
            [(pivot_distances[mask] + margin[mask]).max(axis=0) for mask in group_masks]
        ),
    )


def _group_nearby_cells(
    pivot_distances: np.ndarray, counts: np.ndarray, group_size: int
) -> np.ndarray:
    """Assign group ids greedily: each group is a cell plus its nearest unassigned cells, up to `group_size` queries."""
    groups = np.full(len(counts), -1)
    while len(unassigned := np.flatnonzero(groups < 0)):
        by_distance = unassigned[
            np.argsort(pivot_distances[unassigned[0], unassigned], kind="stable")
        ]
        num_cells = np.searchsorted(np.cumsum(counts[by_distance]), group_size, "right")
        groups[by_distance[: max(num_cells, 1)]] = groups.max() + 1
    return groups


def _routed(
    queries: DataFrame, data: DataFrame, routes: _RoutingPlan
) -> tuple[DataFrame, DataFrame]:
    """Assign each query its `group`, and replicate each data vector to every group that may need it."""
    distance_bounds = data.sparkSession.sparkContext.broadcast(
        (routes.nearest, routes.farthest)
    )

    def replicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        min_distance, max_distance = distance_bounds.value
        for batch in _split_batches(batches):
            cell = batch["cell"].to_numpy()
            distance = batch["distance"].to_numpy()[:, None]
            row, group = np.nonzero(
                (min_distance[cell] <= distance) & (distance <= max_distance[cell])
            )
            for replicas in _split_batches(
                [pa.record_batch({"row": row, "group": group})]
            ):
                yield batch.select(["vec_id", "vector"]).take(
                    replicas["row"]
                ).append_column("group", replicas["group"])

    return (
        queries.select(
            "vec_id",
            "vector",
            F.lit(routes.group_of)[F.col("cell").cast("int")].alias("group"),
        ),
        data.mapInArrow(replicate, "vec_id long, vector array<long>, group long"),
    )


def _top_k_in_tile(
    queries: pa.Table, data: pa.Table, width: int, k: int, skip_own_id: bool
) -> pa.Table:
    query_ids = queries["vec_id"].to_numpy()
    data_ids = data["vec_id"].to_numpy()
    query_matrix, data_matrix = (
        to_matrix(side["vector"].combine_chunks(), width) for side in (queries, data)
    )
    results = [np.zeros((3, 0), np.int64)]
    for start in range(
        0, len(query_matrix) if len(data_matrix) else 0, _ROWS_PER_BATCH
    ):
        scores = inner_products(
            query_matrix[start : start + _ROWS_PER_BATCH], data_matrix
        )
        cutoff_index = max(len(data_matrix) - k - skip_own_id, 0)
        row, column = np.nonzero(
            scores >= np.partition(scores, cutoff_index, axis=1)[:, [cutoff_index]]
        )
        candidates = np.stack(
            (query_ids[start + row], data_ids[column], scores[row, column])
        )
        candidates = (
            candidates[:, candidates[0] != candidates[1]] if skip_own_id else candidates
        )
        candidates = candidates[
            :, np.lexsort((candidates[1], ~candidates[2], candidates[0]))
        ]
        _, rank = ragged_indices(
            np.diff(
                np.flatnonzero(run_starts(candidates[0])), append=candidates.shape[1]
            )
        )
        results.append(candidates[:, rank < k])
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])
