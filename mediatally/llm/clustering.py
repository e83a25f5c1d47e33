"""K-means clustering using equal-average equal-variance nearest neighbour search for the assignment step.

Each point is decomposed into its projection onto the diagonal, determined by its mean, and a residual, whose norm is
its *deviation*. The two are orthogonal, so in ``d`` dimensions the squared distance has the lower bound

    d * (difference of the means) ** 2 + (difference of the deviations) ** 2.

Centroids are sorted by mean, and each point scans outward from its own mean. The first term alone terminates the scan;
both terms together prune individual centroids. Distances to the remaining centroids are computed exactly in integer
arithmetic, so the result matches a brute-force search.

Each iteration reads the points once without shuffling them: every task emits one partial sum per cluster.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediatally.llm.arrays import to_list_array, records
from mediatally.llm.vectors import (
    points_to_matrix,
    take_ordered_points,
    update_centroids,
    apply_point_udf,
)
from mediatally.schema import require_columns

# Relative tolerance for the lower bounds, which are doubles. Each difference is reduced by this fraction of its operands'
# magnitude, which far exceeds the rounding error, so the nearest centroid and any ties are never pruned.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Clustering:
    """K-means settings: fit ``clusters`` centroids in up to ``rounds`` iterations.

    The initial centroids are the points with the smallest SHA-256 of ``<seed>:<vec_id>``, numbered from 0 in that order.
    """

    clusters: int = 40
    rounds: int = 5
    seed: int = 2

    def __post_init__(self) -> None:
        if self.clusters < 1 or self.rounds < 0:
            raise ValueError(
                "clustering needs a cluster, and rounds that are not negative"
            )


class NearestCentroids(NamedTuple):
    """Per-point search results: the nearest centroid, its squared distance, and the number of distances computed."""

    cluster: np.ndarray
    distance: np.ndarray
    compared: np.ndarray


class CentroidSearch:
    """Nearest-centroid search that breaks ties by the lowest cluster id."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        projections, deviations = _project_onto_diagonal(centroids)
        self._numbers = np.argsort(projections, kind="stable")
        # Pad with infinite sentinels so that a scan cannot run past either end.
        self._heights = np.concatenate(
            [[-np.inf], projections[self._numbers], [np.inf]]
        )
        self._deviations = deviations[self._numbers]
        self._largest = (np.abs(projections) + deviations).max(initial=0)

    def nearest(self, points: np.ndarray) -> NearestCentroids:
        """Find each point's nearest centroid.

        The scan is vectorised: at each step, every active point visits the unvisited centroid with the closest mean.
        """
        projections, deviations = _project_onto_diagonal(points)
        tolerance = _TOLERANCE * (np.abs(projections) + deviations + self._largest)
        right = np.searchsorted(self._heights, projections)
        left = right - 1
        result = NearestCentroids(*np.zeros((3, len(points)), np.int64))
        result.distance[:] = np.iinfo(np.int64).max

        rows = np.arange(len(points))
        while len(rows):
            left_gap = projections[rows] - self._heights[left[rows]]
            right_gap = self._heights[right[rows]] - projections[rows]
            lower_bound = (np.minimum(left_gap, right_gap) - tolerance[rows]).clip(
                min=0
            ) ** 2
            is_active = lower_bound <= result.distance[rows]
            rows = rows[is_active]
            lower_bound = lower_bound[is_active]
            move_right = (right_gap < left_gap)[is_active]
            ranks = np.where(move_right, right[rows], left[rows]) - 1
            right[rows] += move_right
            left[rows] -= ~move_right

            lower_bound += (
                np.abs(deviations[rows] - self._deviations[ranks]) - tolerance[rows]
            ).clip(min=0) ** 2
            is_candidate = lower_bound <= result.distance[rows]
            self._compare(
                points, rows[is_candidate], self._numbers[ranks[is_candidate]], result
            )
        return result

    def _compare(
        self,
        points: np.ndarray,
        rows: np.ndarray,
        cluster_ids: np.ndarray,
        result: NearestCentroids,
    ) -> None:
        offsets = points[rows] - self.centroids[cluster_ids]
        distances = np.einsum("ij,ij->i", offsets, offsets)
        best_distances = result.distance[rows]
        is_better = (distances < best_distances) | (
            (distances == best_distances) & (cluster_ids < result.cluster[rows])
        )
        result.cluster[rows[is_better]], result.distance[rows[is_better]] = (
            cluster_ids[is_better],
            distances[is_better],
        )
        result.compared[rows] += 1


def fit_centroids(
    points: DataFrame, clustering: Clustering = Clustering()
) -> np.ndarray:
    """Fit centroids to rows of ``vec_id`` and ``point``, and return a matrix with one row per centroid.

    The input is read once per iteration, so persist it first.

    Each iteration assigns every point to its nearest centroid and updates each centroid to the mean of its points,
    rounded down; the centroid of an empty cluster is unchanged. Duplicate rows all count, and rows with a null id are
    sampled last as initial centroids. Fewer points than clusters yield fewer centroids, and empty input yields none.
    """
    require_columns(points, ["vec_id", "point"], "the points")
    sample_key = F.sha2(
        F.concat(F.lit(f"{clustering.seed}:"), F.col("vec_id").cast("string")), 256
    )
    centroids = take_ordered_points(points, sample_key, clustering.clusters)
    for _ in range(clustering.rounds):
        sum_partition = partial(_compute_partial_sums, CentroidSearch(centroids))
        partial_sums = points.select("point").mapInArrow(
            sum_partition, "centre long, members long, total array<long>"
        )
        previous = centroids
        centroids = update_centroids(centroids, partial_sums)
        if np.array_equal(previous, centroids):
            break
    return centroids


def assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add each point's nearest ``cluster`` and squared ``distance``, overwriting existing columns with those names."""
    search = CentroidSearch(centroids)

    def assign(matrix: np.ndarray) -> pa.Array:
        result = search.nearest(matrix)
        return records(
            cluster=result.cluster.astype(np.int32), distance=result.distance
        )

    nearest = apply_point_udf(
        assign, centroids.shape[1], "struct<cluster: int, distance: long>"
    )
    assigned = points.withColumn("cluster", nearest)
    return assigned.withColumns(
        {name: F.col("cluster")[name] for name in ("cluster", "distance")}
    )


def describe_clusters(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return ``centroid``, ``members`` and ``inertia`` (summed distance) per ``cluster``, including empty clusters."""
    coordinates = to_list_array(
        np.full(len(centroids), centroids.shape[1]), centroids.ravel()
    )
    centroid_table = pa.table(
        {"cluster": np.arange(len(centroids), dtype=np.int32), "centroid": coordinates}
    )
    stats = assigned.groupBy("cluster").agg(
        F.count("*").alias("members"), F.sum("distance").alias("inertia")
    )
    summary = assigned.sparkSession.createDataFrame(centroid_table).join(
        stats, "cluster", "left"
    )
    return summary.withColumns(
        {name: F.zeroifnull(name) for name in ("members", "inertia")}
    )


def _compute_partial_sums(
    search: CentroidSearch, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the point count and vector sum of each non-empty cluster in one partition."""
    n_clusters, dimensions = search.centroids.shape
    counts = np.zeros(n_clusters, np.int64)
    sums = np.zeros_like(search.centroids)
    for batch in batches:
        points = points_to_matrix(batch["point"], dimensions)
        clusters = search.nearest(points).cluster
        counts += np.bincount(clusters, minlength=n_clusters)
        np.add.at(sums, clusters, points)
    non_empty = np.flatnonzero(counts)
    sums_array = to_list_array(
        np.full(len(non_empty), dimensions), sums[non_empty].ravel()
    )
    yield pa.record_batch(
        {"centre": non_empty, "members": counts[non_empty], "total": sums_array}
    )


def _project_onto_diagonal(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's scalar projection onto the diagonal (``mean * sqrt(d)``) and its distance from the diagonal."""
    dimensions = max(points.shape[1], 1)
    means = points.sum(axis=1) / dimensions
    return means * np.sqrt(dimensions), np.linalg.norm(points - means[:, None], axis=1)
