"""k-Shape (Paparrizos and Gravano, 2015): shift-invariant time series clustering.

A centroid is the leading eigenvector of the scatter matrix of its aligned members. That matrix is a
sum over series, so each iteration is a single pass that collects one small matrix per cluster.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_min, arrow_udf, col, count, expr

from panelspark.batches import as_matrix, sum_over_batches
from panelspark.functions.columns import double_literal
from panelspark.functions.lottery import random_hash
from panelspark.runtime import cached, checkpoint
from panelspark.stages import FittedStage, StageEstimator


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=-1, keepdims=True)
    return np.divide(rows, norms, out=np.zeros(rows.shape), where=norms > 0)


def _all_shifts(rows: np.ndarray) -> np.ndarray:
    """Return all zero-padded shifts of each row. Indices ``s`` and ``-1 - s`` are opposites."""
    length = rows.shape[1]
    return sliding_window_view(
        np.pad(rows, ((0, 0), (length - 1, length - 1))), length, axis=1
    )


def _assign_clusters(
    series: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each series' nearest cluster, shape-based distance and best centroid shift."""
    correlations = np.stack(
        [
            _l2_normalize(series) @ shifted.T
            for shifted in _all_shifts(_l2_normalize(centroids)).copy()
        ]
    )
    cluster = correlations.max(axis=2).argmax(axis=0)
    nearest_corr = correlations[cluster, np.arange(len(series))]
    return (
        cluster,
        np.maximum(1 - nearest_corr.max(axis=1), 0.0),
        nearest_corr.argmax(axis=1),
    )


def _compute_cluster_stats(
    batch: pa.RecordBatch, centroids: np.ndarray, previous: np.ndarray
) -> np.ndarray:
    """Return a flat array of the reassignment count, then each cluster's scatter matrix and sum."""
    series = as_matrix(batch["series"], centroids.shape[1])
    cluster, _, shift = _assign_clusters(series, centroids)
    aligned = _all_shifts(series)[np.arange(len(series)), -1 - shift]
    aligned = aligned - aligned.mean(axis=1, keepdims=True)
    weighted = aligned * batch["n"].to_numpy()[:, None]
    augmented = np.pad(aligned, ((0, 0), (0, 1)), constant_values=1.0)
    moments = [
        augmented[cluster == k].T @ weighted[cluster == k]
        for k in range(len(centroids))
    ]
    return np.append(
        np.count_nonzero(cluster != _assign_clusters(series, previous)[0]), moments
    )


def _extract_shape(moments: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Return the series most correlated with a cluster's members, or ``centroid`` if it's empty."""
    scatter, series_sum = moments[:-1], moments[-1]
    if not scatter.any():
        return centroid
    eigenvector = np.linalg.eigh(scatter).eigenvectors[:, -1]
    return (
        np.copysign(1.0, eigenvector @ series_sum)
        * (eigenvector - eigenvector.mean())
        / eigenvector.std()
    )


@dataclass(eq=False)
class KShapeModel(FittedStage):
    """Adds the nearest ``cluster``, the ``distance`` to it and its ``centroid``.

    A constant series has distance 1 to every centroid, so it is assigned to cluster 0.
    """

    column: str
    centroids: Sequence[Sequence[float]]
    iterations: int

    def _transform(self, dataset: DataFrame) -> DataFrame:
        centroids = np.array(self.centroids)

        @arrow_udf("struct<cluster: int, distance: double>")
        def find_nearest_cluster(series: pa.Array) -> pa.Array:
            cluster, distance, _ = _assign_clusters(
                as_matrix(series, centroids.shape[1]), centroids
            )
            return pa.StructArray.from_arrays(
                [pa.array(cluster, pa.int32()), pa.array(distance)],
                ["cluster", "distance"],
            )

        centroids_sql = ", ".join(
            f"array({', '.join(map(double_literal, row))})" for row in centroids
        )
        return (
            dataset.withColumn("_nearest", find_nearest_cluster(self.column))
            .select(*dataset.columns, "_nearest.*")
            .withColumn("centroid", expr(f"array({centroids_sql})[cluster]"))
        )


@dataclass(eq=False)
class KShape(StageEstimator):
    """Clusters a ``column`` of equal-length, z-normalized series until assignments converge."""

    column: str
    clusters: int = 3
    max_iterations: int = 100
    seed: int = 0

    def _fit(self, dataset: DataFrame) -> KShapeModel:
        # Deduplicate so identical series (e.g. entities with no activity) are processed only once.
        distinct_df = checkpoint(
            dataset.groupBy(col(self.column).alias("series")).agg(count("*").alias("n"))
        )
        with cached(distinct_df, eager=False):
            return self._iterate(distinct_df, self._starting_centroids(distinct_df))

    def _iterate(self, distinct_df: DataFrame, centroids: np.ndarray) -> KShapeModel:
        previous, length = centroids, centroids.shape[1]
        for iteration in range(1, self.max_iterations + 1):
            stats_fn = partial(
                _compute_cluster_stats, centroids=centroids, previous=previous
            )
            stats = sum_over_batches(
                distinct_df, stats_fn, 1 + self.clusters * (length + 1) * length
            )
            if iteration > 1 and stats[0] == 0:
                break
            moments = stats[1:].reshape(self.clusters, length + 1, length)
            previous = centroids
            centroids = np.array(list(map(_extract_shape, moments, centroids)))
        return KShapeModel(self.column, centroids.tolist(), iteration)

    def _starting_centroids(self, distinct_df: DataFrame) -> np.ndarray:
        """Sample initial centroids, preferring non-constant series. Pad with zeros if too few."""
        is_constant = array_min("series") == array_max("series")
        ordered_df = distinct_df.orderBy(
            is_constant, random_hash(["series"], self.seed, "centroids")
        )
        centroids = [row.series for row in ordered_df.take(self.clusters)] or [[0.0]]
        return np.pad(
            np.array(centroids), ((0, self.clusters - len(centroids)), (0, 0))
        )
