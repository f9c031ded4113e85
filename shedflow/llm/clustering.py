"""K-means clustering of integer vectors, with a Walsh-Hadamard progressive search for the nearest centroid.

The transform uses only additions and subtractions, so it is exact, and it scales every squared distance
by the number of coefficients. Squared differences are accumulated from coarse to fine coefficients, and
each partial sum is a lower bound on the distance. A centroid is pruned only when that bound strictly exceeds the
full distance to another, so ties are preserved. The remaining candidates are evaluated over all coefficients.

Each iteration is one pass over the vectors. They are never shuffled: each task emits one partial sum per centroid.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shedflow.llm.vectors import (
    to_padded_matrix,
    drop_null_vectors,
    select_exact_dtype,
    max_abs_value,
    clip_to_int64,
)
from shedflow.sources.scratch import materialize_to_parquet

# Fraction of the coefficients accumulated at each pruning step.
_CHECKPOINTS = (1 / 8, 1 / 4, 1 / 2, 3 / 4, 1)
_PAIRS_PER_BATCH = 1 << 15


class Clustering(NamedTuple):
    """``members (vec_id, cluster, distance)`` and ``clusters (cluster, centroid, size, cluster_inertia, inertia)``."""

    members: DataFrame
    clusters: DataFrame


class NearestCentroids(NamedTuple):
    """Each vector's nearest centroid and squared distance, and the number of coefficient differences computed."""

    clusters: np.ndarray
    distances: np.ndarray
    differences: int


def cluster_vectors(
    vectors: DataFrame,
    k: int = 16,
    rounds: int = 3,
    dimensions: int = 64,
    seed: int = 1,
) -> Clustering:
    """Cluster integer vectors ``(vec_id, vector)`` around ``k`` centroids, or one per row if there are fewer rows.

    Centroids are initialized to the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each iteration assigns
    every vector and updates each centroid to the floor of its cluster's mean; empty clusters keep their centroid.
    Returns the result of ``assign_clusters`` for the final centroids; see that function for invalid row handling.
    """
    if k < 1 or dimensions < 1:
        raise ValueError("k and dimensions must be positive")
    vectors = materialize_to_parquet(_filter_valid_vectors(vectors, dimensions))
    seed_vectors = vectors.orderBy(
        F.sha2(F.concat(F.lit(f"{seed}:"), "vec_id"), 256), "vector"
    ).limit(k)
    centroids = to_padded_matrix(seed_vectors.toArrow()["vector"], dimensions)
    for _ in range(rounds):
        centroids = _update_centroids(centroids, vectors)
    return assign_clusters(vectors, centroids)


def assign_clusters(vectors: DataFrame, centroids: np.ndarray) -> Clustering:
    """Assign each row ``(vec_id, vector)`` to the nearest row of ``centroids``, breaking ties by lowest index.

    ``distance`` is squared, and the inertias are its per-cluster and overall sums. Rows with any null or the
    wrong dimension are dropped; duplicate rows are kept. The assignment is exact at any magnitude, but reported
    values that overflow are clipped to the int64 maximum. Empty input produces no members.
    """

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, nearest in _search_batches(batches, centroids):
            columns = [
                batch["vec_id"],
                nearest.clusters.astype(np.int32),
                clip_to_int64(nearest.distances),
            ]
            yield pa.record_batch(columns, names=["vec_id", "cluster", "distance"])

    valid_vectors = _filter_valid_vectors(vectors, centroids.shape[1])
    members = materialize_to_parquet(
        valid_vectors.mapInArrow(
            assign_batches, "vec_id bigint, cluster int, distance bigint"
        )
    )
    totals = members.groupBy("cluster").agg(
        F.count("*"), F.sum(F.col("distance").cast("decimal(38, 0)"))
    )
    sizes = np.zeros(len(centroids), dtype=np.int64)
    inertias = np.zeros(len(centroids), dtype=object)
    for cluster, size, inertia in totals.collect():
        sizes[cluster], inertias[cluster] = size, int(inertia)
    clusters = {
        "cluster": np.arange(len(centroids), dtype=np.int32),
        "centroid": pa.array(centroids.tolist(), pa.list_(pa.int64())),
        "size": sizes,
        "cluster_inertia": clip_to_int64(inertias),
        "inertia": clip_to_int64(np.full_like(inertias, inertias.sum())),
    }
    return Clustering(members, vectors.sparkSession.createDataFrame(pa.table(clusters)))


def walsh_hadamard(vectors: np.ndarray) -> np.ndarray:
    """Zero-pad each row to a power of two and return its unnormalized coefficients, ordered coarse to fine."""
    width = 1 << (vectors.shape[1] - 1).bit_length()
    bands = np.zeros((len(vectors), 1, width), dtype=vectors.dtype)
    bands[:, 0, : vectors.shape[1]] = vectors
    while bands.shape[2] > 1:
        even, odd = bands[:, :, ::2], bands[:, :, 1::2]
        subbands = np.stack([even + odd, even - odd], axis=2)
        # Every other band is mirrored, so its differences have lower sequency (fewer sign changes) than its sums.
        subbands[:, 1::2] = subbands[:, 1::2, ::-1]
        bands = subbands.reshape(len(vectors), 2 * bands.shape[1], bands.shape[2] // 2)
    return bands[:, :, 0]


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> NearestCentroids:
    """Find each vector's nearest centroid, pruning against the full distance to the best match in the coarsest band."""
    dtype = select_exact_dtype(
        2 * (2 * max_abs_value(vectors, centroids) * vectors.shape[1]) ** 2
    )
    vectors = walsh_hadamard(vectors.astype(dtype))
    centroids = walsh_hadamard(centroids.astype(dtype))
    width = vectors.shape[1]
    band_ends = sorted({max(int(fraction * width), 1) for fraction in _CHECKPOINTS})
    coarse_end = band_ends[0]

    partial_distances = _squared_norm(
        vectors[:, None, :coarse_end] - centroids[:, :coarse_end]
    )
    upper_bounds = _squared_norm(vectors - centroids[partial_distances.argmin(axis=1)])
    n_differences = partial_distances.size * coarse_end + vectors.size
    rows, clusters = np.nonzero(partial_distances <= upper_bounds[:, None])
    partial_distances = partial_distances[rows, clusters]
    for start, stop in pairwise(band_ends):
        partial_distances += _squared_norm(
            vectors[rows, start:stop] - centroids[clusters, start:stop]
        )
        n_differences += len(rows) * (stop - start)
        within_bound = partial_distances <= upper_bounds[rows]
        rows = rows[within_bound]
        clusters = clusters[within_bound]
        partial_distances = partial_distances[within_bound]

    all_rows = np.arange(len(vectors))
    min_distances = np.minimum.reduceat(
        partial_distances, np.searchsorted(rows, all_rows)
    )
    is_nearest = partial_distances == min_distances[rows]
    return NearestCentroids(
        clusters[is_nearest][np.searchsorted(rows[is_nearest], all_rows)],
        min_distances // width,
        n_differences,
    )


def _squared_norm(differences: np.ndarray) -> np.ndarray:
    return (differences * differences).sum(axis=-1)


def _filter_valid_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    return drop_null_vectors(vectors).where(F.size("vector") == dimensions)


def _search_batches(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, NearestCentroids]]:
    for batch in batches if len(centroids) else ():
        chunk_size = max(_PAIRS_PER_BATCH // len(centroids), 64)
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            matrix = to_padded_matrix(chunk["vector"], centroids.shape[1])
            yield chunk, matrix, nearest_centroids(matrix, centroids)


def _sum_members(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    sizes = np.zeros(len(centroids), dtype=np.int64)
    sums = np.zeros(centroids.shape, dtype=object)
    for _, matrix, nearest in _search_batches(batches, centroids):
        order = np.argsort(nearest.clusters)
        clusters, starts, counts = np.unique(
            nearest.clusters[order], return_index=True, return_counts=True
        )
        sorted_vectors = matrix[order].astype(
            select_exact_dtype(max_abs_value(matrix) * len(matrix))
        )
        sums[clusters] += np.add.reduceat(sorted_vectors, starts).astype(object)
        sizes[clusters] += counts
    nonempty_clusters = np.flatnonzero(sizes)
    columns = [
        nonempty_clusters,
        sizes[nonempty_clusters],
        pa.array(sums[nonempty_clusters].tolist(), pa.list_(pa.decimal128(38))),
    ]
    yield pa.record_batch(columns, names=["cluster", "size", "sums"])


def _update_centroids(centroids: np.ndarray, vectors: DataFrame) -> np.ndarray:
    """Return the centroids after one iteration. Collects one row per centroid component to the driver."""
    totals = (
        vectors.select("vector")
        .mapInArrow(
            partial(_sum_members, centroids=centroids),
            "cluster long, size long, sums array<decimal(38, 0)>",
        )
        .selectExpr("cluster", "size", "posexplode(sums) AS (component, sum)")
        .groupBy("cluster", "component")
        .sum("sum", "size")
    )
    new_centroids = centroids.copy()
    for cluster, component, total, size in totals.collect():
        new_centroids[cluster, component] = int(total) // size
    return new_centroids
