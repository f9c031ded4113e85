import hashlib
import math
import random

import duckdb
import numpy as np
import pytest

from shedflow.llm import queries
from shedflow.llm.clustering import (
    assign_clusters,
    cluster_vectors,
    nearest_centroids,
    walsh_hadamard,
)
from shedflow.llm.queries_sql import EMBEDDING_CLUSTERS_SQL
from tests.comparing import assert_same_rows
from tests.llm.samples import make_df

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"
MAX_INT64 = 2**63 - 1


def find_nearest_centroid(
    vector: list[int], centroids: list[list[int]]
) -> tuple[int, int]:
    return min(
        (sum((a - b) ** 2 for a, b in zip(vector, centroid)), n)
        for n, centroid in enumerate(centroids)
    )


def brute_force_kmeans(
    rows: list[tuple], k: int, rounds: int
) -> tuple[list[tuple], list[tuple]]:
    ranked = sorted(
        (hashlib.sha256(b"1:%d" % vec_id).hexdigest(), vector)
        for vec_id, vector in rows
    )
    centroids = [vector for _, vector in ranked[:k]]
    for _ in range(rounds):
        groups = [
            [
                vector
                for _, vector in rows
                if find_nearest_centroid(vector, centroids)[1] == n
            ]
            for n in range(len(centroids))
        ]
        centroids = [
            [sum(column) // len(group) for column in zip(*group)] or previous
            for group, previous in zip(groups, centroids)
        ]
    assignments = [
        (vec_id, *find_nearest_centroid(vector, centroids)) for vec_id, vector in rows
    ]
    distances_by_cluster = [
        [distance for _, distance, cluster in assignments if cluster == n]
        for n in range(len(centroids))
    ]
    inertia = min(sum(map(sum, distances_by_cluster)), MAX_INT64)
    return (
        [
            (vec_id, cluster, min(distance, MAX_INT64))
            for vec_id, distance, cluster in assignments
        ],
        [
            (n, centroids[n], len(distances), min(sum(distances), MAX_INT64), inertia)
            for n, distances in enumerate(distances_by_cluster)
        ],
    )


def test_walsh_hadamard_is_orthogonal_and_sequency_ordered():
    basis = walsh_hadamard(np.eye(64, dtype=np.int64)).T
    assert set(basis.ravel()) == {-1, 1}
    assert (basis @ basis.T == 64 * np.eye(64)).all()
    assert (np.diff(basis) != 0).sum(axis=1).tolist() == list(range(64))


def test_prunes_distant_centroids_early_but_keeps_ties():
    rng = np.random.default_rng(1)
    centroids = np.repeat(rng.integers(-50, 50, (16, 64)), 2, axis=0)
    vectors = centroids[rng.integers(0, 32, 300)] + rng.integers(-2, 3, (300, 64))
    result = nearest_centroids(vectors, centroids)
    assert list(zip(result.distances, result.clusters)) == [
        find_nearest_centroid(vector, centroids.tolist()) for vector in vectors.tolist()
    ]
    assert result.differences < vectors.size * len(centroids) / 4


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    ("dimensions", "largest"), [(64, 40), (3, 1), (1, 9), (6, 2**62)]
)
def test_clusters_match_brute_force_with_ties_and_invalid_rows(
    spark, dimensions, largest
):
    rng = random.Random(dimensions)
    rows = [
        (n, [rng.randint(-largest, largest) for _ in range(dimensions)])
        for n in range(-10, 80)
    ]
    rows += [*rows[:10], *((n, rows[0][1]) for n in range(100, 150))]
    valid_vector = [1] * dimensions
    invalid_rows = [
        (None, valid_vector),
        (200, None),
        (201, [*valid_vector[1:], None]),
        (202, []),
        (203, valid_vector * 500),
    ]
    result = cluster_vectors(
        make_df(spark, rows + invalid_rows, VECTORS_SCHEMA),
        k=7,
        rounds=2,
        dimensions=dimensions,
    )
    for result_df, expected in zip(result, brute_force_kmeans(rows, 7, 2)):
        assert_same_rows(result_df, expected)


def test_caps_centroids_at_vector_count_and_keeps_empty_clusters(spark):
    result = cluster_vectors(
        make_df(spark, [(1, [-3, 1]), (2, [-3, 1])], VECTORS_SCHEMA),
        dimensions=2,
        rounds=1,
    )
    assert_same_rows(result.clusters, [(0, [-3, 1], 2, 0, 0), (1, [-3, 1], 0, 0, 0)])


def test_new_vectors_are_assigned_to_given_centroids(spark):
    result = assign_clusters(
        make_df(spark, [(1, [0, 0]), (2, [-4, 0])], VECTORS_SCHEMA),
        np.array([[2, 0], [-2, 0]]),
    )
    assert_same_rows(result.members, [(1, 0, 4), (2, 1, 4)])


def test_query_returns_no_rows_without_valid_embeddings(spark, tmp_path):
    rows = [
        (1, None),
        (2, [0.5] * 63),
        (3, [math.nan] * 64),
        (4, [math.inf] * 64),
        (5, [None] * 64),
    ]
    make_df(spark, rows, "vec_id bigint, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert queries.embedding_clusters(spark, str(tmp_path)).isEmpty()


def test_query_matches_reference_sql(spark, corpus):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus}/embeddings.parquet").create_view("embeddings")
        assert_same_rows(
            queries.embedding_clusters(spark, corpus),
            conn.sql(EMBEDDING_CLUSTERS_SQL).fetchall(),
        )
