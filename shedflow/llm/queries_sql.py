"""Brute-force DuckDB reference SQL for queries in ``queries``. The tests compare the two implementations."""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

HARD_NEGATIVE_TRIPLES_SQL = """
WITH vectors AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT a.vec_id AS anchor_id, c.vec_id, a.label = c.label AS is_positive,
           list_dot_product(a.vector, c.vector)::BIGINT AS score
    FROM vectors a JOIN vectors c ON a.vec_id != c.vec_id
    WHERE a.vec_id % 100 = 0
), positives AS (
    SELECT * FROM scored WHERE is_positive
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT p.anchor_id, p.vec_id AS positive_id,
       (row_number() OVER (PARTITION BY p.anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id))::INTEGER AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n ON n.anchor_id = p.anchor_id
WHERE NOT n.is_positive AND 100 * n.score BETWEEN 80 * p.score AND 100 * p.score
QUALIFY rank <= 5
"""

EMBEDDING_CLUSTERS_SQL = """
WITH RECURSIVE vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), rounds AS (
    SELECT 0 AS done, list(vector ORDER BY sha256('1:' || vec_id))[:16] AS centroids FROM vectors
    UNION ALL
    SELECT done + 1, list_transform(centroids, lambda centroid, place: coalesce(means[place], centroid))
    FROM (
        SELECT done, centroids, map_from_entries(list((place, mean))) AS means
        FROM (
            SELECT done, centroids, place, list_transform(range(1, 65), lambda i: floor(
                list_sum(list_transform(members, lambda member: member[i])) / len(members))::BIGINT) AS mean
            FROM (
                SELECT done, centroids, list(vector) AS members, list_grade_up(list_transform(centroids,
                    lambda c: list_sum(list_transform(c, lambda x, i: (x - vector[i]) * (x - vector[i])))))[1] AS place
                FROM rounds, vectors
                WHERE done < 3
                GROUP BY ALL
            )
        )
        GROUP BY ALL
    )
), assigned AS (
    SELECT vec_id, centroids, list_transform(centroids,
               lambda c: list_sum(list_transform(c, lambda x, i: (x - vector[i]) * (x - vector[i])))) AS distances,
           list_min(distances)::BIGINT AS distance, list_position(distances, distance) AS place
    FROM rounds, vectors
    WHERE done = 3
)
SELECT vec_id, (place - 1)::INTEGER AS cluster, distance,
       (sum(distance) OVER (PARTITION BY place))::BIGINT AS cluster_inertia, (sum(distance) OVER ())::BIGINT AS inertia,
       sha256(array_to_string(centroids[place], ',')) AS centroid_sha256
FROM assigned
"""
