"""Exact top-k inner product search using the No Random Access (NRA) algorithm.

Based on Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware", 2003. Each shard of vectors
is indexed as one sorted list per dimension. The lists are scanned sequentially, from both ends because query
components can have either sign. An unread component lies between the last values read from each end, which
gives every score a lower and an upper bound. A query terminates once no row outside its top k has an upper
bound that reaches the k-th lower bound. Exact scores are then computed for the top k, and Spark merges the
per-shard results.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shedflow.llm.vectors import (
    to_padded_matrix,
    drop_null_vectors,
    max_vector_length,
    max_abs_value,
    clip_to_int64,
    encode_sort_keys,
)
from shedflow.sources.scratch import materialize_to_parquet

# Scan depths, as fractions of each list, at which the bounds are checked.
_CHECKPOINTS = (1 / 16, 1 / 2, 3 / 4, 7 / 8, 15 / 16, 63 / 64, 1)
_QUERIES_PER_BATCH = 32


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    shard_size: int = 8192,
    block_size: int = 8192,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for up to ``k`` highest inner products per query.

    Both inputs are ``(vec_id, vector)`` rows of integers. Ties go to the smaller id, and vectors with the
    query's own id are excluded. Rows containing any null are dropped; duplicate rows are kept. Shorter vectors
    are zero-padded. Ranks are exact at any magnitude, but scores are clipped to the 64-bit range. If either
    input is empty, so is the result. Each task processes about ``shard_size`` vectors and ``block_size``
    queries.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = materialize_to_parquet(
        drop_null_vectors(queries).withColumn(
            "query_no", F.monotonically_increasing_id()
        )
    )
    vectors = materialize_to_parquet(
        drop_null_vectors(vectors).withColumn("row_no", F.monotonically_increasing_id())
    )
    num_shards = max(math.ceil(vectors.count() / shard_size), 1)
    num_blocks = max(math.ceil(queries.count() / block_size), 1)
    replicated_queries = queries.selectExpr(
        "*",
        f"pmod(xxhash64(query_no), {num_blocks}) AS block",
        f"explode(sequence(0L, {num_shards - 1})) AS shard",
    )
    replicated_vectors = vectors.selectExpr(
        "*",
        f"pmod(xxhash64(row_no), {num_shards}) AS shard",
        f"explode(sequence(0L, {num_blocks - 1})) AS block",
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard.sort_by("vec_id"), k)

    cogrouped = replicated_queries.groupBy("shard", "block").cogroup(
        replicated_vectors.groupBy("shard", "block")
    )
    shard_top_k = cogrouped.applyInArrow(
        search,
        "query_no bigint, query_id bigint, vec_id bigint, score bigint, exact binary",
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_no ORDER BY exact DESC, vec_id) AS rank"
    )
    return shard_top_k.selectExpr("query_id", rank_expr, "vec_id", "score").where(
        f"rank <= {k}"
    )


class SortedLists:
    """One list of ``(row, value)`` per dimension, sorted by value, with sequential access only."""

    def __init__(self, vectors: np.ndarray):
        self._rows = np.argsort(vectors, axis=0)
        self._values = np.take_along_axis(vectors, self._rows, axis=0)
        self._is_read = np.zeros(vectors.shape, dtype=bool)
        self.seen = np.zeros_like(vectors)
        self.depth = 0

    def read_to(self, fraction: float) -> None:
        """Advance the scan from both ends until ``fraction`` of each list has been read."""
        size = len(self._rows)
        depth = math.ceil(fraction * size / 2)
        for entries in (
            slice(self.depth, depth),
            slice(size - depth, size - self.depth),
        ):
            np.put_along_axis(
                self.seen, self._rows[entries], self._values[entries], axis=0
            )
            np.put_along_axis(self._is_read, self._rows[entries], True, axis=0)
        self.depth = depth

    def ranges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds for each component of each row, given the entries read so far."""
        lower = self._values[self.depth - 1]
        upper = self._values[-self.depth]
        return np.where(self._is_read, self.seen, lower), np.where(
            self._is_read, self.seen, upper
        )


def find_top_k_rows(
    lists: SortedLists,
    ids: np.ndarray,
    queries: np.ndarray,
    query_ids: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Scan the lists until every query's top ``k`` rows are resolved, yielding ``(query indices, row indices)``.

    Ties go to the earlier row: the row index is encoded in the bounds as a tiebreaker, so no two are ever equal.
    """
    all_rows = np.arange(len(ids))
    batches = np.array_split(
        np.arange(len(queries)), math.ceil(len(queries) / _QUERIES_PER_BATCH)
    )
    active_batches = [(query_indices, all_rows) for query_indices in batches]
    for fraction in _CHECKPOINTS:
        lists.read_to(fraction)
        lower, upper = lists.ranges()
        midpoints = (lower + upper) * len(ids)
        radii = (upper - lower) * len(ids)
        unresolved = []
        for query_indices, candidates in active_batches:
            score_midpoint = (
                queries[query_indices] @ midpoints[candidates].T - candidates
            )
            score_radius = abs(queries[query_indices]) @ radii[candidates].T
            is_self_match = query_ids[query_indices, None] == ids[candidates]
            score_midpoint[is_self_match] = -math.inf
            kth_index = max(len(candidates) - k, 0)
            kth_lower_bound = np.partition(
                score_midpoint - score_radius, kth_index, axis=1
            )[:, kth_index, None]
            can_qualify = (
                score_midpoint + score_radius >= kth_lower_bound
            ) & ~is_self_match
            is_resolved = can_qualify.sum(axis=1) <= k
            resolved_indices, top_indices = np.nonzero(can_qualify[is_resolved])
            yield query_indices[is_resolved][resolved_indices], candidates[top_indices]
            if not is_resolved.all():
                unresolved.append(
                    (
                        query_indices[~is_resolved],
                        candidates[can_qualify[~is_resolved].any(axis=0)],
                    )
                )
        if not (active_batches := unresolved):
            return


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    query_indices = row_indices = scores = np.zeros(0, dtype=np.int64)
    if len(block) and len(shard):
        queries, vectors = _as_matrices(block["vector"], shard["vector"])
        lists = SortedLists(vectors)
        matches = find_top_k_rows(
            lists, shard["vec_id"].to_numpy(), queries, block["vec_id"].to_numpy(), k
        )
        query_indices, row_indices = map(np.concatenate, zip(*matches))
        lists.read_to(1)
        scores = sum(
            queries[query_indices, dim] * lists.seen[row_indices, dim]
            for dim in range(queries.shape[1])
        )
    return pa.table(
        {
            "query_no": block["query_no"].take(query_indices),
            "query_id": block["vec_id"].take(query_indices),
            "vec_id": shard["vec_id"].take(row_indices),
            "score": clip_to_int64(scores),
            "exact": encode_sort_keys(scores),
        }
    )


def _as_matrices(
    queries: pa.ChunkedArray, vectors: pa.ChunkedArray
) -> list[np.ndarray]:
    """Convert both inputs to equal-width matrices: float64 if it holds every bound exactly, else Python integers."""
    width = max_vector_length(queries, vectors)
    matrices = to_padded_matrix(queries, width), to_padded_matrix(vectors, width)
    max_bound = 8 * max_abs_value(*matrices) ** 2 * width * len(vectors)
    return [
        matrix.astype(np.float64 if max_bound < 2**53 else object)
        for matrix in matrices
    ]
