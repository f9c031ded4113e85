"""Mine hard negatives: rows with a different label that score almost as high against an anchor as its positives.

Each (anchor block, candidate shard) pair is processed by one task, which scores it tile by tile with Strassen
multiplication and keeps only top-k heaps. The global top-k is contained in the per-shard top-k results, so Spark
only has to merge those heaps. The first pass builds one heap of positives per anchor, within each label.
The second builds one heap of negatives per positive, from the score window just below that positive's score.
"""

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shedflow.functions.sql import Sql
from shedflow.llm import strassen
from shedflow.llm.vectors import (
    to_padded_matrix,
    drop_null_vectors,
    select_exact_dtype,
    decode_sort_keys,
    max_vector_length,
    max_abs_value,
    clip_to_int64,
    encode_sort_keys,
)
from shedflow.operators.joins import lookup_join
from shedflow.operators.measures import measure
from shedflow.sources.scratch import materialize_to_parquet

_TILE_ANCHORS, _TILE_CANDIDATES = 128, 1024
_HEAP_ENTRY_SCHEMA = (
    "row_no bigint, heap_no int, found_id bigint, score bigint, exact_score binary"
)


class Heaps(NamedTuple):
    """Bounded heaps stored as parallel arrays, sorted by heap and then by descending score."""

    heap: np.ndarray = np.zeros(0, dtype=np.int64)
    row: np.ndarray = np.zeros(0, dtype=np.int64)
    score: np.ndarray = np.zeros(0, dtype=np.int64)

    def merged(self, other: "Heaps", size: int) -> "Heaps":
        """Merge with ``other``, which may be unsorted. Keep each heap's top ``size`` scores, breaking ties by lowest row."""
        heap, row, score = map(np.concatenate, zip(self, other))
        order = np.lexsort((row, -score, heap))
        top_indices = order[
            np.arange(len(order)) - np.searchsorted(heap[order], heap[order]) < size
        ]
        return Heaps(heap[top_indices], row[top_indices], score[top_indices])

    def worst_of_full(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and minimum scores of the heaps that hold ``size`` entries."""
        is_min = (
            np.arange(len(self.heap)) - np.searchsorted(self.heap, self.heap)
            == size - 1
        )
        return self.heap[is_min], self.score[is_min]


def mine_hard_negatives(
    anchors: DataFrame,
    vectors: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 5,
    window: tuple[int, int] = (80, 100),
    shard_size: int = 8192,
    block_size: int = 8192,
) -> DataFrame:
    """Return training triplets ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Both inputs have rows ``(vec_id, vector, label)`` with integer vectors. Candidates are ranked by descending inner
    product with the anchor, breaking ties by lowest id. An anchor's positives are its top ``n_positives`` rows with the
    same label. Each positive is paired with the top ``n_negatives`` rows of other labels that score within ``window``,
    an inclusive percentage range of the positive's score. The window is empty if that score is negative.

    Rows with any null and candidates with the anchor's id are excluded; duplicate rows are kept. Shorter
    vectors are zero-padded. Ranks and windows are exact at any magnitude, but reported scores are clipped to
    the int64 range. Positives without negatives produce no rows, and empty input produces empty output.
    Each task holds about ``shard_size`` candidates and ``block_size`` anchors, regardless of label skew.
    """
    if min(n_positives, n_negatives) < 1:
        raise ValueError("n_positives and n_negatives must be positive")
    anchors, vectors = _add_row_ids(anchors), _add_row_ids(vectors)
    tagged_labels = anchors.selectExpr("label", "true AS is_anchor").union(
        vectors.selectExpr("label", "false")
    )
    label_counts = materialize_to_parquet(
        tagged_labels.groupBy("label").agg(
            F.expr("count_if(is_anchor) AS anchors"),
            F.expr("count_if(NOT is_anchor) AS rows"),
        )
    )

    label_grids = label_counts.where("anchors > 0 AND rows > 0").selectExpr(
        "label",
        f"ceil(anchors / {block_size}) AS blocks",
        f"ceil(rows / {shard_size}) AS shards",
    )
    inputs_with_grids = (
        lookup_join(side, label_grids, "label") for side in (anchors, vectors)
    )
    positives = _search_all_shards(
        *inputs_with_grids,
        "label",
        partial(_find_positives, size=n_positives),
        n_positives,
    )
    positives_agg = "sort_array(collect_list(struct(rank, found_id, score, exact_score))) AS positives"
    anchors = materialize_to_parquet(
        anchors.join(positives.groupBy("row_no").agg(F.expr(positives_agg)), "row_no")
    )

    totals = measure(
        label_counts, anchors="greatest(sum(anchors), 1)", rows="greatest(sum(rows), 1)"
    )
    n_blocks = math.ceil(totals.anchors / block_size)
    n_shards = math.ceil(totals.rows / shard_size)
    global_grid = (f"{n_blocks}L AS blocks", f"{n_shards}L AS shards")
    query_anchors = anchors.selectExpr(
        "* EXCEPT (positives)", "positives.exact_score AS positive_scores", *global_grid
    )
    search = partial(_find_negatives, size=n_negatives, window=window)
    negatives = _search_all_shards(
        query_anchors,
        vectors.selectExpr("*", *global_grid),
        "'all'",
        search,
        n_negatives,
    )
    return negatives.join(anchors, "row_no").selectExpr(
        "vec_id AS anchor_id",
        "positives[heap_no].found_id AS positive_id",
        "rank",
        "found_id AS negative_id",
        "positives[heap_no].score AS positive_score",
        "score AS negative_score",
    )


def _add_row_ids(vectors: DataFrame) -> DataFrame:
    valid_vectors = drop_null_vectors(vectors, "string(label) AS label").where(
        "label IS NOT NULL"
    )
    return materialize_to_parquet(
        valid_vectors.withColumn("row_no", F.monotonically_increasing_id())
    )


def _search_all_shards(
    anchors: DataFrame,
    vectors: DataFrame,
    grid_key: Sql,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    size: int,
) -> DataFrame:
    """Search each cell of the ``blocks`` by ``shards`` grid per ``grid_key``, then merge and rank the cells' heaps."""

    def group_by_cell(
        rows: DataFrame, hash_axis: str, replication_axis: str
    ) -> GroupedData:
        cell_exprs = (
            f"pmod(xxhash64(row_no), {hash_axis}s) AS {hash_axis}",
            f"explode(sequence(0L, {replication_axis}s - 1)) AS {replication_axis}",
        )
        replicated = rows.selectExpr(
            "* EXCEPT (blocks, shards)", f"{grid_key} AS grid", *cell_exprs
        )
        return replicated.groupBy("grid", "block", "shard")

    def search_cell(block: pa.Table, shard: pa.Table) -> pa.Table:
        return search(block, shard.sort_by("vec_id"))

    cells = group_by_cell(anchors, "block", "shard").cogroup(
        group_by_cell(vectors, "shard", "block")
    )
    entries = cells.applyInArrow(search_cell, _HEAP_ENTRY_SCHEMA)
    rank = "row_number() OVER (PARTITION BY row_no, heap_no ORDER BY exact_score DESC, found_id) AS rank"
    return entries.selectExpr("*", rank).where(f"rank <= {size}")


def _find_positives(block: pa.Table, shard: pa.Table, size: int) -> pa.Table:
    unbounded = np.full(len(block), math.inf, dtype=object)
    return _fill_heaps(
        block,
        shard,
        np.arange(len(block)),
        (-unbounded, unbounded),
        size,
        same_label=True,
    )


def _find_negatives(
    block: pa.Table, shard: pa.Table, size: int, window: tuple[int, int]
) -> pa.Table:
    encoded_scores = block["positive_scores"].combine_chunks()
    anchor_indices = encoded_scores.value_parent_indices().to_numpy()
    positive_scores = decode_sort_keys(encoded_scores.flatten())
    score_bounds = (
        -(-window[0] * positive_scores // 100),
        window[1] * positive_scores // 100,
    )
    return _fill_heaps(
        block, shard, anchor_indices, score_bounds, size, same_label=False
    )


def _fill_heaps(
    block: pa.Table,
    shard: pa.Table,
    anchor_indices: np.ndarray,
    score_bounds: tuple[np.ndarray, ...],
    size: int,
    same_label: bool,
) -> pa.Table:
    """Return the top ``size`` entries within ``score_bounds`` for each element of the ascending ``anchor_indices``."""
    width = max_vector_length(block["vector"], shard["vector"])
    anchors = to_padded_matrix(block["vector"], width)
    candidates = to_padded_matrix(shard["vector"], width)
    score_limit = max_abs_value(anchors) * max_abs_value(candidates) * width + 1
    dtype = select_exact_dtype(score_limit)
    anchors = anchors.astype(dtype)
    candidates = candidates.astype(dtype)
    lower_bounds, upper_bounds = (
        np.clip(bounds, -score_limit, score_limit).astype(dtype)
        for bounds in score_bounds
    )
    anchor_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    unique_labels = shard["label"].unique()
    anchor_labels, candidate_labels = (
        pc.index_in(side["label"], unique_labels).fill_null(-1).to_numpy()
        for side in (block, shard)
    )

    tile_heaps = [Heaps()]
    for anchor_start in range(0, len(anchors), _TILE_ANCHORS):
        anchor_slice = slice(anchor_start, anchor_start + _TILE_ANCHORS)
        heaps = Heaps()
        heap_ids = np.arange(
            *np.searchsorted(anchor_indices, [anchor_slice.start, anchor_slice.stop])
        )
        for candidate_start in range(0, len(candidates), _TILE_CANDIDATES):
            candidate_slice = slice(candidate_start, candidate_start + _TILE_CANDIDATES)
            scores = strassen.multiply(
                anchors[anchor_slice], candidates[candidate_slice].T
            )[anchor_indices[heap_ids] - anchor_start]
            eligible = (
                anchor_labels[anchor_slice, None] == candidate_labels[candidate_slice]
            ) == same_label
            eligible &= anchor_ids[anchor_slice, None] != candidate_ids[candidate_slice]
            is_match = (
                eligible[anchor_indices[heap_ids] - anchor_start]
                & (lower_bounds[heap_ids, None] <= scores)
                & (scores <= upper_bounds[heap_ids, None])
            )
            heap, row = np.nonzero(is_match)
            heaps = heaps.merged(
                Heaps(heap_ids[heap], candidate_start + row, scores[heap, row]), size
            )
            # Candidates are sorted by id, so later ones lose ties and must exceed a full heap's minimum score.
            full_heap_ids, min_scores = heaps.worst_of_full(size)
            lower_bounds[full_heap_ids] = min_scores + 1
        tile_heaps.append(heaps)

    heap, row, score = map(np.concatenate, zip(*tile_heaps))
    return pa.table(
        {
            "row_no": block["row_no"].take(anchor_indices[heap]),
            "heap_no": (
                heap - np.searchsorted(anchor_indices, anchor_indices[heap])
            ).astype(np.int32),
            "found_id": candidate_ids[row],
            "score": clip_to_int64(score),
            "exact_score": encode_sort_keys(score),
        }
    )
