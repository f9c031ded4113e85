"""Bin-pack pieces into as few fixed-size sequences as possible, using large-item matching and then best fit.

A sequence holds at most two pieces longer than a third of its capacity. These are paired greedily, matching
the longest with the longest that still fits. Smaller pieces are then placed by best-fit decreasing: longest
first, each into the smallest gap that fits it.

Pieces of equal length are interchangeable, so the plan is built from the count per length and operates on runs
of identically filled sequences. The plan is global, but its size depends on the capacity rather than the corpus.
Spark assigns each piece a row number and joins it to the plan to find its position.
"""

import bisect
from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shedflow.llm.decisions import broadcast_if_small
from shedflow.operators.ordering import number_rows
from shedflow.sources.scratch import materialize_to_parquet


class Placement(NamedTuple):
    """Consecutively numbered pieces of equal length, assigned to consecutive sequences, ``each`` per sequence."""

    length: int
    first_number: int
    pieces: int
    first_sequence: int
    each: int
    offset: int


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both zero-based and gapless, to pieces ``(doc_id, piece, length)``.

    Existing columns with those two names are replaced, and all others are preserved. Every row is placed, including
    duplicates and null ids. Pieces of equal length are ordered by a hash of ``doc_id`` and ``piece``, so the result
    is deterministic. Empty input returns no rows. Raises ``ValueError`` for a length outside 1 to ``capacity``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    keyed = materialize_to_parquet(
        pieces.selectExpr(
            "struct(*) AS row",
            "length",
            "xxhash64(doc_id, piece) AS draw",
            "monotonically_increasing_id() AS row_no",
        )
    )
    counts = dict(keyed.groupBy("length").count().collect())
    if any(length is None or not 1 <= length <= capacity for length in counts):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    schema = pa.schema([(name, pa.int64()) for name in Placement._fields])
    plan = pa.Table.from_pylist(
        [placement._asdict() for placement in plan_packing(counts, capacity)], schema
    )
    assigned = (
        number_rows(keyed, ["length", "draw", "row_no"], "number")
        .join(F.broadcast(pieces.sparkSession.createDataFrame(plan)), "length")
        .withColumn("place", F.expr("number - first_number"))
        .where("place >= 0 AND place < pieces")
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + place DIV each AS sequence_id",
        "offset + place % each * length AS offset",
    )


def pack_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Place pieces ``(doc_id, piece, length, ids)`` with ``pack`` and return rows as ``assemble_sequences`` does.

    The pieces are materialized once. Only their lengths are counted and sorted; token ids are joined back afterwards.
    A piece that fills a whole sequence needs no aggregation, so only shorter pieces are grouped.
    """
    key = "monotonically_increasing_id() AS key"
    # Most token id bytes are zero or common values, which only a codec with entropy coding compresses well.
    materialized = materialize_to_parquet(
        pieces.selectExpr(key, "doc_id", "piece", "length", "ids"), compression="zstd"
    )
    positions = pack(materialized.drop("ids"), capacity).select(
        "key", "sequence_id", "offset"
    )
    packed = materialized.join(broadcast_if_small(positions), "key")
    single_piece_exprs = (
        "sequence_id",
        "length",
        "array(offset)",
        "array(doc_id)",
        "array(piece)",
        "ids",
    )
    single_piece_sequences = packed.where(f"length = {capacity}").selectExpr(
        *single_piece_exprs
    )
    return assemble_sequences(packed.where(f"length < {capacity}")).union(
        single_piece_sequences
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build training rows ``(sequence_id, length, offsets, doc_ids, pieces, ids)`` from packed pieces with ``ids``.

    The three arrays give the start offset and identity of each piece, as needed to build an attention mask.
    """
    parts = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, piece, ids))) AS parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts)
        .selectExpr(
            "sequence_id",
            "length",
            "parts.offset AS offsets",
            "parts.doc_id AS doc_ids",
            "parts.piece AS pieces",
            "aggregate(parts.ids, X'', (joined, part) -> concat(joined, part)) AS ids",
        )
    )


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements from the piece count per length. Pieces are numbered from 1, shortest first."""
    plan = _PackingPlan(counts, capacity)
    large_lengths = sorted(length for length in counts if 3 * length > capacity)
    while large_lengths:
        longest = large_lengths[-1]
        candidates = large_lengths[
            : bisect.bisect_right(large_lengths, capacity - longest)
        ]
        if candidates and candidates[-1] == longest and plan.left[longest] == 1:
            candidates.pop()
        matched_lengths = [longest, *candidates[-1:]]
        run = plan.open_run(
            min(
                plan.left[length] // matched_lengths.count(length)
                for length in matched_lengths
            )
        )
        for length in matched_lengths:
            run = plan.fill(run, length, each=1)
        plan.set_aside(run)
        large_lengths = [length for length in large_lengths if plan.left[length]]
    for length in sorted(counts, reverse=True):
        while remaining := plan.left[length]:
            run = plan.take_tightest(length) or plan.open_run(
                max(remaining // (capacity // length), 1)
            )
            # The best-fit gap remains the best fit until it has no room for another piece of this length.
            per_sequence = min(run.gap // length, remaining)
            n_sequences = min(run.size, remaining // per_sequence)
            plan.set_aside(
                _SequenceRun(run.first + n_sequences, run.size - n_sequences, run.gap)
            )
            plan.set_aside(
                plan.fill(run._replace(size=n_sequences), length, per_sequence)
            )
    return plan.placements


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity (``gap``)."""

    first: int
    size: int
    gap: int


class _PackingPlan:
    """Packing state: placements so far, unplaced piece counts by length (``left``), and runs with spare capacity."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self.left = dict(counts)
        self._capacity = capacity
        self._sequences = 0
        self._gaps: list[int] = []
        self._runs: dict[int, list[_SequenceRun]] = defaultdict(list)
        self._end_numbers, end = {}, 1
        for length in sorted(counts):
            self._end_numbers[length] = end = end + counts[length]

    def open_run(self, size: int) -> _SequenceRun:
        self._sequences += size
        return _SequenceRun(self._sequences - size, size, self._capacity)

    def fill(self, run: _SequenceRun, length: int, each: int) -> _SequenceRun:
        first_number = self._end_numbers[length] - self.left[length]
        self.placements.append(
            Placement(
                length,
                first_number,
                run.size * each,
                run.first,
                each,
                self._capacity - run.gap,
            )
        )
        self.left[length] -= run.size * each
        return run._replace(gap=run.gap - each * length)

    def set_aside(self, run: _SequenceRun) -> None:
        if run.size and run.gap:
            if not self._runs[run.gap]:
                bisect.insort(self._gaps, run.gap)
            self._runs[run.gap].append(run)

    def take_tightest(self, length: int) -> _SequenceRun | None:
        index = bisect.bisect_left(self._gaps, length)
        if index == len(self._gaps):
            return None
        run = self._runs[self._gaps[index]].pop()
        if not self._runs[run.gap]:
            del self._gaps[index]
        return run
