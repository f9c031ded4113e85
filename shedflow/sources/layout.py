"""File layout of the large tables, designed so that processing a few orders reads and writes only a few files.

Rows are sorted by owner id and written to files of roughly one row group each. Parquet statistics then identify the
row groups and pages that may contain an id, and ``KeyRanges`` turns a table of ids into a predicate that is pushed
down to the scan. The high-water marks used to allocate new ids are collected as observed metrics during the write.
"""

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr, struct

from shedflow.functions.sql import Sql, literal
from shedflow.operators.joins import lookup_join
from shedflow.vocabulary import ORDER

type Marks = dict[str, int | str | None]

SORT_KEYS = {
    "posts": ["id"],
    "postmeta": ["post_id", "meta_id"],
    "order_items": ["order_item_id"],
    "order_itemmeta": ["order_item_id", "meta_id"],
    "id_map": ["entity", "old_id"],
    "result_writes": ["item_id"],
}
# Tables whose sort key uniquely identifies a row.
UNIQUE_SORT_KEY_TABLES = SORT_KEYS.keys() - {"result_writes"}

# High-water mark expressions per table. Timestamps are stored as strings, which sort in the same order.
HIGH_WATER_MARK_EXPRS: dict[str, dict[str, Sql]] = {
    "posts": {
        "id": "max(id)",
        "order_time": f"string(max(IF(post_type = {literal(ORDER)}, post_date_gmt, NULL)))",
    },
    "postmeta": {"id": "max(meta_id)"},
    "order_items": {"id": "max(order_item_id)"},
    "order_itemmeta": {"id": "max(meta_id)"},
    "id_map": {
        entity: f"max(IF(entity = '{entity}', new_id, NULL))"
        for entity in ("post", "item")
    },
}

_ROWS_PER_FILE = 1_000_000
_MAX_RANGES = 64
_MAX_COLLECTED_ROWS = 1 << 16
# Tens of megabytes as a hash table with two ids per entry.
_MAX_BROADCAST_KEYS = 500_000
# A block is a run of consecutive rows in a file. At one bit per row, its bitmap uses as much memory as a few keys.
_BLOCK_ROWS = 2048
_KEYS_PER_BLOCK = 5
_BLOCK_KEY = ["_file", "_block"]
# A smaller gap between two keys is unlikely to span a whole Parquet page, so it allows no data skipping.
_MIN_GAP = 256
# Every range is evaluated for every scanned row. Gaps below _SMALL_GAP_FRACTION of the covered span are therefore
# excluded only if together they skip at least _MIN_SKIPPED_FRACTION of it.
_SMALL_GAP_FRACTION = 1 / 256
_MIN_SKIPPED_FRACTION = 1 / 16


class Part(NamedTuple):
    """A newly written folder and any metrics observed during the write."""

    path: str
    is_empty: bool = False
    marks: Marks | None = None


class KeyRanges(NamedTuple):
    """A small set of inclusive ranges that tightly covers any number of integer keys."""

    lows: list[int]
    highs: list[int]

    @classmethod
    def of(cls, keys: DataFrame) -> "KeyRanges":
        """Build ranges over a column's non-null values, split at the widest gaps. Large key sets are bucketed first."""
        keys = keys.toDF("key").where("key IS NOT NULL")
        lows = highs = keys.limit(_MAX_COLLECTED_ROWS + 1).toArrow()["key"]
        if len(lows) > _MAX_COLLECTED_ROWS:
            min_key, max_key = keys.selectExpr("min(key)", "max(key)").first()
            bucket = expr(
                f"shiftright(bigint(key), {((max_key - min_key) // _MAX_COLLECTED_ROWS).bit_length()})"
            )
            _, lows, highs = (
                keys.groupBy(bucket)
                .agg(expr("min(key)"), expr("max(key)"))
                .toArrow()
                .columns
            )
        lows, highs = (np.unique(bounds.to_numpy()) for bounds in (lows, highs))
        gaps = lows[1:].astype(float) - highs[:-1]
        widest_indices = np.sort(np.argsort(-gaps)[: _MAX_RANGES - 1])
        splits = widest_indices[gaps[widest_indices] >= _MIN_GAP]
        covered_span = (highs[-1:].astype(float) - lows[:1]).sum() - gaps[splits].sum()
        is_small_gap = gaps[splits] < covered_span * _SMALL_GAP_FRACTION
        if gaps[splits[is_small_gap]].sum() < covered_span * _MIN_SKIPPED_FRACTION:
            splits = splits[~is_small_gap]
        return cls(
            np.append(lows[:1], lows[splits + 1]).tolist(),
            np.append(highs[splits], highs[-1:]).tolist(),
        )

    def hold(self, column: str) -> Sql:
        """Return a predicate that checks whether the column is in any range and can be pushed down to a Parquet scan."""
        predicates = [
            f"{column} >= {low}L AND {column} <= {high}L" for low, high in zip(*self)
        ]
        return f"({' OR '.join(predicates) or 'false'})"

    def fit_bitmap(self) -> bool:
        """Return whether a bitmap of the ranges, packed into 64-bit words, is small enough to broadcast."""
        return (
            sum((high >> 6) - (low >> 6) + 1 for low, high in zip(*self))
            <= _MAX_BROADCAST_KEYS
        )

    def matching(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        """Semi-join ``rows`` with a single column of keys that fall within the ranges.

        If ``fit_bitmap`` is true, the keys are broadcast as a bitmap, so no rows are shuffled regardless of key skew.
        """
        (join_key,) = keys.columns
        if not self.fit_bitmap():
            return lookup_join(rows, keys, join_key, "left_semi")
        word = f"shiftright(bigint({join_key}), 6)"
        bit = f"int({join_key} & 63)"
        bitmap = keys.groupBy(expr(f"{word} AS _word")).agg(
            expr(f"bit_or(shiftleft(1L, {bit})) AS _keys")
        )
        return rows.join(
            broadcast(bitmap),
            expr(f"{word} = _word AND getbit(_keys, {bit}) = 1"),
            "left_semi",
        )


def get_max_rows_per_file(spark: SparkSession) -> int:
    """Return the session's row limit per file, or a default if unset, since changing one row rewrites its whole file."""
    return int(spark.conf.get("spark.sql.files.maxRecordsPerFile")) or _ROWS_PER_FILE


def high_water_mark_columns(name: str) -> list[Column]:
    """Return the aggregate columns for a table's high-water marks. Most tables have none."""
    return [
        expr(f"{agg_expr} AS {mark}")
        for mark, agg_expr in HIGH_WATER_MARK_EXPRS.get(name, {}).items()
    ]


def write_part(
    name: str, rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> Part:
    """Write rows to Parquet. For unpartitioned tables with ``SORT_KEYS``, sort without a shuffle and collect metrics."""
    if partition_by or name not in SORT_KEYS:
        rows.write.partitionBy(*partition_by).parquet(path)
        return Part(path)
    observation = Observation()
    metrics = [expr("count(*) AS rows"), *high_water_mark_columns(name)]
    sorted_df = rows.sortWithinPartitions(*SORT_KEYS[name]).observe(
        observation, *metrics
    )
    sorted_df.write.option(
        "maxRecordsPerFile", get_max_rows_per_file(rows.sparkSession)
    ).parquet(path)
    marks = observation.get
    return Part(path, marks.pop("rows") == 0, marks)


def with_row_positions(scan: DataFrame) -> DataFrame:
    """Add each row's position to a Parquet scan: its ``_file``, ``_block`` and offset within the block (``_place``)."""
    block = f"_metadata.row_index DIV {_BLOCK_ROWS} AS _block"
    offset = f"_metadata.row_index % {_BLOCK_ROWS} AS _place"
    return scan.selectExpr("*", "_metadata.file_path AS _file", block, offset)


def aggregate_by_block(name: str, positions_df: DataFrame) -> DataFrame:
    """Aggregate ``with_row_positions`` output per block: count of ``rows``, high-water marks and a ``_bits`` bitmap."""
    bit_mask = "shiftleft(1L, int(_place % 64))"
    words = ", ".join(
        f"bit_or(IF(_place DIV 64 = {word}, {bit_mask}, 0L))"
        for word in range(_BLOCK_ROWS // 64)
    )
    aggregates = (
        expr("count(*) AS rows"),
        *high_water_mark_columns(name),
        expr(f"array({words}) AS _bits"),
    )
    return positions_df.groupBy(*_BLOCK_KEY).agg(*aggregates)


def aggregate_by_file(name: str, blocks: DataFrame) -> DataFrame:
    """Roll up ``aggregate_by_block`` output per ``_file``: counts of ``blocks`` and ``rows``, and high-water marks."""
    mark_exprs = (
        f"max({mark}) AS {mark}" for mark in HIGH_WATER_MARK_EXPRS.get(name, ())
    )
    return blocks.groupBy("_file").agg(
        *map(expr, ("count(*) AS blocks", "sum(rows) AS rows", *mark_exprs))
    )


def can_broadcast_deletion_vectors(num_blocks: int) -> bool:
    """Return whether the deletion vectors for ``num_blocks`` blocks are small enough to broadcast."""
    return num_blocks * _KEYS_PER_BLOCK <= _MAX_BROADCAST_KEYS


def apply_deletion_vectors(scan: DataFrame, blocks: DataFrame) -> DataFrame:
    """Filter out the rows flagged in the ``aggregate_by_block`` bitmaps. No rows are shuffled, so order is preserved."""
    with_bitmaps = with_row_positions(scan).join(
        broadcast(blocks.select(*_BLOCK_KEY, "_bits")), _BLOCK_KEY, "left"
    )
    is_not_deleted = (
        "_bits IS NULL OR getbit(_bits[int(_place DIV 64)], int(_place % 64)) = 0"
    )
    return with_bitmaps.where(is_not_deleted).select(*scan.columns)


def exclude_deleted_rows(
    name: str, rows: DataFrame, lost: DataFrame, count: int
) -> DataFrame:
    """Remove the ``count`` deleted rows in ``lost``, keeping the rest clustered by their unique ``SORT_KEYS``.

    A shuffle join would scatter every id range across all new files and defeat data skipping. Small key sets
    therefore use a broadcast anti-join. Large ones are unioned with the rows as tombstones and range-partitioned, so
    a single shuffle both deletes and clusters rows, and distributes an owner with many rows across multiple tasks.
    """
    sort_keys = SORT_KEYS[name]
    if count <= _MAX_BROADCAST_KEYS:
        return rows.join(
            broadcast(lost.select(*sort_keys)), sort_keys, "left_anti"
        ).select(*rows.columns)
    with_tombstones = rows.unionByName(
        lost.selectExpr(*sort_keys, "true AS _mark"), allowMissingColumns=True
    ).repartitionByRange(*sort_keys)
    is_deleted = f"max(_mark) OVER (PARTITION BY {', '.join(sort_keys)}) AS _is_lost"
    return (
        with_tombstones.selectExpr("*", is_deleted)
        .where("_is_lost IS NULL")
        .select(*rows.columns)
    )


def compute_high_water_marks(tables: dict[str, DataFrame]) -> dict[str, Marks]:
    """Compute high-water marks for tables written elsewhere, in one job that reads only the required columns."""
    mark_dfs = [
        df.select(struct(*high_water_mark_columns(name)).alias(name))
        for name, df in tables.items()
    ]
    mark_rows = (
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), mark_dfs
        ).collect()
        if mark_dfs
        else []
    )
    return {
        name: row[name].asDict()
        for row in mark_rows
        for name in tables
        if row[name] is not None
    }


def update_high_water_marks(
    before: Marks | None, lost: Sequence[Marks], gained: Marks | None
) -> Marks | None:
    """Return a table's high-water marks after a write, or None if they are unknown.

    They become unknown when a row holding a mark is deleted and no row with an equal or higher value is added.
    """
    if before is None or gained is None:
        return None
    after = {
        mark: max(
            (m for m in (before.get(mark), gained[mark]) if m is not None), default=None
        )
        for mark in gained
    }
    is_invalidated = any(
        deleted[mark] == after[mark] != gained[mark]
        for deleted in lost
        for mark in after
    )
    return None if is_invalidated else after
