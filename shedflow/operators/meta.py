"""Read and update the key-value tables ``postmeta`` and ``order_itemmeta``.

An owner (a post or order item) may have duplicate keys. A *lookup* returns the value of the row with the
lowest ``meta_id``, or an empty string if that value is null or no row exists.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shedflow.functions.sql import Sql, contains_any, literal, is_in
from shedflow.operators.joins import lookup_join
from shedflow.operators.ordering import number_rows
from shedflow.sources.layout import KeyRanges
from shedflow.sources.store import RowChanges


def get_owner_column(meta: DataFrame) -> str:
    """Return the name of the foreign key column that references the owning post or order item."""
    return "post_id" if "post_id" in meta.columns else "order_item_id"


def pivot_lookups(meta: DataFrame, owner_column: str, **meta_keys: str) -> DataFrame:
    """Pivot meta keys into named lookup columns, with one row per owner that has any, keyed by ``owner_column``.

    Partial aggregation deduplicates keys before the shuffle, so an owner with millions of rows shuffles one per task.
    """
    lookup_exprs = (
        expr(
            f"coalesce(min_by(meta_value, IF(meta_key = {literal(key)}, meta_id, NULL)), '') AS {name}"
        )
        for name, key in meta_keys.items()
    )
    # Joins infer the null filter. Making it explicit gives all uses of a lookup the same plan, enabling shuffle reuse.
    filtered = meta.where(
        f"{is_in('meta_key', meta_keys.values())} AND {get_owner_column(meta)} IS NOT NULL"
    )
    return filtered.groupBy(expr(f"{get_owner_column(meta)} AS {owner_column}")).agg(
        *lookup_exprs
    )


def with_lookups(
    owners: DataFrame, meta: DataFrame, owner_column: str, **meta_keys: str
) -> DataFrame:
    """Add named lookup columns to a table that is unique on ``owner_column``."""
    return owners.join(
        pivot_lookups(meta, owner_column, **meta_keys), owner_column, "left"
    ).fillna("", list(meta_keys))


def get_visible_item_meta(itemmeta: DataFrame) -> DataFrame:
    """Return displayable item meta rows, excluding results, internal keys, empty values and nested values."""
    is_visible_key = "meta_key != '' AND NOT startswith(meta_key, '_')"
    is_result_key = contains_any("meta_key", ("main_test_result", "sub_test_result"))
    is_visible_value = f"meta_value != '' AND meta_value NOT RLIKE {literal(r'\Aa:\d')}"
    return _select_item_meta_columns(
        itemmeta.where(
            f"{is_visible_key} AND NOT {is_result_key} AND {is_visible_value}"
        )
    )


def get_specimen_meta(itemmeta: DataFrame) -> DataFrame:
    """Return the testing details of items that store their specimens as plain numbered meta rows."""
    item_ids = (
        itemmeta.where("meta_key = 'Snake #1 ID'").select("order_item_id").distinct()
    )
    details = itemmeta.where(
        contains_any("meta_key", ("Snake", "Known Genetics", "Selected Tests"))
    )
    return _select_item_meta_columns(
        lookup_join(details, item_ids, "order_item_id", "left_semi")
    )


def with_new_meta_ids(df: DataFrame, max_id: int, order: list[str]) -> DataFrame:
    """Assign consecutive ``meta_id`` values starting at ``max_id + 1``, sorted by ``order``."""
    return number_rows(df, order, "_no").selectExpr(
        f"{max_id}L + _no AS meta_id", *df.columns
    )


def upsert_meta(meta: DataFrame, changes: DataFrame, predicate: Sql) -> RowChanges:
    """Build the row changes that upsert ``changes``, which has one ``meta_value`` per owner and ``meta_key``.

    Each change updates all rows with its key, or inserts a row if none match. ``predicate`` is a condition
    on ``meta_key`` that all changes must satisfy. Only matching rows are searched, and only in the row groups
    that may contain their owners. ``changes`` is read several times, so it should be cheap to evaluate.
    """
    merge_keys = [get_owner_column(meta), "meta_key"]
    owner_ranges = KeyRanges.of(changes.select(merge_keys[0]))
    predicate = f"{predicate} AND {owner_ranges.hold(merge_keys[0])}"
    existing_keys = (
        lookup_join(meta.where(predicate), changes, merge_keys, "left_semi")
        .groupBy(*merge_keys)
        .agg(expr("true AS stored"))
    )
    actions = changes.join(existing_keys, merge_keys, "left").selectExpr(
        "*", "false AS deletes", "stored IS NULL AS inserts"
    )
    return merge_meta_changes(meta, actions, predicate, owner_ranges)


def merge_meta_changes(
    meta: DataFrame,
    changes: DataFrame,
    predicate: Sql,
    owner_ranges: KeyRanges | None = None,
) -> RowChanges:
    """Merge changes like ``upsert_meta``, using explicit action flags. ``owner_ranges`` must cover their owners.

    A change flagged ``deletes`` removes the rows with its key; any other change updates their value. A change
    flagged ``inserts`` adds a row.

    Updated rows go through the sort that numbers the inserted rows, and sort after them. Both are therefore
    written range-partitioned by owner, even when a large change set required a shuffle join.
    """
    merge_keys = [get_owner_column(meta), "meta_key"]
    new_values = changes.where("NOT deletes").select(*merge_keys, "meta_value")
    existing = meta.where(predicate).drop("meta_value")
    if owner_ranges and owner_ranges.fit_bitmap():
        existing = owner_ranges.matching(existing, new_values.select(merge_keys[0]))
    updated = lookup_join(existing, new_values, merge_keys)
    inserted = changes.where("inserts").selectExpr(*merge_keys, "meta_value")
    upserts = updated.unionByName(inserted, allowMissingColumns=True).selectExpr(
        "*", "meta_id IS NOT NULL AS _has_id"
    )

    def assign_meta_ids(max_id: int) -> DataFrame:
        numbered = number_rows(
            upserts, ["_has_id", merge_keys[0], "meta_id", "meta_key"], "_no"
        )
        return numbered.selectExpr(
            f"coalesce(meta_id, {max_id}L + _no) AS meta_id", *merge_keys, "meta_value"
        )

    return RowChanges(
        changes.select(*merge_keys), assign_meta_ids, predicate, owner_ranges
    )


def _select_item_meta_columns(itemmeta: DataFrame) -> DataFrame:
    return itemmeta.selectExpr(
        "meta_id", "order_item_id AS item_id", "meta_key", "meta_value"
    )
