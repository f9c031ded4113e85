"""Remap source shop ids that remain embedded in item meta values after a sync.

A refund line references the item it refunds, and a calculator references its order. These references are always
read from the extract rather than the store, so the repair is idempotent: reruns never map an id twice.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shedflow.functions.decoding import decode_order_id
from shedflow.functions.patching import set_order_id
from shedflow.functions.sql import Sql, literal, is_in
from shedflow.functions.text import whole_number
from shedflow.operators.joins import lookup_join, hint_shuffle_join
from shedflow.operators.ordering import with_exclusive_running_sum
from shedflow.operators.orders import IS_REFUND
from shedflow.sources.layout import KeyRanges
from shedflow.sources.scratch import materialize_to_parquet
from shedflow.sources.shop import Shop
from shedflow.sources.store import RowChanges
from shedflow.vocabulary import CALCULATOR_KEY, REFUNDED_ITEM_KEY

HOLDS_REFERENCE: Sql = is_in("meta_key", (CALCULATOR_KEY, REFUNDED_ITEM_KEY))

_IS_CALCULATOR: Sql = f"meta_key = {literal(CALCULATOR_KEY)}"


def classify_references(staged: Shop, live: Shop, id_map: DataFrame) -> DataFrame:
    """Classify each reference in the mapped staged items' meta and attach its ``meta_id`` in the synced shop.

    ``outcome`` is ``sound`` if ``old_id`` is valid in the synced shop, ``rewritten`` if the mapped ``new_id`` is, and
    ``unresolved`` otherwise. A calculator must reference its item's order, and a refund line must reference an item
    of the refunded order.
    """
    post_map, item_map = (
        hint_shuffle_join(id_map.where(f"entity = '{entity}'").drop("entity"))
        for entity in ("post", "item")
    )
    mapped_items = materialize_to_parquet(
        staged.items.selectExpr("order_item_id AS old_id").join(item_map, "old_id")
    )
    item_orders = hint_shuffle_join(live.items.select("order_item_id", "order_id"))
    references = _match_reference_rows(staged.itemmeta, live.itemmeta, mapped_items)
    references = materialize_to_parquet(
        lookup_join(
            references, item_orders.toDF("item_id", "own_order"), "item_id", "left"
        )
    )

    calculators = lookup_join(
        references.where(_IS_CALCULATOR), post_map, "old_id", "left"
    ).selectExpr(
        "*", "own_order AS wanted", "old_id AS old_order", "new_id AS new_order"
    )
    refunds = hint_shuffle_join(
        live.posts.where(IS_REFUND).selectExpr(
            "id AS own_order", "post_parent AS wanted"
        )
    )
    refund_lines = (
        lookup_join(
            references.where(f"NOT {_IS_CALCULATOR}"), item_map, "old_id", "left"
        )
        .transform(lookup_join, refunds, "own_order", "left")
        .transform(
            lookup_join, item_orders.toDF("old_id", "old_order"), "old_id", "left"
        )
        .transform(
            lookup_join, item_orders.toDF("new_id", "new_order"), "new_id", "left"
        )
    )
    return calculators.unionByName(refund_lines).selectExpr(
        *("source_meta_id", "item_id", "meta_key", "old_id", "new_id"),
        "CASE wanted WHEN old_order THEN 'sound' WHEN new_order THEN 'rewritten' ELSE 'unresolved' END AS outcome",
        "meta_id",
    )


def rewrite_references(
    itemmeta: DataFrame, classified_references: DataFrame
) -> RowChanges:
    """Return the item meta changes for ``rewritten`` references, skipping rows that no longer reference the old id."""
    rewrites = classified_references.where(
        "outcome = 'rewritten' AND meta_id IS NOT NULL"
    )
    scan_filter = f"{HOLDS_REFERENCE} AND {KeyRanges.of(rewrites.select('item_id')).hold('order_item_id')}"
    target_rows = itemmeta.where(scan_filter).join(
        rewrites.select("meta_id", "old_id", "new_id"), "meta_id"
    )
    stale = materialize_to_parquet(
        _with_referenced_id(target_rows).where("named_id = old_id")
    )
    calculators = stale.where(_IS_CALCULATOR).withColumn(
        "meta_value", set_order_id("meta_value", "new_id")
    )
    refund_lines = stale.where(f"NOT {_IS_CALCULATOR}").withColumn(
        "meta_value", expr("string(new_id)")
    )
    return RowChanges(
        stale.select("order_item_id", "meta_id"),
        lambda _: calculators.union(refund_lines),
        scan_filter,
    )


def _match_reference_rows(
    staged_meta: DataFrame, live_meta: DataFrame, mapped_items: DataFrame
) -> DataFrame:
    """Match staged and live rows by position within each item and meta key, since a sync preserves their order."""
    target_ids = mapped_items.selectExpr("new_id AS order_item_id").distinct()
    pruned_meta = live_meta.where(
        f"{HOLDS_REFERENCE} AND {KeyRanges.of(target_ids).hold('order_item_id')}"
    )
    live = lookup_join(pruned_meta, target_ids, "order_item_id", "left_semi")
    staged = lookup_join(
        staged_meta.where(HOLDS_REFERENCE),
        mapped_items.toDF("order_item_id", "item_id"),
        "order_item_id",
    )
    combined = (
        _with_referenced_id(staged)
        .selectExpr("item_id", "meta_key", "meta_id", "true AS is_staged", "named_id")
        .union(live.selectExpr("order_item_id", "meta_key", "meta_id", "false", "NULL"))
    )
    return (
        with_exclusive_running_sum(
            materialize_to_parquet(combined),
            ["item_id", "meta_key", "is_staged"],
            ["meta_id"],
            place="1",
        )
        .groupBy("item_id", "meta_key", "place")
        .agg(
            expr("max(IF(is_staged, meta_id, NULL)) AS source_meta_id"),
            expr("max(IF(is_staged, NULL, meta_id)) AS meta_id"),
            expr("max(named_id) AS old_id"),
        )
        .where("old_id IS NOT NULL")
    )


def _with_referenced_id(meta: DataFrame) -> DataFrame:
    """Add ``named_id``, the id referenced by each meta value, or null if it is not a whole number."""
    calculators = meta.selectExpr(
        "*", f"IF({_IS_CALCULATOR}, meta_value, NULL) AS named_id"
    )
    decoded = calculators.withColumn("named_id", decode_order_id("named_id"))
    return decoded.withColumn(
        "named_id", expr(whole_number(f"IF({_IS_CALCULATOR}, named_id, meta_value)"))
    )
