"""Identify new staged posts and items, and map staged ids to live ids.

The result is a *plan*, with one narrow row per staged post or item and the following columns:

- ``old_id`` and ``parent_id``: the ids as staged;
- ``is_new``: whether the row is part of the incremental load;
- ``origin``: ``kept`` if the mapping comes from an earlier run, ``adopted`` if both shops have the row
  under the same id, ``allocated`` if it gets a new id, or null if it is unmapped;
- ``new_id``: the mapped live id;
- ``claimed``: whether the staged id is the target of an earlier mapping;
- ``in_live``: whether the staged id exists in the live table;
- ``differs``: whether the live row with the same id appears to be a different entity.

Planning has two steps. The *decisions* contain everything except the ``new_id`` of allocated rows, which requires
a sort. Items depend only on their orders' decisions, so post and item ids can then be allocated concurrently.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shedflow.functions.sql import Sql
from shedflow.operators.joins import lookup_join, hint_shuffle_join
from shedflow.operators.ordering import number_rows
from shedflow.operators.orders import IS_ORDER, IS_REFUND
from shedflow.sources.layout import Marks
from shedflow.sources.shop import Shop

# True for an order, false for a refund and null for any other post.
_ORDER_OR_REFUND: Sql = (
    f"CASE WHEN {IS_ORDER} THEN true WHEN {IS_REFUND} THEN false END"
)


class HighWaterMarks(NamedTuple):
    """The latest live order timestamp and the highest post and item ids in use or assigned by the id map."""

    order_time: str | None
    post_id: int
    item_id: int

    @classmethod
    def of(cls, marks: dict[str, Marks]) -> "HighWaterMarks":
        """Combine the high-water marks of the live tables and, if present, the id map."""

        def get_max_id(table: str, entity: str) -> int:
            return max(
                marks[table]["id"] or 0, marks.get("id_map", {}).get(entity) or 0, 0
            )

        return cls(
            marks["posts"]["order_time"],
            get_max_id("posts", "post"),
            get_max_id("order_items", "item"),
        )


def flag_new_posts(
    staged_posts: DataFrame, watermark: str | None, bootstrap: bool = False
) -> DataFrame:
    """Add ``is_new``, true for staged orders after the live ``watermark`` and for their refunds regardless of date.

    Without a watermark no post is new, which prevents loading a full extract into a wrong or empty
    destination. Set ``bootstrap`` to treat every order as new in that case.
    """
    is_new = f"{IS_ORDER} AND " + (
        f"post_date_gmt > TIMESTAMP_NTZ '{watermark}'" if watermark else str(bootstrap)
    )
    new_orders = staged_posts.where(is_new).selectExpr(
        "id AS post_parent", "true AS is_new"
    )
    refunds = lookup_join(
        staged_posts.where(IS_REFUND),
        hint_shuffle_join(new_orders),
        "post_parent",
        "left",
    )
    non_refunds = staged_posts.where(f"NOT {IS_REFUND}").selectExpr(
        "*", f"{is_new} AS is_new"
    )
    return non_refunds.unionByName(refunds).fillna(False, ["is_new"])


def increment(
    staged: Shop, watermark: str | None, bootstrap: bool = False
) -> DataFrame:
    """Return the new posts and their items, each with its meta row count."""
    posts = flag_new_posts(staged.posts, watermark, bootstrap).where("is_new")
    items = lookup_join(
        staged.items, posts.selectExpr("id AS order_id"), "order_id", "left_semi"
    )
    post_rows = posts.selectExpr(
        "'post' AS entity",
        "id AS old_id",
        "post_parent AS parent_id",
        "post_type AS row_type",
    )
    postmeta_owners = staged.postmeta.selectExpr(
        "'post' AS entity", "post_id AS old_id"
    )
    meta_counts = (
        postmeta_owners.union(staged.itemmeta.selectExpr("'item'", "order_item_id"))
        .groupBy("entity", "old_id")
        .count()
    )
    return (
        post_rows.union(
            items.selectExpr("'item'", "order_item_id", "order_id", "order_item_type")
        )
        .join(meta_counts, ["entity", "old_id"], "left")
        .selectExpr(*post_rows.columns, "coalesce(count, 0) AS meta_rows")
    )


def decide_posts(
    staged_posts: DataFrame,
    live_posts: DataFrame,
    id_map: DataFrame,
    watermark: str | None,
    bootstrap: bool = False,
) -> DataFrame:
    """Return mapping decisions for the staged posts. ``is_order`` is false for refunds and null for other content."""
    staged = flag_new_posts(staged_posts, watermark, bootstrap).selectExpr(
        "id AS old_id",
        "post_parent AS parent_id",
        "is_new",
        f"{_ORDER_OR_REFUND} AS is_order",
        "post_date_gmt AS time",
    )
    live = live_posts.selectExpr(
        "id AS old_id",
        f"{_ORDER_OR_REFUND} AS live_is_order",
        "post_date_gmt AS live_time",
    )
    return _decide_mappings(
        staged,
        staged_posts.select("id"),
        live,
        id_map,
        adoptable="is_order IS NOT NULL AND live_is_order IS NOT NULL",
        differs="NOT (is_order <=> live_is_order AND time <=> live_time)",
    )


def decide_items(
    staged_items: DataFrame,
    live_items: DataFrame,
    id_map: DataFrame,
    mapped_posts: DataFrame,
) -> DataFrame:
    """Return mapping decisions for the staged items, given ``mapped_posts (old_id, new_id, is_new)``.

    ``order_is_mapped`` indicates whether the item's order is in ``mapped_posts``.
    """
    items = staged_items.selectExpr("order_item_id AS old_id", "order_id AS parent_id")
    orders = mapped_posts.groupBy(expr("old_id AS parent_id")).agg(
        *map(
            expr,
            (
                "true AS order_is_mapped",
                "bool_or(new_id = old_id) AS order_stays",
                "bool_or(is_new) AS is_new",
            ),
        )
    )
    return _decide_mappings(
        lookup_join(items, hint_shuffle_join(orders), "parent_id", "left").fillna(
            False, ["is_new", "order_is_mapped"]
        ),
        items.select("old_id"),
        live_items.selectExpr("order_item_id AS old_id", "order_id AS live_parent_id"),
        id_map,
        adoptable="in_live AND order_stays",
        differs="NOT (parent_id <=> live_parent_id)",
    )


def allocate_ids(decisions: DataFrame, max_id: int) -> DataFrame:
    """Complete the plan by assigning sequential ids after ``max_id`` to the allocated rows, in ``old_id`` order."""
    numbered = number_rows(decisions, ["old_id"], "rank", only="origin = 'allocated'")
    return numbered.selectExpr(
        "* EXCEPT (new_id, rank)", f"coalesce(new_id, {max_id} + rank) AS new_id"
    )


def resolve_existing_ids(staged_ids: DataFrame, id_map: DataFrame) -> DataFrame:
    """Map each staged ``old_id`` to the ``new_id`` it would have if already in the live shop, regardless of the plan."""
    ids = staged_ids.toDF("old_id")
    mapped_ids = id_map.selectExpr("explode(array(old_id, new_id)) AS old_id")
    adoptable = ids.join(
        hint_shuffle_join(mapped_ids), "old_id", "left_anti"
    ).selectExpr("old_id", "old_id AS new_id")
    return (
        id_map.select("old_id", "new_id")
        .join(hint_shuffle_join(ids), "old_id", "left_semi")
        .union(adoptable)
    )


def get_new_mappings(plan: DataFrame) -> DataFrame:
    """Return the mappings added by the plan."""
    return plan.where("origin != 'kept'").selectExpr("old_id", "new_id", "origin")


def extend_id_map(id_map: DataFrame, plan: DataFrame) -> DataFrame:
    """Append the plan's new mappings to the id map. Existing mappings never change."""
    return id_map.selectExpr("old_id", "new_id", "'kept' AS origin").union(
        get_new_mappings(plan)
    )


def _decide_mappings(
    staged: DataFrame,
    staged_ids: DataFrame,
    live: DataFrame,
    id_map: DataFrame,
    adoptable: Sql,
    differs: Sql,
) -> DataFrame:
    """Classify each staged id using the staged, live and id map rows. Existing mapping targets are never adopted."""
    existing = id_map.selectExpr(
        "stack(2, old_id, new_id, false, new_id, NULL, true) AS (old_id, kept_id, claimed)"
    )
    existing = existing.unionByName(
        live.selectExpr("*", "true AS in_live"), allowMissingColumns=True
    )
    # Spark broadcasts the ids of a small extract, so the rest of the live shop is never shuffled.
    matched = existing.join(staged_ids.toDF("old_id"), "old_id", "left_semi")
    combined = matched.unionByName(staged, allowMissingColumns=True)
    merged_by_id = combined.groupBy("old_id").agg(
        *(expr(f"max({name}) AS {name}") for name in combined.columns[1:])
    )
    return merged_by_id.where("is_new IS NOT NULL").selectExpr(
        *staged.columns,
        "claimed IS TRUE AS claimed",
        "in_live IS TRUE AS in_live",
        f"{differs} AS differs",
        f"""CASE WHEN kept_id IS NOT NULL THEN 'kept'
                 WHEN is_new THEN 'allocated'
                 WHEN {adoptable} AND claimed IS NOT TRUE THEN 'adopted' END AS origin""",
        "IF(origin = 'adopted', old_id, kept_id) AS new_id",
    )
