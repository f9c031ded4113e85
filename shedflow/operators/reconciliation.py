"""Reconcile a store against an extract, order by order, including items and their meta.

Only ids and digests are joined. The digests use a different seed from the sync's, so a hash collision that hid a
difference from the sync does not also hide it from this check.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shedflow import schemas
from shedflow.operators.digests import compute_meta_digests, row_digest
from shedflow.operators.joins import lookup_join
from shedflow.operators.meta import get_owner_column
from shedflow.operators.orders import IS_ORDER_OR_REFUND
from shedflow.sources.layout import KeyRanges
from shedflow.sources.scratch import materialize_to_parquet
from shedflow.sources.shop import Shop

_SEED = 1
_POST_DIGEST = row_digest(
    [name for name in schemas.POSTS if name not in ("id", "guid", "post_parent")], _SEED
)
_ITEM_DIGEST = row_digest(["order_item_name", "order_item_type"], _SEED)


class Reconciliation:
    """Compare staged orders and refunds with their live counterparts, matched through ``id_map``."""

    def __init__(self, staged: Shop, live: Shop, id_map: DataFrame):
        post_map, item_map = (
            id_map.where(f"entity = '{entity}'").drop("entity")
            for entity in ("post", "item")
        )
        mapped_posts = materialize_to_parquet(
            _posts(staged.posts)
            .withColumnRenamed("id", "old_id")
            .join(post_map, "old_id", "left")
        )
        target_ids = mapped_posts.select("new_id")
        live_posts = _with_meta_digest(
            _posts(_filter_by_ids(live.posts, "id", target_ids)),
            "id",
            live.postmeta,
            target_ids,
        )
        staged_posts = lookup_join(
            mapped_posts, post_map.toDF("parent", "new_parent"), "parent", "left"
        )
        self._posts = materialize_to_parquet(
            _join_live_rows(
                _with_meta_digest(staged_posts, "old_id", staged.postmeta), live_posts
            ).selectExpr(
                "old_id",
                "live.id AS live_id",
                "(content = live.content AND coalesce(new_parent, parent) = live.parent) IS TRUE AS post_equal",
                "live IS NOT NULL AND meta <=> live.meta AS meta_equal",
            )
        )

        self._sources = (
            self._posts.where("live_id IS NOT NULL")
            .groupBy(expr("live_id AS parent"))
            .count()
        )
        self._live_items = materialize_to_parquet(
            lookup_join(_items(live.items), self._sources, "parent", "left_semi")
        )
        live_items = _with_meta_digest(
            self._live_items, "id", live.itemmeta, self._live_items.select("id")
        )
        staged_items = lookup_join(
            _items(staged.items),
            self._posts.selectExpr("old_id AS parent", "live_id"),
            "parent",
        )
        mapped_items = _with_meta_digest(staged_items, "id", staged.itemmeta).join(
            item_map.toDF("id", "new_id"), "id", "left"
        )
        self._items = materialize_to_parquet(
            _join_live_rows(mapped_items, live_items).selectExpr(
                "parent AS old_id",
                "live_id",
                "id AS old_item_id",
                "new_id AS item_id",
                """CASE WHEN (live.parent = live_id) IS NOT TRUE THEN 'missing'
                        WHEN content != live.content OR NOT (meta <=> live.meta) THEN 'changed' END AS difference""",
            )
        )

    def posts(self) -> DataFrame:
        """Return one row per staged order or refund, with its ``verdict``: ``missing``, ``differs`` or ``equal``."""
        item_counts = self._items.groupBy("old_id").agg(
            expr("count_if(difference = 'missing') AS items_missing"),
            expr("count_if(difference = 'changed') AS items_changed"),
            expr("count(DISTINCT IF(difference = 'missing', NULL, item_id)) AS found"),
        )
        live_counts = self._live_items.groupBy(expr("parent AS live_id")).agg(
            expr("count(*) AS held")
        )
        return (
            lookup_join(
                self._posts.join(item_counts, "old_id", "left"),
                live_counts,
                "live_id",
                "left",
            )
            .fillna(0, ["items_missing", "items_changed", "found", "held"])
            .selectExpr(
                *self._posts.columns,
                "items_missing",
                "items_changed",
                "held - found AS items_extra",
                """CASE WHEN live_id IS NULL THEN 'missing'
                        WHEN post_equal AND meta_equal AND items_missing + items_changed + held - found = 0 THEN 'equal'
                        ELSE 'differs' END AS verdict""",
            )
        )

    def item_differences(self) -> DataFrame:
        """Return the ``missing``, ``changed`` and ``extra`` items.

        An extra item has null staged ids. It is listed once, even if it is absent from several staged posts that
        map to its order.
        """
        matched_by_item = self._items.where("NOT (difference <=> 'missing')").groupBy(
            expr("item_id AS id")
        )
        extra_items = (
            lookup_join(self._live_items, self._sources, "parent")
            .join(
                matched_by_item.agg(expr("count(DISTINCT old_id) AS finders")),
                "id",
                "left",
            )
            .where("coalesce(finders, 0) < count")
            .selectExpr("NULL", "parent", "NULL", "id", "'extra'")
        )
        return self._items.where("difference IS NOT NULL").union(extra_items)


def _posts(posts: DataFrame) -> DataFrame:
    return posts.where(IS_ORDER_OR_REFUND).selectExpr(
        "id", "post_parent AS parent", f"{_POST_DIGEST} AS content"
    )


def _items(items: DataFrame) -> DataFrame:
    return items.selectExpr(
        "order_item_id AS id", "order_id AS parent", f"{_ITEM_DIGEST} AS content"
    )


def _filter_by_ids(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    return lookup_join(
        df.where(KeyRanges.of(ids).hold(key)),
        ids.toDF(key).distinct(),
        key,
        "left_semi",
    )


def _with_meta_digest(
    df: DataFrame, key: str, meta: DataFrame, owner_ids: DataFrame | None = None
) -> DataFrame:
    """Add each row's ``meta`` digest, or null if it has no meta. ``owner_ids`` limits the scan to those owners."""
    digests = compute_meta_digests(
        (
            meta
            if owner_ids is None
            else _filter_by_ids(meta, get_owner_column(meta), owner_ids)
        ),
        _SEED,
    )
    return df.join(digests.toDF(key, "meta"), key, "left")


def _join_live_rows(staged: DataFrame, live: DataFrame) -> DataFrame:
    """Left join staged rows to live rows on ``new_id``, adding the match as a ``live`` struct."""
    return lookup_join(
        staged, live.selectExpr("id AS new_id", "struct(*) AS live"), "new_id", "left"
    )
