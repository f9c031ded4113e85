"""Upsert a staged extract from another shop into the live tables.

Conflicts resolve to the source: staged values and meta rows overwrite those of a synced post or item, even
when the live ones are newer. This includes lab results (see ``sync_audits``) unless their keys are *held*.
Live posts and items are never deleted, and existing id mappings are immutable.

The cost of a run scales with the extract, not the shop. It reads only the row groups that may contain the
extract's ids, and writes only the posts, items and per-owner meta that differ from the stored data.
"""

from collections.abc import Callable
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shedflow import schemas
from shedflow.functions.sql import Sql
from shedflow.operators import id_mapping
from shedflow.operators.digests import find_changed_owners, find_changed_rows
from shedflow.operators.held_results import HeldResults
from shedflow.operators.joins import lookup_join, hint_shuffle_join
from shedflow.operators.meta import get_owner_column, with_new_meta_ids
from shedflow.operators.orders import IS_ORDER_OR_REFUND
from shedflow.sources.layout import KeyRanges, Marks, compute_high_water_marks
from shedflow.sources.scratch import materialize_to_parquet
from shedflow.sources.shop import SHOP_TABLES, Shop, id_map, live_shop
from shedflow.sources.store import RowChanges, Store


class _locked_cached_property(cached_property):
    """A thread-safe ``cached_property``: one thread computes the value while the others block."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with vars(instance).setdefault(f"{self.attrname}_lock", Lock()):
            return super().__get__(instance, owner)


class Sync:
    """A single sync run. The post and item plans are cached on first use; everything else derives from them lazily.

    ``marks`` returns the high-water marks of the live tables and the id map. If omitted, they are computed.
    """

    def __init__(
        self,
        staged: Shop,
        live: Shop,
        id_map: DataFrame,
        *,
        bootstrap: bool = False,
        marks: Callable[[], dict[str, Marks]] | None = None,
    ):
        self.staged = staged
        self.live = live
        self._known_posts = id_map.where("entity = 'post'")
        self._known_items = id_map.where("entity = 'item'")
        self._bootstrap = bootstrap
        self._read_marks = marks or (
            lambda: compute_high_water_marks({**live.tables(), "id_map": id_map})
        )

    @classmethod
    def into(cls, store: Store, staged: Shop, *, bootstrap: bool = False) -> "Sync":
        """Create a run that targets ``store``, reusing the high-water marks recorded when the store was written."""
        marks = partial(store.marks, *filter(store.has, (*SHOP_TABLES, "id_map")))
        return cls(
            staged, live_shop(store), id_map(store), bootstrap=bootstrap, marks=marks
        )

    @property
    def marks(self) -> id_mapping.HighWaterMarks:
        """The live high-water marks from before the run."""
        return id_mapping.HighWaterMarks.of(self._table_marks)

    def highest_id(self, table: str) -> int:
        """Return a live table's id high-water mark from before the run, with a minimum of 0."""
        return max(self._table_marks[table]["id"] or 0, 0)

    @_locked_cached_property
    def post_plan(self) -> DataFrame:
        """The id mapping plan for the staged posts; see ``id_mapping``."""
        return id_mapping.allocate_ids(self._post_decisions, self.marks.post_id)

    @_locked_cached_property
    def item_plan(self) -> DataFrame:
        """The id mapping plan for the staged items, based on how their orders are mapped."""
        live_items = self.live.items.where(self._item_ids.hold("order_item_id"))
        mapped_posts = self._post_decisions.where("origin IS NOT NULL").select(
            "old_id", "new_id", "is_new"
        )
        post_mappings = mapped_posts.union(
            self._related_posts.selectExpr("old_id", "new_id", "false")
        )
        decisions = id_mapping.decide_items(
            self.staged.items, live_items, self._related_items, post_mappings
        )
        return id_mapping.allocate_ids(decisions, self.marks.item_id)

    def increment(self) -> DataFrame:
        """Return the staged posts and items that are classified as new."""
        return id_mapping.increment(self.staged, self.marks.order_time, self._bootstrap)

    def post_map(self) -> DataFrame:
        """Return all post mappings after the run, with their ``origin``."""
        return id_mapping.extend_id_map(self._known_posts, self.post_plan)

    def item_map(self) -> DataFrame:
        """Return all item mappings after the run, with their ``origin``."""
        return id_mapping.extend_id_map(self._known_items, self.item_plan)

    def new_mappings(self) -> DataFrame:
        """Return the rows that the run appends to ``id_map``."""
        return _as_id_map(self.post_plan, "post").union(
            _as_id_map(self.item_plan, "item")
        )

    @_locked_cached_property
    def post_targets(self) -> DataFrame:
        """One row per target live id, with the staged post to write and the ``live_guid`` to preserve, if any.

        If several staged posts map to one target, the highest staged id is used. Live posts other than
        orders and refunds are never overwritten, and deleted orders are not restored.
        """
        posts_in_range = self.live.posts.where(self._live_post_ids.hold("id"))
        live_posts = posts_in_range.selectExpr(
            "id AS new_id", "guid AS live_guid", f"{IS_ORDER_OR_REFUND} AS replaceable"
        )
        return (
            self._mapped_posts.groupBy("new_id")
            .agg(expr("max(old_id) AS id"), expr("max_by(is_new, old_id) AS is_new"))
            .join(hint_shuffle_join(live_posts), "new_id", "left")
            .where("coalesce(replaceable, is_new)")
        )

    def written_posts(self) -> DataFrame:
        """Return the posts that the run upserts, with their ``sync_action``."""
        upserts = self.staged.posts.join(hint_shuffle_join(self.post_targets), "id")
        parent_map = hint_shuffle_join(self._parents.toDF("post_parent", "new_parent"))
        column_overrides = {
            "id": "new_id",
            "guid": "coalesce(live_guid, guid)",
            "post_parent": "coalesce(new_parent, post_parent)",
        }
        return lookup_join(upserts, parent_map, "post_parent", "left").selectExpr(
            *(
                f"{column_overrides.get(column, column)} AS {column}"
                for column in schemas.POSTS
            ),
            "IF(replaceable, 'updated', 'inserted') AS sync_action",
        )

    def posts(self) -> DataFrame:
        """Return all posts after the run, with their ``sync_action``."""
        targets = self._mapped_posts.selectExpr(
            "new_id AS id", "true AS targeted"
        ).distinct()
        retained_posts = self.live.posts.join(targets, "id", "left").where(
            f"targeted IS NULL OR NOT {IS_ORDER_OR_REFUND}"
        )
        return retained_posts.selectExpr(*schemas.POSTS, "'kept' AS sync_action").union(
            self.written_posts()
        )

    def written_items(self) -> DataFrame:
        """Return the items that the run upserts or restores, with their ``sync_action``."""
        upserts = self.staged.items.join(
            hint_shuffle_join(self._item_targets), "order_item_id"
        )
        return lookup_join(
            upserts,
            hint_shuffle_join(self._parents.toDF("order_id", "new_parent_id")),
            "order_id",
        ).selectExpr(
            "new_id AS order_item_id",
            "order_item_name",
            "order_item_type",
            "new_parent_id AS order_id",
            "CASE WHEN present THEN 'updated' WHEN is_new THEN 'inserted' ELSE 'restored' END AS sync_action",
        )

    def items(self) -> DataFrame:
        """Return all items after the run, with their ``sync_action``."""
        targets = self._mapped_items.selectExpr("new_id AS order_item_id").distinct()
        retained_items = self.live.items.join(targets, "order_item_id", "left_anti")
        return retained_items.selectExpr(*schemas.ITEMS, "'kept' AS sync_action").union(
            self.written_items()
        )

    def written_postmeta(self) -> DataFrame:
        """Return the staged meta of all mapped posts, with newly allocated meta ids."""
        return _assign_meta_ids(
            remap_staged_meta(self.staged.postmeta, self.post_plan),
            self.highest_id("postmeta"),
        )

    def written_itemmeta(self) -> DataFrame:
        """Return the staged meta of all mapped items, with newly allocated meta ids."""
        return _assign_meta_ids(
            remap_staged_meta(self.staged.itemmeta, self.item_plan),
            self.highest_id("order_itemmeta"),
        )

    def postmeta(self) -> DataFrame:
        """Return all post meta after the run, with each row's ``origin`` and ``source_meta_id``."""
        return self.written_postmeta().unionByName(
            _get_retained_meta(self.live.postmeta, self.post_plan)
        )

    def itemmeta(self) -> DataFrame:
        """Return all item meta after the run, with each row's ``origin`` and ``source_meta_id``."""
        return self.written_itemmeta().unionByName(
            _get_retained_meta(self.live.itemmeta, self.item_plan)
        )

    def overruled_results(self, held: HeldResults) -> DataFrame:
        """Return the staged results rejected because their keys are ``held``; see ``HeldResults.overruled``."""
        range_filter = self._live_item_ids.hold("order_item_id")
        incoming_meta = remap_staged_meta(self.staged.itemmeta, self.item_plan)
        return held.where(range_filter).overruled(
            incoming_meta, self.live.itemmeta.where(range_filter)
        )

    def changes(
        self, held: HeldResults | None = None
    ) -> dict[str, Callable[[], RowChanges]]:
        """Map each of the four tables to a function that computes its row changes. The functions may run concurrently.

        An owner whose key-value pairs are unchanged keeps its rows and their ids. Rows with ``held`` keys are
        excluded from the diff: the live rows and their ids are preserved, and the staged rows are dropped.
        """

        def compute_post_changes() -> RowChanges:
            predicate = f"{IS_ORDER_OR_REFUND} AND {self._live_post_ids.hold('id')}"
            return _build_row_changes(
                self.written_posts(), self.live.posts, predicate, self._live_post_ids
            )

        def compute_postmeta_changes() -> RowChanges:
            meta_tables = self.staged.postmeta, self.live.postmeta
            changed_owners = _find_owners_with_changed_meta(
                *meta_tables, self.staged.posts.select("id"), self._related_posts
            )
            return _build_meta_changes(
                *meta_tables, self.post_plan, changed_owners, self._live_post_ids
            )

        def compute_item_changes() -> RowChanges:
            predicate = self._live_item_ids.hold("order_item_id")
            return _build_row_changes(
                self.written_items(), self.live.items, predicate, self._live_item_ids
            )

        def compute_itemmeta_changes() -> RowChanges:
            meta_tables = self.staged.itemmeta, self.live.itemmeta
            changed_owners = _find_owners_with_changed_meta(
                *meta_tables,
                self.staged.items.select("order_item_id"),
                self._related_items,
                held,
            )
            return _build_meta_changes(
                *meta_tables, self.item_plan, changed_owners, self._live_item_ids, held
            )

        return dict(
            zip(
                SHOP_TABLES,
                (
                    compute_post_changes,
                    compute_postmeta_changes,
                    compute_item_changes,
                    compute_itemmeta_changes,
                ),
            )
        )

    @_locked_cached_property
    def _table_marks(self) -> dict[str, Marks]:
        return self._read_marks()

    @_locked_cached_property
    def _post_ids(self) -> KeyRanges:
        """Key ranges covering every post id that the extract references."""
        post_and_parent_ids = self.staged.posts.selectExpr(
            "explode(array(id, post_parent))"
        )
        return KeyRanges.of(
            post_and_parent_ids.union(self.staged.items.select("order_id"))
        )

    @_locked_cached_property
    def _item_ids(self) -> KeyRanges:
        return KeyRanges.of(self.staged.items.select("order_item_id"))

    @_locked_cached_property
    def _live_post_ids(self) -> KeyRanges:
        return KeyRanges.of(self.post_plan.select("new_id"))

    @_locked_cached_property
    def _live_item_ids(self) -> KeyRanges:
        return KeyRanges.of(self.item_plan.select("new_id"))

    @_locked_cached_property
    def _related_posts(self) -> DataFrame:
        return _filter_mappings_by_id_ranges(self._known_posts, self._post_ids)

    @_locked_cached_property
    def _related_items(self) -> DataFrame:
        return _filter_mappings_by_id_ranges(self._known_items, self._item_ids)

    @_locked_cached_property
    def _post_decisions(self) -> DataFrame:
        high_water_mark = self.marks.order_time
        live_posts = self.live.posts.where(self._post_ids.hold("id"))
        return id_mapping.decide_posts(
            self.staged.posts,
            live_posts,
            self._related_posts,
            high_water_mark,
            self._bootstrap,
        )

    @_locked_cached_property
    def _parents(self) -> DataFrame:
        return id_mapping.extend_id_map(self._related_posts, self.post_plan).drop(
            "origin"
        )

    @_locked_cached_property
    def _item_targets(self) -> DataFrame:
        items_in_range = self.live.items.where(
            self._live_item_ids.hold("order_item_id")
        )
        live_items = items_in_range.selectExpr(
            "order_item_id AS new_id", "true AS present"
        )
        return (
            self._mapped_items.groupBy("new_id")
            .agg(
                expr("max(old_id) AS order_item_id"),
                expr("max_by(is_new, old_id) AS is_new"),
            )
            .join(hint_shuffle_join(live_items), "new_id", "left")
        )

    @_locked_cached_property
    def _mapped_posts(self) -> DataFrame:
        return self.post_plan.where("origin IS NOT NULL AND is_order IS NOT NULL")

    @_locked_cached_property
    def _mapped_items(self) -> DataFrame:
        return self.item_plan.where("origin IS NOT NULL AND order_is_mapped")


def _as_id_map(plan: DataFrame, entity: str) -> DataFrame:
    """Convert a plan's new mappings to ``id_map`` rows."""
    return id_mapping.get_new_mappings(plan).selectExpr(
        "old_id", "new_id", f"'{entity}' AS entity"
    )


def get_refreshed_owners(plan: DataFrame, owner_col: str) -> DataFrame:
    """Return the live ids whose meta is replaced. Mapped rows missing from this extract keep their meta."""
    return (
        plan.where("origin IS NOT NULL").selectExpr(f"new_id AS {owner_col}").distinct()
    )


def remap_staged_meta(staged_meta: DataFrame, plan: DataFrame) -> DataFrame:
    """Re-key the staged meta of all mapped owners to their live ids. Ids embedded in values are not remapped."""
    owner_col = get_owner_column(staged_meta)
    mappings = plan.where("new_id IS NOT NULL").selectExpr(
        f"old_id AS {owner_col}", "new_id"
    )
    return lookup_join(staged_meta, mappings, owner_col).selectExpr(
        "meta_id", f"new_id AS {owner_col}", "meta_key", "meta_value"
    )


def _build_row_changes(
    upserts: DataFrame, live_rows: DataFrame, predicate: Sql, id_ranges: KeyRanges
) -> RowChanges:
    changed_rows = materialize_to_parquet(
        find_changed_rows(upserts, live_rows.where(predicate))
    )
    partitioned_rows = (
        changed_rows.repartitionByRange(live_rows.columns[0])
        if len(changed_rows.inputFiles()) > 1
        else changed_rows
    )
    return RowChanges(
        changed_rows.select(live_rows.columns[0]),
        lambda _: partitioned_rows,
        predicate,
        id_ranges,
    )


def _filter_mappings_by_id_ranges(
    mappings: DataFrame, id_ranges: KeyRanges
) -> DataFrame:
    return mappings.where(f"{id_ranges.hold('old_id')} OR {id_ranges.hold('new_id')}")


def _find_owners_with_changed_meta(
    staged_meta: DataFrame,
    live_meta: DataFrame,
    staged_ids: DataFrame,
    mappings: DataFrame,
    held: HeldResults | None = None,
) -> DataFrame:
    """Return the owners from ``resolve_existing_ids`` whose live and staged meta differ. Does not depend on a plan."""
    owner_col = get_owner_column(live_meta)
    resolved_ids = materialize_to_parquet(
        id_mapping.resolve_existing_ids(staged_ids, mappings)
    )
    owner_ids = resolved_ids.selectExpr(f"new_id AS {owner_col}")
    id_ranges = KeyRanges.of(owner_ids)
    range_filter = id_ranges.hold(owner_col)
    meta_tables = id_ranges.matching(
        live_meta.where(range_filter), owner_ids
    ), remap_staged_meta(staged_meta, resolved_ids)
    return materialize_to_parquet(
        find_changed_owners(
            *(
                map(held.where(range_filter).other_rows, meta_tables)
                if held
                else meta_tables
            )
        )
    )


def _build_meta_changes(
    staged_meta: DataFrame,
    live_meta: DataFrame,
    plan: DataFrame,
    changed_owners: DataFrame,
    id_ranges: KeyRanges,
    held: HeldResults | None = None,
) -> RowChanges:
    owner_col = get_owner_column(staged_meta)
    update_plan = lookup_join(
        plan.where("origin != 'allocated'"),
        changed_owners.toDF("new_id"),
        "new_id",
        "left_semi",
    )
    upsert_plan = update_plan.unionByName(plan.where("origin = 'allocated'"))
    owner_ids = upsert_plan.selectExpr(f"new_id AS {owner_col}")
    range_filter = id_ranges.hold(owner_col)
    incoming_meta = remap_staged_meta(staged_meta, upsert_plan)
    if not held:
        return RowChanges(
            owner_ids, partial(_assign_meta_ids, incoming_meta), range_filter, id_ranges
        )
    held = held.where(range_filter)
    retained_meta = lookup_join(
        held.rows(live_meta.where(range_filter)), owner_ids, owner_col, "left_semi"
    )

    def build_added_rows(highest_id: int) -> DataFrame:
        return _assign_meta_ids(held.other_rows(incoming_meta), highest_id).unionByName(
            retained_meta, allowMissingColumns=True
        )

    return RowChanges(owner_ids, build_added_rows, range_filter, id_ranges)


def _assign_meta_ids(meta: DataFrame, highest_id: int) -> DataFrame:
    """Assign consecutive ids ordered by owner. This colocates an owner's rows in a file, keeping later changes small."""
    staged_rows = meta.selectExpr(
        "* EXCEPT (meta_id)", "'staged' AS origin", "meta_id AS source_meta_id"
    )
    return with_new_meta_ids(
        staged_rows, highest_id, [get_owner_column(meta), "source_meta_id"]
    )


def _get_retained_meta(live_meta: DataFrame, plan: DataFrame) -> DataFrame:
    owner_col = get_owner_column(live_meta)
    retained_meta = lookup_join(
        live_meta, get_refreshed_owners(plan, owner_col), owner_col, "left_anti"
    )
    return retained_meta.selectExpr(
        "*", "'live' AS origin", "meta_id AS source_meta_id"
    )
