"""Order sync tests covering hand-computed cases and invariants across runs."""

import pytest
from shedflow.operators.sync import Sync
from shedflow.plans.sync import sync_meta
from shedflow.sources.shop import id_map, live_shop, staged_shop
from shedflow.sources.store import Store
from tests.building import day, item, meta, post, write_tables
from tests.comparing import assert_same_rows, collect_rows
from tests.model.values import group_by

LIVE_TABLES = {
    "posts": [
        post(10, at=day(10), post_status="wc-processing", guid="live"),
        post(50, "page"),
    ],
    "postmeta": meta((10, "note", "live"), (50, "note", "page")),
    "order_items": [item(100, 10)],
    "order_itemmeta": meta((100, "_sub_test_result_1_0", "Negative")),
}
STAGED_TABLES = {
    "staged_posts": [
        post(10, at=day(10), guid="staged"),
        post(11, at=day(10)),
        post(12, at=day(11), guid="staged"),
        post(13, "shop_order_refund", day(1), post_parent=12),
        post(14, "shop_order_refund", day(12), post_parent=10),
    ],
    "staged_items": [item(100, 10, name="Renamed"), item(101, 10), item(105, 12)],
    "staged_meta": [
        *meta((10, "note", "staged"), (11, "note", "late"), entity="post"),
        *meta((105, None, None), entity="item"),
    ],
}


def build_next_sync(store: Store, folder, **staged) -> Sync:
    return Sync(
        staged_shop(Store.open(store.spark, write_tables(folder, **staged))),
        live_shop(store),
        id_map(store),
    )


def test_sync_writes_only_changes_and_detects_reordered_meta(spark, tmp_path):
    def make_shop(
        item_name: str, second_post_meta: list[tuple], status: str
    ) -> dict[str, list[dict]]:
        meta_rows = [
            (1, "a", "x"),
            (1, "b", None),
            *((2, *pair) for pair in second_post_meta),
            (3, "a", "x"),
        ]
        posts = [post(1), post(2), post(3, post_status=status)]
        return {
            "posts": posts,
            "items": [item(1, 1), item(2, 1, name=item_name)],
            "meta": meta(*meta_rows, entity="post"),
        }

    live = make_shop("Panel", [("a", "x"), ("a", "y")], "trash")
    staged = make_shop("New", [("a", "y"), ("a", "x")], "draft")
    staged["meta"] = [row | {"meta_id": row["meta_id"] << 40} for row in staged["meta"]]
    tables = dict(zip(("posts", "order_items", "postmeta"), live.values())) | {
        f"staged_{n}": staged[n] for n in staged
    }
    folder = write_tables(tmp_path / "shop", **tables)
    sync = Sync.into(Store.open(spark, folder), staged_shop(Store.open(spark, folder)))
    changes = {
        table: compute_changes() for table, compute_changes in sync.changes().items()
    }
    assert [collect_rows(change.removed) for change in changes.values()] == [
        [(3,)],
        [(2,)],
        [(2,)],
        [],
    ]
    assert_same_rows(
        changes["postmeta"].added(5).select("meta_id", "meta_value"),
        [(6, "y"), (7, "x")],
    )


@pytest.mark.parametrize(("bootstrap", "ids"), [(False, []), (True, [1, 2, 3, 4, 5])])
def test_empty_shop_imports_orders_only_when_bootstrapped(store_of, bootstrap, ids):
    store = store_of(**STAGED_TABLES)
    sync = Sync(
        staged_shop(store), live_shop(store), id_map(store), bootstrap=bootstrap
    )
    assert_same_rows(sync.posts().select("id"), [(post_id,) for post_id in ids])


def test_meta_ids_are_unique_and_preserve_staged_order(spark, odd_shop):
    rows = collect_rows(
        sync_meta(spark, odd_shop).select(
            "entity", "owner_id", "origin", "source_meta_id", "meta_id"
        )
    )
    assert len({(row[0], row[4]) for row in rows}) == len(rows)
    assert all(
        source_meta_id == meta_id
        for _, _, origin, source_meta_id, meta_id in rows
        if origin == "live"
    )
    for owner_rows in group_by(sorted(rows), lambda row: row[:2]).values():
        assert [row[4] for row in owner_rows] == sorted(row[4] for row in owner_rows)
