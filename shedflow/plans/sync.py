"""Queries for syncing the staged extract into the live tables."""

from pyspark.sql import DataFrame, SparkSession

from shedflow.functions.slot_keys import SLOT_KEY
from shedflow.jobs.results import RESULT_OUTCOMES, ingest_results
from shedflow.jobs.sync import (
    OVERRULED_RESULTS,
    reconcile,
    repair_embedded_ids,
    reserve_ids,
    sync_orders,
)
from shedflow.operators import sync_audits
from shedflow.operators.embedded_ids import HOLDS_REFERENCE
from shedflow.operators.results import get_stored_results
from shedflow.operators.sync import Sync
from shedflow.plans.trial import open_scratch_store
from shedflow.sources.scratch import scratch_path
from shedflow.sources.shop import id_map, live_shop, staged_shop
from shedflow.sources.store import Store


def order_sync(spark: SparkSession, path: str) -> DataFrame:
    """Run one sync and summarize every order and refund in the published store."""
    published_store = sync_orders(spark, path, path, scratch_path(spark, "trial"))
    return sync_audits.order_summary(
        live_shop(published_store), id_map(published_store)
    )


def sync_increment(spark: SparkSession, path: str) -> DataFrame:
    """Return staged orders newer than the live high-water mark, with their refunds and items."""
    return _build_sync(Store.open(spark, path)).increment()


def sync_post_map(spark: SparkSession, path: str) -> DataFrame:
    """Write the post id map for the next run and return it with the origin of each mapping."""
    store = open_scratch_store(spark, path)
    return reserve_ids(store, staged_shop(store)).table("post_map")


def sync_item_map(spark: SparkSession, path: str) -> DataFrame:
    """Write the item id map for the next run and return it with the origin of each mapping."""
    store = open_scratch_store(spark, path)
    return reserve_ids(store, staged_shop(store)).table("item_map")


def sync_posts(spark: SparkSession, path: str) -> DataFrame:
    """Return the posts after one sync, each marked as kept, updated or inserted."""
    return _build_sync(Store.open(spark, path)).posts()


def sync_items(spark: SparkSession, path: str) -> DataFrame:
    """Return the order items after one sync, each marked as kept, updated, inserted or restored."""
    return _build_sync(Store.open(spark, path)).items()


def sync_meta(spark: SparkSession, path: str) -> DataFrame:
    """Return the post and item meta rows after one sync, each with a reference to its source row."""
    sync = _build_sync(Store.open(spark, path))
    lineage_columns = ["origin", "source_meta_id", "meta_id"]
    key_value_columns = ["meta_key", "meta_value"]
    postmeta = sync.postmeta().selectExpr(
        "'post' AS entity", *lineage_columns, "post_id AS owner_id", *key_value_columns
    )
    return postmeta.union(
        sync.itemmeta().selectExpr(
            "'item'", *lineage_columns, "order_item_id", *key_value_columns
        )
    )


def sync_skipped(spark: SparkSession, path: str) -> DataFrame:
    """Return the staged posts and items that a sync skips, with the reason."""
    return sync_audits.skipped_rows(_build_sync(Store.open(spark, path)))


def sync_change_preview(spark: SparkSession, path: str) -> DataFrame:
    """Preview the values a sync would overwrite in existing orders and refunds."""
    return sync_audits.change_preview(_build_sync(Store.open(spark, path)))


def sync_id_conflicts(spark: SparkSession, path: str) -> DataFrame:
    """Find ids that refer to different entities in the staged and live shops."""
    return sync_audits.id_conflicts(_build_sync(Store.open(spark, path)))


def sync_lost_results(spark: SparkSession, path: str) -> DataFrame:
    """Find live lab results that a sync would delete or overwrite."""
    return sync_audits.lost_results(_build_sync(Store.open(spark, path)))


def sync_keeping_results(spark: SparkSession, path: str) -> DataFrame:
    """Ingest all results, run one sync that preserves them, and return each with any staged result it overrode."""
    store = open_scratch_store(spark, path)
    ingested_store = ingest_results(
        store, store.table("uploads"), store.table("admin_requests")
    )
    read_synced_table = sync_orders(
        spark, path, ingested_store.location, keep_results=True
    ).table
    return (
        get_stored_results(read_synced_table("order_itemmeta"))
        .where("result != ''")
        .join(
            read_synced_table(OVERRULED_RESULTS).where(
                f"version > {ingested_store.manifest.version}"
            ),
            SLOT_KEY,
            "full",
        )
        .join(
            read_synced_table(RESULT_OUTCOMES).select(*SLOT_KEY, "winner.source"),
            SLOT_KEY,
            "left",
        )
        .selectExpr(
            *SLOT_KEY,
            "coalesce(result, '') AS result",
            "source",
            "staged_result AS overruled",
        )
    )


def sync_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """Run one sync and reconcile each staged order and refund against the published store."""
    published_store = sync_orders(spark, path, path, scratch_path(spark, "trial"))
    return reconcile(
        spark, path, published_store.location, scratch_path(spark, "report")
    ).table("reconciled_posts")


def embedded_id_repair(spark: SparkSession, path: str) -> DataFrame:
    """Run one sync, remap stale ids embedded in item meta values, and return each reference with its final value."""
    repaired_store = repair_embedded_ids(
        spark,
        path,
        sync_orders(spark, path, path, scratch_path(spark, "trial")).location,
    )
    meta_values = (
        repaired_store.table("order_itemmeta")
        .where(HOLDS_REFERENCE)
        .select("meta_id", "meta_value")
    )
    return (
        repaired_store.table("embedded_references")
        .join(meta_values, "meta_id")
        .drop("meta_id")
    )


def store_integrity(spark: SparkSession, path: str) -> DataFrame:
    """Find referential integrity violations across the live tables and the id map."""
    store = Store.open(spark, path)
    return sync_audits.broken_references(live_shop(store), id_map(store))


def _build_sync(store: Store) -> Sync:
    return Sync.into(store, staged_shop(store))
