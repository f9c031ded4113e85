"""Export orders as SQL dump files, load dumps into staging, and migrate them one delivery at a time."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shedflow.jobs.sync import write_merged
from shedflow.operators.deliveries import (
    bad_statements,
    validate_deliveries,
    deduplicate_rows,
    build_staging_tables,
)
from shedflow.operators.joins import lookup_join
from shedflow.operators.orders import IS_ORDER_OR_REFUND
from shedflow.operators.sync_audits import store_totals
from shedflow.sources.dump_output import MAX_FILE_BYTES, write_delivery
from shedflow.sources.dumps import dump_files, parse_dump_rows
from shedflow.sources.scratch import scratch_path, scratch_scope, materialize_to_parquet
from shedflow.sources.shop import SHOP_TABLES, Shop, id_map, live_shop
from shedflow.sources.store import Store
from shedflow.sources.uploads import read_upload_folder

LAST_DELIVERY = "delivery_no"

_VALIDATION_COLUMNS = ("delivery_no", "reason", "bad_statements")
_LINEAGE_COLUMNS = ("upload_id", "copies", "delivery_no")
_LOG_SCHEMA = """delivery_no bigint, accepted boolean, posts_added bigint, items_added bigint,
    post_rows bigint, postmeta_rows bigint, item_rows bigint, itemmeta_rows bigint, map_rows bigint,
    mark timestamp_ntz, reason string"""


def export_dump(
    store: Store,
    folder: str,
    table_prefix: str = "",
    max_file_bytes: int = MAX_FILE_BYTES,
) -> None:
    """Write all orders and refunds, with their items and metadata, as one delivery that another shop can migrate."""
    shop = live_shop(store)
    posts = shop.posts.where(IS_ORDER_OR_REFUND)
    items = lookup_join(
        shop.items, posts.selectExpr("id AS order_id"), "order_id", "left_semi"
    )
    tables = {
        "posts": posts,
        "postmeta": lookup_join(
            shop.postmeta, posts.selectExpr("id AS post_id"), "post_id", "left_semi"
        ),
        "order_items": items,
        "order_itemmeta": lookup_join(
            shop.itemmeta, items, "order_item_id", "left_semi"
        ),
    }
    with scratch_scope(store.spark):
        write_delivery(tables, folder, table_prefix, max_file_bytes)


def load_dumps(staging: Store, uploads: DataFrame) -> Store:
    """Publish the four typed tables, ``bad_statements`` and the ``deliveries`` validation, partitioned by delivery."""
    files = dump_files(uploads)
    with scratch_scope(staging.spark):
        rows = materialize_to_parquet(parse_dump_rows(files))
        malformed = bad_statements(rows)
        tables = {
            **build_staging_tables(deduplicate_rows(rows)),
            "bad_statements": malformed,
            "deliveries": validate_deliveries(files, malformed),
        }
        return staging.publish(tables, partition_by=["delivery_no"])


def migrate_dump_folder(
    spark: SparkSession,
    folder: str,
    live_path: str,
    output: str | None = None,
    *,
    delivery_no: int | None = None,
    **merge_options: bool,
) -> Store:
    """Migrate a folder with one numbered subfolder per delivery, or a single delivery identified by ``delivery_no``."""
    with scratch_scope(spark):
        uploads = read_upload_folder(spark, folder, "dump", delivery_no=delivery_no)
        if (
            unassigned_file := uploads.where("is_first AND delivery_no IS NULL")
            .select("file_name")
            .first()
        ):
            raise ValueError(
                f"{unassigned_file.file_name} is in no numbered folder, and no delivery number was given"
            )
        return migrate_deliveries(
            Store.open(spark, live_path, output), uploads, **merge_options
        )


def migrate_deliveries(
    store: Store, uploads: DataFrame, **merge_options: bool
) -> Store:
    """Merge accepted deliveries into the store in ascending order, committing one version per delivery.

    All files are validated before any data changes. A rejected delivery also gets a version, which only
    records the reason and appends to ``bad_statements``. Deliveries already in the log are skipped,
    so an interrupted run is safe to restart, and a corrected delivery needs a new number.
    ``merge_options`` (``bootstrap`` and ``keep_results``) are passed to ``write_merged``.
    """
    store = reject_late_deliveries(store, uploads)
    with scratch_scope(store.spark):
        staging = load_dumps(
            Store.open(store.spark, scratch_path(store.spark, "staging")),
            get_pending_uploads(store, uploads),
        )
        totals = _compute_totals(store)
        # Collects one row per delivery. Each depends on the IDs assigned by the previous one, so they run sequentially.
        for delivery_no, reason, malformed_count in sorted(
            staging.table("deliveries").select(*_VALIDATION_COLUMNS).collect()
        ):
            previous_totals, read_table = totals, partial(
                _read_delivery_table, staging, delivery_no
            )
            if reason is None:
                staged = Shop.of(
                    **{
                        name: read_table(name).drop(*_LINEAGE_COLUMNS)
                        for name in SHOP_TABLES
                    }
                )
                previous_store, store = store, write_merged(
                    store, staged, delivery_no=delivery_no, **merge_options
                )
                totals = _compute_incremental_totals(store, previous_store, totals)
            elif malformed_count:
                store = store.write(
                    append={"bad_statements": read_table("bad_statements")}
                )
            store = store.with_progress(LAST_DELIVERY, delivery_no).commit(
                delivery_no=delivery_no,
                accepted=reason is None,
                reason=reason,
                posts_added=totals["post_rows"] - previous_totals["post_rows"],
                items_added=totals["item_rows"] - previous_totals["item_rows"],
                **totals,
            )
    return store


def reject_late_deliveries(store: Store, uploads: DataFrame) -> Store:
    """Log new deliveries that arrive out of order as ``late``, since their stale rows would overwrite newer ones."""
    if (last_delivery_no := store.progress(LAST_DELIVERY)) is None:
        return store
    earlier_deliveries = (
        uploads.where(f"upload_type = 'dump' AND delivery_no < {last_delivery_no}")
        .select("delivery_no")
        .distinct()
    )
    late_deliveries = sorted(
        earlier_deliveries.join(
            read_delivery_log(store), "delivery_no", "left_anti"
        ).collect()
    )
    unchanged_totals = (
        {"posts_added": 0, "items_added": 0, **_compute_totals(store)}
        if late_deliveries
        else {}
    )
    for (delivery_no,) in late_deliveries:
        store = store.commit(
            delivery_no=delivery_no, accepted=False, reason="late", **unchanged_totals
        )
    return store


def get_pending_uploads(store: Store, uploads: DataFrame) -> DataFrame:
    """Return the uploads whose delivery number is higher than the last one processed."""
    last_delivery_no = store.progress(LAST_DELIVERY)
    return (
        uploads
        if last_delivery_no is None
        else uploads.where(f"delivery_no > {last_delivery_no}")
    )


def read_delivery_log(store: Store) -> DataFrame:
    """Return one row per processed delivery, with its acceptance status, added row counts and resulting totals."""
    return store.notes(_LOG_SCHEMA).where("delivery_no IS NOT NULL")


def _read_delivery_table(staging: Store, delivery_no: int, table: str) -> DataFrame:
    return staging.table(table).where(f"delivery_no = {delivery_no}")


def _compute_totals(store: Store) -> dict:
    def read_as_inserts(name: str) -> DataFrame:
        return (id_map(store) if name == "id_map" else store.table(name)).selectExpr(
            "*", "1 AS sign"
        )

    return store_totals(read_as_inserts).asDict() | _get_watermark(store)


def _compute_incremental_totals(
    store: Store, earlier: Store, earlier_totals: dict
) -> dict:
    """Update the totals by scanning only the files added or removed since ``earlier``."""
    deltas = store_totals(partial(store.growth, earlier=earlier)).asDict()
    return {
        name: earlier_totals[name] + delta for name, delta in deltas.items()
    } | _get_watermark(store)


def _get_watermark(store: Store) -> dict:
    return {"mark": store.marks("posts")["posts"]["order_time"]}
