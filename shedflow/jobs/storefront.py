"""Storefront jobs: product settings, checkout, intake lists and the email outbox."""

from pyspark.sql import DataFrame, SparkSession

from shedflow.jobs.ledger import not_yet_in
from shedflow.operators import cart, catalog, notifications, quotes
from shedflow.sources.intake_files import parse_intake_animals, intake_files
from shedflow.sources.option_files import legacy_options, option_files
from shedflow.sources.scratch import scratch_scope, materialize_to_parquet
from shedflow.sources.shop import live_shop
from shedflow.sources.store import Store
from shedflow.sources.uploads import read_upload_folder


def save_catalog(store: Store, requests: DataFrame) -> Store:
    """Upsert the submitted product settings into ``postmeta``, and list them in ``saved_settings``.

    Processed requests are recorded in ``handled_saves``. They are never reapplied, but still supersede older requests.
    """
    shop = live_shop(store)
    new_requests = not_yet_in(
        requests.where("request_type = 'save_product'"),
        store,
        "handled_saves",
        "request_id",
    ).distinct()
    history = new_requests.selectExpr("*", "true AS is_fresh")
    if store.has("handled_saves"):
        prior_requests = store.table("handled_saves").join(
            new_requests.select("post_id").distinct(), "post_id", "left_semi"
        )
        history = history.unionByName(prior_requests, allowMissingColumns=True)
    with scratch_scope(store.spark):
        settings = materialize_to_parquet(
            catalog.parse_submitted_settings(history, shop.posts, "is_fresh")
        )
        changes = {"postmeta": catalog.upsert_settings(shop.postmeta, settings)}
        return store.publish(
            {"saved_settings": settings},
            change=changes,
            append={"handled_saves": new_requests},
        )


def import_legacy_options(store: Store, uploads: DataFrame) -> Store:
    """Publish the legacy calculator's ``legacy_options``, and list files that yield none in ``unused_option_files``."""
    files = option_files(uploads)
    unused_files = files.where("problem IS NOT NULL").select(
        "upload_id", "file_name", "problem"
    )
    return store.publish(
        {"legacy_options": legacy_options(files), "unused_option_files": unused_files}
    )


def check_out(store: Store, cart_lines: DataFrame) -> Store:
    """Append the panels of the valid checked-out lines to ``order_itemmeta``.

    Accepted lines are recorded in ``stored_cart_lines`` in the same store version, so they are never written
    twice. Lines that fail validation or whose item is missing go to ``rejected_cart_lines``.
    """
    shop = live_shop(store)
    pending = not_yet_in(cart_lines, store, "stored_cart_lines", "cart_line_id")
    with scratch_scope(store.spark):
        priced = cart.validate_and_price_lines(
            cart.with_products(pending, catalog.materialize_catalog(shop))
        )
        lines = materialize_to_parquet(cart.get_checked_out_lines(priced, shop.items))
        accepted = lines.where("panel IS NOT NULL").drop("verdict", "has_item")
        rejected = lines.where("verdict != 'ok' OR NOT has_item")
        panels = cart.build_panel_meta(accepted, store.highest_id("order_itemmeta"))
        return store.publish(
            {
                "rejected_cart_lines": rejected.select(
                    "cart_line_id", "order_item_id", "verdict", "has_item"
                )
            },
            append={"order_itemmeta": panels, "stored_cart_lines": accepted},
        )


def import_intake_folder(
    spark: SparkSession,
    folder: str,
    product_id: int,
    live: str,
    output: str | None = None,
) -> Store:
    """Import a folder of intake CSV files for a single product; see ``import_intake``."""
    with scratch_scope(spark):
        uploads = read_upload_folder(spark, folder, "intake", product_id=product_id)
        return import_intake(Store.open(spark, live, output), uploads)


def import_intake(store: Store, uploads: DataFrame) -> Store:
    """Publish the matched and quoted ``intake_specimens``, and the ``unmatched_intake_files``."""
    files = intake_files(uploads)
    with scratch_scope(store.spark):
        products = catalog.materialize_catalog(live_shop(store))
        return store.publish(
            {
                "intake_specimens": quotes.match_intake(
                    parse_intake_animals(files), products
                ),
                "unmatched_intake_files": quotes.unmatched_intake_files(
                    files, products
                ),
            }
        )


def enqueue_notifications(store: Store, requests: DataFrame) -> Store:
    """Append one ``outbox`` row per eligible notification request that is not already queued. No email is sent."""
    recipients = notifications.get_recipients(live_shop(store))
    return append_notices(
        store, notifications.get_notification_requests(requests), recipients
    )


def append_notices(
    store: Store, notification_requests: DataFrame, recipients: DataFrame
) -> Store:
    """Append ``outbox`` rows for preselected requests and recipients; see ``enqueue_notifications``."""
    pending = not_yet_in(notification_requests, store, "outbox", "request_id")
    return store.publish(
        append={"outbox": notifications.build_outbox_rows(pending, recipients)}
    )
