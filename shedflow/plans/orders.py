"""Queries on orders and customers."""

from pyspark.sql import DataFrame, SparkSession

from shedflow.jobs.storefront import enqueue_notifications
from shedflow.operators import customers, meta, orders, payloads
from shedflow.plans.trial import open_scratch_store
from shedflow.sources.shop import read_shop, read_table


def order_view(spark: SparkSession, path: str) -> DataFrame:
    """Return one typed row per order, with its customer and total."""
    return orders.order_view(read_shop(spark, path))


def order_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return the line items of all orders, with product, amounts and payload format."""
    return payloads.order_lines(read_shop(spark, path))


def visible_item_meta(spark: SparkSession, path: str) -> DataFrame:
    """Return the user-visible item meta rows."""
    return meta.get_visible_item_meta(read_table(spark, path, "order_itemmeta"))


def specimen_meta(spark: SparkSession, path: str) -> DataFrame:
    """Return the testing details of items that store their specimens as plain numbered meta rows."""
    return meta.get_specimen_meta(read_table(spark, path, "order_itemmeta"))


def monthly_net_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Compute order totals net of refunds by order month, used as control totals to reconcile a migration."""
    return orders.compute_monthly_net_revenue(read_shop(spark, path))


def customer_directory(spark: SparkSession, path: str) -> DataFrame:
    """Return customer accounts numbered in first-name order, as listed in the export's customer filter."""
    return customers.build_customer_directory(read_table(spark, path, "shop_users"))


def customer_identity(spark: SparkSession, path: str) -> DataFrame:
    """Resolve each order's buyer identity by transitively linking shared contact details."""
    return customers.resolve_buyer_identities(read_shop(spark, path))


def notification_outbox(spark: SparkSession, path: str) -> DataFrame:
    """Build an outbox of customer emails from the notification requests."""
    store = open_scratch_store(spark, path)
    return enqueue_notifications(store, store.table("admin_requests")).table("outbox")
