"""Typed views of orders and their line items."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shedflow.functions.sql import Sql, literal, is_in
from shedflow.functions.text import amount, full_name, to_money, whole_number
from shedflow.operators.joins import lookup_join
from shedflow.operators.meta import with_lookups
from shedflow.sources.scratch import materialize_to_parquet
from shedflow.sources.shop import Shop
from shedflow.vocabulary import (
    DEFAULT_STATUSES,
    LINE_ITEM,
    ORDER,
    REFUND,
    REFUNDED,
    Conventions,
)

IS_ORDER: Sql = f"post_type = {literal(ORDER)}"
IS_REFUND: Sql = f"post_type = {literal(REFUND)}"
IS_ORDER_OR_REFUND: Sql = is_in("post_type", (ORDER, REFUND))
HAS_DEFAULT_STATUS: Sql = is_in("order_status", DEFAULT_STATUSES)


def has_default_status(conventions: Conventions) -> Sql:
    """Build the ``HAS_DEFAULT_STATUS`` predicate for a shop with custom statuses."""
    return is_in("order_status", conventions.default_statuses)


def month_of(timestamp: Sql) -> Sql:
    """Truncate a timestamp to the first day of its month."""
    return f"trunc(CAST({timestamp} AS date), 'month')"


def get_order_headers(posts: DataFrame) -> DataFrame:
    """Return each order's ID, status and creation timestamps without reading its meta rows."""
    return posts.where(IS_ORDER).selectExpr(
        "id AS order_id",
        "post_status AS order_status",
        "post_date AS created_at",
        "post_date_gmt AS created_gmt",
    )


def order_view(shop: Shop, **extra_keys: str) -> DataFrame:
    """Return one typed row per order. Guests have customer ID 0. ``extra_keys`` adds lookups as string columns."""
    meta_keys = {
        "customer": "_customer_user",
        "first_name": "_billing_first_name",
        "last_name": "_billing_last_name",
        "email": "_billing_email",
        "total": "_order_total",
        **extra_keys,
    }
    orders = get_order_headers(shop.by_owner("posts"))
    meta = shop.by_owner("postmeta", *meta_keys.values())
    return with_lookups(orders, meta, "order_id", **meta_keys).selectExpr(
        "order_id",
        "order_status",
        "created_at",
        "created_gmt",
        f"coalesce({whole_number('customer')}, 0) AS customer_id",
        "first_name",
        "last_name",
        f"{full_name('first_name', 'last_name')} AS customer_name",
        "email",
        f"{amount('total')} AS order_total",
        *extra_keys,
    )


def filter_line_items(items: DataFrame) -> DataFrame:
    """Return the purchased line items, excluding shipping, fees, coupons and tax."""
    return items.where(f"order_item_type = {literal(LINE_ITEM)}").selectExpr(
        "order_item_id AS item_id", "order_id", "order_item_name AS item_name"
    )


def join_line_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Join line items to the given orders on ``order_id``."""
    return lookup_join(filter_line_items(items), orders, "order_id")


def filter_shop_by_orders(shop: Shop, order_filter: Sql) -> Shop:
    """Filter the shop's tables to the orders matching a predicate on ``order_view``.

    The order IDs are materialized first. If there are few, Spark can then broadcast them and filter the
    meta rows during the scan instead of shuffling every payload.
    """
    order_ids = materialize_to_parquet(
        order_view(shop).where(order_filter).select("order_id")
    )
    items = materialize_to_parquet(
        lookup_join(shop.items, order_ids, "order_id", "left_semi")
    )
    return Shop.of(
        shop.conventions,
        posts=shop.posts.join(order_ids.toDF("id"), "id", "left_semi"),
        postmeta=lookup_join(
            shop.postmeta, order_ids.toDF("post_id"), "post_id", "left_semi"
        ),
        order_items=items,
        order_itemmeta=lookup_join(shop.itemmeta, items, "order_item_id", "left_semi"),
    )


def compute_monthly_net_revenue(shop: Shop) -> DataFrame:
    """Compute monthly order totals net of refunds. Each refund is attributed to the month of its order."""
    refunds = shop.posts.where(IS_REFUND).selectExpr("id", "post_parent AS order_id")
    refund_totals = (
        with_lookups(refunds, shop.postmeta, "id", refund="_refund_amount")
        .groupBy("order_id")
        .agg(expr("count(*) AS refunds"), expr(f"sum({amount('refund')}) AS refunded"))
    )
    is_paid = is_in("order_status", (*shop.conventions.default_statuses, REFUNDED))
    monthly_totals = (
        order_view(shop)
        .where(f"{is_paid} AND created_at IS NOT NULL")
        .join(refund_totals, "order_id", "left")
        .groupBy(expr(f"{month_of('created_at')} AS order_month"))
        .agg(
            expr("count(*) AS order_count"),
            expr(f"{to_money('coalesce(sum(order_total), 0)')} AS gross"),
            expr("coalesce(sum(refunds), 0) AS refund_count"),
            expr(f"{to_money('coalesce(sum(refunded), 0)')} AS refunded"),
        )
    )
    # The unpartitioned window is safe: its input is one row per calendar month, regardless of order volume.
    return monthly_totals.selectExpr(
        "*",
        f"{to_money('gross - refunded')} AS net",
        f"{to_money('sum(gross - refunded) OVER (ORDER BY order_month)')} AS running_net",
    )
