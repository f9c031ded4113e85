"""Storefront streaming jobs: the email outbox and daily cart demand."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from shedflow.functions.text import to_money
from shedflow.jobs.storefront import append_notices
from shedflow.operators import cart, notifications
from shedflow.operators.catalog import materialize_catalog
from shedflow.sources.scratch import materialize_to_parquet
from shedflow.sources.shop import live_shop
from shedflow.sources.store import Store
from shedflow.streaming.feeds import start_stream

CART_DEMAND_TABLE = "cart_demand"


def start_notifications(
    store: Store, requests: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append exactly one ``outbox`` row per qualifying request, for orders that exist when the stream starts."""
    recipients = materialize_to_parquet(notifications.get_recipients(live_shop(store)))
    return start_stream(
        store,
        "notifications",
        notifications.get_notification_requests(requests),
        lambda snapshot, batch_df: append_notices(snapshot, batch_df, recipients),
        interval,
    )


def start_cart_demand(
    store: Store, cart_lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Aggregate cart lines into daily totals in ``cart_demand``, using catalog prices as of stream start."""
    catalog = materialize_catalog(live_shop(store))

    def append_daily_totals(snapshot: Store, batch_df: DataFrame) -> Store:
        priced_lines = cart.validate_and_price_lines(
            cart.with_products(batch_df, catalog)
        )
        daily_totals = cart.aggregate_totals(
            priced_lines, "CAST(added_at AS date) AS cart_day", "product_id"
        )
        return snapshot.publish(append={CART_DEMAND_TABLE: daily_totals})

    pricing_inputs = cart_lines.select(
        "added_at", "product_id", "quantity", "specimens"
    )
    return start_stream(
        store, "cart_demand", pricing_inputs, append_daily_totals, interval
    )


def cart_demand(store: Store) -> DataFrame:
    """Return the current totals from ``start_cart_demand`` per day and product."""
    return summed_demand(store.table(CART_DEMAND_TABLE)).withColumnRenamed(
        "total", "cart_value"
    )


def summed_demand(parts: DataFrame) -> DataFrame:
    """Sum the per-batch totals into one row per day and product."""
    count_sums = (
        expr(f"sum({name}) AS {name}")
        for name in ("accepted_lines", "rejected_lines", "specimen_count")
    )
    return parts.groupBy("cart_day", "product_id").agg(
        *count_sums, expr(f"{to_money('sum(total)')} AS total")
    )
