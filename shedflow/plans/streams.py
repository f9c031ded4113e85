"""Queries that run a streaming job over a plain store's own tables until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shedflow.operators.edits import with_flat_texts
from shedflow.operators.sync_audits import order_summary
from shedflow.plans.trial import open_scratch_store
from shedflow.sources.shop import id_map, live_shop
from shedflow.sources.store import Store
from shedflow.streaming import dumps, edits, results, storefront
from shedflow.streaming.feeds import read_feed


def stream_dump_sync(spark: SparkSession, path: str) -> DataFrame:
    """Stream the dump files, migrate each delivery once it is complete, and summarize the final orders."""

    def start(scratch_store: Store, uploads: DataFrame) -> StreamingQuery:
        return dumps.start_dump_sync(
            dumps.append_delivery_end_markers(
                scratch_store, scratch_store.table("uploads")
            ),
            uploads,
        )

    store = _run_stream_to_completion(spark, path, start, "uploads")
    return order_summary(live_shop(store), id_map(store))


def stream_result_import(spark: SparkSession, path: str) -> DataFrame:
    """Stream the result files and return the final results."""
    return results.file_results(
        _run_stream_to_completion(spark, path, results.start_result_import, "uploads")
    )


def stream_lab_results(spark: SparkSession, path: str) -> DataFrame:
    """Stream result files and manual entries together and return the final results."""
    return results.lab_results(
        _run_stream_to_completion(
            spark, path, results.start_lab_results, "uploads", "admin_requests"
        )
    )


def stream_payload_edits(spark: SparkSession, path: str) -> DataFrame:
    """Stream staff edits and return the final text values of every edited item."""
    payloads = edits.current_payloads(
        _run_stream_to_completion(
            spark, path, edits.start_payload_edits, "admin_requests"
        )
    )
    return with_flat_texts(payloads, "edited").select(
        "item_id", "payload_format", "edits_applied", "texts"
    )


def stream_notifications(spark: SparkSession, path: str) -> DataFrame:
    """Stream the notification requests and return the final outbox."""
    return _run_stream_to_completion(
        spark, path, storefront.start_notifications, "admin_requests"
    ).table("outbox")


def stream_cart_demand(spark: SparkSession, path: str) -> DataFrame:
    """Stream the cart lines and return the final totals per day and product."""
    return storefront.cart_demand(
        _run_stream_to_completion(
            spark, path, storefront.start_cart_demand, "cart_lines"
        )
    )


def _run_stream_to_completion(
    spark: SparkSession, path: str, start, *tables: str
) -> Store:
    store = open_scratch_store(spark, path)
    feeds = (
        read_feed(spark, f"{store.manifest.origin}/{table}.parquet", table)
        for table in tables
    )
    start(store, *feeds).awaitTermination()
    return store.latest()
