"""Reports on ordered tests across all three payload formats."""

from pyspark.sql import DataFrame, SparkSession

from shedflow.functions.sql import Sql
from shedflow.jobs.payloads import get_current_tests
from shedflow.operators import bundles, demand, lab_reports, notifications, spelling
from shedflow.operators.catalog import build_product_catalog
from shedflow.operators.orders import HAS_DEFAULT_STATUS, get_order_headers, order_view
from shedflow.operators.payloads import decode_line_panels
from shedflow.operators.results import (
    parse_entry_requests,
    get_file_writes,
    get_manual_writes,
    get_stored_results,
)
from shedflow.operators.specimens import explode_panel_specimens
from shedflow.sources.result_files import result_files, parse_result_lines
from shedflow.sources.shop import live_shop, read_shop
from shedflow.sources.store import Store


def result_audit(spark: SparkSession, path: str) -> DataFrame:
    """Find stored results that match no ordered test or are not among the lab's allowed values."""
    store = Store.open(spark, path)
    return lab_reports.audit_results(
        get_stored_results(store.table("order_itemmeta")), get_current_tests(store)
    )


def unknown_test_names(spark: SparkSession, path: str) -> DataFrame:
    """Find ordered test names missing from the product catalog, with the closest catalog match."""
    store = Store.open(spark, path)
    return spelling.fuzzy_match_unknown_names(
        get_current_tests(store), build_product_catalog(live_shop(store))
    )


def order_progress(spark: SparkSession, path: str) -> DataFrame:
    """Compute lab progress per order and flag orders marked completed prematurely."""
    return lab_reports.compute_order_progress(_load_current_tests(spark, path))


def lab_backlog(spark: SparkSession, path: str) -> DataFrame:
    """Summarize pending tests in open orders by test and age."""
    store = Store.open(spark, path)
    return lab_reports.compute_backlog(
        get_current_tests(store, lab_reports.IS_OPEN), store.table("posts")
    )


def resample_list(spark: SparkSession, path: str) -> DataFrame:
    """Find specimens that still need a new sample from the customer."""
    store = Store.open(spark, path)
    return lab_reports.find_specimens_to_resample(
        get_current_tests(store), order_view(live_shop(store))
    )


def results_since_notice(spark: SparkSession, path: str) -> DataFrame:
    """Find results that were added, corrected or withdrawn after the customer was last notified."""
    store = Store.open(spark, path)
    requests = store.table("admin_requests")
    result_lines = parse_result_lines(result_files(store.table("uploads")))
    notification_requests = notifications.get_notification_requests(requests)
    outbox = notifications.build_outbox_rows(
        notification_requests, notifications.get_recipients(live_shop(store))
    )
    result_writes = get_file_writes(result_lines).union(
        get_manual_writes(parse_entry_requests(requests))
    )
    return notifications.find_results_changed_since_notice(
        outbox, get_current_tests(store), result_writes
    )


def test_outcome_rates(spark: SparkSession, path: str) -> DataFrame:
    """Compute genotype counts, allele frequency and the inconclusive result rate for each genetic test."""
    return lab_reports.compute_outcome_rates(_load_current_tests(spark, path))


def specimen_history(spark: SparkSession, path: str) -> DataFrame:
    """Find animals tested more than once for the same trait and report whether their results agree."""
    return lab_reports.find_repeated_tests(
        _load_current_tests(spark, path, "customer_id != 0")
    )


def approx_turnaround(spark: SparkSession, path: str) -> DataFrame:
    """Estimate the median and tail quantiles of lab turnaround time by order month."""
    store = Store.open(spark, path)
    return lab_reports.estimate_turnaround_quantiles(
        parse_result_lines(result_files(store.table("uploads"))), live_shop(store)
    )


def test_demand(spark: SparkSession, path: str) -> DataFrame:
    """Rank tests by monthly demand."""
    return demand.aggregate_monthly_demand(
        _load_current_tests(spark, path, demand.IS_DATED_SALE)
    )


def approx_test_reach(spark: SparkSession, path: str) -> DataFrame:
    """Compute approximate distinct counts of customers and animals for each test, per year and overall."""
    return demand.estimate_reach(
        _load_current_tests(spark, path, demand.IS_ACCOUNT_SALE)
    )


def test_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Attribute panel revenue to individual tests."""
    shop = read_shop(spark, path)
    sold_panels = decode_line_panels(
        shop, get_order_headers(shop.posts).where(HAS_DEFAULT_STATUS)
    )
    return demand.aggregate_revenue_by_test(explode_panel_specimens(sold_panels))


def frequent_test_sets(spark: SparkSession, path: str) -> DataFrame:
    """Find frequent itemsets of tests ordered for the same specimen."""
    return bundles.find_frequent_itemsets(
        _load_current_tests(spark, path, HAS_DEFAULT_STATUS)
    )


def _load_current_tests(
    spark: SparkSession, path: str, orders: Sql = "true"
) -> DataFrame:
    return get_current_tests(Store.open(spark, path), orders)
