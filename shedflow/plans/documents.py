"""Queries for the lab's documents and the wide export."""

from pyspark.sql import DataFrame, SparkSession

from shedflow.jobs import documents
from shedflow.jobs.lab_outputs import count_output_rows, publish_lab_outputs
from shedflow.operators import export, lab
from shedflow.operators.specimens import get_stored_specimens
from shedflow.plans.trial import open_scratch_store
from shedflow.sources.scratch import scratch_path
from shedflow.sources.shop import live_shop, read_shop, read_table
from shedflow.sources.store import Store
from shedflow.vocabulary import SECOND_IDENTIFIER_LABEL, Conventions


def lab_worksheet(spark: SparkSession, path: str) -> DataFrame:
    """Write the worksheet as CSV: one row per ordered test, with its result key."""
    return documents.write_worksheet(
        read_shop(spark, path), scratch_path(spark, "worksheet")
    )


def slot_key_collisions(spark: SparkSession, path: str) -> DataFrame:
    """Find worksheet keys shared by multiple tests, which would all show the same result."""
    shop = read_shop(spark, path)
    return lab.find_key_collisions(lab.get_ordered_items(shop), shop.itemmeta)


def staff_result_status(spark: SparkSession, path: str) -> DataFrame:
    """Return the staff view of every ordered test, with its result and status."""
    shop = read_shop(spark, path)
    return lab.build_staff_status(lab.get_ordered_items(shop), shop.itemmeta)


def customer_result_status(spark: SparkSession, path: str) -> DataFrame:
    """Publish the customer view and return each customer's tests with their result and status."""
    return documents.publish_customer_view(open_scratch_store(spark, path)).table(
        "customer_result_status"
    )


def order_status_pages(spark: SparkSession, path: str) -> DataFrame:
    """Publish the staff and customer status views and return every specimen with its tests and results in each."""
    get_table = documents.publish_status_pages(open_scratch_store(spark, path)).table
    views = {
        audience: get_table(f"{audience}_result_status")
        for audience in ("staff", "customer")
    }
    return lab.build_status_pages(get_table("status_specimens"), **views)


def misfiled_tests(spark: SparkSession, path: str) -> DataFrame:
    """Find ordered calculator tests that are hidden from the lab or attributed to the wrong animal."""
    return documents.publish_misfiled_tests(open_scratch_store(spark, path)).table(
        "misfiled_tests"
    )


def specimen_labels(spark: SparkSession, path: str) -> DataFrame:
    """Write the sample-bag labels for every order, one per test, with page breaks."""
    return documents.publish_labels(open_scratch_store(spark, path)).table(
        "specimen_labels"
    )


def order_report(spark: SparkSession, path: str) -> DataFrame:
    """Write each order's result report and return its lines in display order."""
    return lab.flatten_reports(
        documents.publish_reports(open_scratch_store(spark, path)).table(
            "order_reports"
        )
    )


def wide_export(spark: SparkSession, path: str) -> DataFrame:
    """Write the default export as CSV: one row per specimen, one column per test position."""
    return documents.write_wide_export(
        read_shop(spark, path), scratch_path(spark, "export")
    ).rows


def export_cells(spark: SparkSession, path: str) -> DataFrame:
    """Return the export's test cells in long format for every stored specimen."""
    return export.to_long_format(
        get_stored_specimens(read_table(spark, path, "order_itemmeta"))
    )


def export_columns(spark: SparkSession, path: str) -> DataFrame:
    """Return the column names derived from the default export's specimens, in first-seen order."""
    return export.discover_columns(export.get_export_specimens(read_shop(spark, path)))


def export_request_counts(spark: SparkSession, path: str) -> DataFrame:
    """Count the orders and specimens selected by each logged export request."""
    store = Store.open(spark, path)
    return export.compute_export_request_sizes(
        live_shop(store), store.table("admin_requests")
    )


def shop_conventions_run(spark: SparkSession, path: str) -> DataFrame:
    """Write all documents, exports and models using the second identifier label, and return their row counts."""
    conventions = Conventions(identifier_labels=(SECOND_IDENTIFIER_LABEL,))
    return count_output_rows(
        publish_lab_outputs(spark, path, scratch_path(spark, "outputs"), conventions)
    )
