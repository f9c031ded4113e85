"""Produce the lab's documents, exports and models in one run, using the same conventions."""

import datetime
import json
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shedflow.jobs import documents, models
from shedflow.jobs.payloads import write_normalized
from shedflow.operators import export, lab
from shedflow.operators.joins import lookup_join
from shedflow.operators.specimens import explode_specimens
from shedflow.sources.scratch import scratch_scope, materialize_to_parquet
from shedflow.sources.shop import live_shop
from shedflow.sources.store import Store, run_concurrently
from shedflow.vocabulary import Conventions

# Maps each job to its output table and the grouping key for its row counts.
OUTPUTS = {
    "lab_worksheet": ("lab_worksheet", "item_id"),
    "specimen_labels": ("specimen_labels", "item_id"),
    "order_report": ("order_report_lines", "item_id"),
    "wide_export": ("wide_export", "item_id"),
    "export_columns": ("export_columns", "column_name"),
    "normalized_tests": ("normalized_tests", "item_id"),
    "carrier_prediction": ("carrier_predictions", "item_id"),
    "test_recommendations": ("recommendations", "customer_id"),
}


def publish_lab_outputs(
    spark: SparkSession,
    live_path: str,
    output: str,
    conventions: Conventions = Conventions(),
    cutoff: datetime.date = models.DEFAULT_CUTOFF,
) -> Store:
    """Publish all ``OUTPUTS`` tables for the store at ``live_path`` as one version at ``output``.

    Payloads are decoded once for all four documents, and both models train on the newly written normalized
    tests. The ``conventions`` table records the run's conventions as JSON. The worksheet and the export are
    also written as CSV, with their paths recorded in the commit metadata.
    """
    store = Store.open(spark, live_path, output)
    shop = live_shop(store, conventions)
    export_filter = export.ExportFilter()
    with scratch_scope(spark):
        items = materialize_to_parquet(
            lab.get_ordered_items(shop).drop(
                "panel_text", "calculator_text", "panel", "calculator"
            )
        )
        selected_orders = export.filter_orders(shop, export_filter).select("order_id")
        export_specimens = explode_specimens(
            materialize_to_parquet(
                lookup_join(items, selected_orders, "order_id", "left_semi")
            )
        )
        store = write_normalized(store, conventions).write(
            {
                "conventions": spark.range(1).select(
                    lit(json.dumps(conventions._asdict())).alias("json")
                ),
                "lab_worksheet": lab.build_worksheet(items),
                "specimen_labels": lab.labels(items).orderBy(*lab.LABEL_ORDER),
                "order_reports": lab.build_order_reports(items, shop.itemmeta),
                "wide_export": export.to_wide_format(export_specimens),
                "export_columns": export.discover_columns(export_specimens),
            }
        )
    store = store.write(
        {"order_report_lines": lab.flatten_reports(store.table("order_reports"))}
    )
    store = models.write_recommendations(
        models.write_carriers(store, cutoff, conventions), cutoff, conventions
    )
    folder = (
        f"{store.location}/csv/{datetime.datetime.now(datetime.UTC):%Y%m%d_%H%M%S_%f}"
    )
    csv_paths = {"worksheet": f"{folder}/worksheet", "export": f"{folder}/orders"}
    run_concurrently(
        spark,
        partial(
            documents.write_worksheet_csv,
            store.table("lab_worksheet"),
            csv_paths["worksheet"],
        ),
        partial(
            documents.write_export_csv, store.table("wide_export"), csv_paths["export"]
        ),
    )
    return store.commit(**csv_paths)


def count_output_rows(store: Store) -> DataFrame:
    """Return ``(job, subject, row_count)`` for the published ``OUTPUTS``, counting specimens for ``export_columns``."""

    def get_row_weights(job: str, table: str, key_column: str) -> DataFrame:
        weight_expr = "row_count" if job == "export_columns" else "1L"
        return store.table(table).selectExpr(
            f"'{job}' AS job",
            f"string({key_column}) AS subject",
            f"{weight_expr} AS size",
        )

    row_weights = reduce(
        DataFrame.union,
        (get_row_weights(job, *output) for job, output in OUTPUTS.items()),
    )
    return (
        row_weights.groupBy("job", "subject")
        .sum("size")
        .toDF("job", "subject", "row_count")
    )
