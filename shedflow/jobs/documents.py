"""Write the lab's documents and the wide export."""

import datetime
import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shedflow.functions.sql import is_in
from shedflow.operators import export, lab, misfiled
from shedflow.operators.export import ExportFilter
from shedflow.operators.orders import filter_shop_by_orders
from shedflow.operators.payloads import decode_line_payloads
from shedflow.operators.specimens import with_specimens
from shedflow.sources.csv_output import write_csv
from shedflow.sources.scratch import scratch_scope, materialize_to_parquet
from shedflow.sources.shop import Shop, live_shop
from shedflow.sources.store import Store
from shedflow.vocabulary import SECOND_IDENTIFIER_LABEL, Conventions

# Maps worksheet headers to their source columns.
WORKSHEET_COLUMNS = {
    "Customer Name": "customer_name",
    "Snake ID": "snake_id",
    "Unique ID": "unique_id",
    "Test": "test",
    "Result": "result",
}

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Export:
    """The exported rows and their CSV folder. ``path`` is ``None`` if no order matched."""

    rows: DataFrame
    path: str | None


def write_wide_export(
    shop: Shop,
    folder: str,
    export_filter: ExportFilter = ExportFilter(),
    run_at: datetime.datetime | None = None,
) -> Export:
    """Export the selected orders to a subfolder named after ``run_at``, which defaults to the current UTC time."""
    if (
        export_filter.start_date
        or export_filter.order_status
        or export_filter.customer_id
    ):
        shop = filter_shop_by_orders(shop, export_filter.condition(shop.conventions))
    rows = materialize_to_parquet(
        export.to_wide_format(export.get_export_specimens(shop, export_filter))
    )
    if rows.isEmpty() and export.filter_orders(shop, export_filter).isEmpty():
        _log.warning("No order matches %s; nothing was written.", export_filter)
        return Export(rows, None)
    path = (
        f"{folder}/orders_{run_at or datetime.datetime.now(datetime.UTC):%Y%m%d_%H%M%S}"
    )
    write_export_csv(rows, path)
    return Export(rows, path)


def write_export_csv(rows: DataFrame, path: str) -> None:
    """Write materialized ``to_wide_format`` output as sorted CSV, with a column for each populated test position."""
    mutation_columns = {
        f"mutation {position}": f"get(mutations, {position - 1})"
        for position in export.collect_mutation_positions(rows)
    }
    write_csv(
        rows.orderBy("order_id", "item_id", "specimen_no"),
        export.FIXED_COLUMNS | mutation_columns,
        path,
    )


def write_worksheet(
    shop: Shop, path: str, order_ids: Iterable[int] | None = None
) -> DataFrame:
    """Write the worksheet for the given orders (all by default) as CSV and return its rows."""
    rows = materialize_to_parquet(
        lab.build_worksheet(lab.get_ordered_items(_filter_orders(shop, order_ids)))
    )
    write_worksheet_csv(rows, path)
    return rows


def write_worksheet_csv(rows: DataFrame, path: str) -> None:
    """Write materialized worksheet rows as sorted CSV with the worksheet headers."""
    write_csv(rows.orderBy("order_id", "item_id", "row_no"), WORKSHEET_COLUMNS, path)


def publish_labels(
    store: Store,
    order_ids: Iterable[int] | None = None,
    conventions: Conventions = Conventions(),
) -> Store:
    """Publish ``specimen_labels``, with files and rows sorted for printing and grouped by order."""
    with scratch_scope(store.spark):
        labels = materialize_to_parquet(
            lab.labels(
                lab.get_ordered_items(
                    _filter_orders(live_shop(store, conventions), order_ids)
                )
            )
        )
        return store.publish({"specimen_labels": labels.orderBy(*lab.LABEL_ORDER)})


def publish_reports(
    store: Store,
    order_ids: Iterable[int] | None = None,
    conventions: Conventions = Conventions(),
) -> Store:
    """Publish ``order_reports``: the nested records from which result reports are rendered."""
    shop = _filter_orders(live_shop(store, conventions), order_ids)
    return store.publish(
        {
            "order_reports": lab.build_order_reports(
                lab.get_ordered_items(shop), shop.itemmeta
            )
        }
    )


def publish_status_pages(
    store: Store,
    order_ids: Iterable[int] | None = None,
    conventions: Conventions = Conventions(),
    customer_id: int | None = None,
) -> Store:
    """Publish the staff and customer status views, optionally filtered by order or customer.

    The output tables are ``staff_result_status``, ``customer_result_status`` and ``status_specimens``.
    """
    with scratch_scope(store.spark):
        shop = _filter_orders(live_shop(store, conventions), order_ids, customer_id)
        items = _materialize_items(shop)
        return store.publish(
            {
                "staff_result_status": lab.build_staff_status(items, shop.itemmeta),
                "customer_result_status": lab.build_customer_status(
                    items, shop.itemmeta
                ),
                "status_specimens": lab.build_status_specimens(items),
            }
        )


def publish_customer_view(
    store: Store,
    order_ids: Iterable[int] | None = None,
    conventions: Conventions = Conventions(),
    customer_id: int | None = None,
) -> Store:
    """Publish ``customer_result_status`` and the plain ``customer_item_meta``, optionally filtered by order or customer."""
    with scratch_scope(store.spark):
        shop = _filter_orders(live_shop(store, conventions), order_ids, customer_id)
        items = _materialize_items(shop)
        return store.publish(
            {
                "customer_result_status": lab.build_customer_status(
                    items, shop.itemmeta
                ),
                "customer_item_meta": lab.get_customer_item_meta(shop, items),
            }
        )


def publish_misfiled_tests(
    store: Store,
    conventions: Conventions = Conventions(),
    second_label: str = SECOND_IDENTIFIER_LABEL,
) -> Store:
    """Publish ``misfiled_tests``, and ``second_label_reports`` for the lines that use only the second label."""
    shop = live_shop(store)
    with scratch_scope(store.spark):
        lines = decode_line_payloads(lab.get_ordered_lines(shop), shop).where(
            "payload_format = 'calculator'"
        )
        calculators = materialize_to_parquet(
            lines.select("item_id", "order_id", "payload_format", "panel", "calculator")
        )
        second_label_items = with_specimens(
            misfiled.find_second_label_only_calculators(
                calculators, conventions, second_label
            ),
            conventions._replace(identifier_labels=(second_label,)),
        )
        return store.publish(
            {
                "misfiled_tests": misfiled.misfiled_tests(
                    calculators, conventions, second_label
                ),
                "second_label_reports": lab.build_order_reports(
                    second_label_items, shop.itemmeta
                ),
            }
        )


def _materialize_items(shop: Shop) -> DataFrame:
    """Materialize the decoded items once for reuse across a view's tables."""
    required_columns = [
        "item_id",
        "order_id",
        "customer_id",
        "payload_format",
        "specimens",
        "sex_test",
    ]
    return materialize_to_parquet(
        lab.get_ordered_items(shop).selectExpr(
            *required_columns, "transform(panel, s -> struct(s.price)) AS panel"
        )
    )


def _filter_orders(
    shop: Shop, order_ids: Iterable[int] | None, customer_id: int | None = None
) -> Shop:
    ids_by_column = {
        "order_id": order_ids,
        "customer_id": None if customer_id is None else [customer_id],
    }
    predicates = [
        is_in(column, ids) for column, ids in ids_by_column.items() if ids is not None
    ]
    return filter_shop_by_orders(shop, " AND ".join(predicates)) if predicates else shop
