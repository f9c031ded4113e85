"""Build the wide-format export, with one row per specimen and one *mutation* column per test position."""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shedflow.functions.arrays import merge_by_position
from shedflow.functions.sql import Sql, let, literal, is_in
from shedflow.operators.joins import lookup_join
from shedflow.operators.ordering import number_rows
from shedflow.operators.orders import (
    has_default_status,
    filter_line_items,
    join_line_items,
    order_view,
)
from shedflow.operators.payloads import (
    PRODUCT_ID,
    get_item_lookups,
    decode_line_payloads,
)
from shedflow.operators.slots import EXPORT_RULES, is_test_field
from shedflow.operators.specimens import explode_specimens, with_specimens
from shedflow.sources.shop import Shop
from shedflow.vocabulary import GENETICS_LABEL, UNEXPORTED_ROLES, Conventions

# Maps each fixed export header to its source column.
FIXED_COLUMNS = {
    "Customer": "customer",
    "Shade Id": "shade_id",
    GENETICS_LABEL: "known_genetics",
}

# Epoch-day sentinels outside the valid date range.
_MIN_DAY_SENTINEL = -(2**40)
_MAX_DAY_SENTINEL = 2**40


@dataclass(frozen=True)
class ExportFilter:
    """Criteria for selecting the orders to export.

    Both dates are inclusive, and ``end_date`` is ignored unless ``start_date`` is set. If no status is given,
    the default statuses apply. Customer 0 matches any customer. An order must have a line for one of
    ``products`` (by default, the shop's exported products); all of its lines are then exported.
    """

    start_date: datetime.date | None = None
    end_date: datetime.date | None = None
    order_status: str | None = None
    customer_id: int | None = None
    products: tuple[int, ...] | None = None

    def condition(self, conventions: Conventions = Conventions()) -> Sql:
        """Build the SQL predicate for filtering ``order_view``."""
        predicates = [
            is_in(
                "order_status",
                (
                    [self.order_status]
                    if self.order_status
                    else conventions.default_statuses
                ),
            )
        ]
        if self.start_date:
            predicates.append(f"CAST(created_at AS date) >= {literal(self.start_date)}")
        if self.start_date and self.end_date:
            predicates.append(f"CAST(created_at AS date) <= {literal(self.end_date)}")
        if self.customer_id:
            predicates.append(f"customer_id = {literal(self.customer_id)}")
        return " AND ".join(predicates)


def filter_orders_by_products(
    shop: Shop, products: tuple[int, ...] | None = None
) -> DataFrame:
    """Return the ``order_view`` rows with a line for any of ``products`` (by default, the exported products)."""
    products = shop.conventions.exported_products if products is None else products
    matching_items = get_item_lookups(shop, product_text="_product_id").where(
        is_in(PRODUCT_ID, products)
    )
    order_ids = (
        filter_line_items(shop.items)
        .join(matching_items, "item_id", "left_semi")
        .select("order_id")
        .distinct()
    )
    return order_view(shop).join(order_ids, "order_id", "left_semi")


def filter_orders(shop: Shop, export_filter: ExportFilter) -> DataFrame:
    """Return the ``order_view`` rows that match the export filter."""
    return filter_orders_by_products(shop, export_filter.products).where(
        export_filter.condition(shop.conventions)
    )


def get_export_specimens(
    shop: Shop, export_filter: ExportFilter = ExportFilter()
) -> DataFrame:
    """Return the specimens from all line items of the selected orders."""
    line_items = join_line_items(filter_orders(shop, export_filter), shop.items)
    return explode_specimens(
        with_specimens(decode_line_payloads(line_items, shop), shop.conventions)
    )


def to_wide_format(specimens: DataFrame) -> DataFrame:
    """Return one row per specimen. In ``mutations``, trailing nulls are dropped and gaps become empty strings."""

    def trim_and_fill_nulls(cells: Sql) -> Sql:
        width = f"coalesce(array_max(transform({cells}, (cell, i) -> IF(cell IS NULL, 0, i + 1))), 0)"
        return f"transform(slice({cells}, 1, {width}), cell -> coalesce(cell, ''))"

    return specimens.selectExpr(
        "order_id",
        "item_id",
        "specimen_no",
        "customer_name AS customer",
        "specimen_id AS shade_id",
        "genetics AS known_genetics",
        f"{let(_specimen_cells(), trim_and_fill_nulls)} AS mutations",
    )


def collect_mutation_positions(wide_rows: DataFrame) -> list[int]:
    """Collect the 1-based mutation positions populated in any row from ``to_wide_format``.

    The result size is bounded by the maximum number of tests per specimen.
    """
    positions = (
        wide_rows.selectExpr("posexplode(mutations) AS (at, cell)")
        .where("cell != ''")
        .select("at")
        .distinct()
    )
    return sorted(index + 1 for (index,) in positions.collect())


def to_long_format(specimens: DataFrame) -> DataFrame:
    """Return one row per non-null test cell."""
    cells = specimens.selectExpr(
        "item_id", "specimen_no", f"posexplode({_specimen_cells()}) AS (at, test)"
    )
    return cells.where("test IS NOT NULL").selectExpr(
        "item_id", "specimen_no", "at + 1 AS mutation_no", "test"
    )


def discover_columns(specimens: DataFrame) -> DataFrame:
    """Return all column names found in the specimens, including unrecognized labels, numbered by first appearance."""

    def build_mutation_names(cells: Sql) -> Sql:
        return f"transform({cells}, (cell, i) -> IF(cell IS NULL, NULL, concat('mutation ', i + 1)))"

    customer, shade_id, genetics = map(literal, FIXED_COLUMNS)
    panel_columns = f"concat(array({genetics}), {build_mutation_names(EXPORT_RULES.of_panel('tests'))})"
    field_columns = f"""flatten(transform(fields, f -> CASE
        WHEN {is_test_field("f")} THEN {build_mutation_names(EXPORT_RULES.by_position("f"))}
        WHEN {is_in("f.role", ("identifier", *UNEXPORTED_ROLES))} THEN array()
        WHEN f.role = 'genetics' THEN array({genetics})
        ELSE array(f.label) END))"""
    column_names = f"concat(array({customer}, {shade_id}), IF(payload_format = 'panel', {panel_columns}, {field_columns}))"
    # Every row also emits the genetics column as a fallback, which sorts after all actual occurrences.
    occurrences = specimens.selectExpr(
        "*",
        f"posexplode(concat(array({genetics}), array_distinct({column_names}))) AS (at, column_name)",
    )
    column_stats = (
        occurrences.where("column_name IS NOT NULL")
        .groupBy("column_name")
        .agg(
            expr(
                "min(struct(at = 0 AS fallback, order_id, item_id, specimen_no, at)) AS first_seen"
            ),
            expr("count_if(at > 0) AS row_count"),
        )
    )
    return number_rows(column_stats, ["first_seen"], "no").selectExpr(
        "column_name", "CAST(no AS int) AS column_no", "row_count"
    )


def compute_export_request_sizes(shop: Shop, requests: DataFrame) -> DataFrame:
    """Count the orders and specimens that each logged export request selects.

    To avoid a range join between requests and orders, compute daily running totals per status and customer.
    Each request's counts are the difference between the totals at its two range bounds.
    """
    join_keys = ["status", "customer", "day"]
    bounds = _explode_range_bounds(requests)
    window = "OVER (PARTITION BY status, customer ORDER BY day)"
    running_totals = (
        _expand_sales_with_wildcards(shop)
        .union(bounds.selectExpr(*join_keys, "0", "0"))
        .groupBy(*join_keys)
        .agg(
            expr(f"sum(sum(orders)) {window} AS orders"),
            expr(f"sum(sum(specimens)) {window} AS specimens"),
        )
    )
    return (
        lookup_join(bounds, running_totals, join_keys)
        .groupBy("request_id")
        .agg(
            expr("sum(sign * orders) AS order_count"),
            expr("sum(sign * specimens) AS specimen_count"),
        )
    )


def _expand_sales_with_wildcards(shop: Shop) -> DataFrame:
    """Emit each exportable order under its own status and customer, plus wildcards '' (default statuses) and 0."""
    items = with_specimens(
        decode_line_payloads(filter_line_items(shop.items), shop), shop.conventions
    )
    specimen_counts = items.groupBy("order_id").agg(
        expr("sum(array_size(specimens)) AS specimens")
    )
    statuses = f"IF({has_default_status(shop.conventions)}, array(order_status, ''), array(order_status))"
    return (
        filter_orders_by_products(shop)
        .join(specimen_counts, "order_id", "left")
        .where("order_status != ''")
        .selectExpr("*", f"explode({statuses}) AS status")
        .selectExpr(
            "status",
            "explode(array_distinct(array(customer_id, 0))) AS customer",
            f"coalesce(unix_date(CAST(created_at AS date)), {_MIN_DAY_SENTINEL}) AS day",
            "1 AS orders",
            "coalesce(specimens, 0) AS specimens",
        )
    )


def _explode_range_bounds(requests: DataFrame) -> DataFrame:
    """Emit two rows per export request: the day before its range (``sign`` -1) and its last day (``sign`` 1)."""
    lower_bound = f"coalesce(unix_date(start_date), {_MIN_DAY_SENTINEL}) - 1"
    upper_bound = f"IF(start_date IS NULL OR end_date IS NULL, {_MAX_DAY_SENTINEL}, unix_date(end_date))"
    return (
        requests.where("request_type = 'export'")
        .select("request_id", "order_status", "customer_id", "start_date", "end_date")
        .distinct()
        .selectExpr(
            "request_id",
            "coalesce(order_status, '') AS status",
            "coalesce(customer_id, 0) AS customer",
            f"stack(2, {lower_bound}, -1, greatest({lower_bound}, {upper_bound}), 1) AS (day, sign)",
        )
    )


def _specimen_cells() -> Sql:
    """Build the array of a specimen's cells by position, null where unset. Later fields overwrite earlier ones."""
    return f"IF(payload_format = 'panel', {EXPORT_RULES.of_panel('tests')}, {merge_by_position(EXPORT_RULES.layers('fields'))})"
