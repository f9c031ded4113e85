"""Build the lab documents: worksheet, status views, bag labels and order reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shedflow.functions.arrays import group_in_order, coalesce_array, split_before
from shedflow.functions.slot_keys import UNIQUE_ID
from shedflow.functions.sql import literal
from shedflow.functions.text import amount
from shedflow.operators import slots as readings
from shedflow.operators.joins import lookup_join
from shedflow.operators.meta import get_visible_item_meta
from shedflow.operators.orders import join_line_items, order_view
from shedflow.operators.payloads import decode_line_payloads
from shedflow.operators.results import RESULT_STATUS, with_results
from shedflow.operators.slots import explode_slots, specimen_slots
from shedflow.operators.specimens import (
    format_details,
    explode_specimens,
    with_specimens,
    with_stated_genetics,
)
from shedflow.sources.shop import Shop
from shedflow.vocabulary import LABELS_PER_PAGE

LABEL_ORDER = ["order_id", "item_id", "label_no"]

_STATUS_COLUMNS = [
    "order_id",
    "item_id",
    "row_no",
    "specimen_no",
    "specimen_id",
    "kind",
    "test_idx",
    "test",
    "result",
]


def get_ordered_lines(shop: Shop) -> DataFrame:
    """Return the line items of all orders, joined with the ``order_view`` columns."""
    return join_line_items(order_view(shop), shop.items)


def get_ordered_items(shop: Shop) -> DataFrame:
    """Return the order lines that have a payload, with their specimens. This is the ``items`` input used below."""
    return with_specimens(
        decode_line_payloads(get_ordered_lines(shop), shop), shop.conventions
    )


def build_worksheet(items: DataFrame) -> DataFrame:
    """Return one row per test, with the key used to match its uploaded result."""
    return explode_slots(items, readings.WORKSHEET_RULES).selectExpr(
        "order_id",
        "item_id",
        "row_no",
        "customer_name",
        "specimen_id AS snake_id",
        f"{UNIQUE_ID} AS unique_id",
        "test",
        "'' AS result",
    )


def find_key_collisions(items: DataFrame, itemmeta: DataFrame) -> DataFrame:
    """Find worksheet keys shared by multiple tests, e.g. in a calculator specimen with two main fields or two lists."""
    slots_by_key = group_in_order(
        specimen_slots(readings.WORKSHEET_RULES),
        lambda s: f"IF({s}.kind = 'M', -1, {s}.test_idx)",
    )
    colliding_groups = f"filter({slots_by_key}, rivals -> size(rivals) > 1)"
    collisions = (
        explode_specimens(items.where("payload_format = 'calculator'"))
        .selectExpr("*", f"explode({colliding_groups}) AS rivals")
        .selectExpr("*", "rivals[0].kind AS kind", "rivals[0].test_idx AS test_idx")
    )
    return with_results(collisions, itemmeta).selectExpr(
        f"{UNIQUE_ID} AS unique_id",
        "order_id",
        "item_id",
        "specimen_id AS snake_id",
        "rivals.test AS tests",
        "size(array_distinct(rivals.test)) AS distinct_tests",
        "result",
    )


def build_staff_status(items: DataFrame, itemmeta: DataFrame) -> DataFrame:
    """Build the staff-facing view of each test's result and status."""
    return with_results(
        explode_slots(items, readings.STAFF_RULES), itemmeta
    ).selectExpr(*_STATUS_COLUMNS, RESULT_STATUS)


def build_customer_status(items: DataFrame, itemmeta: DataFrame) -> DataFrame:
    """Build the customer-facing view of each test's result and status."""
    test_results = with_results(explode_slots(items, readings.CUSTOMER_RULES), itemmeta)
    return test_results.selectExpr("customer_id", *_STATUS_COLUMNS, RESULT_STATUS)


def build_status_specimens(items: DataFrame) -> DataFrame:
    """Build the specimen headers for the status views: genetics and price for panels, details for calculators."""
    price = f"coalesce({amount('get(panel, specimen_no - 1).price')}, 0)"
    return explode_specimens(items).selectExpr(
        *("order_id", "customer_id", "item_id", "specimen_no", "specimen_id"),
        "IF(payload_format = 'panel', genetics, NULL) AS genetics",
        f"IF(payload_format = 'panel', {price}, NULL) AS price",
        f"{format_details()} AS details",
    )


def build_status_pages(specimens: DataFrame, **views: DataFrame) -> DataFrame:
    """Add ordered arrays of tests and results from each named status view to the ``build_status_specimens`` output."""
    join_keys = ["item_id", "specimen_no"]
    pages = specimens
    for name, view in views.items():
        aggregated = view.groupBy(*join_keys).agg(
            expr("sort_array(collect_list(struct(row_no, test, result))) AS shown")
        )
        array_exprs = (
            f"{coalesce_array(f'shown.{field}')} AS {name}_{field}s"
            for field in ("test", "result")
        )
        pages = pages.join(aggregated, join_keys, "left").selectExpr(
            *pages.columns, *array_exprs
        )
    return pages


def get_customer_item_meta(shop: Shop, items: DataFrame) -> DataFrame:
    """Return the customer-visible meta rows for non-calculator line items."""
    calculators = items.where("payload_format = 'calculator'").select("item_id")
    lines = get_ordered_lines(shop).join(calculators, "item_id", "left_anti")
    return lookup_join(
        get_visible_item_meta(shop.itemmeta),
        lines.select("item_id", "order_id"),
        "item_id",
    )


def labels(items: DataFrame, per_page: int = LABELS_PER_PAGE) -> DataFrame:
    """Return one sample-bag label per test. Calculator labels use the genetics stated above the test's field."""
    genetics = "coalesce(specimen.stated[origin.field_idx], specimen.genetics)"
    return explode_slots(
        with_stated_genetics(items),
        readings.LABEL_RULES,
        source="origin.source",
        genetics=genetics,
    ).selectExpr(
        "order_id",
        "item_id",
        "row_no AS label_no",
        "customer_name",
        "specimen_id",
        "CASE source WHEN 'panel' THEN 'Test' WHEN 'list' THEN 'Additional Test' ELSE 'Requested Test' END AS caption",
        "test",
        "genetics",
        f"source = 'panel' AND row_no % {literal(per_page)} = 0 AS page_break_after",
    )


def build_order_reports(items: DataFrame, itemmeta: DataFrame) -> DataFrame:
    """Build one nested record per order, listing its specimens and their details, tests and results in order.

    Rows are aggregated per item first, so the task handling a large order only has to sort and concatenate its items.
    """
    sorted_rows = "sort_array(collect_list(struct(specimen_no, at, heading, section, piece_count, test, result)))"
    tests = "transform(filter(own, t -> t.at IS NOT NULL), t -> struct(t.section, t.piece_count, t.test, t.result))"
    specimens = f"""transform({split_before(sorted_rows, lambda row: f"{row}.heading IS NOT NULL")}, own -> struct(
        item_id, own[0].specimen_no AS specimen_no, own[0].heading.specimen_id AS specimen_id,
        own[0].heading.genetics AS genetics, own[0].heading.details AS details, {tests} AS tests))"""
    return (
        with_results(_build_report_rows(items), itemmeta)
        .groupBy("order_id", "item_id")
        .agg(expr("count(test) AS test_count"), expr(f"{specimens} AS specimens"))
        .groupBy("order_id")
        .agg(
            expr("sum(test_count) AS test_count"),
            expr(
                "flatten(sort_array(collect_list(struct(item_id, specimens))).specimens) AS specimens"
            ),
        )
    )


def flatten_reports(reports: DataFrame) -> DataFrame:
    """Flatten the ``build_order_reports`` output to one row per test, numbered sequentially within each order."""
    lines = """flatten(transform(specimens, s ->
        transform(s.tests, test -> struct(s.item_id, s.specimen_no, s.specimen_id, test))))"""
    return reports.selectExpr(
        "order_id", f"posexplode({lines}) AS (at, line)"
    ).selectExpr("order_id", "at + 1 AS line_no", "line.* EXCEPT (test)", "line.test.*")


def _build_report_rows(items: DataFrame) -> DataFrame:
    """Return one row per test, or per specimen with no tests. Each heading is shuffled only on its first row."""
    section = """CASE WHEN origin.source = 'panel' THEN 'Test'
                       WHEN origin.source = 'main' THEN 'Main Test'
                       WHEN origin.source = 'sex' THEN 'Result'
                       WHEN origin.role = 'three' THEN '3 Tests'
                       ELSE 'Secondary Test' END"""
    piece_count = "IF(origin.source = 'list', size(origin.tests), NULL)"
    report_slots = specimen_slots(
        readings.REPORT_RULES, section=section, piece_count=piece_count
    )
    return (
        explode_specimens(items)
        .selectExpr(
            "*",
            f"struct(specimen_id, genetics, {format_details('comment')} AS details) AS heading",
        )
        .selectExpr("*", f"posexplode_outer({report_slots}) AS (at, slot)")
        .selectExpr(
            "* EXCEPT (heading, slot)", "IF(at > 0, NULL, heading) AS heading", "slot.*"
        )
    )
