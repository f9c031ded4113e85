"""Validate, price and check out cart lines.

Each line stores its specimens in an array, so after one join to the catalog nearly all transformations are
row-wise and need no shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shedflow.functions import serialized
from shedflow.functions.arrays import length, coalesce_array
from shedflow.functions.pricing import checkout_price
from shedflow.functions.sql import Sql, literal
from shedflow.functions.text import cleaned, format_dollars, to_money, total
from shedflow.operators.joins import lookup_join
from shedflow.operators.meta import with_new_meta_ids
from shedflow.vocabulary import PANEL_KEY

_UNTESTED_SPECIMEN_COUNT = length(f"filter(specimens, s -> {length('s.tests')} = 0)")


def with_products(cart_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join cart lines to the catalog. Catalog columns are null for unknown products."""
    return lookup_join(cart_lines, catalog, "product_id", "left")


def validate_and_price_lines(lines: DataFrame) -> DataFrame:
    """Add ``verdict``, specimen counts, ``unit_price`` and ``subtotal`` to the output of ``with_products``."""
    total_price = total(
        f"transform(specimens, s -> {checkout_price(length('s.tests'))})"
    )
    priced = lines.selectExpr(
        "*",
        f"""CASE WHEN configured IS NULL THEN 'unknown_product'
                 WHEN quantity <= 0 THEN 'no_quantity'
                 WHEN size(tests) > 0 AND {_UNTESTED_SPECIMEN_COUNT} > 0 THEN 'specimen_without_tests'
                 WHEN configured AND {length("specimens")} = 0 THEN 'no_specimens'
                 ELSE 'ok' END AS verdict""",
        f"{length('specimens')} AS specimen_count",
        f"{_UNTESTED_SPECIMEN_COUNT} AS untested_count",
        f"{to_money(f'coalesce(IF(configured, {total_price}, price), 0)')} AS unit_price",
    )
    return priced.selectExpr("*", f"{to_money('unit_price * quantity')} AS subtotal")


def get_cart_page_lines(priced_lines: DataFrame) -> DataFrame:
    """Return the lines shown on the cart page: those with a known product and positive quantity, even if invalid."""
    return priced_lines.where("configured IS NOT NULL AND quantity > 0").selectExpr(
        "cart_line_id",
        "cart_key",
        "product_id",
        "product_name",
        "description",
        "quantity",
        "quantity_locked",
        "unit_price",
        "subtotal",
        f"{format_dollars('subtotal')} AS subtotal_text",
    )


def aggregate_totals(priced_lines: DataFrame, *keys: Sql) -> DataFrame:
    """Count accepted and rejected lines per group, and sum the specimen counts and subtotals of accepted lines."""
    return priced_lines.groupBy(*map(expr, keys)).agg(
        expr("count_if(verdict = 'ok') AS accepted_lines"),
        expr("count_if(verdict != 'ok') AS rejected_lines"),
        expr("sum(IF(verdict = 'ok', specimen_count, 0)) AS specimen_count"),
        expr(to_money("sum(IF(verdict = 'ok', subtotal, 0))") + " AS total"),
    )


def explode_cart_specimens(lines: DataFrame) -> DataFrame:
    """Return one row per ``specimen`` of a configured product, with the ``charge`` for all its test entries."""
    exploded = lines.where("configured").selectExpr(
        "*", "posexplode(specimens) AS (specimen_idx, specimen)"
    )
    return exploded.selectExpr(
        "* EXCEPT (specimen_idx, specimens)",
        "specimen_idx + 1 AS specimen_no",
        f"{length('specimen.tests')} AS test_count",
        f"{checkout_price(length('specimen.tests'))} AS charge",
    )


def build_specimen_attributes(specimens: DataFrame) -> DataFrame:
    """Unpivot each row from ``explode_cart_specimens`` into the three name/value rows shown in the cart."""
    attributes = specimens.selectExpr(
        "cart_line_id",
        "specimen_no",
        f"""stack(3, 1, 'ID', {cleaned("specimen.specimen_id")},
                     2, 'Genetics', {cleaned("specimen.genetics")},
                     3, 'Tests', array_join({_cleaned_tests("specimen")}, ', ')) AS (part_no, part, attribute_value)""",
    )
    return attributes.selectExpr(
        "cart_line_id",
        "3 * (specimen_no - 1) + part_no AS attribute_no",
        "concat('Snake #', specimen_no, ' ', part) AS attribute_name",
        "attribute_value",
    )


def get_checked_out_lines(priced_lines: DataFrame, items: DataFrame) -> DataFrame:
    """Return checked-out lines with a ``has_item`` flag and, for lines that should be stored, their ``panel``."""
    panel = f"""transform(specimens, s -> struct(
        {cleaned("s.specimen_id")} AS id, {cleaned("s.genetics")} AS genetics,
        {_cleaned_tests("s")} AS tests, {checkout_price(length("s.tests"))} AS price))"""
    item_ids = items.selectExpr("order_item_id", "true AS has_item")
    return lookup_join(
        priced_lines.where("order_item_id IS NOT NULL"),
        item_ids,
        "order_item_id",
        "left",
    ).selectExpr(
        "cart_line_id",
        "order_item_id",
        "verdict",
        "has_item IS NOT NULL AS has_item",
        f"IF(has_item AND configured AND verdict = 'ok', {panel}, NULL) AS panel",
        "unit_price",
        "subtotal",
    )


def build_panel_meta(stored_lines: DataFrame, max_meta_id: int) -> DataFrame:
    """Build one item meta row per line with its serialized panel, assigning new ids in ``cart_line_id`` order."""
    panel = serialized.serialize_array(
        "panel",
        lambda specimen: serialized.record(
            id=serialized.text(f"{specimen}.id"),
            genetics=serialized.text(f"{specimen}.genetics"),
            tests=serialized.serialize_array(f"{specimen}.tests", serialized.text),
            price=serialized.price(f"{specimen}.price"),
        ),
    )
    meta_rows = stored_lines.selectExpr(
        "order_item_id",
        f"{literal(PANEL_KEY)} AS meta_key",
        f"{panel} AS meta_value",
        "cart_line_id",
    )
    return with_new_meta_ids(meta_rows, max_meta_id, ["cart_line_id"]).drop(
        "cart_line_id"
    )


def explode_stored_specimens(stored_lines: DataFrame) -> DataFrame:
    """Explode each line's panel into one row per specimen."""
    return stored_lines.selectExpr(
        "*", "posexplode(panel) AS (specimen_idx, specimen)"
    ).selectExpr(
        "cart_line_id",
        "specimen_idx + 1 AS specimen_no",
        "order_item_id",
        "specimen.id AS specimen_id",
        "specimen.genetics",
        "specimen.tests",
        "specimen.price",
        "unit_price",
        "subtotal",
    )


def _cleaned_tests(specimen: Sql) -> Sql:
    return coalesce_array(f"transform({specimen}.tests, test -> {cleaned('test')})")
