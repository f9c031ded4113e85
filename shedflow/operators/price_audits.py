"""Find mismatches between quotes, charges and stored prices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shedflow.functions.pricing import checkout_price
from shedflow.functions.text import amount, to_money, total, whole_number
from shedflow.operators.joins import lookup_join
from shedflow.operators.meta import pivot_lookups
from shedflow.operators.payloads import PAYLOAD_KEYS, decode_payloads


def find_quote_charge_mismatches(quotes: DataFrame) -> DataFrame:
    """Aggregate specimens whose charge differs from their quote, by product and test count."""
    return (
        quotes.where("quote != charge")
        .groupBy("product_id", "test_count")
        .agg(
            expr("count(*) AS specimen_count"),
            expr("count(DISTINCT cart_line_id) AS line_count"),
            expr(f"{to_money('sum(quote)')} AS quoted"),
            expr(f"{to_money('sum(charge)')} AS charged"),
            expr(f"{to_money('sum(charge) - sum(quote)')} AS gap"),
        )
    )


def audit_panel_prices(panel_specimens: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ordered specimens whose stored price is missing or differs from the current checkout price."""
    stored_prices = panel_specimens.selectExpr(
        "item_id",
        "specimen_no",
        "order_id",
        "product_id",
        "size(tests) AS test_count",
        "price AS stored_price",
    )
    return (
        lookup_join(stored_prices, catalog.where("configured"), "product_id")
        .selectExpr(
            *stored_prices.columns, f"{checkout_price('test_count')} AS current_price"
        )
        .where("NOT (stored_price <=> current_price)")
        .selectExpr("*", f"{to_money('current_price - stored_price')} AS difference")
    )


def audit_line_prices(lines: DataFrame, itemmeta: DataFrame) -> DataFrame:
    """Return panel and calculator lines whose subtotal differs from the payload total times the quantity.

    A missing specimen price counts as 0. Lines with a null subtotal, payload total or quantity are also returned.
    """
    pivoted_meta = pivot_lookups(
        itemmeta,
        "item_id",
        **PAYLOAD_KEYS,
        quantity_text="_qty",
        subtotal_text="_line_subtotal",
    )
    panel_total = total(f"transform(panel, s -> {amount('s.price')})")
    return (
        decode_payloads(pivoted_meta.join(lines, "item_id"))
        .where("payload_format != 'none'")
        .selectExpr(
            "item_id",
            "order_id",
            "payload_format",
            f"IF(payload_format = 'panel', {panel_total}, {amount('calculator.total')}) AS unit_price",
            f"{whole_number('quantity_text')} AS quantity",
            f"{amount('subtotal_text')} AS subtotal",
        )
        .where("(unit_price * quantity = subtotal) IS NOT TRUE")
    )
