"""Decode the specimen payloads of order items.

An item contains a *panel* (the current format: a list of specimens), a *calculator* (a flat list of
labelled fields) or a *form* (the same fields as plain meta rows). The newest usable format takes precedence.

Spark loses partitioning information when rows pass through Python. Joins on item therefore run before
decoding, where they can reuse the lookup shuffle, and the steps after decoding are row-level transformations.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shedflow.functions.decoding import decode_calculator, decode_panel
from shedflow.functions.sql import Sql, literal, is_in
from shedflow.functions.text import amount, whole_number
from shedflow.operators.joins import lookup_join
from shedflow.operators.meta import pivot_lookups
from shedflow.operators.orders import (
    filter_line_items,
    join_line_items,
    get_order_headers,
)
from shedflow.sources.shop import Shop
from shedflow.vocabulary import CALCULATOR_KEY, FORM_KEY, PANEL_KEY

PAYLOAD_KEYS = {"panel_text": PANEL_KEY, "calculator_text": CALCULATOR_KEY}
PRODUCT_ID: Sql = f"coalesce({whole_number('product_text')}, 0)"

_USABLE_PANEL = "array_size(panel) > 0"
_USABLE_CALCULATOR = (
    "calculator.product_id IS NOT NULL AND calculator.fields IS NOT NULL"
)


def decode_payloads(items: DataFrame) -> DataFrame:
    """Add ``panel``, ``calculator`` and ``payload_format`` to rows that have the ``PAYLOAD_KEYS`` lookup columns.

    The format is ``panel``, ``calculator``, ``form`` (requires a ``form_text`` column) or ``none``.
    """
    is_form = "form_text != ''" if "form_text" in items.columns else "false"
    decoded = items.withColumns(
        {
            "panel": decode_panel("panel_text"),
            "calculator": decode_calculator("calculator_text"),
        }
    )
    return decoded.selectExpr(
        "*",
        f"""CASE WHEN {_USABLE_PANEL} THEN 'panel'
                 WHEN {_USABLE_CALCULATOR} THEN 'calculator'
                 WHEN {is_form} THEN 'form'
                 ELSE 'none' END AS payload_format""",
    )


def get_serialized_payloads(itemmeta: DataFrame) -> DataFrame:
    """Return the serialized panel and calculator of every item that has either."""
    return pivot_lookups(itemmeta, "item_id", **PAYLOAD_KEYS)


def get_item_lookups(shop: Shop, **meta_keys: str) -> DataFrame:
    """Return named lookup columns keyed by ``item_id``. No shuffle is needed if the store is bucketed."""
    return pivot_lookups(
        shop.by_owner("order_itemmeta", *meta_keys.values()), "item_id", **meta_keys
    )


def decode_item_payloads(itemmeta: DataFrame) -> DataFrame:
    """Decode all item payloads, including orphans whose item or order does not exist."""
    return decode_payloads(get_serialized_payloads(itemmeta))


def decode_line_payloads(lines: DataFrame, shop: Shop) -> DataFrame:
    """Decode payloads for the given line items only, dropping lines that have no payload."""
    return decode_payloads(
        get_item_lookups(shop, **PAYLOAD_KEYS).join(lines, "item_id")
    )


def decode_item_panels(itemmeta: DataFrame) -> DataFrame:
    """Decode only the panels, for callers that do not need calculators."""
    return pivot_lookups(itemmeta, "item_id", panel_text=PANEL_KEY).withColumn(
        "panel", decode_panel("panel_text")
    )


def decode_line_panels(shop: Shop, orders: DataFrame) -> DataFrame:
    """Decode the panels of the given orders' line items and add each line's ``product_id``."""
    lookups = get_item_lookups(shop, panel_text=PANEL_KEY, product_text="_product_id")
    lines = lookups.where("panel_text != ''").join(
        join_line_items(orders, shop.items), "item_id"
    )
    return lines.withColumns(
        {"product_id": expr(PRODUCT_ID), "panel": decode_panel("panel_text")}
    )


def order_lines(shop: Shop) -> DataFrame:
    """Return the line items of all orders with their product, quantity, total and payload format."""
    lookups = get_item_lookups(
        shop,
        **PAYLOAD_KEYS,
        form_text=FORM_KEY,
        product_text="_product_id",
        quantity_text="_qty",
        total_text="_line_total",
    )
    lines = filter_line_items(shop.by_owner("order_items")).join(
        lookups, "item_id", "left"
    )
    typed_lines = decode_payloads(lines).selectExpr(
        "item_id",
        "order_id",
        "item_name",
        f"{PRODUCT_ID} AS product_id",
        f"{whole_number('quantity_text')} AS quantity",
        f"{amount('total_text')} AS line_total",
        "payload_format",
    )
    return lookup_join(
        typed_lines, get_order_headers(shop.posts), "order_id", "left_semi"
    ).select(*typed_lines.columns)


def validate_payload_rows(itemmeta: DataFrame) -> DataFrame:
    """Decode each stored panel and calculator row and add a rejection ``reason``, which is null for valid rows."""
    payload_rows = itemmeta.where(
        is_in("meta_key", PAYLOAD_KEYS.values())
    ).withColumnRenamed("order_item_id", "item_id")
    first_ids = payload_rows.groupBy("item_id", "meta_key").agg(
        expr("min(meta_id) AS first_id")
    )
    serialized = lookup_join(
        payload_rows, first_ids, ["item_id", "meta_key"]
    ).selectExpr(
        "*",
        *(
            f"IF(meta_id = first_id AND meta_key = {literal(key)}, meta_value, NULL) AS {name}"
            for name, key in PAYLOAD_KEYS.items()
        ),
    )
    return decode_payloads(serialized).selectExpr(
        "meta_id",
        "item_id",
        "meta_key",
        """CASE WHEN meta_id > first_id THEN 'shadowed'
                WHEN coalesce(meta_value, '') = '' THEN 'empty'
                WHEN payload_format != 'none' THEN NULL
                WHEN panel IS NOT NULL THEN 'no_specimens'
                WHEN calculator IS NOT NULL THEN 'incomplete'
                ELSE 'unreadable' END AS reason""",
        "IF(payload_format = 'none', meta_value, NULL) AS meta_value",
        "payload_format",
        "panel",
        "calculator",
    )


def get_rejected_payloads(validated: DataFrame) -> DataFrame:
    """Return the rows rejected by ``validate_payload_rows``, with their raw values."""
    return validated.where("reason IS NOT NULL").select(
        "meta_id", "item_id", "meta_key", "reason", "meta_value"
    )


def get_typed_panels(validated: DataFrame) -> DataFrame:
    """Return the valid panels from ``validate_payload_rows`` as a typed nested table."""
    return validated.where("payload_format = 'panel'").selectExpr(
        "item_id",
        f"transform(panel, s -> struct(s.id, s.genetics, s.tests, {amount('s.price')} AS price)) AS specimens",
    )


def get_typed_calculators(validated: DataFrame) -> DataFrame:
    """Return the valid calculators from ``validate_payload_rows`` as a typed nested table."""
    return validated.where("payload_format = 'calculator'").selectExpr(
        "item_id",
        f"{whole_number('calculator.product_id')} AS product_id",
        "calculator.item_name",
        f"{whole_number('calculator.order_id')} AS order_id",
        "calculator.fields AS calc_data",
        f"{amount('calculator.total')} AS ccb_total",
    )
