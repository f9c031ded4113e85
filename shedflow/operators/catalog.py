"""Build and update the product catalog: tests, price tiers and flags that control shop behavior."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shedflow.functions import serialized
from shedflow.functions.arrays import group_in_order, last_element, coalesce_array
from shedflow.functions.decoding import decode_entries
from shedflow.functions.sql import Sql, literal, project_once, is_in
from shedflow.functions.text import (
    amount,
    extract,
    is_blank,
    split_and_trim,
    whole_number,
)
from shedflow.operators.meta import upsert_meta, with_lookups
from shedflow.operators.orders import join_line_items, get_order_headers
from shedflow.operators.payloads import PRODUCT_ID
from shedflow.sources.scratch import materialize_to_parquet
from shedflow.sources.shop import Shop
from shedflow.sources.store import RowChanges
from shedflow.vocabulary import (
    PRICING_KEY,
    PRODUCT,
    QUANTITY_LOCKED_PRODUCTS,
    RECESSIVES_KEY,
    TESTS_KEY,
    THRESHOLD_KEY,
)

_SETTING_TEXTS = ("tests_text", "recessives_text", "pricing_text", "threshold_text")


def products(posts: DataFrame) -> DataFrame:
    """Return all products regardless of status, without their settings."""
    return posts.where(f"post_type = {literal(PRODUCT)}").selectExpr(
        "id AS product_id", "post_title AS product_name", "post_content AS description"
    )


def build_product_catalog(
    shop: Shop, locked_products: tuple[int, ...] = QUANTITY_LOCKED_PRODUCTS
) -> DataFrame:
    """Build one row per product. Tiers keep their input order because the last tier sets the full-panel price."""
    array_keys = {
        "stored_tests": TESTS_KEY,
        "stored_recessives": RECESSIVES_KEY,
        "stored_tiers": PRICING_KEY,
    }
    raw_settings = with_lookups(
        products(shop.posts),
        shop.postmeta,
        "product_id",
        **array_keys,
        threshold_text=THRESHOLD_KEY,
        price_text="_price",
    )
    parsed_settings = raw_settings.withColumns(
        {name: decode_entries(name) for name in array_keys}
    ).selectExpr(
        "*",
        f"{coalesce_array('stored_tests.value')} AS tests",
        f"{coalesce_array('stored_recessives.value')} AS recessives",
        f"{coalesce_array(_parse_tiers('stored_tiers'))} AS tiers",
        f"coalesce({whole_number('threshold_text')}, 0) AS threshold",
        f"{amount('price_text')} AS price",
    )
    is_configured = "size(tests) > 0 AND size(tiers) > 0 AND threshold != 0"
    return parsed_settings.selectExpr(
        "product_id",
        "product_name",
        "description",
        "tests",
        "recessives",
        "tiers.count AS tier_counts",
        "tiers.price AS tier_prices",
        "threshold",
        "price",
        f"{is_configured} AS configured",
        f"{is_in('product_id', locked_products)} OR ({is_configured} AND size(recessives) > 0) AS quantity_locked",
        "size(tests) > 1 AND size(recessives) > 0 AS has_presets",
        "(price > 0) IS TRUE AS price_shown",
    )


def materialize_catalog(shop: Shop) -> DataFrame:
    """Materialize the catalog so Spark can use its size to decide whether to broadcast it."""
    return materialize_to_parquet(build_product_catalog(shop))


def get_selectable_tests(catalog: DataFrame) -> DataFrame:
    """Return each product's tests as numbered drop-down options."""
    return catalog.selectExpr(
        "product_id", "posexplode(tests) AS (at, test)"
    ).selectExpr(
        "product_id",
        "at + 1 AS option_no",
        "test AS option_value",
        "test AS option_text",
    )


def describe_referenced_products(shop: Shop, cart_lines: DataFrame) -> DataFrame:
    """Return the description and line counts for each product id in order or cart lines, including unknown ids."""
    order_lines = with_lookups(
        join_line_items(get_order_headers(shop.posts), shop.items),
        shop.itemmeta,
        "item_id",
        product_text="_product_id",
    )
    reference_counts = (
        order_lines.selectExpr(f"{PRODUCT_ID} AS product_id", "true AS ordered")
        .union(cart_lines.selectExpr("product_id", "false"))
        .groupBy("product_id")
        .agg(
            expr("count_if(ordered) AS order_line_count"),
            expr("count_if(NOT ordered) AS cart_line_count"),
        )
    )
    return reference_counts.join(products(shop.posts), "product_id", "left").selectExpr(
        "product_id",
        "product_name IS NOT NULL AS known",
        "coalesce(description, '') AS description",
        "order_line_count",
        "cart_line_count",
    )


def parse_submitted_settings(
    requests: DataFrame, posts: DataFrame, is_new: Sql = "true"
) -> DataFrame:
    """Parse each setting's latest submitted value per product; null unless its request satisfies ``is_new``."""
    sort_key = "IF({} IS NULL, NULL, struct(requested_at, request_id))"
    latest = (
        expr(f"max_by(IF({is_new}, {name}, NULL), {sort_key.format(name)}) AS {name}")
        for name in _SETTING_TEXTS
    )
    raw_settings = (
        requests.where("request_type = 'save_product'")
        .groupBy(expr("post_id AS product_id"))
        .agg(expr("count(DISTINCT request_id) AS saves"), *latest)
        .join(products(posts), "product_id", "left_semi")
    )
    entries = """transform(split(pricing_text, ','), entry ->
        struct(split_part(entry, '=', 1) AS key, split_part(entry, '=', 2) AS value))"""
    leading_number = whole_number(
        extract("threshold_text", r"\A[ \t\n\r\x00\x0B]*+(-?\d+)")
    )
    return raw_settings.selectExpr(
        "product_id",
        "saves",
        project_once(
            sent_tests=_parse_names("tests_text"),
            sent_recessives=_parse_names("recessives_text"),
            sent_tiers=_parse_tiers(entries),
            sent_threshold=f"IF(threshold_text IS NULL, NULL, coalesce({leading_number}, 0))",
        ),
    )


def apply_catalog_settings(catalog: DataFrame, submitted: DataFrame) -> DataFrame:
    """Return every product's settings, overriding stored values with those from ``parse_submitted_settings``."""
    return catalog.join(submitted, "product_id", "left").selectExpr(
        "product_id",
        "coalesce(sent_tests, tests) AS tests",
        "coalesce(sent_recessives, recessives) AS recessives",
        "coalesce(sent_tiers.count, tier_counts) AS tier_counts",
        "coalesce(sent_tiers.price, tier_prices) AS tier_prices",
        "coalesce(sent_threshold, threshold) AS threshold",
        "coalesce(saves, 0) AS saves",
    )


def upsert_settings(postmeta: DataFrame, submitted: DataFrame) -> RowChanges:
    """Return the row changes that upsert the output of ``parse_submitted_settings`` into the post meta table."""
    values = {
        TESTS_KEY: serialized.serialize_array("sent_tests", serialized.text),
        RECESSIVES_KEY: serialized.serialize_array("sent_recessives", serialized.text),
        PRICING_KEY: serialized.serialize_array(
            "sent_tiers",
            lambda tier: serialized.price(f"{tier}.price"),
            key=lambda tier: f"{tier}.count",
        ),
        THRESHOLD_KEY: "CAST(sent_threshold AS string)",
    }
    pairs = ", ".join(f"{literal(key)}, {value}" for key, value in values.items())
    changes = submitted.selectExpr(
        "product_id AS post_id",
        f"stack({len(values)}, {pairs}) AS (meta_key, meta_value)",
    )
    return upsert_meta(
        postmeta, changes.where("meta_value IS NOT NULL"), is_in("meta_key", values)
    )


def _parse_names(text: Sql) -> Sql:
    return f"filter({split_and_trim(text, r'\n')}, name -> NOT {is_blank('name')})"


def _parse_tiers(entries: Sql) -> Sql:
    """Parse numeric entries into price tiers. Duplicate counts keep their first position and last price."""
    parsed = f"transform({entries}, e -> struct({whole_number('e.key')} AS count, {amount('e.value')} AS price))"
    valid = (
        f"filter({parsed}, tier -> tier.count IS NOT NULL AND tier.price IS NOT NULL)"
    )
    return f"transform({group_in_order(valid, lambda tier: f'{tier}.count')}, repeats -> {last_element('repeats')})"
