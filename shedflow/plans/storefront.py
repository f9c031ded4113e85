"""Queries on the catalog, the order form and carts."""

from pyspark.sql import DataFrame, SparkSession

from shedflow.jobs.storefront import check_out, import_intake, save_catalog
from shedflow.operators import cart, cart_text, catalog, price_audits, quotes
from shedflow.operators.orders import join_line_items, get_order_headers
from shedflow.operators.payloads import decode_line_panels
from shedflow.operators.specimens import explode_panel_specimens
from shedflow.plans.trial import open_scratch_store
from shedflow.sources.option_files import legacy_options, option_files
from shedflow.sources.shop import live_shop, read_shop, read_table
from shedflow.sources.store import Store


def product_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Return every product with its tests, price tiers and flags."""
    return catalog.build_product_catalog(read_shop(spark, path))


def catalog_save(spark: SparkSession, path: str) -> DataFrame:
    """Save the submitted product settings and return the resulting settings for every product."""
    store = open_scratch_store(spark, path)
    saved_settings = save_catalog(store, store.table("admin_requests")).table(
        "saved_settings"
    )
    return catalog.apply_catalog_settings(
        catalog.build_product_catalog(live_shop(store)), saved_settings
    )


def test_options(spark: SparkSession, path: str) -> DataFrame:
    """Return the tests that staff can select for each product."""
    return catalog.get_selectable_tests(product_catalog(spark, path))


def legacy_test_options(spark: SparkSession, path: str) -> DataFrame:
    """Return the main and secondary test options from the legacy calculator's settings."""
    return legacy_options(option_files(read_table(spark, path, "uploads")))


def product_descriptions(spark: SparkSession, path: str) -> DataFrame:
    """Return the description of every product referenced by an order or cart."""
    store = Store.open(spark, path)
    return catalog.describe_referenced_products(
        live_shop(store), store.table("cart_lines")
    )


def cart_validation(spark: SparkSession, path: str) -> DataFrame:
    """Return the validation result for each cart line."""
    return cart.validate_and_price_lines(_load_cart_lines(spark, path)).select(
        "cart_line_id", "verdict", "specimen_count", "untested_count"
    )


def cart_page(spark: SparkSession, path: str) -> DataFrame:
    """Return the active lines of every cart, with product details, unit price and subtotal."""
    return cart.get_cart_page_lines(
        cart.validate_and_price_lines(_load_cart_lines(spark, path))
    )


def cart_totals(spark: SparkSession, path: str) -> DataFrame:
    """Compute each cart's total over the lines that pass validation."""
    return cart.aggregate_totals(
        cart.validate_and_price_lines(_load_cart_lines(spark, path)), "cart_key"
    )


def cart_attributes(spark: SparkSession, path: str) -> DataFrame:
    """Return the name-value attributes displayed under each cart line."""
    return cart.build_specimen_attributes(_load_cart_specimens(spark, path))


def cart_checkout(spark: SparkSession, path: str) -> DataFrame:
    """Store the checked-out lines as panels on their order items and return the stored specimens."""
    store = open_scratch_store(spark, path)
    return cart.explode_stored_specimens(
        check_out(store, store.table("cart_lines")).table("stored_cart_lines")
    )


def cart_text_segments(spark: SparkSession, path: str) -> DataFrame:
    """Split the legacy calculator's cart summaries into one block per specimen."""
    return cart_text.split_specimen_blocks(read_table(spark, path, "cart_lines"))


def cart_text_amounts(spark: SparkSession, path: str) -> DataFrame:
    """Allocate each summary line's amount evenly across the tests it lists."""
    return cart_text.allocate_amounts(cart_text_segments(spark, path))


def specimen_charges(spark: SparkSession, path: str) -> DataFrame:
    """Return the checkout charge for each submitted specimen."""
    return _load_cart_specimens(spark, path).select(
        "cart_line_id", "specimen_no", "product_id", "test_count", "charge"
    )


def preset_selection(spark: SparkSession, path: str) -> DataFrame:
    """Return the catalog tests that the order form selects for each specimen."""
    selections = quotes.with_selection(_load_cart_specimens(spark, path))
    return selections.select("cart_line_id", "specimen_no", "product_id", "selected")


def specimen_quotes(spark: SparkSession, path: str) -> DataFrame:
    """Return the order form's price quote for each specimen."""
    return _load_specimen_quotes(spark, path).select(
        "cart_line_id", "specimen_no", "full_panel", "quoted_tests", "quote", "per_test"
    )


def selection_violations(spark: SparkSession, path: str) -> DataFrame:
    """Find submitted selections that violate the order form's rules."""
    return quotes.find_selection_violations(_load_cart_specimens(spark, path))


def quote_charge_gaps(spark: SparkSession, path: str) -> DataFrame:
    """Report mismatches between quotes and checkout charges, grouped by product and test count."""
    return price_audits.find_quote_charge_mismatches(_load_specimen_quotes(spark, path))


def panel_price_audit(spark: SparkSession, path: str) -> DataFrame:
    """Find ordered specimens whose stored price differs from the current tier price."""
    shop = read_shop(spark, path)
    ordered_specimens = explode_panel_specimens(
        decode_line_panels(shop, get_order_headers(shop.posts))
    )
    return price_audits.audit_panel_prices(
        ordered_specimens, catalog.materialize_catalog(shop)
    )


def line_price_audit(spark: SparkSession, path: str) -> DataFrame:
    """Find order lines whose subtotal is inconsistent with the prices in their payload."""
    shop = read_shop(spark, path)
    return price_audits.audit_line_prices(
        join_line_items(get_order_headers(shop.posts), shop.items), shop.itemmeta
    )


def intake_import(spark: SparkSession, path: str) -> DataFrame:
    """Import customers' CSV lists of animals, match their tests to the catalog and compute quotes."""
    store = open_scratch_store(spark, path)
    return import_intake(store, store.table("uploads")).table("intake_specimens")


def _load_cart_lines(spark: SparkSession, path: str) -> DataFrame:
    store = Store.open(spark, path)
    return cart.with_products(
        store.table("cart_lines"), catalog.materialize_catalog(live_shop(store))
    )


def _load_cart_specimens(spark: SparkSession, path: str) -> DataFrame:
    return cart.explode_cart_specimens(_load_cart_lines(spark, path))


def _load_specimen_quotes(spark: SparkSession, path: str) -> DataFrame:
    return quotes.with_quotes(quotes.with_selection(_load_cart_specimens(spark, path)))
