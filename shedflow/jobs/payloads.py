"""Decode, normalize and upgrade order item payloads."""

import zlib

from pyspark.sql import DataFrame

from shedflow.functions.sql import Sql, literal
from shedflow.operators import forms, normalize, payloads
from shedflow.operators.meta import upsert_meta
from shedflow.sources.scratch import scratch_scope, materialize_to_parquet
from shedflow.sources.shop import SHOP_TABLES, live_shop
from shedflow.sources.store import Store
from shedflow.vocabulary import CALCULATOR_KEY, Conventions


def publish_decoded_payloads(store: Store) -> Store:
    """Publish the typed ``panels`` and ``calculators``, and the invalid payloads as ``payload_rejects``."""
    with scratch_scope(store.spark):
        validated = materialize_to_parquet(
            payloads.validate_payload_rows(store.table("order_itemmeta"))
        )
        return store.publish(
            {
                "panels": payloads.get_typed_panels(validated),
                "calculators": payloads.get_typed_calculators(validated),
                "payload_rejects": payloads.get_rejected_payloads(validated),
            }
        )


def publish_normalized(store: Store, conventions: Conventions = Conventions()) -> Store:
    """Publish ``normalized_tests``, ``normalized_specimens`` (with or without tests) and ``payload_rejects``."""
    return write_normalized(store, conventions).commit()


def write_normalized(store: Store, conventions: Conventions = Conventions()) -> Store:
    """Write the output of ``publish_normalized`` without committing."""
    shop = live_shop(store, conventions)
    input_fingerprint = _fingerprint_inputs(store, conventions)
    with scratch_scope(store.spark):
        specimens = materialize_to_parquet(normalize.get_all_specimens(shop))
        return store.with_progress("normalized_from", input_fingerprint).write(
            {
                "normalized_tests": normalize.explode_specimen_tests(
                    specimens, shop.itemmeta
                ),
                "normalized_specimens": specimens.selectExpr(
                    "item_id", "specimen_no", *normalize.SPECIMEN_COLUMNS
                ),
                "payload_rejects": payloads.get_rejected_payloads(
                    payloads.validate_payload_rows(shop.itemmeta)
                ),
            }
        )


def get_current_tests(
    store: Store,
    order_predicate: Sql = "true",
    conventions: Conventions = Conventions(),
) -> DataFrame:
    """Return the normalized tests for orders matching a predicate on status, time or customer.

    Reads the ``normalized_tests`` table if the shop's files and the conventions are unchanged since it was
    published. Otherwise, decodes the payloads again.
    """
    if store.has("normalized_tests") and store.progress(
        "normalized_from"
    ) == _fingerprint_inputs(store, conventions):
        return store.table("normalized_tests").where(order_predicate)
    return normalize.normalized_tests(live_shop(store, conventions), order_predicate)


def upgrade_forms(store: Store, conventions: Conventions = Conventions()) -> Store:
    """Backfill missing calculators for form items, keeping their existing rows, and list them in ``form_upgrades``."""
    return write_form_upgrades(store, conventions).commit()


def write_form_upgrades(
    store: Store, conventions: Conventions = Conventions()
) -> Store:
    """Write the output of ``upgrade_forms`` without committing."""
    shop = live_shop(store, conventions)
    with scratch_scope(store.spark):
        upgraded = materialize_to_parquet(forms.upgrade_forms(shop))
        changes = upsert_meta(
            shop.itemmeta,
            forms.build_calculator_meta(upgraded),
            f"meta_key = {literal(CALCULATOR_KEY)}",
        )
        return store.write(
            {"form_upgrades": upgraded}, change={"order_itemmeta": changes}
        )


def _fingerprint_inputs(store: Store, conventions: Conventions) -> int:
    return store.fingerprint(*SHOP_TABLES) ^ zlib.crc32(repr(conventions).encode())
