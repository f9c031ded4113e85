"""Queries on the three item payload formats and on staff edits to them."""

from pyspark.sql import DataFrame, SparkSession

from shedflow.jobs.edits import apply_edits
from shedflow.jobs.legacy_panels import migrate_to_panels, get_migrated_specimens
from shedflow.jobs.payloads import (
    publish_decoded_payloads,
    publish_normalized,
    upgrade_forms,
)
from shedflow.operators import edits, specimens
from shedflow.operators.payloads import decode_item_panels, decode_item_payloads
from shedflow.plans.trial import open_scratch_store
from shedflow.sources.shop import read_table
from shedflow.sources.store import Store


def payload_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Decode all panels and calculators into typed tables and return the rejected records."""
    return (
        publish_decoded_payloads(open_scratch_store(spark, path))
        .table("payload_rejects")
        .drop("meta_value")
    )


def panel_specimens(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per specimen of every panel."""
    return specimens.explode_panel_specimens(
        decode_item_panels(read_table(spark, path, "order_itemmeta"))
    )


def calculator_fields(spark: SparkSession, path: str) -> DataFrame:
    """Return the fields of every calculator, each with its specimen number."""
    return specimens.explode_calculator_fields(_read_specimens(spark, path))


def specimen_details(spark: SparkSession, path: str) -> DataFrame:
    """Return each calculator specimen's descriptive fields, formatted for each document."""
    return specimens.get_specimen_details(_read_specimens(spark, path))


def form_upgrade(spark: SparkSession, path: str) -> DataFrame:
    """Backfill calculator payloads for form items and return the new payloads."""
    return upgrade_forms(open_scratch_store(spark, path)).table("form_upgrades")


def legacy_panel_migration(spark: SparkSession, path: str) -> DataFrame:
    """Migrate calculator and form line items to panels and return their specimens with the migrated results."""
    return get_migrated_specimens(migrate_to_panels(open_scratch_store(spark, path)))


def normalized_tests(spark: SparkSession, path: str) -> DataFrame:
    """Write one table of ordered tests across all three formats, with normalized names and results."""
    return publish_normalized(open_scratch_store(spark, path)).table("normalized_tests")


def panel_edits(spark: SparkSession, path: str) -> DataFrame:
    """Apply staff edits and return every panel specimen from the updated store."""
    edited_store = _build_edited_store(spark, path)
    return edits.panels_with_edit_counts(
        decode_item_panels(edited_store.table("order_itemmeta")),
        edited_store.table("edit_log"),
    )


def calculator_edits(spark: SparkSession, path: str) -> DataFrame:
    """Apply staff edits and return every calculator field from the updated store."""
    edited_store = _build_edited_store(spark, path)
    return edits.fields_with_edit_counts(
        decode_item_payloads(edited_store.table("order_itemmeta")),
        edited_store.table("edit_log"),
    )


def edit_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """Return the edit audit trail: the value that each edit replaces, or its rejection reason."""
    store = Store.open(spark, path)
    requests = edits.get_edit_requests(store.table("admin_requests"))
    edit_log = edits.edit_log(
        edits.edited_payloads(store.table("order_itemmeta"), requests), requests
    )
    return edit_log.select("request_id", "item_id", "outcome", "old_value")


def edit_backups(spark: SparkSession, path: str) -> DataFrame:
    """Apply staff edits and return the backup needed to roll back each item's latest edit."""
    return edits.with_flat_texts(
        _build_edited_store(spark, path).table("edited_payloads"), "backup"
    ).selectExpr(
        "item_id",
        f"{edits.BACKUP_KEY} AS backup_key",
        "request_id",
        "texts AS backup_texts",
    )


def edit_result_conflicts(spark: SparkSession, path: str) -> DataFrame:
    """Find stored results that would be attributed to a different animal or test after the logged edits."""
    store = Store.open(spark, path)
    itemmeta = store.table("order_itemmeta")
    requests = edits.get_edit_requests(store.table("admin_requests"))
    payloads = edits.edited_payloads(itemmeta, requests)
    return edits.find_displaced_results(
        payloads,
        edits.apply_edit_log(payloads, edits.edit_log(payloads, requests)),
        itemmeta,
    )


def _read_specimens(spark: SparkSession, path: str) -> DataFrame:
    return specimens.get_stored_specimens(read_table(spark, path, "order_itemmeta"))


def _build_edited_store(spark: SparkSession, path: str) -> Store:
    store = open_scratch_store(spark, path)
    return apply_edits(store, store.table("admin_requests"))
