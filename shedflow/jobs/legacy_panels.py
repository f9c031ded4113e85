"""Migrate the legacy calculator and form formats to panels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shedflow.jobs.ledger import not_yet_in
from shedflow.jobs.results import MIGRATED_ITEMS, RESULT_WRITES, SLOT_MOVES
from shedflow.operators import legacy_panels
from shedflow.operators.joins import lookup_join
from shedflow.sources.layout import KeyRanges
from shedflow.sources.scratch import scratch_scope, materialize_to_parquet
from shedflow.sources.shop import live_shop
from shedflow.sources.store import RowChanges, Store
from shedflow.vocabulary import Conventions


def migrate_to_panels(store: Store, conventions: Conventions = Conventions()) -> Store:
    """Add a panel to each legacy line with specimens and rekey its results, in one version. Legacy rows are kept.

    ``migrated_items`` lists the items and ``slot_moves`` maps their old slot keys to new ones. Orphaned results
    go to ``stranded_results``, and invalid panels that were replaced go to ``overwritten_panels``. Items that
    already have a panel are not considered legacy, so the migration is idempotent.

    The result ledger is also rekeyed. Files and entries up to its latest timestamp are assumed to use the old
    keys and are remapped if redelivered; later ones are remapped only if their import requests it. Logged edits
    reference positions in the old format, so apply them before migrating.
    """
    shop = live_shop(store, conventions)
    with scratch_scope(store.spark):
        panels = materialize_to_parquet(legacy_panels.new_panels(shop))
        items, slot_mapping = panels.select("item_id"), legacy_panels.slot_moves(panels)
        key_ranges = KeyRanges.of(items)
        affected_meta = _lookup_item_meta(shop.itemmeta, items, key_ranges)
        changes = {
            "order_itemmeta": legacy_panels.store_panels(
                affected_meta, panels, slot_mapping, key_ranges.hold("order_item_id")
            )
        }
        # A sync may restore an item's legacy format. Its ledger rows are already rekeyed and must not be rekeyed again.
        items = not_yet_in(items, store, MIGRATED_ITEMS, "item_id")
        max_written_at = expr("CAST(NULL AS timestamp_ntz)")
        if store.has(RESULT_WRITES):
            ledger = store.table(RESULT_WRITES)
            affected_writes = lookup_join(
                ledger.where(key_ranges.hold("item_id")), items, "item_id", "left_semi"
            )
            rekeyed_writes = legacy_panels.under_new_keys(affected_writes, slot_mapping)
            changes[RESULT_WRITES] = RowChanges(
                items, lambda _: rekeyed_writes, key_ranges.hold("item_id")
            )
            max_written_at = ledger.selectExpr("max(written_at)").scalar()
        appends = {
            MIGRATED_ITEMS: items.withColumn("old_keys_until", max_written_at),
            SLOT_MOVES: slot_mapping.join(items, "item_id", "left_semi"),
            "stranded_results": legacy_panels.stranded_results(
                affected_meta, slot_mapping
            ),
            "overwritten_panels": affected_meta.where(legacy_panels.IS_PANEL_ROW),
        }
        return store.publish(change=changes, append=appends)


def get_migrated_specimens(store: Store) -> DataFrame:
    """Return the currently stored specimens of all migrated items, with their tests and results."""
    items = store.table(MIGRATED_ITEMS).select("item_id")
    return legacy_panels.panels_with_results(
        _lookup_item_meta(store.table("order_itemmeta"), items, KeyRanges.of(items))
    )


def _lookup_item_meta(
    itemmeta: DataFrame, items: DataFrame, key_ranges: KeyRanges
) -> DataFrame:
    pruned_meta = itemmeta.where(key_ranges.hold("order_item_id"))
    return lookup_join(
        pruned_meta, items.toDF("order_item_id"), "order_item_id", "left_semi"
    ).select(*itemmeta.columns)
