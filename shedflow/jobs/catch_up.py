"""Apply all pending lab results and staff requests to a store in a single version."""

from pyspark.sql import DataFrame

from shedflow.functions.slot_keys import SLOT_KEY
from shedflow.jobs.edits import write_edits
from shedflow.jobs.payloads import write_form_upgrades
from shedflow.jobs.results import RESULT_WRITES, write_files_and_entries
from shedflow.operators import lab, results
from shedflow.sources.shop import live_shop
from shedflow.sources.store import Store
from shedflow.vocabulary import Conventions


def catch_up(
    store: Store,
    uploads: DataFrame,
    requests: DataFrame,
    conventions: Conventions = Conventions(),
) -> Store:
    """Upgrade forms, apply new edits, and ingest result files and manual entries.

    Input may arrive late or be redelivered. The final state does not depend on how it is batched across runs,
    because edits and results are applied in event-time order; on ties, a manual entry takes precedence over
    a file. Invalid input is quarantined as in ``ingest_results`` and ``apply_edits``.
    """
    edited_store = write_edits(write_form_upgrades(store, conventions), requests)
    return write_files_and_entries(edited_store, uploads, requests).commit()


def status_with_sources(
    store: Store, conventions: Conventions = Conventions()
) -> DataFrame:
    """Return the staff status view with each result's ``source``: ``file``, ``manual``, ``stored`` or ``none``."""
    shop = live_shop(store, conventions)
    writes = results.get_stored_writes(shop.itemmeta)
    if store.has(RESULT_WRITES):
        writes = writes.unionByName(
            store.table(RESULT_WRITES), allowMissingColumns=True
        )
    status = lab.build_staff_status(lab.get_ordered_items(shop), shop.itemmeta)
    sources = results.latest_writes(writes).select(*SLOT_KEY, "source")
    return status.join(sources, SLOT_KEY, "left").selectExpr(
        *status.columns, "coalesce(source, 'none') AS source"
    )
