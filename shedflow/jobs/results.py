"""Ingest lab results into the store from files or manual entries, or replay both from the store's ledger.

All ingestion paths go through ``write_results``. It picks the latest write per slot key across incoming and
previously recorded writes, and upserts it wherever the item meta differs. A stale write therefore never overwrites a
newer one, replays are idempotent, and a result deleted by a sync is restored when its key is written again.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shedflow.functions.slot_keys import SLOT_KEY
from shedflow.jobs.ledger import not_yet_in
from shedflow.operators import results
from shedflow.operators.joins import lookup_join
from shedflow.operators.legacy_panels import under_new_keys
from shedflow.sources.layout import KeyRanges
from shedflow.sources.result_files import (
    get_rejected_files,
    rejected_lines,
    result_files,
    parse_result_lines,
)
from shedflow.sources.scratch import scratch_scope, materialize_to_parquet
from shedflow.sources.store import Store, Tables
from shedflow.sources.uploads import read_upload_folder

# Ledger of every write accepted as the latest for its slot key, whether from a file, manual entry or stream.
RESULT_WRITES = "result_writes"
# Outcome for each slot key processed by the last run; see ``results.reconcile_writes``.
RESULT_OUTCOMES = "result_outcomes"
# Items re-keyed by ``migrate_to_panels``, and the mapping from their old slot keys to the new ones.
MIGRATED_ITEMS = "migrated_items"
SLOT_MOVES = "slot_moves"

# Upload ids are assigned by file name within a folder, so the same id may refer to a different file in the next run.
_FILE_KEY = ["upload_id", "uploaded_at", "file_name"]


def import_result_folder(
    spark: SparkSession,
    folder: str,
    live: str,
    output: str | None = None,
    *,
    old_keys: bool = False,
) -> Store:
    """Import a folder of result CSV files, oldest first; see ``import_results``."""
    with scratch_scope(spark):
        uploads = read_upload_folder(spark, folder, "results")
        return import_results(
            Store.open(spark, live, output), uploads, old_keys=old_keys
        )


def import_results(
    store: Store, uploads: DataFrame, *, old_keys: bool = False
) -> Store:
    """Upsert the result uploads into ``order_itemmeta``.

    ``rejected_result_lines`` holds the malformed lines, and ``result_import_summary`` holds each file's status
    and counts. Both depend only on the files, so a re-import produces the same reports. Set ``old_keys``
    if the worksheets were printed before their items were migrated to panels.
    """
    with scratch_scope(store.spark):
        files = result_files(uploads)
        lines = materialize_to_parquet(parse_result_lines(files))
        writes = results.get_file_writes(lines)
        return write_results(
            store, writes, _build_import_reports(files, lines), old_keys=old_keys
        ).commit()


def enter_results(store: Store, requests: DataFrame) -> Store:
    """Apply requests that set or clear a result. Append those that identify no slot to ``invalid_result_entries``."""
    entries = results.parse_entry_requests(requests)
    return write_results(
        store,
        results.get_manual_writes(entries),
        append=_build_entry_records(store, entries),
    ).commit()


def ingest_results(store: Store, uploads: DataFrame, requests: DataFrame) -> Store:
    """Apply result files and manual entries in a single store version. Either input may contain redelivered records.

    Produces the same file reports as ``import_results``. Invalid input is quarantined once, in
    ``refused_result_files``, ``quarantined_result_lines`` and ``invalid_result_entries``.
    """
    return write_files_and_entries(store, uploads, requests).commit()


def write_files_and_entries(
    store: Store, uploads: DataFrame, requests: DataFrame
) -> Store:
    """Stage the writes for ``ingest_results``. The caller is responsible for committing."""
    with scratch_scope(store.spark):
        files = result_files(uploads)
        entries = results.parse_entry_requests(requests)
        lines = materialize_to_parquet(parse_result_lines(files))
        filter_unprocessed = partial(
            not_yet_in, store=store, ledger="handled_result_files", key=_FILE_KEY
        )
        records = {
            "handled_result_files": filter_unprocessed(
                files.where("is_first").select(*_FILE_KEY)
            ),
            "refused_result_files": filter_unprocessed(get_rejected_files(files)),
            "quarantined_result_lines": rejected_lines(
                filter_unprocessed(lines.where("outcome = 'rejected'"))
            ),
            **_build_entry_records(store, entries),
        }
        writes = results.get_file_writes(lines).union(
            results.get_manual_writes(entries)
        )
        return write_results(
            store, writes, _build_import_reports(files, lines), records
        )


def restore_results(store: Store) -> Store:
    """Replay the ledger to restore results missing from the item meta, without the original files or requests."""
    if not store.has(RESULT_WRITES):
        return store
    return _reconcile(store, store.table(RESULT_WRITES)).commit()


def write_results(
    store: Store,
    writes: DataFrame,
    replace: Tables | None = None,
    append: Tables | None = None,
    *,
    old_keys: bool = False,
) -> Store:
    """Reconcile the slot keys in ``writes`` and write any additional tables, without committing.

    Reads of the item meta and the ledger are pruned to the row groups that may contain these items.
    """
    if store.has(MIGRATED_ITEMS):
        flagged = lookup_join(
            writes,
            store.table(MIGRATED_ITEMS).selectExpr("*", "true AS migrated"),
            "item_id",
            "left",
        )
        uses_old_key = (
            f"(migrated AND ({old_keys} OR written_at <= old_keys_until)) IS TRUE"
        )
        remapped = under_new_keys(flagged.where(uses_old_key), store.table(SLOT_MOVES))
        writes = remapped.union(flagged.where(f"NOT {uses_old_key}"))
    return _reconcile(store, writes, replace, append)


def _reconcile(
    store: Store,
    writes: DataFrame,
    replace: Tables | None = None,
    append: Tables | None = None,
) -> Store:
    with scratch_scope(store.spark):
        key_ranges = KeyRanges.of(writes.select("item_id"))
        itemmeta = store.table("order_itemmeta").where(key_ranges.hold("order_item_id"))
        prior_writes = (
            store.table(RESULT_WRITES).where(key_ranges.hold("item_id"))
            if store.has(RESULT_WRITES)
            else None
        )
        outcomes = results.reconcile_writes(writes, prior_writes, itemmeta, key_ranges)
        store = store.write(
            {RESULT_OUTCOMES: outcomes, **(replace or {})}, append=append
        )
        outcomes = store.table(RESULT_OUTCOMES)
        return store.write(
            change={
                "order_itemmeta": results.merge_results(itemmeta, outcomes, key_ranges)
            },
            append={
                RESULT_WRITES: outcomes.where("is_new").select(*SLOT_KEY, "winner.*")
            },
        )


def _build_import_reports(files: DataFrame, lines: DataFrame) -> Tables:
    summary = partial(results.import_summary, files, lines)
    return {
        "rejected_result_lines": partial(rejected_lines, lines),
        "result_import_summary": summary,
    }


def _build_entry_records(store: Store, entries: DataFrame) -> dict[str, DataFrame]:
    """Return the rows to append, keyed by table name, for requests not yet in ``handled_entries``."""
    new_entries = not_yet_in(entries, store, "handled_entries", "request_id")
    invalid_entries = new_entries.where("NOT valid").drop("valid").distinct()
    return {
        "handled_entries": new_entries.select("request_id").distinct(),
        "invalid_result_entries": invalid_entries,
    }
