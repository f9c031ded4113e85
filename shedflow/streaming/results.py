"""Keep lab results up to date from a stream of files, optionally combined with manual entries.

Each write is stored with its timestamp and tie-breakers, and the latest write wins. The outcome is
therefore independent of arrival order and batch boundaries. Each batch also reconciles its slot keys
in ``order_itemmeta`` in the same commit, so the documents reflect the new results immediately.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shedflow.functions.slot_keys import SLOT_KEY
from shedflow.jobs.ledger import not_yet_in
from shedflow.jobs.results import write_results
from shedflow.operators.results import (
    RESULT_STATUS,
    parse_entry_requests,
    get_file_writes,
    latest_writes,
    get_manual_writes,
    get_stored_writes,
)
from shedflow.sources.result_files import (
    get_rejected_files,
    rejected_lines,
    result_files,
    parse_result_lines,
)
from shedflow.sources.scratch import materialize_to_parquet
from shedflow.sources.store import Store
from shedflow.streaming.feeds import start_stream

FILE_RESULTS_TABLE = "file_results"
LAB_RESULTS_TABLE = "lab_results"


def start_result_import(
    store: Store, uploads: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert result files into ``file_results``.

    Invalid files and lines are written exactly once to ``refused_result_files`` and ``quarantined_result_lines``.
    """
    return start_stream(
        store,
        "result_import",
        uploads.where("upload_type = 'results'"),
        _import_files,
        interval,
    )


def file_results(store: Store) -> DataFrame:
    """Return the current results from ``start_result_import``, each with its source upload and line number."""
    return _get_current_results(store, FILE_RESULTS_TABLE).selectExpr(
        *SLOT_KEY, "result", RESULT_STATUS, "source_id AS upload_id", "line_no"
    )


def start_lab_results(
    store: Store, uploads: DataFrame, requests: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert result files and manual entries into ``lab_results``. Manual entries win timestamp ties."""
    writes = get_file_writes(parse_result_lines(result_files(uploads))).union(
        get_manual_writes(parse_entry_requests(requests))
    )
    return start_stream(store, "lab_results", writes, _apply_writes, interval)


def lab_results(store: Store) -> DataFrame:
    """Return the current ``start_lab_results`` output. Cleared results remain as empty tombstones to mask older writes."""
    return _get_current_results(store, LAB_RESULTS_TABLE).select(
        *SLOT_KEY, "result", "source", "written_at", "writes"
    )


def _import_files(store: Store, uploads: DataFrame) -> Store:
    files = result_files(uploads)
    lines = materialize_to_parquet(parse_result_lines(files))
    quarantined = {
        "refused_result_files": get_rejected_files(files),
        "quarantined_result_lines": rejected_lines(lines),
    }
    writes = get_file_writes(lines)
    return write_results(
        store, writes, append={FILE_RESULTS_TABLE: latest_writes(writes), **quarantined}
    ).commit()


def _apply_writes(store: Store, writes: DataFrame) -> Store:
    """Commit writes. Only manual requests can be logged twice, so only they are deduplicated before counting."""
    new_manual_writes = not_yet_in(
        writes.where("source = 'manual'"), store, "counted_entries", "source_id"
    ).distinct()
    batch_results = latest_writes(
        writes.where("source = 'file'").unionByName(new_manual_writes)
    )
    appends = {
        LAB_RESULTS_TABLE: batch_results,
        "counted_entries": new_manual_writes.select("source_id"),
    }
    return write_results(store, writes, append=appends).commit()


def _get_current_results(store: Store, table: str) -> DataFrame:
    """Merge the stream's results with those in ``order_itemmeta``, keeping the latest write per key."""
    stored_writes = get_stored_writes(store.table("order_itemmeta"))
    return (
        latest_writes(stored_writes.unionByName(store.table(table)))
        if store.has(table)
        else stored_writes
    )
