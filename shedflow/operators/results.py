"""Read and reconcile lab results from item meta, imported files and manual entries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shedflow.functions.slot_keys import (
    RESULT_META_KEY,
    SLOT_KEY,
    has_result_prefix,
    is_result_meta_key,
    parse_result_meta_key,
)
from shedflow.functions.sql import Sql
from shedflow.functions.text import cleaned
from shedflow.operators.meta import merge_meta_changes
from shedflow.operators.ordering import with_previous_value
from shedflow.sources.layout import KeyRanges
from shedflow.sources.store import RowChanges

# Any non-empty result marks a test complete, even one that only says the test is being rerun.
RESULT_STATUS: Sql = "IF(result = '', 'Pending', 'Complete') AS result_status"

# Last-write-wins ordering. Stored results have a null timestamp, which sorts first; ``manual`` sorts after ``file``.
WRITE_STRUCT: Sql = "struct(written_at, source, source_id, line_no, result)"


def get_stored_results(itemmeta: DataFrame) -> DataFrame:
    """Deduplicate stored results by slot key, returning the first row's value and the row count."""
    first_result = "coalesce(min_by(meta_value, meta_id), '') AS result"
    return (
        _get_result_rows(itemmeta)
        .groupBy(*SLOT_KEY)
        .agg(expr(first_result), expr("count(*) AS copies"))
    )


def with_results(slots: DataFrame, itemmeta: DataFrame) -> DataFrame:
    """Add each slot's stored ``result``, defaulting to an empty string."""
    return slots.join(
        get_stored_results(itemmeta).drop("copies"), SLOT_KEY, "left"
    ).fillna("", ["result"])


def reconcile_writes(
    writes: DataFrame,
    recorded: DataFrame | None,
    itemmeta: DataFrame,
    item_ranges: KeyRanges,
) -> DataFrame:
    """Reconcile incoming ``writes`` with previously ``recorded`` writes and stored rows, per slot key.

    ``offered`` is the latest incoming write, ``winner`` is the latest overall, and ``is_new`` is true unless the winner
    is already recorded. ``result`` is the value to store (null if cleared by a manual entry) and ``previous_result``
    is the stored value (null if there are no rows). ``outcome`` is ``unchanged``, or else ``written`` for a new winner
    and ``restored`` for one lost from the item meta. ``item_ranges`` must cover the item ids in ``writes``.
    """
    item_ids = writes.select("item_id").distinct()
    stored = _get_result_rows(itemmeta).selectExpr(
        *SLOT_KEY, "struct(meta_id, coalesce(meta_value, '') AS text) AS stored"
    )
    prior_writes = (writes.limit(0) if recorded is None else recorded).selectExpr(
        *SLOT_KEY, f"{WRITE_STRUCT} AS recorded"
    )
    existing = item_ranges.matching(
        stored.unionByName(prior_writes, allowMissingColumns=True), item_ids
    )
    return (
        writes.selectExpr(*SLOT_KEY, f"{WRITE_STRUCT} AS offered")
        .unionByName(existing, allowMissingColumns=True)
        .groupBy(*SLOT_KEY)
        .agg(
            *map(
                expr,
                (
                    "max(offered) AS offered",
                    "max(recorded) AS recorded",
                    "min(stored).text AS previous_result",
                ),
            ),
            expr(
                f"bool_or({_is_manual_clear('offered')}) AND count(stored) > 1 AS drops_copies"
            ),
        )
        .where("offered IS NOT NULL")
        .selectExpr(
            "*",
            "greatest(offered, recorded) AS winner",
            "coalesce(offered > recorded, true) AS is_new",
        )
        .selectExpr(
            "* EXCEPT (recorded)",
            f"IF({_is_manual_clear('winner')}, NULL, winner.result) AS result",
        )
        .selectExpr(
            "*",
            "IF(result <=> previous_result, 'unchanged', IF(is_new, 'written', 'restored')) AS outcome",
        )
    )


def merge_results(
    itemmeta: DataFrame, reconciled: DataFrame, item_ranges: KeyRanges
) -> RowChanges:
    """Compute the item meta changes for the output of ``reconcile_writes``. ``item_ranges`` must cover its item ids.

    Clearing a key deletes all of its rows, even if a later entry sets it again.
    """
    changes = reconciled.where("outcome != 'unchanged' OR drops_copies").selectExpr(
        "item_id AS order_item_id",
        f"{RESULT_META_KEY} AS meta_key",
        "result AS meta_value",
        "result IS NULL OR drops_copies AS deletes",
        "result IS NOT NULL AND (previous_result IS NULL OR drops_copies) AS inserts",
    )
    return merge_meta_changes(
        itemmeta,
        changes,
        f"{has_result_prefix('meta_key')} AND {item_ranges.hold('order_item_id')}",
        item_ranges,
    )


def build_recovery_report(
    before_sync: DataFrame,
    after_sync: DataFrame,
    current: DataFrame,
    reconciled: DataFrame,
) -> DataFrame:
    """Compare three item meta snapshots to report how a sync affected each result and whether it was restored.

    A key changed by the sync is ``restored`` if it appears in the output of ``reconcile_writes``. Otherwise there is
    no write to restore it from, and it is ``gained``, ``lost`` or ``replaced``.

    The snapshots are unioned and grouped by meta key, so each key is parsed once rather than once per row.
    """
    combined = reconciled.selectExpr(
        "item_id AS order_item_id",
        f"{RESULT_META_KEY} AS meta_key",
        "winner.source",
        "winner.written_at",
    )
    snapshots = {
        "before_sync": before_sync,
        "after_sync": after_sync,
        "result": current,
    }
    aggregations = ["max(source) AS source", "max(written_at) AS written_at"]
    for version, (name, itemmeta) in enumerate(snapshots.items()):
        result_rows = itemmeta.where(is_result_meta_key("meta_key")).selectExpr(
            "*", f"{version} AS version"
        )
        combined = combined.unionByName(result_rows, allowMissingColumns=True)
        aggregations.append(
            f"min_by(meta_value, IF(version = {version}, meta_id, NULL)) AS {name}"
        )
    report = _with_slot_key(
        combined.groupBy("order_item_id", "meta_key").agg(*map(expr, aggregations))
    )
    outcome = """CASE WHEN after_sync = before_sync THEN 'intact'
                      WHEN source IS NOT NULL THEN 'restored'
                      WHEN before_sync = '' THEN 'gained'
                      WHEN after_sync = '' THEN 'lost'
                      ELSE 'replaced' END AS outcome"""
    return (
        report.fillna("", list(snapshots))
        .where(f"source IS NOT NULL OR concat({', '.join(snapshots)}) != ''")
        .selectExpr(*SLOT_KEY, *snapshots, "source", "written_at", outcome)
    )


def import_summary(files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Count each file's lines by outcome, plus the applied lines that a later line ``superseded``."""
    outcomes = ("applied", "rejected", "ignored")
    applied = file_lines.where("outcome = 'applied'")
    latest_uploads = applied.groupBy(*SLOT_KEY).agg(
        expr("max(struct(uploaded_at, upload_id)).upload_id AS upload_id")
    )
    counts = (
        file_lines.select("upload_id", "outcome")
        .union(latest_uploads.selectExpr("upload_id", "'won'"))
        .groupBy("upload_id")
        .agg(
            *(
                expr(f"count_if(outcome = '{outcome}') AS {outcome}")
                for outcome in (*outcomes, "won")
            )
        )
    )
    return (
        files.where("is_first")
        .join(counts, "upload_id", "left")
        .selectExpr(
            "upload_id",
            "file_name",
            "accepted",
            *(f"coalesce({outcome}, 0) AS {outcome}" for outcome in outcomes),
            "coalesce(applied - won, 0) AS superseded",
        )
    )


def parse_entry_requests(requests: DataFrame) -> DataFrame:
    """Return ``set_result`` requests, including duplicates, with a cleaned ``result`` and a ``valid`` flag."""
    entries = requests.where("request_type = 'set_result'").selectExpr(
        "request_id",
        "requested_at",
        "item_id",
        "kind",
        "coalesce(specimen_no, 0) AS specimen_no",
        "coalesce(test_idx, 0) AS test_idx",
        f"{cleaned('new_value')} AS result",
    )
    return entries.selectExpr(
        "*",
        "(item_id > 0 AND kind IN ('M', 'S') AND specimen_no >= 0 AND test_idx >= 0) IS TRUE AS valid",
    )


def compute_entry_outcomes(stored: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each request's outcome with its old and new result. The stored result seeds each key's history."""
    entries = entries.distinct()
    valid_entries = entries.where("valid")
    initial_results = stored.join(
        valid_entries.select(*SLOT_KEY).distinct(), SLOT_KEY, "left_semi"
    ).drop("copies")
    history = valid_entries.unionByName(initial_results, allowMissingColumns=True)
    replayed = with_previous_value(
        history, SLOT_KEY, ["requested_at", "request_id"], found="result"
    )
    outcomes = replayed.where("valid").selectExpr(
        "request_id",
        """CASE WHEN result != '' THEN IF(result <=> found, 'unchanged', 'written')
                ELSE IF(found != '', 'deleted', 'nothing_to_delete') END AS outcome""",
        "coalesce(found, '') AS old_result",
        "result AS new_result",
    )
    return outcomes.union(
        entries.where("NOT valid").selectExpr(
            "request_id", "'invalid'", "NULL", "result"
        )
    )


def get_file_writes(file_lines: DataFrame) -> DataFrame:
    """Convert applied file lines to *writes*: results with a timestamp, source and tie-breakers."""
    applied = file_lines.where("outcome = 'applied'")
    return _to_writes(
        applied,
        "file",
        written_at="uploaded_at",
        source_id="upload_id",
        line_no="line_no",
    )


def get_manual_writes(entries: DataFrame) -> DataFrame:
    """Convert valid manual entries to writes. Clearing a result writes an empty string."""
    return _to_writes(
        entries.where("valid"),
        "manual",
        written_at="requested_at",
        source_id="request_id",
    )


def get_stored_writes(itemmeta: DataFrame) -> DataFrame:
    """Convert stored results to writes with a null timestamp."""
    return _to_writes(get_stored_results(itemmeta), "stored")


def latest_writes(writes: DataFrame) -> DataFrame:
    """Return the latest write and the total number of ``writes`` for each slot key."""
    return (
        writes.groupBy(*SLOT_KEY)
        .agg(expr(f"max({WRITE_STRUCT}) AS last"), expr("sum(writes) AS writes"))
        .selectExpr(*SLOT_KEY, "last.*", "writes")
    )


def _to_writes(
    df: DataFrame,
    source: str,
    written_at: Sql = "NULL",
    source_id: Sql = "NULL",
    line_no: Sql = "NULL",
) -> DataFrame:
    return df.selectExpr(
        *SLOT_KEY,
        f"CAST({written_at} AS timestamp_ntz) AS written_at",
        f"'{source}' AS source",
        f"CAST({source_id} AS bigint) AS source_id",
        f"CAST({line_no} AS int) AS line_no",
        "result",
        f"{0 if source == 'stored' else 1}L AS writes",
    )


def _get_result_rows(itemmeta: DataFrame) -> DataFrame:
    return _with_slot_key(itemmeta.where(is_result_meta_key("meta_key"))).select(
        *SLOT_KEY, "meta_id", "meta_value"
    )


def _with_slot_key(df: DataFrame) -> DataFrame:
    key_exprs = (
        f"{key_expr} AS {name}"
        for name, key_expr in parse_result_meta_key("meta_key").items()
    )
    return df.selectExpr(
        "order_item_id AS item_id", *key_exprs, "* EXCEPT (order_item_id, meta_key)"
    )


def _is_manual_clear(write: Sql) -> Sql:
    return f"{write}.source = 'manual' AND {write}.result = ''"
