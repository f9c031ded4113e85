"""Apply staff edits in request order, including late-arriving ones.

Edits are not commutative, so a late edit cannot be applied on top of the others. ``edit_bases`` stores each
edited item's payload from before its first edit, and ``handled_edits`` stores every request. A new request
triggers a replay of the item's edits from its base. If another process, such as a sync, has replaced the
payload since the last edit, that payload becomes the new base and earlier requests are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shedflow.jobs.ledger import not_yet_in
from shedflow.operators import edits
from shedflow.operators.joins import lookup_join
from shedflow.sources.scratch import scratch_scope, materialize_to_parquet
from shedflow.sources.store import Store

EDIT_BASES = "edit_bases"
HANDLED_EDITS = "handled_edits"


def apply_edits(store: Store, requests: DataFrame) -> Store:
    """Apply edit requests to the stored panels and calculators, backing up each payload before its last edit.

    Requests are applied idempotently. ``edit_log`` records each request's outcome when first processed, and those
    that changed nothing are also appended to ``rejected_edits``. ``edited_payloads`` holds this run's changed items.
    """
    return write_edits(store, requests).commit()


def write_edits(store: Store, requests: DataFrame) -> Store:
    """Write the output of ``apply_edits`` without committing."""
    version_expr = f"{store.manifest.version}L AS version"
    pending = not_yet_in(
        edits.get_edit_requests(requests), store, "edit_log", "request_id"
    )
    with scratch_scope(store.spark):
        bases, replay_requests = load_replay_inputs(store, pending)
        edit_log = materialize_to_parquet(edits.edit_log(bases, replay_requests))
        edited_payloads = materialize_to_parquet(edits.apply_edit_log(bases, edit_log))
        outcomes = bases.join(
            edited_payloads.select("item_id", "edited"), "item_id", "left"
        )
        new_log_entries = not_yet_in(edit_log, store, "edit_log", "request_id")
        return store.write(
            {"edited_payloads": edited_payloads},
            change={
                "order_itemmeta": edits.upsert_edited_payloads(
                    store.table("order_itemmeta"), edited_payloads
                )
            },
            append={
                "edit_log": new_log_entries,
                "rejected_edits": new_log_entries.where("outcome != 'applied'"),
                HANDLED_EDITS: pending.selectExpr("*", version_expr),
                EDIT_BASES: outcomes.selectExpr(
                    *bases.columns,
                    "md5(coalesce(edited, serialized)) AS outcome",
                    version_expr,
                ),
            },
        )


def load_replay_inputs(store: Store, pending: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the base payloads of the items targeted by ``pending``, and all requests to replay on them."""
    stored_payloads = edits.edited_payloads(store.table("order_itemmeta"), pending)
    current_payloads = stored_payloads.selectExpr(
        "*", f"{store.manifest.version}L AS since"
    )
    if not store.has(EDIT_BASES):
        return current_payloads, pending
    latest_bases = newest_per_item(
        store.table(EDIT_BASES).join(current_payloads, "item_id", "left_semi")
    )
    valid_bases = latest_bases.join(
        current_payloads.selectExpr("item_id", "md5(serialized) AS outcome"),
        ["item_id", "outcome"],
    )
    bases = materialize_to_parquet(
        valid_bases.select(*current_payloads.columns).union(
            current_payloads.join(valid_bases, "item_id", "left_anti")
        )
    )
    previous_requests = lookup_join(
        store.table(HANDLED_EDITS), bases.select("item_id", "since"), "item_id"
    ).where("version >= since")
    return bases, pending.unionByName(previous_requests.select(*pending.columns))


def newest_per_item(rows: DataFrame) -> DataFrame:
    """Return the row with the highest ``version`` for each item."""
    return (
        rows.groupBy("item_id")
        .agg(expr("max_by(struct(*), version) AS newest"))
        .select("newest.*")
    )
