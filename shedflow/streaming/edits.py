"""Apply a stream of staff edits, which are order-dependent and may arrive late.

Every request is stored in ``received_edits``. Each batch replays the full history of only the affected
items, so a late edit is applied in the correct order, even relative to edits that the batch job
``apply_edits`` has already written to ``order_itemmeta``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shedflow.jobs.edits import newest_per_item, load_replay_inputs
from shedflow.jobs.ledger import not_yet_in
from shedflow.operators import edits
from shedflow.operators.joins import lookup_join
from shedflow.sources.store import Store
from shedflow.streaming.feeds import start_stream

CURRENT_PAYLOADS_TABLE = "current_payloads"
RECEIVED_EDITS_TABLE = "received_edits"


def start_payload_edits(
    store: Store, requests: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Keep ``current_payloads`` up to date. ``order_itemmeta`` provides the initial state and is not modified."""
    return start_stream(
        store,
        "payload_edits",
        requests.where("request_type = 'edit'"),
        _replay_affected_items,
        interval,
    )


def current_payloads(store: Store) -> DataFrame:
    """Return one row per item with an applied edit: its serialized payload as ``edited``, and its ``backup``."""
    return newest_per_item(store.table(CURRENT_PAYLOADS_TABLE)).drop("version")


def _replay_affected_items(store: Store, requests: DataFrame) -> Store:
    history = new_edits = not_yet_in(
        edits.get_edit_requests(requests), store, RECEIVED_EDITS_TABLE, "request_id"
    )
    if store.has(RECEIVED_EDITS_TABLE):
        prior_edits = lookup_join(
            store.table(RECEIVED_EDITS_TABLE),
            new_edits.select("item_id").distinct(),
            "item_id",
            "left_semi",
        )
        history = new_edits.unionByName(prior_edits)
    base_payloads, history = load_replay_inputs(
        store, not_yet_in(history, store, "edit_log", "request_id")
    )
    updated_payloads = edits.apply_edit_log(
        base_payloads, edits.edit_log(base_payloads, history)
    )
    versioned_payloads = updated_payloads.selectExpr(
        "*", f"{store.manifest.version}L AS version"
    )
    return store.publish(
        append={
            CURRENT_PAYLOADS_TABLE: versioned_payloads,
            RECEIVED_EDITS_TABLE: new_edits,
        }
    )
