"""Compact the small files created by appends. Compaction is not automatic: run it between batches."""

from pyspark.sql import DataFrame

from shedflow.jobs.dumps import read_delivery_log
from shedflow.jobs.edits import EDIT_BASES, newest_per_item
from shedflow.jobs.results import RESULT_WRITES
from shedflow.operators.results import latest_writes
from shedflow.sources.layout import SORT_KEYS
from shedflow.sources.store import Store
from shedflow.streaming.dumps import INBOX_TABLE
from shedflow.streaming.edits import CURRENT_PAYLOADS_TABLE
from shedflow.streaming.results import FILE_RESULTS_TABLE, LAB_RESULTS_TABLE
from shedflow.streaming.storefront import CART_DEMAND_TABLE, summed_demand


def compact(store: Store, *tables: str) -> Store:
    """Rewrite each table as a single part, dropping obsolete rows.

    Tables with ``SORT_KEYS`` are range-partitioned on those keys, so that each id spans as few files as possible.
    Run this once for externally written tables, and again whenever many small parts have accumulated.
    Compacting ``outbox`` raises an error, because a mailer that watches for new files would resend everything.
    """
    if "outbox" in tables:
        raise ValueError("the outbox is never rewritten")
    compactors = {
        INBOX_TABLE: lambda inbox: inbox.join(
            read_delivery_log(store), "delivery_no", "left_anti"
        ).select(*inbox.columns),
        EDIT_BASES: newest_per_item,
        CURRENT_PAYLOADS_TABLE: newest_per_item,
        FILE_RESULTS_TABLE: latest_writes,
        LAB_RESULTS_TABLE: latest_writes,
        RESULT_WRITES: lambda writes: latest_writes(
            writes.selectExpr("*", "0 AS writes")
        ).drop("writes"),
        CART_DEMAND_TABLE: summed_demand,
    }
    compacted = {
        name: (
            compactors[name](store.table(name))
            if name in compactors
            else store.table(name)
        )
        for name in tables
    }
    return store.publish(
        {name: _repartition_for_compaction(name, df) for name, df in compacted.items()}
    )


def _repartition_for_compaction(name: str, df: DataFrame) -> DataFrame:
    return (
        df.repartitionByRange(*SORT_KEYS[name])
        if name in SORT_KEYS
        else df.hint("rebalance")
    )
