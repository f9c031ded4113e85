"""Keep the live store in sync as dump deliveries arrive.

A delivery's files may arrive in any order and across any number of batches. They are staged in the
``dump_inbox`` table until the delivery is marked complete, in one of two ways:

- the sender adds an upload of type ``dump_end`` whose text is ``{"files": 8, "after": 41}``: the
  delivery's file count, and the preceding delivery's number (null for the first delivery);
- or the caller marks it: in advance with ``append_delivery_end_markers``, or afterwards with ``close_deliveries``.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lag
from pyspark.sql.streaming import StreamingQuery

from shedflow.functions.sql import project_once
from shedflow.jobs.dumps import (
    LAST_DELIVERY,
    migrate_deliveries,
    get_pending_uploads,
    reject_late_deliveries,
)
from shedflow.sources.store import Store
from shedflow.streaming.feeds import start_stream

INBOX_TABLE = "dump_inbox"


def start_dump_sync(
    store: Store, uploads: DataFrame, interval: str | None = None, **how: bool
) -> StreamingQuery:
    """Migrate each delivery exactly once and in order, as soon as its end marker and all its files have arrived.

    The options in ``how`` are passed to ``migrate_deliveries``.
    """
    files = uploads.where(
        "upload_type IN ('dump', 'dump_end') AND delivery_no IS NOT NULL"
    )
    return start_stream(
        store,
        "dump_sync",
        files,
        _append_to_inbox,
        interval,
        then=partial(_migrate_complete_deliveries, **how),
    )


def append_delivery_end_markers(store: Store, backlog: DataFrame) -> Store:
    """Append an end marker to the inbox for each pending delivery in a backlog that is known to be complete.

    A stream over those uploads then migrates each delivery as soon as its last file has been ingested.
    """
    by_delivery = (
        get_pending_uploads(store, backlog)
        .where("upload_type = 'dump' AND delivery_no IS NOT NULL")
        .groupBy("delivery_no")
    )
    previous_delivery = lag("delivery_no", 1, store.progress(LAST_DELIVERY)).over(
        Window.orderBy("delivery_no")
    )
    markers = (
        by_delivery.agg(expr("count(DISTINCT upload_id) AS files"))
        .withColumn("after", previous_delivery)
        .selectExpr(
            "'dump_end' AS upload_type",
            "delivery_no",
            "to_json(struct(files, after)) AS file_text",
        )
    )
    return _append_to_inbox(
        store, backlog.limit(0).unionByName(markers, allowMissingColumns=True)
    )


def close_deliveries(store: Store, through: int | None = None, **how: bool) -> Store:
    """Treat pending deliveries as complete and migrate them, up to and including number ``through`` if given."""
    if not store.has(INBOX_TABLE):
        return store
    inbox = store.table(INBOX_TABLE)
    return migrate_deliveries(
        store,
        inbox if through is None else inbox.where(f"delivery_no <= {through}"),
        **how,
    )


def _append_to_inbox(store: Store, files: DataFrame) -> Store:
    return store.publish(append={INBOX_TABLE: files})


def _migrate_complete_deliveries(store: Store, **how: bool) -> None:
    marker = "from_json(IF(upload_type = 'dump_end', file_text, NULL), 'files bigint, after bigint')"
    received_count = "count(DISTINCT IF(upload_type = 'dump', upload_id, NULL))"
    complete_deliveries = (
        get_pending_uploads(store, store.table(INBOX_TABLE))
        .selectExpr(
            "delivery_no", "upload_type", "upload_id", project_once(marker=marker)
        )
        .groupBy("delivery_no")
        .agg(expr("max(marker) AS marker"), expr(f"{received_count} AS files"))
        .where("files >= marker.files")
    )
    last_applied = last_ready = store.progress(LAST_DELIVERY)
    for delivery_no, previous_delivery in sorted(
        complete_deliveries.select("delivery_no", "marker.after").collect()
    ):
        if previous_delivery != last_ready:
            break
        last_ready = delivery_no
    if last_ready != last_applied:
        close_deliveries(store, last_ready, **how)
    else:
        reject_late_deliveries(store, store.table(INBOX_TABLE))
