"""Tests that results are either preserved by a sync or recovered afterwards from the original input or the ledger."""

import json
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from shedflow.cli import main
from shedflow.jobs import results
from shedflow.operators.results import get_stored_results
from shedflow.sources import layout
from shedflow.sources.store import Store
from shedflow.streaming.compaction import compact
from shedflow.streaming.dumps import start_dump_sync
from tests.building import (
    make_arrow_table,
    insert_statement,
    item,
    meta,
    post,
    make_upload,
    write_tables,
)
from tests.comparing import assert_same_rows

RESULTS_CSV = "Unique ID,Result\n7-S_1_0,Rerun in progress\n7-S_1_0,Negative\n7-S_1_1,Negative\n7-S_1_2,Negative\n7-S_1_3,\n"
RECOVERED_RESULTS = [(0, "Negative"), (1, "Homozygous"), (3, ""), (4, "staged")]


def texts(store: Store):
    return get_stored_results(store.table("order_itemmeta")).select(
        "test_idx", "result"
    )


def build_dump_texts() -> dict[str, str]:
    """Return a delivery's file contents by role, with one result that conflicts with a stored value and one new result."""
    staged_meta = meta(
        (7, None, "no key"),
        (7, "_sub_test_result_1_0", "staged"),
        (7, "_sub_test_result_1_4", "staged"),
    )
    rows_by_table = {
        "posts": [post(1)],
        "order_items": [item(7, 1)],
        "order_itemmeta": staged_meta,
    }
    return {
        table.removeprefix("order_"): insert_statement(table, rows)
        for table, rows in rows_by_table.items()
    }


def test_upserting_heavily_duplicated_result_does_not_sort_unchanged_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "_MAX_BROADCAST_KEYS", 50)
    rows = meta(
        *(
            row
            for item_id in range(200, 0, -1)
            for row in ((item_id, "_qty", "1"), (7, "_sub_test_result_1_0", "Pending"))
        )
    )
    uploads = [make_upload(1, "results", "Unique ID,Result\n7-S_1_0,Negative\n")]
    live_path = write_tables(
        tmp_path / "live", absent=["order_itemmeta"], uploads=uploads
    )
    for batch in (rows[:200], rows[200:]):
        pq.write_to_dataset(
            make_arrow_table("order_itemmeta", batch),
            f"{live_path}/order_itemmeta.parquet",
        )
    store = Store.open(spark, live_path, str(tmp_path / "published"))
    updated_df = results.import_results(store, store.table("uploads")).table(
        "order_itemmeta"
    )

    assert_same_rows(get_stored_results(updated_df), [(7, "S", 1, 0, "Negative", 200)])
    retained_ids_per_file = (
        pq.read_table(urlparse(uri).path)["meta_id"].to_pylist()
        for uri in updated_df.inputFiles()
        if "/kept/" in uri
    )
    assert sorted(retained_ids_per_file) == [
        list(range(1, 200, 2)),
        list(range(201, 400, 2)),
    ]
