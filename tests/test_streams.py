"""Streaming output matches the reference model regardless of arrival order, batch boundaries and restarts."""

import json
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shedflow.jobs.dumps import LAST_DELIVERY, read_delivery_log
from shedflow.jobs.edits import apply_edits
from shedflow.jobs.results import enter_results
from shedflow.operators.edits import with_flat_texts
from shedflow.operators.results import get_stored_results
from shedflow.sources.shop import id_map
from shedflow.sources.store import Store
from shedflow.streaming import dumps, edits, results, storefront
from shedflow.streaming.compaction import compact
from shedflow.streaming.feeds import read_feed
from tests.building import make_arrow_table, day, meta, panel, make_request, make_upload
from tests.comparing import assert_same_rows
from tests.model import results as model_results
from tests.model import streams as model


class StreamSources:
    """File sources that stream the edge-case dataset in three shuffled batches.

    Each file's modification time is one year earlier than the previous file's.
    """

    def __init__(self, store: Store, tables, folder, monkeypatch):
        self.store = store
        self.tables = tables
        self.folder = folder
        self.monkeypatch = monkeypatch

    def add(self, table: str, batch_index: int, rows: list[dict]) -> None:
        path = self.folder / table / f"{batch_index}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table(table, rows), path)
        os.utime(path, (0, 1_700_000_000 - batch_index * 31_536_000))

    def catch_up(self, start, *tables: str) -> Store:
        feeds = (
            read_feed(
                self.store.spark, str(self.folder / table), table, files_per_batch=1
            )
            for table in tables
        )
        start(self.store, *feeds).awaitTermination()
        return self.store.latest()

    def crash_after_publishing(self, start, *tables: str) -> None:
        """Inject a failure between the store commit and Spark's checkpoint commit to force a micro-batch replay."""
        original_commit = Store.commit

        def commit_then_fail(store, **metadata):
            original_commit(store, **metadata)
            raise InterruptedError("made-up crash")

        with self.monkeypatch.context() as patcher, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patcher.setattr(Store, "commit", commit_then_fail)
            self.catch_up(start, *tables)

    def run(self, start, *tables: str) -> Store:
        for batch_index in range(3):
            for table in tables:
                rows = [vars(row) for row in getattr(self.tables, table)]
                self.add(
                    table,
                    batch_index,
                    random.Random(0).sample(rows, len(rows))[batch_index::3],
                )
            if batch_index == 0:
                self.crash_after_publishing(start, *tables)
        return self.catch_up(start, *tables)


@pytest.fixture
def feeds(odd_store, odd_tables, tmp_path, monkeypatch) -> StreamSources:
    return StreamSources(odd_store, odd_tables, tmp_path / "feeds", monkeypatch)


def test_result_import_matches_model(feeds, odd_tables):
    store = feeds.run(results.start_result_import, "uploads")
    assert_same_rows(
        results.file_results(store), model.stream_result_import(odd_tables)
    )
    rejected_lines = [
        row[:2]
        for row in model_results.result_file_rows(odd_tables)
        if row[4] == "rejected"
    ]
    rejected_files = [
        (file.upload_id,)
        for file, rows in model_results.result_files(odd_tables)
        if rows is None
    ]
    assert_same_rows(
        store.table("quarantined_result_lines").select("upload_id", "line_no"),
        rejected_lines,
    )
    assert_same_rows(
        store.table("refused_result_files").select("upload_id"), rejected_files
    )


def test_lab_results_from_files_and_manual_entry_match_model(feeds, odd_tables):
    store = feeds.run(results.start_lab_results, "uploads", "admin_requests")
    assert_same_rows(results.lab_results(store), model.stream_lab_results(odd_tables))
    store = compact(store, results.LAB_RESULTS_TABLE)
    assert_same_rows(results.lab_results(store), model.stream_lab_results(odd_tables))

    stored_df = get_stored_results(store.table("order_itemmeta")).drop("copies")
    assert_same_rows(
        stored_df,
        [
            row[:5]
            for row in model.stream_lab_results(odd_tables)
            if row[4:6] != ("", "manual")
        ],
    )


def test_replayed_file_restores_deleted_results_and_preserves_later_correction(
    store_of, tmp_path, monkeypatch
):
    result_key = {"item_id": 7, "kind": "S", "specimen_no": 1, "test_idx": 0}
    correction = make_request(
        1, "set_result", day(4), new_value="Homozygous", **result_key
    )
    feeds = StreamSources(
        store_of(admin_requests=[correction]), None, tmp_path / "feeds", monkeypatch
    )
    upload = make_upload(
        1, "results", "Unique ID,Result\n7-S_1_0,Negative\n7-M_1_0,Male\n"
    )
    feeds.add("uploads", 0, [upload])
    store = feeds.catch_up(results.start_result_import, "uploads")
    assert_same_rows(
        store.table("order_itemmeta").select("meta_value"), [("Negative",), ("Male",)]
    )

    store = enter_results(store, store.table("admin_requests"))
    store.publish({"order_itemmeta": store.table("order_itemmeta").limit(0)})
    feeds.add("uploads", 1, [upload])
    store = feeds.catch_up(results.start_result_import, "uploads")
    assert_same_rows(
        store.table("order_itemmeta").select("meta_value"), [("Homozygous",), ("Male",)]
    )


def test_payload_edits_match_model(feeds, odd_tables):
    actual = with_flat_texts(
        edits.current_payloads(feeds.run(edits.start_payload_edits, "admin_requests")),
        "edited",
    )
    assert_same_rows(
        actual.select("item_id", "payload_format", "edits_applied", "texts"),
        model.stream_payload_edits(odd_tables),
    )


def test_committed_edits_are_not_applied_twice(store_of, tmp_path, monkeypatch):
    first_edit, second_edit = (
        make_request(
            request_id,
            "edit",
            item_id=7,
            pos=0,
            field_name="tests",
            sub_pos=9,
            new_value=test_name,
        )
        for request_id, test_name in enumerate(["Pied", "Hypo"])
    )
    store = store_of(
        order_itemmeta=meta((7, "snakes_panel", panel(("A", [])))),
        admin_requests=[first_edit],
    )
    feeds = StreamSources(
        apply_edits(store, store.table("admin_requests")),
        None,
        tmp_path / "feeds",
        monkeypatch,
    )
    feeds.add("admin_requests", 0, [first_edit, second_edit])
    payloads_df = edits.current_payloads(
        feeds.catch_up(edits.start_payload_edits, "admin_requests")
    )
    assert_same_rows(payloads_df.select("edited"), [(panel(("A", ["Pied", "Hypo"])),)])


def test_late_arriving_edit_is_ordered_before_newer_committed_edits(
    store_of, tmp_path, monkeypatch
):
    old_edit, new_edit = (
        make_request(
            request_id,
            "edit",
            day(request_id),
            item_id=7,
            pos=0,
            field_name="id",
            new_value=name,
        )
        for request_id, name in enumerate(["OLD", "NEW"])
    )
    store = store_of(
        order_itemmeta=meta((7, "snakes_panel", panel(("A", [])))),
        admin_requests=[old_edit, new_edit],
    )
    log_df = store.table("admin_requests")
    feeds = StreamSources(
        apply_edits(store, log_df.where("new_value = 'NEW'")),
        None,
        tmp_path / "feeds",
        monkeypatch,
    )
    feeds.add("admin_requests", 0, [old_edit])
    store = feeds.catch_up(edits.start_payload_edits, "admin_requests")
    expected = (panel(("NEW", [])), panel(("OLD", [])))
    assert_same_rows(
        edits.current_payloads(store).select("edited", "backup"), [expected]
    )
    itemmeta_df = apply_edits(store, log_df).table("order_itemmeta")
    assert_same_rows(
        itemmeta_df.select("meta_id", "meta_value"), enumerate(expected, 1)
    )


def test_notifications_match_model(feeds, odd_tables):
    store = feeds.run(storefront.start_notifications, "admin_requests")
    assert_same_rows(store.table("outbox"), model.stream_notifications(odd_tables))
    assert_same_rows(
        store.spark.read.parquet(f"{store.location}/v*/outbox.parquet"),
        store.table("outbox"),
    )


def test_cart_demand_matches_model(feeds, odd_tables):
    store = feeds.run(storefront.start_cart_demand, "cart_lines")
    for snapshot in (store, compact(store, storefront.CART_DEMAND_TABLE)):
        assert_same_rows(
            storefront.cart_demand(snapshot), model.stream_cart_demand(odd_tables)
        )


def test_stream_logs_late_delivery(feeds):
    feeds.store.with_progress(LAST_DELIVERY, 2).commit()
    feeds.add("uploads", 0, [make_upload(1, "dump", "", delivery_no=1)])
    log_df = read_delivery_log(feeds.catch_up(dumps.start_dump_sync, "uploads"))
    assert_same_rows(
        log_df.select("delivery_no", "accepted", "reason"), [(1, False, "late")]
    )


def test_stream_fails_to_resume_without_checkpoint(feeds):
    feeds.store.with_progress("streams/dump_sync", 3).commit()
    feeds.add("uploads", 0, [])
    with pytest.raises(RuntimeError, match="no longer says"):
        feeds.catch_up(dumps.start_dump_sync, "uploads")
