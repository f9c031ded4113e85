"""Test that the catch-up job produces the same store regardless of how input is split across runs."""

from shedflow.jobs.catch_up import catch_up, status_with_sources
from tests.comparing import assert_same_rows
from tests.model.results import result_file_rows
from tests.model.streams import caught_up_status


def test_late_and_duplicate_input_is_applied_once_in_event_time_order(
    odd_store, odd_tables
):
    uploads = odd_store.table("uploads")
    requests = odd_store.table("admin_requests")
    store = catch_up(
        odd_store,
        uploads.where("upload_id % 2 = 0"),
        requests.where("request_id % 2 = 0"),
    )
    store = catch_up(store, uploads, requests)
    assert store.manifest.version == 2
    assert_same_rows(status_with_sources(store), caught_up_status(odd_tables))

    replayed_store = catch_up(store, uploads, requests)
    assert_same_rows(
        replayed_store.table("order_itemmeta"), store.table("order_itemmeta")
    )
    rejected = [row[:2] for row in result_file_rows(odd_tables) if row[4] == "rejected"]
    assert_same_rows(
        replayed_store.table("quarantined_result_lines").select("upload_id", "line_no"),
        rejected,
    )
