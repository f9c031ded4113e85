"""Tests for the tables written when repairing embedded IDs and migrating legacy formats."""

from shedflow.jobs import results
from shedflow.jobs.legacy_panels import migrate_to_panels, get_migrated_specimens
from tests.building import calculator, day, item, meta, post, serialize, make_upload
from tests.comparing import assert_same_rows
from tests.model.values import IDENTIFIER, TEST_LIST_LABELS, MAIN_TEST_LABEL


def test_panel_migration_remaps_results_and_supports_legacy_worksheets(store_of):
    fields = [
        (IDENTIFIER, "A"),
        (TEST_LIST_LABELS[0], "(0, Pied ($5.00)) 5"),
        (MAIN_TEST_LABEL, "(Hypo) 9"),
        (TEST_LIST_LABELS[1], "(, Clown) 5"),
    ]
    rows = [
        ("ccb_calculator", calculator(*fields)),
        ("snakes_panel", "a:0:{}"),
        ("_sub_test_result_1_0", "stray"),
    ]
    csv_lines = ["7-S_1_1,Negative", "7-M_1_0,Homozygous", "7-S_1_2,Heterozygous"]
    store = store_of(
        posts=[post(1)],
        order_items=[item(7, 1)],
        order_itemmeta=meta(*((7, *row) for row in rows)),
        uploads=[
            make_upload(i, "results", f"Unique ID,Result\n{line}", day(i))
            for i, line in enumerate(csv_lines)
        ],
    )
    uploads_df = store.table("uploads")
    store = migrate_to_panels(
        results.import_results(store, uploads_df.where("upload_id = 0"))
    )
    expected_panel = serialize(
        [{"id": "A", "genetics": "", "tests": ["Pied", "Hypo", "Clown"]}]
    )
    remapped_results = [
        (5, "_sub_test_result_1_0", "Negative"),
        (6, "_sub_test_result_1_2", "Negative"),
    ]
    expected = [(1, *rows[0]), (2, "snakes_panel", expected_panel), *remapped_results]
    assert_same_rows(store.table("order_itemmeta").drop("order_item_id"), expected)
    assert_same_rows(store.table("stranded_results"), [(7, "S", 1, 0, "stray", 1)])
    assert_same_rows(store.table("overwritten_panels"), [(2, 7, *rows[1])])

    rerun_store = migrate_to_panels(store)
    assert (
        rerun_store.growth("order_itemmeta", store).isEmpty()
        and rerun_store.table(results.SLOT_MOVES).count() == 3
    )

    store = results.import_results(
        rerun_store, uploads_df.where("upload_id = 1"), old_keys=True
    )
    store = results.restore_results(
        results.import_results(store, uploads_df.where("upload_id != 1"))
    )
    assert get_migrated_specimens(store).first().results == [
        "Negative",
        "Homozygous",
        "Heterozygous",
    ]
