"""Tests for the tables written by jobs that modify meta rows."""

import json
import os
from decimal import Decimal

from shedflow.jobs import edits, payloads, results, storefront
from shedflow.operators import cart_text
from shedflow.operators.catalog import build_product_catalog
from shedflow.sources.shop import live_shop
from shedflow.vocabulary import Conventions
from tests.building import (
    calculator,
    day,
    item,
    meta,
    panel,
    post,
    make_request,
    serialize,
    make_upload,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.model import storefront as model_storefront
from tests.model.values import IDENTIFIER, SECOND_IDENTIFIER_LABEL

FIRST = "_sub_test_result_1_0"
SECOND = "_sub_test_result_1_1"

PRODUCT_SETTINGS = meta(
    (5, "_snake_tests", serialize(["Albino", "Clown", "Pied", "Hypo"])),
    (5, "_snake_pricing", serialize({1: 30, 4: 70, 3: 55.5})),
    (5, "_snake_full_panel_threshold", "4"),
)


def test_clearing_result_removes_all_duplicate_rows(store_of):
    def make_entry(request_id: int, test_idx: int, value: str) -> dict:
        return make_request(
            request_id,
            "set_result",
            item_id=7,
            kind="S",
            specimen_no=1,
            test_idx=test_idx,
            new_value=value,
        )

    store = store_of(
        order_itemmeta=meta(
            (7, FIRST, "a"),
            (7, FIRST, "b"),
            (7, SECOND, "a"),
            (7, SECOND, "b"),
            (8, FIRST, None),
        ),
        admin_requests=[
            make_entry(1, 0, " "),
            make_entry(2, 1, ""),
            make_entry(3, 1, "<b>Male</b>"),
            *[make_entry(4, -1, "Male")] * 2,
        ],
    )
    updated_store = results.enter_results(store, store.table("admin_requests"))
    assert_same_rows(
        updated_store.table("order_itemmeta"),
        [(5, 8, FIRST, None), (6, 7, SECOND, "Male")],
    )
    assert_same_rows(
        updated_store.table("invalid_result_entries").select("request_id"), [(4,)]
    )


def test_latest_write_wins_and_ties_prefer_manual_entry(store_of):
    result_key = {"item_id": 7, "kind": "S", "specimen_no": 1, "test_idx": 0}
    store = store_of(
        admin_requests=[
            make_request(
                i, "set_result", day(day_offset), new_value=value, **result_key
            )
            for i, (day_offset, value) in enumerate(
                [(1.5, "Rerun in progress"), (1, "Need new shed"), (2, "Homozygous")]
            )
        ],
        uploads=[
            make_upload(1, "results", "Unique ID,Result\n7-S_1_0,Negative\n", day(2))
        ],
    )
    requests_df = store.table("admin_requests")
    uploads_df = store.table("uploads")
    for job, input_df, expected in [
        (
            results.enter_results,
            requests_df.where("request_id = 0"),
            "Rerun in progress",
        ),
        (results.import_results, uploads_df, "Negative"),
        (results.enter_results, requests_df.where("request_id <= 1"), "Negative"),
        (results.enter_results, requests_df, "Homozygous"),
        (results.import_results, uploads_df, "Homozygous"),
    ]:
        store = job(store, input_df)
        assert_same_rows(
            store.table("order_itemmeta").select("meta_value"), [(expected,)]
        )


def test_form_upgrade_is_idempotent_and_preserves_source_rows(store_of):
    form_rows = [
        (7, "_gravity_forms_history", "x"),
        (7, IDENTIFIER, "Å"),
        (7, "Add Secondary Test", "Pied ($12.50)"),
        (7, "Add More Snakes/Tests.", "No ($1.00)"),
    ]
    upgraded_store = payloads.upgrade_forms(
        store_of(order_items=[item(7, 1)], order_itemmeta=meta(*form_rows))
    )
    fields = [
        ("SNAKES/TESTS", ""),
        (IDENTIFIER, "Å"),
        ("Add Secondary Test For Same Shed", "Pied ($12.50)"),
    ]
    calc_data = [{"label": label, "value": value} for label, value in fields]
    expected_payload = serialize(
        {
            "product_id": 0,
            "item_name": "Panel",
            "order_id": 1,
            "calc_data": calc_data,
            "ccb_total": 13.5,
        }
    )
    assert_same_rows(
        upgraded_store.table("order_itemmeta").drop("meta_id"),
        [*form_rows, (7, "ccb_calculator", expected_payload)],
    )
    assert payloads.upgrade_forms(upgraded_store).table("form_upgrades").isEmpty()


def test_forms_are_parsed_and_upgraded_with_custom_identifier_labels(store_of):
    conventions = Conventions((IDENTIFIER, SECOND_IDENTIFIER_LABEL))
    specimens = [(SECOND_IDENTIFIER_LABEL, "R", "Pied"), (IDENTIFIER, "A", "Hypo")]
    rows = [
        row
        for label, name, test in specimens
        for row in ((7, label, name), (7, "Select Test", test))
    ]
    itemmeta = meta(
        (7, "_gravity_forms_history", "x"), *rows, (7, SECOND_IDENTIFIER_LABEL, "R")
    )
    store = store_of(posts=[post(1)], order_items=[item(7, 1)], order_itemmeta=itemmeta)
    upgraded_store = payloads.upgrade_forms(store, conventions)
    assert upgraded_store.table("form_upgrades").first().field_values == [
        "",
        "R",
        "Pied",
        "R",
        "A",
        "Hypo",
    ]
    for snapshot in (store, upgraded_store):
        tests_df = payloads.get_current_tests(snapshot, conventions=conventions).select(
            "specimen_id", "test_name"
        )
        assert_same_rows(tests_df, [("R", "Pied"), ("A", "Hypo")])


def test_cart_text_is_split_on_custom_identifier_labels(spark):
    text = "SNAKES/TESTS\nAnimal A\nPied\nAnimal tag R\nHypo"
    lines_df = spark.createDataFrame(
        [(1, text)], "cart_line_id bigint, display_text string"
    )
    blocks_df = cart_text.split_specimen_blocks(
        lines_df, Conventions(("Animal", "Animal tag"))
    )
    assert_same_rows(blocks_df, [(1, 1, "A", ["Pied"]), (1, 2, "R", ["Hypo"])])


def test_apply_edits_stores_backup_and_is_idempotent(store_of):
    store = store_of(
        order_itemmeta=meta(
            (7, "snakes_panel", panel(("A", ["Pied"]))),
            (7, "_snakes_panel_backup", "older"),
            (8, "ccb_calculator", calculator(("Pick 3 Tests", "(a,,b)9"))),
        ),
        admin_requests=[
            make_request(
                1,
                "edit",
                day(2),
                item_id=7,
                pos=0,
                field_name="tests",
                sub_pos=9,
                new_value="Hypo",
            ),
            make_request(
                2, "edit", day(1), item_id=7, pos=0, field_name="id", new_value="B"
            ),
            make_request(
                3, "edit", day(3), item_id=7, pos=0, field_name="price", new_value="0"
            ),
            make_request(
                4,
                "edit",
                day(1),
                item_id=8,
                pos=0,
                field_name="subtest",
                sub_pos=2,
                new_value="c",
            ),
        ],
    )
    expected = [
        (1, 7, "snakes_panel", panel(("B", ["Pied", "Hypo"]))),
        (2, 7, "_snakes_panel_backup", panel(("B", ["Pied"]))),
        (3, 8, "ccb_calculator", calculator(("Pick 3 Tests", "(a, , c) 9"))),
        (4, 8, "_ccb_calculator_backup", calculator(("Pick 3 Tests", "(a,,b)9"))),
    ]
    for _ in range(2):
        store = edits.apply_edits(store, store.table("admin_requests"))
        assert_same_rows(store.table("order_itemmeta"), expected)
        assert_same_rows(
            store.table("rejected_edits").select("request_id", "outcome"),
            [(3, "bad_field")],
        )


def test_replaced_payload_receives_only_new_edits(store_of):
    append_requests = [
        make_request(
            i, "edit", item_id=7, pos=0, field_name="tests", sub_pos=9, new_value=str(i)
        )
        for i in (1, 2)
    ]
    store = store_of(
        order_itemmeta=meta((7, "snakes_panel", panel(("A", [])))),
        admin_requests=append_requests,
    )
    synced_df = store.table("order_itemmeta").replace(
        panel(("A", [])), panel(("B", []))
    )
    store = edits.apply_edits(
        store, store.table("admin_requests").where("request_id = 1")
    )
    store = edits.apply_edits(
        store.publish({"order_itemmeta": synced_df}), store.table("admin_requests")
    )
    assert_same_rows(
        store.table("edited_payloads").select("edited"), [(panel(("B", ["2"])),)]
    )


def test_decoding_and_normalizing_keep_valid_and_quarantine_malformed_payloads(
    store_of,
):
    # The second panel is intentionally truncated.
    rows = [(7, "snakes_panel", panel(("A", []))), (8, "snakes_panel", "a:1:{i:0;")]
    rows.append((8, "ccb_calculator", calculator()))
    store = store_of(
        posts=[post(1)],
        order_items=[item(7, 1), item(8, 1)],
        order_itemmeta=meta(*rows),
    )
    expected_rejects = [(2, 8, "snakes_panel", "unreadable", "a:1:{i:0;")]

    decoded_store = payloads.publish_decoded_payloads(store)
    assert_same_rows(
        decoded_store.table("panels"), [(7, [("A", "", [], Decimal("30.50"))])]
    )
    assert_same_rows(
        decoded_store.table("calculators"), [(8, 1020, "", None, [], None)]
    )
    assert_same_rows(decoded_store.table("payload_rejects"), expected_rejects)

    normalized_store = payloads.publish_normalized(decoded_store)
    assert_same_rows(
        normalized_store.table("normalized_specimens").select("item_id", "specimen_id"),
        [(7, "A")],
    )
    assert_same_rows(normalized_store.table("payload_rejects"), expected_rejects)


def test_saved_settings_round_trip_through_catalog(odd_store, odd_tables):
    updated_store = storefront.save_catalog(
        odd_store, odd_store.table("admin_requests")
    )
    setting_columns = [
        "product_id",
        "tests",
        "recessives",
        "tier_counts",
        "tier_prices",
        "threshold",
    ]
    expected = [row[:-1] for row in model_storefront.catalog_save(odd_tables)]
    assert_same_rows(
        build_product_catalog(live_shop(updated_store)).select(*setting_columns),
        expected,
    )
    other_keys_filter = "NOT startswith(coalesce(meta_key, ''), '_snake')"
    assert_same_rows(
        updated_store.table("postmeta").where(other_keys_filter),
        odd_store.table("postmeta").where(other_keys_filter),
    )


def test_save_catalog_skips_already_applied_and_stale_requests(store_of):
    save_requests = [
        make_request(i, "save_product", day(i), post_id=5, threshold_text=str(i))
        for i in (1, 2)
    ]
    store = store_of(posts=[post(5, "product")], admin_requests=save_requests)
    store = storefront.save_catalog(
        store, store.table("admin_requests").where("request_id = 2")
    )
    store = store.publish({"postmeta": store.table("postmeta").replace("2", "9")})
    store = storefront.save_catalog(store, store.table("admin_requests"))
    assert_same_rows(store.table("postmeta").select("meta_value"), [("9",)])


def test_imports_valid_option_files_and_reports_unusable_files(store_of):
    choices = [
        {"optionText": 'Pied "é"'},
        {"optionText": 5},
        '{"optionText": "in a string"}',
        None,
    ]
    groups = [1, None, "x", {"options": choices}, {"options": "[{}]"}]
    base_json = json.dumps(
        {"calculators": [{"ccb_fields": [[], {"groupElements": groups}]}]}
    )
    extra_fields = [
        '"x":1,"x":2',
        '"calculators":7',
        f'"x":{"[" * 1100}{"]" * 1100}',
        f'"x":{"9" * 1200}',
    ]
    valid_docs = [base_json, *(f"{{{extra},{base_json[1:]}" for extra in extra_fields)]
    # Intentionally malformed JSON.
    malformed_docs = [
        base_json[:-1],
        base_json + "}",
        base_json + ',"y":1',
        f"{base_json} 1",
        None,
    ]
    malformed_docs += [base_json.replace('"x"', "'x'"), base_json.replace("5", "NaN")]
    store = store_of(
        uploads=[
            make_upload(i, "options", text)
            for i, text in enumerate([*valid_docs, "{}", *malformed_docs])
        ]
    )
    updated_store = storefront.import_legacy_options(store, store.table("uploads"))
    expected_options = list(enumerate(['Pied "é"', None, None, None], 1))
    assert_same_rows(
        updated_store.table("legacy_options"),
        [(i, "maintest", *option) for i in range(5) for option in expected_options],
    )
    expected_errors = enumerate(
        ["no_options", *["unreadable"] * len(malformed_docs)], len(valid_docs)
    )
    assert_same_rows(
        updated_store.table("unused_option_files").drop("file_name"), expected_errors
    )


def test_checkout_appends_each_valid_line_once(store_of):
    def make_cart_line(line_id: int, item_id: int, tests: list[str]) -> dict:
        base_fields = {
            "cart_line_id": line_id,
            "added_at": day(0),
            "cart_key": "k",
            "product_id": 5,
            "quantity": 1,
        }
        return base_fields | {
            "order_item_id": item_id,
            "specimens": [{"specimen_id": " <i>Å</i>", "tests": tests}],
        }

    def make_payload(tests: list[str]) -> str:
        return serialize([{"id": "Å", "genetics": "", "tests": tests, "price": 55.5}])

    store = store_of(
        posts=[post(5, "product")],
        postmeta=PRODUCT_SETTINGS,
        order_items=[item(7, 1)],
        order_itemmeta=meta((7, "snakes_panel", "earlier")),
        cart_lines=[
            make_cart_line(2, 7, ["x"] * 3),
            make_cart_line(1, 7, ["y"] * 2),
            make_cart_line(3, 7, []),
            make_cart_line(4, 99, ["z"]),
        ],
    )
    for _ in range(2):
        store = storefront.check_out(store, store.table("cart_lines"))
        assert_same_rows(
            store.table("order_itemmeta").select("meta_id", "meta_value"),
            [
                (1, "earlier"),
                (2, make_payload(["y"] * 2)),
                (3, make_payload(["x"] * 3)),
            ],
        )
    assert_same_rows(
        store.table("rejected_cart_lines"),
        [(3, 7, "specimen_without_tests", True), (4, 99, "ok", False)],
    )


def test_intake_files_are_matched_or_reported(spark, store_of, tmp_path):
    store = store_of(posts=[post(5, "product")], postmeta=PRODUCT_SETTINGS)
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "animals.csv").write_text(
        'Test,Snake ID\n"PIED, hypo,albino,pied,Spotless","A\n1"\n'
    )

    def run_import(product_id: int):
        locations = (store.manifest.origin, store.location)
        return storefront.import_intake_folder(
            spark, str(tmp_path / "files"), product_id, *locations
        )

    expected = (1, 1, 5, "A\n1", "", ["Albino", "Pied", "Hypo"], 1, Decimal("55.50"))
    assert_same_rows(run_import(5).table("intake_specimens"), [expected])
    assert_same_rows(
        run_import(6).table("unmatched_intake_files"),
        [(1, "animals.csv", 6, "unknown_product")],
    )


def test_outbox_deduplicates_requests(store_of):
    store = store_of(
        posts=[post(1)],
        postmeta=meta((1, "_billing_email", "keeper@x.example")),
        admin_requests=[
            make_request(request_id, "notify_results", post_id=1)
            for request_id in (1, 1, 2)
        ],
    )
    requests_df = store.table("admin_requests")
    store = storefront.enqueue_notifications(
        storefront.enqueue_notifications(store, requests_df.where("request_id = 1")),
        requests_df,
    )
    assert sorted(collect_rows(store.table("outbox").select("request_id"))) == [
        (1,),
        (2,),
    ]
