"""Reference model for the expected final state of each streaming job."""

from collections import Counter

from tests.model.dumps import migration_states
from tests.model.orders import notification_outbox, order_lines, stored_payload
from tests.model.payloads import (
    apply_edit,
    edited,
    flatten_payload_texts,
    form_upgrade,
    extract_specimens,
    staff_tests,
)
from tests.model.results import result_import, results_by_key, status, writes_in_order
from tests.model.storefront import assessed_lines, line_totals
from tests.model.sync import order_summary
from tests.model.values import group_by, requests


def stream_dump_sync(tables):
    states = migration_states(tables)
    return order_summary(states[-1][-1] if states else tables)


def stream_result_import(tables):
    return [(*row[:5], status(row[4]), *row[6:]) for row in result_import(tables)]


def stream_lab_results(tables):
    writes = writes_in_order(tables)
    merged = {
        key: (result, "stored", None) for key, result in results_by_key(tables).items()
    }
    merged |= {
        key: (value, source, written_at) for key, source, written_at, value in writes
    }
    write_counts = Counter(write[0] for write in writes)
    return [(*key, *values, write_counts[key]) for key, values in merged.items()]


def stream_payload_edits(tables):
    edit_counts = Counter(
        item_id
        for _, item_id, outcome, _ in edited(tables).outcomes
        if outcome == "applied"
    )
    payloads = edited(tables).payloads
    return [
        (item_id, payloads[item_id][0], count, flatten_payload_texts(payloads[item_id]))
        for item_id, count in edit_counts.items()
    ]


def caught_up_status(tables):
    payloads = {
        line.item_id: stored_payload(tables, line.item_id)
        for line in order_lines(tables)
    }
    for item_id, _, product_id, _, labels, values, _ in form_upgrade(tables):
        if item_id in payloads and payloads[item_id][0] != "panel":
            payloads[item_id] = (
                "calculator",
                product_id,
                list(map(list, zip(labels, values))),
            )
    for request in requests(tables, "edit"):
        apply_edit(payloads.get(request.item_id, (None,)), request)
    results = {row[:4]: row[4:6] for row in stream_lab_results(tables)}
    for line in order_lines(tables):
        tests = [
            (s, *test)
            for s in extract_specimens(payloads[line.item_id])
            for test in staff_tests(s)
        ]
        for row_no, (s, kind, idx, test) in enumerate(tests, 1):
            result, source = results.get((line.item_id, kind, s.no, idx), ("", "none"))
            yield line.order_id, line.item_id, row_no, s.no, s.id, kind, idx, test, result, status(
                result
            ), source


def stream_notifications(tables):
    return notification_outbox(tables)


def stream_cart_demand(tables):
    lines_by_date_and_product = group_by(
        assessed_lines(tables), lambda line: (line.added_at.date(), line.product_id)
    )
    return [
        (*key, *line_totals(lines)) for key, lines in lines_by_date_and_product.items()
    ]
