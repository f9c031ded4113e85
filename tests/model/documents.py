"""Reference implementations of the lab documents and the export. Each iterates over the fields independently."""

import re
from collections import Counter

from tests.model.orders import order_lines, orders_by_id, stored_payload
from tests.model.payloads import Specimen, item_specimens, staff_tests, stored_specimens
from tests.model.results import results_by_key, status
from tests.model.values import (
    DEFAULT_STATUSES,
    GENETICS_LABEL,
    IDENTIFIER,
    TEST_LIST_LABELS,
    MAIN_TEST_LABEL,
    SECOND_IDENTIFIER_LABEL,
    SEX_TEST,
    ZERO,
    bare,
    clean,
    group_by,
    listed,
    strip_trailing_number,
    remove_parentheses,
    requests,
    trim,
)


def _enumerate_tests(tables, extract_tests):
    for line in order_lines(tables):
        tests = [
            (s, test)
            for s in item_specimens(tables, line.item_id)
            for test in extract_tests(s)
        ]
        for row_no, (specimen, test) in enumerate(tests, 1):
            yield orders_by_id(tables)[
                line.order_id
            ], line.item_id, row_no, specimen, test


@listed
def lab_worksheet(tables):
    def extract_tests(specimen):
        yield from (("S", idx, test) for idx, test in enumerate(specimen.tests))
        for _, label, value in specimen.fields:
            text = bare(value).replace(" )", "")
            tests = [("M", 0, text)] if label == MAIN_TEST_LABEL else []
            tests += [
                ("S", idx, trim(part))
                for idx, part in enumerate(text.split(","))
                if label in TEST_LIST_LABELS
            ]
            yield from (test for test in tests if test[2] not in ("", "0"))

    for order, item_id, row_no, specimen, (kind, idx, test) in _enumerate_tests(
        tables, extract_tests
    ):
        yield order.id, item_id, row_no, order.name, specimen.id, f"{item_id}-{kind}_{specimen.no}_{idx}", test, ""


def slot_key_collisions(tables):
    for unique_id, rows in group_by(lab_worksheet(tables), lambda row: row[5]).items():
        if len(rows) > 1:
            kind, specimen_no, idx = unique_id.rpartition("-")[2].split("_")
            (order_id, item_id, _, _, snake_id, *_), tests = rows[0], [
                row[6] for row in rows
            ]
            result = results_by_key(tables).get(
                (item_id, kind, int(specimen_no), int(idx)), ""
            )
            yield unique_id, order_id, item_id, snake_id, tests, len(set(tests)), result


def _status_rows(tables, extract_tests):
    for order, item_id, row_no, s, (kind, idx, test) in _enumerate_tests(
        tables, extract_tests
    ):
        result = results_by_key(tables).get((item_id, kind, s.no, idx), "")
        yield order.customer_id, order.id, item_id, row_no, s.no, s.id, kind, idx, test, result, status(
            result
        )


def staff_result_status(tables):
    return [row[1:] for row in _status_rows(tables, staff_tests)]


def customer_result_status(tables):
    def extract_tests(specimen):
        yield from (("S", idx, clean(test)) for idx, test in enumerate(specimen.tests))
        for _, label, value in specimen.fields:
            if label == MAIN_TEST_LABEL:
                yield "M", 0, bare(value)
            if label in TEST_LIST_LABELS:
                yield from (
                    ("S", idx, part) for idx, part in enumerate(bare(value).split(","))
                )

    return _status_rows(tables, extract_tests)


def order_status_pages(tables):
    views = (
        staff_result_status(tables),
        [row[1:] for row in customer_result_status(tables)],
    )
    by_specimen = [group_by(rows, lambda row: (row[1], row[3])) for rows in views]
    for line in order_lines(tables):
        for s in item_specimens(tables, line.item_id):
            heading = (s.genetics, s.price or ZERO) if s.is_panel else (None, None)
            details = [
                f"{label}: {value}"
                for _, label, value in s.fields
                if label not in (MAIN_TEST_LABEL, *TEST_LIST_LABELS)
            ]
            array_columns = (
                [row[idx] for row in view[line.item_id, s.no]]
                for view in by_specimen
                for idx in (7, 8)
            )
            customer_id = orders_by_id(tables)[line.order_id].customer_id
            yield line.order_id, customer_id, line.item_id, s.no, s.id, *heading, details, *array_columns


def misfiled_tests(tables):
    for line in order_lines(tables):
        if line.format != "calculator":
            continue
        _, product_id, fields = stored_payload(tables, line.item_id)
        seen_ids = {None, *(s.id for s in item_specimens(tables, line.item_id))}
        displayed_id = None
        intended_id = None
        for pos, (label, value) in enumerate(fields):
            if label in (IDENTIFIER, SECOND_IDENTIFIER_LABEL):
                intended_id = None if trim(value) in ("", "0") else trim(value)
                displayed_id = intended_id if label == IDENTIFIER else displayed_id
            if product_id == 5593 and intended_id not in seen_ids:
                yield line.item_id, pos, 0, line.order_id, "M", SEX_TEST, None, intended_id, "hidden"
            seen_ids.add(intended_id)
            if displayed_id is None or displayed_id != intended_id:
                problem = (
                    "wrong_animal"
                    if displayed_id
                    else "hidden" if intended_id else "no_animal"
                )
                for kind, idx, test in staff_tests(
                    Specimen(0, "", "", False, [], None, [(pos, label, value)], False)
                ):
                    yield line.item_id, pos, idx, line.order_id, kind, test, displayed_id, intended_id, problem


def specimen_labels(tables):
    def extract_labels(specimen):
        yield from (("Test", test, specimen.genetics) for test in specimen.tests)
        genetics = ""
        for _, label, value in specimen.fields:
            if label == GENETICS_LABEL:
                genetics = value
            if label == MAIN_TEST_LABEL:
                yield "Requested Test", bare(value), genetics
            if label in TEST_LIST_LABELS and (text := bare(value).replace(" )", "")):
                yield from (
                    ("Additional Test", part, genetics) for part in text.split(",")
                )
        if specimen.sex_test:
            yield "Requested Test", SEX_TEST, genetics

    for order, item_id, label_no, specimen, label in _enumerate_tests(
        tables, extract_labels
    ):
        yield order.id, item_id, label_no, order.name, specimen.id, *label, specimen.is_panel and label_no % 5 == 0


def order_report(tables):
    def extract_report_lines(specimen):
        yield from (
            ("S", idx, "Test", None, clean(test))
            for idx, test in enumerate(specimen.tests)
        )
        for _, label, value in specimen.fields:
            if label == MAIN_TEST_LABEL and bare(value):
                yield "M", 0, "Main Test", None, bare(value)
            if label in TEST_LIST_LABELS:
                parts = strip_trailing_number(value).replace(" )", "").split(",")
                if len(parts) == 1:
                    parts = [part for part in [parts[0].replace("()", "")] if part]
                section = "3 Tests" if label == "Pick 3 Tests" else "Secondary Test"
                yield from (
                    ("S", idx, section, len(parts), part)
                    for idx, part in enumerate(parts)
                )
        if specimen.sex_test:
            yield "M", 0, "Result", None, SEX_TEST

    line_nos = Counter()
    for order, item_id, _, specimen, (kind, idx, *display_values) in _enumerate_tests(
        tables, extract_report_lines
    ):
        line_nos[order.id] += 1
        result = results_by_key(tables).get((item_id, kind, specimen.no, idx), "")
        yield order.id, line_nos[
            order.id
        ], item_id, specimen.no, specimen.id, *display_values, result


def _nonempty_cells(candidates, start):
    return {
        col_no: cell
        for col_no, text in enumerate(candidates, start)
        if (cell := trim(remove_parentheses(text)))
    }


def _field_cells(label, value):
    text = trim(re.sub(r"\[\$.*?\]|\(\$.*?\)", "", strip_trailing_number(value)))
    if label in TEST_LIST_LABELS:
        return _nonempty_cells(text.replace(" )", "").replace("()", "").split(","), 2)
    return _nonempty_cells([text] if label == MAIN_TEST_LABEL else [], 1)


def _specimen_cells(specimen):
    cells = _nonempty_cells(specimen.tests, 1)
    for _, label, value in specimen.fields:
        cells |= _field_cells(label, value)
    return cells


def export_cells(tables):
    return [
        (item_id, s.no, col_no, cell)
        for item_id, s in stored_specimens(tables)
        for col_no, cell in _specimen_cells(s).items()
    ]


def _exportable_orders(tables):
    """Yield each order that contains an exportable product, with the specimens from all of its line items."""
    for order_id, lines in group_by(
        order_lines(tables), lambda line: line.order_id
    ).items():
        if any(line.product_id in (1020, 4403, 5962) for line in lines):
            specimens = [
                (line.item_id, s)
                for line in lines
                for s in item_specimens(tables, line.item_id)
            ]
            yield orders_by_id(tables)[order_id], specimens


def _exported_specimens(tables):
    return [
        (o, item_id, s)
        for o, specimens in _exportable_orders(tables)
        if o.status in DEFAULT_STATUSES
        for item_id, s in specimens
    ]


def wide_export(tables):
    for order, item_id, specimen in _exported_specimens(tables):
        cells = _specimen_cells(specimen)
        mutations = [
            cells.get(col_no, "") for col_no in range(1, max(cells, default=0) + 1)
        ]
        yield order.id, item_id, specimen.no, order.name, specimen.id, specimen.genetics, mutations


def export_columns(tables):
    counts = Counter()
    for _, _, specimen in _exported_specimens(tables):
        column_names = ["Customer", "Shade Id"]
        if specimen.is_panel:
            column_names += [
                GENETICS_LABEL,
                *(f"mutation {col_no}" for col_no in _specimen_cells(specimen)),
            ]
        for _, label, value in specimen.fields:
            column_names += [
                f"mutation {col_no}" for col_no in _field_cells(label, value)
            ]
            if label not in (
                MAIN_TEST_LABEL,
                *TEST_LIST_LABELS,
                IDENTIFIER,
                "Comment",
                "Total",
                "SNAKES/TESTS",
            ):
                column_names.append(label)
        counts.update(dict.fromkeys(column_names, 1))
    if counts:
        counts.setdefault(GENETICS_LABEL, 0)
    return [
        (name, col_no, count) for col_no, (name, count) in enumerate(counts.items(), 1)
    ]


def passes(order, request):
    """Return whether an order matches the status, date and customer filters of an export request."""
    day = order.created_at and order.created_at.date()
    in_date_range = not request.start_date or (
        day and request.start_date <= day <= (request.end_date or day)
    )
    statuses = [request.order_status] if request.order_status else DEFAULT_STATUSES
    return (
        in_date_range
        and order.status in statuses
        and order.customer_id == (request.customer_id or order.customer_id)
    )


def export_request_counts(tables):
    exportable = list(_exportable_orders(tables))
    for request in requests(tables, "export"):
        specimen_counts = [
            len(specimens) for order, specimens in exportable if passes(order, request)
        ]
        yield request.request_id, len(specimen_counts), sum(specimen_counts)
