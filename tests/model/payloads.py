"""Reference model for parsing specimens from the three payload formats and applying edits sequentially."""

import copy
import re
from collections import Counter, namedtuple
from functools import cache
from types import SimpleNamespace

from tests.model.orders import (
    get_item_meta,
    order_lines,
    orders_by_id,
    stored_payload,
    visible_item_meta,
)
from tests.model.results import results_by_key
from tests.model.values import (
    GENETICS_LABEL,
    IDENTIFIER,
    TEST_LIST_LABELS,
    MAIN_TEST_LABEL,
    SEX_TEST,
    ZERO,
    amount,
    as_record,
    bare,
    cents,
    clean,
    group_by,
    listed,
    remove_parentheses,
    requests,
    trim,
    unserialize,
    whole,
)

Specimen = namedtuple("Specimen", "no id genetics is_panel tests price fields sex_test")
Normalized = namedtuple(
    "Normalized",
    "item_id kind no idx order_id customer_id status created_at product_id format specimen_id genetics name result",
)


def extract_specimens(payload):
    if payload[0] == "panel":
        return [
            Specimen(
                specimen_no,
                clean(s["id"]),
                clean(s["genetics"]),
                True,
                s["tests"],
                amount(s["price"]),
                [],
                False,
            )
            for specimen_no, s in enumerate(payload[1], 1)
        ]
    fields_by_specimen, current_id = {}, ""
    for pos, (label, value) in enumerate(payload[2] if payload[0] else []):
        if label == IDENTIFIER:
            current_id = trim(value)
        if current_id not in ("", "0"):
            fields_by_specimen.setdefault(current_id, []).append((pos, label, value))
    specimens = []
    for specimen_no, (specimen_id, fields) in enumerate(fields_by_specimen.items(), 1):
        genetics = [
            "",
            *(value for _, label, value in fields if label == GENETICS_LABEL),
        ][-1]
        specimens.append(
            Specimen(
                specimen_no,
                specimen_id,
                genetics,
                False,
                [],
                None,
                fields,
                payload[1] == 5593,
            )
        )
    return specimens


@cache
def item_specimens(tables, item_id):
    return extract_specimens(stored_payload(tables, item_id))


def item_ids(tables):
    return sorted({row.order_item_id for row in tables.order_itemmeta})


def stored_specimens(tables):
    return [
        (item_id, specimen)
        for item_id in item_ids(tables)
        for specimen in item_specimens(tables, item_id)
    ]


def staff_tests(specimen):
    yield from (("S", idx, clean(test)) for idx, test in enumerate(specimen.tests))
    for _, label, value in specimen.fields:
        if label == MAIN_TEST_LABEL and bare(value):
            yield "M", 0, bare(value)
        if label in TEST_LIST_LABELS:
            tokens = bare(value).replace(" )", "").split(",")
            yield from (("S", idx, token) for idx, token in enumerate(tokens) if token)
    if specimen.sex_test:
        yield "M", 0, SEX_TEST


def payload_rejects(tables):
    seen_keys = set()
    for row in sorted(tables.order_itemmeta, key=lambda row: row.meta_id):
        if row.meta_key in ("snakes_panel", "ccb_calculator"):
            parsed = unserialize(row.meta_value)
            is_panel = row.meta_key == "snakes_panel"
            reasons = {
                "shadowed": (row.order_item_id, row.meta_key) in seen_keys,
                "empty": not row.meta_value,
                "unreadable": parsed is None,
                "no_specimens": is_panel and not parsed,
                "incomplete": not is_panel
                and None in map(as_record(parsed).get, ("product_id", "calc_data")),
            }
            seen_keys.add((row.order_item_id, row.meta_key))
            if reason := next(
                (reason for reason, applies in reasons.items() if applies), None
            ):
                yield row.meta_id, row.order_item_id, row.meta_key, reason


def panel_specimens(tables):
    return [
        (item_id, s.no, s.id, s.genetics, s.tests, s.price)
        for item_id, s in stored_specimens(tables)
        if s.is_panel
    ]


def calculator_fields(tables):
    for item_id, specimen in stored_specimens(tables):
        yield from (
            (item_id, pos, specimen.no, specimen.id, label, value)
            for pos, label, value in specimen.fields
        )


def specimen_details(tables):
    for item_id, specimen in stored_specimens(tables):
        if not specimen.is_panel:
            views = (
                [
                    f"{label}: {value}"
                    for _, label, value in specimen.fields
                    if label not in (MAIN_TEST_LABEL, *TEST_LIST_LABELS, *hidden)
                ]
                for hidden in ((), ("Comment",), ("Comment", "Total", "SNAKES/TESTS"))
            )
            yield item_id, specimen.no, specimen.id, len(specimen.fields), *views


@listed
def form_upgrade(tables):
    visible_meta_by_item = group_by(visible_item_meta(tables), lambda row: row[1])
    for item in tables.order_items:
        item_id = item.order_item_id
        calculator = as_record(
            unserialize(get_item_meta(tables, item_id, "ccb_calculator"))
        )
        is_calculator_missing = (
            calculator.get("product_id") is None and calculator.get("calc_data") is None
        )
        is_form = item.order_item_type == "line_item" and get_item_meta(
            tables, item_id, "_gravity_forms_history"
        )
        if not (is_form and is_calculator_missing):
            continue
        fields_by_specimen, current_id, total = (
            {None: [("SNAKES/TESTS", "")]},
            None,
            ZERO,
        )
        for _, _, label, value in visible_meta_by_item[item_id]:
            total += sum(map(cents, re.findall(r"\(\$([0-9]{1,9}\.[0-9]{2})\)", value)))
            if label == IDENTIFIER:
                current_id = value
            if label != "Add More Snakes/Tests.":
                fields_by_specimen.setdefault(current_id, []).append(
                    (
                        TEST_LIST_LABELS[0] if label == "Add Secondary Test" else label,
                        value,
                    )
                )
        labels, values = map(
            list,
            zip(*(field for fields in fields_by_specimen.values() for field in fields)),
        )
        product_id = whole(get_item_meta(tables, item_id, "_product_id"), 0)
        yield item_id, item.order_id, product_id, item.order_item_name, labels, values, total


def named_tests(specimen):
    for kind, idx, test in staff_tests(specimen):
        if (name := clean(remove_parentheses(re.split(r"[(\[]\$", test)[0]))) not in (
            "",
            "0",
        ):
            yield kind, idx, name


def named_slots(specimens):
    """Map each ``(kind, specimen_no, test_idx)`` key to its specimen and normalized test name."""
    slots = {}
    for specimen in specimens:
        for kind, idx, name in named_tests(specimen):
            slots.setdefault((kind, specimen.no, idx), (specimen, name))
    return slots


@listed
def normalized_tests(tables):
    upgraded = {
        row[0]: ("calculator", row[2], list(zip(row[4], row[5])))
        for row in form_upgrade(tables)
    }
    for line in order_lines(tables):
        order = orders_by_id(tables)[line.order_id]
        order_fields = (
            order.id,
            order.customer_id,
            order.status,
            order.created_at,
            line.product_id,
            line.format,
        )
        is_upgraded = line.format == "form" and line.item_id in upgraded
        specimens = (
            extract_specimens(upgraded[line.item_id])
            if is_upgraded
            else item_specimens(tables, line.item_id)
        )
        for slot, (specimen, name) in named_slots(specimens).items():
            key = (line.item_id, *slot)
            genetics = specimen.genetics
            test_fields = (
                specimen.id,
                genetics if specimen.is_panel else clean(genetics),
                name,
            )
            yield Normalized(
                *key, *order_fields, *test_fields, results_by_key(tables).get(key, "")
            )


def legacy_panel_migration(tables):
    upgraded = {
        row[0]: ("calculator", row[2], list(zip(row[4], row[5])))
        for row in form_upgrade(tables)
    }
    for item_id, *_, line_format in order_lines(tables):
        legacy_payload = {
            "calculator": stored_payload(tables, item_id),
            "form": upgraded.get(item_id),
        }.get(line_format)
        for specimen in extract_specimens(legacy_payload) if legacy_payload else []:
            tests = list(named_tests(specimen))
            results = [
                results_by_key(tables).get((item_id, kind, specimen.no, idx), "")
                for kind, idx, _ in tests
            ]
            yield item_id, specimen.no, specimen.id, clean(specimen.genetics), [
                name for *_, name in tests
            ], results


def flatten_payload_texts(payload):
    if payload[0] == "panel":
        return [
            text for s in payload[1] for text in (s["id"], s["genetics"], *s["tests"])
        ]
    return [value for _, value in payload[2]]


def apply_edit(payload, request):
    """Apply an edit request to the payload in place and return the outcome and previous value."""
    new_value = request.new_value or ""
    sub_pos = request.sub_pos
    if payload[0] is None:
        return "no_payload", None
    if request.pos is None or not 0 <= request.pos < len(payload[-1]):
        return "bad_position", None
    target, key = payload[-1][request.pos], 1
    if payload[0] == "panel":
        key = request.field_name
        if key not in ("id", "genetics", "tests"):
            return "bad_field", None
        if key == "tests":
            if sub_pos is None or sub_pos < 0:
                return "bad_sub_position", None
            target, key = target["tests"], sub_pos
            if key >= len(target):
                target.append(new_value)
                return "applied", None
    elif request.field_name == "subtest" and sub_pos is not None:
        if sub_pos < 0:
            return "bad_sub_position", None
        prefix = target[1].rstrip("0123456789")
        digits, prefix = target[1][len(prefix) :], prefix.rstrip(" ")
        if not (digits and prefix.startswith("(") and prefix.endswith(")")):
            return "unparsable", None
        subtests = (
            [trim(token) for token in prefix[1:-1].split(",")] if prefix != "()" else []
        )
        subtests = [*subtests[:sub_pos], new_value, *subtests[sub_pos + 1 :]]
        new_value = "(" + ", ".join(subtests) + ") " + digits
    old_value, target[key] = target[key], new_value
    return "applied", old_value


@cache
def edited(tables):
    payloads = {
        item_id: stored_payload(tables, item_id) for item_id in item_ids(tables)
    }
    outcomes, backups, counts = [], {}, Counter()
    for request in requests(tables, "edit"):
        payload = payloads.get(request.item_id, (None,))
        snapshot = copy.deepcopy(payload)
        outcome, old_value = apply_edit(payload, request)
        outcomes.append((request.request_id, request.item_id, outcome, old_value))
        if outcome == "applied":
            counts[request.item_id, request.pos] += 1
            meta_key = (
                "_snakes_panel_backup"
                if payload[0] == "panel"
                else "_ccb_calculator_backup"
            )
            backups[request.item_id] = (
                request.item_id,
                meta_key,
                request.request_id,
                flatten_payload_texts(snapshot),
            )
    return SimpleNamespace(
        payloads=payloads, outcomes=outcomes, backups=backups, counts=counts
    )


def panel_edits(tables):
    for item_id, payload in edited(tables).payloads.items():
        for pos, s in enumerate(payload[1] if payload[0] == "panel" else []):
            edit_count = edited(tables).counts[item_id, pos]
            yield item_id, pos + 1, s["id"], s["genetics"], s["tests"], amount(
                s["price"]
            ), edit_count


def calculator_edits(tables):
    for item_id, payload in edited(tables).payloads.items():
        for pos, (label, value) in enumerate(
            payload[2] if payload[0] == "calculator" else []
        ):
            yield item_id, pos, label, value, edited(tables).counts[item_id, pos]


def edit_outcomes(tables):
    return edited(tables).outcomes


def edit_backups(tables):
    return edited(tables).backups.values()


def edit_result_conflicts(tables):
    for item_id, payload in edited(tables).payloads.items():
        old_slots, new_slots = (
            {
                slot: (specimen.id, name)
                for slot, (specimen, name) in named_slots(specimens).items()
            }
            for specimens in (
                item_specimens(tables, item_id),
                extract_specimens(payload),
            )
        )
        for slot, old_fields in old_slots.items():
            if (
                result := results_by_key(tables).get((item_id, *slot))
            ) and old_fields != new_slots.get(slot):
                yield item_id, *slot, result, *old_fields, *new_slots.get(
                    slot, (None, None)
                )
