"""Reference model for the product catalog, carts and the order form."""

import json
import re
from collections import Counter, namedtuple
from functools import cache
from types import SimpleNamespace

from tests.model.orders import get_item_meta, order_lines, get_post_meta
from tests.model.payloads import item_specimens
from tests.model.values import (
    IDENTIFIER,
    TEST_LIST_LABELS,
    MAIN_TEST_LABEL,
    ZERO,
    amount,
    as_list,
    as_record,
    as_text,
    cents,
    clean,
    parse_csv_records,
    group_by,
    listed,
    requests,
    trim,
    unserialize,
    uploads,
    whole,
)

Product = namedtuple(
    "Product",
    "id name description tests recessives counts prices threshold price configured locked presets shown",
)


def _parse_price_tiers(pairs):
    tiers = {
        whole(key): amount(price)
        for key, price in pairs
        if whole(key) is not None and amount(price) is not None
    }
    return list(tiers), list(tiers.values())


@listed
def product_catalog(tables):
    meta_keys = (
        "_snake_tests",
        "_snake_recessive_tests",
        "_snake_pricing",
        "_snake_full_panel_threshold",
        "_price",
    )
    for post in tables.posts:
        if post.post_type == "product":
            *serialized_lists, pricing, threshold, price = (
                get_post_meta(tables, post.id, key) for key in meta_keys
            )
            tests, recessives = (
                [as_text(name) for name in as_list(unserialize(text))]
                for text in serialized_lists
            )
            counts, prices = _parse_price_tiers(
                (key, as_text(value)) for key, value in unserialize(pricing) or []
            )
            is_configured = bool(tests and counts and whole(threshold))
            is_locked = post.id in (1020, 4403) or (is_configured and bool(recessives))
            flags = (
                is_configured,
                is_locked,
                len(tests) > 1 and bool(recessives),
                (amount(price) or 0) > 0,
            )
            settings = (
                tests,
                recessives,
                counts,
                prices,
                whole(threshold, 0),
                amount(price),
            )
            yield Product(
                post.id, post.post_title, post.post_content, *settings, *flags
            )


@cache
def products(tables):
    return {product.id: product for product in product_catalog(tables)}


def configured(tables, product_id):
    product = products(tables).get(product_id)
    return product if product and product.configured else None


def catalog_save(tables):
    def parse_test_names(text):
        return [name for name in map(trim, text.split("\n")) if name not in ("", "0")]

    requests_by_product = group_by(
        requests(tables, "save_product"), lambda request: request.post_id
    )
    for product in product_catalog(tables):
        tests, recessives, counts, prices, threshold = product[3:8]
        for request in requests_by_product[product.id]:
            if request.tests_text is not None:
                tests = parse_test_names(request.tests_text)
            if request.recessives_text is not None:
                recessives = parse_test_names(request.recessives_text)
            if request.pricing_text is not None:
                counts, prices = _parse_price_tiers(
                    (entry + "=").split("=")[:2]
                    for entry in request.pricing_text.split(",")
                )
            if request.threshold_text is not None:
                threshold = whole(
                    re.match("-?[0-9]*", trim(request.threshold_text))[0], 0
                )
        yield product.id, tests, recessives, counts, prices, threshold, len(
            requests_by_product[product.id]
        )


def test_options(tables):
    return [
        (p.id, option_no, test, test)
        for p in product_catalog(tables)
        for option_no, test in enumerate(p.tests, 1)
    ]


def legacy_test_options(tables):
    def get_nested(value, *path):
        for key in path:
            can_index = (
                isinstance(value, list) and key < len(value)
                if isinstance(key, int)
                else isinstance(value, dict)
            )
            value = (
                (value[key] if isinstance(key, int) else value.get(key))
                if can_index
                else None
            )
        return value

    for upload, text in uploads(tables, "options"):
        try:
            settings = json.loads(text, parse_constant=int)
        except ValueError:
            continue
        for option_type, element_idx in (("maintest", 3), ("subtest", 4)):
            options = get_nested(
                settings,
                "calculators",
                0,
                "ccb_fields",
                1,
                "groupElements",
                element_idx,
                "options",
            )
            for option_no, option in enumerate(
                options if isinstance(options, list) else [], 1
            ):
                option_text = get_nested(option, "optionText")
                yield upload.upload_id, option_type, option_no, (
                    option_text if isinstance(option_text, str) else None
                )


def product_descriptions(tables):
    order_line_counts = Counter(line.product_id for line in order_lines(tables))
    cart_line_counts = Counter(line.product_id for line in tables.cart_lines)
    for product_id in order_line_counts | cart_line_counts:
        product = products(tables).get(product_id)
        yield product_id, bool(product), (
            product.description if product else ""
        ), order_line_counts[product_id], cart_line_counts[product_id]


def _price(product, count, without_tier):
    if count >= product.threshold:
        return product.prices[-1]
    return (
        dict(zip(product.counts, product.prices)).get(count, without_tier)
        if count
        else ZERO
    )


def charge(product, count):
    return _price(product, count, product.prices[-1])


def _submitted_specimens(cart_line):
    for specimen_no, specimen in enumerate(cart_line.specimens or [], 1):
        get = (specimen or {}).get
        yield SimpleNamespace(
            no=specimen_no,
            id=get("specimen_id"),
            genetics=get("genetics"),
            tests=get("tests") or [],
            mode=get("pick_mode"),
        )


def _cart_specimens(tables):
    for line in tables.cart_lines:
        if product := configured(tables, line.product_id):
            yield from (
                (line.cart_line_id, product, specimen)
                for specimen in _submitted_specimens(line)
            )


@listed
def assessed_lines(tables):
    for line in tables.cart_lines:
        product, specimens = products(tables).get(line.product_id), list(
            _submitted_specimens(line)
        )
        without_tests_count = sum(not specimen.tests for specimen in specimens)
        checks = {
            "unknown_product": not product,
            "no_quantity": line.quantity <= 0,
            "specimen_without_tests": product and product.tests and without_tests_count,
            "no_specimens": product and product.configured and not specimens,
            "ok": True,
        }
        unit_price = (product and product.price) or ZERO
        if product and product.configured:
            unit_price = sum(
                (charge(product, len(specimen.tests)) for specimen in specimens), ZERO
            )
        yield SimpleNamespace(
            **vars(line),
            product=product,
            submitted=specimens,
            untested=without_tests_count,
            verdict=next(outcome for outcome, applies in checks.items() if applies),
            prices=(unit_price, unit_price * line.quantity),
        )


def line_totals(lines):
    valid_lines = [line for line in lines if line.verdict == "ok"]
    total = sum((line.prices[1] for line in valid_lines), ZERO)
    return (
        len(valid_lines),
        len(lines) - len(valid_lines),
        sum(len(line.submitted) for line in valid_lines),
        total,
    )


def cart_validation(tables):
    return [
        (line.cart_line_id, line.verdict, len(line.submitted), line.untested)
        for line in assessed_lines(tables)
    ]


def cart_page(tables):
    for line in assessed_lines(tables):
        if line.product and line.quantity > 0:
            display_fields = (
                line.quantity,
                line.product.locked,
                *line.prices,
                f"${line.prices[1] + ZERO:.2f}",
            )
            yield line.cart_line_id, line.cart_key, *line.product[:3], *display_fields


def cart_totals(tables):
    return [
        (key, *line_totals(lines))
        for key, lines in group_by(assessed_lines(tables), lambda x: x.cart_key).items()
    ]


def cart_attributes(tables):
    for line_id, _, specimen in _cart_specimens(tables):
        yield line_id, 3 * specimen.no - 2, f"Snake #{specimen.no} ID", clean(
            specimen.id
        )
        yield line_id, 3 * specimen.no - 1, f"Snake #{specimen.no} Genetics", clean(
            specimen.genetics
        )
        yield line_id, 3 * specimen.no, f"Snake #{specimen.no} Tests", ", ".join(
            map(clean, specimen.tests)
        )


def cart_checkout(tables):
    item_ids = {item.order_item_id for item in tables.order_items}
    for line in assessed_lines(tables):
        if (
            line.order_item_id in item_ids
            and line.verdict == "ok"
            and line.product.configured
        ):
            for s in line.submitted:
                specimen_fields = (
                    clean(s.id),
                    clean(s.genetics),
                    list(map(clean, s.tests)),
                    charge(line.product, len(s.tests)),
                )
                yield line.cart_line_id, s.no, line.order_item_id, *specimen_fields, *line.prices


def cart_text_segments(tables):
    for cart_line in tables.cart_lines:
        lines = [
            line
            for line in map(trim, (cart_line.display_text or "").split("\n"))
            if line
        ]
        blocks, details = {}, []
        for line in lines if lines and "SNAKES/TESTS" in lines[0] else []:
            if IDENTIFIER in line:
                details = blocks[trim(line.replace(IDENTIFIER, ""))] = []
            else:
                details.append(line)
        yield from (
            (cart_line.cart_line_id, block_no, *block)
            for block_no, block in enumerate(blocks.items(), 1)
        )


def cart_text_amounts(tables):
    for line_id, block_no, _, details in cart_text_segments(tables):
        for detail_no, line in enumerate(details, 1):
            prefix = line.rstrip("0123456789")
            amount_text = line[len(prefix) :]
            tokens = [trim(token) for token in prefix.split(",")]
            if amount_text in ("", "0"):
                yield line_id, block_no, detail_no, 0, line, None
                continue
            for token_no, token in enumerate(tokens, 1):
                if token_no > 1 or any(
                    label in token for label in (MAIN_TEST_LABEL, *TEST_LIST_LABELS)
                ):
                    yield line_id, block_no, detail_no, token_no, token, int(
                        amount_text
                    ) / len(tokens)


def specimen_charges(tables):
    return [
        (line_id, s.no, p.id, len(s.tests), charge(p, len(s.tests)))
        for line_id, p, s in _cart_specimens(tables)
    ]


def _selected_tests(product, specimen):
    presets = (
        {"all": product.tests, "recessive": product.recessives, "none": []}
        if product.presets
        else {}
    )
    if len(product.tests) == 1 and not specimen.tests:
        return product.tests
    return [
        test
        for test in product.tests
        if test in presets.get(specimen.mode, specimen.tests)
    ]


def preset_selection(tables):
    return [
        (line_id, s.no, product.id, _selected_tests(product, s))
        for line_id, product, s in _cart_specimens(tables)
    ]


def specimen_quotes(tables):
    for line_id, product, specimen in _cart_specimens(tables):
        selected = _selected_tests(product, specimen)
        is_full_panel = len(selected) >= product.threshold
        tests = product.tests if is_full_panel else selected
        quote = _price(product, len(selected), ZERO)
        yield line_id, specimen.no, is_full_panel, tests, quote, (
            cents(quote / len(tests)) if tests else ZERO
        )


def selection_violations(tables):
    for line_id, product, s in _cart_specimens(tables):
        selected = set(s.tests) - {None}
        preset = set(product.tests) & set(product.recessives)
        if product.presets and s.mode == "recessive" and selected != preset:
            yield line_id, s.no, "recessive_mismatch", len(selected), sorted(
                preset - selected
            ), sorted(selected - preset)
        if (
            product.presets
            and s.mode not in ("all", "recessive")
            and len(selected) > 10
        ):
            yield line_id, s.no, "over_limit", len(selected), [], []


def quote_charge_gaps(tables):
    mismatches = [
        (c, q[4])
        for c, q in zip(specimen_charges(tables), specimen_quotes(tables))
        if c[4] != q[4]
    ]
    for key, rows in group_by(mismatches, lambda mismatch: mismatch[0][2:4]).items():
        total_quoted = sum(quote for _, quote in rows)
        total_charged = sum(row[4] for row, _ in rows)
        yield *key, len(rows), len(
            {row[0] for row, _ in rows}
        ), total_quoted, total_charged, total_charged - total_quoted


def panel_price_audit(tables):
    for line in order_lines(tables):
        if line.format == "panel" and (product := configured(tables, line.product_id)):
            for s in item_specimens(tables, line.item_id):
                if (current_price := charge(product, len(s.tests))) != s.price:
                    difference = None if s.price is None else current_price - s.price
                    yield line.item_id, s.no, line.order_id, product.id, len(
                        s.tests
                    ), s.price, current_price, difference


def line_price_audit(tables):
    for line in order_lines(tables):
        calculator = as_record(
            unserialize(get_item_meta(tables, line.item_id, "ccb_calculator"))
        )
        prices_by_format = {
            "panel": sum(
                (
                    specimen.price or ZERO
                    for specimen in item_specimens(tables, line.item_id)
                ),
                ZERO,
            ),
            "calculator": amount(as_text(calculator.get("ccb_total"))),
        }
        audit_values = (
            prices_by_format.get(line.format),
            line.quantity,
            amount(get_item_meta(tables, line.item_id, "_line_subtotal")),
        )
        if line.format in prices_by_format and (
            None in audit_values or audit_values[0] * audit_values[1] != audit_values[2]
        ):
            yield line.item_id, line.order_id, line.format, *audit_values


def intake_import(tables):
    for upload, text in uploads(tables, "intake"):
        product, records = configured(tables, upload.product_id), [
            r for r in parse_csv_records(trim(text)) if r
        ]
        for row_no, cells in enumerate(records[1:] if product else [], 1):
            row = dict(reversed(list(zip(records[0], cells + [""] * len(records[0])))))
            catalog_names = [trim(test).lower() for test in product.tests]
            requested_names = [
                name.lower()
                for name in map(trim, row.get("Test", "").split(","))
                if name
            ]
            matched_indices = sorted(
                {
                    catalog_names.index(name)
                    for name in requested_names
                    if name in catalog_names
                }
            )
            unmatched_count = sum(name not in catalog_names for name in requested_names)
            specimen_fields = (
                row.get("Snake ID", ""),
                row.get("Known Genetics", ""),
                [product.tests[idx] for idx in matched_indices],
            )
            yield upload.upload_id, row_no, product.id, *specimen_fields, unmatched_count, _price(
                product, len(matched_indices), ZERO
            )
