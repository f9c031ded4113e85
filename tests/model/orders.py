"""Reference implementations of the order, line item and customer queries."""

import re
from collections import namedtuple
from functools import cache

from tests.model.values import (
    DEFAULT_STATUSES,
    ZERO,
    amount,
    as_list,
    as_record,
    as_text,
    group_by,
    listed,
    truncate_to_month,
    requests,
    trim,
    unserialize,
    whole,
)

Order = namedtuple(
    "Order", "id status created_at created_gmt customer_id first last name email total"
)
Line = namedtuple("Line", "item_id order_id name product_id quantity total format")


@cache
def _first_meta_values(tables, table, owner):
    rows = sorted(getattr(tables, table), key=lambda row: -row.meta_id)
    return {(getattr(row, owner), row.meta_key): row.meta_value or "" for row in rows}


def get_post_meta(tables, post_id, key):
    return _first_meta_values(tables, "postmeta", "post_id").get((post_id, key), "")


def get_item_meta(tables, item_id, key):
    return _first_meta_values(tables, "order_itemmeta", "order_item_id").get(
        (item_id, key), ""
    )


def stored_payload(tables, item_id):
    """Parse an item's payload into new objects that are safe to mutate.

    Return ``("panel", specimens)``, ``("calculator", product_id, fields)`` or ``(None,)``.
    """
    if panel := as_list(unserialize(get_item_meta(tables, item_id, "snakes_panel"))):
        return "panel", [
            {name: as_text(specimen.get(name)) for name in ("id", "genetics", "price")}
            | {"tests": [as_text(test) for test in as_list(specimen.get("tests"))]}
            for specimen in map(as_record, panel)
        ]
    calculator = as_record(
        unserialize(get_item_meta(tables, item_id, "ccb_calculator"))
    )
    if calculator.get("product_id") is None or calculator.get("calc_data") is None:
        return (None,)
    fields = map(as_record, as_list(calculator["calc_data"]))
    pairs = [
        [as_text(field.get("label")), as_text(field.get("value"))] for field in fields
    ]
    return "calculator", whole(as_text(calculator["product_id"])), pairs


@listed
def order_view(tables):
    keys = (
        "_customer_user",
        "_billing_first_name",
        "_billing_last_name",
        "_billing_email",
        "_order_total",
    )
    for post in tables.posts:
        if post.post_type == "shop_order":
            customer, first, last, email, total = (
                get_post_meta(tables, post.id, key) for key in keys
            )
            post_fields = (
                post.id,
                post.post_status,
                post.post_date,
                post.post_date_gmt,
            )
            yield Order(
                *post_fields,
                whole(customer, 0),
                first,
                last,
                f"{first} {last}",
                email,
                amount(total),
            )


@cache
def orders_by_id(tables):
    return {order.id: order for order in order_view(tables)}


@listed
def order_lines(tables):
    for item in sorted(
        tables.order_items, key=lambda item: (item.order_id, item.order_item_id)
    ):
        if item.order_item_type == "line_item" and item.order_id in orders_by_id(
            tables
        ):
            item_id = item.order_item_id
            keys = ("_product_id", "_qty", "_line_total", "_gravity_forms_history")
            product, quantity, total, form = (
                get_item_meta(tables, item_id, key) for key in keys
            )
            payload_format = stored_payload(tables, item_id)[0] or (
                "form" if form else "none"
            )
            numeric_fields = (whole(product, 0), whole(quantity), amount(total))
            yield Line(
                item_id,
                item.order_id,
                item.order_item_name,
                *numeric_fields,
                payload_format,
            )


@listed
def visible_item_meta(tables):
    for row in sorted(tables.order_itemmeta, key=lambda row: row.meta_id):
        key, value = row.meta_key, row.meta_value
        if (
            key
            and value
            and key[0] != "_"
            and not re.search("(main|sub)_test_result", key)
        ):
            if not re.match("a:[0-9]", value):
                yield row.meta_id, row.order_item_id, key, value


def specimen_meta(tables):
    item_ids = {
        row.order_item_id
        for row in tables.order_itemmeta
        if row.meta_key == "Snake #1 ID"
    }
    for row in tables.order_itemmeta:
        if row.order_item_id in item_ids and re.search(
            "Snake|Known Genetics|Selected Tests", row.meta_key or ""
        ):
            yield row.meta_id, row.order_item_id, row.meta_key, row.meta_value


def monthly_net_revenue(tables):
    refunds = group_by(
        (post for post in tables.posts if post.post_type == "shop_order_refund"),
        lambda p: p.post_parent,
    )
    paid_orders = [
        o
        for o in order_view(tables)
        if o.status in (*DEFAULT_STATUSES, "wc-refunded") and o.created_at
    ]
    cumulative_net = ZERO
    for month_start, orders in sorted(
        group_by(paid_orders, lambda order: truncate_to_month(order.created_at)).items()
    ):
        gross = sum(order.total or ZERO for order in orders)
        refund_amounts = [
            amount(get_post_meta(tables, r.id, "_refund_amount")) or ZERO
            for o in orders
            for r in refunds[o.id]
        ]
        cumulative_net += gross - sum(refund_amounts)
        yield month_start, len(orders), gross, len(refund_amounts), sum(
            refund_amounts, ZERO
        ), gross - sum(refund_amounts), cumulative_net


def customer_directory(tables):
    def get_user_meta(user, key):
        entries = [
            entry for entry in user.meta or [] if entry and entry["meta_key"] == key
        ]
        entries.sort(
            key=lambda entry: (entry["meta_id"] is None, entry["meta_id"] or 0)
        )
        return (entries[0]["meta_value"] or "") if entries else None

    users = [
        u
        for u in tables.shop_users
        if u.user_role == "customer" and get_user_meta(u, "first_name") is not None
    ]
    users.sort(
        key=lambda user: (get_user_meta(user, "first_name").lower(), user.user_id)
    )
    for list_no, user in enumerate(users, 1):
        first = get_user_meta(user, "first_name")
        last = get_user_meta(user, "last_name") or ""
        yield user.user_id, list_no, first, last, user.email, f"{first} {last} ({user.email})"


def customer_identity(tables):
    def get_match_keys(order):
        phone = re.sub("[^0-9]", "", get_post_meta(tables, order.id, "_billing_phone"))
        candidates = [
            ("account", order.customer_id),
            ("email", trim(order.email).lower()),
            ("phone", phone),
        ]
        valid_flags = (order.customer_id != 0, "@" in order.email, len(phone) >= 7)
        return [key for key, is_valid in zip(candidates, valid_flags) if is_valid]

    orders_by_key = group_by(
        ((key, order) for order in order_view(tables) for key in get_match_keys(order)),
        lambda pair: pair[0],
    )
    visited = set()
    for root in sorted(order_view(tables), key=lambda order: order.id):
        component, stack = [], [root]
        while stack:
            order = stack.pop()
            if order.id not in visited:
                visited.add(order.id)
                component.append(order)
                stack += [
                    neighbor
                    for key in get_match_keys(order)
                    for _, neighbor in orders_by_key.pop(key, [])
                ]
        account_ids = {order.customer_id for order in component} - {0}
        yield from (
            (order.id, root.id, len(component), len(account_ids)) for order in component
        )


def notification_outbox(tables):
    for request in requests(tables, "notify_results", "notify_completed"):
        order = orders_by_id(tables).get(request.post_id)
        notification_type = request.request_type.removeprefix("notify_")
        if (
            order
            and order.email
            and (notification_type == "results" or request.opt_in == "yes")
        ):
            yield request.request_id, request.requested_at, order.id, notification_type, order.email, order.first
