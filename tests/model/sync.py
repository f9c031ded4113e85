"""In-memory reference model of a single sync run."""

from collections import Counter
from functools import cache
from types import SimpleNamespace

from tests.model.results import results_by_key, writes_in_order
from tests.model.values import (
    SYNCED_POST_TYPES,
    Tables,
    as_record,
    as_text,
    group_by,
    unserialize,
    whole,
    replace_array_entry,
)


def _changed(row, **values):
    return SimpleNamespace(**vars(row) | values)


def mark(posts):
    return max(
        (
            p.post_date_gmt
            for p in posts
            if p.post_type == "shop_order" and p.post_date_gmt
        ),
        default=None,
    )


def _extend_id_map(existing_map, live_ids, new_ids, adoptable_ids):
    mapping = {old: (new, "kept") for old, new in existing_map.items()}
    mapping |= {
        old: (old, "adopted")
        for old in adoptable_ids
        - new_ids
        - set(existing_map)
        - set(existing_map.values())
    }
    max_id = max([0, *live_ids, *existing_map.values()])
    return mapping | {
        old: (new, "allocated")
        for new, old in enumerate(sorted(new_ids - set(existing_map)), max_id + 1)
    }


def _merge_meta(live_meta, staged_meta, entity, owner_column, staged_ids, mapping):
    owner_id_map = {old: mapping[old][0] for old in staged_ids if old in mapping}
    refreshed_ids = set(owner_id_map.values())
    rows = [
        _changed(r, origin="live", source=r.meta_id)
        for r in live_meta
        if getattr(r, owner_column) not in refreshed_ids
    ]
    incoming = [
        row
        for row in staged_meta
        if row.entity == entity and row.owner_id in owner_id_map
    ]
    incoming.sort(key=lambda row: row.meta_id)
    for meta_id, row in enumerate(
        incoming, max([0, *(r.meta_id for r in live_meta)]) + 1
    ):
        remapped_ids = {"meta_id": meta_id, owner_column: owner_id_map[row.owner_id]}
        rows.append(_changed(row, origin="staged", source=row.meta_id, **remapped_ids))
    return rows


@cache
def synced(tables):
    """Return the tables after one sync run, along with the run's ID maps and the IDs of new staged rows."""
    after = Tables(tables.folder)
    existing_maps = {
        e: {m.old_id: m.new_id for m in tables.id_map if m.entity == e}
        for e in ("post", "item")
    }
    posts = {post.id: _changed(post, action="kept") for post in tables.posts}
    items = {
        item.order_item_id: _changed(item, action="kept") for item in tables.order_items
    }
    staged = sorted(
        (post for post in tables.staged_posts if post.post_type in SYNCED_POST_TYPES),
        key=lambda post: post.id,
    )

    watermark = mark(tables.posts)
    new_order_ids = {
        post.id
        for post in staged
        if watermark and (mark([post]) or watermark) > watermark
    }
    new_post_ids = new_order_ids | {
        p.id
        for p in staged
        if p.post_type != "shop_order" and p.post_parent in new_order_ids
    }
    shared_post_ids = {
        post.id
        for post in staged
        if post.id in posts and posts[post.id].post_type in SYNCED_POST_TYPES
    }
    post_map = _extend_id_map(
        existing_maps["post"], posts, new_post_ids, shared_post_ids
    )
    new_item_ids = {
        item.order_item_id
        for item in tables.staged_items
        if item.order_id in new_post_ids
    }
    same_order_item_ids = {
        i.order_item_id
        for i in tables.staged_items
        if post_map.get(i.order_id, [None])[0] == i.order_id
    }
    item_map = _extend_id_map(
        existing_maps["item"], items, new_item_ids, same_order_item_ids & set(items)
    )

    for target_id, post in {
        post_map[post.id][0]: post for post in staged if post.id in post_map
    }.items():
        remapped = _changed(
            post,
            id=target_id,
            post_parent=post_map.get(post.post_parent, [post.post_parent])[0],
        )
        if target_id in posts and posts[target_id].post_type in SYNCED_POST_TYPES:
            posts[target_id] = _changed(
                remapped, guid=posts[target_id].guid, action="updated"
            )
        elif target_id not in posts and post.id in new_post_ids:
            posts[target_id] = _changed(remapped, action="inserted")
    mapped_items = [
        item
        for item in tables.staged_items
        if item.order_item_id in item_map and item.order_id in post_map
    ]
    mapped_items.sort(key=lambda item: item.order_item_id)
    for target_id, item in {
        item_map[item.order_item_id][0]: item for item in mapped_items
    }.items():
        action = (
            "updated"
            if target_id in items
            else "inserted" if item.order_item_id in new_item_ids else "restored"
        )
        items[target_id] = _changed(
            item,
            order_item_id=target_id,
            order_id=post_map[item.order_id][0],
            action=action,
        )

    post_ids = [p.id for p in tables.staged_posts]
    item_ids = [i.order_item_id for i in tables.staged_items]
    after.posts, after.order_items = list(posts.values()), list(items.values())
    after.postmeta = _merge_meta(
        tables.postmeta, tables.staged_meta, "post", "post_id", post_ids, post_map
    )
    after.order_itemmeta = _merge_meta(
        tables.order_itemmeta,
        tables.staged_meta,
        "item",
        "order_item_id",
        item_ids,
        item_map,
    )
    after.maps, after.new = {"post": post_map, "item": item_map}, {
        "post": new_post_ids,
        "item": new_item_ids,
    }
    after.id_map = [
        SimpleNamespace(old_id=old, new_id=new, entity=entity)
        for entity, mapping in after.maps.items()
        for old, (new, _) in mapping.items()
    ]
    return after


def order_summary(tables):
    mappings_by_target = group_by(
        (m for m in tables.id_map if m.entity == "post"), lambda m: m.new_id
    )
    items = group_by(tables.order_items, lambda item: item.order_id)
    postmeta_counts = Counter(row.post_id for row in tables.postmeta)
    itemmeta_counts = Counter(row.order_item_id for row in tables.order_itemmeta)
    for post in tables.posts:
        if post.post_type in SYNCED_POST_TYPES:
            source_id = max(
                (mapping.old_id for mapping in mappings_by_target[post.id]),
                default=None,
            )
            counts = (
                postmeta_counts[post.id],
                len(items[post.id]),
                sum(itemmeta_counts[i.order_item_id] for i in items[post.id]),
            )
            yield post.id, post.post_type, post.post_status, post.post_parent, source_id, *counts


def order_sync(tables):
    return order_summary(synced(tables))


def _staged_rows(tables):
    yield from (
        ("post", post.id, post.post_parent, post.post_type)
        for post in tables.staged_posts
    )
    yield from (
        ("item", i.order_item_id, i.order_id, i.order_item_type)
        for i in tables.staged_items
    )


def sync_increment(tables):
    meta_counts = Counter((row.entity, row.owner_id) for row in tables.staged_meta)
    return [
        (*row, meta_counts[row[:2]])
        for row in _staged_rows(tables)
        if row[1] in synced(tables).new[row[0]]
    ]


def sync_post_map(tables):
    return [(old, *rest) for old, rest in synced(tables).maps["post"].items()]


def sync_item_map(tables):
    return [(old, *rest) for old, rest in synced(tables).maps["item"].items()]


def sync_posts(tables):
    return [tuple(vars(post).values()) for post in synced(tables).posts]


def sync_items(tables):
    return [tuple(vars(item).values()) for item in synced(tables).order_items]


def sync_meta(tables):
    """Yield the query's expected rows, omitting ``meta_id`` because it is unspecified for staged rows."""
    after = synced(tables)
    yield from (
        ("post", r.origin, r.source, r.post_id, r.meta_key, r.meta_value)
        for r in after.postmeta
    )
    yield from (
        ("item", r.origin, r.source, r.order_item_id, r.meta_key, r.meta_value)
        for r in after.order_itemmeta
    )


def sync_skipped(tables):
    maps = synced(tables).maps
    order_ids = {
        post.id for post in synced(tables).posts if post.post_type in SYNCED_POST_TYPES
    }
    for entity, old_id, parent_id, row_type in _staged_rows(tables):
        is_mapped = old_id in maps[entity]
        reasons = {
            "order_unmapped": parent_id not in maps["post"],
            "late_item": not is_mapped,
        }
        if entity == "post":
            reasons = {
                "other_type": row_type not in SYNCED_POST_TYPES,
                (
                    "late_order" if row_type == "shop_order" else "late_refund"
                ): not is_mapped,
                "no_target": is_mapped and maps["post"][old_id][0] not in order_ids,
            }
        if reason := next(
            (reason for reason, applies in reasons.items() if applies), None
        ):
            yield entity, old_id, parent_id, reason


def sync_change_preview(tables):
    live_posts = {post.id: post for post in tables.posts}
    meta_snapshots = [
        group_by(state.postmeta, lambda row: row.post_id)
        for state in (tables, synced(tables))
    ]
    for post in synced(tables).posts:
        if post.action == "updated":
            changed_columns = [
                name
                for name, value in vars(live_posts[post.id]).items()
                if value != getattr(post, name)
            ]
            before, after = (
                Counter((row.meta_key, row.meta_value) for row in meta[post.id])
                for meta in meta_snapshots
            )
            modified_times = (
                live_posts[post.id].post_modified_gmt,
                post.post_modified_gmt,
            )
            if changed_columns or before != after:
                live_is_newer = (
                    None not in modified_times and modified_times[0] > modified_times[1]
                )
                yield post.id, changed_columns, (after - before).total(), (
                    before - after
                ).total(), live_is_newer


def sync_id_conflicts(tables):
    fingerprints = {
        "post": [
            {p.id: (p.post_type, p.post_date_gmt) for p in rows}
            for rows in (tables.staged_posts, tables.posts)
        ],
        "item": [
            {i.order_item_id: i.order_id for i in rows}
            for rows in (tables.staged_items, tables.order_items)
        ],
    }
    for entity, (staged, live) in fingerprints.items():
        mapping = synced(tables).maps[entity]
        target_counts = Counter(new for new, _ in mapping.values())
        existing_targets = {new for new, origin in mapping.values() if origin == "kept"}
        yield from (
            (entity, old, "shared_target", new)
            for old, (new, _) in mapping.items()
            if target_counts[new] > 1
        )
        for old, fingerprint in staged.items():
            new, origin = mapping.get(old, (None, None))
            is_taken = old in existing_targets or (
                old in synced(tables).new[entity] and old in live
            )
            if (
                is_taken
                and origin != "kept"
                and (entity == "item" or fingerprint[0] in SYNCED_POST_TYPES)
            ):
                yield entity, old, "id_taken", new
            if origin == "adopted" and fingerprint != live[old]:
                yield entity, old, "doubtful_adoption", new


def sync_lost_results(tables):
    for key, before in results_by_key(tables).items():
        after = results_by_key(synced(tables)).get(key, "")
        if before and after != before:
            yield *key, before, after, "changed" if after else "erased"


def result_recovery(tables):
    latest_writes = {
        key: (text, source, time) for key, source, time, text in writes_in_order(tables)
    }
    item_map = synced(tables).maps["item"]
    overwritten_item_ids = {
        item_map[item.order_item_id][0]
        for item in tables.staged_items
        if item.order_item_id in item_map
    }
    for key in {
        *latest_writes,
        *results_by_key(tables),
        *results_by_key(synced(tables)),
    }:
        before = (
            latest_writes[key][0]
            if key in latest_writes
            else results_by_key(tables).get(key, "")
        )
        after = (
            results_by_key(synced(tables)).get(key, "")
            if key[0] in overwritten_item_ids
            else before
        )
        outcomes = {
            "intact": after == before,
            "restored": key in latest_writes,
            "gained": not before,
            "lost": not after,
        }
        if key in latest_writes or before or after:
            outcome = next(
                (name for name, applies in outcomes.items() if applies), "replaced"
            )
            yield *key, before, after, *latest_writes.get(
                key, (after, None, None)
            ), outcome


def sync_keeping_results(tables):
    for *key, _, synced_text, result, source, _, outcome in result_recovery(tables):
        overridden_result = (
            synced_text if outcome == "restored" and synced_text else None
        )
        if result or overridden_result:
            yield *key, result, source, overridden_result


def sync_reconciliation(tables):
    def build_meta_lookup(rows, owner_key):
        rows_by_owner = group_by(sorted(rows, key=lambda row: row.meta_id), owner_key)
        return lambda key: [
            (row.meta_key, row.meta_value) for row in rows_by_owner[key]
        ]

    after = synced(tables)
    post_map, item_map = (
        {old: new for old, (new, _) in after.maps[entity].items()}
        for entity in ("post", "item")
    )
    get_staged_meta = build_meta_lookup(
        tables.staged_meta, lambda row: (row.entity, row.owner_id)
    )
    get_postmeta = build_meta_lookup(after.postmeta, lambda row: row.post_id)
    get_itemmeta = build_meta_lookup(
        after.order_itemmeta, lambda row: row.order_item_id
    )
    staged_items = group_by(
        (tuple(vars(item).values()) for item in tables.staged_items),
        lambda item: item[3],
    )
    live_items = group_by(
        (tuple(vars(item).values()) for item in after.order_items), lambda item: item[3]
    )
    orders = {
        post.id: post for post in after.posts if post.post_type in SYNCED_POST_TYPES
    }
    for post in (
        post for post in tables.staged_posts if post.post_type in SYNCED_POST_TYPES
    ):
        if not (live := orders.get(post_map.get(post.id))):
            yield post.id, None, False, False, len(
                staged_items[post.id]
            ), 0, 0, "missing"
            continue
        expected_post = vars(post) | {
            "id": live.id,
            "guid": live.guid,
            "action": live.action,
        }
        post_equal = vars(live) == expected_post | {
            "post_parent": post_map.get(post.post_parent, post.post_parent)
        }
        meta_equal = get_staged_meta(("post", post.id)) == get_postmeta(live.id)
        actual_items = {
            item_id: (name, kind, get_itemmeta(item_id))
            for item_id, name, kind, *_ in live_items[live.id]
        }
        items = staged_items[post.id]
        expected_items = [
            (item_map.get(item_id), (name, kind, get_staged_meta(("item", item_id))))
            for item_id, name, kind, _ in items
        ]
        missing = sum(target_id not in actual_items for target_id, _ in expected_items)
        changed = sum(
            actual_items.get(target_id, content) != content
            for target_id, content in expected_items
        )
        extra = len(
            actual_items.keys() - {target_id for target_id, _ in expected_items}
        )
        status = (
            "equal"
            if post_equal and meta_equal and not missing + changed + extra
            else "differs"
        )
        yield post.id, live.id, post_equal, meta_equal, missing, changed, extra, status


def embedded_id_repair(tables):
    after = synced(tables)
    order_by_item = {item.order_item_id: item.order_id for item in after.order_items}
    order_by_refund = {
        post.id: post.post_parent
        for post in after.posts
        if post.post_type == "shop_order_refund"
    }
    for row in after.order_itemmeta:
        value = row.meta_value or ""
        parent_order_id = order_by_item.get(row.order_item_id)
        is_calculator = row.meta_key == "ccb_calculator"
        old_id = whole(
            as_text(as_record(unserialize(value)).get("order_id"))
            if is_calculator
            else value
        )
        if (
            row.origin != "staged"
            or old_id is None
            or not (is_calculator or row.meta_key == "_refunded_item_id")
        ):
            continue
        new_id = after.maps["post" if is_calculator else "item"].get(old_id, [None])[0]
        expected_order_id = (
            parent_order_id if is_calculator else order_by_refund.get(parent_order_id)
        )
        referenced_order_ids = (
            (old_id, new_id)
            if is_calculator
            else (order_by_item.get(old_id), order_by_item.get(new_id))
        )
        old_matches, new_matches = (
            expected_order_id is not None and order_id == expected_order_id
            for order_id in referenced_order_ids
        )
        outcome = (
            "sound" if old_matches else "rewritten" if new_matches else "unresolved"
        )
        if outcome == "rewritten":
            value = (
                replace_array_entry(value, "order_id", f"i:{new_id};")
                if is_calculator
                else str(new_id)
            )
        yield row.source, row.order_item_id, row.meta_key, old_id, new_id, outcome, value


def store_integrity(tables):
    post_types = {post.id: post.post_type for post in tables.posts}
    synced_ids = {
        post_id
        for post_id, post_type in post_types.items()
        if post_type in SYNCED_POST_TYPES
    }
    order_ids = {
        post_id
        for post_id, post_type in post_types.items()
        if post_type == "shop_order"
    }
    item_ids = {item.order_item_id for item in tables.order_items}
    checks = {
        "postmeta_owner": ([row.post_id for row in tables.postmeta], post_types),
        "item_order": ([item.order_id for item in tables.order_items], synced_ids),
        "itemmeta_owner": (
            [row.order_item_id for row in tables.order_itemmeta],
            item_ids,
        ),
        "refund_parent": (
            [p.post_parent for p in tables.posts if p.post_type == "shop_order_refund"],
            order_ids,
        ),
        "post_map_target": (
            [m.new_id for m in tables.id_map if m.entity == "post"],
            synced_ids,
        ),
        "item_map_target": (
            [m.new_id for m in tables.id_map if m.entity == "item"],
            item_ids,
        ),
    }
    for name, (foreign_keys, valid_ids) in checks.items():
        yield from (
            (name, key, count)
            for key, count in Counter(foreign_keys).items()
            if key not in valid_ids
        )
