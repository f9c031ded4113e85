"""Reference implementations that parse SQL dumps token by token and migrate deliveries sequentially."""

import datetime
import re
from collections import Counter
from functools import cache
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.model.sync import mark, synced
from tests.model.values import Tables, group_by, listed, uploads

ROLE_TABLES = {
    "posts": "posts",
    "postmeta": "postmeta",
    "items": "order_items",
    "itemmeta": "order_itemmeta",
}
ESCAPES = {"0": "\0", "b": "\b", "n": "\n", "r": "\r", "t": "\t", "Z": "\x1a"}
TOKEN_PATTERN = re.compile(
    r"'(?:[^'\\]|\\.|'')*+'|`[^`]+`|-?[0-9]+|[A-Za-z]+|\S", re.DOTALL | re.ASCII
)


@listed
def dump_file_routing(tables):
    files = [
        upload
        for upload, _ in uploads(tables, "dump")
        if upload.delivery_no is not None
    ]
    for delivery_no, delivery_files in sorted(
        group_by(files, lambda upload: upload.delivery_no).items()
    ):
        valid_files = []
        for upload in delivery_files:
            name = upload.file_name.lower()
            roles = [
                role
                for role in ("itemmeta", "items", "postmeta", "posts")
                if f"wc_orders_{role}" in name
            ]
            if roles and name.endswith(".sql"):
                valid_files.append(
                    (
                        list(ROLE_TABLES).index(roles[0]),
                        upload.file_name,
                        upload.upload_id,
                        roles[0],
                    )
                )
            else:
                problem = "unknown_name" if name.endswith(".sql") else "bad_extension"
                yield upload.upload_id, delivery_no, upload.file_name, None, problem, None
        for load_no, (_, name, upload_id, role) in enumerate(sorted(valid_files), 1):
            yield upload_id, delivery_no, name, role, None, load_no


def _require(condition):
    if not condition:
        raise ValueError("bad statement")


def _parse_parenthesized_list(tokens):
    _require(next(tokens, "") == "(")
    entries = [next(tokens, "")]
    while (delimiter := next(tokens, "")) == ",":
        entries.append(next(tokens, ""))
    _require(delimiter == ")")
    return entries


def _parse_literal(token, column):
    if token.upper() == "NULL":
        return _require(column.name in ("meta_key", "meta_value"))
    if str(column.type).startswith("int"):
        limit = 2 ** (column.type.bit_width - 1)
        _require(re.fullmatch("-?[0-9]+", token) and -limit <= int(token) < limit)
        return int(token)
    _require(len(token) > 1 and token[0] == "'")
    text = re.sub(
        r"\\(.)|''",
        lambda m: ESCAPES.get(m[1], m[1] or "'"),
        token[1:-1],
        flags=re.DOTALL,
    )
    if not str(column.type).startswith("timestamp"):
        return text
    _require(re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text, re.ASCII))
    return (
        None
        if text == "0000-00-00 00:00:00"
        else datetime.datetime(*map(int, re.split("[- :]", text)))
    )


def _parse_insert(statement, columns):
    tokens = TOKEN_PATTERN.findall(statement)
    _require(
        len(tokens) > 3
        and [token.upper() for token in tokens[:2]] == ["INSERT", "INTO"]
    )
    _require(len(tokens[2]) > 2 and tokens[2][0] == "`")
    token_iter = iter(tokens[3:])
    schema_cols = [f"`{name}`" for name in columns.names]
    insert_cols = (
        [name.lower() for name in _parse_parenthesized_list(token_iter)]
        if tokens[3] == "("
        else schema_cols
    )
    _require(
        sorted(insert_cols) == sorted(schema_cols)
        and next(token_iter, "").upper() == "VALUES"
    )
    rows = [_parse_parenthesized_list(token_iter)]
    for token in token_iter:
        _require(token == ",")
        rows.append(_parse_parenthesized_list(token_iter))
    records = [dict(zip(insert_cols, row, strict=True)) for row in rows]
    return [
        {
            column.name: _parse_literal(row[f"`{column.name}`"], column)
            for column in columns
        }
        for row in records
    ]


@cache
def loaded(tables):
    """The copies of every row by delivery, role and key, in load order; and the bad statements per delivery."""
    texts = {upload.upload_id: text for upload, text in uploads(tables, "dump")}
    versions, error_counts = {}, Counter()
    for upload_id, delivery_no, _, role, _, _ in dump_file_routing(tables):
        columns = (
            role
            and pq.ParquetDataset(f"{tables.folder}/{ROLE_TABLES[role]}.parquet").schema
        )
        for statement in _split_statements(texts[upload_id]) if role else []:
            try:
                for row in (
                    _parse_insert(statement, columns)
                    if statement[:6].upper() == "INSERT"
                    else []
                ):
                    versions.setdefault(
                        (delivery_no, role, row[columns.names[0]]), []
                    ).append((row, upload_id))
            except ValueError:
                error_counts[delivery_no] += 1
    return versions, error_counts


def _split_statements(text):
    whitespace, statement = " \t\r\n\f\v", ""
    for line in text.split("\n"):
        if statement or not line.lstrip(whitespace).startswith("--"):
            statement = (statement + line + "\n").lstrip(whitespace)
            if line.rstrip(whitespace).endswith(";"):
                yield statement.rstrip(whitespace)[:-1]
                statement = ""
    yield statement


def dump_load(tables):
    for key, versions in loaded(tables)[0].items():
        row, upload_id = versions[0]
        yield *key, [
            None if value is None else str(value) for value in row.values()
        ], upload_id, len(versions)


def dump_delivery_check(tables):
    for delivery_no, files in group_by(
        dump_file_routing(tables), lambda row: row[1]
    ).items():
        misnamed_count = sum(row[3] is None for row in files)
        error_count = loaded(tables)[1][delivery_no]
        missing_roles = [
            role for role in ROLE_TABLES if role not in [row[3] for row in files]
        ]
        reason = (
            "misnamed_file"
            if misnamed_count
            else (
                "missing_role"
                if missing_roles
                else "bad_statement" if error_count else None
            )
        )
        yield delivery_no, len(
            files
        ), misnamed_count, missing_roles, error_count, reason, reason is None


@listed
def migration_states(tables):
    """Return ``(delivery_no, accepted, tables_before, tables_after)`` for each delivery."""
    rows = group_by(loaded(tables)[0].items(), lambda entry: entry[0][:2])
    state = tables
    for delivery_no, *_, accepted in dump_delivery_check(tables):
        before = state
        if accepted:
            staged = {
                role: [SimpleNamespace(**v[0][0]) for _, v in rows[delivery_no, role]]
                for role in ROLE_TABLES
            }
            sync_input = Tables(tables.folder)
            for name in (*ROLE_TABLES.values(), "id_map"):
                setattr(sync_input, name, getattr(state, name))
            sync_input.staged_posts, sync_input.staged_items = (
                staged["posts"],
                staged["items"],
            )
            sync_input.staged_meta = [
                *(
                    SimpleNamespace(**vars(r), entity="post", owner_id=r.post_id)
                    for r in staged["postmeta"]
                ),
                *(
                    SimpleNamespace(**vars(r), entity="item", owner_id=r.order_item_id)
                    for r in staged["itemmeta"]
                ),
            ]
            state = synced(sync_input)
        yield delivery_no, accepted, before, state


def dump_migration(tables):
    for delivery_no, accepted, before, after in migration_states(tables):
        added_counts = (
            len(after.posts) - len(before.posts),
            len(after.order_items) - len(before.order_items),
        )
        row_counts = (
            len(getattr(after, name)) for name in (*ROLE_TABLES.values(), "id_map")
        )
        yield delivery_no, accepted, *added_counts, *row_counts, mark(after.posts)


def dump_export(tables):
    post_ids = {
        row.id
        for row in tables.posts
        if row.post_type in ("shop_order", "shop_order_refund")
    }
    item_ids = {
        row.order_item_id for row in tables.order_items if row.order_id in post_ids
    }
    key_filters = [
        ("id", post_ids),
        ("post_id", post_ids),
        ("order_id", post_ids),
        ("order_item_id", item_ids),
    ]
    for (role, table), (key_column, exported_ids) in zip(
        ROLE_TABLES.items(), key_filters
    ):
        for row in map(vars, getattr(tables, table)):
            if row[key_column] in exported_ids:
                values = (
                    v.replace(microsecond=0) if isinstance(v, datetime.datetime) else v
                    for v in row.values()
                )
                yield role, next(iter(row.values())), [
                    None if value is None else str(value) for value in values
                ], 1
