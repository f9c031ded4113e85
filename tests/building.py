"""Helpers that build small tables for tests."""

import datetime
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shedflow import schemas

_SPECIMEN_TYPE = pa.struct(
    {
        "specimen_id": pa.string(),
        "genetics": pa.string(),
        "tests": pa.list_(pa.string()),
        "pick_mode": pa.string(),
    }
)
_USER_META_TYPE = pa.struct(
    {"meta_id": pa.int64(), "meta_key": pa.string(), "meta_value": pa.string()}
)
_NESTED_TYPES = {
    "specimens": pa.list_(_SPECIMEN_TYPE),
    "meta": pa.list_(_USER_META_TYPE),
}
_PRIMITIVE_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(offset: float) -> datetime.datetime:
    return datetime.datetime(2025, 1, 1) + datetime.timedelta(days=offset)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's declared schema. Omitted columns are null."""
    columns = {
        column: _NESTED_TYPES.get(column) or _PRIMITIVE_TYPES[dtype]
        for column, dtype in schemas.TABLE_SCHEMAS[name].items()
    }
    return pa.Table.from_pylist(rows, pa.schema(columns))


def write_tables(folder: Path, absent: Sequence[str] = (), **tables: list[dict]) -> str:
    """Write an unversioned store. Tables default to empty, and those listed in ``absent`` are not written."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in schemas.TABLE_SCHEMAS.keys() - absent:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def post(
    post_id: int,
    post_type: str = "shop_order",
    at: datetime.datetime | None = day(0),
    **values,
) -> dict:
    type_defaults = {"string": "", "bigint": 0, "int": 0, "timestamp_ntz": at}
    defaults = {column: type_defaults[dtype] for column, dtype in schemas.POSTS.items()}
    return (
        defaults
        | {"id": post_id, "post_type": post_type, "post_status": "wc-completed"}
        | values
    )


def item(
    item_id: int, order_id: int, item_type: str = "line_item", name: str = "Panel"
) -> dict:
    return {
        "order_item_id": item_id,
        "order_item_name": name,
        "order_item_type": item_type,
        "order_id": order_id,
    }


def meta(*rows: tuple, entity: str | None = None) -> list[dict]:
    """Build rows for any of the three meta tables from ``(owner_id, key, value)`` tuples, with ascending ids."""
    return [
        dict.fromkeys(("post_id", "order_item_id", "owner_id"), owner_id)
        | {"meta_id": meta_id, "entity": entity, "meta_key": key, "meta_value": value}
        for meta_id, (owner_id, key, value) in enumerate(rows, 1)
    ]


def make_request(
    request_id: int, request_type: str, at: datetime.datetime = day(0), **values
) -> dict:
    return {
        "request_id": request_id,
        "request_type": request_type,
        "requested_at": at,
    } | values


def make_upload(
    upload_id: int,
    upload_type: str,
    text: str | None,
    at: datetime.datetime = day(0),
    **values,
) -> dict:
    row = {
        "upload_id": upload_id,
        "upload_type": upload_type,
        "uploaded_at": at,
        "file_text": text,
    }
    return row | {"file_name": f"{upload_id}.csv"} | values


def serialize(value) -> str:
    """Serialize a value in PHP's format. A tuple of pairs represents an array that may have duplicate keys."""
    if value is None:
        return "N;"
    if isinstance(value, bool):
        return f"b:{int(value)};"
    if isinstance(value, int | float):
        return f"{'i' if isinstance(value, int) else 'd'}:{value};"
    if isinstance(value, str):
        return f's:{len(value.encode())}:"{value}";'
    pairs = (
        value.items()
        if isinstance(value, dict)
        else value if isinstance(value, tuple) else enumerate(value)
    )
    return f"a:{len(value)}:{{{''.join(serialize(key) + serialize(entry) for key, entry in pairs)}}}"


def panel(*specimens: tuple[str, list[str]]) -> str:
    return serialize(
        [
            {"id": name, "genetics": "", "tests": tests, "price": 30.5}
            for name, tests in specimens
        ]
    )


def calculator(*fields: tuple[str, str], product_id: int = 1020) -> str:
    calc_data = [{"label": label, "value": value} for label, value in fields]
    return serialize({"product_id": product_id, "calc_data": calc_data})


def insert_statement(
    table: str, rows: list[dict], columns: list[str] | None = None
) -> str:
    """Format rows as a SQL dump INSERT statement, with a column list if ``columns`` is given."""

    def to_sql_literal(value, dtype: str) -> str:
        if value is None:
            return "'0000-00-00 00:00:00'" if dtype == "timestamp_ntz" else "NULL"
        if isinstance(value, int):
            return str(value)
        return (
            "'"
            + str(value)
            .replace("\\", "\\\\")
            .replace("'", "''")
            .replace("\n", "\\n")
            .replace('"', '\\"')
            + "'"
        )

    schema = schemas.TABLE_SCHEMAS[table]
    column_list = (
        f"({', '.join(f'`{column.upper()}`' for column in columns)}) "
        if columns
        else ""
    )
    tuples = (
        f"({', '.join(to_sql_literal(row[column], schema[column]) for column in columns or schema)})"
        for row in rows
    )
    return (
        f"INSERT INTO `old_{table}` {column_list}VALUES\n" + ",\n".join(tuples) + ";\n"
        if rows
        else "-- no rows\n"
    )
