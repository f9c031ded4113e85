"""SQL expressions that encode values in PHP's serialization format, which the shop uses for nested data."""

from collections.abc import Callable

from shedflow.functions.sql import Sql, literal, unique_variable
from shedflow.functions.text import to_money, remove


def text(value: Sql) -> Sql:
    """Serialize a string, with its length measured in bytes."""
    return f"""concat('s:', octet_length({value}), ':"', {value}, '";')"""


def serialize_int(value: Sql) -> Sql:
    """Serialize an integer value or array key."""
    return f"concat('i:', {value}, ';')"


def price(value: Sql) -> Sql:
    """Serialize a monetary amount as a float without trailing zeros, such as ``d:44.5;``."""
    return f"concat('d:', {remove(f'CAST({to_money(value)} AS string)', r'(?:\.00|0)\z')}, ';')"


def record(**fields: Sql) -> Sql:
    """Serialize named fields as an associative array. The values must already be serialized."""
    entries = ", ".join(
        f"{text(literal(name))}, {value}" for name, value in fields.items()
    )
    return f"concat('a:{len(fields)}:{{', {entries}, '}}')"


def serialize_array(
    items: Sql, value: Callable[[Sql], Sql], key: Callable[[Sql], Sql] | None = None
) -> Sql:
    """Serialize an array, keyed by element index unless ``key`` supplies another integer."""
    item = unique_variable("item")
    index = unique_variable("index")
    entry = f"concat({serialize_int(key(item) if key else index)}, {value(item)})"
    entries = f"array_join(transform({items}, ({item}, {index}) -> {entry}), '')"
    return f"concat('a:', size({items}), ':{{', {entries}, '}}')"
