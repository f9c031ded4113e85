"""Order-dependent array operations that need no shuffle or window function."""

from collections.abc import Callable
from functools import partial

from shedflow.functions.sql import Sql, let, unique_variable


def coalesce_array(items: Sql) -> Sql:
    """Replace a null array with an empty array."""
    return f"coalesce({items}, array())"


def length(items: Sql) -> Sql:
    """Return the number of elements, or 0 for a null array."""
    return f"coalesce(array_size({items}), 0)"


def last_element(items: Sql) -> Sql:
    """Return the last element, or null if there is none."""
    return f"try_element_at({items}, -1)"


def drop_first(items: Sql) -> Sql:
    """Return the array without its first element."""
    return f"filter({items}, (_element, _index) -> _index > 0)"


def split_before(items: Sql, is_block_start: Callable[[Sql], Sql]) -> Sql:
    """Split an array into blocks, each starting at an element that satisfies ``is_block_start``.

    Elements before the first block are dropped.
    """
    return let(
        items, lambda array: _blocks(array, lambda element, _: is_block_start(element))
    )


def group_in_order(items: Sql, key: Callable[[Sql], Sql]) -> Sql:
    """Group elements by a non-null key, ordering groups by first occurrence and preserving order within each.

    Most arrays have no duplicate keys. The rest are grouped by sorting, so the rare very long array stays O(n log n).
    """
    element = unique_variable("element")
    index = unique_variable("index")
    group = unique_variable("group")

    def group_indices(sorted_entries: Sql) -> Sql:
        blocks = _blocks(
            sorted_entries,
            lambda entry, pos: f"NOT ({entry}.key <=> get({sorted_entries}, {pos} - 1).key)",
        )
        return f"sort_array(transform({blocks}, {group} -> {group}.at))"

    def build_groups(array: Sql, keys: Sql) -> Sql:
        indexed_keys = f"transform({keys}, ({element}, {index}) -> struct({element} AS key, {index} AS at))"
        groups = let(f"sort_array({indexed_keys})", group_indices)
        return f"""IF(size({keys}) < 2 OR size(array_distinct({keys})) = size({keys}),
            transform({array}, {element} -> array({element})),
            transform({groups}, {group} -> transform({group}, {index} -> {array}[{index}])))"""

    return let(
        items,
        lambda array: let(
            f"transform({array}, {element} -> {key(element)})",
            partial(build_groups, array),
        ),
    )


def forward_fill(strings: Sql) -> Sql:
    """Replace each null with the previous non-null string, or an empty string if there is none."""
    blocks = split_before(
        f"concat(array(''), {strings})", lambda value: f"{value} IS NOT NULL"
    )
    return drop_first(
        f"flatten(transform({blocks}, _block -> array_repeat(_block[0], size(_block))))"
    )


def merge_by_position(arrays: Sql) -> Sql:
    """Merge string arrays element-wise, keeping the last non-null value at each position."""
    return (
        f"aggregate({arrays}, CAST(array() AS array<string>),"
        " (_below, _above) -> zip_with(_below, _above, (_old, _new) -> coalesce(_new, _old)))"
    )


def _blocks(array: Sql, is_block_start: Callable[[Sql, Sql], Sql]) -> Sql:
    element, index, start, block = (
        unique_variable(hint) for hint in ("element", "index", "start", "block")
    )
    start_markers = f"transform({array}, ({element}, {index}) -> IF({is_block_start(element, index)}, {index}, -1))"
    return let(
        f"filter({start_markers}, {index} -> {index} >= 0)",
        lambda starts: f"""transform({starts}, ({start}, {block}) -> transform(
            sequence({start}, coalesce(get({starts}, {block} + 1), size({array})) - 1),
            {index} -> {array}[{index}]))""",
    )
