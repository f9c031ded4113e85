"""Vectorized Arrow UDFs that decode PHP-serialized meta values.

Strings in this format are prefixed with their byte length and not escaped, so no built-in function can parse
them. These UDFs only recover the nested structure, with string leaves; type casting and all business
rules are Spark expressions. A value that is not exactly one well-formed array decodes to null.
"""

import sys
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tokens are semicolon-delimited: an optional array header, any closing braces, then one scalar.
_TOKEN = (
    r'(?s)^(?P<head>a:0*(?P<count>\d{1,10}):\{)?(?P<closers>\}*)(?:s:0*(?P<length>\d{1,10}):"(?P<text>.*)'
    r"|i:(?P<integer>[-+]?\d+)|d:(?P<float>[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?|-?INF|NAN)|(?P<null>N)|b:[01])$"
)
ABSENT = -1


def decode_panel(column: str) -> Column:
    """Decode a panel payload into an array of specimens."""

    def convert(tree: Tree) -> pa.Array:
        def build_specimens(nodes: np.ndarray) -> pa.Array:
            specimen_id, genetics, tests, price = tree.named(
                nodes, "id", "genetics", "tests", "price"
            )
            return _to_struct_array(
                id=tree.text(specimen_id),
                genetics=tree.text(genetics),
                tests=tree.listed(tests, tree.text),
                price=tree.text(price),
            )

        return tree.listed(tree.roots, build_specimens)

    return _decode(
        column,
        convert,
        "array<struct<id: string, genetics: string, tests: array<string>, price: string>>",
    )


def decode_calculator(column: str) -> Column:
    """Decode a calculator payload. ``product_id`` and ``fields`` are null if missing or null in the payload."""

    def convert(tree: Tree) -> pa.Array:
        def build_fields(nodes: np.ndarray) -> pa.Array:
            label, value = tree.named(nodes, "label", "value")
            return _to_struct_array(label=tree.text(label), value=tree.text(value))

        keys = ("product_id", "calc_data", "item_name", "order_id", "ccb_total")
        product_id, calc_data, item_name, order_id, total = tree.named(
            tree.roots, *keys
        )
        return _to_struct_array(
            product_id=tree.where_set(product_id, tree.text(product_id)),
            fields=tree.where_set(calc_data, tree.listed(calc_data, build_fields)),
            item_name=tree.text(item_name),
            order_id=tree.text(order_id),
            total=tree.text(total),
        )

    schema = """struct<product_id: string, fields: array<struct<label: string, value: string>>,
                       item_name: string, order_id: string, total: string>"""
    return _decode(column, convert, schema)


def decode_order_id(column: str) -> Column:
    """Extract only the ``order_id`` from a calculator payload, as a string."""
    return _decode(
        column, lambda tree: tree.text(*tree.named(tree.roots, "order_id")), "string"
    )


def decode_entries(column: str) -> Column:
    """Decode the top-level key-value pairs of any serialized array, in stored order."""

    def convert(tree: Tree) -> pa.Array:
        return tree.listed(
            tree.roots,
            lambda values: _to_struct_array(
                key=tree.text(values - 1), value=tree.text(values)
            ),
        )

    return _decode(column, convert, "array<struct<key: string, value: string>>")


def _decode(column: str, convert: Callable[["Tree"], pa.Array], schema: str) -> Column:
    def decode(values: pa.Array) -> pa.Array:
        tree = Tree(values)
        return tree.where_set(tree.roots, convert(tree))

    # Mark the UDF nondeterministic so Catalyst doesn't duplicate the call into every filter on its result.
    return arrow_udf(decode, schema).asNondeterministic()(column)


class _Tokens(NamedTuple):
    """The tokens of a batch, as parallel arrays. ``text`` indexes ``texts``, whose last entry is empty.

    ``end`` is a byte offset into the whole batch, and ``head`` is the byte length of the array header.
    """

    row: np.ndarray
    end: np.ndarray
    head: np.ndarray
    sound: np.ndarray
    opens: np.ndarray
    count: np.ndarray
    closes: np.ndarray
    text: np.ndarray
    is_null: np.ndarray
    is_integer: np.ndarray
    fit_for_key: np.ndarray
    texts: pa.Array


class Spans(NamedTuple):
    """Row-relative byte offsets of each node. ``entries`` is where an array's entries start, or 0 for scalars."""

    start: np.ndarray
    entries: np.ndarray
    end: np.ndarray


def _tokenize(values: pa.Array) -> _Tokens:
    # Append a null sentinel so the trailing closing braces parse as a regular token.
    split_rows = pc.split_pattern(
        _concat(values.cast(pa.binary()).fill_null(b""), b"N"), b";"
    )
    row = pc.list_parent_indices(split_rows).to_numpy()
    fragments = split_rows.flatten()

    # Keys, labels and test names repeat in every payload, so run the regex on distinct fragments only.
    encoded = fragments.dictionary_encode()
    codes = encoded.indices.to_numpy()
    matches = pc.extract_regex(encoded.dictionary, _TOKEN)
    head, count, closers, length, text, integer, real, null = (
        group.fill_null(b"") for group in matches.flatten()
    )
    is_string = _byte_lengths(length) > 0
    ends_with_quote = _to_bool_array(pc.ends_with(encoded.dictionary, b'"'))
    missing_bytes = np.where(
        is_string, _parse_integers(length) + 1 - _byte_lengths(text), 0
    )
    is_valid = (
        _to_bool_array(matches.is_valid())
        & (missing_bytes == 0)
        & (ends_with_quote | ~is_string)
    )[codes]

    # Strings containing semicolons were split too. Rejoin their fragments up to the declared length.
    ends = np.cumsum(_byte_lengths(fragments) + 1)
    keep_mask = np.ones(len(codes), bool)
    text_idx = codes.copy()
    rejoined = []
    for first in np.flatnonzero((missing_bytes > 0)[codes]):
        end = ends[first] + missing_bytes[codes[first]]
        last = min(np.searchsorted(ends, end), len(ends) - 1)
        if (
            keep_mask[first]
            and ends[last] == end
            and row[last] == row[first]
            and ends_with_quote[codes[last]]
        ):
            keep_mask[first + 1 : last + 1] = False
            is_valid[first], text_idx[first] = True, len(matches) + len(rejoined)
            rejoined.append(
                b";".join(
                    [
                        text[codes[first]].as_py(),
                        *fragments[first + 1 : last + 1].to_pylist(),
                    ]
                )[:-1]
            )

    codes = codes[keep_mask]
    texts = [
        _concat(pc.binary_slice(text, 0, -1), integer, real),
        pa.array([*rejoined, b""]),
    ]
    return _Tokens(
        row=row[keep_mask],
        end=ends[np.roll(keep_mask, -1)],
        head=_byte_lengths(head)[codes],
        sound=is_valid[keep_mask],
        opens=(_byte_lengths(count) > 0)[codes],
        count=_parse_integers(count)[codes],
        closes=_byte_lengths(closers)[codes],
        text=text_idx[keep_mask],
        is_null=(_byte_lengths(null) > 0)[codes],
        is_integer=(_byte_lengths(integer) > 0)[codes],
        fit_for_key=(is_string | (_byte_lengths(integer) > 0))[codes],
        texts=pa.concat_arrays(texts).view(pa.string()),
    )


class Tree:
    """Parse tree for a batch, with array and scalar *nodes* numbered in breadth-first order.

    This keeps each array's keys and values contiguous, so a whole column of nodes can be read with
    a few index operations. ``roots`` holds each row's top-level array, or ``ABSENT`` if the row is malformed.
    """

    def __init__(self, values: pa.Array):
        tokens, num_rows = _tokenize(values), len(values)
        depth_delta = tokens.opens - tokens.closes
        row_starts = np.searchsorted(tokens.row, np.arange(num_rows))
        is_last = np.diff(tokens.row, append=num_rows) > 0
        depth = np.cumsum(depth_delta)
        depth -= (depth - depth_delta)[row_starts][tokens.row]
        # A row's first token must open an array that stays open until its last token closes it.
        is_valid = tokens.opens[row_starts]
        is_valid[
            tokens.row[
                ~(
                    tokens.sound
                    & np.where(is_last, (depth == 0) & tokens.is_null, depth > 0)
                )
            ]
        ] = False
        roots = np.cumsum(is_valid) - 1

        # Token t uses slot 2t for the array it opens, if any, and slot 2t + 1 for its scalar.
        slots = np.flatnonzero(
            np.column_stack([tokens.opens, ~is_last]) & is_valid[tokens.row, None]
        )
        level_stride = 2 * len(depth_delta)
        sort_keys = np.sort(
            np.column_stack([depth - depth_delta, depth]).ravel()[slots] * level_stride
            + slots
        )
        token_idx = sort_keys % level_stride // 2
        is_scalar = sort_keys % 2 == 1
        arrays = np.flatnonzero(~is_scalar)
        first_children = np.searchsorted(sort_keys, sort_keys[arrays] + level_stride)
        child_counts = np.diff(first_children, append=len(sort_keys))

        # Each per-node array has a trailing sentinel entry for ABSENT.
        self._first_key, self._size = np.zeros((2, len(sort_keys) + 1), int)
        self._first_key[arrays], self._size[arrays] = first_children, child_counts // 2
        self._text = np.append(
            np.where(is_scalar, tokens.text[token_idx], -1), -1
        ) % len(tokens.texts)
        self._is_set = np.append(~(is_scalar & tokens.is_null[token_idx]), False)
        self._texts = tokens.texts
        self._placing = tokens, row_starts, depth, is_valid.copy(), token_idx, arrays

        # Every array must match its declared entry count and have only integer or string keys.
        keys = self._values(arrays)[1] - 1
        count_mismatches = arrays[child_counts != 2 * tokens.count[token_idx[arrays]]]
        invalid_keys = keys[~(is_scalar[keys] & tokens.fit_for_key[token_idx[keys]])]
        is_valid[tokens.row[token_idx[np.append(count_mismatches, invalid_keys)]]] = (
            False
        )
        self.roots = np.where(is_valid, roots, ABSENT)

    def text(self, nodes: np.ndarray) -> pa.Array:
        """Return the raw text of string and numeric nodes, and an empty string for all others."""
        return self._texts.take(self._text[nodes])

    def listed(
        self, nodes: np.ndarray, convert: Callable[[np.ndarray], pa.Array]
    ) -> pa.Array:
        """Convert each node's values to a list in stored order, ignoring keys. Non-array nodes yield empty lists."""
        offsets, values = self._values(nodes)
        return pa.ListArray.from_arrays(offsets, convert(values))

    def named(self, nodes: np.ndarray, *keys: str) -> np.ndarray:
        """Look up each key in each node, returning the last matching value node or ``ABSENT``."""
        offsets, values = self._values(nodes)
        parent_idx = np.repeat(np.arange(len(nodes)), np.diff(offsets))
        key_idx = (
            pc.index_in(self._texts, pa.array(keys))
            .fill_null(len(keys))
            .to_numpy()[self._text[values - 1]]
        )
        matches = np.full((len(keys) + 1, len(nodes)), ABSENT)
        np.maximum.at(matches.ravel(), key_idx * len(nodes) + parent_idx, values)
        return matches[:-1]

    def size(self, nodes: np.ndarray) -> np.ndarray:
        """Return the number of values in each node."""
        return self._size[nodes]

    def at(self, nodes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each node's value at the given position in stored order, or ``ABSENT`` if out of bounds."""
        in_bounds = (0 <= positions) & (positions < self._size[nodes])
        return np.where(in_bounds, self._first_key[nodes] + 2 * positions + 1, ABSENT)

    def free_index(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's next append index: its highest integer key plus one, or 0 if it has none."""
        tokens, *_, token_idx, _ = self._placing
        unique_nodes, inverse = np.unique(nodes, return_inverse=True)
        offsets, values = self._values(unique_nodes)
        digits = pc.extract_regex(self.text(values - 1), r"^\+?(?P<key>-?\d{1,18})$")
        is_integer_key = tokens.is_integer[token_idx[values - 1]] & _to_bool_array(
            digits.is_valid()
        )
        parent_idx = np.repeat(np.arange(len(unique_nodes)), np.diff(offsets))[
            is_integer_key
        ]
        candidates = (
            digits.field("key").filter(is_integer_key).cast(pa.int64()).to_numpy() + 1
        )
        next_index = np.zeros(len(unique_nodes), dtype=np.int64)
        next_index[parent_idx] = candidates
        np.maximum.at(next_index, parent_idx, candidates)
        return next_index[inverse]

    def spans(self) -> Spans:
        """Return the byte offsets of every node, with a trailing sentinel entry for ``ABSENT``."""
        tokens, row_starts, depth, is_balanced, token_idx, arrays = self._placing
        starts = np.append(0, tokens.end[:-1])
        start, end = (
            offsets - starts[row_starts][tokens.row] for offsets in (starts, tokens.end)
        )
        spans = Spans(*np.zeros((3, len(token_idx) + 1), dtype=int))
        spans.start[:-1], spans.end[:-1] = (start + tokens.head + tokens.closes)[
            token_idx
        ], end[token_idx]
        spans.start[arrays], spans.entries[arrays] = (
            start[token_idx[arrays]],
            (start + tokens.head)[token_idx[arrays]],
        )

        # Within each level, the n-th closing brace matches the n-th array.
        closing_tokens = np.repeat(
            np.arange(len(depth)), tokens.closes * is_balanced[tokens.row]
        )
        brace_idx = np.arange(len(closing_tokens)) - np.searchsorted(
            closing_tokens, closing_tokens
        )
        level_order = np.argsort(
            (depth + tokens.closes)[closing_tokens] - brace_idx, kind="stable"
        )
        spans.end[arrays] = ((start + tokens.head)[closing_tokens] + brace_idx + 1)[
            level_order
        ]
        return spans

    def where_set(self, nodes: np.ndarray, decoded: pa.Array) -> pa.Array:
        """Return ``decoded`` with nulls wherever the corresponding node is absent or null."""
        return decoded.take(pa.array(np.arange(len(nodes)), mask=~self._is_set[nodes]))

    def _values(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the list offsets and flattened value nodes of ``nodes``. Each value's key is the preceding node."""
        sizes = self._size[nodes]
        offsets = np.append(0, np.cumsum(sizes))
        index = np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)
        return offsets, np.repeat(self._first_key[nodes], sizes) + 2 * index + 1


def _to_struct_array(**columns: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _concat(*parts: pa.Array | bytes) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")


def _to_bool_array(booleans: pa.Array) -> np.ndarray:
    return booleans.to_numpy(zero_copy_only=False)


def _byte_lengths(strings: pa.Array) -> np.ndarray:
    return pc.binary_length(strings).to_numpy().astype(int)


def _parse_integers(digits: pa.Array) -> np.ndarray:
    return _concat(b"0", digits).cast(pa.int64()).to_numpy()
