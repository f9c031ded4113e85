"""Arrow UDFs that patch values in serialized payloads while preserving all other bytes.

The decoder provides the byte offsets of every value in a batch. All patch paths are resolved against its parse tree
together, one level at a time, and each patch becomes a *splice*: a byte range and its replacement. The batch is then
split at those ranges and reassembled in one vectorized step, with no row-by-row processing.
"""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from shedflow.functions.decoding import ABSENT, Tree

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A path step is a 0-based position, the bitwise complement of an index into _FIELD_NAMES, or _PATH_END.
_FIELD_NAMES = ("id", "genetics", "tests", "value", "calc_data", "order_id")
_PATH_END = ~len(_FIELD_NAMES)


class _Splices(NamedTuple):
    """Byte-range replacements: ``text`` replaces ``[start, end)`` in the payload copy indexed by ``copy``."""

    copy: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: pa.Array


def patch_payload(column: str, versions: str) -> Column:
    """Return one patched copy of a well-formed payload per element of ``versions``, an array of patch arrays.

    Each patch is a ``struct<pos, field, at, text>``, and patches must be sorted ascending. Field ``value`` targets a
    calculator field, while ``id``, ``genetics`` and ``tests`` target a panel specimen; ``at`` is the index within
    ``tests``. A missing key, or an index one past the end, appends a new entry.
    """

    def patch(payloads: pa.Array, version_lists: pa.Array) -> pa.Array:
        patch_lists = version_lists.flatten()
        pos, field, test_idx, text = patch_lists.flatten().flatten()
        pos = pos.to_numpy()
        test_idx = test_idx.to_numpy()
        field_step = ~pc.index_in(field, pa.array(_FIELD_NAMES)).to_numpy()
        calculator_paths = np.broadcast_arrays(
            _encode_path_step("calc_data"), pos, field_step
        )
        panel_paths = [
            pos,
            field_step,
            np.where(field_step == _encode_path_step("tests"), test_idx, _PATH_END),
        ]
        paths = np.where(
            field_step == _encode_path_step("value"), calculator_paths, panel_paths
        )
        values = _joined("s:", pc.binary_length(text), ':"', text, '";')
        patched = _apply_patches(
            payloads,
            version_lists.value_parent_indices(),
            patch_lists.value_parent_indices(),
            paths,
            values,
        )
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(version_lists.value_lengths())), patched
        )

    return arrow_udf(patch, "array<string>")(column, versions)


def set_order_id(column: str, order_id: str) -> Column:
    """Set ``order_id`` to the given integer in a well-formed calculator. If the key repeats, update the last one."""

    def patch(payloads: pa.Array, order_ids: pa.Array) -> pa.Array:
        row_idx = np.arange(len(payloads))
        return _apply_patches(
            payloads,
            row_idx,
            row_idx,
            np.full((1, len(row_idx)), _encode_path_step("order_id")),
            _joined("i:", order_ids, ";"),
        )

    return arrow_udf(patch, "string")(column, order_id)


def _encode_path_step(name: str) -> int:
    return ~_FIELD_NAMES.index(name)


def _apply_patches(
    payloads: pa.Array,
    source_idx: Sequence,
    copy_idx: Sequence,
    paths: np.ndarray,
    values: pa.Array,
) -> pa.Array:
    """Copy the payloads at ``source_idx`` and patch the copies at ``copy_idx``. ``paths`` has one row per level."""
    source = payloads.take(source_idx).cast(pa.large_string())
    copy_idx = np.asarray(copy_idx)
    if len(values):
        tree = Tree(payloads)
        source = _apply_splices(
            source,
            _build_splices(
                tree,
                tree.roots[np.asarray(source_idx)[copy_idx]],
                copy_idx,
                paths,
                values,
            ),
        )
    return source.cast(payloads.type)


def _build_splices(
    tree: Tree,
    nodes: np.ndarray,
    copy_idx: np.ndarray,
    paths: np.ndarray,
    values: pa.Array,
) -> list[_Splices]:
    """Build splices by traversing sorted paths from their roots, serializing any missing part of a path.

    Patches under the same node are contiguous. If that node is not yet an array, the first patch opens one in its
    place and the last closes it. An array that gains entries also gets a splice that updates its count.
    """
    spans, splices = tree.spans(), []
    start, end = spans.start[nodes], spans.end[nodes]
    is_first = np.diff(copy_idx, prepend=-1) != 0
    prefixes = pa.repeat("", len(nodes))
    close_counts = np.zeros(len(nodes), dtype=int)
    for step in paths:
        has_step = step != _PATH_END
        is_array = spans.entries[nodes] > 0
        children = _find_children(tree, nodes, step)
        is_child_start = is_first | (np.diff(step, prepend=_PATH_END) != 0)
        is_new = has_step & is_child_start & (children == ABSENT)
        group = np.cumsum(is_first) - 1
        added_counts = np.bincount(group, is_new).astype(int)[group]
        header = _joined("a:", tree.size(nodes) + added_counts, ":{")

        needs_resize = is_first & is_array & (added_counts > 0)
        splices.append(
            _Splices(
                copy_idx[needs_resize],
                start[needs_resize],
                spans.entries[nodes[needs_resize]],
                header.filter(needs_resize),
            )
        )

        is_append = is_new & (step >= 0)
        prior_appends = np.cumsum(is_append) - is_append
        index = (
            tree.free_index(np.where(is_append, nodes, ABSENT))
            + prior_appends
            - prior_appends[is_first][group]
        )
        name = pa.array(_FIELD_NAMES).take(np.clip(~step, 0, len(_FIELD_NAMES) - 1))
        key = pc.if_else(
            step >= 0,
            _joined("i:", index, ";"),
            _joined("s:", pc.binary_length(name), ':"', name, '";'),
        )
        needs_array = has_step & ~is_array
        prefixes = _joined(
            prefixes,
            pc.if_else(needs_array & is_first, header, ""),
            pc.if_else(is_new, key, ""),
        )
        close_counts += needs_array & np.roll(is_first, -1)

        conditions = [children != ABSENT, has_step & is_array]
        start = np.select(conditions, [spans.start[children], end - 1], start)
        end = np.select(conditions, [spans.end[children], end - 1], end)
        nodes, is_first = children, is_child_start
    return [
        *splices,
        _Splices(
            copy_idx,
            start,
            end,
            _joined(prefixes, values, pc.binary_repeat("}", close_counts)),
        ),
    ]


def _find_children(tree: Tree, nodes: np.ndarray, step: np.ndarray) -> np.ndarray:
    children = tree.at(nodes, step)
    is_field_step = (step < 0) & (step != _PATH_END)
    parents, inverse = np.unique(nodes[is_field_step], return_inverse=True)
    children[is_field_step] = tree.named(parents, *_FIELD_NAMES)[
        ~step[is_field_step], inverse
    ]
    return children


def _apply_splices(source: pa.LargeStringArray, splices: list[_Splices]) -> pa.Array:
    """Apply splices to ``source``. Replacements for the same byte range are concatenated in input order."""
    copy_idx, starts, ends, replacements = zip(*splices)
    copy_idx = np.concatenate(copy_idx)
    replacements = pa.concat_arrays(replacements).cast(source.type)
    offsets = np.frombuffer(source.buffers()[1], np.int64, len(source) + 1)
    spans = offsets[copy_idx, None] + np.column_stack(
        [np.concatenate(starts), np.concatenate(ends)]
    )
    order = np.argsort(spans[:, 0], kind="stable")
    boundaries = np.maximum.accumulate(
        np.concatenate([offsets[:1], spans[order].ravel(), offsets[-1:]])
    )

    # Keep the even-indexed segments and replace the odd-indexed ones.
    segment_idx = np.arange(len(boundaries) - 1)
    segment_idx[1::2] = len(segment_idx) + order
    segments = pa.concat_arrays(
        [_split_at_offsets(source, boundaries), replacements]
    ).take(segment_idx)
    length_deltas = np.bincount(
        copy_idx[order],
        pc.binary_length(replacements).to_numpy()[order] - np.diff(boundaries)[1::2],
        len(source),
    )
    return _split_at_offsets(
        segments, offsets + np.append(0, np.cumsum(length_deltas, dtype=np.int64))
    )


def _split_at_offsets(
    strings: pa.LargeStringArray, offsets: np.ndarray
) -> pa.LargeStringArray:
    """Return a zero-copy view of the string data buffer, split at ``offsets``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), strings.buffers()[2]
    )


def _joined(*parts: str | np.ndarray | pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(
        *(pc.cast(part, pa.string()) for part in parts), ""
    )
