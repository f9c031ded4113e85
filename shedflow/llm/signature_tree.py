"""Set similarity join of two tiles of token sets within a single task, using signature trees.

A leaf stores one set's token bitmap and size. An internal node stores the OR of its children's bitmaps and
the range of their sizes, which give an upper bound on the overlap of any two sets under a pair of nodes. Both
trees are traversed together, and a node pair is pruned as soon as that bound is too small. Every shared token
has a dedicated bit, so for two leaves the bound is the exact overlap.
"""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

_FANOUT = 4
_WORDS_PER_BATCH = 1 << 20


class Nodes(NamedTuple):
    """One level of a signature tree. The children of node ``i`` start at index ``i * _FANOUT`` on the level below."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "Nodes":
        child_offsets = np.arange(0, len(self.bitmaps), _FANOUT)
        return Nodes(
            np.bitwise_or.reduceat(self.bitmaps, child_offsets),
            np.minimum.reduceat(self.smallest, child_offsets),
            np.maximum.reduceat(self.largest, child_offsets),
        )


def find_similar_sets(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all ``(i, j, overlap)`` meeting the Jaccard threshold, for ``i`` in ``left`` and ``j != i`` in ``right``.

    Each set must be sorted and non-empty. ``left`` and ``right`` are non-empty arrays of indices into ``sets``.
    """
    sizes = np.array([len(tokens) for tokens in sets])
    bitmaps = _build_bitmaps(sets, sizes)
    # Similar sets tend to share their minimum token, so this order keeps bitmaps sparse and size ranges narrow.
    min_tokens = np.array([tokens[0] for tokens in sets])
    left, right = (
        side[np.lexsort((sizes[side], min_tokens[side]))] for side in (left, right)
    )
    levels = [
        tuple(Nodes(bitmaps[side], sizes[side], sizes[side]) for side in (left, right))
    ]
    while max(len(nodes.bitmaps) for nodes in levels[-1]) > _FANOUT:
        levels.append(tuple(nodes.parents() for nodes in levels[-1]))

    left_offsets, right_offsets = np.divmod(np.arange(_FANOUT**2), _FANOUT)
    i = j = np.zeros(1, dtype=np.intp)
    for left_nodes, right_nodes in reversed(levels):
        i = (i[:, None] * _FANOUT + left_offsets).ravel()
        j = (j[:, None] * _FANOUT + right_offsets).ravel()
        in_bounds = (i < len(left_nodes.bitmaps)) & (j < len(right_nodes.bitmaps))
        i, j, overlaps = _filter_candidate_pairs(
            left_nodes, i[in_bounds], right_nodes, j[in_bounds], threshold
        )
    is_distinct = left[i] != right[j]
    return left[i][is_distinct], right[j][is_distinct], overlaps[is_distinct]


def _build_bitmaps(sets: Sequence[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    _, token_indices, token_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    shared_mask = is_shared[token_indices]
    set_indices = np.repeat(np.arange(len(sets)), sizes)[shared_mask]
    word_indices, bit_offsets = np.divmod(
        (np.cumsum(is_shared) - 1)[token_indices[shared_mask]], 64
    )
    bitmaps = np.zeros((len(sets), is_shared.sum() // 64 + 1), dtype=np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (set_indices, word_indices),
        np.uint64(1) << bit_offsets.astype(np.uint64),
    )
    return bitmaps


def _filter_candidate_pairs(
    left: Nodes, i: np.ndarray, right: Nodes, j: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the node pairs whose descendant sets could meet the threshold, with an upper bound on their overlap."""
    overlaps = np.minimum(left.largest[i], right.largest[j])
    batch_size = max(_WORDS_PER_BATCH // left.bitmaps.shape[1], 1)
    for start in range(0, len(i), batch_size):
        batch = slice(start, start + batch_size)
        common_bits = np.bitwise_count(
            left.bitmaps[i[batch]] & right.bitmaps[j[batch]]
        ).sum(axis=1, dtype=np.int64)
        overlaps[batch] = np.minimum(overlaps[batch], common_bits)
    union_sizes = (
        np.maximum(left.smallest[i], overlaps)
        + np.maximum(right.smallest[j], overlaps)
        - overlaps
    )
    meets_threshold = (
        overlaps * threshold.denominator >= union_sizes * threshold.numerator
    )
    return i[meets_threshold], j[meets_threshold], overlaps[meets_threshold]
