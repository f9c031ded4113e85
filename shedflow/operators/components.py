"""Find the connected components of a graph.

In each iteration, every task first contracts the components among the edges in its own partition. Leaf nodes
are then excluded, since they inherit their parent's component. The remaining edges go through one large-star and
one small-star step (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) before the
next iteration. These steps shorten paths geometrically and never increase the edge count.
"""

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shedflow.operators.joins import lookup_join
from shedflow.sources.scratch import materialize_to_parquet

# Pickle the contraction step by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of Arrow batches a task holds in memory at once (about four million edges).
_BATCHES_PER_CHUNK = 400


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given bigint edges ``(node, parent)``, return each node with its component's minimum node id as ``parent``.

    The minimum node of each component has no row of its own.
    """
    rebalanced = edges.select("node", "parent").hint("rebalance", "node")
    edges = materialize_to_parquet(
        rebalanced.mapInArrow(_contract_local_edges, "node bigint, parent bigint")
    )
    inner_nodes = materialize_to_parquet(_inner_nodes(edges))
    if inner_nodes.isEmpty():
        return edges
    inner_edges = materialize_to_parquet(
        lookup_join(edges, inner_nodes, "node", "left_semi")
    )
    resolved = find_connected_components(
        _small_star(materialize_to_parquet(_large_star(inner_edges)))
    )
    return materialize_to_parquet(
        resolved.union(
            _reparent_nodes(
                lookup_join(edges, inner_nodes, "node", "left_anti"), resolved
            )
        )
    )


def reduce_to_stars(
    nodes: np.ndarray, parents: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's local edges to one edge from each non-root node to the minimum node of its component."""
    ids, indices = np.unique(np.concatenate([nodes, parents]), return_inverse=True)
    left, right = np.split(indices, 2)
    root = np.arange(len(ids))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    has_parent = ids[root] != ids
    return ids[has_parent], ids[root][has_parent]


def _inner_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that have a parent and a degree greater than one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(has_parent) AND count(*) > 1 AS is_inner"))
        .where("is_inner")
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(expr("min(parent) AS lowest"))


def _reparent_nodes(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each node's parent with its grandparent from ``parents``, if there is one."""
    joined = lookup_join(edges, parents.toDF("parent", "grandparent"), "parent", "left")
    return joined.selectExpr("node", "coalesce(grandparent, parent) AS parent")


def _large_star(edges: DataFrame) -> DataFrame:
    return _reparent_nodes(edges, _min_parents(edges)).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    joined = lookup_join(edges, _min_parents(edges), "node")
    return joined.selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in itertools.batched(batches, _BATCHES_PER_CHUNK):
        endpoints = (
            np.concatenate([batch[column].to_numpy() for batch in chunk])
            for column in ("node", "parent")
        )
        yield pa.record_batch(
            list(reduce_to_stars(*endpoints)), names=["node", "parent"]
        )
