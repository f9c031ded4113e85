"""Select conversations from reply trees.

Every root-to-leaf path is a candidate conversation. Scores are summed along all paths by pointer jumping: each
self-join doubles the distance covered, so a tree of depth d takes log2(d) passes. The same pointers then expand
each selected leaf to its ancestors. The traversal uses only ids, with a hash in place of each role and text. Roles
and texts are re-read from the input at the end and shuffled once, to co-locate them with their tree's selected paths.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shedflow.operators.joins import lookup_join
from shedflow.operators.ordering import with_exclusive_running_sum
from shedflow.sources.scratch import materialize_to_parquet

# Structs are never null and their null fields compare as equal, which makes them null-safe join keys.
_NODE = "struct(tree_id, message_id) AS node"
_TURN = "struct(coalesce(role, '') AS role, coalesce(text, '') AS text)"
_CONTENT = f"xxhash64({_TURN}) AS content"

# Trees with more rows than this (messages plus path nodes) are assembled across multiple tasks.
_ROWS_PER_TASK = 50_000


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """Return ``best_paths`` output for ``(conv_id, turn, role, text)`` rows, each a reply to the previous row.

    Every row becomes a message. Ties on turn are broken by role and then text, and null turns sort last.
    """
    messages = conversations.selectExpr(
        "conv_id AS tree_id", "struct(conv_id, turn, role) AS place", "role", "text"
    )
    keys = materialize_to_parquet(messages.selectExpr("place", _CONTENT))
    # Include text in the sort only where it is needed as a tiebreaker.
    tied_keys = materialize_to_parquet(
        keys.groupBy("place")
        .agg(F.expr("min(content) < max(content) AS is_tied"))
        .where("is_tied")
    )
    tiebreakers = lookup_join(messages, tied_keys, "place", "left_semi").selectExpr(
        "place", _CONTENT, f"{_TURN}.text"
    )
    sortable = (
        lookup_join(keys, tied_keys, "place", "left_anti")
        .selectExpr("*", "'' AS text")
        .union(tiebreakers)
    )
    sort_key = "struct(place.turn IS NULL AS lacks_turn, place.turn, place.role, text) AS standing"
    keyed = sortable.selectExpr("struct(place.conv_id) AS chat", sort_key, "content")
    numbered = with_exclusive_running_sum(
        keyed, ["chat"], ["standing"], message_id="1"
    ).selectExpr("*", "chat.conv_id AS tree_id")
    nodes = numbered.selectExpr(
        _NODE, "0D AS score", "nullif(message_id, 0) - 1 AS parent_id", "content"
    )
    return _build_paths(materialize_to_parquet(nodes), messages, paths_per_tree=1)


def best_paths(messages: DataFrame, paths_per_tree: int | None = 1) -> DataFrame:
    """Return ``(tree_id, leaf_id, rank, score, turns)`` for the top root-to-leaf paths of each tree.

    ``messages`` has columns ``(tree_id, message_id, parent_id, role, text, score)``. ``paths_per_tree=None`` returns
    all paths. A path's ``score`` is the mean of its message scores; ties go to the longer path, then the smaller leaf
    id. ``turns`` holds the roles and texts from root to leaf in one value, so a conversation must fit in a single task.

    A null score is treated as 0, and a null role or text as empty. A message whose parent is null or missing is a
    root. Messages in or below a cycle are excluded. Messages are deduplicated by id, keeping the highest score, then
    the greatest parent id and content hash. Null ids are treated as regular ids. Empty input returns no rows.
    """
    best_version = F.expr(
        f"max(struct(coalesce(double(score), 0D) AS score, parent_id, {_CONTENT})) AS version"
    )
    nodes = (
        messages.groupBy("tree_id", "message_id")
        .agg(best_version)
        .selectExpr(_NODE, "version.*")
    )
    return _build_paths(materialize_to_parquet(nodes), messages, paths_per_tree)


def _build_paths(
    nodes: DataFrame, texts: DataFrame, paths_per_tree: int | None
) -> DataFrame:
    levels = _build_ancestor_levels(nodes)
    expanded = lookup_join(
        _expand_ancestors(_rank_leaves(levels, paths_per_tree), levels), nodes, "node"
    )
    path_nodes = materialize_to_parquet(
        expanded.selectExpr("struct(node.tree_id) AS tree", "content", "path", "depth")
    )
    turns = texts.selectExpr("struct(tree_id) AS tree", _CONTENT, f"{_TURN} AS turn")
    tree_sizes = (
        path_nodes.select("tree")
        .union(nodes.selectExpr("struct(node.tree_id)"))
        .groupBy("tree")
        .count()
    )
    large_trees = materialize_to_parquet(tree_sizes.where(f"count > {_ROWS_PER_TASK}"))

    def aggregate_turns(path_turns: DataFrame) -> DataFrame:
        grouped = path_turns.groupBy("tree", "path").agg(
            F.expr("sort_array(collect_list(struct(depth, turn))) AS turns")
        )
        return grouped.selectExpr("path.*", "turns.turn AS turns")

    small_tree_rows = lookup_join(
        path_nodes.unionByName(turns, allowMissingColumns=True),
        large_trees,
        "tree",
        "left_anti",
    )
    matching_turn = F.expr("any_value(turn, true) OVER (PARTITION BY tree, content)")
    small_tree_paths = (
        small_tree_rows.repartition("tree")
        .withColumn("turn", matching_turn)
        .where("path IS NOT NULL")
    )
    large_tree_turns = lookup_join(
        turns, large_trees, "tree", "left_semi"
    ).dropDuplicates(["tree", "content"])
    large_tree_paths = lookup_join(
        lookup_join(path_nodes, large_trees, "tree", "left_semi"),
        large_tree_turns,
        ["tree", "content"],
    )
    return aggregate_turns(small_tree_paths).union(aggregate_turns(large_tree_paths))


def _build_ancestor_levels(nodes: DataFrame) -> list[DataFrame]:
    """Map each node, at level ``n``, to its ancestor ``up`` at distance 2^n and the ``depth`` and ``total`` below it.

    A node with no such ancestor has reached its root, so its sums are final and it is omitted from later levels.
    """
    edges = nodes.selectExpr(
        "node",
        "score",
        "IF(parent_id IS NULL, NULL, struct(node.tree_id, parent_id AS message_id)) AS parent",
    )
    base_level = lookup_join(
        edges, nodes.selectExpr("node AS parent", "node AS up"), "parent", "left"
    )
    levels = [
        materialize_to_parquet(
            base_level.selectExpr("node", "up", "1L AS depth", "score AS total")
        )
    ]
    # If no node reaches its root in a pass, only cycles are left.
    while (
        levels[-1]
        .selectExpr("bool_or(up IS NULL) AND bool_or(up IS NOT NULL)")
        .first()[0]
    ):
        node_states = (
            _get_rooted_nodes(levels[:-1]).union(levels[-1])
            if len(levels) > 1
            else levels[-1]
        )
        ancestors = node_states.toDF("up", "next_up", "next_depth", "next_total")
        next_level = lookup_join(
            levels[-1].where("up IS NOT NULL"), ancestors, "up"
        ).selectExpr(
            "node",
            "next_up AS up",
            "depth + next_depth AS depth",
            "total + next_total AS total",
        )
        levels.append(materialize_to_parquet(next_level))
    return levels


def _get_rooted_nodes(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, levels).where("up IS NULL")


def _rank_leaves(levels: list[DataFrame], paths_per_tree: int | None) -> DataFrame:
    parents = levels[0].selectExpr("up AS node").distinct()
    leaves = lookup_join(
        _get_rooted_nodes(levels), parents, "node", "left_anti"
    ).selectExpr(
        "node", "depth", "struct(node.tree_id) AS tree", "total / depth AS score"
    )
    keyed = leaves.selectExpr(
        "*", "struct(-score AS by_score, -depth AS by_depth, node) AS standing"
    )
    ranked = with_exclusive_running_sum(keyed, ["tree"], ["standing"], better="1")
    top_leaves = (
        ranked
        if paths_per_tree is None
        else ranked.where(F.col("better") < paths_per_tree)
    )
    path = "struct(node.tree_id, node.message_id AS leaf_id, better + 1 AS rank, score) AS path"
    return materialize_to_parquet(top_leaves.selectExpr(path, "node", "depth"))


def _expand_ancestors(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Return each path's nodes with their depths. Each distance is a unique sum of powers of two, so none repeats."""
    path_nodes = leaves
    for power, level in reversed(list(enumerate(levels[:-1]))):
        pointers = level.where("up IS NOT NULL").select("node", "up")
        ancestors = lookup_join(
            path_nodes.where(f"depth > {2**power}"), pointers, "node"
        )
        path_nodes = path_nodes.union(
            materialize_to_parquet(
                ancestors.selectExpr(
                    "path", "up AS node", f"depth - {2**power} AS depth"
                )
            )
        )
    return path_nodes
