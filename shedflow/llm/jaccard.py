"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Signature trees find all similar pairs; this module partitions the comparisons across tasks. OR-ed bitmaps of
unrelated texts quickly saturate and stop pruning, so each tree indexes a bounded *tile* of related sets:

1. Deduplication: documents with identical shingle sets are collapsed into one *set*.
2. Pruning: a set is dropped if more of its shingles are unique to it than the threshold allows.
3. Prefix filtering: two similar sets must share one of their rarest shingles (Chaudhuri et al., "A Primitive
   Operator for Similarity Joins in Data Cleaning", 2006). The sets that contain such a shingle form a *block*.
4. Partitioning: each set is assigned to one tile, with other sets from its largest block, and probes the tiles
   of the sets it shares a block with.
5. Size filtering: blocks and tiles form the upper levels of the trees. Two sets share no shingle rarer than those
   of their first common block, which bounds each set's *reach*: the size of the largest set it can still match.
   Each node stores its minimum set size and maximum reach, and a set skips the nodes whose bounds rule it out.
   Texts that share only a long passage are therefore never compared.

None of these steps introduces false negatives. Shingles are compared by 64-bit hashes, and sets by 128-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shedflow.functions.sql import Sql
from shedflow.llm.decisions import broadcast_if_small, resample_rows
from shedflow.llm.signature_tree import find_similar_sets
from shedflow.llm.texts import encode_utf8
from shedflow.operators.components import reduce_to_stars, find_connected_components
from shedflow.operators.joins import lookup_join
from shedflow.sources.scratch import materialize_to_parquet

# Distinguishes rows even if their ids are null or duplicated. Keys sort by id, with nulls last.
_ROW_KEY = "struct(doc_id IS NULL AS lacks_id, doc_id, xxhash64(text) AS text_hash)"
_SET_KEY = ["set_hash", "set_check"]

_NODE_BOUNDS = ("min(n_shingles) AS smallest", "max(reach) AS farthest")
_CANDIDATE_CONDITION = "smallest <= reach AND n_shingles <= farthest"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_SETS_PER_TILE = 1024


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all ``width``-word shingles. A shorter text forms a single shingle."""
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    n_shingles = max(len(words) - width + 1, 1)
    shingles = word_hashes[:n_shingles].copy()
    for offset in range(1, min(width, len(words))):
        shingles *= _HASH_MULTIPLIER
        shingles += word_hashes[offset : offset + n_shingles]
    sorted_hashes = np.sort(shingles.view(np.int64))
    return np.concatenate(
        [sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]]
    )


@dataclass(frozen=True)
class JaccardJoin:
    """Match ``(doc_id, text)`` rows whose ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    The full text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``width`` words has one shingle; a null or blank text has none and never matches. The threshold is
    inclusive. Every row is treated as a document, even if its id is null or duplicated, and empty input
    yields empty output. ``tile_shingles`` bounds per-task memory and does not affect results.
    """

    docs: DataFrame
    width: int = 5
    threshold: float = 0.8
    tile_shingles: int = 250_000

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    def components(self) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id, class_id)`` for each document.

        ``component_id`` is the lowest id in the document's connected component, and ``class_id`` is the lowest
        id with an identical shingle set.
        """
        return self._grouped.selectExpr(
            "key.doc_id",
            "n_shingles",
            "leader.doc_id AS component_id",
            "first.doc_id AS class_id",
        )

    def pairs(self) -> DataFrame:
        """Return each similar pair of distinct sets once, as ``(class_id, other_class_id, similarity)``."""
        block_members = self._blocks.withColumn("standing", F.col("set_id"))
        edges = self._compare(self._visits(block_members), spanning=False)
        for side in ("node", "parent"):
            edges = lookup_join(
                edges,
                self._sets.selectExpr(
                    f"set_id AS {side}", f"first.doc_id AS {side}_id"
                ),
                side,
            )
        return edges.selectExpr(
            "least(node_id, parent_id) AS class_id",
            "greatest(node_id, parent_id) AS other_class_id",
            "similarity",
        )

    def deduplicated(self) -> DataFrame:
        """Return the row with the lowest id in each connected component, preserving all columns."""
        row_counts = (
            self._grouped.where("n_shingles > 0")
            .groupBy("key")
            .agg(
                F.expr("count(*) AS found"), F.expr("max(int(key = leader)) AS wanted")
            )
        )
        return resample_rows(self.docs, F.expr(_ROW_KEY), row_counts)

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def _min_overlap(self) -> Sql:
        """SQL expression for the minimum overlap that a set of size ``n_shingles`` must have with any similar set."""
        return f"((n_shingles * {self._ratio.numerator} + {self._ratio.denominator - 1}) DIV {self._ratio.denominator})"

    @property
    def _shingles(self) -> Column:
        width = self.width

        @F.arrow_udf("array<bigint>")
        def compute_shingles(texts: pa.Array) -> pa.Array:
            return pa.array(
                [shingle_set(text.as_py(), width) for text in texts],
                pa.list_(pa.int64()),
            )

        return compute_shingles(encode_utf8("text")).alias("shingles")

    @cached_property
    def _documents(self) -> DataFrame:
        return materialize_to_parquet(
            self.docs.select(F.expr(_ROW_KEY).alias("key"), self._shingles).selectExpr(
                "key",
                "bigint(size(shingles)) AS n_shingles",
                "xxhash64(shingles) AS set_hash",
                "xxhash64(size(shingles), shingles) AS set_check",
            )
        )

    @cached_property
    def _sets(self) -> DataFrame:
        """The distinct non-empty shingle sets, each with its lowest document key in ``first``."""
        return materialize_to_parquet(
            self._documents.where("n_shingles > 0")
            .groupBy(*_SET_KEY, "n_shingles")
            .agg(F.min("key").alias("first"))
            .withColumn("set_id", F.monotonically_increasing_id())
        )

    @cached_property
    def _candidates(self) -> DataFrame:
        """The ``(set_id, shingles)`` of the sets that may have a match.

        Pruning a set requires only a lower bound on the number of shingles unique to it. Counting is therefore
        limited to a fraction of the hash space that suffices for most texts; inconclusive sets remain candidates.
        """
        sample_fraction = min(1.5 * (1 - self.threshold), 1)
        unique_counts = (
            self.docs.select(self._shingles)
            .selectExpr("xxhash64(shingles) AS set_hash", "shingles")
            .selectExpr("set_hash", "explode_outer(shingles) AS shingle")
            .where(f"pmod(shingle, 1024) < {1024 * sample_fraction}")
            .groupBy("shingle")
            .agg(
                F.min("set_hash").alias("set_hash"),
                F.max("set_hash").alias("last_hash"),
            )
            .where("set_hash = last_hash")
            .groupBy("set_hash")
            .agg(F.count("*").alias("n_own"))
        )
        candidates = (
            self._sets.withColumn(
                "shares_hash", F.expr("count(*) OVER (PARTITION BY set_hash) > 1")
            )
            .join(unique_counts, "set_hash", "left")
            .where(
                f"shares_hash OR n_shingles - coalesce(n_own, 0) >= {self._min_overlap}"
            )
            .selectExpr("first AS key", "set_id")
        )
        texts = lookup_join(
            self.docs.selectExpr(f"{_ROW_KEY} AS key", "text"),
            broadcast_if_small(candidates),
            "key",
        )
        return materialize_to_parquet(
            texts.dropDuplicates(["set_id"]).select("set_id", self._shingles)
        )

    @cached_property
    def _homes(self) -> DataFrame:
        """Tile assignments as ``(set_id, weight, blocks, tile)``. Shingles found in the same sets share one block."""
        postings = self._candidates.selectExpr(
            "set_id", "size(shingles) AS size", "explode(shingles) AS shingle"
        )
        # Anchor each block on its smallest set, which passes the size filter for the most other sets.
        anchor = "min_by(set_id, shiftleft(bigint(size), 32) + hash(set_id)) AS anchor"
        shared_shingles = (
            postings.groupBy("shingle")
            .agg(
                F.expr(
                    f"struct(count(*) AS holders, bit_xor(xxhash64(set_id)) AS id, {anchor}) AS block"
                )
            )
            .where("block.holders > 1")
        )
        shingle_counts = (
            lookup_join(postings, shared_shingles, "shingle")
            .groupBy("set_id", "block")
            .count()
        )
        # A set's prefix (its rarest shingles) ends when too few shingles remain to meet the minimum overlap.
        reach = f"from_here * {sum(self._ratio.as_integer_ratio())} DIV {self._ratio.numerator} - n_shingles AS reach"
        prefix_blocks = materialize_to_parquet(
            shingle_counts.join(self._sets.select("set_id", "n_shingles"), "set_id")
            .withColumn(
                "from_here",
                F.expr("sum(count) OVER (PARTITION BY set_id ORDER BY block DESC)"),
            )
            .where(f"from_here >= {self._min_overlap}")
            .selectExpr("set_id", "block", "n_shingles", reach)
        )
        set_prefixes = (
            lookup_join(
                prefix_blocks,
                prefix_blocks.groupBy("block").agg(*map(F.expr, _NODE_BOUNDS)),
                "block",
            )
            .where(_CANDIDATE_CONDITION)
            .groupBy("set_id")
            .agg(
                F.expr(
                    f"greatest(max(n_shingles), {self.tile_shingles // _MAX_SETS_PER_TILE}) AS weight"
                ),
                F.expr(
                    "collect_list(struct(block.id AS block, n_shingles, reach)) AS blocks"
                ),
                F.expr("max(block).anchor AS anchor"),
            )
        )
        tiled = self._in_parts(materialize_to_parquet(set_prefixes), "anchor")
        return materialize_to_parquet(
            tiled.selectExpr(
                "set_id", "weight", "blocks", "struct(anchor, part) AS tile"
            )
        )

    @property
    def _blocks(self) -> DataFrame:
        return self._homes.selectExpr("set_id", "weight", "tile", "inline(blocks)")

    def _in_parts(self, sets: DataFrame, key: str) -> DataFrame:
        """Add a ``part`` column that hashes each ``key`` group into partitions of about ``tile_shingles`` shingles."""
        n_parts = sets.groupBy(key).agg(
            F.expr(f"ceil(sum(weight) / {self.tile_shingles}) AS parts")
        )
        return lookup_join(sets, n_parts, key).selectExpr(
            "* EXCEPT (parts)", "pmod(xxhash64(set_id), parts) AS part"
        )

    def _visits(self, members: DataFrame) -> DataFrame:
        """Build comparison groups in which each set probes the tiles of higher-ranked sets in its blocks.

        Sets are ranked by ``standing``. In the result, ``visits`` flags the probe side and ``hosts`` the build side.
        """
        bounds = [F.max("standing").alias("highest"), *map(F.expr, _NODE_BOUNDS)]
        blocks = members.groupBy("block").agg(*bounds)
        tiles = members.groupBy("block", "tile").agg(*bounds)
        should_probe = f"standing < highest AND {_CANDIDATE_CONDITION}"
        probe_sets = (
            lookup_join(members, blocks, "block")
            .where(should_probe)
            .select(*members.drop("tile").columns)
        )
        probes = (
            lookup_join(probe_sets, tiles, "block")
            .where(should_probe)
            .select("tile", "set_id", "weight")
        )
        probe_side = self._in_parts(
            materialize_to_parquet(probes.distinct()), "tile"
        ).select("tile", "part", "set_id")
        build_side = lookup_join(
            probe_side.select("tile", "part").distinct(), self._homes, "tile"
        )
        return probe_side.selectExpr("*", "true AS visits", "false AS hosts").union(
            build_side.selectExpr("tile", "part", "set_id", "false", "true")
        )

    def _compare(self, groups: DataFrame, spanning: bool) -> DataFrame:
        """Find the similar pairs in each group. If ``spanning``, return only enough edges to preserve connectivity."""
        threshold = self._ratio

        def find_edges(members: pa.Table) -> pa.Table:
            ids = members["set_id"].to_numpy()
            sets = members["shingles"].to_numpy()
            side_indices = (
                np.flatnonzero(members[side].to_numpy()) for side in ("visits", "hosts")
            )
            i, j, overlaps = find_similar_sets(sets, *side_indices, threshold)
            if spanning:
                return pa.table(
                    list(reduce_to_stars(ids[i], ids[j])), names=["node", "parent"]
                )
            sizes = np.array([len(shingles) for shingles in sets])
            edges = {
                "node": ids[i],
                "parent": ids[j],
                "similarity": overlaps / (sizes[i] + sizes[j] - overlaps),
            }
            return pa.table(edges).filter(ids[i] < ids[j])

        schema = "node bigint, parent bigint" + (
            "" if spanning else ", similarity double"
        )
        return (
            lookup_join(groups, self._candidates, "set_id")
            .groupBy("tile", "part")
            .applyInArrow(find_edges, schema)
        )

    def _connected(self) -> DataFrame:
        """Map each matched set (``node``) to the representative of its connected component (``parent``).

        The first pass compares the sets within each tile, plus the anchor of the tile's block. In the second
        pass a set probes only the tiles of larger components, which avoids an all-pairs comparison within
        large clusters of near-duplicates.
        """
        anchors = self._homes.selectExpr("tile", "tile.anchor AS set_id")
        tile_members = self._homes.select("tile", "set_id").union(anchors).distinct()
        local_groups = tile_members.selectExpr(
            "*", "0 AS part", "true AS visits", "true AS hosts"
        )
        local_components = find_connected_components(
            self._compare(local_groups, spanning=True)
        )
        sizes = local_components.groupBy("parent").count()
        labeled = lookup_join(
            self._blocks, local_components.toDF("set_id", "parent"), "set_id", "left"
        )
        members = lookup_join(
            labeled.withColumn("parent", F.coalesce("parent", "set_id")),
            sizes,
            "parent",
            "left",
        )
        rank_expr = "struct(coalesce(count, 0) AS size, parent) AS standing"
        probe_groups = self._visits(
            materialize_to_parquet(
                members.selectExpr("* EXCEPT (count, parent)", rank_expr)
            )
        )
        return find_connected_components(
            local_components.union(self._compare(probe_groups, spanning=True))
        )

    @cached_property
    def _grouped(self) -> DataFrame:
        """Each document with the lowest key in its shingle set (``first``) and in its component (``leader``)."""
        sets = lookup_join(
            self._sets, self._connected().toDF("set_id", "parent"), "set_id", "left"
        )
        sets = sets.withColumn("parent", F.coalesce("parent", "set_id"))
        labeled = lookup_join(
            sets, sets.groupBy("parent").agg(F.min("first").alias("leader")), "parent"
        )
        return lookup_join(
            self._documents,
            labeled.select(*_SET_KEY, "first", "leader"),
            _SET_KEY,
            "left",
        ).selectExpr(
            "key",
            "n_shingles",
            "coalesce(first, key) AS first",
            "coalesce(leader, key) AS leader",
        )
