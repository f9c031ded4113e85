"""Word segmentation of concatenated names, such as ``bestonlinecasino``, using a unigram model.

The vocabulary grows with the corpus, so it is kept as a DataFrame. The substrings of each name are joined
against it to build a word lattice, and the Viterbi algorithm finds the lowest-cost path. Costs are integer
millibits, so ties do not depend on summation order.
"""

import math
from collections.abc import Collection, Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shedflow.functions.sql import Sql
from shedflow.functions.text import extract_all
from shedflow.operators.joins import lookup_join
from shedflow.operators.measures import measure
from shedflow.sources.scratch import materialize_to_parquet

# Each letter of an out-of-vocabulary word makes it ten times less likely.
UNKNOWN_LETTER_COST = 3322


class Unigrams(NamedTuple):
    """Unigram model: ``costs (word, cost)`` for words up to ``max_length`` letters, and an unknown-word base cost."""

    costs: DataFrame
    unknown_cost: int
    max_length: int


def extract_letter_runs(text: Sql) -> Sql:
    """Extract all runs of consecutive letters, lowercased."""
    return extract_all(f"lower({text})", r"[\p{L}\p{M}]+", 0)


def count_unigrams(
    docs: DataFrame,
    known_words: Collection[str] = (),
    known_frequency: float = 1e-4,
    max_length: int = 24,
) -> Unigrams:
    """Build a unigram model from the full ``text`` of each row, ignoring words over ``max_length`` letters.

    Each of ``known_words`` gets a relative frequency of at least ``known_frequency``, even if it never occurs.
    Null and empty texts are ignored, and duplicate rows are each counted.
    """
    words = docs.selectExpr(f"explode({extract_letter_runs('text')}) AS word").where(
        f"length(word) <= {max_length}"
    )
    counts = materialize_to_parquet(words.groupBy("word").count())
    total = measure(counts, words="coalesce(sum(count), 0)").words + round(
        1 / known_frequency
    )
    known = docs.sparkSession.createDataFrame(
        pa.table({"word": pa.array(list(known_words), pa.string())})
    )
    frequencies = counts.selectExpr("word", f"count / {total} AS share").union(
        known.withColumn("share", F.lit(known_frequency))
    )
    costs = frequencies.selectExpr("word", "int(round(-1000 * log2(share))) AS cost")
    return Unigrams(costs, round(1000 * math.log2(total)), max_length)


def segment_names(names: DataFrame, unigrams: Unigrams) -> DataFrame:
    """Return ``(name, words)`` for each distinct non-null, non-empty ``name``. Names may be of any length."""
    distinct_names = names.where("name != ''").select("name").distinct()
    indexed_names = materialize_to_parquet(
        distinct_names.withColumn("name_no", F.monotonically_increasing_id())
    )
    # A regex lookahead covers every offset in one pass, whereas each substring call would rescan from the start.
    tails_expr = extract_all("name", f"(?s)(?=(.{{1,{unigrams.max_length}}})).")
    substrings = (
        indexed_names.selectExpr(
            "name_no", f"posexplode({tails_expr}) AS (start, tail)"
        )
        .selectExpr("*", "explode(sequence(1, length(tail))) AS length")
        .selectExpr(
            "name_no", "start", "start + length AS stop", "left(tail, length) AS word"
        )
    )
    lattices = (
        lookup_join(substrings, unigrams.costs, "word")
        .groupBy("name_no")
        .agg(F.expr("collect_list(array(start, stop, cost)) AS lattice"))
    )
    unknown_cost = unigrams.unknown_cost

    @F.arrow_udf("array<string>")
    def segment_batch(texts: pa.Array, lattice_batch: pa.Array) -> pa.Array:
        segmentations = (
            viterbi_segment(text.as_py(), lattice.as_py() or (), unknown_cost)
            for text, lattice in zip(texts, lattice_batch)
        )
        return pa.array(segmentations, pa.list_(pa.string()))

    return indexed_names.join(lattices, "name_no", "left").select(
        "name", segment_batch("name", "lattice").alias("words")
    )


def viterbi_segment(
    name: str, lattice: Iterable[tuple[int, int, int]], unknown_cost: int
) -> list[str]:
    """Return the most likely segmentation of a name, given its known words as ``(start, stop, cost)``.

    Ties are broken in favor of the longer last word.
    """
    edges_by_stop = [[] for _ in range(len(name) + 1)]
    for start, stop, cost in lattice:
        edges_by_stop[stop].append((start, cost))

    # Each entry holds the cost of the best path to a position and the start offset of its last word.
    best, best_unknown = [(0, 0)], (unknown_cost, 0)
    for stop in range(1, len(name) + 1):
        path_cost, unknown_start = min(
            best_unknown, (best[-1][0] + unknown_cost, stop - 1)
        )
        best_unknown = path_cost + UNKNOWN_LETTER_COST, unknown_start
        best.append(
            min(
                [
                    best_unknown,
                    *(
                        (best[start][0] + cost, start)
                        for start, cost in edges_by_stop[stop]
                    ),
                ]
            )
        )

    words, stop = [], len(name)
    while stop:
        words.append(name[best[stop][1] : stop])
        stop = best[stop][1]
    return words[::-1]
