"""Mix sources to target weights with word-level precision, using subset-sum budget fitting.

A source's target is met by full passes over it, plus a subset of its documents that fills the remaining
budget. Documents of equal size are interchangeable, so only the count per size is needed. A bounded knapsack
over those counts sets a quota for each size, and a seeded ordering selects the documents.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shedflow.functions.sql import Sql
from shedflow.llm.decisions import resample_rows
from shedflow.llm.texts import split_words
from shedflow.operators.joins import lookup_join
from shedflow.operators.measures import measure
from shedflow.operators.ordering import number_rows, with_exclusive_running_sum
from shedflow.sources.scratch import materialize_to_parquet

WORD_COUNT = f"size({split_words('text')})"

# Null-safe join key that preserves the sort order of the sources, with null last.
_SOURCE_KEY = "coalesce(concat('+', source), '-') AS source_key"
_ROW_KEY = (
    "struct(doc_id, xxhash64(text) AS text_hash, xxhash64(source) AS source_hash)"
)

# Budget left to the knapsack solver in its first, cheap attempts, in multiples of the largest document size.
_FIRST_SPANS = (0, 1, 4, 16)


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin to the sources in code point order, null last."""
    sources = materialize_to_parquet(docs.selectExpr("source", _SOURCE_KEY).distinct())
    weight = F.get(
        F.lit([float(weight) for weight in cycle]),
        F.expr(f"int((place - 1) % {len(cycle)})"),
    )
    return number_rows(sources, ["source_key"], "place").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_ratio: float = 1.0,
    max_passes: int = 2,
    seed: int = 0,
    size: Sql = WORD_COUNT,
) -> DataFrame:
    """Return ``(doc_id, source, size, source_size, target, copies, taken)`` for each ``(doc_id, text, source)`` row.

    The budget is ``budget_ratio`` times the total document size, split by ``weights (source, weight)``. Each
    target is capped at ``max_passes`` times its source's size, and the excess is redistributed to the others.
    ``taken`` is ``copies`` times ``size``. Per source, it sums to the rounded target, or to the nearest
    achievable total if no selection of documents matches exactly.

    Null is treated as a regular source, and sources without a positive weight are not sampled. A null or empty
    text has size 0 and is only included in full passes. Every row is a document, even with a null or duplicate id.
    The mix is deterministic for the same rows and ``seed``, regardless of partitioning. Empty input returns no rows.
    """
    return _build_plan(docs, weights, budget_ratio, max_passes, seed, size).drop("key")


def mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_ratio: float = 1.0,
    max_passes: int = 2,
    seed: int = 0,
    size: Sql = WORD_COUNT,
) -> DataFrame:
    """Return the mixed corpus, with all columns and each row repeated as many times as ``plan_mix`` specifies."""
    plan = _build_plan(docs, weights, budget_ratio, max_passes, seed, size)
    copies = plan.groupBy("key").agg(
        F.count("*").alias("found"), F.sum("copies").alias("wanted")
    )
    return resample_rows(docs, F.expr(_ROW_KEY), copies)


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each size to select so that their sizes sum to ``budget``.

    ``sizes`` must be positive and descending. Most of the budget is allocated proportionally to preserve the
    source's document length distribution. The knapsack solver fits the remainder, with bounds that widen until
    the sum is exact or provably the nearest achievable.
    """
    size_gcd = int(np.gcd.reduce(sizes))
    total = int(sizes @ counts)
    if 2 * budget > total:
        return counts - fit_budget(sizes, counts, max(total - budget, 0), seed)
    for lower, upper in _expanding_bounds(sizes // size_gcd, counts, budget / size_gcd):
        quotas = lower + _solve_knapsack(
            sizes // size_gcd,
            upper - lower,
            (budget - int(sizes @ lower)) / size_gcd,
            seed,
        )
        if 2 * abs(sizes @ quotas - budget) <= size_gcd:
            break
    return quotas


def _expanding_bounds(
    sizes: np.ndarray, counts: np.ndarray, budget: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield lower and upper bounds on the document count per size. The last bounds contain a global optimum.

    An optimum is reachable from the proportional allocation by swaps that keep the sum within the largest document
    size of the budget and never repeat a sum, which bounds the number of swaps. In addition, any change to one size
    has to be offset by the other sizes.
    """
    max_size = int(sizes[0])

    def allocate_proportionally(amount: float) -> np.ndarray:
        return np.diff(
            np.floor(np.cumsum(counts) * (max(amount, 0) / (sizes @ counts))).astype(
                np.int64
            ),
            prepend=0,
        )

    def max_delta(
        available: np.ndarray, offsetting: np.ndarray, max_swaps: int
    ) -> np.ndarray:
        return np.minimum(
            np.minimum(available, max_swaps),
            (sizes @ offsetting - sizes * offsetting + 2 * max_size) // sizes,
        )

    for span in _FIRST_SPANS:
        yield allocate_proportionally(budget - span * max_size), counts
        if budget <= span * max_size:
            return
    quotas = allocate_proportionally(budget)
    for max_swaps in (
        4**power for power in range((2 * max_size + 2).bit_length() // 2 + 2)
    ):
        yield quotas - max_delta(
            quotas, counts - quotas, max_swaps
        ), quotas + max_delta(counts - quotas, quotas, max_swaps)


def _solve_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: float, seed: int
) -> np.ndarray:
    """Return the count per size for the bounded subset sum nearest to the budget.

    Counts are split into bundles of 1, 2, 4 and so on. An integer bitset has bit ``n`` set if sum ``n`` is reachable.
    """
    target = max(round(budget), 0)
    limit, bundles = target + int(sizes[0]), []
    for index in np.random.default_rng(abs(seed)).permutation(len(sizes)):
        remaining = int(min(counts[index], limit // sizes[index]))
        bundle_size = 1
        while remaining:
            bundles.append((index, min(bundle_size, remaining)))
            remaining = remaining - min(bundle_size, remaining)
            bundle_size = 2 * bundle_size

    reachable, mask, values = 1, (2 << limit) - 1, []
    for index, count in bundles:
        if reachable >> target & 1:
            break
        values.append(int(sizes[index]) * count)
        reachable |= reachable << values[-1] & mask
    high_bits = reachable >> target
    candidates = [(reachable & (2 << target) - 1).bit_length() - 1]
    candidates += [target + (high_bits & -high_bits).bit_length() - 1] * bool(high_bits)

    quotas = np.zeros_like(counts)
    for (index, count), is_used in zip(
        bundles,
        _solve_subset_sum(
            values, min(candidates, key=lambda total: abs(total - budget))
        ),
    ):
        quotas[index] += count * is_used
    return quotas


def _solve_subset_sum(values: list[int], total: int) -> list[bool]:
    """Flag the values that sum to ``total``, which must be reachable. Uses meet-in-the-middle to avoid a DP table."""
    if len(values) < 2 or not total:
        return [total > 0] * len(values)
    left = values[: len(values) // 2]
    right = values[len(values) // 2 :]
    forward_sums = 1
    backward_sums = 1 << total
    mask = (2 << total) - 1
    for value in left:
        forward_sums |= forward_sums << value & mask
    for value in right:
        backward_sums |= backward_sums >> value
    left_total = (forward_sums & backward_sums).bit_length() - 1
    return _solve_subset_sum(left, left_total) + _solve_subset_sum(
        right, total - left_total
    )


def _build_plan(
    docs: DataFrame,
    weights: DataFrame,
    budget_ratio: float,
    max_passes: int,
    seed: int,
    size: Sql,
) -> DataFrame:
    doc_sizes = materialize_to_parquet(
        docs.selectExpr(
            f"{_ROW_KEY} AS key",
            "source",
            _SOURCE_KEY,
            f"bigint(coalesce({size}, 0)) AS size",
        ).selectExpr(
            "*",
            f"xxhash64({seed}L, key) AS draw",
            "monotonically_increasing_id() AS row_no",
        )
    )
    counts = materialize_to_parquet(doc_sizes.groupBy("source_key", "size").count())
    targets = _compute_targets(counts, weights, budget_ratio, max_passes)

    def compute_quotas(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending")])
        quotas = fit_budget(
            group["size"].to_numpy(),
            group["count"].to_numpy(),
            group["rest"][0].as_py(),
            seed,
        )
        return group.select(["source_key", "size"]).append_column(
            "quota", pa.array(quotas)
        )

    # A source of n words has fewer than sqrt(2n) distinct sizes, so its counts fit in a single task.
    quotas = (
        lookup_join(
            counts.where("size > 0"),
            targets.where("rest > 0").select("source_key", "rest"),
            "source_key",
        )
        .groupBy("source_key")
        .applyInArrow(compute_quotas, "source_key string, size bigint, quota bigint")
    )
    ranked = with_exclusive_running_sum(
        doc_sizes, ["source_key", "size"], ["draw", "row_no"], drawn_before="1"
    )
    with_quotas = lookup_join(
        lookup_join(ranked, quotas, ["source_key", "size"], "left"),
        targets,
        "source_key",
    )
    copies = "passes + int(drawn_before < coalesce(quota, 0))"
    return with_quotas.selectExpr(
        "key",
        "key.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        f"{copies} AS copies",
    ).withColumn("taken", F.expr("copies * size"))


def _compute_targets(
    counts: DataFrame, weights: DataFrame, budget_ratio: float, max_passes: int
) -> DataFrame:
    """Compute each source's ``target`` as full ``passes`` plus a remainder, ``rest``. Only totals are collected."""
    source_weights = (
        weights.selectExpr(_SOURCE_KEY, "weight")
        .groupBy("source_key")
        .agg(F.max("weight").alias("weight"))
    )
    sources = materialize_to_parquet(
        counts.groupBy("source_key")
        .agg(F.expr("sum(size * count) AS source_size"))
        .join(source_weights, "source_key", "left")
        .withColumns(
            {
                "weight": F.expr("greatest(double(weight), 0D)"),
                "cap": max_passes * F.col("source_size"),
            }
        )
    )
    budget_per_weight, n_capped = 0.0, None
    while True:
        is_capped = f"weight * {budget_per_weight!r}D >= cap"
        totals = measure(
            sources,
            n_full=f"count_if({is_capped})",
            budget=f"{float(budget_ratio)!r}D * sum(source_size) - sum(IF({is_capped}, cap, 0))",
            weight=f"sum(IF({is_capped}, 0, weight))",
        )
        if totals.n_full == n_capped or not totals.weight:
            break
        budget_per_weight = max(totals.budget / totals.weight, budget_per_weight)
        n_capped = totals.n_full
    return sources.withColumn(
        "target", F.expr(f"least(weight * {budget_per_weight!r}D, cap)")
    ).selectExpr(
        "source_key",
        "source_size",
        "target",
        "bigint(round(target)) DIV greatest(source_size, 1) AS passes",
        "bigint(round(target)) % greatest(source_size, 1) AS rest",
    )
