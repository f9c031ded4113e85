import math
import random

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shedflow.llm import queries, strassen
from shedflow.llm.hard_negatives import Heaps, mine_hard_negatives
from shedflow.llm.queries_sql import HARD_NEGATIVE_TRIPLES_SQL
from tests.comparing import assert_same_rows
from tests.llm.samples import make_df

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>, label string"


def brute_force(
    anchors: list[tuple], candidates: list[tuple], n_positives: int, n_negatives: int
):
    for anchor_id, anchor, anchor_label in anchors:
        scored = [
            (sum(a * b for a, b in zip(anchor, vector)), n, label)
            for n, vector, label in candidates
            if n != anchor_id
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        for positive_score, positive_id, _ in [
            row for row in scored if row[2] == anchor_label
        ][:n_positives]:
            negatives = [
                row
                for row in scored
                if row[2] != anchor_label
                and 80 * positive_score <= 100 * row[0] <= 100 * positive_score
            ]
            for rank, (negative_score, negative_id, _) in enumerate(
                negatives[:n_negatives], 1
            ):
                yield anchor_id, positive_id, rank, negative_id, min(
                    positive_score, 2**63 - 1
                ), min(negative_score, 2**63 - 1)


@settings(deadline=None, max_examples=40)
@given(st.tuples(*[st.integers(1, 19)] * 3), st.sampled_from([np.int64, object]))
def test_strassen_matches_matmul_for_any_shape(shape, dtype):
    rng = np.random.default_rng(shape)
    left, right = (
        rng.integers(-(10**8), 10**8, dims).astype(dtype)
        for dims in (shape[:2], shape[1:])
    )
    assert np.array_equal(strassen.multiply(left, right, leaf=2), left @ right)


def test_strassen_is_exact_despite_intermediate_overflow():
    left = np.full((4, 4), 2**63 - 1)
    assert np.array_equal(
        strassen.multiply(left, np.eye(4, dtype=np.int64), leaf=1), left
    )


def test_heap_merge_is_independent_of_grouping():
    rng = np.random.default_rng(1)
    entries = np.array(
        [rng.integers(0, 9, 300), rng.permutation(300), rng.integers(-4, 4, 300)]
    )
    first, second, third = (
        Heaps().merged(Heaps(*part), 3) for part in np.split(entries, 3, axis=1)
    )
    assert np.array_equal(
        third.merged(second.merged(first, 3), 3), Heaps().merged(Heaps(*entries), 3)
    )


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("largest", [1, 100, 2**40])
def test_sharded_mining_matches_brute_force_with_skewed_labels(spark, largest):
    rng = random.Random(largest)
    sizes = rng.choices([0, 3, 6, 6], k=160)
    labels = rng.choices(["hot", "hot", "b", "c", ""], k=160)
    rows = [
        (n, [rng.randint(-largest, largest) for _ in range(sizes[n])], labels[n])
        for n in range(160)
    ]
    rows += [*rows[:20], (300, [1] * 700, "alone")]
    invalid_rows = [
        (None, [9] * 6, "b"),
        (201, None, "b"),
        (204, [1, None], "b"),
        (207, [1], None),
    ]
    vectors_df = make_df(spark, rows + invalid_rows, VECTORS_SCHEMA)
    result_df = mine_hard_negatives(
        vectors_df.where("vec_id % 3 = 0"),
        vectors_df,
        3,
        4,
        shard_size=40,
        block_size=15,
    )
    assert_same_rows(
        result_df, brute_force([row for row in rows if row[0] % 3 == 0], rows, 3, 4)
    )


def test_multiple_tiles_per_task_match_brute_force_with_duplicate_vectors(spark):
    rng = random.Random(2)
    rows = [
        (n, [rng.randint(-1, 2) if n % 3 else 1 for _ in range(35)], str(n % 2))
        for n in range(2201)
    ]
    vectors_df = make_df(spark, rows, VECTORS_SCHEMA)
    result_df = mine_hard_negatives(vectors_df.where("vec_id % 16 = 0"), vectors_df)
    assert_same_rows(result_df, brute_force(rows[::16], rows, 5, 5))


def test_score_range_is_inclusive_and_empty_below_zero(spark):
    scores = [
        (1, 100, 0),
        (2, -100, 0),
        (3, 0, 0),
        *((n, score, 1) for n, score in enumerate([101, 100, 80, 79], 4)),
    ]
    rows = [
        (n, [score / 256], label)
        for n, score, label in [(0, 1, 0), *scores, (8, -90, 1), (9, 0, 1)]
    ]
    rows += [(10, [0.35], None), (11, None, 1), (12, [math.nan], 1), (13, [None], 1)]
    result_df = queries.hard_negative_triples(
        make_df(spark, rows, "vec_id bigint, embedding array<float>, label int")
    )
    assert_same_rows(
        result_df, [(0, 1, 1, 5, 100, 100), (0, 1, 2, 6, 100, 80), (0, 3, 1, 9, 0, 0)]
    )


def test_returns_no_rows_without_anchors_candidates_or_other_labels(spark):
    empty_df = make_df(spark, [], VECTORS_SCHEMA)
    same_label_df = make_df(spark, [(1, [1], "a"), (2, [1], "a")], VECTORS_SCHEMA)
    for inputs in [
        (empty_df, same_label_df),
        (same_label_df, empty_df),
        (same_label_df, same_label_df),
    ]:
        assert mine_hard_negatives(*inputs).isEmpty()


def test_triples_match_reference_sql(spark, corpus):
    result_df = queries.hard_negative_triples(
        queries.read_table(spark, corpus, "embeddings")
    )
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus}/embeddings.parquet").create_view("embeddings")
        assert_same_rows(result_df, conn.sql(HARD_NEGATIVE_TRIPLES_SQL).fetchall())
