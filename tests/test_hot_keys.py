"""Tests that operators match a sequential computation when a skewed key is split across many tasks."""

import itertools
import random

import pytest
from pyspark.sql.functions import expr

from shedflow.operators import edits, ordering, replay, spelling
from shedflow.operators.components import find_connected_components
from shedflow.operators.joins import lookup_join
from shedflow.plans.registry import named_queries
from shedflow.sources.scratch import materialize_to_parquet
from tests.building import calculator, day, meta, panel, make_request
from tests.comparing import assert_same_rows, collect_rows
from tests.model import documents, payloads, reports, sync
from tests.model.values import Tables, group_by

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where one key has two thirds of the rows and `turn` spans the signed 64-bit range."""
    key_expr = "IF(id % 3 = 0, id % 100, 50) AS key"
    return spark.range(3000).selectExpr(
        key_expr, "xxhash64(id) AS turn", "id % 7 AS value"
    )


def test_hot_key_is_partitioned_into_balanced_runs(lopsided):
    sizes = [
        size
        for _, size in ordering.partition_into_sorted_runs(lopsided, ["key", "turn"])
        .groupBy(ordering.RUN)
        .count()
        .collect()
    ]
    assert len(sizes) == 8 and max(sizes) < 600


def test_row_numbers_are_consecutive(lopsided):
    expected = [
        (*row, row_number)
        for row_number, row in enumerate(sorted(collect_rows(lopsided)), 1)
    ]
    assert_same_rows(ordering.number_rows(lopsided, ["key", "turn"], "no"), expected)
    assert ordering.number_rows(lopsided.where("value < 0"), ["turn"], "no").isEmpty()


def test_running_sum_and_lag_cross_partition_boundaries(lopsided):
    expected_sums, expected_lags = [], []
    for rows in group_by(sorted(collect_rows(lopsided)), lambda row: row[0]).values():
        values = [value for _, _, value in rows]
        expected_sums += [
            (*row, total)
            for row, total in zip(rows, itertools.accumulate(values, initial=0))
        ]
        expected_lags += [(*row, value) for row, value in zip(rows, [None, *values])]
    assert_same_rows(
        ordering.with_exclusive_running_sum(lopsided, ["key"], ["turn"], total="value"),
        expected_sums,
    )
    assert_same_rows(
        ordering.with_previous_value(lopsided, ["key"], ["turn"], previous="value"),
        expected_lags,
    )


def test_lookup_join_between_aggregations_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS value"
    )
    lookup_df = spark.range(2000).groupBy(expr("id % 1000 AS key")).count()
    aggregated_df = (
        lookup_join(skewed_df, lookup_df, "key", "left")
        .groupBy("key")
        .agg(expr("max(value ^ count)"))
    )
    assert len(aggregated_df.collect()) == 1000
    assert "skew=true" in aggregated_df._jdf.queryExecution().executedPlan().toString()


def test_hot_key_edits_match_sequential_replay(store_of):
    rng = random.Random(0)

    def make_random_edit(request_id: int) -> dict:
        item_id = rng.choice([1, 2, 2, 2])
        is_full_overwrite = rng.random() < 0.004
        values = (
            ["() 1", "(a, b) 2", "() 1", "no list"]
            if is_full_overwrite
            else [str(request_id)] * 60 + ["", " ", "x,y"]
        )
        return make_request(
            request_id,
            "edit",
            day(rng.randint(0, 3)),
            item_id=item_id,
            pos=0,
            sub_pos=(
                None
                if is_full_overwrite
                else rng.choice([-1, 30, *[0, 0, 1, 2, 5] * 8])
            ),
            field_name="tests" if item_id == 1 else "subtest",
            new_value=rng.choice(values),
        )

    itemmeta = meta(
        (1, "snakes_panel", panel(("A", []))),
        (2, "ccb_calculator", calculator(("Pick 3 Tests", "() 9"))),
    )
    store = store_of(
        order_itemmeta=itemmeta,
        admin_requests=[make_random_edit(request_id) for request_id in range(3000)],
    )
    requests_df = edits.get_edit_requests(store.table("admin_requests"))
    tables = Tables(store.manifest.origin)
    targets_df = edits.edited_payloads(store.table("order_itemmeta"), requests_df)
    log_df = materialize_to_parquet(edits.edit_log(targets_df, requests_df))
    assert_same_rows(
        log_df.select("request_id", "item_id", "outcome", "old_value"),
        payloads.edit_outcomes(tables),
    )
    backups_df = edits.with_flat_texts(
        edits.apply_edit_log(targets_df, log_df), "backup"
    )
    assert_same_rows(
        backups_df.select("request_id", "texts"),
        [row[2:] for row in payloads.edit_backups(tables)],
    )


def test_append_only_and_replace_only_hot_keys_preserve_edit_order(store_of):
    targets = [
        {"item_id": 1, "field_name": "tests", "sub_pos": 10**6},
        {"item_id": 2, "field_name": "subtest", "sub_pos": 0},
        {"item_id": 1, "field_name": "id"},
    ]
    request_rows = [
        make_request(i, "edit", day(i % 7), pos=0, new_value=f"{i},x", **targets[i % 3])
        for i in range(900)
    ]
    itemmeta = meta(
        (1, "snakes_panel", panel(("A", []))),
        (2, "ccb_calculator", calculator(("Pick 3 Tests", "() 9"))),
    )
    store = store_of(order_itemmeta=itemmeta, admin_requests=request_rows)
    requests_df = edits.get_edit_requests(store.table("admin_requests"))
    log_df = edits.edit_log(
        edits.edited_payloads(store.table("order_itemmeta"), requests_df), requests_df
    )
    expected = payloads.edit_outcomes(Tables(store.manifest.origin))
    assert_same_rows(
        log_df.select("request_id", "item_id", "outcome", "old_value"), expected
    )


def test_full_overwrites_and_rejected_edits_skip_python_replay(store_of, monkeypatch):
    monkeypatch.setattr(replay, "_apply", None)
    request_rows = [
        make_request(
            i, "edit", item_id=1, pos=i // 2, field_name="id", new_value=str(i)
        )
        for i in range(3)
    ]
    store = store_of(
        order_itemmeta=meta((1, "snakes_panel", panel(("A", [])))),
        admin_requests=request_rows,
    )
    requests_df = edits.get_edit_requests(store.table("admin_requests"))
    log_df = edits.edit_log(
        edits.edited_payloads(store.table("order_itemmeta"), requests_df), requests_df
    )
    assert_same_rows(
        log_df.select("outcome", "old_value"),
        [("applied", "A"), ("applied", "0"), ("bad_position", None)],
    )


def test_short_histories_and_in_place_replacements_skip_python_replay(
    store_of, monkeypatch
):
    monkeypatch.setattr(replay, "_apply", None)
    targets = [(1, "tests", i % 2) for i in range(500)] + [
        (2, "subtest", i % 5) for i in range(60)
    ]
    request_rows = [
        make_request(
            i,
            "edit",
            day(i % 7),
            item_id=item_id,
            pos=0,
            field_name=field,
            sub_pos=sub_pos,
            new_value=f"{i},x",
        )
        for i, (item_id, field, sub_pos) in enumerate(targets)
    ]
    itemmeta = meta(
        (1, "snakes_panel", panel(("A", ["a", "b"]))),
        (2, "ccb_calculator", calculator(("List", "() 9"))),
    )
    store = store_of(order_itemmeta=itemmeta, admin_requests=request_rows)
    requests_df = edits.get_edit_requests(store.table("admin_requests"))
    log_df = edits.edit_log(
        edits.edited_payloads(store.table("order_itemmeta"), requests_df), requests_df
    )
    expected = payloads.edit_outcomes(Tables(store.manifest.origin))
    assert_same_rows(
        log_df.select("request_id", "item_id", "outcome", "old_value"), expected
    )


def test_deletion_variants_of_repeated_characters_are_deduplicated(spark):
    assert (
        spelling.hash_deletion_variants(
            spark.range(1).selectExpr("repeat('a', 200) AS name"), "name", 2
        ).count()
        == 3
    )


def test_hot_key_edits_are_compacted_before_single_task_replay(spark):
    hot_key_df = spark.range(50_000).selectExpr(
        "1 AS item_id",
        "0 AS pos",
        "'tests' AS field",
        "id",
        "id % 4 AS sub_pos",
        "'x' AS new_value",
    )
    assert (
        replay.digest(ordering.partition_into_sorted_runs(hot_key_df, ["id"])).count()
        < 200
    )


def test_connected_components_handle_long_chains_with_random_ids(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(-5000, 5000), 1200)
    chain, star = nodes[:800], nodes[800:]
    edges = [*itertools.pairwise(chain), *((star[0], leaf) for leaf in star)]
    expected = [
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        find_connected_components(
            spark.createDataFrame(edges, "node bigint, parent bigint")
        ),
        expected,
    )


@pytest.mark.parametrize(
    "model", [sync.order_sync, documents.order_report, reports.specimen_history]
)
def test_query_results_do_not_depend_on_partitioning(
    spark, odd_shop, odd_tables, model
):
    assert_same_rows(
        named_queries()[model.__name__](spark, odd_shop), model(odd_tables)
    )
