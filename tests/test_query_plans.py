"""Tests for physical plan properties that determine query performance at scale."""

import re

import pytest

from shedflow.jobs.payloads import publish_normalized
from shedflow.plans.registry import named_queries
from shedflow.sources.shop import SHOP_TABLES
from shedflow.sources.store import Store
from tests.building import item, meta, panel, post, write_tables
from tests.comparing import assert_same_rows
from tests.model import documents, orders


@pytest.fixture
def plan_of(spark, sample_shop, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def get_final_plan(name: str, shop_path: str = sample_shop) -> str:
        df = named_queries()[name](spark, shop_path)
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("\n+- == Initial Plan ==")[0]
        )

    return get_final_plan


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("order_view")
    (posts_scan,), (postmeta_scan,) = find_file_scans(plan, "posts"), find_file_scans(
        plan, "postmeta"
    )
    assert (
        "EqualTo(post_type,shop_order)" in posts_scan
        and "post_content" not in posts_scan
    )
    assert "PushedFilters: [In(meta_key" in postmeta_scan


@pytest.mark.usefixtures("many_tasks")
def test_payloads_are_decoded_once_and_slots_are_numbered_without_shuffle(plan_of):
    plan = plan_of("staff_result_status")
    assert plan.count("ArrowEvalPython") == 1
    assert "Window" not in plan
    assert (
        "Exchange" not in plan[plan.index("Generate") : plan.index("ArrowEvalPython")]
    )
    assert not find_file_scans(plan, "postmeta")


@pytest.mark.usefixtures("many_tasks")
def test_normalizing_scans_item_meta_for_payloads_form_rows_and_results_only(plan_of):
    assert len(find_file_scans(plan_of("test_outcome_rates"), "order_itemmeta")) == 3


def test_reports_read_normalized_table_until_source_data_changes(
    spark, plan_of, tmp_path
):
    def write_shop(test_name: str) -> str:
        itemmeta = meta(
            (7, "snakes_panel", panel(("A", [test_name]))),
            (7, "_sub_test_result_1_0", "Negative"),
        )
        return write_tables(
            tmp_path, posts=[post(1)], order_items=[item(7, 1)], order_itemmeta=itemmeta
        )

    shop_path = write_shop("Pied")
    publish_normalized(Store.open(spark, shop_path))
    plan = plan_of("test_outcome_rates", shop_path)
    assert find_file_scans(plan, "normalized_tests") and not find_file_scans(
        plan, "order_itemmeta"
    )
    assert (
        named_queries()["test_outcome_rates"](spark, write_shop("Hypo"))
        .first()
        .test_name
        == "Hypo"
    )


@pytest.mark.usefixtures("many_tasks")
def test_bucketed_parent_and_meta_tables_join_without_shuffle(
    spark, plan_of, odd_store, odd_tables
):
    store = odd_store.write_buckets(SHOP_TABLES, 8).commit()
    assert "Exchange" not in plan_of("order_view", store.location)
    subplan = plan_of("order_lines", store.location).partition("ArrowEvalPython")[2]
    assert (
        "Exchange"
        not in subplan[
            : max(
                subplan.index(find_file_scans(subplan, table)[0])
                for table in SHOP_TABLES[2:]
            )
        ]
    )
    assert "Exchange hashpartitioning(order_item_id" not in plan_of(
        "staff_result_status", store.location
    )

    assert_same_rows(store.table("order_itemmeta"), odd_store.table("order_itemmeta"))
    for model in (orders.order_view, orders.order_lines, documents.staff_result_status):
        assert_same_rows(
            named_queries()[model.__name__](spark, store.location), model(odd_tables)
        )
    assert store.by_owner("postmeta", "_billing_phone") is None
    assert (
        store.write(append={"postmeta": store.table("postmeta").limit(1)}).by_owner(
            "postmeta"
        )
        is None
    )


def test_cart_pricing_broadcasts_small_catalog_without_shuffle(plan_of):
    plan = plan_of("cart_page")
    assert "BroadcastHashJoin" in plan and "ShuffleQueryStage" not in plan


@pytest.mark.parametrize("name", ["dump_delivery_check", "legacy_test_options"])
def test_uploads_are_parsed_without_python_udfs(plan_of, name):
    assert not re.search("Python|Arrow", plan_of(name))


@pytest.mark.parametrize("name", ["export_request_counts", "unknown_test_names"])
def test_range_and_similarity_matches_use_equi_joins(plan_of, name):
    assert not re.search("Cartesian|NestedLoop", plan_of(name))
