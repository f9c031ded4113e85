"""Compare each exact named query with the brute-force reference model and, where available, its SQL equivalent."""

import re
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path
from typing import NamedTuple

import duckdb
import pytest

from shedflow import schemas
from shedflow.plans import orders_sql, results_sql, sync_sql
from shedflow.plans.registry import named_queries
from tests.comparing import assert_same_rows, collect_rows
from tests.model import (
    documents,
    dumps,
    orders,
    payloads,
    reports,
    results,
    storefront,
    streams,
    sync,
)
from tests.model.values import Tables

QUERIES = named_queries()
REFERENCE_MODELS = {
    name: getattr(module, name)
    for name in QUERIES
    for module in (
        documents,
        dumps,
        orders,
        payloads,
        reports,
        results,
        storefront,
        streams,
        sync,
    )
    if hasattr(module, name)
}
SQL = {
    name.removesuffix("_SQL").lower(): statement
    for module in (orders_sql, results_sql, sync_sql)
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
} | {"stream_notifications": orders_sql.NOTIFICATION_OUTBOX_SQL}
# These queries return sketch-based estimates or predictions and are tested separately.
APPROXIMATE_QUERIES = {
    "approx_test_reach",
    "approx_turnaround",
    "carrier_prediction",
    "test_recommendations",
}
APPROXIMATE_QUERIES |= {"shop_conventions_run"}
IGNORED_COLUMNS = {"sync_meta": ["meta_id"]}
QUERY_DOCS_PATH = Path(__file__).parents[1] / "docs" / "queries.md"

load_cached_tables = cache(Tables)


class QueryResult(NamedTuple):
    columns: str
    rows: list[tuple]


def answer(spark, name: str, folder: str) -> QueryResult:
    result_df = QUERIES[name](spark, folder)
    return QueryResult(
        ", ".join(map(" ".join, result_df.dtypes)),
        collect_rows(result_df.drop(*IGNORED_COLUMNS.get(name, []))),
    )


@pytest.fixture(scope="module", params=["odd_shop", "sample_shop"])
def answers(request, spark):
    """Yield the shop folder and a future per selected query. Small queries are latency-bound, so they run concurrently."""
    folder = request.getfixturevalue(request.param)
    selected_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if "answers" in test.fixturenames
    ]
    slowest_first = sorted(
        set(selected_names), key=lambda name: ("dump" not in name, name)
    )
    pool = ThreadPoolExecutor(6)
    yield folder, {
        name: pool.submit(answer, spark, name, folder) for name in slowest_first
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_MODELS)
def test_query_matches_reference_model(answers, name):
    folder, futures = answers
    assert_same_rows(
        futures[name].result().rows, REFERENCE_MODELS[name](load_cached_tables(folder))
    )


@pytest.mark.parametrize("name", SQL)
def test_query_matches_sql_equivalent(answers, name):
    folder, futures = answers
    with duckdb.connect() as connection:
        for table in schemas.TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        assert_same_rows(
            futures[name].result().rows, connection.sql(SQL[name]).fetchall()
        )


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_documented_schema(answers, name):
    _, futures = answers
    documented_schema = re.search(
        f"### {name}\n.*?```(.*?)```", QUERY_DOCS_PATH.read_text(), re.DOTALL
    )[1]
    assert futures[name].result().columns.split() == documented_schema.split()


def test_every_query_has_reference_model_or_is_approximate():
    assert set(QUERIES) == set(REFERENCE_MODELS) | APPROXIMATE_QUERIES


@pytest.mark.parametrize("name", REFERENCE_MODELS)
def test_edge_case_dataset_produces_non_empty_result(odd_shop, name):
    assert list(REFERENCE_MODELS[name](load_cached_tables(odd_shop)))
