"""Demand, reach and revenue aggregations by test."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shedflow.functions.sql import Sql
from shedflow.operators.joins import lookup_join
from shedflow.operators.orders import HAS_DEFAULT_STATUS, month_of
from shedflow.sources.scratch import materialize_to_parquet

IS_DATED_SALE: Sql = f"{HAS_DEFAULT_STATUS} AND created_at IS NOT NULL"
IS_ACCOUNT_SALE: Sql = f"{IS_DATED_SALE} AND customer_id != 0"

# HyperLogLog sketches with 2^15 registers have a 0.6% standard error and are nearly exact at low cardinality.
SKETCH_BITS = 15


def aggregate_monthly_demand(tests: DataFrame) -> DataFrame:
    """Count tests, orders and customers by month and test name, adding the monthly rank and previous month's count."""
    monthly_counts = materialize_to_parquet(
        tests.where(IS_DATED_SALE)
        .groupBy(expr(f"{month_of('created_at')} AS order_month"), "test_name")
        .agg(
            expr("count(*) AS tests"),
            expr("count(DISTINCT order_id) AS order_count"),
            expr("count(DISTINCT nullif(customer_id, 0)) AS customer_count"),
        )
    )
    # Rank distinct counts to keep window partitions small: a month with n tests has at most sqrt(2n) of them.
    cumulative_count = (
        "sum(count(*)) OVER (PARTITION BY order_month ORDER BY tests DESC)"
    )
    ranks = monthly_counts.groupBy("order_month", "tests").agg(
        expr(f"CAST({cumulative_count} - count(*) + 1 AS int) AS month_rank")
    )
    window = "OVER (PARTITION BY test_name ORDER BY order_month)"
    return lookup_join(monthly_counts, ranks, ["order_month", "tests"]).selectExpr(
        *monthly_counts.columns,
        "month_rank",
        f"IF(lag(order_month) {window} = add_months(order_month, -1), lag(tests) {window}, 0) AS previous_tests",
    )


def estimate_reach(tests: DataFrame) -> DataFrame:
    """Estimate distinct customers and animals by test name and year. Period ``all`` merges the yearly sketches."""
    animal_key = "IF(specimen_id = '', NULL, xxhash64(customer_id, lower(specimen_id)))"
    yearly_sketches = (
        tests.where(IS_ACCOUNT_SALE)
        .groupBy("test_name", expr("year(created_at) AS year"))
        .agg(
            expr("count(*) AS tests"),
            expr(f"hll_sketch_agg(customer_id, {SKETCH_BITS}) AS customers"),
            expr(f"hll_sketch_agg({animal_key}, {SKETCH_BITS}) AS animals"),
        )
    )
    return (
        yearly_sketches.selectExpr(
            "*", "explode(array(CAST(year AS string), 'all')) AS period"
        )
        .groupBy("test_name", "period")
        .agg(
            expr("sum(tests) AS tests"),
            expr("hll_sketch_estimate(hll_union_agg(customers)) AS customers"),
            expr("hll_sketch_estimate(hll_union_agg(animals)) AS animals"),
        )
    )


def aggregate_revenue_by_test(panel_specimens: DataFrame) -> DataFrame:
    """Allocate each specimen's price evenly across its tests and sum the revenue by product and test."""
    revenue_shares = panel_specimens.where(
        "price IS NOT NULL AND size(tests) > 0"
    ).selectExpr("product_id", "tests", "CAST(price AS double) / size(tests) AS share")
    return (
        revenue_shares.selectExpr("product_id", "share", "explode(tests) AS test")
        .groupBy("product_id", "test")
        .agg(expr("count(*) AS test_count"), expr("sum(share) AS revenue"))
    )
