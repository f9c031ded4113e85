"""Compute aggregate metrics over multiple tables in a single query."""

from functools import reduce

from pyspark.sql import DataFrame, Row

from shedflow.functions.sql import Sql


def measure(*tables: DataFrame, **aggregates: Sql) -> Row:
    """Compute named aggregates over the union of the tables in one Spark job. Missing columns are filled with null."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
    (metrics,) = unioned.selectExpr(
        [f"{aggregate} AS {name}" for name, aggregate in aggregates.items()]
    ).collect()
    return metrics
