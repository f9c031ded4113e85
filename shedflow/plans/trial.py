"""Scratch output store for jobs run by named queries."""

from pyspark.sql import SparkSession

from shedflow.sources.scratch import scratch_path
from shedflow.sources.store import Store


def open_scratch_store(spark: SparkSession, path: str) -> Store:
    """Open the store at ``path``, configured to publish to a new scratch directory."""
    return Store.open(spark, path, scratch_path(spark, "trial"))
