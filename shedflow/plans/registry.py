"""Discover the named queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shedflow.plans import (
    documents,
    dumps,
    models,
    orders,
    payloads,
    reports,
    storefront,
    streams,
    sync,
)

_QUERY_MODULES = (
    orders,
    payloads,
    documents,
    storefront,
    sync,
    dumps,
    reports,
    models,
    streams,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
