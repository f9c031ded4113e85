"""Compare query results as multisets of rows."""

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[tuple]:
    columns = df.toArrow().columns
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, counting duplicates and comparing floats to nine significant digits."""
    actual_counts = _to_multiset(actual)
    expected_counts = _to_multiset(expected)
    extra, missing = (
        sorted(diff.elements(), key=repr)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} surplus rows: {extra[:3]}\n{len(missing)} missing rows: {missing[:3]}"
        )


def _to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(
        map(
            _normalize_value,
            collect_rows(rows) if isinstance(rows, DataFrame) else rows,
        )
    )


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value * (1 + 1e-11):.9g}")
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )
