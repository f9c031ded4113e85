"""Join helpers for potentially skewed keys."""

from pyspark.sql import DataFrame

_MAX_PARTITIONS = 1 << 24


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with few rows per join key.

    Spark broadcasts the lookup table if it is small enough, and otherwise splits skewed partitions across
    tasks. This skew join optimization applies only if the join shuffles both sides itself and no downstream
    operator relies on its output partitioning. Coalescing to more partitions than exist moves no data but
    discards the known partitioning, which satisfies both conditions regardless of the surrounding plan.
    """
    return _reset_partitioning(
        _reset_partitioning(rows).join(_reset_partitioning(lookup), on, how)
    )


def hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an input that grows with the shop, so neither side is collected for a broadcast.

    Spark underestimates the size of a narrow projection of a wide, compressed table and would otherwise
    broadcast millions of rows through the driver.
    """
    return rows.hint("merge")


def _reset_partitioning(rows: DataFrame) -> DataFrame:
    return rows.coalesce(_MAX_PARTITIONS)
