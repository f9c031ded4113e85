"""Skew-resistant row numbers, running sums and lags that avoid processing a whole table or key in one task.

A window sends all rows for a key to one task. This module first range-partitions the rows into sorted
*runs* of roughly equal size, so a hot key is spread across many of them. Each run is processed
independently, and only one summary row per run is carried over to the next.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from shedflow.functions.sql import Sql
from shedflow.sources.scratch import materialize_to_parquet

RUN = "_run"
RUN_POSITION = "_place"


class _WindowTemplates(NamedTuple):
    """SQL templates for the per-run aggregate, the window function, and merging a run's result with the carry-over."""

    of_run: str
    running: str
    combined: str
    start: Sql


_SUM = _WindowTemplates(
    "sum({})", "sum({})", "coalesce({}, 0) + coalesce({}, 0)", start="0"
)
_PREVIOUS = _WindowTemplates(
    f"max_by({{}}, {RUN_POSITION})", "last({})", "coalesce({}, {})", start="NULL"
)


def partition_into_sorted_runs(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each row's ``RUN`` and its zero-based ``RUN_POSITION``. The sort order must have no ties.

    Spark resamples the range boundaries on every execution, so the result is materialized to keep them stable.
    """
    return materialize_to_parquet(_with_run_positions(df, order))


def has_multiple_runs(runs: DataFrame) -> bool:
    """Check whether ``partition_into_sorted_runs`` produced more than one run. Each run is written to its own file."""
    return len(runs.inputFiles()) > 1


def get_boundary_rows(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows for keys that may span runs. Such a key must start a run, so there is at most one per run."""
    boundary_keys = runs.where(f"{RUN_POSITION} = 0 AND {RUN} > 0").select(*keys)
    return runs.join(broadcast(boundary_keys), list(keys), "left_semi")


def number_rows(
    df: DataFrame, order: Sequence[str], output_column: str, only: Sql | None = None
) -> DataFrame:
    """Assign consecutive row numbers starting at 1. Only the per-run row counts are collected to the driver.

    If the ``only`` predicate is given, non-matching rows skip the sort and get a null row number.
    """
    if only:
        excluded = df.where(f"({only}) IS NOT TRUE")
        runs = materialize_to_parquet(
            _with_run_positions(df.where(only), order).unionByName(
                excluded, allowMissingColumns=True
            )
        )
    else:
        runs = partition_into_sorted_runs(df, order)
    run_sizes = (
        dict(runs.where(f"{RUN} IS NOT NULL").groupBy(RUN).count().collect())
        if has_multiple_runs(runs)
        else {}
    )
    offsets = accumulate(
        (run_sizes.get(run, 0) for run in range(max(run_sizes, default=0))), initial=1
    )
    run_offset = f"get(array({', '.join(f'{offset}L' for offset in offsets)}), {RUN})"
    return runs.selectExpr(
        f"* EXCEPT ({RUN}, {RUN_POSITION})",
        f"{run_offset} + {RUN_POSITION} AS {output_column}",
    )


def with_exclusive_running_sum(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **values: Sql
) -> DataFrame:
    """Add the sum of each named value over preceding rows with the same non-null keys, or 0 for the first row."""
    return _apply_window_across_runs(df, keys, order, values, _SUM)


def with_previous_value(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **values: Sql
) -> DataFrame:
    """Add the lag of each named value within ``keys``, or null for the first row. Keys and values must be non-null."""
    return _apply_window_across_runs(df, keys, order, values, _PREVIOUS)


def _with_run_positions(df: DataFrame, order: Sequence[str]) -> DataFrame:
    return df.orderBy(*order).selectExpr(
        "*",
        f"spark_partition_id() AS {RUN}",
        f"monotonically_increasing_id() - shiftleft(CAST(spark_partition_id() AS bigint), 33) AS {RUN_POSITION}",
    )


def _apply_window_across_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: dict[str, Sql],
    templates: _WindowTemplates,
) -> DataFrame:
    def build_window_expr(
        value: Sql, partition_by: Sequence[str], order_by: str
    ) -> Sql:
        window_spec = f"PARTITION BY {', '.join(partition_by)} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"{templates.running.format(value)} OVER ({window_spec})"

    runs = partition_into_sorted_runs(df, [*keys, *order])
    window_exprs = {
        name: build_window_expr(value, [*keys, RUN], RUN_POSITION)
        for name, value in values.items()
    }
    if has_multiple_runs(runs):
        # Only a run's first key can continue from an earlier run, so at most one row per run is broadcast.
        carryovers = (
            get_boundary_rows(runs, keys)
            .groupBy(*keys, RUN)
            .agg(
                *(
                    expr(f"{templates.of_run.format(value)} AS {name}")
                    for name, value in values.items()
                )
            )
            .selectExpr(
                *keys,
                RUN,
                *(
                    f"{build_window_expr(name, keys, RUN)} AS _carried_{name}"
                    for name in values
                ),
            )
            .where(" OR ".join(f"_carried_{name} IS NOT NULL" for name in values))
        )
        runs = runs.join(broadcast(carryovers), [*keys, RUN], "left")
        window_exprs = {
            name: templates.combined.format(run_expr, f"_carried_{name}")
            for name, run_expr in window_exprs.items()
        }
    output_exprs = (
        f"coalesce({value}, {templates.start}) AS {name}"
        for name, value in window_exprs.items()
    )
    return runs.selectExpr(*df.columns, *output_exprs)
