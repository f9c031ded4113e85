"""Replay order-dependent edits.

A *cell* is one editable value: a specimen's id, genetics or test list, or a calculator field. Cells
are independent, but edits within a cell do not commute: an out-of-range index appends, and a comma in
a new element shifts all later elements. Each cell's edits are therefore folded in request order.
Nearly every cell has a short history, which is collected into an array and folded by a Spark expression.

Long histories are never collected. An edit that overwrites a whole value or a test in place replaces
only the previous write at that position, which a sort is enough to find. The remaining edits stream
through an equivalent Python fold whose only state is the cell's current value.

A heavily skewed cell spans several sorted runs (see ``ordering``), which are folded in parallel. Each
run's initial value comes from folding a *digest* of the preceding runs: a compacted edit log without
the overwritten edits. Appends and commas extend the value rather than overwrite it, so they cannot be
compacted and their digest grows with the value.
"""

import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from shedflow.functions.sql import Sql, let
from shedflow.functions.text import WHITESPACE_CHARS, extract, matches, split_and_trim
from shedflow.operators.joins import lookup_join
from shedflow.operators.ordering import (
    RUN_POSITION,
    RUN,
    get_boundary_rows,
    partition_into_sorted_runs,
    has_multiple_runs,
    with_previous_value,
)
from shedflow.sources.scratch import materialize_to_parquet

# Serialize the fold with the task so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_KEY = ["item_id", "pos", "field"]

_REQUEST_ORDER = ["requested_at", "request_id"]
_SHORT_HISTORY_THRESHOLD = 64
_TEST_LIST_PATTERN = re.compile(r"\(((?s:.*))\) *([0-9]+)")
_EFFECT_SCHEMA = pa.schema(
    {
        "at": pa.int32(),
        "old_value": pa.string(),
        "written": pa.string(),
        "closing": pa.list_(pa.string()),
    }
)


def replay_edits(edits: DataFrame) -> DataFrame:
    """Add each edit's previous value (``old_value``), resulting value (``written``) and target index (``at``).

    Each input row has the ``CELL_KEY`` columns, the cell's stored values as ``opening``, a ``new_value``, and a
    ``sub_pos`` that is null for whole-value edits. ``written`` is null if the edit has a ``refusal`` or
    targets an element of a value that is not a list.
    """
    edits = materialize_to_parquet(edits)
    accepted = edits.where("refusal IS NULL")
    hot_keys = materialize_to_parquet(
        accepted.groupBy(*CELL_KEY).count().where(f"count > {_SHORT_HISTORY_THRESHOLD}")
    )
    replayed = _fold_short_histories(
        lookup_join(accepted, hot_keys, CELL_KEY, "left_anti")
    )
    if not hot_keys.isEmpty():
        replayed = replayed.unionByName(
            _replay_long_histories(
                lookup_join(accepted, hot_keys, CELL_KEY, "left_semi")
            )
        )
    return replayed.unionByName(
        edits.where("refusal IS NOT NULL").drop("opening"), allowMissingColumns=True
    )


def _fold_short_histories(edits: DataFrame) -> DataFrame:
    def replace_or_append(texts: Sql, index: Sql, text: Sql) -> Sql:
        in_place = (
            f"transform({texts}, (own, index) -> IF(index = {index}, {text}, own))"
        )
        return f"IF({index} < size({texts}), {in_place}, array_append({texts}, {text}))"

    list_text, charge = (
        extract("state.texts[0]", rf"\A{_TEST_LIST_PATTERN.pattern}\z", group)
        for group in (1, 2)
    )
    elements = let(
        list_text, lambda text: f"IF({text} = '', array(), {split_and_trim(text, ',')})"
    )
    updated_list = let(
        elements,
        lambda arr: f"array_join({replace_or_append(arr, 'edit.sub_pos', 'edit.new_value')}, ', ')",
    )
    written = f"""CASE WHEN field = 'tests' OR edit.sub_pos IS NULL THEN edit.new_value
        WHEN {matches("state.texts[0]", _TEST_LIST_PATTERN.pattern)} THEN concat('(', {updated_list}, ') ', {charge}) END"""
    target_index = "IF(field = 'tests', least(edit.sub_pos, size(state.texts)), 0)"

    def build_next_state(text: Sql) -> Sql:
        effect = f"struct({target_index} AS at, get(state.texts, {target_index}) AS old_value, {text} AS written)"
        return f"""struct(IF({text} IS NULL, state.texts, {replace_or_append("state.texts", target_index, text)}) AS texts,
                          array_append(state.effects, IF({text} IS NULL, NULL, {effect})) AS effects)"""

    empty_effects = "CAST(array() AS array<struct<at: int, old_value: string, written: string>>) AS effects"
    final_state = f"aggregate(history, struct(opening AS texts, {empty_effects}), (state, edit) -> {let(written, build_next_state)})"
    payload_cols = edits.drop(*CELL_KEY, *_REQUEST_ORDER, "opening").columns
    history = f"sort_array(collect_list(struct({', '.join([*_REQUEST_ORDER, *payload_cols])}))) AS history"
    return (
        edits.groupBy(*CELL_KEY)
        .agg(expr(history), expr("any_value(opening) AS opening"))
        .selectExpr(
            *CELL_KEY,
            f"inline(arrays_zip(history, {final_state}.effects)) AS (edit, effect)",
        )
        .select(*CELL_KEY, "edit.*", "effect.*")
        .select(*edits.drop("opening").columns, "at", "old_value", "written")
    )


def _replay_long_histories(edits: DataFrame) -> DataFrame:
    """Replay long histories, looking up the previous value for in-place edits and folding the rest.

    Appends never shift a stored test, so each stored test's edits can be replayed independently.
    """
    is_in_place = "sub_pos IS NULL OR field = 'tests' AND sub_pos < size(opening)"
    partial_edit_keys = (
        edits.where("field = 'value' AND sub_pos IS NOT NULL")
        .select(*CELL_KEY)
        .distinct()
    )
    other_edits = lookup_join(edits, partial_edit_keys, CELL_KEY, "left_anti")
    folded = _fold_cells(
        lookup_join(edits, partial_edit_keys, CELL_KEY, "left_semi").union(
            other_edits.where(f"NOT ({is_in_place})")
        )
    )
    in_place_edits = other_edits.where(is_in_place).selectExpr(
        "*", "coalesce(sub_pos, 0) AS at"
    )
    return folded.unionByName(
        with_previous_value(
            in_place_edits, [*CELL_KEY, "at"], _REQUEST_ORDER, previous="new_value"
        ).selectExpr(
            "* EXCEPT (opening, previous)",
            "coalesce(previous, opening[at]) AS old_value",
            "new_value AS written",
        )
    )


def _fold_cells(edits: DataFrame) -> DataFrame:
    runs = partition_into_sorted_runs(edits, [*CELL_KEY, *_REQUEST_ORDER])
    if has_multiple_runs(runs):
        # Only a run's first edit reads the initial value, so avoid copying a large value to the other rows.
        initial_values = _compute_carryover_values(runs).selectExpr(
            "*", f"0L AS {RUN_POSITION}"
        )
        runs = runs.join(
            initial_values, [*CELL_KEY, RUN, RUN_POSITION], "left"
        ).selectExpr(
            "* EXCEPT (opening, closing)", "coalesce(closing, opening) AS opening"
        )
    return _fold_edits(
        runs.selectExpr("*", "false AS ends_run"), [*CELL_KEY, RUN]
    ).drop(RUN, RUN_POSITION, "ends_run", "closing")


def _compute_carryover_values(runs: DataFrame) -> DataFrame:
    """Compute the ``closing`` value that a cell carries over into its next run.

    Only a run's first cell can continue from an earlier run, so there is at most one row per run.
    """
    boundary_edits = get_boundary_rows(runs, CELL_KEY)
    next_run = f"lead({RUN}) OVER (PARTITION BY {', '.join(CELL_KEY)} ORDER BY {RUN})"
    closing_values = _fold_edits(digest(boundary_edits), CELL_KEY).where("ends_run")
    return closing_values.selectExpr(
        *CELL_KEY, f"{next_run} AS {RUN}", "closing"
    ).where(f"{RUN} IS NOT NULL")


def digest(edits: DataFrame) -> DataFrame:
    """Compact the edits of each cell and run to those that determine its final value, for any initial value.

    Edits before the last whole-value edit are dropped. After it, as long as no element is added by a
    comma or removed for being empty, ``n + 1`` edits at index ``n`` make the list long enough for all
    later edits at that index to overwrite in place, so only the last of those is needed.
    """
    run_partition = f"PARTITION BY {', '.join(CELL_KEY)}, {RUN}"
    resizes_list = "field = 'value' AND (new_value = '' OR contains(new_value, ','))"
    index_window = f"OVER ({run_partition}, stretch, sub_pos ORDER BY {RUN_POSITION})"
    return (
        edits.selectExpr(
            "*",
            f"{RUN_POSITION} = max({RUN_POSITION}) OVER ({run_partition}) AS ends_run",
            f"{RUN_POSITION} < max(IF(sub_pos IS NULL, {RUN_POSITION}, 0)) OVER ({run_partition}) AS overwritten",
            f"count_if({resizes_list}) OVER ({run_partition} ORDER BY {RUN_POSITION}) AS stretch",
        )
        .where("NOT overwritten")
        .selectExpr(
            "*",
            f"row_number() {index_window} - 2 <= sub_pos OR lead({RUN_POSITION}) {index_window} IS NULL AS needed",
        )
        .where("needed")
    )


def _fold_edits(edits: DataFrame, partition_cols: list[str]) -> DataFrame:
    def fold_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = texts = None
        for batch in batches:
            effects = []
            keys = zip(*(batch[name].to_pylist() for name in partition_cols))
            edit_rows = zip(
                *(
                    batch[name].to_pylist()
                    for name in ("field", "sub_pos", "new_value", "ends_run")
                )
            )
            for row_idx, (key, (field, sub_pos, new_value, ends_run)) in enumerate(
                zip(keys, edit_rows)
            ):
                if key != current_key:
                    current_key = key
                    texts = batch["opening"][row_idx].as_py()
                effects.append(
                    (
                        *_apply(texts, field, sub_pos, new_value),
                        list(texts) if ends_run else None,
                    )
                )
            passthrough = batch.drop_columns("opening")
            effect_arrays = pa.array(effects, pa.struct(_EFFECT_SCHEMA)).flatten()
            yield pa.RecordBatch.from_arrays(
                [*passthrough.columns, *effect_arrays],
                [*passthrough.schema.names, *_EFFECT_SCHEMA.names],
            )

    schema = StructType(
        [*edits.drop("opening").schema, *from_arrow_schema(_EFFECT_SCHEMA)]
    )
    return (
        edits.repartition(*partition_cols)
        .sortWithinPartitions(*CELL_KEY, RUN, RUN_POSITION)
        .mapInArrow(fold_batches, schema)
    )


def _apply(texts: list[str], field: str, sub_pos: int | None, new_value: str) -> tuple:
    """Apply one edit to ``texts`` in place and return the index written, the old value and the new value."""
    if field == "tests" and sub_pos >= len(texts):
        texts.append(new_value)
        return len(texts) - 1, None, new_value
    if field == "value" and sub_pos is not None:
        match = _TEST_LIST_PATTERN.fullmatch(texts[0])
        if not match:
            return None, None, None
        elements = (
            [element.strip(WHITESPACE_CHARS) for element in match[1].split(",")]
            if match[1]
            else []
        )
        elements[sub_pos : sub_pos + 1] = [new_value]
        new_value = f"({', '.join(elements)}) {match[2]}"
    index = sub_pos if field == "tests" else 0
    old_value, texts[index] = texts[index], new_value
    return index, old_value, new_value
