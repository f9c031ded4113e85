"""Apply staff corrections to panel and calculator payloads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shedflow.functions.patching import patch_payload
from shedflow.functions.slot_keys import SLOT_KEY
from shedflow.functions.sql import Sql, literal, is_in
from shedflow.functions.text import amount
from shedflow.operators.joins import lookup_join
from shedflow.operators.meta import upsert_meta
from shedflow.operators.payloads import decode_payloads, get_serialized_payloads
from shedflow.operators.replay import CELL_KEY, replay_edits
from shedflow.operators.results import with_results
from shedflow.operators.slots import PLAIN_NAME_RULES, explode_slots
from shedflow.operators.specimens import with_specimens
from shedflow.sources.scratch import materialize_to_parquet
from shedflow.sources.store import RowChanges
from shedflow.vocabulary import (
    CALCULATOR_BACKUP_KEY,
    CALCULATOR_KEY,
    PANEL_BACKUP_KEY,
    PANEL_KEY,
)

PAYLOAD_KEY: Sql = (
    f"IF(payload_format = 'panel', {literal(PANEL_KEY)}, {literal(CALCULATOR_KEY)})"
)
BACKUP_KEY: Sql = (
    f"IF(payload_format = 'panel', {literal(PANEL_BACKUP_KEY)}, {literal(CALCULATOR_BACKUP_KEY)})"
)


def get_edit_requests(requests: DataFrame) -> DataFrame:
    """Return the deduplicated edit requests."""
    edits = requests.where("request_type = 'edit'").selectExpr(
        "request_id",
        "requested_at",
        "item_id",
        "pos",
        "sub_pos",
        "field_name",
        "coalesce(new_value, '') AS new_value",
    )
    return edits.distinct()


def edited_payloads(itemmeta: DataFrame, edits: DataFrame) -> DataFrame:
    """Decode only the stored payloads targeted by the edits, keeping the raw text in ``serialized``."""
    raw_payloads = get_serialized_payloads(itemmeta).join(
        edits.select("item_id").distinct(), "item_id", "left_semi"
    )
    valid_payloads = decode_payloads(raw_payloads).where("payload_format != 'none'")
    serialized = (
        "IF(payload_format = 'panel', panel_text, calculator_text) AS serialized"
    )
    return materialize_to_parquet(
        valid_payloads.selectExpr(
            "item_id", "payload_format", serialized, "panel", "calculator.fields"
        )
    )


def edit_log(payloads: DataFrame, edits: DataFrame) -> DataFrame:
    """Replay the edits in request order and record each edit's ``outcome``, old value and written value."""
    targets = payloads.selectExpr(
        "item_id",
        """posexplode(IF(payload_format = 'panel',
            transform(panel, s -> map('id', array(s.id), 'genetics', array(s.genetics), 'tests', s.tests)),
            transform(fields, f -> map('value', array(f.value))))) AS (pos, cells)""",
    )
    edits_with_format = lookup_join(
        edits, payloads.select("item_id", "payload_format"), "item_id", "left"
    )
    edits_with_targets = lookup_join(
        edits_with_format, targets, ["item_id", "pos"], "left"
    ).selectExpr(
        "* EXCEPT (sub_pos)",
        "IF(payload_format = 'calculator', 'value', field_name) AS field",
        """CASE WHEN payload_format = 'panel' AND field_name = 'tests' THEN coalesce(sub_pos, -1)
                WHEN payload_format = 'calculator' AND field_name = 'subtest' THEN sub_pos END AS sub_pos""",
    )
    validated_edits = edits_with_targets.selectExpr(
        "* EXCEPT (cells)",
        "try_element_at(cells, field) AS opening",
        """CASE WHEN payload_format IS NULL THEN 'no_payload'
                WHEN cells IS NULL THEN 'bad_position'
                WHEN try_element_at(cells, field) IS NULL THEN 'bad_field'
                WHEN sub_pos < 0 THEN 'bad_sub_position' END AS refusal""",
    )
    return replay_edits(validated_edits).selectExpr(
        "* EXCEPT (refusal)",
        "coalesce(refusal, IF(written IS NULL, 'unparsable', 'applied')) AS outcome",
    )


def apply_edit_log(payloads: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Return each changed item's serialized ``edited`` payload and a ``backup`` from before its last ``request_id``.

    Only the latest write to each value is collected, so the list per item is bounded by the size of its payload.
    """
    latest_writes = (
        edit_log.where("outcome = 'applied'")
        .groupBy(*CELL_KEY, "at")
        .agg(
            expr("max(struct(requested_at, request_id, written, old_value)) AS edit"),
            expr("count(*) AS edits"),
        )
    )
    writes_by_item = latest_writes.groupBy("item_id").agg(
        expr("sort_array(collect_list(struct(pos, field, at, edit, edits))) AS texts"),
        expr("max(edit).request_id AS request_id"),
        expr("sum(edits) AS edits_applied"),
    )
    all_writes = (
        "transform(texts, t -> struct(t.pos, t.field, t.at, t.edit.written AS text))"
    )
    backup_writes = """transform(filter(texts, t -> t.edit.request_id != request_id OR t.edits > 1), t -> struct(
        t.pos, t.field, t.at, IF(t.edit.request_id = request_id, t.edit.old_value, t.edit.written) AS text))"""
    patched = (
        payloads.join(writes_by_item, "item_id")
        .selectExpr("*", f"array({all_writes}, {backup_writes}) AS writes")
        .withColumn("versions", patch_payload("serialized", "writes"))
    )
    return patched.selectExpr(
        "item_id",
        "payload_format",
        "edits_applied",
        "request_id",
        "versions[0] AS edited",
        "versions[1] AS backup",
    )


def upsert_edited_payloads(
    itemmeta: DataFrame, edited_payloads: DataFrame
) -> RowChanges:
    """Return the row changes that upsert the payloads and backups from ``apply_edit_log`` into the item meta."""
    updates = edited_payloads.selectExpr(
        "item_id AS order_item_id",
        f"stack(2, {PAYLOAD_KEY}, edited, {BACKUP_KEY}, backup) AS (meta_key, meta_value)",
    )
    meta_keys = (PANEL_KEY, CALCULATOR_KEY, PANEL_BACKUP_KEY, CALCULATOR_BACKUP_KEY)
    return upsert_meta(itemmeta, updates, is_in("meta_key", meta_keys))


def with_flat_texts(edited_payloads: DataFrame, payload_column: str) -> DataFrame:
    """Add ``texts``, a flat, ordered array of a serialized panel's ids, genetics and tests or a calculator's values."""
    panel_values = (
        "flatten(transform(panel, s -> concat(array(s.id, s.genetics), s.tests)))"
    )
    return _decode_serialized(edited_payloads, payload_column).selectExpr(
        *edited_payloads.columns,
        f"coalesce({panel_values}, calculator.fields.value) AS texts",
    )


def find_displaced_results(
    payloads: DataFrame, edited_payloads: DataFrame, itemmeta: DataFrame
) -> DataFrame:
    """Find stored results that ``apply_edit_log`` would orphan or associate with a different animal or test.

    Results are keyed by position and edits do not move them, so these mismatches would otherwise go undetected.
    """
    versions = edited_payloads.join(
        payloads.select("item_id", "serialized"), "item_id"
    ).selectExpr(
        "item_id",
        "payload_format",
        "stack(2, false, serialized, true, edited) AS (is_edited, version)",
    )
    first_slot_template = "min_by(struct(specimen_id, test), IF({}, row_no, NULL))"
    changed_slots = (
        explode_slots(
            with_specimens(_decode_serialized(versions, "version")), PLAIN_NAME_RULES
        )
        .groupBy(*SLOT_KEY)
        .agg(
            expr(f"{first_slot_template.format('NOT is_edited')} AS before"),
            expr(f"{first_slot_template.format('is_edited')} AS after"),
        )
        .where("before IS NOT NULL AND NOT (before <=> after)")
    )
    return (
        with_results(changed_slots, itemmeta)
        .where("result != ''")
        .selectExpr(
            *SLOT_KEY,
            "result",
            "before.specimen_id AS specimen_before",
            "before.test AS test_before",
            "after.specimen_id AS specimen_after",
            "after.test AS test_after",
        )
    )


def panels_with_edit_counts(panels: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Return every panel specimen exactly as stored, with its count of applied edits."""
    specimens = panels.selectExpr("item_id", "posexplode(panel) AS (pos, specimen)")
    return _with_edit_counts(specimens, edit_log).selectExpr(
        "item_id",
        "pos + 1 AS specimen_no",
        "specimen.id AS specimen_id",
        "specimen.genetics",
        "specimen.tests",
        f"{amount('specimen.price')} AS price",
        "edits_applied",
    )


def fields_with_edit_counts(payloads: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Return every calculator field exactly as stored, with its count of applied edits."""
    fields = payloads.where("payload_format = 'calculator'").selectExpr(
        "item_id", "posexplode(calculator.fields) AS (pos, field)"
    )
    return _with_edit_counts(fields, edit_log).selectExpr(
        "item_id", "pos", "field.label", "field.value AS field_value", "edits_applied"
    )


def _decode_serialized(df: DataFrame, payload_column: str) -> DataFrame:
    raw_payloads = df.selectExpr(
        "* EXCEPT (payload_format)",
        f"IF(payload_format = 'panel', {payload_column}, NULL) AS panel_text",
        f"IF(payload_format = 'calculator', {payload_column}, NULL) AS calculator_text",
    )
    return decode_payloads(raw_payloads)


def _with_edit_counts(df: DataFrame, edit_log: DataFrame) -> DataFrame:
    edit_counts = (
        edit_log.where("outcome = 'applied'")
        .groupBy("item_id", "pos")
        .agg(expr("count(*) AS edits_applied"))
    )
    return df.join(edit_counts, ["item_id", "pos"], "left").fillna(0, ["edits_applied"])
