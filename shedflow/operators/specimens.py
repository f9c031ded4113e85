"""Explode decoded payloads into specimens.

All logic that depends on element order within a payload runs on the row's arrays, before they are exploded.
"""

from pyspark.sql import DataFrame

from shedflow.functions.arrays import (
    forward_fill,
    group_in_order,
    last_element,
    split_before,
)
from shedflow.functions.sql import Sql, literal, is_in
from shedflow.functions.text import amount, cleaned, is_blank, trimmed, whole_number
from shedflow.operators.payloads import decode_item_payloads
from shedflow.vocabulary import TEST_ROLES, UNEXPORTED_ROLES, Conventions


def with_specimens(
    payloads: DataFrame, conventions: Conventions = Conventions()
) -> DataFrame:
    """Add a ``specimens`` array to decoded payloads, with the same schema for panels and calculators.

    A panel specimen has ``tests`` and empty ``fields``. A calculator specimen has the reverse, and takes
    ``genetics`` from its last genetics field. The ``sex_test`` column flags items that imply a sex test.
    """
    panel_specimens = f"""transform(panel, s -> struct(
        {cleaned("s.id")} AS specimen_id, {cleaned("s.genetics")} AS genetics, s.tests,
        CAST(array() AS array<struct<pos: int, label: string, value: string, role: string>>) AS fields))"""
    last_genetics_field = last_element("filter(own, f -> f.role = 'genetics')")
    calculator_specimens = f"""transform({_group_fields_by_specimen("calculator.fields", conventions)}, own -> struct(
        {trimmed("own[0].value")} AS specimen_id, coalesce({last_genetics_field}.value, '') AS genetics,
        CAST(array() AS array<string>) AS tests, own AS fields))"""
    is_sex_test_product = f"{whole_number('calculator.product_id')} <=> {literal(conventions.sex_test_product)}"
    return payloads.selectExpr(
        "*",
        f"CASE payload_format WHEN 'panel' THEN {panel_specimens} WHEN 'calculator' THEN {calculator_specimens} END AS specimens",
        f"payload_format = 'calculator' AND {is_sex_test_product} AS sex_test",
    )


def with_roles(fields: Sql, conventions: Conventions) -> Sql:
    """Add ``pos`` and ``role`` (empty for unmapped labels) to calculator fields. Downstream steps match on role."""
    cases = " ".join(
        f"WHEN {literal(label)} THEN '{role}'"
        for label, role in conventions.roles().items()
    )
    return f"transform({fields}, (f, pos) -> struct(pos, f.label, f.value, CASE f.label {cases} ELSE '' END AS role))"


def explode_specimens(items: DataFrame) -> DataFrame:
    """Explode ``with_specimens`` output to one row per specimen, numbered from 1 per item, keeping the item columns."""
    numbered_specimen = (
        "struct(i + 1 AS specimen_no, s.specimen_id, s.genetics, s.tests, s.fields)"
    )
    return items.selectExpr(
        "* EXCEPT (specimens)",
        f"inline(transform(specimens, (s, i) -> {numbered_specimen}))",
    )


def get_stored_specimens(itemmeta: DataFrame) -> DataFrame:
    """Return one row per specimen for all stored payloads, including those whose item or order is missing."""
    return explode_specimens(with_specimens(decode_item_payloads(itemmeta)))


def with_stated_genetics(items: DataFrame) -> DataFrame:
    """Add a ``stated`` array to each specimen from ``with_specimens``: genetics forward-filled across its fields."""
    genetics_values = "transform(s.fields, f -> IF(f.role = 'genetics', f.value, NULL))"
    specimen_struct = f"struct(s.specimen_id, s.genetics, s.tests, s.fields, {forward_fill(genetics_values)} AS stated)"
    return items.selectExpr(
        "* EXCEPT (specimens)",
        f"transform(specimens, s -> {specimen_struct}) AS specimens",
    )


def explode_panel_specimens(panels: DataFrame) -> DataFrame:
    """Return one row per ``panel`` element, with its price. Specimens that share an id are not deduplicated."""
    return panels.selectExpr(
        "*", "posexplode(panel) AS (specimen_idx, specimen)"
    ).selectExpr(
        "* EXCEPT (panel, panel_text, specimen_idx, specimen)",
        "specimen_idx + 1 AS specimen_no",
        f"{cleaned('specimen.id')} AS specimen_id",
        f"{cleaned('specimen.genetics')} AS genetics",
        "specimen.tests",
        f"{amount('specimen.price')} AS price",
    )


def explode_calculator_fields(specimens: DataFrame) -> DataFrame:
    """Return one row per calculator field that belongs to a specimen."""
    fields = specimens.where("payload_format = 'calculator'").selectExpr(
        "*", "inline(fields)"
    )
    return fields.selectExpr(
        "item_id", "pos", "specimen_no", "specimen_id", "label", "value AS field_value"
    )


def format_details(*excluded_roles: str) -> Sql:
    """Build an expression that formats a specimen's descriptive fields as ``label: value``."""
    visible_fields = (
        f"filter(fields, f -> NOT {is_in('f.role', (*TEST_ROLES, *excluded_roles))})"
    )
    return f"transform({visible_fields}, f -> concat(f.label, ': ', f.value))"


def get_specimen_details(specimens: DataFrame) -> DataFrame:
    """Return each calculator specimen's descriptive fields, formatted for the status view, report and export."""
    return specimens.where("payload_format = 'calculator'").selectExpr(
        "item_id",
        "specimen_no",
        "specimen_id",
        "size(fields) AS field_count",
        f"{format_details()} AS status_details",
        f"{format_details('comment')} AS report_details",
        f"{format_details(*UNEXPORTED_ROLES)} AS export_details",
    )


def _group_fields_by_specimen(fields: Sql, conventions: Conventions) -> Sql:
    """Split fields into blocks at each identifier, drop blocks with a blank id and merge blocks with the same id."""
    blocks = split_before(
        with_roles(fields, conventions), lambda field: f"{field}.role = 'identifier'"
    )
    blocks_with_id = (
        f"filter({blocks}, block -> NOT {is_blank(trimmed('block[0].value'))})"
    )
    groups = group_in_order(blocks_with_id, lambda block: trimmed(f"{block}[0].value"))
    return f"transform({groups}, blocks -> flatten(blocks))"
