"""Detect calculator tests that are missing from the lab documents or assigned to the wrong animal.

Some calculators identify animals with a second label, which the documents do not recognize as an identifier.
"""

from pyspark.sql import DataFrame

from shedflow.functions.arrays import forward_fill
from shedflow.functions.sql import Sql, literal, project_once, is_in
from shedflow.functions.text import is_blank, trimmed, whole_number
from shedflow.operators.slots import STAFF_RULES, is_main_field, is_test_field
from shedflow.operators.specimens import with_roles
from shedflow.vocabulary import SEX_TEST, Conventions


def misfiled_tests(
    calculators: DataFrame, conventions: Conventions, second_label: str
) -> DataFrame:
    """Find tests whose ``listed_id`` is missing or differs from the ``intended_id`` derived from both labels."""
    id_labels = conventions.identifier_labels
    field_tests = f"""flatten(transform(fields, (f, pos) -> transform(
        IF({is_test_field("f")} AND (listed[pos] = intended[pos]) IS NOT TRUE, {STAFF_RULES.of_field("f")}, array()),
        (test, test_idx) -> struct(pos, test_idx, IF({is_main_field("f")}, 'M', 'S') AS kind, test,
                                   listed[pos] AS listed_id, intended[pos] AS intended_id))))"""
    implied_tests = f"""transform(IF(sex_test, array_except(array_compact(intended), listed), array()), id -> struct(
        int(array_position(intended, id) - 1) AS pos, 0 AS test_idx, 'M' AS kind, {literal(SEX_TEST)} AS test,
        string(NULL) AS listed_id, id AS intended_id))"""
    is_sex_test = f"{whole_number('calculator.product_id')} <=> {literal(conventions.sex_test_product)} AS sex_test"
    fields = f"{with_roles('calculator.fields', conventions)} AS fields"
    return (
        calculators.selectExpr("item_id", "order_id", fields, is_sex_test)
        .selectExpr(
            "*",
            project_once(
                listed=_forward_fill_animal_ids(id_labels),
                intended=_forward_fill_animal_ids((*id_labels, second_label)),
            ),
        )
        .selectExpr(
            "item_id", "order_id", f"inline(concat({field_tests}, {implied_tests}))"
        )
        .where("test IS NOT NULL")
        .selectExpr(
            *(
                "item_id",
                "pos",
                "test_idx",
                "order_id",
                "kind",
                "test",
                "listed_id",
                "intended_id",
            ),
            """CASE WHEN listed_id IS NOT NULL THEN 'wrong_animal'
                    WHEN intended_id IS NOT NULL THEN 'hidden'
                    ELSE 'no_animal' END AS problem""",
        )
    )


def find_second_label_only_calculators(
    calculators: DataFrame, conventions: Conventions, second_label: str
) -> DataFrame:
    """Find calculators that identify their animals only with the second label."""
    has_standard_label = f"exists(calculator.fields, f -> {is_in('f.label', conventions.identifier_labels)})"
    return calculators.where(
        f"array_contains(calculator.fields.label, {literal(second_label)}) AND NOT {has_standard_label}"
    )


def _forward_fill_animal_ids(id_labels: tuple[str, ...]) -> Sql:
    """Forward-fill animal IDs across ``fields`` from those with one of ``id_labels``. Missing or blank IDs are null."""
    filled_ids = forward_fill(
        f"transform(fields, f -> IF({is_in('f.label', id_labels)}, {trimmed('f.value')}, NULL))"
    )
    return f"transform({filled_ids}, id -> IF({is_blank('id')}, NULL, id))"
