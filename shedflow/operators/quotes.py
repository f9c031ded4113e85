"""Test selection, quoting and validation rules of the order form."""

from pyspark.sql import DataFrame

from shedflow.functions.arrays import coalesce_array
from shedflow.functions.pricing import quoted_price
from shedflow.functions.sql import literal, project_once
from shedflow.functions.text import to_money, trimmed
from shedflow.operators.joins import lookup_join
from shedflow.vocabulary import MANUAL_PICK_LIMIT

_RECESSIVE_PRESET = "filter(tests, test -> array_contains(recessives, test))"


def with_selection(specimens: DataFrame) -> DataFrame:
    """Add the form's ``selected`` tests, in catalog order, to the output of ``explode_cart_specimens``."""
    selected = f"""CASE WHEN has_presets AND specimen.pick_mode = 'all' THEN tests
                        WHEN has_presets AND specimen.pick_mode = 'recessive' THEN {_RECESSIVE_PRESET}
                        WHEN has_presets AND specimen.pick_mode = 'none' THEN array()
                        WHEN size(tests) = 1 AND test_count = 0 THEN tests
                        ELSE filter(tests, test -> array_contains(specimen.tests, test)) END"""
    return specimens.selectExpr("*", project_once(selected=selected))


def with_quotes(selections: DataFrame) -> DataFrame:
    """Add the form's quote. A selection that reaches the product's threshold is upgraded to the full panel."""
    quoted = selections.selectExpr(
        "*",
        "size(selected) >= threshold AS full_panel",
        "IF(size(selected) >= threshold, tests, selected) AS quoted_tests",
        f"{quoted_price('size(selected)')} AS quote",
    )
    return quoted.selectExpr(
        "*",
        f"{to_money('coalesce(try_divide(quote, size(quoted_tests)), 0)')} AS per_test",
    )


def find_selection_violations(
    specimens: DataFrame, pick_limit: int = MANUAL_PICK_LIMIT
) -> DataFrame:
    """Return ``explode_cart_specimens`` rows that exceed the manual pick limit or deviate from the recessive preset."""
    selections = specimens.where("has_presets").selectExpr(
        "*",
        project_once(
            picks=coalesce_array("array_distinct(array_compact(specimen.tests))"),
            preset=_RECESSIVE_PRESET,
        ),
    )
    preset_diffs = selections.selectExpr(
        "cart_line_id",
        "specimen_no",
        "specimen.pick_mode",
        project_once(
            pick_count="size(picks)",
            missing_tests="IF(specimen.pick_mode = 'recessive', sort_array(array_except(preset, picks)), array())",
            extra_tests="IF(specimen.pick_mode = 'recessive', sort_array(array_except(picks, preset)), array())",
        ),
    )
    return preset_diffs.selectExpr(
        "cart_line_id",
        "specimen_no",
        f"""CASE WHEN size(missing_tests) + size(extra_tests) > 0 THEN 'recessive_mismatch'
                 WHEN pick_mode IN ('all', 'recessive') THEN NULL
                 WHEN pick_count > {literal(pick_limit)} THEN 'over_limit' END AS violation""",
        "pick_count",
        "missing_tests",
        "extra_tests",
    ).where("violation IS NOT NULL")


def match_intake(intake_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each intake row's ``requested`` tests to its product's tests, ignoring case, and add a quote."""
    products = catalog.where("configured").selectExpr(
        "*", f"transform(tests, test -> lower({trimmed('test')})) AS spellings"
    )
    matched = lookup_join(intake_rows, products, "product_id").selectExpr(
        "*",
        project_once(
            places="transform(requested, name -> CAST(array_position(spellings, lower(name)) AS int))"
        ),
    )
    return matched.selectExpr(
        "*", "sort_array(array_distinct(array_remove(places, 0))) AS chosen"
    ).selectExpr(
        "upload_id",
        "row_no",
        "product_id",
        "specimen_id",
        "genetics",
        "transform(chosen, place -> tests[place - 1]) AS tests",
        "size(places) - size(array_remove(places, 0)) AS unknown_tests",
        f"{quoted_price('size(chosen)')} AS quote",
    )


def unmatched_intake_files(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return intake files that cannot be quoted because their product is unknown or not configured."""
    unmatched = lookup_join(
        files.where("is_first"), catalog, "product_id", "left"
    ).where("configured IS NOT TRUE")
    return unmatched.selectExpr(
        "upload_id",
        "file_name",
        "product_id",
        "IF(configured IS NULL, 'unknown_product', 'not_configured') AS reason",
    )
