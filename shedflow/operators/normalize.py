"""Normalize all three item formats into the specimen and test tables that all reports build on."""

from pyspark.sql import DataFrame

from shedflow.functions.arrays import merge_by_position
from shedflow.functions.slot_keys import SLOT_KEY
from shedflow.functions.sql import Sql, literal
from shedflow.functions.text import cleaned
from shedflow.operators.forms import decode_with_forms
from shedflow.operators.orders import join_line_items, order_view
from shedflow.operators.results import with_results
from shedflow.operators.slots import PLAIN_NAME_RULES
from shedflow.operators.specimens import explode_specimens, with_specimens
from shedflow.sources.shop import Shop
from shedflow.vocabulary import SEX_TEST

SPECIMEN_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    "created_at",
    "product_id",
    "source_format",
    "specimen_id",
    "genetics",
]


def get_all_specimens(shop: Shop, order_filter: Sql = "true") -> DataFrame:
    """Return the specimens of orders matching a predicate on ``order_view``. Forms are decoded as calculators."""
    lines = join_line_items(order_view(shop).where(order_filter), shop.items)
    return explode_specimens(
        with_specimens(decode_with_forms(lines, shop), shop.conventions)
    ).selectExpr(
        "item_id",
        "specimen_no",
        *SPECIMEN_COLUMNS[:-1],
        f"IF(source_format = 'panel', genetics, {cleaned('genetics')}) AS genetics",
        "tests",
        "fields",
        "sex_test",
    )


def explode_specimen_tests(specimens: DataFrame, itemmeta: DataFrame) -> DataFrame:
    """Explode the ``get_all_specimens`` output to one row per slot key, with its plain ``test_name`` and result.

    If multiple tests share a key, the first is kept.
    """
    panel_tests = f"concat(array(NULL), {PLAIN_NAME_RULES.of_panel('tests')})"
    implied_tests = f"array(array(IF(sex_test, {literal(SEX_TEST)}, NULL)))"
    field_tests = merge_by_position(
        f"concat({implied_tests}, reverse({PLAIN_NAME_RULES.layers('fields')}))"
    )
    tests = (
        specimens.selectExpr(
            "*",
            f"posexplode(IF(size(fields) = 0, {panel_tests}, {field_tests})) AS (at, test_name)",
        )
        .where("test_name IS NOT NULL")
        .selectExpr(
            "*", "IF(at = 0, 'M', 'S') AS kind", "greatest(at - 1, 0) AS test_idx"
        )
    )
    return with_results(
        tests.selectExpr(*SLOT_KEY, *SPECIMEN_COLUMNS, "test_name"), itemmeta
    )


def normalized_tests(shop: Shop, order_filter: Sql = "true") -> DataFrame:
    """Return the tests of all orders. Pass a predicate on ``order_view`` to decode only the matching orders."""
    return explode_specimen_tests(get_all_specimens(shop, order_filter), shop.itemmeta)
