"""Explode specimens into slots: one row per ordered test.

A calculator stores tests as display text, such as ``(Ashveil ($12.00), Gildback) 24``, and each of
the shop's documents parses that text differently. A ``Reading`` defines one set of parsing rules.
Stored results are keyed by position, so an omitted test still occupies its index.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shedflow.functions.sql import Sql, let, literal, is_in
from shedflow.functions.text import (
    bare,
    cleaned,
    is_blank,
    is_plain,
    remove,
    trimmed,
    strip_parentheses,
    strip_prices,
    strip_dangling_parentheses,
    strip_trailing_number,
)
from shedflow.vocabulary import SEX_TEST, TEST_ROLES

type Rule = Callable[[Sql], Sql]


def _identity(text: Sql) -> Sql:
    return text


@dataclass(frozen=True)
class Reading:
    """Rules for parsing tests for one document type.

    ``main`` extracts the text of a main field and ``pieces`` splits a list field into elements. Each
    value is then transformed by ``piece`` and omitted if it matches ``omit``. Panel tests are transformed
    by ``panel_test``, and ``omit`` applies to them only if ``omit_in_panels`` is set. ``sex_test`` adds
    the test implied by the sex-test product.
    """

    main: Rule
    pieces: Rule
    piece: Rule = _identity
    omit: Rule | None = None
    panel_test: Rule = _identity
    omit_in_panels: bool = False
    sex_test: bool = False

    def of_panel(self, tests: Sql) -> Sql:
        """Parse a panel specimen's tests. Omitted tests become null to preserve indexes."""
        texts = _transform_texts(tests, self.panel_test)
        return self._omitting(texts) if self.omit_in_panels else texts

    def of_field(self, field: Sql) -> Sql:
        """Parse the tests in a main or list field. Omitted tests become null to preserve indexes."""
        value = f"{field}.value"
        texts = f"IF({is_main_field(field)}, array({self.main(value)}), {self.pieces(value)})"
        return self._omitting(_transform_texts(texts, self.piece))

    def by_position(self, field: Sql) -> Sql:
        """Align ``of_field`` to positions shared by all fields: the main test is at 0 and lists start at 1."""
        return f"concat(IF({is_main_field(field)}, array(), array(CAST(NULL AS string))), {self.of_field(field)})"

    def layers(self, fields: Sql) -> Sql:
        """Return the ``by_position`` array of each test field, ready to be merged by position."""
        return f"transform(filter({fields}, f -> {is_test_field('f')}), f -> {self.by_position('f')})"

    def _omitting(self, texts: Sql) -> Sql:
        return (
            f"transform({texts}, t -> IF({self.omit('t')}, NULL, t))"
            if self.omit
            else texts
        )


def is_main_field(field: Sql) -> Sql:
    """Check whether a calculator field holds the main test."""
    return f"({field}.role = 'main')"


def is_test_field(field: Sql) -> Sql:
    """Check whether a calculator field holds the main test or a list of tests."""
    return is_in(f"{field}.role", TEST_ROLES)


def _transform_texts(texts: Sql, rule: Rule) -> Sql:
    return texts if rule is _identity else f"transform({texts}, t -> {rule('t')})"


def _is_empty(text: Sql) -> Sql:
    return f"{text} = ''"


def _list_text(value: Sql) -> Sql:
    return strip_dangling_parentheses(bare(value))


def _list_pieces(value: Sql) -> Sql:
    return f"split({_list_text(value)}, ',')"


def _label_pieces(value: Sql) -> Sql:
    return let(
        _list_pieces(value),
        lambda elements: f"IF({elements} = array(''), array(), {elements})",
    )


def _report_pieces(value: Sql) -> Sql:
    return let(
        f"split({strip_dangling_parentheses(strip_trailing_number(value))}, ',')",
        lambda elements: f"IF(size({elements}) > 1, {elements}, array_remove(array(replace({elements}[0], '()')), ''))",
    )


def _report_main(value: Sql) -> Sql:
    return let(bare(value), lambda text: f"IF({text} = '', NULL, {text})")


def _strip_prices(value: Sql) -> Sql:
    return trimmed(strip_prices(strip_trailing_number(value)))


def _export_pieces(value: Sql) -> Sql:
    return f"split({strip_dangling_parentheses(_strip_prices(value))}, ',')"


def _export_cell(text: Sql) -> Sql:
    return trimmed(strip_parentheses(text))


def _plain_name(text: Sql, shown: Rule = _identity) -> Sql:
    before_price = strip_parentheses(remove(shown(text), r"(?s)[(\[]\$.*"))
    return f"IF({is_plain(text)}, {text}, {let(before_price, cleaned)})"


# Trim list elements, keep their price text and omit blanks.
WORKSHEET_RULES = Reading(
    _list_text,
    lambda value: _transform_texts(_list_pieces(value), trimmed),
    omit=is_blank,
)
# Leave values untrimmed and omit empty ones.
STAFF_RULES = Reading(
    bare, _list_pieces, omit=_is_empty, panel_test=cleaned, sex_test=True
)
# Keep every element, including empty ones.
CUSTOMER_RULES = Reading(
    bare, lambda value: f"split({bare(value)}, ',')", panel_test=cleaned
)
# Keep every element, unless the whole list is empty.
LABEL_RULES = Reading(bare, _label_pieces, sex_test=True)
# Keep a list's outer parentheses, and omit an empty element only if it is the sole element.
REPORT_RULES = Reading(_report_main, _report_pieces, panel_test=cleaned, sex_test=True)
# Strip price tags and parentheses from names.
EXPORT_RULES = Reading(
    _strip_prices,
    _export_pieces,
    piece=_export_cell,
    omit=_is_empty,
    panel_test=_export_cell,
    omit_in_panels=True,
)
# Normalize names for comparison across formats: truncate at the first price tag, strip parentheses and clean.
PLAIN_NAME_RULES = Reading(
    bare,
    _list_pieces,
    piece=_plain_name,
    omit=is_blank,
    panel_test=lambda test: _plain_name(test, shown=cleaned),
    omit_in_panels=True,
    sex_test=True,
)


def specimen_slots(rules: Reading, specimen: str = "", **extra_fields: Sql) -> Sql:
    """Build a specimen's ordered slots as ``array<struct<kind, test_idx, test, ...>>``.

    ``specimen`` names the struct containing ``tests`` and ``fields``; leave it empty if they are top-level columns.
    ``extra_fields`` adds struct fields, which may reference ``origin``: the test's ``source`` (``panel``, ``main``,
    ``list`` or ``sex``), the ``role`` and ``field_idx`` of its field if it has one, and all of that field's ``tests``.
    """
    tests, fields = (
        f"{specimen}.{name}" if specimen else name for name in ("tests", "fields")
    )
    null_field_attrs = "CAST(NULL AS string) AS role, CAST(NULL AS int) AS field_idx"
    panel_origin = f"struct('panel' AS source, {null_field_attrs}, {rules.of_panel(tests)} AS tests)"
    field_origins = f"""transform({fields}, (f, field_idx) -> IF({is_test_field("f")}, struct(
        IF({is_main_field("f")}, 'main', 'list') AS source, f.role, field_idx,
        {rules.of_field("f")} AS tests), NULL))"""
    sex_origin = f"struct('sex' AS source, {null_field_attrs}, array({literal(SEX_TEST)}) AS tests)"
    calculator_origins = (
        f"concat({field_origins}, array(IF(sex_test, {sex_origin}, NULL)))"
        if rules.sex_test
        else field_origins
    )
    slot_fields = ", ".join(
        ["IF(origin.source IN ('main', 'sex'), 'M', 'S') AS kind", "test_idx", "test"]
        + [f"{value} AS {name}" for name, value in extra_fields.items()]
    )
    origins = f"IF(size({fields}) = 0, array({panel_origin}), filter({calculator_origins}, o -> o IS NOT NULL))"
    all_slots = f"flatten(transform({origins}, origin -> transform(origin.tests, (test, test_idx) -> struct({slot_fields}))))"
    return f"filter({all_slots}, slot -> slot.test IS NOT NULL)"


def explode_slots(items: DataFrame, rules: Reading, **extra_cols: Sql) -> DataFrame:
    """Explode the output of ``with_specimens`` into one row per slot, with its specimen's number and id.

    ``row_no`` numbers each item's slots from 1. ``extra_cols`` adds columns computed from the ``specimen`` and the
    slot's ``origin``.
    """
    slots = specimen_slots(
        rules,
        "specimen",
        specimen_no="at + 1",
        specimen_id="specimen.specimen_id",
        **extra_cols,
    )
    item_slots = f"flatten(transform(specimens, (specimen, at) -> {slots}))"
    return items.selectExpr(
        "*", f"posexplode({item_slots}) AS (row_idx, row)"
    ).selectExpr("* EXCEPT (row_idx, row)", "row_idx + 1 AS row_no", "row.*")
