"""Parse rows from SQL dump files using regular expressions. The SQL is never executed.

All quantifiers in the patterns are possessive, so statements of any length are parsed in linear time.
"""

import re
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from shedflow import schemas
from shedflow.functions.sql import Sql, contains_any, let, literal, project_once
from shedflow.functions.text import extract, extract_all, matches, remove
from shedflow.sources.uploads import spread, uploads_of_type

# Target table for each file role, in load order.
ROLE_TABLES = {
    "posts": "posts",
    "postmeta": "postmeta",
    "items": "order_items",
    "itemmeta": "order_itemmeta",
}

# File name substrings that determine the file role; the first match wins.
ROLE_MARKERS = {
    "wc_orders_itemmeta": "itemmeta",
    "wc_orders_items": "items",
    "wc_orders_postmeta": "postmeta",
    "wc_orders_posts": "posts",
}

# Backslash escape sequences in string literals. Any other escaped character is taken literally.
ESCAPES = {"0": "\0", "b": "\b", "n": "\n", "r": "\r", "t": "\t", "Z": "\x1a"}

_SOURCE_COLUMNS = ("delivery_no", "file_role", "file_name", "upload_id", "statement_no")
_NULLABLE_COLUMNS = ("meta_key", "meta_value")
_BACKSLASH = "\\"
_QUOTE = literal("'")
_ZERO_DATETIME = literal("'0000-00-00 00:00:00'")

_STATEMENT_END = r";[^\S\n]*+(?:\n|\z)"
_LEADING_COMMENTS = r"\A(?:\s++|--[^\n]*+)*+"
_IDENTIFIER_PATTERN = r"\s*+`[^`]++`\s*+"
_INSERT_PREFIX_PATTERN = rf"\A(?i:INSERT\s++INTO){_IDENTIFIER_PATTERN}(?:\(({_IDENTIFIER_PATTERN}(?:,{_IDENTIFIER_PATTERN})*+)\)\s*+)?+(?i:VALUES)"
_LITERAL_PATTERN = r"(?:'(?:[^'\\]++|\\(?s:.)|'')*+'|-?\d++|(?i:NULL))"


def dump_files(uploads: DataFrame) -> DataFrame:
    """Return the parts of dump uploads that belong to a delivery, each with a ``file_role`` or a file name ``problem``."""
    is_sql = f"file_name RLIKE {literal(r'(?i)\.sql\z')}"
    cases = " ".join(
        f"WHEN file_name RLIKE '(?i){marker}' THEN '{role}'"
        for marker, role in ROLE_MARKERS.items()
    )
    problem = f"CASE WHEN NOT {is_sql} THEN 'bad_extension' WHEN file_role IS NULL THEN 'unknown_name' END"
    return (
        uploads_of_type(uploads, "dump")
        .where("delivery_no IS NOT NULL")
        .selectExpr("*", f"CASE WHEN NOT {is_sql} THEN NULL {cases} END AS file_role")
        .selectExpr("*", f"{problem} AS problem")
    )


def parse_dump_rows(files: DataFrame) -> DataFrame:
    """Parse INSERT statements into rows of string ``cells``, in table column order.

    An INSERT with malformed syntax, the wrong columns or an invalid value is rejected as a whole.
    It produces a single row with null ``cells`` and the statement text in ``bad_statement``.
    """
    is_valid = f"forall(tuples, tuple -> array_min(zip_with(tuple, columns, (v, c) -> {_is_valid_literal('v', 'c')}))) IS TRUE"
    cells = f"transform(IF(sound, tuples, NULL), tuple -> zip_with(tuple, columns, (v, c) -> {_parse_literal('v', 'c')}))"
    return (
        _with_value_tuples(_extract_inserts(files))
        .selectExpr("*", project_once(sound=is_valid))
        .selectExpr("*", "IF(sound, NULL, statement) AS bad_statement")
        .selectExpr(
            *_SOURCE_COLUMNS,
            "bad_statement",
            f"posexplode_outer({cells}) AS (row_no, cells)",
        )
    )


def _extract_inserts(files: DataFrame) -> DataFrame:
    return (
        files.where("file_role IS NOT NULL")
        .selectExpr(
            "*",
            f"posexplode(split(text, {literal(_STATEMENT_END)})) AS (statement_idx, chunk)",
        )
        .selectExpr("*", "int(skipped + statement_idx) AS statement_no")
        .selectExpr(
            *_SOURCE_COLUMNS, project_once(statement=remove("chunk", _LEADING_COMMENTS))
        )
        .where(f"statement RLIKE {literal(r'\A(?i:INSERT)')}")
        .transform(spread, files, "statement_no", together=1)
    )


def _with_value_tuples(inserts: DataFrame) -> DataFrame:
    """Add the table's ``columns`` and the statement's literals as ``tuples`` in column order (null if malformed)."""
    is_well_formed = _case_by_role(
        lambda columns: matches("statement", _insert_pattern(len(columns)))
    )
    column_list = f"translate({extract('statement', _INSERT_PREFIX_PATTERN)}, '{ascii_uppercase}', '{ascii_lowercase}')"
    column_names = extract_all(column_list, "`([^`]++)`")
    values = f"IF({is_well_formed}, {extract_all(remove('statement', _INSERT_PREFIX_PATTERN), _LITERAL_PATTERN, 0)}, NULL)"
    positions = """IF(size(listed) = 0, sequence(1, size(columns)),
                   transform(columns, c -> CAST(array_position(listed, c.name) AS int)))"""
    is_complete = "values IS NOT NULL AND size(listed) IN (0, size(columns)) AND NOT array_contains(places, 0)"
    ordered_tuples = """transform(sequence(0, size(values) - 1, size(columns)), start ->
        transform(places, place -> values[start + place - 1]))"""
    return (
        inserts.selectExpr(
            "*",
            project_once(
                columns=_case_by_role(_column_specs_sql),
                listed=column_names,
                values=values,
            ),
        )
        .selectExpr("*", project_once(places=positions))
        .selectExpr(
            "*", project_once(tuples=f"IF({is_complete}, {ordered_tuples}, NULL)")
        )
    )


def _case_by_role(build_expr: Callable[[dict[str, str]], Sql]) -> Sql:
    cases = (
        f"WHEN '{role}' THEN {build_expr(schemas.TABLE_SCHEMAS[table])}"
        for role, table in ROLE_TABLES.items()
    )
    return f"CASE file_role {' '.join(cases)} END"


def _column_specs_sql(columns: dict[str, str]) -> Sql:
    specs = (
        f"struct('{name}' AS name, '{data_type}' AS kind, {name in _NULLABLE_COLUMNS} AS nullable)"
        for name, data_type in columns.items()
    )
    return f"array({', '.join(specs)})"


def _insert_pattern(num_columns: int) -> str:
    row_pattern = rf"\s*+\(\s*+{_LITERAL_PATTERN}\s*+(?:,\s*+{_LITERAL_PATTERN}\s*+){{{num_columns - 1}}}+\)\s*+"
    return rf"{_INSERT_PREFIX_PATTERN}{row_pattern}(?:,{row_pattern})*+"


def _is_valid_literal(value: Sql, column: Sql) -> Sql:
    is_timestamp = matches(value, r"'(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'")
    return f"""CASE {column}.kind
        WHEN 'string' THEN startswith({value}, {_QUOTE}) OR ({column}.nullable AND {matches(value, "(?i)NULL")})
        WHEN 'bigint' THEN try_cast({value} AS bigint) IS NOT NULL
        WHEN 'int' THEN try_cast({value} AS int) IS NOT NULL
        ELSE {value} = {_ZERO_DATETIME} OR ({is_timestamp} AND try_cast({_strip_quotes(value)} AS timestamp_ntz) IS NOT NULL) END"""


def _parse_literal(value: Sql, column: Sql) -> Sql:
    return f"""CASE {column}.kind
        WHEN 'string' THEN IF(startswith({value}, {_QUOTE}), {_unescape(_strip_quotes(value))}, NULL)
        WHEN 'timestamp_ntz' THEN IF({value} = {_ZERO_DATETIME}, NULL, {_strip_quotes(value)})
        ELSE CAST(CAST({value} AS bigint) AS string) END"""


def _strip_quotes(quoted: Sql) -> Sql:
    return f"substr({quoted}, 2, length({quoted}) - 2)"


def _unescape(text: Sql) -> Sql:
    """Decode escape sequences. Split on escaped backslashes first, so every remaining backslash starts an escape."""
    part_expr = "part"
    for code, character in ESCAPES.items():
        part_expr = (
            f"replace({part_expr}, {literal(_BACKSLASH + code)}, {literal(character)})"
        )
    part_expr = f"""regexp_replace({part_expr}, {literal(r"(?s)[\\'](.)")}, '$1')"""

    def unescape_if_needed(raw: Sql) -> Sql:
        parts = f"transform(split({raw}, {literal(re.escape(2 * _BACKSLASH))}), part -> {part_expr})"
        return f"IF({contains_any(raw, (_BACKSLASH, "'"))}, array_join({parts}, {literal(_BACKSLASH)}), {raw})"

    return let(text, unescape_if_needed)
