"""Parse CSV text stored in a string column.

Every upload has its own header, and its quoting is looser than ``from_csv`` accepts: a cell that
starts with a quote is quoted up to the next unescaped quote or the end of the text, and any other quote or
backslash is literal. The patterns use possessive quantifiers, so long cells cannot overflow the stack.
"""

from shedflow.functions.sql import Sql, literal
from shedflow.functions.text import extract, extract_all, remove

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_TEXT}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'


def split_lines(text: Sql) -> Sql:
    """Split text into lines, ignoring one trailing line break."""
    return f"split({remove(text, r'\r?\n\z')}, {literal(r'\r?\n')})"


def split_records(text: Sql) -> Sql:
    """Split CSV text into non-empty records. Quoted cells may span lines."""
    records = extract_all(f"concat('\\n', {text})", rf"\r?\n({_CELL}(?:,{_CELL})*+)")
    return f"array_remove({records}, '')"


def split_raw_cells(record: Sql) -> Sql:
    """Split a record into cells without unquoting them."""
    regex_cells = extract_all(f"concat(',', {record})", f",({_CELL})")
    return f"""IF(contains({record}, '"'), {regex_cells}, split({record}, ','))"""


def unquote_cell(raw_cell: Sql) -> Sql:
    """Strip a quoted cell's enclosing quotes and unescape doubled quotes. Unquoted cells are unchanged."""
    unescaped = f"""replace({extract(raw_cell, rf'\A"({_QUOTED_TEXT})')}, '""', '"')"""
    suffix = remove(raw_cell, rf'\A"{_QUOTED_TEXT}"?')
    return f"""IF(startswith({raw_cell}, '"'), concat({unescaped}, {suffix}), {raw_cell})"""


def get_cell(cells: Sql, column_no: Sql) -> Sql:
    """Return the unquoted cell at the 1-based ``column_no``, or an empty string if it is missing."""
    return unquote_cell(f"coalesce(get({cells}, CAST({column_no} AS int) - 1), '')")
