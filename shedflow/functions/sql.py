"""Quoting and variable binding for SQL expressions."""

import datetime
import itertools
import re
from collections.abc import Callable, Iterable

type Sql = str

_NEEDS_ESCAPE = re.compile(r"[\x00-\x1f]|\$(?=\{)")
_variable_counter = itertools.count()


def literal(value: str | int | datetime.date) -> Sql:
    """Format a value as a SQL literal. Strings are escaped, so user input is safe to pass."""
    if isinstance(value, datetime.date):
        return f"DATE '{value:%Y-%m-%d}'"
    if isinstance(value, int):
        return str(value)
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return (
        "'" + _NEEDS_ESCAPE.sub(lambda match: f"\\u{ord(match[0]):04x}", escaped) + "'"
    )


def is_in(value: Sql, choices: Iterable[str | int]) -> Sql:
    """Check whether the value equals any of the given constants."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def contains_any(text: Sql, substrings: Iterable[str]) -> Sql:
    """Check whether the string contains any of the given substrings."""
    return (
        "("
        + " OR ".join(
            f"contains({text}, {literal(substring)})" for substring in substrings
        )
        + ")"
    )


def unique_variable(prefix: str) -> Sql:
    """Generate a lambda variable name that does not shadow a column or an enclosing variable."""
    return f"_{prefix}{next(_variable_counter)}"


def let(value: Sql, body: Callable[[Sql], Sql]) -> Sql:
    """Bind ``value`` to a variable so it is evaluated once, however often ``body`` references it.

    Spark does not eliminate common subexpressions inside lambdas, so an expensive expression would
    otherwise be recomputed for every array element.
    """
    name = unique_variable("value")
    return f"transform(array({value}), {name} -> {body(name)})[0]"


def project_once(**columns: Sql) -> Sql:
    """Build a ``selectExpr`` expression that adds the named columns, evaluating each exactly once per row.

    Catalyst inlines a plain projection into downstream filters and lambdas, but does not inline a generator.
    """
    return f"inline(array(struct({', '.join(f'{value} AS {name}' for name, value in columns.items())})))"
