"""SQL expressions that parse and format strings and numbers according to the shop's rules."""

from shedflow.functions.sql import Sql, literal, unique_variable

MONEY = "decimal(18,2)"
WHITESPACE_CHARS = " \t\n\r\0\v"

_OPTIONAL_WHITESPACE = r"[ \t\n\r\x00\x0B]*+"
_PLAIN_WORD = r"[^\x00-\x20<%$()]++"


def remove(text: Sql, pattern: str) -> Sql:
    """Remove all regex matches from the string."""
    return f"regexp_replace({text}, {literal(pattern)}, '')"


def extract(text: Sql, pattern: str, group: int = 1) -> Sql:
    """Extract a capture group from the first regex match, or an empty string if there is no match."""
    return f"regexp_extract({text}, {literal(pattern)}, {group})"


def extract_all(text: Sql, pattern: str, group: int = 1) -> Sql:
    """Extract a capture group from every regex match."""
    return f"regexp_extract_all({text}, {literal(pattern)}, {group})"


def matches(text: Sql, pattern: str) -> Sql:
    """Check whether the entire string matches a regex."""
    return f"({text} RLIKE {literal(rf'\A(?:{pattern})\z')})"


def trimmed(text: Sql) -> Sql:
    """Trim spaces, tabs, LF, CR, NUL and vertical tabs from both ends of the string."""
    return f"btrim({text}, {literal(WHITESPACE_CHARS)})"


def cleaned(text: Sql) -> Sql:
    """Sanitize input as the shop does: strip tags and percent escapes, collapse and trim whitespace. Never null."""
    # Match and restore an unclosed tag, so later opening brackets do not rescan the rest of the string.
    without_tags = f"regexp_replace(coalesce({text}, ''), '<[^>]*+>|(<[^>]*+)', '$1')"
    without_escapes = remove(without_tags, r"%\p{XDigit}{2}")
    normalized = trimmed(
        f"regexp_replace({without_escapes}, {literal(r'[ \t\r\n]+')}, ' ')"
    )
    return f"IF({is_plain(text)}, {text}, {normalized})"


def is_plain(text: Sql) -> Sql:
    """Check whether the string is only single-spaced plain words, a common case that can skip several replacements."""
    return matches(text, rf"{_PLAIN_WORD}(?: {_PLAIN_WORD})*+")


def is_blank(text: Sql) -> Sql:
    """Check whether the string is null, empty or ``'0'``, which the shop also treats as empty."""
    return f"(coalesce({text}, '') IN ('', '0'))"


def whole_number(text: Sql) -> Sql:
    """Parse the string as a bigint of at most 18 digits, or return null if invalid."""
    return f"IF({matches(text, rf'{_OPTIONAL_WHITESPACE}-?\d{{1,18}}{_OPTIONAL_WHITESPACE}')}, CAST({trimmed(text)} AS bigint), NULL)"


def amount(text: Sql) -> Sql:
    """Parse a monetary amount, rounding to cents with ties away from zero, or return null if invalid."""
    is_amount = matches(
        text, rf"{_OPTIONAL_WHITESPACE}-?\d{{1,9}}(?:\.\d+)?{_OPTIONAL_WHITESPACE}"
    )
    return f"IF({is_amount}, {to_money(trimmed(text))}, NULL)"


def to_money(number: Sql) -> Sql:
    """Cast a number to the ``MONEY`` decimal type, rounding to cents."""
    return f"CAST({number} AS {MONEY})"


def total(amounts: Sql) -> Sql:
    """Sum an array of monetary amounts, ignoring null elements."""
    return f"aggregate({amounts}, {to_money('0')}, (_sum, _next) -> {to_money(f'_sum + coalesce({to_money("_next")}, 0)')})"


def format_dollars(number: Sql) -> Sql:
    """Format a monetary amount for display, such as ``$1234.50``."""
    return f"concat('$', CAST({to_money(number)} AS string))"


def full_name(first_name: Sql, last_name: Sql) -> Sql:
    """Join the first and last name with a space, which is kept even when a name is missing."""
    return f"concat(coalesce({first_name}, ''), ' ', coalesce({last_name}, ''))"


def split_and_trim(text: Sql, separator: str) -> Sql:
    """Split on the ``separator`` regex and trim each token, keeping empty tokens."""
    token = unique_variable("piece")
    return (
        f"transform(split({text}, {literal(separator)}), {token} -> {trimmed(token)})"
    )


def strip_trailing_number(value: Sql) -> Sql:
    """Strip the trailing charge from a calculator value: ``(Albino) 30`` becomes ``(Albino)``."""
    return remove(value, r"\s\d++\z")


def bare(value: Sql) -> Sql:
    """Strip the charge and outer parentheses from a calculator value: ``(Albino) 30`` becomes ``Albino``."""
    return f"btrim({strip_trailing_number(value)}, '()')"


def strip_prices(text: Sql) -> Sql:
    """Remove price annotations such as ``($12.00)`` and ``[$12]``."""
    return remove(text, r"\[\$[^\]\n]*+\]|\(\$[^)\n]*+\)")


def strip_parentheses(text: Sql) -> Sql:
    """Remove all parentheses, balanced or not."""
    return f"replace(replace({text}, '('), ')')"


def strip_dangling_parentheses(text: Sql) -> Sql:
    """Remove the `` )`` that the calculator leaves after some entries in a test list."""
    return f"replace({text}, ' )')"
