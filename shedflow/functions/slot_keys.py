"""Build and parse slot keys. A slot identifies one test of one specimen of one order item.

``kind`` is ``M`` for the main test of a calculator specimen and ``S`` otherwise. Specimen numbers are
1-based and test indexes are 0-based. The key has two formats: ``7-S_1_0`` on worksheets, and the meta key
``_sub_test_result_1_0`` of item 7 in the store.
"""

from shedflow.functions.sql import Sql
from shedflow.functions.text import matches

SLOT_KEY = ["item_id", "kind", "specimen_no", "test_idx"]

UNIQUE_ID: Sql = "concat(item_id, '-', kind, '_', specimen_no, '_', test_idx)"
RESULT_META_KEY: Sql = (
    "concat(IF(kind = 'M', '_main', '_sub'), '_test_result_', specimen_no, '_', test_idx)"
)


def is_unique_id(text: Sql) -> Sql:
    """Check whether the string is a valid worksheet key with a positive item ID."""
    return matches(text, r"(?!0+-)\d{1,18}-[MS]_\d{1,9}_\d{1,9}")


def parse_unique_id(unique_id: Sql) -> dict[str, Sql]:
    """Parse a string that satisfies ``is_unique_id`` into the slot key columns."""
    return {
        "item_id": f"CAST(substring_index({unique_id}, '-', 1) AS bigint)",
        "kind": f"IF(contains({unique_id}, 'M'), 'M', 'S')",
        **_parse_positions(unique_id),
    }


def has_result_prefix(key: Sql) -> Sql:
    """Check for a result meta key prefix. This cheap prefilter can be pushed down to the table scan."""
    return f"(startswith({key}, '_main_test_result_') OR startswith({key}, '_sub_test_result_'))"


def is_result_meta_key(key: Sql) -> Sql:
    """Check whether a meta key identifies a result."""
    return f"({has_result_prefix(key)} AND {matches(key, r'_(?:main|sub)_test_result(?:_(?:0|[1-9]\d{0,8})){2}')})"


def parse_result_meta_key(key: Sql) -> dict[str, Sql]:
    """Parse a meta key that satisfies ``is_result_meta_key`` into the slot key columns, excluding ``item_id``."""
    return {
        "kind": f"IF(startswith({key}, '_main'), 'M', 'S')",
        **_parse_positions(key),
    }


def _parse_positions(key: Sql) -> dict[str, Sql]:
    return {
        "specimen_no": f"try_cast(substring_index(substring_index({key}, '_', -2), '_', 1) AS int)",
        "test_idx": f"try_cast(substring_index({key}, '_', -1) AS int)",
    }
