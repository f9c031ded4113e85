"""Extract test options from the legacy calculator's JSON settings.

The JSON is parsed one level at a time, with each child read as a string. This needs no session config, keeps the
last value for duplicate keys, and tolerates unrelated content. The string ``"[1]"`` and the array ``[1]`` would
look identical when read this way, so every string and key is first prefixed with a marker.
"""

from pyspark.sql import DataFrame

from shedflow.functions.sql import Sql, let, literal, project_once
from shedflow.sources.uploads import uploads_of_type

# JSON path to the option groups, and the group index for each option type.
GROUPS_PATH = ("calculators", 0, "ccb_fields", 1, "groupElements")
OPTION_GROUPS = {"maintest": 3, "subtest": 4}

_MARKER = "~"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_UNLIMITED = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
}


def option_files(uploads: DataFrame) -> DataFrame:
    """Parse each options upload into option arrays. Uploads with no options get a ``problem``, so none is silently lost."""
    # The parser stops after the first JSON value. To detect trailing content, wrap the text in an array
    # whose second element must be a sentinel containing the text's own hash.
    wrapped_json = """concat('[', text, ',{"seal":"', md5(text), '"}]')"""
    marked_json = f"regexp_replace({wrapped_json}, {literal(_JSON_STRING_PATTERN)}, {literal(f'"{_MARKER}$1')})"
    # Listing only the required field in the schema lets the parser skip other settings at any nesting depth.
    parsed = _parse_json(
        marked_json,
        "[",
        f"array<struct<`{_MARKER}{GROUPS_PATH[0]}`: string, `{_MARKER}seal`: string>>",
    )
    groups = _extract_json_path(
        f"opened[0].`{_MARKER}{GROUPS_PATH[0]}`", *GROUPS_PATH[1:]
    )
    option_arrays = {
        option_type: _parse_json_array(_extract_json_path("groups", index, "options"))
        for option_type, index in OPTION_GROUPS.items()
    }
    has_options = " OR ".join(
        f"size({option_type}) > 0" for option_type in option_arrays
    )
    return (
        uploads_of_type(uploads, "options")
        .selectExpr(
            "upload_id", "file_name", project_once(seal="md5(text)", opened=parsed)
        )
        .selectExpr(
            "*",
            f"get(opened, 1).`{_MARKER}seal` <=> concat('{_MARKER}', seal) AS is_readable",
        )
        .selectExpr("*", project_once(groups=f"IF(is_readable, {groups}, NULL)"))
        .selectExpr("*", project_once(**option_arrays))
        .selectExpr(
            *("upload_id", "file_name", *option_arrays),
            f"CASE WHEN {has_options} THEN NULL WHEN is_readable THEN 'no_options' ELSE 'unreadable' END AS problem",
        )
    )


def legacy_options(files: DataFrame) -> DataFrame:
    """Explode ``option_files`` output into one row per option. ``option_text`` is null for non-string JSON values."""
    stack_args = ", ".join(
        f"{literal(option_type)}, {option_type}" for option_type in OPTION_GROUPS
    )
    raw_text = _extract_json_path("choice", "optionText")
    text = let(
        raw_text,
        lambda value: f"IF(startswith({value}, '{_MARKER}'), substr({value}, 2), NULL)",
    )
    return (
        files.selectExpr(
            "upload_id",
            f"stack({len(OPTION_GROUPS)}, {stack_args}) AS (option_type, choices)",
        )
        .selectExpr("upload_id", "option_type", "posexplode(choices) AS (at, choice)")
        .selectExpr(
            "upload_id", "option_type", "at + 1 AS option_no", f"{text} AS option_text"
        )
    )


def _extract_json_path(value: Sql, *path: str | int) -> Sql:
    for segment in path:
        if isinstance(segment, int):
            value = f"get({_parse_json_array(value)}, {segment})"
        else:
            value = f"{_parse_json(value, '{', f'struct<`{_MARKER}{segment}`: string>')}.`{_MARKER}{segment}`"
    return value


def _parse_json_array(value: Sql) -> Sql:
    return _parse_json(value, "[", "array<string>")


def _parse_json(value: Sql, opening_char: str, schema: str) -> Sql:
    options = ", ".join(
        literal(part) for option in _STRICT_JSON_OPTIONS.items() for part in option
    )
    parser_args = f"'{schema}', map({options})"
    return let(
        value,
        lambda text: f"IF(startswith({text}, '{opening_char}'), from_json({text}, {parser_args}), NULL)",
    )
