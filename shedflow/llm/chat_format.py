"""Format conversations as training text with a loss mask, and parse them back, using built-in Spark functions.

Message text is escaped by doubling each backslash and inserting a backslash after the first character of each control
string. Escaped text therefore never contains a control string, regardless of input, and escaping is always reversible.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shedflow.functions.arrays import coalesce_array
from shedflow.functions.sql import Sql, let, literal, unique_variable
from shedflow.functions.text import extract_all

BOS_TOKEN = "<s>"

# Opening and closing turn markers for the standard roles. A custom role name is written between the markers below.
ROLE_MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
ROLE_OPEN = "[ROLE]"
ROLE_CLOSE = "[/ROLE]"
TURN_CLOSE = "[/TURN]"

CONTROL_STRINGS = (
    BOS_TOKEN,
    *(marker for markers in ROLE_MARKERS.values() for marker in markers),
    ROLE_OPEN,
    ROLE_CLOSE,
    TURN_CLOSE,
)

# A regex that starts with a character class scans plain text much faster than one that starts with an alternation.
_CONTROL_PREFIX = (
    f"[{re.escape(''.join(sorted({control[0] for control in CONTROL_STRINGS})))}]"
)
_CONTROL_SUFFIX = "|".join(
    f"(?<={re.escape(control[0])}){re.escape(control[1:])}"
    for control in CONTROL_STRINGS
)
_CONTROL_PATTERN = f"{_CONTROL_PREFIX}(?:{_CONTROL_SUFFIX})"
# Appending to an array copies it, and indexing into a string scans from its start. Working in blocks of this size
# keeps both from taking quadratic time on long conversations.
_BLOCK_SIZE = 512


def format_conversations(
    conversations: DataFrame, train_on_end_marker: bool = False
) -> DataFrame:
    """Replace ``turns``, an array of (role, text) structs, with the ``formatted`` text and its ``loss_spans``.

    Spans are zero-based, end-exclusive code point offsets covering each assistant message, plus its closing marker
    if ``train_on_end_marker`` is set. Null turns, roles and texts are treated as empty. Other columns are preserved,
    except that existing ``formatted`` and ``loss_spans`` columns are overwritten.
    """
    role_cases = " ".join(
        f"WHEN '{role}' THEN array({', '.join(map(literal, markers))})"
        for role, markers in ROLE_MARKERS.items()
    )
    custom_markers = f"array('{ROLE_OPEN}' || {_escape('turn.role')} || '{ROLE_CLOSE}', '{TURN_CLOSE}')"
    formatted_turn = f"array_join(CASE turn.role {role_cases} ELSE {custom_markers} END, {_escape('turn.text')})"
    opening, closing = ROLE_MARKERS["assistant"]
    start = f"stop - length(turn) + {len(opening)}"
    end = "stop" if train_on_end_marker else f"stop - {len(closing)}"
    span = f"IF(startswith(turn, '{opening}'), struct({start} AS start, {end} AS end), NULL)"

    def build_text_and_spans(turns: Sql) -> Sql:
        end_offsets = _cumulative_sums(
            f"transform({turns}, turn -> length(turn))", len(BOS_TOKEN)
        )
        spans = (
            f"array_compact(zip_with({turns}, {end_offsets}, (turn, stop) -> {span}))"
        )
        return f"struct('{BOS_TOKEN}' || array_join({turns}, '') AS formatted, {spans} AS loss_spans)"

    rendered = F.expr(
        let(
            f"transform({coalesce_array('turns')}, turn -> {formatted_turn})",
            build_text_and_spans,
        )
    )
    with_rendered = conversations.withColumn("turns", F.explode(F.array(rendered)))
    return with_rendered.withColumns(
        {name: F.col("turns")[name] for name in ("formatted", "loss_spans")}
    ).drop("turns")


def parse_conversations(formatted: DataFrame) -> DataFrame:
    """Add the ``turns`` parsed from ``formatted``, and the unescaped ``loss_text`` covered by ``loss_spans``."""
    role_cases = " ".join(
        f"WHEN '{opening}' THEN '{role}'" for role, (opening, _) in ROLE_MARKERS.items()
    )

    def parse_turns(segments: Sql) -> Sql:
        role = f"CASE mark {role_cases} WHEN '{ROLE_CLOSE}' THEN {_unescape(f'{segments}[at]')} END AS role"
        turn_struct = f"struct({role}, {_unescape(f'{segments}[at + 1]')} AS text)"
        candidate_turns = f"transform({extract_all('formatted', _CONTROL_PATTERN, 0)}, (mark, at) -> {turn_struct})"
        return f"filter({candidate_turns}, turn -> turn.role IS NOT NULL)"

    def extract_loss_text(blocks: Sql) -> Sql:
        span_blocks = f"transform(sequence(span.start DIV {_BLOCK_SIZE}, span.end DIV {_BLOCK_SIZE}), at -> get({blocks}, int(at)))"
        span_text = f"substr(array_join({span_blocks}, ''), int(span.start % {_BLOCK_SIZE}) + 1, int(span.end - span.start))"
        return f"array_join(transform(loss_spans, span -> {_unescape(span_text)}), '')"

    return formatted.withColumns(
        {
            "turns": F.expr(
                let(f"split(formatted, {literal(_CONTROL_PATTERN)})", parse_turns)
            ),
            "loss_text": F.expr(
                let(
                    extract_all("formatted", f"(?s).{{1,{_BLOCK_SIZE}}}+", 0),
                    extract_loss_text,
                )
            ),
        }
    )


def _escape(text: Sql) -> Sql:
    backslash_escaped = (
        f"replace(coalesce({text}, ''), {literal('\\')}, {literal('\\\\')})"
    )
    return f"regexp_replace({backslash_escaped}, {literal(f'{_CONTROL_PREFIX}(?={_CONTROL_SUFFIX})')}, {literal(r'$0\\')})"


def _unescape(text: Sql) -> Sql:
    return f"regexp_replace({text}, {literal(r'(?s)\\(.)')}, '$1')"


def _cumulative_sums(numbers: Sql, start: int) -> Sql:
    """Return the inclusive prefix sums of ``numbers``, offset by ``start``."""

    def prefix_scan(items: Sql, initial: Sql) -> Sql:
        sums = unique_variable("sums")
        number = unique_variable("number")
        step = f"array_append({sums}, element_at({sums}, -1) + {number})"
        return f"aggregate({items}, CAST(array({initial}) AS array<bigint>), ({sums}, {number}) -> {step})"

    def scan_blocks(values: Sql) -> Sql:
        block_starts = f"sequence(1, greatest(size({values}), 1), {_BLOCK_SIZE})"
        return f"transform({block_starts}, first -> {prefix_scan(f'slice({values}, first, {_BLOCK_SIZE})', '0')})"

    def add_block_offsets(blocks: Sql) -> Sql:
        offsets = prefix_scan(
            f"transform({blocks}, sums -> element_at(sums, -1))", str(start)
        )
        offset_sums = "transform(slice(sums, 2, size(sums)), sum -> base + sum)"
        return f"flatten(array_compact(zip_with({blocks}, {offsets}, (sums, base) -> {offset_sums})))"

    return let(let(numbers, scan_blocks), add_block_offsets)
