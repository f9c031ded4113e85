"""Parse the summary text that the legacy calculator attached to cart lines."""

from functools import partial, reduce

from pyspark.sql import DataFrame

from shedflow.functions.arrays import (
    drop_first,
    group_in_order,
    last_element,
    split_before,
)
from shedflow.functions.sql import Sql, contains_any, literal, project_once
from shedflow.functions.text import extract, trimmed, split_and_trim
from shedflow.vocabulary import Conventions


def split_specimen_blocks(
    cart_lines: DataFrame, conventions: Conventions = Conventions()
) -> DataFrame:
    """Return one block of ``details`` per specimen. Duplicate ids keep their first position and last details."""
    summaries = (
        cart_lines.where(
            f"contains(display_text, {literal(conventions.heading_label)})"
        )
        .selectExpr(
            "cart_line_id",
            project_once(
                lines=f"array_remove({split_and_trim('display_text', r'\n')}, '')"
            ),
        )
        .where(f"contains(get(lines, 0), {literal(conventions.heading_label)})")
    )
    blocks = split_before(
        "lines", lambda line: contains_any(line, conventions.identifier_labels)
    )
    parse_id = partial(_parse_specimen_id, conventions=conventions)
    deduplicated = f"transform({group_in_order(blocks, parse_id)}, repeats -> {last_element('repeats')})"
    return summaries.selectExpr(
        "cart_line_id", f"posexplode({deduplicated}) AS (at, block)"
    ).selectExpr(
        "cart_line_id",
        "at + 1 AS block_no",
        f"{parse_id('block')} AS specimen_id",
        f"{drop_first('block')} AS details",
    )


def allocate_amounts(
    blocks: DataFrame, conventions: Conventions = Conventions()
) -> DataFrame:
    """Allocate each detail line's trailing amount evenly across its comma-separated pieces.

    A line with a missing or zero amount is kept unsplit as piece 0. If the first piece names no test,
    it is dropped from the output but still counts towards the divisor.
    """
    details = blocks.selectExpr(
        "cart_line_id", "block_no", "posexplode(details) AS (detail_idx, line)"
    ).selectExpr("*", project_once(number=extract("line", r"(?<!\d)(\d++)\z")))
    has_no_amount = "number IN ('', '0')"
    pieces = split_and_trim("left(line, length(line) - length(number))", ",")
    return (
        details.selectExpr(
            "*", project_once(pieces=f"IF({has_no_amount}, array(line), {pieces})")
        )
        .selectExpr(
            "*",
            f"IF({has_no_amount}, NULL, CAST(number AS double) / size(pieces)) AS share",
        )
        .selectExpr("*", "posexplode(pieces) AS (piece_idx, piece)")
        .where(
            f"share IS NULL OR piece_idx > 0 OR {contains_any('piece', conventions.test_labels())}"
        )
        .selectExpr(
            "cart_line_id",
            "block_no",
            "detail_idx + 1 AS detail_no",
            "IF(share IS NULL, 0, piece_idx + 1) AS piece_no",
            "piece",
            "share",
        )
    )


def _parse_specimen_id(block: Sql, conventions: Conventions) -> Sql:
    """Strip identifier labels from the block's first line, longest first since one label may contain another."""
    labels = sorted(conventions.identifier_labels, key=len, reverse=True)
    return trimmed(
        reduce(
            lambda line, label: f"replace({line}, {literal(label)})",
            labels,
            f"{block}[0]",
        )
    )
