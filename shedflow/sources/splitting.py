"""Read text files of any size in parallel, as *parts* that contain only complete records.

Spark gives each task the lines of one input split, but the task cannot know how many records precede it or whether
it starts inside a quoted cell. Each task therefore groups its lines into *chunks* and computes record boundary stats
for every possible starting state. A window over these stats, one row per chunk, then resolves each chunk's actual
state and first record number. The complete records inside a chunk become a part without being shuffled. Only
records that touch a chunk boundary are shuffled, to be reassembled from their fragments.
"""

import itertools
import sys
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from shedflow.functions.sql import Sql, literal
from shedflow.functions.text import WHITESPACE_CHARS
from shedflow.operators.joins import lookup_join
from shedflow.sources.scratch import materialize_to_parquet

# Serialize this module with each task so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 1 << 20
FILE_KEY: Sql = "xxhash64(_metadata.file_path) AS file"

_CHUNK_KEY = ["file", "split", "serial"]
# Matches a CSV line that starts outside quotes and ends inside a quoted cell.
_UNCLOSED_QUOTE_PATTERN = r'^(?:(?:"(?:[^"]|"")*")?(?:[^,"][^,]*)?,)*"(?:[^"]|"")*\z'
_CHUNK_STATS_TYPE = pa.struct(
    {
        "records": pa.int64(),
        "first_end": pa.int32(),
        "last_end": pa.int32(),
        "in_quotes": pa.bool_(),
    }
)
_CHUNK_SCHEMA = pa.schema(
    dict.fromkeys(_CHUNK_KEY, pa.int64())
    | {"text": pa.string(), "is_padding": pa.bool_()}
    | dict.fromkeys(("at_start", "between_cells", "within_quotes"), _CHUNK_STATS_TYPE)
)


class RecordSyntax(NamedTuple):
    """Rules for splitting a text file into records.

    A record ends at a line that matches ``last_line`` and, if ``quotes`` is set, does not end inside a quoted CSV cell.
    ``trimmed`` strips the file's leading and trailing whitespace. ``header`` starts every part with the first record.
    """

    last_line: str
    header: bool = False
    quotes: bool = False
    trimmed: bool = False


def read_parts(
    lines: DataFrame,
    files: DataFrame,
    syntax: RecordSyntax,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Split the text scan ``lines`` into parts and return one row per part, joined to ``files`` on ``FILE_KEY``.

    Each part has a ``part_no`` (the index of its first record), its ``text``, and the number of earlier records that
    the text omits (``skipped``). Every file, even an empty one, has a part flagged ``is_first``. A missing final
    newline is added. No value is larger than the header plus one chunk or one record.
    """
    keyed_lines = lines.selectExpr(
        FILE_KEY,
        "_metadata.file_block_start AS split",
        r"make_valid_utf8(value) || '\n'",
    )
    chunk_batches = partial(_split_into_chunks, syntax=syntax, chunk_bytes=chunk_bytes)
    chunks = materialize_to_parquet(
        keyed_lines.mapInArrow(chunk_batches, from_arrow_schema(_CHUNK_SCHEMA))
    )
    boundaries = materialize_to_parquet(_resolve_chunk_boundaries(chunks.drop("text")))

    fragments_expr = "stack(2, before, left(bytes, first_end), before + records, substr(bytes, last_end + 1)) AS (part_no, piece)"
    concat_expr = "array_join(sort_array(collect_list(struct(split, serial, string(piece) AS piece))).piece, '') AS text"
    fragments = (
        _with_chunk_bytes(boundaries, chunks)
        .selectExpr(*_CHUNK_KEY, fragments_expr)
        .where("length(piece) > 0")
    )
    boundary_records = materialize_to_parquet(
        fragments.groupBy("file", "part_no").agg(expr(concat_expr))
    )

    first_parts = materialize_to_parquet(
        files.join(
            boundary_records.where("part_no = 0").drop("part_no"), "file", "left"
        ).fillna("", ["text"])
    )
    headers = first_parts.selectExpr(
        "* EXCEPT (text)", f"{'text' if syntax.header else literal('')} AS header"
    )
    interior_parts = _with_chunk_bytes(
        lookup_join(boundaries.where("last_end > first_end"), headers, "file"), chunks
    ).selectExpr(
        *headers.columns,
        "before + 1 AS part_no",
        "string(substr(bytes, first_end + 1, last_end - first_end)) AS text",
    )
    remaining_parts = interior_parts.unionByName(
        lookup_join(boundary_records.where("part_no > 0"), headers, "file")
    )
    file_columns = files.drop("file").columns
    return first_parts.selectExpr(
        *file_columns, "0L AS part_no", "true AS is_first", "0L AS skipped", "text"
    ).union(
        remaining_parts.selectExpr(
            *file_columns,
            "part_no",
            "false",
            f"part_no - {int(syntax.header)}",
            "header || text",
        )
    )


def _resolve_chunk_boundaries(chunk_stats: DataFrame) -> DataFrame:
    """Select the boundary stats that match each chunk's actual starting state.

    Also adds the number of preceding records (``before``) and flags the chunks where the file's leading or trailing
    whitespace must be trimmed (``trims_start``, ``trims_end``).

    A chunk either resets the quote state to a fixed value, preserves it or toggles it. The state after a chunk is
    therefore the state at the most recent reset, flipped once for every toggle since.
    """
    file_window = "PARTITION BY file ORDER BY split, serial"
    running_window = f"OVER ({file_window} ROWS UNBOUNDED PRECEDING)"
    non_padding_count = "count_if(is_padding IS NOT TRUE)"
    return (
        chunk_stats.selectExpr(
            "*",
            f"{non_padding_count} {running_window} AS filled",
            f"{non_padding_count} OVER (PARTITION BY file) AS all_filled",
        )
        .where("is_padding IS NOT TRUE OR filled BETWEEN 1 AND all_filled - 1")
        .selectExpr(
            *_CHUNK_KEY,
            "is_padding IS FALSE AND filled = 1 AS trims_start",
            "is_padding IS FALSE AND filled = all_filled AS trims_end",
            "IF(trims_start, at_start, between_cells) AS outside",
            "within_quotes AS inside",
        )
        .selectExpr(
            "*",
            f"count_if(outside.in_quotes AND NOT inside.in_quotes) {running_window} % 2 = 1 AS swapped",
        )
        .selectExpr(
            "*",
            "IF(outside.in_quotes = inside.in_quotes, outside.in_quotes != swapped, NULL) AS fixed",
        )
        .selectExpr(
            "*",
            f"coalesce(last(fixed, true) {running_window}, false) != swapped AS leaves_quotes",
        )
        .selectExpr(
            "*",
            f"IF(lag(leaves_quotes) OVER ({file_window}), inside, outside) AS notes",
        )
        .selectExpr(
            "*", f"sum(notes.records) {running_window} - notes.records AS before"
        )
        .select(*_CHUNK_KEY, "trims_start", "trims_end", "before", "notes.*")
    )


def _with_chunk_bytes(boundaries: DataFrame, chunks: DataFrame) -> DataFrame:
    text_df = chunks.select(*_CHUNK_KEY, "text").join(boundaries, _CHUNK_KEY)
    for trim_flag, side in {"trims_start": "LEADING", "trims_end": "TRAILING"}.items():
        text_df = text_df.withColumn(
            "text",
            expr(
                f"IF({trim_flag}, trim({side} {literal(WHITESPACE_CHARS)} FROM text), text)"
            ),
        )
    return text_df.selectExpr(*boundaries.columns, "binary(text) AS bytes")


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], syntax: RecordSyntax, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    chunk_counter = itertools.count()
    for batch in batches:
        files, splits, lines = batch[0].to_numpy(), batch[1].to_numpy(), batch[2]
        chunk_indices = (
            np.cumsum(pc.binary_length(lines).to_numpy(), dtype=np.int64) // chunk_bytes
        )
        starts = 1 + np.flatnonzero(
            np.diff(files) | np.diff(splits) | np.diff(chunk_indices)
        )
        chunks = [
            (
                files[start],
                splits[start],
                next(chunk_counter),
                *_build_chunk(lines[start:stop], syntax),
            )
            for start, stop in itertools.pairwise([0, *starts, len(lines)])
        ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(chunks, pa.struct(_CHUNK_SCHEMA))
        )


def _build_chunk(lines: pa.Array, syntax: RecordSyntax) -> tuple:
    """Return a chunk's text, a whitespace-only flag (None if trimming is off) and stats for its three starting states."""
    text = pc.binary_join(
        pa.ListArray.from_arrays([0, len(lines)], lines), pa.scalar("", lines.type)
    )[0].as_py()
    unquoted_stats, quoted_stats = _notes(lines, syntax)
    if not syntax.trimmed:
        return text, None, unquoted_stats, unquoted_stats, quoted_stats
    trimmed_lines = pc.utf8_ltrim(lines, WHITESPACE_CHARS)
    start = pc.index(pc.not_equal(trimmed_lines, ""), True).as_py()
    if start < 0 or text[0] not in WHITESPACE_CHARS:
        return text, start < 0, unquoted_stats, unquoted_stats, quoted_stats
    file_start_stats, _ = _notes(
        pa.concat_arrays([trimmed_lines[start : start + 1], lines[start + 1 :]]), syntax
    )
    return text, False, file_start_stats, unquoted_stats, quoted_stats


def _notes(lines: pa.Array, syntax: RecordSyntax) -> list[tuple]:
    """Compute record boundary stats for both starting states: outside quotes, then inside a quoted cell."""

    def match_regex(pattern: str, strings: pa.Array = lines) -> np.ndarray:
        return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)

    can_end_record = match_regex(syntax.last_line)
    offsets = np.cumsum(pc.binary_length(lines).to_numpy())
    in_quotes = [np.zeros(len(lines), dtype=bool)] * 2
    if syntax.quotes:
        opens_quote = match_regex(_UNCLOSED_QUOTE_PATTERN)
        stays_quoted = match_regex(
            _UNCLOSED_QUOTE_PATTERN, pc.utf8_replace_slice(lines, 0, 0, '"')
        )
        toggled = np.logical_xor.accumulate(opens_quote & ~stays_quoted)
        last_reset = np.maximum.accumulate(
            np.where(opens_quote == stays_quoted, np.arange(len(lines)), -1)
        )
        in_quotes = [
            np.append(opens_quote ^ toggled, initial)[last_reset] ^ toggled
            for initial in (False, True)
        ]
    boundaries = [
        (offsets[can_end_record & ~quoted], bool(quoted[-1])) for quoted in in_quotes
    ]
    return [
        (len(ends), *(ends[[0, -1]] if len(ends) else (0, 0)), has_open_quote)
        for ends, has_open_quote in boundaries
    ]
