"""Parse the completed result worksheets returned by the lab."""

from pyspark.sql import DataFrame

from shedflow.functions.csv_text import (
    get_cell,
    split_lines,
    split_raw_cells,
    unquote_cell,
)
from shedflow.functions.slot_keys import is_unique_id, parse_unique_id
from shedflow.functions.sql import project_once
from shedflow.functions.text import trimmed
from shedflow.sources.uploads import spread, uploads_of_type


def result_files(uploads: DataFrame) -> DataFrame:
    """Return the parts of the result uploads, flagged as ``accepted`` if the header has the key and result columns."""
    header = split_raw_cells(r"substring_index(text, '\n', 1)")
    return (
        uploads_of_type(uploads, "results")
        .selectExpr(
            "*",
            f"transform({header}, name -> {trimmed(unquote_cell('name'))}) AS header",
        )
        .selectExpr(
            "* EXCEPT (header)",
            "array_position(header, 'Unique ID') AS key_column",
            "array_position(header, 'Result') AS result_column",
            "array_contains(header, 'Unique ID') AND array_contains(header, 'Result') AS accepted",
        )
    )


def parse_result_lines(files: DataFrame) -> DataFrame:
    """Return one row per line of each accepted file, excluding the header.

    A line is ``applied`` if it has a well-formed slot key, ``ignored`` if its key has no dash (as
    in empty lines and notes), and ``rejected`` otherwise.
    """
    data_lines = (
        files.where("accepted")
        .selectExpr("*", f"posexplode({split_lines('text')}) AS (line_idx, line)")
        .where("line_idx > 0")
        .transform(spread, files, "line_idx", together=1000)
        .selectExpr("*", f"{split_raw_cells('line')} AS cells")
    )
    parsed_lines = data_lines.selectExpr(
        "upload_id",
        "uploaded_at",
        "file_name",
        "int(skipped + line_idx + 1) AS line_no",
        project_once(
            unique_id=trimmed(get_cell("cells", "key_column")),
            result=trimmed(get_cell("cells", "result_column")),
        ),
    )
    classified = parsed_lines.selectExpr(
        "*",
        f"""CASE WHEN {is_unique_id("unique_id")} THEN 'applied'
                 WHEN contains(unique_id, '-') THEN 'rejected'
                 ELSE 'ignored' END AS outcome""",
    )
    key_parts = parse_unique_id("unique_id").items()
    return classified.selectExpr(
        "*",
        *(
            f"IF(outcome = 'applied', {part}, NULL) AS {name}"
            for name, part in key_parts
        ),
    )


def rejected_lines(file_lines: DataFrame) -> DataFrame:
    """Return the lines with a malformed key, along with their file name and line number."""
    return file_lines.where("outcome = 'rejected'").select(
        "upload_id", "file_name", "line_no", "unique_id", "result"
    )


def get_rejected_files(files: DataFrame) -> DataFrame:
    """Return the files whose header is missing a required column."""
    return files.where("is_first AND NOT accepted").select(
        "upload_id", "uploaded_at", "file_name"
    )
