"""Parse the CSV lists of animals that customers upload instead of filling in the order form."""

from pyspark.sql import DataFrame

from shedflow.functions.arrays import drop_first
from shedflow.functions.csv_text import (
    get_cell,
    split_raw_cells,
    split_records,
    unquote_cell,
)
from shedflow.functions.sql import project_once
from shedflow.functions.text import split_and_trim
from shedflow.sources.uploads import spread, uploads_of_type


def intake_files(uploads: DataFrame) -> DataFrame:
    """Return the parts of the intake uploads, each belonging to one ``product_id``."""
    return uploads_of_type(uploads, "intake")


def parse_intake_animals(files: DataFrame) -> DataFrame:
    """Return one row per data record, with its ``requested`` test names. Missing cells are treated as empty."""
    header = f"transform({split_raw_cells('get(records, 0)')}, name -> {unquote_cell('name')})"
    with_column_positions = (
        files.selectExpr(
            "upload_id",
            "product_id",
            "skipped",
            project_once(records=split_records("text")),
        )
        .selectExpr("*", f"{header} AS header")
        .selectExpr(
            "*",
            "array_position(header, 'Snake ID') AS id_column",
            "array_position(header, 'Known Genetics') AS genetics_column",
            "array_position(header, 'Test') AS test_column",
        )
    )
    return (
        with_column_positions.selectExpr(
            "*", f"posexplode({drop_first('records')}) AS (row_idx, record)"
        )
        .transform(spread, files, "row_idx", together=100)
        .selectExpr("*", f"{split_raw_cells('record')} AS cells")
        .selectExpr(
            "upload_id",
            "int(skipped + row_idx + 1) AS row_no",
            "product_id",
            f"{get_cell('cells', 'id_column')} AS specimen_id",
            f"{get_cell('cells', 'genetics_column')} AS genetics",
            f"array_remove({split_and_trim(get_cell('cells', 'test_column'), ',')}, '') AS requested",
        )
    )
