"""Write CSV files whose values round-trip through any standard CSV reader."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shedflow.functions.sql import Sql

# Keep each file small enough to open in a spreadsheet and re-upload without splitting.
ROWS_PER_FILE = 500_000


def write_csv(
    df: DataFrame,
    columns: Mapping[str, Sql],
    path: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write ``columns`` (a header-to-expression mapping) to a new directory, with a header row in each file.

    File names follow row order, so sorted input stays sorted across files.
    """
    df.selectExpr(
        [f"{expression} AS `{header}`" for header, expression in columns.items()]
    ).write.options(
        header=True,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=rows_per_file,
    ).csv(
        str(path)
    )
