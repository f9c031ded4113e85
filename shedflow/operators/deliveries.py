"""Validate deliveries of dump files and build staging tables from their rows."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shedflow import schemas
from shedflow.functions.sql import Sql, literal
from shedflow.operators.ordering import with_exclusive_running_sum
from shedflow.sources.dumps import ROLE_TABLES

_ROLES: Sql = f"array({', '.join(map(literal, ROLE_TABLES))})"


def assign_load_order(files: DataFrame) -> DataFrame:
    """Number each delivery's loadable files, ordered by role, original file name and upload id."""
    unique_files = files.where("is_first").select(
        "upload_id", "delivery_no", "file_name", "file_role", "problem"
    )
    ranked = unique_files.selectExpr(
        "*", f"array_position({_ROLES}, file_role) AS role_no"
    )
    numbered = with_exclusive_running_sum(
        ranked,
        ["delivery_no"],
        ["role_no", "file_name", "upload_id"],
        earlier="IF(file_role IS NULL, 0, 1)",
    )
    return numbered.selectExpr(
        *unique_files.columns,
        "IF(file_role IS NULL, NULL, CAST(earlier + 1 AS int)) AS load_no",
    )


def deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Keep the first row loaded per delivery, role and key, and count its occurrences. Dump parts may overlap."""
    return (
        rows.where("cells IS NOT NULL")
        .groupBy(expr("CAST(cells[0] AS bigint) AS row_id"), "delivery_no", "file_role")
        .agg(
            expr(
                "min(struct(file_name, upload_id, statement_no, row_no, cells)) AS first"
            ),
            expr("count(*) AS copies"),
        )
        .select(
            "delivery_no",
            "file_role",
            "row_id",
            "first.cells",
            "first.upload_id",
            "copies",
        )
    )


def build_staging_tables(deduplicated: DataFrame) -> dict[str, DataFrame]:
    """Split the output of ``deduplicate_rows`` into the four typed staging tables, with lineage columns."""
    tables = {}
    for role, table in ROLE_TABLES.items():
        columns = enumerate(schemas.TABLE_SCHEMAS[table].items())
        tables[table] = deduplicated.where(f"file_role = {literal(role)}").selectExpr(
            *(
                f"CAST(cells[{index}] AS {data_type}) AS {name}"
                for index, (name, data_type) in columns
            ),
            "upload_id",
            "copies",
            "delivery_no",
        )
    return tables


def union_staging_tables(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Read the four ``build_staging_tables`` outputs by name and union them, with row values as string arrays."""
    table_dfs = []
    for role, table in ROLE_TABLES.items():
        columns = list(schemas.TABLE_SCHEMAS[table])
        cells = ", ".join(f"CAST({name} AS string)" for name in columns)
        table_dfs.append(
            read_table(table).selectExpr(
                "delivery_no",
                f"{literal(role)} AS file_role",
                f"{columns[0]} AS row_id",
                f"array({cells}) AS cells",
                "upload_id",
                "copies",
            )
        )
    return reduce(DataFrame.union, table_dfs)


def bad_statements(rows: DataFrame) -> DataFrame:
    """Return the statements that failed to parse, with their source file and 1-based statement number."""
    return rows.where("bad_statement IS NOT NULL").selectExpr(
        "upload_id",
        "file_name",
        "statement_no + 1 AS statement_no",
        "bad_statement AS statement",
        "delivery_no",
    )


def validate_deliveries(files: DataFrame, malformed: DataFrame) -> DataFrame:
    """Accept a delivery only if all file names are valid, all four roles are present and no statement is malformed."""
    file_stats = (
        files.where("is_first")
        .groupBy("delivery_no")
        .agg(
            expr("count(*) AS files"),
            expr("count(problem) AS misnamed_files"),
            expr(f"array_except({_ROLES}, collect_set(file_role)) AS missing_roles"),
        )
    )
    validated = file_stats.join(
        malformed.groupBy("delivery_no").count(), "delivery_no", "left"
    ).selectExpr(
        *file_stats.columns,
        "coalesce(count, 0) AS bad_statements",
        """CASE WHEN misnamed_files > 0 THEN 'misnamed_file'
                WHEN size(missing_roles) > 0 THEN 'missing_role'
                WHEN count > 0 THEN 'bad_statement' END AS reason""",
    )
    return validated.selectExpr("*", "reason IS NULL AS accepted")
