"""Write a shop's tables as a delivery of SQL dump files in the format read by ``sources.dumps``."""

import re
import sys
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from shedflow import schemas
from shedflow.functions.sql import Sql, literal
from shedflow.sources.dumps import ESCAPES, ROLE_MARKERS, ROLE_TABLES
from shedflow.sources.files import Folder, OwnedFolder
from shedflow.sources.store import Tables, run_concurrently

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A statement of this size fits within the smallest ``max_allowed_packet`` commonly set on MySQL servers.
MAX_FILE_BYTES = 2 << 20

_SQL_TYPES = {
    "bigint": "bigint",
    "int": "int",
    "string": "longtext",
    "timestamp_ntz": "datetime",
}
_ROW_SEPARATOR = ",\n"
_MAX_CONCURRENT_RENAMES = 16


def write_delivery(
    tables: Tables,
    folder: str,
    table_prefix: str = "",
    max_file_bytes: int = MAX_FILE_BYTES,
) -> None:
    """Atomically write the four tables to a new directory.

    The first file for each role contains its CREATE TABLE, and each subsequent file contains one INSERT.
    A file exceeds ``max_file_bytes`` only when it holds a single oversized row.
    """
    if not re.fullmatch(r"\w*", table_prefix):
        raise ValueError("a table prefix may hold only letters, digits and underscores")
    spark = tables["posts"].sparkSession
    target_dir = Folder(spark, folder)
    temp_dir = OwnedFolder(spark, target_dir.uri.rpartition("/")[0])
    delivery_dir = Folder(spark, f"{temp_dir.uri}/delivery")

    def write_table_dump(marker: str, table: str) -> None:
        delivery_dir.create_text(
            _file_name(marker, 1), _build_create_table(table, table_prefix)
        )
        parts_dir = Folder(spark, f"{temp_dir.uri}/{table}")
        statements = _build_insert_statements(
            tables[table], table, table_prefix, max_file_bytes
        )
        statements.write.option("maxRecordsPerFile", 1).text(
            parts_dir.uri, compression="none"
        )
        target_paths = (
            f"{delivery_dir.uri}/{_file_name(marker, number)}" for number in count(2)
        )
        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            list(
                pool.map(parts_dir.move, parts_dir.filled_files("part-*"), target_paths)
            )

    try:
        run_concurrently(
            spark,
            *(
                partial(write_table_dump, marker, ROLE_TABLES[role])
                for marker, role in ROLE_MARKERS.items()
            ),
        )
        temp_dir.move("delivery", target_dir.uri)
    finally:
        temp_dir.remove()


def _file_name(marker: str, number: int) -> str:
    return f"{marker}_{number:08d}.sql"


def _build_create_table(table: str, prefix: str) -> str:
    columns = [
        f"`{name}` {_SQL_TYPES[data_type]}"
        for name, data_type in schemas.TABLE_SCHEMAS[table].items()
    ]
    definitions = ",\n  ".join(
        [*columns, f"PRIMARY KEY (`{next(iter(schemas.TABLE_SCHEMAS[table]))}`)"]
    )
    return f"CREATE TABLE IF NOT EXISTS `{prefix}{table}` (\n  {definitions}\n) DEFAULT CHARSET=utf8mb4;\n"


def _build_insert_statements(
    df: DataFrame, table: str, prefix: str, max_bytes: int
) -> DataFrame:
    """Batch each partition's rows into multi-row INSERT statements without shuffling or materializing them."""
    insert_clause = f"INSERT INTO `{prefix}{table}` VALUES\n"
    max_values_bytes = max_bytes - len(insert_clause.encode())
    literal_exprs = ", ".join(
        _to_sql_literal(name, data_type)
        for name, data_type in schemas.TABLE_SCHEMAS[table].items()
    )

    def generate_statements(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for values_sql in _batch_row_literals(batches, max_values_bytes):
            yield pa.record_batch({"statement": [f"{insert_clause}{values_sql};"]})

    return df.selectExpr(
        f"'(' || concat_ws(', ', {literal_exprs}) || ')' AS row"
    ).mapInArrow(generate_statements, "statement string")


def _batch_row_literals(
    batches: Iterator[pa.RecordBatch], max_values_bytes: int
) -> Iterator[str]:
    """Concatenate row literals into VALUES lists of up to ``max_values_bytes``, counting one separator per row.

    Each list contains at least one row, even if that row exceeds the limit.
    """
    buffer, remaining_bytes = [], max_values_bytes
    for batch in batches:
        rows, start = batch[0], 0
        offsets = np.append(
            0,
            np.cumsum(
                pc.binary_length(rows).to_numpy() + len(_ROW_SEPARATOR), dtype=np.int64
            ),
        )
        while start < len(rows):
            if buffer and offsets[start + 1] - offsets[start] > remaining_bytes:
                yield _ROW_SEPARATOR.join(buffer)
                buffer, remaining_bytes = [], max_values_bytes
            stop = max(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes, "right"))
                - 1,
                start + 1,
            )
            row_slice = pa.ListArray.from_arrays([start, stop], rows)
            buffer.append(
                pc.binary_join(row_slice, pa.scalar(_ROW_SEPARATOR, rows.type))[
                    0
                ].as_py()
            )
            start, remaining_bytes = stop, remaining_bytes - int(
                offsets[stop] - offsets[start]
            )
    if buffer:
        yield _ROW_SEPARATOR.join(buffer)


def _to_sql_literal(column: str, data_type: str) -> Sql:
    if data_type == "timestamp_ntz":
        column = f"coalesce(substring_index(string({column}), '.', 1), '0000-00-00 00:00:00')"
    elif data_type == "string":
        for code, character in {"\\": "\\", "'": "'", **ESCAPES}.items():
            column = f"replace({column}, {literal(character)}, {literal(f'\\{code}')})"
    else:
        return f"coalesce(string({column}), 'NULL')"
    return f"coalesce({literal("'")} || {column} || {literal("'")}, 'NULL')"
