"""Read uploaded files in parts, from either the ``uploads`` table or a folder.

Readers access both sources through ``uploads_of_type``. A file in the table is a single value, so it has one part.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from shedflow.functions.sql import Sql, literal
from shedflow.functions.text import extract, trimmed
from shedflow.sources.splitting import CHUNK_BYTES, FILE_KEY, RecordSyntax, read_parts

# How each upload type is split into records: SQL statements, lines, and non-empty CSV records.
RECORD_SYNTAXES = {
    "dump": RecordSyntax(r";[ \t\v\f\r]*\n"),
    "results": RecordSyntax(r"\n", header=True),
    "intake": RecordSyntax(
        r"^(?:[^\r\n]|\r[^\n])", header=True, quotes=True, trimmed=True
    ),
}

_BYTE_ORDER_MARK = r"'\uFEFF'"
# Dump files of up to this many chunks are not split: they are often one statement, which would need reassembling.
_UNSPLIT_CHUNKS = 4


def uploads_of_type(uploads: DataFrame, upload_type: str) -> DataFrame:
    """Return the parts of all uploads of one type; see ``read_parts``. ``text`` is never null and has no BOM."""
    filtered = uploads.where(f"upload_type = {literal(upload_type)}")
    if _is_split(uploads):
        return filtered
    text = _strip_bom("file_text")
    if upload_type in RECORD_SYNTAXES and RECORD_SYNTAXES[upload_type].trimmed:
        text = trimmed(text)
    return filtered.selectExpr(
        "* EXCEPT (file_text)", "true AS is_first", "0L AS skipped", f"{text} AS text"
    )


def spread(
    records: DataFrame, files: DataFrame, position: str, together: int
) -> DataFrame:
    """Repartition the records of unsplit ``files`` so that a large file does not cause skew."""
    return (
        records
        if _is_split(files)
        else records.repartition("upload_id", expr(f"{position} DIV {together}"))
    )


def read_upload_folder(
    spark: SparkSession,
    folder: str,
    upload_type: str,
    *,
    product_id: int | None = None,
    delivery_no: int | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Recursively read a folder's files as uploads, in parts of about ``chunk_bytes``. Files may be of any size.

    The upload time is the file's modification time, and ids are assigned in path order. ``delivery_no`` defaults
    to the numeric suffix of the file's parent folder name. For dumps, only ``.sql`` files are opened.
    The parts are backed by scratch tables, so use them within the same scratch scope. The exception is a dump
    file of only a few chunks: it is read in place as a single part, so do not move it until it has been loaded.
    """
    scan = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(folder))
    )
    non_empty_files = scan.selectExpr(
        f"{_decode_path('_metadata.file_path')} AS path",
        "modificationTime",
        "length",
        FILE_KEY,
    )
    uris = pa.array(sorted(scan.inputFiles()), pa.string())
    uris_with_ids = pa.table(
        {"upload_id": pa.array(range(1, len(uris) + 1), pa.int64()), "uri": uris}
    )
    listing = spark.createDataFrame(uris_with_ids).selectExpr(
        "upload_id", f"{_decode_path('uri')} AS path"
    )
    folder_no = f"nullif({extract('path', r'(?<!\d)(\d{1,18})/[^/]*\z')}, '')"
    modified_utc = "convert_timezone('UTC', CAST(coalesce(modificationTime, timestamp_seconds(0)) AS timestamp_ntz))"
    # The scan returns no row for an empty file, but its file index still lists it.
    files = listing.join(non_empty_files, "path", "left").selectExpr(
        "file",
        "length",
        "upload_id",
        f"{modified_utc} AS uploaded_at",
        f"{literal(upload_type)} AS upload_type",
        f"CAST({folder_no if delivery_no is None else literal(delivery_no)} AS bigint) AS delivery_no",
        f"CAST({'NULL' if product_id is None else literal(product_id)} AS bigint) AS product_id",
        "substring_index(path, '/', -1) AS file_name",
    )
    path_glob = "*.[sS][qQ][lL]" if upload_type == "dump" else "*"
    read = partial(_read_text, spark, str(folder), path_glob)
    if upload_type != "dump":
        return read_parts(
            read(lineSep="\n"),
            files.drop("length"),
            RECORD_SYNTAXES[upload_type],
            chunk_bytes,
        )

    max_unsplit_bytes = _UNSPLIT_CHUNKS * chunk_bytes
    is_small = f"(length BETWEEN 1 AND {max_unsplit_bytes} AND file_name RLIKE {literal(r'(?i)\.sql\z')}) IS TRUE"
    lines = read(lineSep="\n").where(f"_metadata.file_size > {max_unsplit_bytes}")
    parts = read_parts(
        lines,
        files.where(f"NOT {is_small}").drop("length"),
        RECORD_SYNTAXES["dump"],
        chunk_bytes,
    )
    contents = read(wholetext=True).where(f"_metadata.file_size <= {max_unsplit_bytes}")
    return parts.unionByName(
        _to_single_parts(contents, files.where(is_small).drop("length"))
    )


def _read_text(spark: SparkSession, folder: str, names: str, **how) -> DataFrame:
    return spark.read.text(
        folder, recursiveFileLookup=True, pathGlobFilter=names, **how
    )


def _to_single_parts(contents: DataFrame, files: DataFrame) -> DataFrame:
    """Convert whole files to the ``read_parts`` schema. The file listing comes from the driver, so it is broadcast."""
    terminated_text = (
        r"IF(text = '' OR endswith(text, '\n'), text, text || '\n') AS text"
    )
    return (
        contents.selectExpr(FILE_KEY, "make_valid_utf8(value) AS text")
        .withColumn("text", expr(_strip_bom("text")))
        .join(broadcast(files), "file")
        .selectExpr(
            *files.drop("file").columns,
            "0L AS part_no",
            "true AS is_first",
            "0L AS skipped",
            terminated_text,
        )
    )


def _strip_bom(text: Sql) -> Sql:
    return f"IF(startswith({text}, {_BYTE_ORDER_MARK}), substr({text}, 2), coalesce({text}, ''))"


def _is_split(uploads: DataFrame) -> bool:
    return "part_no" in uploads.columns


def _decode_path(uri: Sql) -> Sql:
    return f"url_decode(replace(regexp_replace({uri}, ':/+', ':/'), '+', '%2B'))"
