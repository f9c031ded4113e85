"""Read and write WARC 1.1 archives with payload deduplication.

A *capture* is a row ``(page_id, url, captured_at, content_type, payload)``. Among captures with identical payloads,
one becomes a ``response`` record and the rest become ``revisit`` records that refer to it. Only headers are
grouped by payload digest, with partial aggregation before the shuffle, so heavily skewed crawls are supported.
"""

import gzip
import io
import re
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shedflow.functions.sql import Sql, let, literal
from shedflow.llm.decisions import resample_rows
from shedflow.operators.joins import lookup_join
from shedflow.sources.files import Folder
from shedflow.sources.scratch import materialize_to_parquet

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps columns to WARC header fields. Page-ID is an extension field, which other readers ignore.
_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "captured_at": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "Page-ID",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
_CAPTURE_KEY = (
    "struct(page_id, xxhash64(url, captured_at, content_type, payload) AS content_hash)"
)
_LINE_END = "\r\n"
_RECORD_START = b"WARC/"
_CONTENT_TYPE = re.compile(
    rb"^content-type:[ \t]*([^\r\n]*)", re.IGNORECASE | re.MULTILINE
)


def payload_digest(payload: Sql) -> Sql:
    """Return the payload's SHA-1 in WARC's uppercase base32 format. Ten hex digits map to eight base32 digits."""

    def to_base32(sha1: Sql) -> Sql:
        groups = " || ".join(
            f"lpad(conv(substr({sha1}, {start}, 10), 16, 32), 8, '0')"
            for start in (1, 11, 21, 31)
        )
        return f"translate({groups}, '0123456789ABCDEFGHIJKLMNOPQRSTUV', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567')"

    return let(f"sha1({payload})", to_base32)


def write_archives(
    captures: DataFrame,
    location: str,
    min_revisit_bytes: int = 0,
    level: int = 3,
    max_file_bytes: int = 32 << 20,
) -> None:
    """Write one record per capture to a new folder of ``.warc.gz`` files, with one gzip member per record.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the capture with the highest ``page_id`` becomes
    the response, with nulls ranked lowest and ties broken by hash. Shorter payloads are always responses. Record
    ids, lengths and digests are recomputed. Duplicate rows count as separate captures. A null payload defaults to
    empty, a null URL to ``about:blank`` and a null timestamp to the epoch. Empty input yields a folder with no records.

    Files roll over before a record would take them past ``max_file_bytes``, which also bounds each task's buffer.
    Writes use Spark's output committer, so any file system is supported and failed tasks leave no partial output.
    """
    captures = captures.selectExpr(
        "bigint(page_id) AS page_id",
        f"coalesce({_escape_newlines('url')}, 'about:blank') AS url",
        "coalesce(timestamp(captured_at), timestamp_seconds(0)) AS captured_at",
        f"coalesce({_escape_newlines('content_type')}, 'application/octet-stream') AS content_type",
        "coalesce(binary(payload), X'') AS payload",
    ).selectExpr("*", f"{_CAPTURE_KEY} AS key")
    digest = f"'sha1:' || {payload_digest('payload')} AS payload_digest"
    is_dedup_eligible = f"length(payload) >= {min_revisit_bytes}"
    headers = materialize_to_parquet(
        captures.where(is_dedup_eligible).selectExpr("* EXCEPT (payload)", digest)
    )
    originals = (
        headers.groupBy("payload_digest")
        .agg(
            F.expr("max(struct(key, url, captured_at)) AS original"),
            F.count("*").alias("holders"),
        )
        .where("holders > 1")
    )
    duplicate_counts = materialize_to_parquet(
        lookup_join(headers, originals, "payload_digest")
        .groupBy(*headers.columns, "original")
        .agg(F.count("*").alias("found"))
        .withColumn("wanted", F.expr("int(key = original.key)"))
    )
    revisits = (
        duplicate_counts.where("found > wanted")
        .selectExpr("*", "explode(sequence(1, found - wanted)) AS copy")
        .selectExpr("*", "'revisit' AS record_type", "X'' AS payload")
    )
    responses = resample_rows(captures, F.col("key"), duplicate_counts).selectExpr(
        "*",
        digest,
        "'response' AS record_type",
        f"IF({is_dedup_eligible}, 0, monotonically_increasing_id()) AS copy",
    )
    records = responses.unionByName(revisits, allowMissingColumns=True).selectExpr(
        f"{_serialize_record()} AS record"
    )
    files = records.mapInArrow(
        partial(_roll_files, level=level, max_bytes=max_file_bytes), "content binary"
    )
    # The text writer emits each value's bytes unchanged, and the line separator restores the trailing zero byte.
    writer = files.selectExpr("string(content)").write.option("maxRecordsPerFile", 1)
    writer.text(location, compression="none", lineSep="\0")
    Folder(captures.sparkSession, location).change_suffix(".txt", ".warc.gz")


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """Read the response and revisit records from a folder's ``.warc`` and ``.warc.gz`` files.

    Returns the capture columns plus ``record_type``, ``record_id``, ``payload_digest`` and ``refers_to`` (the
    referenced record id). Revisits have a null payload. A corrupt file fails the job rather than dropping records.

    ``.warc.gz`` files have no size limit: Spark decompresses each as a stream and passes it to one task in chunks
    split at potential record boundaries. Uncompressed files would be split mid-record, so they are read whole and
    must be smaller than 2 GB.
    """
    gzip_chunks = spark.read.text(
        location, lineSep=_RECORD_START.decode(), pathGlobFilter="*.warc.gz"
    )
    plain = spark.read.load(location, "binaryFile", pathGlobFilter="*.warc").selectExpr(
        "xxhash64(path)", "content"
    )
    chunks = gzip_chunks.selectExpr(
        "xxhash64(_metadata.file_path) AS file", "binary(value) AS stretch"
    ).union(plain)
    schema = ", ".join(
        [
            *(f"{name} string" for name in _HEADER_FIELDS),
            "content_type string",
            "payload binary",
        ]
    )
    return chunks.mapInArrow(_read_files, schema).withColumns(
        {
            "page_id": F.col("page_id").try_cast("bigint"),
            "captured_at": F.col("captured_at").try_cast("timestamp"),
        }
    )


def resolve_revisits(records: DataFrame, **response_exprs: Sql) -> DataFrame:
    """Add the named expressions to each record, evaluated on the response itself or on the one a revisit refers to.

    Revisits are matched by record id, or by payload digest if ``refers_to`` is null. Unmatched revisits get
    nulls. ``resolve_revisits(records, payload="payload")`` converts records back to captures.
    """
    values = ", ".join(f"{value} AS {name}" for name, value in response_exprs.items())
    base_cols = [
        name
        for name in records.columns
        if name != "payload" and name not in response_exprs
    ]
    materialized = materialize_to_parquet(
        records.selectExpr(
            *base_cols, f"IF(record_type = 'response', struct({values}), NULL) AS found"
        )
    )
    responses = materialized.where("record_type = 'response'")
    targets = responses.selectExpr(
        "explode(array(record_id, payload_digest)) AS target", "found"
    )
    join_key = "coalesce(refers_to, payload_digest) AS target"
    revisits = materialized.where("record_type = 'revisit'").selectExpr(
        *base_cols, join_key
    )
    referenced = targets.join(
        revisits.select("target").distinct(), "target", "left_semi"
    ).dropDuplicates(["target"])
    resolved = lookup_join(revisits, referenced, "target", "left").drop("target")
    return responses.unionByName(resolved).select(*base_cols, "found.*")


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, min_revisit_bytes: int = 0
) -> DataFrame:
    """Rewrite archives with deduplicated payloads. Return the revisits dropped because no response matches."""
    captures = resolve_revisits(read_archives(spark, source), payload="payload")
    write_archives(captures.where("payload IS NOT NULL"), target, min_revisit_bytes)
    return captures.where("payload IS NULL").drop("payload")


def _escape_newlines(text: Sql) -> Sql:
    return f"replace(replace({text}, '\\r', '%0D'), '\\n', '%0A')"


def _record_id(key: Sql, copy_no: Sql) -> Sql:
    """Build a name-based UUID, so revisits can derive their response's id and task retries are deterministic."""
    pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$"
    template = "<urn:uuid:$1-$2-3$3-8$4-$5>"
    return f"regexp_replace(md5(concat_ws('/', {key}.page_id, {key}.content_hash, {copy_no})), '{pattern}', '{template}')"


def _format_utc_timestamp(timestamp: Sql) -> Sql:
    utc_timestamp = f"timestampadd(SECOND, unix_seconds({timestamp}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return f"replace(string({utc_timestamp}), ' ', 'T') || 'Z'"


def _serialize_record() -> Sql:
    """Serialize a record to bytes, omitting header fields with null values."""
    line_end = literal(_LINE_END)
    blank_line = literal(2 * _LINE_END)
    http_header = f"'HTTP/1.1 200 OK' || {line_end} || 'Content-Type: ' || content_type || {blank_line}"
    values = {
        "record_id": _record_id("key", "copy"),
        "captured_at": _format_utc_timestamp("captured_at"),
        "refers_to": f"IF(original IS NULL, NULL, {_record_id('original.key', '0')})",
    }
    fields = {
        field: values.get(name, name) for name, field in _HEADER_FIELDS.items()
    } | {
        "WARC-Refers-To-Target-URI": "original.url",
        "WARC-Refers-To-Date": _format_utc_timestamp("original.captured_at"),
        "WARC-Profile": f"IF(original IS NULL, NULL, '{REVISIT_PROFILE}')",
        "Content-Type": "'application/http; msgtype=response'",
        "Content-Length": f"octet_length({http_header}) + length(payload)",
    }
    lines = ", ".join(
        f"concat('{field}: ', {value})" for field, value in fields.items()
    )
    headers = (
        f"concat_ws({line_end}, 'WARC/1.1', {lines}) || {blank_line} || {http_header}"
    )
    return f"concat(binary({headers}), payload, binary({blank_line}))"


def _roll_files(
    batches: Iterator[pa.RecordBatch], level: int, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    content = bytearray()
    for batch in batches:
        for record in batch["record"]:
            member = gzip.compress(record.as_buffer(), level, mtime=0)
            # A gzip member ends with the high byte of its uncompressed size. If it is nonzero, append an empty member.
            member += gzip.compress(b"", mtime=0) if member[-1] else b""
            if content and len(content) + len(member) > max_bytes:
                yield _to_batch_without_trailing_zero(content)
                content = bytearray()
            content += member
    if content:
        yield _to_batch_without_trailing_zero(content)


def _to_batch_without_trailing_zero(content: bytearray) -> pa.RecordBatch:
    return pa.record_batch(
        {"content": pa.array([memoryview(content)[:-1]], pa.binary())}
    )


class _ChunkStream(io.RawIOBase):
    """A byte stream that reassembles a file from chunks split on ``_RECORD_START``."""

    def __init__(self, chunks: Iterator[bytes]):
        self._unread = memoryview(next(chunks))
        self._later = (_RECORD_START + chunk for chunk in chunks)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        unread = self._unread or memoryview(next(self._later, b""))
        size = min(len(buffer), len(unread))
        buffer[:size], self._unread = unread[:size], unread[size:]
        return size


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [
            *((name, pa.string()) for name in [*_HEADER_FIELDS, "content_type"]),
            ("payload", pa.binary()),
        ]
    )
    rows = (
        row
        for batch in batches
        for row in zip(batch["file"].to_pylist(), batch["stretch"])
    )
    for _, file_rows in groupby(rows, itemgetter(0)):
        content = io.BufferedReader(
            _ChunkStream(chunk.as_py() for _, chunk in file_rows)
        )
        for records in batched(_read_records(content), 256):
            yield pa.RecordBatch.from_pylist(list(records), schema)


def _read_records(content: io.BufferedReader) -> Iterator[dict]:
    stream = gzip.open(content) if content.peek().startswith(b"\x1f\x8b") else content
    for version in filter(bytes.strip, iter(stream.readline, b"")):
        header = {}
        while line := stream.readline().strip():
            field, _, value = line.decode(errors="replace").partition(":")
            header[field.lower()] = value.strip()
        length = header.get("content-length", "")
        if not (version.startswith(_RECORD_START) and length.isdecimal()):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        if len(block := stream.read(int(length))) < int(length):
            raise ValueError(f"WARC record {header.get('warc-record-id')} is cut off")
        record = {
            name: header.get(field.lower()) for name, field in _HEADER_FIELDS.items()
        }
        if record["record_type"] in ("response", "revisit"):
            content_type = header.get("content-type", "")
            if content_type.startswith("application/http"):
                http_header, _, block = block.partition(2 * _LINE_END.encode())
                content_type = (match := _CONTENT_TYPE.search(http_header)) and match[
                    1
                ].decode(errors="replace")
            payload = block if record["record_type"] == "response" else None
            yield record | {"content_type": content_type, "payload": payload}
