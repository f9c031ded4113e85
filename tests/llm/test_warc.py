import base64
import datetime
import gzip
import hashlib
import random
import zlib

import pytest
from pyspark.errors import PythonException

from shedflow.llm import queries, warc
from tests.comparing import assert_same_rows
from tests.llm.samples import make_df

CAPTURES_SCHEMA = "page_id bigint, url string, captured_at timestamp, content_type string, payload binary"
PAGES_SCHEMA = "page_id bigint, url string, html string"
NOON = datetime.datetime(2025, 1, 2, 12, tzinfo=datetime.UTC)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_warc_records(archive_dir) -> list[tuple[dict, bytes]]:
    """Return the header and payload of every WARC record. Each record must be a separate gzip member."""
    records = []
    for remaining in (path.read_bytes() for path in archive_dir.glob("*.warc.gz")):
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            record = decompressor.decompress(remaining)
            remaining = decompressor.unused_data
            if record:
                raw_header, _, block = record.partition(b"\r\n\r\n")
                version, *lines = raw_header.decode().split("\r\n")
                header = dict(line.split(": ", 1) for line in lines)
                assert (
                    version == "WARC/1.1"
                    and block[int(header["Content-Length"]) :] == b"\r\n\r\n"
                )
                records.append((header, block[:-4].partition(b"\r\n\r\n")[2]))
    return records


def test_revisit_records_reference_response_and_omit_payload(spark, tmp_path):
    shared_payload = bytes(range(256))
    large_payload = bytes(17 << 20)
    rows = [
        (n, f"http://example.org/{n}", NOON, "text/html", shared_payload)
        for n in (1, 2, 3)
    ]
    rows += [
        (4, "http://example.org/\r\nWARC-Type: forged", None, None, large_payload),
        *[(5, None, NOON, None, b"tiny")] * 2,
    ]
    warc.write_archives(
        make_df(spark, rows, CAPTURES_SCHEMA),
        str(tmp_path / "out"),
        min_revisit_bytes=5,
    )
    records = sorted(
        read_warc_records(tmp_path / "out"), key=lambda record: record[0]["Page-ID"]
    )
    assert [header["WARC-Type"] for header, _ in records] == ["revisit"] * 2 + [
        "response"
    ] * 4
    assert [payload for _, payload in records] == [
        b"",
        b"",
        shared_payload,
        large_payload,
        b"tiny",
        b"tiny",
    ]
    assert len({header["WARC-Record-ID"] for header, _ in records}) == 6
    revisit, response = records[0][0], records[2][0]
    assert revisit["WARC-Refers-To"] == response["WARC-Record-ID"]
    assert revisit["WARC-Refers-To-Target-URI"] == "http://example.org/3"
    assert (
        revisit["WARC-Refers-To-Date"]
        == response["WARC-Date"]
        == "2025-01-02T12:00:00Z"
    )
    assert (
        revisit["WARC-Payload-Digest"]
        == response["WARC-Payload-Digest"]
        == f"sha1:{digest(shared_payload)}"
    )


def test_edge_case_pages_round_trip_with_revisits_resolved(spark, many_tasks, tmp_path):
    nested_warc = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", nested_warc),
        (3, "u", nested_warc),
        (None, "u", nested_warc),
        (3, "v", "other"),
    ]
    rows += [(n, "u", "hot") for n in range(10, 500)]
    make_df(spark, rows, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    refs = [
        (1, "", 2),
        (2, "", None),
        (3, nested_warc, None),
        (3, nested_warc, 3),
        (None, nested_warc, 3),
        (3, "other", None),
    ]
    refs += [(499, "hot", None), *((n, "hot", 499) for n in range(10, 499))]
    expected = [
        (n, len(h.encode()), digest(h.encode()), "revisit" if ref else "response", ref)
        for n, h, ref in refs
    ]
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)), expected)


def test_deduplication_matches_brute_force_with_file_rollover(spark, tmp_path):
    rng = random.Random(1)
    payloads = [rng.randbytes(rng.randint(0, 900)) for _ in range(150)]
    captures = {
        n: rng.choice([payloads[0], *rng.sample(payloads, 2)])
        for n in rng.sample(range(9999), 600)
    }
    rows = [(n, f"u{n}", NOON, "text/html", payload) for n, payload in captures.items()]
    warc.write_archives(
        make_df(spark, rows, CAPTURES_SCHEMA),
        str(tmp_path / "out"),
        200,
        max_file_bytes=20_000,
    )
    file_sizes = [path.stat().st_size for path in (tmp_path / "out").glob("*.warc.gz")]
    assert len(file_sizes) > 10 and 19_000 < max(file_sizes) <= 20_000

    def get_response_id(n: int) -> int:
        return (
            max(other for other in captures if captures[other] == captures[n])
            if len(captures[n]) >= 200
            else n
        )

    records_df = warc.resolve_revisits(
        warc.read_archives(spark, str(tmp_path / "out")),
        payload="payload",
        of="page_id",
    )
    expected = [
        (
            n,
            ("revisit", "response")[get_response_id(n) == n],
            get_response_id(n),
            captures[n],
        )
        for n in captures
    ]
    assert_same_rows(
        records_df.select("page_id", "record_type", "of", "payload"), expected
    )


def make_external_record(
    record_type: str, record_id: int, payload: bytes, body: bytes
) -> bytes:
    block = b"HTTP/1.0 200 OK\r\ncontent-type: text/plain\r\n\r\n" + body
    header = f"WARC/1.0\nWARC-Type: {record_type}\nWARC-Record-ID: <urn:x:{record_id}>\nWARC-Target-URI: u{record_id}\n"
    header += (
        f"WARC-Payload-Digest: sha1:{digest(payload)}\nContent-Type: application/http\n"
    )
    header += f"Content-Length: {len(block)}\n\n"
    return header.replace("\n", "\r\n").encode() + block + b"\r\n\r\n"


def test_external_archives_are_deduplicated(spark, tmp_path):
    records = [
        ("response", 1, b"a", b"a"),
        ("response", 2, b"a", b"a"),
        ("revisit", 3, b"a", b""),
    ]
    records += [("revisit", 4, b"lost", b""), ("request", 5, b"", b"")]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/crawl.warc").write_bytes(
        b"".join(make_external_record(*record) for record in records)
    )
    unresolved_df = warc.deduplicate_archives(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert [row.url for row in unresolved_df.collect()] == ["u4"]
    written = sorted(
        (header["WARC-Type"], payload)
        for header, payload in read_warc_records(tmp_path / "out")
    )
    assert written == [("response", b"a"), ("revisit", b""), ("revisit", b"")]


def test_truncated_archive_raises(spark, tmp_path):
    # Deliberately truncate the record.
    (tmp_path / "crawl.warc").write_bytes(
        make_external_record("response", 1, b"payload", b"payload")[:-8]
    )
    with pytest.raises(PythonException, match="cut off"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_compressed_archives_are_streamed_with_delimiters_in_payloads(
    spark, configure, tmp_path
):
    rng = random.Random(1)
    fragments = [
        b"WARC/",
        b"WARC",
        b"WA",
        b"W",
        b"\r\n\r\n",
        b"\xff\0",
        b"WARC/1.1\r\n",
    ]
    payloads = [
        b"".join(rng.choices(fragments, k=rng.choice([0, 3, 9000]))) for _ in range(90)
    ]
    records = [
        make_external_record("response", n, payload, payload)
        for n, payload in enumerate(payloads)
    ]
    (tmp_path / "by_record.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[:60]))
    )
    (tmp_path / "at_once.warc.gz").write_bytes(gzip.compress(b"".join(records[60:])))
    (tmp_path / "empty.warc.gz").write_bytes(gzip.compress(b""))
    # Lower the limit so that loading a whole file as a single binary value fails.
    configure({"spark.sql.sources.binaryFile.maxLength": "100"})
    actual_df = warc.read_archives(spark, str(tmp_path)).select("url", "payload")
    assert_same_rows(
        actual_df, [(f"u{n}", payload) for n, payload in enumerate(payloads)]
    )


def test_truncated_gzip_member_raises(spark, tmp_path):
    member = gzip.compress(make_external_record("response", 1, b"payload", b"payload"))
    # Deliberately truncate the second gzip member.
    (tmp_path / "crawl.warc.gz").write_bytes(member + member[:30])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    make_df(spark, [], PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archived_pages(spark, str(tmp_path)).isEmpty()
