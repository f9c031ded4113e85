"""In-memory tables and character-by-character parsers for their values."""

import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import cache, wraps
from types import SimpleNamespace

import pyarrow.parquet as pq

IDENTIFIER = "Snake Identifier(User Defined)"
SECOND_IDENTIFIER_LABEL = "Reptile Identifier(User Defined)"
GENETICS_LABEL = "Known Genetics"
MAIN_TEST_LABEL = "Select Test"
TEST_LIST_LABELS = ("Add Secondary Test For Same Shed", "Pick 3 Tests")
SEX_TEST = "Colubrid Sex"
SYNCED_POST_TYPES = ("shop_order", "shop_order_refund")
DEFAULT_STATUSES = ("wc-completed", "wc-processing", "wc-on-hold")
FINAL_RESULTS = ("Heterozygous", "Homozygous", "Negative", "Female", "Male")
PENDING_RESULTS = ("Need new shed", "Rerun in progress", "Shed Not Received")
ZERO = Decimal("0.00")


class Tables:
    """Lazily loads a folder's Parquet tables, each as a list of rows with columns as attributes."""

    def __init__(self, folder):
        self.folder = folder

    def __getattr__(self, name):
        rows = [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]
        setattr(self, name, rows)
        return rows


def listed(function):
    """Materialize a row generator as a list, cached by its arguments."""
    return cache(wraps(function)(lambda *args: list(function(*args))))


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def requests(tables, *request_types):
    deduplicated = {
        row.request_id: row
        for row in tables.admin_requests
        if row.request_type in request_types
    }
    return sorted(
        deduplicated.values(), key=lambda row: (row.requested_at, row.request_id)
    )


def uploads(tables, upload_type):
    for row in sorted(tables.uploads, key=lambda row: (row.uploaded_at, row.upload_id)):
        if row.upload_type == upload_type:
            yield row, (row.file_text or "").removeprefix("\ufeff")


def trim(text):
    return text.strip(" \t\n\r\0\v")


def clean(text):
    text = re.sub("%[0-9a-fA-F]{2}", "", re.sub("<[^>]*>", "", text or ""))
    return trim(re.sub("[ \t\r\n]+", " ", text))


def whole(text, default=None):
    return int(trim(text)) if re.fullmatch("-?[0-9]{1,18}", trim(text)) else default


def cents(number):
    return Decimal(number).quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=200))


def amount(text):
    return (
        cents(trim(text))
        if re.fullmatch(r"-?[0-9]{1,9}(\.[0-9]+)?", trim(text))
        else None
    )


def strip_trailing_number(value):
    return re.sub(r"[ \t\n\r\f\v][0-9]+\Z", "", value)


def bare(value):
    return strip_trailing_number(value).strip("()")


def remove_parentheses(text):
    return text.replace("(", "").replace(")", "")


def truncate_to_month(timestamp):
    return timestamp.date().replace(day=1)


def unserialize(text):
    """Parse a PHP-serialized array into key-value pairs, or return None if invalid. Numbers are kept as strings."""
    data = (text or "").encode()
    try:
        value, end = _parse_value(data, 0)
    except ValueError:
        return None
    return value if isinstance(value, list) and end == len(data) else None


def _parse_value(data, pos):
    def expect(pattern):
        match = re.compile(pattern).match(data, pos)
        if not match:
            raise ValueError(pos)
        return match

    tag = data[pos : pos + 1]
    if tag == b"N":
        return None, expect(b"N;").end()
    if tag == b"b":
        return True, expect(b"b:[01];").end()
    if tag in (b"i", b"d"):
        float_pattern = rb"d:([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?|-?INF|NAN);"
        match = expect(rb"i:([-+]?\d+);" if tag == b"i" else float_pattern)
        return match[1].decode(), match.end()
    if tag == b"s":
        header = expect(rb's:(\d+):"')
        pos = min(header.end() + int(header[1]), len(data))
        end = expect(b'";').end()
        return data[header.end() : pos].decode(), end
    header = expect(rb"a:(\d+):\{")
    pos, pairs = header.end(), []
    for _ in range(int(header[1])):
        expect(b"[is]")
        key, pos = _parse_value(data, pos)
        value, pos = _parse_value(data, pos)
        pairs.append((key, value))
    return pairs, expect(rb"\}").end()


def replace_array_entry(text, name, serialized):
    """Replace the last value with key ``name`` in a serialized array, which must be well-formed."""
    data = text.encode()
    pos = data.index(b"{") + 1
    while pos < len(data) - 1:
        key, start = _parse_value(data, pos)
        _, pos = _parse_value(data, start)
        if key == name:
            replaced = data[:start] + serialized.encode() + data[pos:]
    return replaced.decode()


def as_text(value):
    return value if isinstance(value, str) else ""


def as_list(value):
    return [entry for _, entry in value] if isinstance(value, list) else []


def as_record(value):
    return dict(value) if isinstance(value, list) else {}


def parse_csv_records(text):
    """Parse CSV text into records. An empty line produces an empty record."""
    records, cells, pos, line_start = [], [], 0, 0
    while True:
        cell = ""
        if text.startswith('"', pos):
            pos += 1
            while pos < len(text):
                if text.startswith('""', pos):
                    cell, pos = cell + '"', pos + 2
                elif text[pos] == '"':
                    pos += 1
                    break
                else:
                    cell, pos = cell + text[pos], pos + 1
        while pos < len(text) and not text.startswith((",", "\n", "\r\n"), pos):
            cell, pos = cell + text[pos], pos + 1
        cells.append(cell)
        if text.startswith(",", pos):
            pos += 1
            continue
        records.append(cells if pos > line_start else [])
        if pos == len(text):
            return records
        pos = line_start = text.index("\n", pos) + 1
        cells = []
