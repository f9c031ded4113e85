"""Reference model for stored results, file imports and manual result entry."""

import re
from collections import Counter
from functools import cache

from tests.model.values import (
    clean,
    parse_csv_records,
    group_by,
    listed,
    requests,
    trim,
    uploads,
)


@listed
def stored_results(tables):
    rows_by_key = group_by(
        tables.order_itemmeta, lambda row: (row.order_item_id, row.meta_key or "")
    )
    for (item_id, meta_key), meta_rows in rows_by_key.items():
        match = re.fullmatch(
            "_(main|sub)_test_result_([0-9]{1,9})_([0-9]{1,9})", meta_key
        )
        if match and all(str(int(number)) == number for number in match.groups()[1:]):
            first_row = min(meta_rows, key=lambda row: row.meta_id)
            yield item_id, match[1][0].upper(), int(match[2]), int(
                match[3]
            ), first_row.meta_value or "", len(meta_rows)


@cache
def results_by_key(tables):
    return {row[:4]: row[4] for row in stored_results(tables)}


def status(result):
    return "Complete" if result else "Pending"


@listed
def result_files(tables):
    """Return ``(upload, classified rows)`` for each result upload in order; rows are None if the header is invalid."""
    for upload, text in uploads(tables, "results"):
        lines = re.split("\r?\n", text)
        if len(lines) > 1 and not lines[-1]:
            lines.pop()
        header, *records = (
            [trim(cell) for cell in parse_csv_records(line)[0]] for line in lines
        )
        if "Unique ID" not in header or "Result" not in header:
            yield upload, None
            continue
        rows = []
        for line_no, cells in enumerate(records, 2):
            unique_id, result = (
                (cells + [""] * len(header))[header.index(name)]
                for name in ("Unique ID", "Result")
            )
            match = re.fullmatch(
                "([0-9]{1,18})-([MS])_([0-9]{1,9})_([0-9]{1,9})", unique_id
            )
            if match and int(match[1]) > 0:
                outcome_fields = (
                    "applied",
                    int(match[1]),
                    match[2],
                    int(match[3]),
                    int(match[4]),
                )
            else:
                outcome_fields = (
                    "rejected" if "-" in unique_id else "ignored",
                    None,
                    None,
                    None,
                    None,
                )
            rows.append((upload.upload_id, line_no, unique_id, result, *outcome_fields))
        yield upload, rows


def result_file_rows(tables):
    return [row for _, rows in result_files(tables) for row in rows or []]


def applied_lines(tables):
    """Yield ``(upload, line_no, slot key, result)`` for each applied line, in processing order."""
    for upload, rows in result_files(tables):
        yield from (
            (upload, row[1], row[5:], row[3])
            for row in rows or []
            if row[4] == "applied"
        )


def result_import(tables):
    existing = results_by_key(tables)
    merged = {key: (result, result, None, None) for key, result in existing.items()}
    for upload, line_no, key, result in applied_lines(tables):
        merged[key] = (result, existing.get(key), upload.upload_id, line_no)
    return [key + values for key, values in merged.items()]


def result_import_summary(tables):
    superseded, last_upload_by_key = Counter(), {}
    for upload, _, key, _ in applied_lines(tables):
        superseded[last_upload_by_key.get(key)] += 1
        last_upload_by_key[key] = upload.upload_id
    for upload, rows in result_files(tables):
        outcomes = Counter(row[4] for row in rows or [])
        counts = (
            outcomes["applied"],
            outcomes["rejected"],
            outcomes["ignored"],
            superseded[upload.upload_id],
        )
        yield upload.upload_id, upload.file_name, rows is not None, *counts


def entries(tables):
    """Yield ``(request, slot key, cleaned value)`` for manual entries in request order; the key is None if invalid."""
    for request in requests(tables, "set_result"):
        key = (
            request.item_id or 0,
            request.kind,
            request.specimen_no or 0,
            request.test_idx or 0,
        )
        is_valid = key[0] > 0 and key[1] in ("M", "S") and min(key[2:]) >= 0
        yield request, key if is_valid else None, clean(request.new_value)


def writes_in_order(tables):
    """Return ``(slot key, source, timestamp, result)`` for all file and manual writes in chronological order."""
    writes = [
        (u.uploaded_at, 0, u.upload_id, line_no, key, "file", result)
        for u, line_no, key, result in applied_lines(tables)
    ]
    writes += [
        (r.requested_at, 1, r.request_id, 0, key, "manual", result)
        for r, key, result in entries(tables)
        if key
    ]
    return [
        (key, source, written_at, result)
        for written_at, _, _, _, key, source, result in sorted(writes)
    ]


def result_entry(tables):
    merged = {key: (result, None) for key, result in results_by_key(tables).items()}
    merged |= {
        key: (value, request.request_id)
        for request, key, value in entries(tables)
        if key
    }
    return [key + values for key, values in merged.items() if values[0]]


def result_entry_outcomes(tables):
    current_results = dict(results_by_key(tables))
    for request, key, new_value in entries(tables):
        old_value = current_results.get(key, "")
        if not key:
            yield request.request_id, "invalid", None, new_value
        elif new_value:
            yield request.request_id, (
                "unchanged" if old_value == new_value else "written"
            ), old_value, new_value
        else:
            yield request.request_id, (
                "deleted" if old_value else "nothing_to_delete"
            ), old_value, new_value
        current_results[key] = new_value
