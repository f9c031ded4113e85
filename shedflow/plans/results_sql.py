"""Reference DuckDB SQL for the result queries, used by the tests to verify the Spark implementations."""

STORED_RESULTS_SQL = r"""
SELECT order_item_id AS item_id, upper(meta_key[2]) AS kind,
       CAST(split_part(meta_key, '_', 5) AS INTEGER) AS specimen_no,
       CAST(split_part(meta_key, '_', 6) AS INTEGER) AS test_idx,
       arg_min(coalesce(meta_value, ''), meta_id) AS result, count(*) AS copies
FROM order_itemmeta
WHERE regexp_full_match(meta_key, '_(main|sub)_test_result_(0|[1-9]\d{0,8})_(0|[1-9]\d{0,8})')
GROUP BY order_item_id, meta_key
"""

_ENTRIES = rf"""
stored AS ({STORED_RESULTS_SQL}),
typed AS (
    SELECT DISTINCT request_id, requested_at, item_id, kind,
           coalesce(specimen_no, 0) AS specimen_no, coalesce(test_idx, 0) AS test_idx,
           regexp_replace(coalesce(new_value, ''), '<[^>]*>', '', 'g') AS untagged,
           regexp_replace(untagged, '%[[:xdigit:]]{{2}}', '', 'g') AS plain
    FROM admin_requests
    WHERE request_type = 'set_result'
),
entries AS (
    SELECT *, trim(regexp_replace(plain, '[ \t\r\n]+', ' ', 'g'), ' ' || chr(0) || chr(11)) AS new_result,
           coalesce(item_id > 0 AND kind IN ('M', 'S') AND least(specimen_no, test_idx) >= 0, false) AS is_valid
    FROM typed
)"""

# CTEs: ``writes`` holds all applied file lines and valid manual entries; ``winners`` the latest write per slot key.
WRITES = rf"""{_ENTRIES},
raw_lines AS (
    SELECT upload_id, uploaded_at, unnest(lines) AS line, generate_subscripts(lines, 1)::INTEGER AS line_no
    FROM (SELECT *, regexp_split_to_array(regexp_replace(file_text, '^\x{{FEFF}}', ''), '\r?\n') AS lines
          FROM uploads WHERE upload_type = 'results')
),
cut_lines AS (
    SELECT *, list_transform(
        list_transform(regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
                       lambda raw: regexp_extract(raw, '(?s)^(?:"((?:[^"]|"")*)"?)?(.*)', ['quoted', 'plain'])),
        lambda cell: trim(replace(cell.quoted, '""', '"') || cell.plain, E' \t\n\r' || chr(0) || chr(11))) AS cells
    FROM raw_lines
),
keyed_lines AS (
    SELECT upload_id, l.uploaded_at, l.line_no, coalesce(l.cells[list_position(header.cells, 'Result')], '') AS result,
           regexp_extract(l.cells[list_position(header.cells, 'Unique ID')],
                          '^(\d{{1,18}})-([MS])_(\d{{1,9}})_(\d{{1,9}})$', ['item', 'kind', 'n', 'k']) AS key
    FROM cut_lines l JOIN cut_lines header USING (upload_id)
    WHERE l.line_no > 1 AND header.line_no = 1 AND list_has_all(header.cells, ['Unique ID', 'Result'])
),
writes AS (
    SELECT try_cast(key.item AS BIGINT) AS item_id, key.kind, try_cast(key.n AS INTEGER) AS specimen_no,
           try_cast(key.k AS INTEGER) AS test_idx, uploaded_at AS written_at, 'file' AS source,
           upload_id AS source_id, line_no, result AS written
    FROM keyed_lines WHERE item_id > 0
    UNION ALL
    SELECT item_id, kind, specimen_no, test_idx, requested_at, 'manual', request_id, NULL, new_result
    FROM entries WHERE is_valid
),
winners AS (
    SELECT *, count(*) OVER (PARTITION BY item_id, kind, specimen_no, test_idx) AS writes FROM writes
    QUALIFY row_number() OVER (PARTITION BY item_id, kind, specimen_no, test_idx
                               ORDER BY written_at DESC, source DESC, source_id DESC, line_no DESC) = 1
)"""

RESULT_IMPORT_SQL = f"""
WITH {WRITES},
last_lines AS (
    SELECT * FROM writes WHERE source = 'file'
    QUALIFY row_number() OVER (
        PARTITION BY item_id, kind, specimen_no, test_idx ORDER BY written_at DESC, source_id DESC, line_no DESC) = 1
)
SELECT item_id, kind, specimen_no, test_idx, coalesce(written, stored.result) AS result,
       stored.result AS previous_result, source_id AS upload_id, line_no
FROM stored FULL JOIN last_lines USING (item_id, kind, specimen_no, test_idx)
"""

STREAM_LAB_RESULTS_SQL = f"""
WITH {WRITES}
SELECT item_id, kind, specimen_no, test_idx, coalesce(written, stored.result) AS result,
       coalesce(source, 'stored') AS source, written_at, coalesce(winners.writes, 0) AS writes
FROM stored FULL JOIN winners USING (item_id, kind, specimen_no, test_idx)
"""

RESULT_ENTRY_SQL = f"""
WITH {_ENTRIES},
latest AS (
    SELECT * FROM entries WHERE is_valid
    QUALIFY row_number() OVER (
        PARTITION BY item_id, kind, specimen_no, test_idx ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT item_id, kind, specimen_no, test_idx, coalesce(new_result, result) AS result, request_id
FROM stored FULL JOIN latest USING (item_id, kind, specimen_no, test_idx)
WHERE coalesce(new_result, stored.result) != ''
"""

RESULT_ENTRY_OUTCOMES_SQL = f"""
WITH {_ENTRIES},
replayed AS (
    SELECT request_id, new_result,
           CASE WHEN is_valid THEN coalesce(lag(new_result) OVER slot, result, '') END AS old_result
    FROM entries LEFT JOIN stored USING (item_id, kind, specimen_no, test_idx)
    WINDOW slot AS (PARTITION BY item_id, kind, specimen_no, test_idx ORDER BY requested_at, request_id)
)
SELECT request_id,
       CASE WHEN old_result IS NULL THEN 'invalid'
            WHEN new_result = '' AND old_result = '' THEN 'nothing_to_delete'
            WHEN new_result = '' THEN 'deleted'
            WHEN new_result = old_result THEN 'unchanged'
            ELSE 'written' END AS outcome,
       old_result, new_result
FROM replayed
"""
