"""Reference implementations of the order queries in DuckDB SQL. Tests compare the Spark results against these."""

_TRIM_CHARS = "' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)"

_POST_LOOKUPS = rf"""
post_lookups AS (
    SELECT post_id, meta_key, coalesce(meta_value, '') AS text, trim(meta_value, {_TRIM_CHARS}) AS bare,
           CASE WHEN regexp_full_match(bare, '-?\d{{1,18}}') THEN TRY_CAST(bare AS BIGINT) END AS number,
           CASE WHEN regexp_full_match(bare, '-?\d{{1,9}}(\.\d+)?') THEN TRY_CAST(bare AS DECIMAL(18, 2)) END AS amount
    FROM postmeta
    WHERE meta_id IN (SELECT min(meta_id) FROM postmeta GROUP BY post_id, meta_key)
)"""

_ORDERS = f"""{_POST_LOOKUPS},
shop_orders AS (
    SELECT id AS order_id, post_status AS order_status, post_date AS created_at, post_date_gmt AS created_gmt,
           coalesce(max(number) FILTER (meta_key = '_customer_user'), 0) AS customer_id,
           coalesce(max(text) FILTER (meta_key = '_billing_first_name'), '') AS first_name,
           coalesce(max(text) FILTER (meta_key = '_billing_last_name'), '') AS last_name,
           first_name || ' ' || last_name AS customer_name,
           coalesce(max(text) FILTER (meta_key = '_billing_email'), '') AS email,
           max(amount) FILTER (meta_key = '_order_total') AS order_total
    FROM posts LEFT JOIN post_lookups ON post_id = id
    WHERE post_type = 'shop_order'
    GROUP BY id, post_status, post_date, post_date_gmt
)"""

ORDER_VIEW_SQL = f"WITH {_ORDERS} SELECT * FROM shop_orders"

VISIBLE_ITEM_META_SQL = r"""
SELECT meta_id, order_item_id AS item_id, meta_key, meta_value
FROM order_itemmeta
WHERE meta_key != '' AND NOT regexp_matches(meta_key, '^_|(main|sub)_test_result')
  AND meta_value != '' AND NOT regexp_matches(meta_value, '^a:\d')
"""

SPECIMEN_META_SQL = """
SELECT meta_id, order_item_id AS item_id, meta_key, meta_value
FROM order_itemmeta
WHERE regexp_matches(meta_key, 'Snake|Known Genetics|Selected Tests')
  AND order_item_id IN (SELECT order_item_id FROM order_itemmeta WHERE meta_key = 'Snake #1 ID')
"""

MONTHLY_NET_REVENUE_SQL = f"""
WITH {_ORDERS},
paid AS (
    SELECT order_id, CAST(date_trunc('month', created_at) AS DATE) AS order_month, order_total
    FROM shop_orders
    WHERE order_status IN ('wc-completed', 'wc-processing', 'wc-on-hold', 'wc-refunded') AND created_at IS NOT NULL
),
entries AS (
    SELECT order_month, false AS is_refund, order_total AS amount FROM paid
    UNION ALL
    SELECT order_month, true, amount
    FROM paid
    JOIN posts ON post_parent = order_id AND post_type = 'shop_order_refund'
    LEFT JOIN post_lookups ON post_id = id AND meta_key = '_refund_amount'
),
months AS (
    SELECT order_month,
           count(*) FILTER (NOT is_refund) AS order_count,
           CAST(coalesce(sum(amount) FILTER (NOT is_refund), 0) AS DECIMAL(18, 2)) AS gross,
           count(*) FILTER (is_refund) AS refund_count,
           CAST(coalesce(sum(amount) FILTER (is_refund), 0) AS DECIMAL(18, 2)) AS refunded
    FROM entries
    GROUP BY order_month
)
SELECT *, CAST(gross - refunded AS DECIMAL(18, 2)) AS net,
       CAST(sum(gross - refunded) OVER (ORDER BY order_month) AS DECIMAL(18, 2)) AS running_net
FROM months
"""

NOTIFICATION_OUTBOX_SQL = f"""
WITH {_ORDERS}
SELECT DISTINCT request_id, requested_at, order_id, replace(request_type, 'notify_', '') AS notice, email, first_name
FROM admin_requests JOIN shop_orders ON order_id = post_id
WHERE email != '' AND (request_type = 'notify_results' OR (request_type = 'notify_completed' AND opt_in = 'yes'))
"""
