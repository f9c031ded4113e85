"""Reference DuckDB SQL for the sync queries, used by the tests to verify the Spark implementations."""

from shedflow.plans.results_sql import STORED_RESULTS_SQL, WRITES

_SYNC_CTES = """
live_orders AS (SELECT * FROM posts WHERE post_type IN ('shop_order', 'shop_order_refund')),
staged_orders AS (SELECT * FROM staged_posts WHERE post_type IN ('shop_order', 'shop_order_refund')),
known_posts AS (SELECT old_id, new_id FROM id_map WHERE entity = 'post'),
known_items AS (SELECT old_id, new_id FROM id_map WHERE entity = 'item'),
new_orders AS (
    SELECT * FROM staged_posts
    WHERE post_type = 'shop_order'
      AND post_date_gmt > (SELECT max(post_date_gmt) FROM posts WHERE post_type = 'shop_order')
),
new_posts AS (
    SELECT * FROM new_orders
    UNION ALL
    SELECT * FROM staged_posts WHERE post_type = 'shop_order_refund' AND post_parent IN (SELECT id FROM new_orders)
),
new_items AS (SELECT * FROM staged_items WHERE order_id IN (SELECT id FROM new_posts)),
post_map AS (
    SELECT old_id, new_id, 'kept' AS origin FROM known_posts
    UNION ALL
    SELECT id, id, 'adopted' FROM (
        (SELECT id FROM staged_orders INTERSECT SELECT id FROM live_orders)
        EXCEPT SELECT id FROM new_posts EXCEPT SELECT old_id FROM known_posts EXCEPT SELECT new_id FROM known_posts)
    UNION ALL
    SELECT id, greatest(0, (SELECT max(id) FROM posts), (SELECT max(new_id) FROM known_posts))
               + row_number() OVER (ORDER BY id), 'allocated'
    FROM new_posts WHERE id NOT IN (SELECT old_id FROM known_posts)
),
item_map AS (
    SELECT old_id, new_id, 'kept' AS origin FROM known_items
    UNION ALL
    SELECT order_item_id, order_item_id, 'adopted' FROM (
        (SELECT order_item_id FROM staged_items WHERE order_id IN (SELECT old_id FROM post_map WHERE old_id = new_id)
         INTERSECT SELECT order_item_id FROM order_items)
        EXCEPT SELECT order_item_id FROM new_items
        EXCEPT SELECT old_id FROM known_items EXCEPT SELECT new_id FROM known_items)
    UNION ALL
    SELECT order_item_id,
           greatest(0, (SELECT max(order_item_id) FROM order_items), (SELECT max(new_id) FROM known_items))
           + row_number() OVER (ORDER BY order_item_id), 'allocated'
    FROM new_items WHERE order_item_id NOT IN (SELECT old_id FROM known_items)
),
written_posts AS (
    SELECT s.* REPLACE (m.new_id AS id, coalesce(parent.new_id, s.post_parent) AS post_parent,
                        coalesce(live.guid, s.guid) AS guid),
           CASE WHEN live.id IN (SELECT id FROM live_orders) THEN 'updated'
                WHEN live.id IS NULL AND s.id IN (SELECT id FROM new_posts) THEN 'inserted' END AS sync_action
    FROM staged_orders s
    JOIN post_map m ON m.old_id = s.id
    LEFT JOIN post_map parent ON parent.old_id = s.post_parent
    LEFT JOIN posts live ON live.id = m.new_id
    QUALIFY row_number() OVER (PARTITION BY m.new_id ORDER BY s.id DESC) = 1
),
merged_posts AS (
    SELECT * FROM written_posts WHERE sync_action IS NOT NULL
    UNION ALL
    SELECT *, 'kept' FROM posts WHERE id NOT IN (SELECT id FROM written_posts WHERE sync_action IS NOT NULL)
),
written_items AS (
    SELECT m.new_id AS order_item_id, s.order_item_name, s.order_item_type, parent.new_id AS order_id,
           CASE WHEN m.new_id IN (SELECT order_item_id FROM order_items) THEN 'updated'
                WHEN m.old_id IN (SELECT order_item_id FROM new_items) THEN 'inserted'
                ELSE 'restored' END AS sync_action
    FROM staged_items s JOIN item_map m ON m.old_id = s.order_item_id JOIN post_map parent ON parent.old_id = s.order_id
    QUALIFY row_number() OVER (PARTITION BY m.new_id ORDER BY m.old_id DESC) = 1
),
merged_items AS (
    SELECT * FROM written_items
    UNION ALL
    SELECT *, 'kept' FROM order_items WHERE order_item_id NOT IN (SELECT order_item_id FROM written_items)
),
refreshing AS (
    SELECT 'post' AS entity, old_id, new_id FROM post_map WHERE old_id IN (SELECT id FROM staged_posts)
    UNION ALL
    SELECT 'item', old_id, new_id FROM item_map WHERE old_id IN (SELECT order_item_id FROM staged_items)
),
merged_meta AS (
    SELECT s.entity, meta_id, new_id AS owner_id, meta_key, meta_value
    FROM staged_meta s JOIN refreshing r ON r.entity = s.entity AND r.old_id = s.owner_id
    UNION ALL
    SELECT 'post', * FROM postmeta WHERE post_id NOT IN (SELECT new_id FROM refreshing WHERE entity = 'post')
    UNION ALL
    SELECT 'item', * FROM order_itemmeta
    WHERE order_item_id NOT IN (SELECT new_id FROM refreshing WHERE entity = 'item')
)"""

SYNC_POST_MAP_SQL = f"WITH {_SYNC_CTES} SELECT * FROM post_map"

SYNC_ITEM_MAP_SQL = f"WITH {_SYNC_CTES} SELECT * FROM item_map"

SYNC_POSTS_SQL = f"WITH {_SYNC_CTES} SELECT * FROM merged_posts"

SYNC_ITEMS_SQL = f"WITH {_SYNC_CTES} SELECT * FROM merged_items"

SYNC_INCREMENT_SQL = f"""
WITH {_SYNC_CTES}
SELECT *, (SELECT count(*) FROM staged_meta s WHERE s.entity = fresh.entity AND s.owner_id = fresh.old_id) AS meta_rows
FROM (
    SELECT 'post' AS entity, id AS old_id, post_parent AS parent_id, post_type AS row_type FROM new_posts
    UNION ALL
    SELECT 'item', order_item_id, order_id, order_item_type FROM new_items
) fresh
"""

SYNC_SKIPPED_SQL = f"""
WITH {_SYNC_CTES}
SELECT * FROM (
    SELECT 'post' AS entity, s.id AS old_id, s.post_parent AS parent_id,
           CASE WHEN s.id NOT IN (SELECT id FROM staged_orders) THEN 'other_type'
                WHEN new_id IS NULL AND s.post_type = 'shop_order' THEN 'late_order'
                WHEN new_id IS NULL THEN 'late_refund'
                WHEN new_id NOT IN (SELECT id FROM merged_posts WHERE post_type IN ('shop_order', 'shop_order_refund'))
                     THEN 'no_target' END AS reason
    FROM staged_posts s LEFT JOIN post_map m ON m.old_id = s.id
    UNION ALL
    SELECT 'item', order_item_id, order_id,
           CASE WHEN order_id NOT IN (SELECT old_id FROM post_map) THEN 'order_unmapped'
                WHEN order_item_id NOT IN (SELECT old_id FROM item_map) THEN 'late_item' END
    FROM staged_items
)
WHERE reason IS NOT NULL
"""

ORDER_SYNC_SQL = f"""
WITH {_SYNC_CTES}
SELECT id, post_type, post_status, post_parent,
       (SELECT max(old_id) FROM post_map WHERE new_id = p.id) AS source_id,
       (SELECT count(*) FROM merged_meta WHERE entity = 'post' AND owner_id = p.id) AS meta_rows,
       (SELECT count(*) FROM merged_items WHERE order_id = p.id) AS item_rows,
       (SELECT count(*) FROM merged_items JOIN merged_meta ON entity = 'item' AND owner_id = order_item_id
        WHERE order_id = p.id) AS item_meta_rows
FROM merged_posts p
WHERE post_type IN ('shop_order', 'shop_order_refund')
"""

SYNC_LOST_RESULTS_SQL = f"""
WITH {_SYNC_CTES},
merged_itemmeta AS (SELECT *, owner_id AS order_item_id FROM merged_meta WHERE entity = 'item'),
live AS ({STORED_RESULTS_SQL}),
synced AS ({STORED_RESULTS_SQL.replace("FROM order_itemmeta", "FROM merged_itemmeta")})
SELECT item_id, kind, specimen_no, test_idx, live.result AS live_result, coalesce(synced.result, '') AS synced_result,
       CASE WHEN synced_result = '' THEN 'erased' ELSE 'changed' END AS loss
FROM live LEFT JOIN synced USING (item_id, kind, specimen_no, test_idx)
WHERE live.result NOT IN ('', coalesce(synced.result, ''))
"""

RESULT_RECOVERY_SQL = f"""
WITH {_SYNC_CTES}, {WRITES},
merged_itemmeta AS (SELECT *, owner_id AS order_item_id FROM merged_meta WHERE entity = 'item'),
synced AS ({STORED_RESULTS_SQL.replace("FROM order_itemmeta", "FROM merged_itemmeta")}),
texts AS (
    SELECT item_id, kind, specimen_no, test_idx, coalesce(written, stored.result, '') AS before_sync,
           IF(item_id IN (SELECT new_id FROM refreshing WHERE entity = 'item'), coalesce(synced.result, ''),
              before_sync) AS after_sync,
           written, source, written_at
    FROM stored
    FULL JOIN winners USING (item_id, kind, specimen_no, test_idx)
    FULL JOIN synced USING (item_id, kind, specimen_no, test_idx)
)
SELECT * EXCLUDE (written, source, written_at), coalesce(written, after_sync) AS result, source, written_at,
       CASE WHEN after_sync = before_sync THEN 'intact' WHEN source IS NOT NULL THEN 'restored'
            WHEN before_sync = '' THEN 'gained' WHEN after_sync = '' THEN 'lost' ELSE 'replaced' END AS outcome
FROM texts
WHERE source IS NOT NULL OR before_sync != '' OR after_sync != ''
"""

SYNC_KEEPING_RESULTS_SQL = f"""
WITH {_SYNC_CTES}, {WRITES},
merged_itemmeta AS (SELECT *, owner_id AS order_item_id FROM merged_meta WHERE entity = 'item'),
synced AS ({STORED_RESULTS_SQL.replace("FROM order_itemmeta", "FROM merged_itemmeta")})
SELECT * FROM (
    SELECT item_id, kind, specimen_no, test_idx, coalesce(written, synced.result) AS result, source,
           CASE WHEN item_id IN (SELECT new_id FROM refreshing WHERE entity = 'item')
                 AND synced.result NOT IN ('', written) THEN synced.result END AS overruled
    FROM winners FULL JOIN synced USING (item_id, kind, specimen_no, test_idx)
)
WHERE result != '' OR overruled IS NOT NULL
"""

SYNC_RECONCILIATION_SQL = f"""
WITH {_SYNC_CTES},
staged_pairs AS (
    SELECT entity, owner_id, list([meta_key, meta_value] ORDER BY meta_id) AS pairs FROM staged_meta GROUP BY ALL
),
live_pairs AS (
    SELECT entity, owner_id, list([meta_key, meta_value] ORDER BY meta_id) AS pairs FROM merged_meta GROUP BY ALL
),
same_meta AS (
    SELECT r.entity, old_id FROM refreshing r
    LEFT JOIN staged_pairs s ON s.entity = r.entity AND s.owner_id = old_id
    LEFT JOIN live_pairs l ON l.entity = r.entity AND l.owner_id = new_id
    WHERE s.pairs IS NOT DISTINCT FROM l.pairs
),
compared AS (
    SELECT s.id AS old_id, l.id AS live_id,
           l.id IS NOT NULL AND struct_insert(
               struct_update(s, id := l.id, guid := l.guid, post_parent := coalesce(parent.new_id, s.post_parent)),
               sync_action := l.sync_action) IS NOT DISTINCT FROM l AS post_equal,
           l.id IS NOT NULL AND s.id IN (SELECT old_id FROM same_meta WHERE entity = 'post') AS meta_equal
    FROM staged_orders s
    LEFT JOIN post_map m ON m.old_id = s.id
    LEFT JOIN post_map parent ON parent.old_id = s.post_parent
    LEFT JOIN merged_posts l ON l.id = m.new_id AND l.post_type IN ('shop_order', 'shop_order_refund')
),
compared_items AS (
    SELECT p.old_id, l.order_item_id AS found_id,
           (s.order_item_name, s.order_item_type) = (l.order_item_name, l.order_item_type)
           AND s.order_item_id IN (SELECT old_id FROM same_meta WHERE entity = 'item') AS is_same
    FROM compared p
    JOIN staged_items s ON s.order_id = p.old_id
    LEFT JOIN item_map m ON m.old_id = s.order_item_id
    LEFT JOIN merged_items l ON l.order_item_id = m.new_id AND l.order_id = live_id
),
counted AS (
    SELECT *, (SELECT count(*) FROM compared_items WHERE old_id = p.old_id AND found_id IS NULL) AS items_missing,
           (SELECT count(found_id) FROM compared_items WHERE old_id = p.old_id AND NOT is_same) AS items_changed,
           (SELECT count(*) FROM merged_items WHERE order_id = live_id AND NOT EXISTS (
                FROM compared_items WHERE old_id = p.old_id AND found_id = order_item_id)) AS items_extra
    FROM compared p
)
SELECT *, CASE WHEN live_id IS NULL THEN 'missing'
               WHEN post_equal AND meta_equal AND items_missing + items_changed + items_extra = 0 THEN 'equal'
               ELSE 'differs' END AS verdict
FROM counted
"""

STORE_INTEGRITY_SQL = """
WITH synced AS (SELECT id FROM posts WHERE post_type IN ('shop_order', 'shop_order_refund')),
items AS (SELECT order_item_id FROM order_items)
SELECT check_name, missing_id, count(*) AS row_count
FROM (
    SELECT 'postmeta_owner' AS check_name, post_id AS missing_id FROM postmeta
    WHERE post_id NOT IN (SELECT id FROM posts)
    UNION ALL
    SELECT 'item_order', order_id FROM order_items WHERE order_id NOT IN (FROM synced)
    UNION ALL
    SELECT 'itemmeta_owner', order_item_id FROM order_itemmeta WHERE order_item_id NOT IN (FROM items)
    UNION ALL
    SELECT 'refund_parent', post_parent FROM posts
    WHERE post_type = 'shop_order_refund' AND post_parent NOT IN (SELECT id FROM posts WHERE post_type = 'shop_order')
    UNION ALL
    SELECT 'post_map_target', new_id FROM id_map WHERE entity = 'post' AND new_id NOT IN (FROM synced)
    UNION ALL
    SELECT 'item_map_target', new_id FROM id_map WHERE entity = 'item' AND new_id NOT IN (FROM items)
)
GROUP BY check_name, missing_id
"""
