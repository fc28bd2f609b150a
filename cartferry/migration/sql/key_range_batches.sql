-- Source rows and loaded rows per range of 1000 ids.
WITH candidates(target_table, id, is_loaded) AS (
    SELECT unnest(['shop_user', 'shop_member']), id, true FROM legacy_users
    UNION ALL SELECT 'shop_order', id, items_total_price IS NOT NULL FROM legacy_orders
    UNION ALL SELECT 'shop_order_goods', id, true FROM legacy_order_items
    UNION ALL SELECT 'shop_collection_doc', id, lower(rtrim(trade_status, ' ')) = 'trade_success'
        FROM legacy_payment_notifies
)
SELECT
    target_table, (id - 1) // 1000 * 1000 AS range_start, range_start + 1000 AS range_end,
    count(*) AS source_rows, count(*) FILTER (is_loaded) AS loaded_rows
FROM candidates
WHERE id > 0
GROUP BY target_table, range_start
