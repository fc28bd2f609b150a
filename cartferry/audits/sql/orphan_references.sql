-- The ids in loaded rows that name a row which is not loaded.
WITH issued AS (
    SELECT * FROM legacy_coupons WHERE coupon_string IS NOT NULL AND user_id IS NOT NULL
), links(target_table, column_name, source_id, missing_id, kind) AS (
    SELECT 'shop_order', 'user_id', id, user_id, 'user' FROM legacy_orders
        WHERE id > 0 AND items_total_price IS NOT NULL
    UNION ALL SELECT 'shop_coupon_number', 'userid', id, user_id, 'user' FROM issued
    UNION ALL SELECT 'shop_comment', 'user_id', id, user_id, 'user' FROM legacy_comments
    UNION ALL SELECT 'shop_order_goods', 'order_id', id, order_id, 'order' FROM legacy_order_items
        WHERE id > 0
    UNION ALL SELECT 'shop_collection_doc', 'order_id', id, order_id, 'order' FROM legacy_payment_notifies
        WHERE id > 0 AND lower(rtrim(trade_status, ' ')) = 'trade_success'
    UNION ALL SELECT 'shop_coupon_number', 'order_id', id, order_id, 'order' FROM issued WHERE order_id <> 0
    UNION ALL SELECT 'shop_areas', 'parent_id', id, parent_id, 'area' FROM legacy_areas WHERE parent_id <> 0
), known(kind, missing_id, is_loaded) AS (
    SELECT 'user', id, id > 0 FROM legacy_users
    UNION ALL SELECT 'order', id, id > 0 AND items_total_price IS NOT NULL FROM legacy_orders
    UNION ALL SELECT 'area', id, true FROM legacy_areas
)
SELECT target_table, column_name, source_id, missing_id, if(is_loaded IS NULL, 'absent', 'filtered') AS cause
FROM links LEFT JOIN known USING (kind, missing_id)
WHERE missing_id IS NOT NULL AND is_loaded IS NOT TRUE
