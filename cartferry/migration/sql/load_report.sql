-- Source rows, highest source id and loaded rows of each loaded table.
SELECT
    'shop_areas' AS target_table, 'legacy_areas' AS source_table,
    count(*) AS source_rows, max(id) AS source_max_id, count(*) AS loaded_rows
FROM legacy_areas
UNION ALL
SELECT unnest(['shop_user', 'shop_member']), 'legacy_users', count(*), max(id), count(*) FILTER (id > 0)
FROM legacy_users
UNION ALL
SELECT 'shop_order', 'legacy_orders', count(*), max(id),
    count(*) FILTER (id > 0 AND items_total_price IS NOT NULL)
FROM legacy_orders
UNION ALL
SELECT 'shop_order_goods', 'legacy_order_items', count(*), max(id), count(*) FILTER (id > 0)
FROM legacy_order_items
UNION ALL
SELECT 'shop_coupon', 'legacy_coupons', count(*), max(id), count(DISTINCT lower(rtrim(coupon_string, ' ')))
FROM legacy_coupons
UNION ALL
SELECT 'shop_coupon_number', 'legacy_coupons', count(*), max(id),
    count(*) FILTER (coupon_string IS NOT NULL AND user_id IS NOT NULL)
FROM legacy_coupons
UNION ALL
SELECT 'shop_collection_doc', 'legacy_payment_notifies', count(*), max(id),
    count(*) FILTER (id > 0 AND lower(rtrim(trade_status, ' ')) = 'trade_success')
FROM legacy_payment_notifies
UNION ALL
SELECT 'shop_comment', 'legacy_comments', count(*), max(id), count(*)
FROM legacy_comments
