-- Every legacy row that is not loaded, with the first reason that applies.
SELECT 'legacy_users' AS source_table, id AS source_id, 'id_not_positive' AS reason
FROM legacy_users WHERE id <= 0
UNION ALL
SELECT 'legacy_order_items', id, 'id_not_positive'
FROM legacy_order_items WHERE id <= 0
UNION ALL
SELECT 'legacy_orders', id, if(id <= 0, 'id_not_positive', 'no_item_total')
FROM legacy_orders WHERE id <= 0 OR items_total_price IS NULL
UNION ALL
SELECT 'legacy_payment_notifies', id, if(id <= 0, 'id_not_positive', 'not_successful')
FROM legacy_payment_notifies WHERE id <= 0 OR lower(rtrim(trade_status, ' ')) IS DISTINCT FROM 'trade_success'
UNION ALL
SELECT 'legacy_coupons', id, if(coupon_string IS NULL, 'no_coupon_string', 'not_issued')
FROM legacy_coupons WHERE coupon_string IS NULL OR user_id IS NULL
