-- The buyer of each receipt's order, or what stands in the way.
WITH judged AS (
    SELECT r.id AS receipt_id, order_id, user_id, CASE
        WHEN order_id IS NULL THEN 'no_order_id'
        WHEN o.id IS NULL THEN 'order_missing'
        WHEN lower(rtrim(out_trade_no, ' ')) <> lower(rtrim(salt, ' ')) THEN 'other_order_number'
        WHEN user_id IS NULL THEN 'no_buyer'
        WHEN user_id NOT IN (SELECT id FROM legacy_users WHERE id > 0) THEN 'buyer_not_migrated'
        WHEN user_id > 4294967295 THEN 'buyer_out_of_range'
    END AS obstacle
    FROM (FROM legacy_payment_notifies WHERE id > 0 AND lower(rtrim(trade_status, ' ')) = 'trade_success') r
    LEFT JOIN legacy_orders o ON o.id = r.order_id
)
SELECT receipt_id, order_id, if(obstacle IS NULL, user_id, NULL) AS user_id, obstacle FROM judged
