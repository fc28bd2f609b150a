-- The prior orders, and with defaults the legacy orders whose id is free.
SELECT
    id, order_no, user_id, status, pay_status, if_del, distribution, order_amount, create_time,
    false AS appended
FROM prior_shop_order
UNION ALL
SELECT
    id, salt, user_id, try_cast(state AS TINYINT), 0::TINYINT, 0::TINYINT, NULL, total_price,
    if(created_at < '9999-12-31 16:00:00', created_at + INTERVAL 8 HOUR, NULL), true
FROM legacy_orders
WHERE id > 0 AND items_total_price IS NOT NULL AND id NOT IN (SELECT id FROM prior_shop_order)
