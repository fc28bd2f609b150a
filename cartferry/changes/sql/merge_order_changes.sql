-- The migrated orders after each one's deciding change.
WITH latest AS (
    SELECT DISTINCT ON (id) * FROM legacy_order_changes ORDER BY change_id DESC
), current_orders AS (
    SELECT * FROM legacy_orders WHERE id NOT IN (SELECT id FROM latest)
    UNION ALL BY NAME
    SELECT * EXCLUDE (op, changed_at) FROM latest WHERE op <> 'delete'
)
SELECT
    id, salt AS order_no, user_id, try_cast(state AS TINYINT) AS status, shipping_address AS address,
    items_total_price AS real_amount, total_price AS order_amount, seller_memo AS note,
    if(deal_time < '9999-12-31 16:00:00', deal_time + INTERVAL 8 HOUR, NULL) AS pay_time,
    if(updated_at < '9999-12-31 16:00:00', updated_at + INTERVAL 8 HOUR, NULL) AS updated_at,
    change_id AS last_change_id
FROM current_orders
WHERE id > 0 AND items_total_price IS NOT NULL
