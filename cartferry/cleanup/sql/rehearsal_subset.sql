-- The rows of every twentieth user, and all that they lead to.
WITH sampled AS (
    SELECT id FROM legacy_users WHERE id % 20 = 0
), coupons AS (
    SELECT * FROM legacy_coupons WHERE user_id IN (FROM sampled)
), comments AS (
    SELECT * FROM legacy_comments WHERE user_id IN (FROM sampled)
), commented AS (
    SELECT * FROM legacy_order_items WHERE id IN (SELECT order_item_id FROM comments)
), kept_orders AS (
    SELECT * FROM legacy_orders
    WHERE user_id IN (FROM sampled)
        OR id IN (SELECT order_id FROM coupons UNION SELECT order_id FROM commented)
)
SELECT 'legacy_areas' AS source_table, id AS source_id FROM legacy_areas
UNION SELECT 'legacy_coupons', id FROM coupons
UNION SELECT 'legacy_comments', id FROM comments
UNION SELECT 'legacy_orders', id FROM kept_orders
UNION SELECT 'legacy_order_items', id FROM commented
UNION SELECT 'legacy_order_items', id FROM legacy_order_items WHERE order_id IN (SELECT id FROM kept_orders)
UNION SELECT 'legacy_payment_notifies', id FROM legacy_payment_notifies
    WHERE order_id IN (SELECT id FROM kept_orders)
UNION SELECT 'legacy_users', id FROM sampled
UNION SELECT 'legacy_users', id FROM legacy_users WHERE id IN (SELECT user_id FROM kept_orders)
