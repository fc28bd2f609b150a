-- The order ids that real lines name and that no migrated order has.
SELECT order_id, count(*) AS line_count, min(id) AS first_line_id
FROM legacy_order_items
WHERE id > 0
    AND order_id IS NOT NULL
    AND order_id NOT IN (SELECT id FROM legacy_orders WHERE id > 0 AND items_total_price IS NOT NULL)
GROUP BY order_id
