-- The new id of each migrated order, and the rows that point at it.
SELECT
    id AS old_id,
    (SELECT coalesce(max(id), 0) FROM prior_shop_order)
        + row_number() OVER (ORDER BY created_at NULLS FIRST, id) AS new_id,
    (SELECT count(*) FROM legacy_order_items WHERE order_id = o.id) AS lines_moved,
    (SELECT count(*) FROM legacy_payment_notifies WHERE order_id = o.id) AS notifies_moved,
    (SELECT count(*) FROM legacy_coupons WHERE order_id = o.id) AS coupons_moved
FROM legacy_orders o
WHERE id > 0 AND items_total_price IS NOT NULL
