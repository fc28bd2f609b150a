-- The first fault on the way from each comment to its order.
WITH shared_numbers AS (
    SELECT lower(rtrim(salt, ' ')) AS number
    FROM legacy_orders
    WHERE id > 0 AND items_total_price IS NOT NULL
    GROUP BY number
    HAVING count(*) > 1
), judged AS (
    SELECT
        c.id AS comment_id,
        CASE
            WHEN c.order_item_id IS NULL THEN 'no_line_id'
            WHEN i.id IS NULL THEN 'line_missing'
            WHEN o.id IS NULL THEN 'order_missing'
            WHEN o.id <= 0 OR o.items_total_price IS NULL THEN 'order_not_migrated'
            WHEN o.salt IS NULL THEN 'no_order_number'
            WHEN lower(rtrim(o.salt, ' ')) IN (FROM shared_numbers) THEN 'ambiguous_number'
            WHEN c.user_id <> o.user_id THEN 'other_buyer'
        END AS fault,
        o.id AS order_id
    FROM legacy_comments c
    LEFT JOIN legacy_order_items i ON i.id = c.order_item_id
    LEFT JOIN legacy_orders o ON o.id = i.order_id
)
SELECT * FROM judged WHERE fault IS NOT NULL
