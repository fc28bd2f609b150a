-- The migrated rows that differ from a row with a lower id in nothing else.
WITH grouped(source_table, source_id, first_id) AS (
    SELECT 'legacy_order_items', id, min(id) OVER (
        PARTITION BY order_id, product_id, unit_price, quantity, swap_colors, swap_colors_content
    )
    FROM legacy_order_items WHERE id > 0
    UNION ALL
    SELECT 'legacy_comments', id, min(id) OVER (
        PARTITION BY user_id, product_id, order_item_id, content, disabled, is_like, created_at
    )
    FROM legacy_comments
    UNION ALL
    SELECT 'legacy_areas', id, min(id) OVER (PARTITION BY parent_id, lft, rgt, name, active)
    FROM legacy_areas
)
SELECT * FROM grouped WHERE first_id < source_id
