-- The migrated orders whose lines are missing, incomplete or do not add up.
WITH compared AS (
    SELECT
        o.id AS order_id, count(i.id) AS line_count,
        coalesce(sum(unit_price::DECIMAL(28, 2) * quantity), 0)::DECIMAL(38, 2) AS line_total,
        items_total_price AS order_total, (order_total - line_total)::DECIMAL(38, 2) AS difference,
        CASE
            WHEN line_count = 0 THEN 'no_lines'
            WHEN bool_or(unit_price IS NULL OR quantity IS NULL) THEN 'incomplete_line'
            WHEN difference <> 0 THEN 'mismatch'
        END AS verdict
    FROM (FROM legacy_orders WHERE id > 0 AND items_total_price IS NOT NULL) o
    LEFT JOIN (FROM legacy_order_items WHERE id > 0) i ON i.order_id = o.id
    GROUP BY o.id, items_total_price
)
SELECT * FROM compared WHERE verdict IS NOT NULL
