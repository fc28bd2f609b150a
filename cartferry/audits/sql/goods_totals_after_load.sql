-- Sold lines and visible comments per product.
WITH facts AS (
    SELECT product_id, order_id, user_id, quantity, unit_price::DECIMAL(28, 2) * quantity AS value
    FROM legacy_order_items i JOIN legacy_orders o ON o.id = i.order_id
    WHERE i.id > 0 AND o.id > 0 AND items_total_price IS NOT NULL AND state IN (1, 2, 3)
    UNION ALL BY NAME
    SELECT product_id, id AS comment_id, is_like FROM legacy_comments WHERE disabled IN (0, 2)
)
SELECT
    product_id AS goods_id, count(order_id) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(value), 0)::DECIMAL(38, 2) AS revenue,
    count(DISTINCT order_id) AS order_count, count(DISTINCT user_id) AS buyer_count,
    count(comment_id) AS comment_count, count(*) FILTER (is_like = 1) AS like_count
FROM facts
WHERE product_id IS NOT NULL
GROUP BY product_id
