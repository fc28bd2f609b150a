-- Every comment with the number and time of its order.
SELECT
    c.id, c.user_id, c.product_id AS goods_id, o.salt AS order_no, c.content AS contents,
    try_cast(abs(c.disabled::INTEGER - 1) AS TINYINT) AS status, c.is_like,
    if(o.created_at < '9999-12-31 16:00:00', o.created_at + INTERVAL 8 HOUR, NULL) AS "time",
    if(c.created_at < '9999-12-31 16:00:00', c.created_at + INTERVAL 8 HOUR, NULL) AS comment_time
FROM legacy_comments c
LEFT JOIN legacy_order_items i ON i.id = c.order_item_id
LEFT JOIN legacy_orders o ON o.id = i.order_id
