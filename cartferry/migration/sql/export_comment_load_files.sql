-- The escaped tab-separated line of each migrated comment.
WITH linked AS (
    SELECT
        c.*, o.salt,
        if(o.created_at < '9999-12-31 16:00:00', o.created_at + INTERVAL 8 HOUR, NULL) AS order_time,
        if(c.created_at < '9999-12-31 16:00:00', c.created_at + INTERVAL 8 HOUR, NULL) AS comment_time
    FROM legacy_comments c
    LEFT JOIN legacy_order_items i ON i.id = c.order_item_id
    LEFT JOIN legacy_orders o ON o.id = i.order_id
)
SELECT id, array_to_string([
    coalesce(
        replace(replace(replace(replace(field, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '\N'
    )
    FOR field IN [
        id::VARCHAR, user_id::VARCHAR, product_id::VARCHAR, salt, content,
        abs(disabled::INTEGER - 1)::VARCHAR, is_like::VARCHAR,
        strftime(order_time, '%Y-%m-%d %H:%M:%S'), strftime(comment_time, '%Y-%m-%d %H:%M:%S')
    ]
], chr(9)) AS line
FROM linked
