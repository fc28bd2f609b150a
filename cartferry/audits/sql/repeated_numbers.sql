-- The order numbers and coupon serials that several migrated rows share.
WITH numbered(source_table, column_name, number, id, user_id) AS (
    SELECT 'legacy_orders', 'salt', salt, id, user_id
    FROM legacy_orders WHERE id > 0 AND items_total_price IS NOT NULL
    UNION ALL
    SELECT 'legacy_coupons', 'coupon_number', coupon_number, id, user_id
    FROM legacy_coupons WHERE coupon_string IS NOT NULL AND user_id IS NOT NULL
)
SELECT
    source_table, column_name, lower(rtrim(number, ' ')) AS number_key, count(*) AS row_count,
    count(DISTINCT user_id) AS user_count, min(id) AS first_id, max(id) AS last_id
FROM numbered
WHERE number_key <> ''
GROUP BY ALL
HAVING count(*) > 1
