-- Every null that is bound for a required column.
WITH campaigns AS (
    SELECT
        lower(rtrim(coupon_string, ' ')) AS coupon_key, min(id) AS first_id,
        max(coupon_start) AS latest_start, max(coupon_end) AS latest_end, min(updated_at) AS earliest_update
    FROM legacy_coupons
    WHERE coupon_string IS NOT NULL
    GROUP BY coupon_key
), headers AS (
    SELECT * FROM campaigns JOIN legacy_coupons ON id = first_id
), users AS (
    SELECT * FROM legacy_users WHERE id > 0
), kept_orders AS (
    SELECT * FROM legacy_orders WHERE id > 0 AND items_total_price IS NOT NULL
), lines AS (
    SELECT * FROM legacy_order_items WHERE id > 0
), missing(target_table, column_name, source_id) AS (
    SELECT 'shop_areas', 'lft', id FROM legacy_areas WHERE lft IS NULL
    UNION ALL SELECT 'shop_areas', 'rgt', id FROM legacy_areas WHERE rgt IS NULL
    UNION ALL SELECT 'shop_areas', 'active', id FROM legacy_areas WHERE active IS NULL
    UNION ALL SELECT 'shop_user', 'username', id FROM users WHERE username IS NULL
    UNION ALL SELECT 'shop_user', 'password', id FROM users WHERE encrypted_password IS NULL
    UNION ALL SELECT 'shop_user', 'password_salt', id FROM users WHERE password_salt IS NULL
    UNION ALL SELECT 'shop_member', 'sex', id FROM users WHERE gender IS NULL
    UNION ALL SELECT 'shop_order', 'order_type', id FROM kept_orders WHERE order_type IS NULL
    UNION ALL SELECT 'shop_order_goods', 'color_content', id FROM lines WHERE swap_colors_content IS NULL
    UNION ALL SELECT 'shop_comment', 'status', id FROM legacy_comments WHERE disabled IS NULL
    UNION ALL SELECT 'shop_coupon', 'obtain_reason', id FROM headers WHERE obtain_reason IS NULL
)
SELECT * FROM missing
