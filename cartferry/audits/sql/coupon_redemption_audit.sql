-- Each way in which an issued coupon disagrees with its order.
WITH judged AS (
    SELECT c.id AS coupon_id, unnest([
        if(spent_on IS NULL AND is_used IS NULL, 'used_by_default', NULL),
        if(spent_on IS NULL AND is_used = 1, 'used_without_order', NULL),
        if(spent_on IS NOT NULL AND is_used = 0, 'unused_with_order', NULL),
        if(spent_on IS NOT NULL AND o.id IS NULL, 'order_missing', NULL),
        if(o.user_id <> c.user_id, 'other_user', NULL),
        if(o.created_at < coupon_start OR o.created_at > coupon_end, 'outside_validity', NULL),
        if(items_total_price < limit_price, 'below_threshold', NULL)
    ]) AS fault, c.user_id, discount_fee
    FROM (SELECT *, nullif(order_id, 0) AS spent_on FROM legacy_coupons) c
    LEFT JOIN legacy_orders o ON o.id = spent_on
    WHERE coupon_string IS NOT NULL AND c.user_id IS NOT NULL
)
SELECT * FROM judged WHERE fault IS NOT NULL
