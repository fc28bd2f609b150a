-- Every issued coupon with the number of its campaign.
WITH headers AS (
    SELECT
        lower(rtrim(coupon_string, ' ')) AS coupon_key,
        row_number() OVER (ORDER BY max(coupon_start) NULLS FIRST, coupon_key) AS cid
    FROM legacy_coupons
    WHERE coupon_string IS NOT NULL
    GROUP BY coupon_key
)
SELECT
    id, coupon_number AS number, cid, user_id AS userid, discount_fee AS money, 1::TINYINT AS status,
    coalesce(is_used, 1)::TINYINT AS isUse, coalesce(order_id, 0) AS order_id,
    if(coupon_start < '9999-12-31 16:00:00', coupon_start + INTERVAL 8 HOUR, NULL) AS startTime,
    if(coupon_end < '9999-12-31 16:00:00', coupon_end + INTERVAL 8 HOUR, NULL) AS endTime,
    if(created_at < '9999-12-31 16:00:00', created_at + INTERVAL 8 HOUR, NULL) AS createTime
FROM legacy_coupons JOIN headers ON coupon_key = lower(rtrim(coupon_string, ' '))
WHERE user_id IS NOT NULL
