-- The header and the coupon counts of each campaign.
SELECT
    lower(rtrim(coupon_string, ' ')) AS coupon_key, first(coupon_string ORDER BY id) AS old_string,
    first(coupon_name ORDER BY id) AS name, first(discount_fee ORDER BY id) AS money,
    if(max(coupon_start) < '9999-12-31 16:00:00', max(coupon_start) + INTERVAL 8 HOUR, NULL) AS startTime,
    if(max(coupon_end) < '9999-12-31 16:00:00', max(coupon_end) + INTERVAL 8 HOUR, NULL) AS endTime,
    if(min(updated_at) < '9999-12-31 16:00:00', min(updated_at) + INTERVAL 8 HOUR, NULL) AS updateTime,
    count(*) AS coupon_count, count(user_id) AS issued_count,
    count(user_id) FILTER (is_used = 1 OR is_used IS NULL) AS used_count
FROM legacy_coupons
WHERE coupon_string IS NOT NULL
GROUP BY coupon_key
