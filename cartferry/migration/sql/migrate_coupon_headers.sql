-- One numbered header per campaign, described by its lowest-id coupon.
WITH campaigns AS (
    SELECT
        lower(rtrim(coupon_string, ' ')) AS coupon_key, min(id) AS first_id,
        max(coupon_start) AS latest_start, max(coupon_end) AS latest_end, min(updated_at) AS earliest_update
    FROM legacy_coupons
    WHERE coupon_string IS NOT NULL
    GROUP BY coupon_key
)
SELECT
    row_number() OVER (ORDER BY latest_start NULLS FIRST, coupon_key) AS id,
    coupon_string AS old_string, obtain_reason, coupon_name AS name, limit_price AS rule, discount_fee AS money,
    1::TINYINT AS isActivity,
    if(latest_start < '9999-12-31 16:00:00', latest_start + INTERVAL 8 HOUR, NULL) AS startTime,
    if(latest_end < '9999-12-31 16:00:00', latest_end + INTERVAL 8 HOUR, NULL) AS endTime,
    if(earliest_update < '9999-12-31 16:00:00', earliest_update + INTERVAL 8 HOUR, NULL) AS updateTime,
    false AS reg_obtain
FROM campaigns JOIN legacy_coupons ON legacy_coupons.id = first_id
