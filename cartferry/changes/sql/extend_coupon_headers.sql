-- The campaign headers, numbered by the load that first saw each and their latest start in it.
WITH loaded AS (
    SELECT
        *, lower(rtrim(coupon_string, ' ')) AS coupon_key, if(created_at < '2024-01-01', 1, 2) AS load_number,
        min(load_number) OVER (PARTITION BY coupon_key) AS first_load
    FROM legacy_coupons
    WHERE coupon_string IS NOT NULL
)
SELECT
    coupon_key,
    row_number() OVER (
        ORDER BY first_load, max(coupon_start) FILTER (load_number = first_load) NULLS FIRST, coupon_key
    ) AS id,
    first_load, count(*) AS coupon_count,
    first(coupon_string ORDER BY loaded.id) AS old_string, first(discount_fee ORDER BY loaded.id) AS money,
    if(max(coupon_start) < '9999-12-31 16:00:00', max(coupon_start) + INTERVAL 8 HOUR, NULL) AS startTime
FROM loaded
GROUP BY coupon_key, first_load
