-- The attributes on which the coupons of one campaign disagree.
WITH cells AS (
    SELECT
        lower(rtrim(coupon_string, ' ')) AS coupon_key, id, user_id,
        unnest(['coupon_name', 'obtain_reason', 'limit_price', 'discount_fee']) AS attribute,
        unnest([coupon_name, obtain_reason, limit_price::VARCHAR, discount_fee::VARCHAR]) AS value
    FROM legacy_coupons
    WHERE coupon_string IS NOT NULL
), compared AS (
    SELECT *, value IS DISTINCT FROM first_value(value) OVER campaign AS differs
    FROM cells
    WINDOW campaign AS (PARTITION BY coupon_key, attribute ORDER BY id)
)
SELECT
    coupon_key, attribute, min(id) AS header_coupon_id, count(DISTINCT [value]) AS distinct_values,
    count(*) AS coupon_count, count(*) FILTER (differs) AS differing_coupons,
    count(user_id) FILTER (differs) AS differing_issued
FROM compared
GROUP BY coupon_key, attribute
HAVING bool_or(differs)
