-- The migrated orders whose total is not goods plus shipping less coupons.
WITH compared AS (
    SELECT
        o.id AS order_id, count(c.id) AS coupon_count, sum(discount_fee) AS discount,
        (items_total_price + shipping_fee - coalesce(sum(discount_fee), 0))::DECIMAL(38, 2) AS expected_amount,
        total_price AS order_amount, (total_price - expected_amount)::DECIMAL(38, 2) AS difference
    FROM (FROM legacy_orders WHERE id > 0 AND items_total_price IS NOT NULL) o
    LEFT JOIN (FROM legacy_coupons WHERE coupon_string IS NOT NULL AND user_id IS NOT NULL) c ON c.order_id = o.id
    GROUP BY o.id, items_total_price, shipping_fee, total_price
)
SELECT
    * EXCLUDE (discount),
    CASE
        WHEN difference IS NULL THEN 'incomplete'
        WHEN expected_amount < 0 AND discount > 0 THEN 'coupon_exceeds_order'
        WHEN difference < 0 THEN 'undercharged'
        ELSE 'overcharged'
    END AS verdict
FROM compared
WHERE difference IS DISTINCT FROM 0
