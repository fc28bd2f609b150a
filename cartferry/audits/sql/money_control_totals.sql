-- Source, loaded and dropped totals of six amounts.
WITH amounts(measure, amount, is_loaded) AS (
    SELECT 'line_value', unit_price::DECIMAL(28, 2) * quantity, id > 0 FROM legacy_order_items
    UNION ALL
    SELECT
        unnest(['item_total', 'freight', 'order_total']),
        unnest([items_total_price, shipping_fee, total_price]),
        id > 0 AND items_total_price IS NOT NULL
    FROM legacy_orders
    UNION ALL
    SELECT 'receipts', total_fee, id > 0 AND lower(rtrim(trade_status, ' ')) = 'trade_success'
    FROM legacy_payment_notifies
    UNION ALL
    SELECT 'coupon_value', discount_fee, coupon_string IS NOT NULL AND user_id IS NOT NULL FROM legacy_coupons
), measures(measure) AS (
    VALUES ('item_total'), ('freight'), ('order_total'), ('line_value'), ('receipts'), ('coupon_value')
)
SELECT
    measure,
    coalesce(sum(amount), 0)::DECIMAL(38, 2) AS source_total,
    coalesce(sum(amount) FILTER (is_loaded), 0)::DECIMAL(38, 2) AS loaded_total,
    coalesce(sum(amount) FILTER (is_loaded IS NOT TRUE), 0)::DECIMAL(38, 2) AS dropped_total,
    count(*) FILTER (is_loaded AND amount IS NULL) AS null_amounts
FROM measures LEFT JOIN amounts USING (measure)
GROUP BY measure
