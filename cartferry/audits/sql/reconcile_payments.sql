-- Each migrated order beside the payments received for it.
WITH receipts AS (
    SELECT *, coalesce(trade_no, '') = '' OR id = min(id) OVER (PARTITION BY order_id, trade_no) AS is_payment
    FROM legacy_payment_notifies
    WHERE id > 0 AND lower(rtrim(trade_status, ' ')) = 'trade_success'
), kept_orders AS (
    SELECT *, coalesce(state IN (1, 2, 3, 8, 9, 10), false) AS is_due
    FROM legacy_orders
    WHERE id > 0 AND items_total_price IS NOT NULL
)
SELECT
    o.id AS order_id, count(r.id) AS receipt_count, count(*) FILTER (is_payment) AS payment_count,
    coalesce(sum(total_fee) FILTER (is_payment), 0)::DECIMAL(38, 2) AS paid_amount,
    total_price AS order_amount,
    CASE
        WHEN payment_count = 0 THEN if(is_due, 'missing_payment', 'ok')
        WHEN NOT is_due THEN 'unexpected_payment'
        WHEN total_price IS NULL THEN 'no_amount'
        WHEN paid_amount < total_price THEN 'underpaid'
        WHEN paid_amount > total_price THEN 'overpaid'
        ELSE 'ok'
    END AS verdict
FROM kept_orders o LEFT JOIN receipts r ON r.order_id = o.id
GROUP BY o.id, total_price, is_due
