-- Each migrated order with the receipts sent within a day of it, or with none.
SELECT
    o.id AS order_id, r.id AS receipt_id,
    (epoch_us(notify_time) - epoch_us(created_at)) // 1000000 AS delay_seconds,
    total_fee = total_price AS amount_agrees
FROM (FROM legacy_orders WHERE id > 0 AND items_total_price IS NOT NULL AND created_at IS NOT NULL) o
LEFT JOIN (FROM legacy_payment_notifies WHERE id > 0 AND lower(rtrim(trade_status, ' ')) = 'trade_success') r
    ON r.order_id = o.id AND notify_time BETWEEN created_at AND created_at + INTERVAL 24 HOUR
