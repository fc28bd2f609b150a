-- Receipts per local hour, and the payments whose earliest notification falls in it.
WITH receipts AS (
    SELECT *, coalesce(trade_no, '') = '' OR row_number() OVER trade = 1 AS is_payment
    FROM legacy_payment_notifies
    WHERE id > 0 AND lower(rtrim(trade_status, ' ')) = 'trade_success' AND notify_time IS NOT NULL
    WINDOW trade AS (PARTITION BY trade_no ORDER BY notify_time, id)
)
SELECT
    date_trunc('hour', notify_time + INTERVAL 8 HOUR) AS hour_start, count(*) AS receipt_count,
    count(*) FILTER (is_payment) AS payment_count,
    coalesce(sum(total_fee) FILTER (is_payment), 0)::DECIMAL(38, 2) AS paid_amount
FROM receipts
GROUP BY hour_start
