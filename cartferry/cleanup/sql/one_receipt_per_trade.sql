-- The lowest-id notification of each payment, and how its copies compare.
WITH payments AS (
    SELECT
        min(id) AS id, count(*) AS copies, max(notify_time) AS latest,
        count(DISTINCT (order_id, total_fee)) > 1 AS conflicting
    FROM legacy_payment_notifies n
    WHERE id > 0 AND lower(rtrim(trade_status, ' ')) = 'trade_success'
    GROUP BY trade_no, if(coalesce(trade_no, '') = '', n.id, 0)
)
SELECT
    id, trade_no, order_id, total_fee AS amount,
    if(notify_time < '9999-12-31 16:00:00', notify_time + INTERVAL 8 HOUR, NULL) AS "time",
    copies,
    if(latest < '9999-12-31 16:00:00', latest + INTERVAL 8 HOUR, NULL) AS last_time,
    conflicting
FROM payments JOIN legacy_payment_notifies USING (id)
