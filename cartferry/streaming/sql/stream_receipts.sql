-- One receipt per successful notification.
SELECT
    id, order_id, total_fee AS amount,
    if(notify_time < '9999-12-31 16:00:00', notify_time + INTERVAL 8 HOUR, NULL) AS "time",
    5 AS payment_id, 1::TINYINT AS pay_status, 0::TINYINT AS if_del,
    notify_id AS ali_notify_id, trade_no AS ali_trade_no,
    strftime(notify_time, '%Y-%m-%d %H:%M:%S') AS ali_notify_time
FROM legacy_payment_notifies
WHERE id > 0 AND lower(rtrim(trade_status, ' ')) = 'trade_success'
