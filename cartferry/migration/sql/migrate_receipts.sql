-- One receipt per successful notification, with the provider's raw fields.
SELECT
    id, order_id, NULL::BIGINT AS user_id,
    body AS ali_body, buyer_email AS ali_buyer_email, buyer_id AS ali_buyer_id, exterface AS ali_exterface,
    is_success AS ali_is_success, notify_id AS ali_notify_id,
    strftime(notify_time, '%Y-%m-%d %H:%M:%S') AS ali_notify_time,
    notify_type AS ali_notify_type, out_trade_no AS ali_out_trade_no, payment_type AS ali_payment_type,
    seller_email AS ali_seller_email, seller_id AS ali_seller_id, subject AS ali_subject,
    total_fee::VARCHAR AS ali_total_fee,
    trade_no AS ali_trade_no, trade_status AS ali_trade_status, sign AS ali_sign, sign_type AS ali_sign_type,
    total_fee AS amount,
    if(notify_time < '9999-12-31 16:00:00', notify_time + INTERVAL 8 HOUR, NULL) AS "time",
    5 AS payment_id, 1::TINYINT AS pay_status, 0::TINYINT AS if_del
FROM legacy_payment_notifies
WHERE id > 0 AND lower(rtrim(trade_status, ' ')) = 'trade_success'
