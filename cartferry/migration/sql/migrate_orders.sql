-- The orders that have an item total, in the new shop's columns and local time.
SELECT
    id, salt AS order_no, user_id, 5 AS pay_type, try_cast(state AS TINYINT) AS status,
    shipping_contact_name AS accept_name, shipping_zipcode AS postcode, shipping_telephone AS telphone,
    shipping_address AS address, shipping_mobile AS mobile,
    items_total_price AS payable_amount, items_total_price AS real_amount,
    shipping_fee AS payable_freight, shipping_fee AS real_freight,
    shipping_state AS province, shipping_city AS city, shipping_district AS area,
    if(cancel_time < '9999-12-31 16:00:00', cancel_time + INTERVAL 8 HOUR, NULL) AS cancel_time,
    if(request_refundment_time < '9999-12-31 16:00:00', request_refundment_time + INTERVAL 8 HOUR, NULL)
        AS request_refundment_time,
    if(affirm_refundment_time < '9999-12-31 16:00:00', affirm_refundment_time + INTERVAL 8 HOUR, NULL)
        AS affirm_refundment_time,
    if(complete_refundment_time < '9999-12-31 16:00:00', complete_refundment_time + INTERVAL 8 HOUR, NULL)
        AS complete_refundment_time,
    if(created_at < '9999-12-31 16:00:00', created_at + INTERVAL 8 HOUR, NULL) AS create_time,
    if(deal_time < '9999-12-31 16:00:00', deal_time + INTERVAL 8 HOUR, NULL) AS pay_time,
    if(send_goods_at < '9999-12-31 16:00:00', send_goods_at + INTERVAL 8 HOUR, NULL) AS send_time,
    if(complete_time < '9999-12-31 16:00:00', complete_time + INTERVAL 8 HOUR, NULL) AS completion_time,
    if(updated_at < '9999-12-31 16:00:00', updated_at + INTERVAL 8 HOUR, NULL) AS updated_at,
    try_cast(coalesce(invoice_type::BIGINT + 1, 0) AS INTEGER) AS invoice,
    buyer_order_message AS postscript, seller_memo AS note, invoice_title,
    total_price AS order_amount, integral AS point, order_type
FROM legacy_orders
WHERE id > 0 AND items_total_price IS NOT NULL
