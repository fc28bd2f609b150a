-- The prior orders in the changed layout.
SELECT
    id, order_no, user_id, pay_type, distribution::VARCHAR AS distribution, status, pay_status,
    distribution_status, accept_name, postcode, telphone, country,
    province::VARCHAR AS province, city::VARCHAR AS city, area::VARCHAR AS area, address, mobile,
    payable_amount, real_amount, payable_freight, real_freight,
    NULL::TIMESTAMP AS cancel_time, NULL::TIMESTAMP AS request_refundment_time,
    NULL::TIMESTAMP AS affirm_refundment_time, NULL::TIMESTAMP AS complete_refundment_time,
    NULL::TIMESTAMP AS updated_at,
    pay_time, send_time, create_time, completion_time, invoice, invoice_title, postscript, note, if_del,
    insured, if_insured, pay_fee, taxes, discount, if_print, prop, exp, point, type, order_amount,
    order_type::VARCHAR AS order_type
FROM prior_shop_order
