-- Every value that is too long, out of range or shifted past year 9999.
WITH campaigns AS (
    SELECT
        lower(rtrim(coupon_string, ' ')) AS coupon_key, min(id) AS first_id,
        max(coupon_start) AS latest_start, max(coupon_end) AS latest_end, min(updated_at) AS earliest_update
    FROM legacy_coupons
    WHERE coupon_string IS NOT NULL
    GROUP BY coupon_key
), headers AS (
    SELECT * FROM campaigns JOIN legacy_coupons ON id = first_id
), users AS (
    SELECT * FROM legacy_users WHERE id > 0
), kept_orders AS (
    SELECT * FROM legacy_orders WHERE id > 0 AND items_total_price IS NOT NULL
), lines AS (
    SELECT * FROM legacy_order_items WHERE id > 0
), receipts AS (
    SELECT * FROM legacy_payment_notifies WHERE id > 0 AND lower(rtrim(trade_status, ' ')) = 'trade_success'
), issued AS (
    SELECT * FROM legacy_coupons WHERE coupon_string IS NOT NULL AND user_id IS NOT NULL
), texts(target_table, source_id, cells) AS (
    SELECT 'shop_user', id,
        MAP {'username': username, 'password': encrypted_password, 'password_salt': password_salt} FROM users
    UNION ALL SELECT 'shop_member', id, MAP {'qq': qq} FROM users
    UNION ALL SELECT 'shop_order', id, MAP {
        'order_type': order_type, 'province': shipping_state, 'city': shipping_city, 'area': shipping_district
    } FROM kept_orders
    UNION ALL SELECT 'shop_order_goods', id, MAP {'color_content': swap_colors_content} FROM lines
    UNION ALL SELECT 'shop_coupon', id,
        MAP {'obtain_reason': obtain_reason, 'old_string': coupon_string} FROM headers
    UNION ALL SELECT 'shop_collection_doc', id, MAP {
        'ali_body': body, 'ali_buyer_email': buyer_email, 'ali_buyer_id': buyer_id,
        'ali_exterface': exterface, 'ali_is_success': is_success, 'ali_notify_id': notify_id,
        'ali_notify_type': notify_type, 'ali_out_trade_no': out_trade_no, 'ali_payment_type': payment_type,
        'ali_seller_email': seller_email, 'ali_seller_id': seller_id, 'ali_subject': subject,
        'ali_trade_no': trade_no, 'ali_trade_status': trade_status, 'ali_sign': sign,
        'ali_sign_type': sign_type
    } FROM receipts
), codes(target_table, source_id, column_name, code) AS (
    SELECT 'shop_member', id, 'sex', gender FROM users
    UNION ALL SELECT 'shop_order', id, 'status', state FROM kept_orders
    UNION ALL SELECT 'shop_comment', id, 'status', abs(disabled::INTEGER - 1) FROM legacy_comments
), times(target_table, source_id, cells) AS (
    SELECT 'shop_member', id, MAP {'time': created_at, 'last_login': last_sign_in_at} FROM users
    UNION ALL SELECT 'shop_order', id, MAP {
        'create_time': created_at, 'pay_time': deal_time, 'send_time': send_goods_at,
        'completion_time': complete_time, 'cancel_time': cancel_time, 'updated_at': updated_at,
        'request_refundment_time': request_refundment_time, 'affirm_refundment_time': affirm_refundment_time,
        'complete_refundment_time': complete_refundment_time
    } FROM kept_orders
    UNION ALL SELECT 'shop_coupon', id,
        MAP {'startTime': latest_start, 'endTime': latest_end, 'updateTime': earliest_update} FROM headers
    UNION ALL SELECT 'shop_coupon_number', id,
        MAP {'startTime': coupon_start, 'endTime': coupon_end, 'createTime': created_at} FROM issued
    UNION ALL SELECT 'shop_collection_doc', id, MAP {'time': notify_time} FROM receipts
    UNION ALL SELECT 'shop_comment', c.id, MAP {'time': o.created_at, 'comment_time': c.created_at}
        FROM legacy_comments c
        LEFT JOIN legacy_order_items i ON i.id = c.order_item_id
        LEFT JOIN legacy_orders o ON o.id = i.order_id
), unfit(target_table, column_name, source_id, rule, found) AS (
    SELECT target_table, cell.key, source_id, 'length', length(cell.value)
    FROM (SELECT *, unnest(map_entries(cells)) AS cell FROM texts)
    WHERE length(cell.value) > if(cell.key = 'password', 128, 255)
    UNION ALL
    SELECT target_table, column_name, source_id, 'range', code FROM codes WHERE code NOT BETWEEN -128 AND 127
    UNION ALL
    SELECT target_table, cell.key, source_id, 'time', NULL
    FROM (SELECT *, unnest(map_entries(cells)) AS cell FROM times)
    WHERE year(cell.value + INTERVAL 8 HOUR) > 9999
)
SELECT * FROM unfit
