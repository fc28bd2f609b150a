-- Where each order and comment is after a guarded load of the snapshot, and after one of the final source.
WITH latest AS (
    FROM legacy_order_changes QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1
), versions AS (
    SELECT 'before' AS version, * FROM legacy_orders
    UNION ALL BY NAME SELECT 'after' AS version, * FROM legacy_orders ANTI JOIN latest USING (id)
    UNION ALL BY NAME SELECT 'after' AS version, * EXCLUDE (change_id, op, changed_at) FROM latest WHERE op <> 'delete'
), judged(version, target_table, source_id, reason, order_no, status, order_time, others) AS (
    SELECT
        version, 'shop_order', id,
        CASE
            WHEN order_type IS NULL THEN 'required'
            WHEN state NOT BETWEEN -128 AND 127
                OR greatest(
                    length(order_type), length(shipping_state), length(shipping_city), length(shipping_district)
                ) > 255
                OR greatest(
                    created_at, deal_time, send_goods_at, complete_time, cancel_time, updated_at,
                    request_refundment_time, affirm_refundment_time, complete_refundment_time
                ) >= '9999-12-31 16:00:00' THEN 'domain'
        END,
        salt, state, created_at,
        hash(
            user_id, coalesce(invoice_type, -1), integral, items_total_price, shipping_fee, total_price,
            shipping_contact_name, shipping_zipcode, shipping_telephone, shipping_address, shipping_mobile,
            shipping_state, shipping_city, shipping_district, buyer_order_message, seller_memo, invoice_title,
            order_type, deal_time, send_goods_at, complete_time, cancel_time, updated_at,
            request_refundment_time, affirm_refundment_time, complete_refundment_time
        )
    FROM versions WHERE id > 0 AND items_total_price IS NOT NULL
    UNION ALL
    SELECT
        c.version, 'shop_comment', c.id,
        CASE
            WHEN disabled IS NULL THEN 'required'
            WHEN disabled < -126 OR greatest(c.created_at, o.created_at) >= '9999-12-31 16:00:00' THEN 'domain'
        END,
        salt, abs(disabled::INTEGER - 1), o.created_at, 0
    FROM (SELECT *, unnest(['before', 'after']) AS version FROM legacy_comments) c
    LEFT JOIN legacy_order_items i ON i.id = c.order_item_id
    LEFT JOIN versions o ON o.id = i.order_id AND o.version = c.version
), placed AS (
    SELECT
        version, target_table, source_id, reason, if(reason IS NULL, 'stored', 'quarantined') AS place,
        if(reason IS NULL, struct_pack(order_no, status, order_time, others), NULL) AS kept
    FROM judged
)
SELECT
    target_table, source_id, coalesce(b.place, 'absent') AS place_before, coalesce(a.place, 'absent') AS place_after,
    a.reason, a.kept.order_no, a.kept.status::TINYINT AS status, a.kept.order_time + INTERVAL 8 HOUR AS order_time,
    a.place IS DISTINCT FROM b.place OR a.kept IS DISTINCT FROM b.kept AS changed
FROM (FROM placed WHERE version = 'before') b
FULL JOIN (FROM placed WHERE version = 'after') a USING (target_table, source_id)
