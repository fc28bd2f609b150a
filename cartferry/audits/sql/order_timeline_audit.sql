-- The times of migrated orders that are missing for their state or precede their predecessor.
WITH kept AS (
    SELECT * FROM legacy_orders WHERE id > 0 AND items_total_price IS NOT NULL
), steps(order_id, column_name, is_current, moment, predecessor) AS (
    SELECT id, 'deal_time', state = 1, deal_time, created_at FROM kept
    UNION ALL SELECT id, 'send_goods_at', state = 2, send_goods_at, deal_time FROM kept
    UNION ALL SELECT id, 'complete_time', state = 3, complete_time, send_goods_at FROM kept
    UNION ALL SELECT id, 'cancel_time', state = -10, cancel_time, created_at FROM kept
    UNION ALL SELECT id, 'request_refundment_time', state = 8, request_refundment_time, deal_time FROM kept
    UNION ALL SELECT id, 'affirm_refundment_time', state = 9,
        affirm_refundment_time, request_refundment_time FROM kept
    UNION ALL SELECT id, 'complete_refundment_time', state = 10,
        complete_refundment_time, affirm_refundment_time FROM kept
)
SELECT
    order_id, if(moment IS NULL, 'missing', 'too_early') AS fault, column_name,
    (epoch_us(predecessor) - epoch_us(moment)) // 1000000 AS seconds_early
FROM steps
WHERE (is_current AND moment IS NULL) OR moment < predecessor
