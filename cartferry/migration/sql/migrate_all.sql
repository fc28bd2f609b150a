-- The row count and key sum of each target table after a full migration.
WITH loaded(target_table, key) AS (
    SELECT 'shop_areas', id FROM legacy_areas
    UNION ALL SELECT 'shop_user', id FROM legacy_users WHERE id > 0
    UNION ALL SELECT 'shop_member', id FROM legacy_users WHERE id > 0
    UNION ALL SELECT 'shop_order', id FROM legacy_orders WHERE id > 0 AND items_total_price IS NOT NULL
    UNION ALL SELECT 'shop_order_goods', id FROM legacy_order_items WHERE id > 0
    UNION ALL SELECT 'shop_coupon', row_number() OVER () FROM legacy_coupons
        WHERE coupon_string IS NOT NULL GROUP BY lower(rtrim(coupon_string, ' '))
    UNION ALL SELECT 'shop_coupon_number', id FROM legacy_coupons
        WHERE coupon_string IS NOT NULL AND user_id IS NOT NULL
    UNION ALL SELECT 'shop_collection_doc', id FROM legacy_payment_notifies
        WHERE id > 0 AND lower(rtrim(trade_status, ' ')) = 'trade_success'
    UNION ALL SELECT 'shop_comment', id FROM legacy_comments
), targets(target_table) AS (
    VALUES ('shop_areas'), ('shop_user'), ('shop_member'), ('shop_order'), ('shop_order_goods'),
        ('shop_coupon'), ('shop_coupon_number'), ('shop_refundment_doc'), ('shop_collection_doc'),
        ('shop_comment')
)
SELECT target_table, count(key) AS row_count, coalesce(sum(key), 0)::DECIMAL(38, 0) AS key_sum
FROM targets LEFT JOIN loaded USING (target_table)
GROUP BY target_table
