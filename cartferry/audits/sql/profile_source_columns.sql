-- Rows, nulls, distinct values, blanks and greatest length of every source column.
WITH columns(source_table, column_name, column_type) AS (
    SELECT 'legacy_areas', column_name, column_type FROM (DESCRIBE legacy_areas)
    UNION ALL SELECT 'legacy_users', column_name, column_type FROM (DESCRIBE legacy_users)
    UNION ALL SELECT 'legacy_orders', column_name, column_type FROM (DESCRIBE legacy_orders)
    UNION ALL SELECT 'legacy_order_items', column_name, column_type FROM (DESCRIBE legacy_order_items)
    UNION ALL SELECT 'legacy_coupons', column_name, column_type FROM (DESCRIBE legacy_coupons)
    UNION ALL SELECT 'legacy_payment_notifies', column_name, column_type FROM (DESCRIBE legacy_payment_notifies)
    UNION ALL SELECT 'legacy_comments', column_name, column_type FROM (DESCRIBE legacy_comments)
), cells(source_table, column_name, value) AS (
    SELECT 'legacy_areas', *
        FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM legacy_areas) ON COLUMNS(*))
    UNION ALL SELECT 'legacy_users', *
        FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM legacy_users) ON COLUMNS(*))
    UNION ALL SELECT 'legacy_orders', *
        FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM legacy_orders) ON COLUMNS(*))
    UNION ALL SELECT 'legacy_order_items', *
        FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM legacy_order_items) ON COLUMNS(*))
    UNION ALL SELECT 'legacy_coupons', *
        FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM legacy_coupons) ON COLUMNS(*))
    UNION ALL SELECT 'legacy_payment_notifies', *
        FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM legacy_payment_notifies) ON COLUMNS(*))
    UNION ALL SELECT 'legacy_comments', *
        FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM legacy_comments) ON COLUMNS(*))
), sizes AS (
    SELECT source_table, count(*) AS size FROM cells WHERE column_name = 'id' GROUP BY source_table
)
SELECT
    source_table, column_name, coalesce(size, 0) AS row_count, row_count - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    if(column_type = 'VARCHAR', count(*) FILTER (replace(value, ' ', '') = ''), NULL) AS blank_count,
    if(column_type = 'VARCHAR', max(length(value)), NULL)::INTEGER AS max_length
FROM columns LEFT JOIN sizes USING (source_table) LEFT JOIN cells USING (source_table, column_name)
GROUP BY source_table, column_name, column_type, size
