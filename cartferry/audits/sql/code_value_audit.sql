-- How often each code occurs, and whether the new shop defines it.
WITH coded(source_table, column_name, id, value, is_listed) AS (
    SELECT 'legacy_users', 'gender', id, gender, gender IN (1, 2, 3) FROM legacy_users
    UNION ALL SELECT 'legacy_orders', 'state', id, state, state IN (0, 1, 2, 3, 8, 9, 10, -10)
        FROM legacy_orders
    UNION ALL SELECT 'legacy_coupons', 'is_used', id, is_used, is_used IN (0, 1) FROM legacy_coupons
    UNION ALL SELECT 'legacy_areas', 'active', id, active, active IN (0, 1) FROM legacy_areas
    UNION ALL SELECT 'legacy_comments', 'disabled', id, disabled, disabled IN (0, 1) FROM legacy_comments
)
SELECT
    source_table, column_name, coalesce(value::VARCHAR, 'null') AS code, count(*) AS row_count,
    min(id) AS first_id, coalesce(is_listed, false) AS defined
FROM coded
GROUP BY ALL
