-- Each month's migrated orders before and after the log, and whether it holds a logged one.
WITH latest AS (
    SELECT DISTINCT ON (id) * FROM legacy_order_changes ORDER BY change_id DESC
), current_orders AS (
    SELECT * FROM legacy_orders WHERE id NOT IN (SELECT id FROM latest)
    UNION ALL BY NAME
    SELECT * EXCLUDE (op, changed_at) FROM latest WHERE op <> 'delete'
)
SELECT
    coalesce(strftime(created_at + INTERVAL 8 HOUR, '%Y-%m'), 'unknown') AS order_month,
    count(*) FILTER (NOT is_after) AS rows_before,
    count(*) FILTER (is_after) AS rows_after,
    coalesce(sum(total_price) FILTER (is_after), 0)::DECIMAL(38, 2) AS amount_after,
    bool_or(id IN (SELECT id FROM latest)) AS rewritten
FROM (
    SELECT *, false AS is_after FROM legacy_orders
    UNION ALL BY NAME
    SELECT *, true AS is_after FROM current_orders
)
WHERE id > 0 AND items_total_price IS NOT NULL
GROUP BY order_month
