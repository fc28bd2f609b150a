-- The runs of equal state among each order's versions.
WITH versions(order_id, change_id, state, deleted, valid_from) AS (
    SELECT id, change_id, if(op = 'delete', NULL, state), op = 'delete', changed_at + INTERVAL 8 HOUR
    FROM legacy_order_changes
    UNION
    SELECT id, NULL, state, false, NULL FROM legacy_orders
), openers AS (
    SELECT * FROM versions
    WINDOW in_turn AS (PARTITION BY order_id ORDER BY change_id NULLS FIRST)
    QUALIFY state IS DISTINCT FROM lag(state) OVER in_turn
        OR deleted IS DISTINCT FROM lag(deleted) OVER in_turn
)
SELECT
    order_id, (row_number() OVER in_turn)::INTEGER AS period_no, state, deleted, valid_from,
    lead(valid_from) OVER in_turn AS valid_to, lead(order_id) OVER in_turn IS NULL AS is_current
FROM openers
WINDOW in_turn AS (PARTITION BY order_id ORDER BY change_id NULLS FIRST)
