-- The orders and columns that differ between the snapshot and the end of the log.
WITH latest AS (
    SELECT DISTINCT ON (id) * FROM legacy_order_changes ORDER BY change_id DESC
), current_orders AS (
    SELECT * FROM legacy_orders WHERE id NOT IN (SELECT id FROM latest)
    UNION ALL BY NAME
    SELECT * EXCLUDE (op, changed_at) FROM latest WHERE op <> 'delete'
), old AS (
    UNPIVOT (SELECT id AS order_id, COLUMNS(*)::VARCHAR FROM legacy_orders) ON COLUMNS(* EXCLUDE order_id)
), new AS (
    UNPIVOT (SELECT id AS order_id, COLUMNS(* EXCLUDE change_id)::VARCHAR FROM current_orders)
    ON COLUMNS(* EXCLUDE order_id)
)
SELECT
    order_id,
    CASE
        WHEN bool_or(name = 'id' AND old.value IS NULL) THEN 'added'
        WHEN bool_or(name = 'id' AND new.value IS NULL) THEN 'removed'
        ELSE 'changed'
    END AS kind,
    if(kind = 'changed', string_agg(name, ',' ORDER BY name), NULL) AS changed_columns,
    if(kind = 'changed', count(*), NULL)::INTEGER AS changed_count
FROM old FULL JOIN new USING (order_id, name)
WHERE old.value IS DISTINCT FROM new.value
GROUP BY order_id
