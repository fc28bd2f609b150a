-- Each area's way from its root, or why it has none.
WITH RECURSIVE rooted(id, root_id, depth, path, usable) AS (
    SELECT id, id, 1, coalesce(name, ''), active IS NOT DISTINCT FROM 1
    FROM legacy_areas WHERE coalesce(parent_id, 0) = 0
    UNION ALL
    SELECT a.id, root_id, depth + 1, path || '/' || coalesce(name, ''), usable AND coalesce(active, 0) = 1
    FROM legacy_areas a JOIN rooted ON nullif(a.parent_id, 0) = rooted.id
), orphaned(id) AS (
    SELECT id FROM legacy_areas WHERE parent_id <> 0 AND parent_id NOT IN (SELECT id FROM legacy_areas)
    UNION ALL
    SELECT a.id FROM legacy_areas a JOIN orphaned ON nullif(a.parent_id, 0) = orphaned.id
)
SELECT
    id AS area_id,
    CASE WHEN depth > 0 THEN 'rooted' WHEN id IN (FROM orphaned) THEN 'orphaned' ELSE 'cyclic' END AS status,
    root_id, depth, path, usable
FROM legacy_areas LEFT JOIN rooted USING (id)
